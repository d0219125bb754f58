"""Discover the library's queries: public functions with the signature ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "sources",
    "quality",
    "analytics",
    "history",
    "streaming",
    "matching",
    "learning",
)
_QUERY_SIGNATURE = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    queries = {}
    for package in (
        importlib.import_module(f"catalogflow.{name}") for name in _PACKAGES
    ):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, value in vars(importlib.import_module(module.name)).items():
                if (
                    inspect.isfunction(value)
                    and not name.startswith("_")
                    and value.__annotations__ == _QUERY_SIGNATURE
                ):
                    queries[name] = value
    return queries


def summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
