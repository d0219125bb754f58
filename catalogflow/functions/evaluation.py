"""Prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a single-row generator to block predicate pushdown. Use with ``withColumn``.

    Spark pushes a filter below the projection that defines its column by inlining the expression at
    every reference in the filter. It cannot push a filter below the generator that produces the column.
    """
    return explode(array(expr))
