"""Path and marker file utilities for any Spark-supported file system. This module does not handle table data."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from catalogflow.errors import ConfigurationError


def join(folder: str, *segments: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join((str(folder).rstrip("/"), *segments))


def escape_glob(path: str) -> str:
    """Escape wildcard characters in a path, for readers that expand glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark reports for input files.

    A URI with an authority is already qualified, so its file system is not contacted and need not be reachable.
    """
    if re.match(r"[A-Za-z][\w+.-]*://[^/]", str(path)):
        return _hadoop_path(spark, path).toString()
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_entries(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List paths matching a glob, relative to ``folder``. Return an empty list if the folder does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    depth = pattern.count("/") + 1
    matches = fs.globStatus(hadoop_path) or ()
    return [
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    ]


def has_entry_with_suffix(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Return whether any entry in a folder ends with ``suffix``, stopping at the first match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if statuses.next().getPath().getName().endswith(suffix):
            return True
    return False


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    write_text(spark, path, "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file, creating any missing parent folders."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted on application exit. Do nothing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
        fs.deleteOnExit(hadoop_path)


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary folder and delete it when the context exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def require_disjoint_paths(spark: SparkSession, *paths: str | None) -> None:
    """Raise if any two paths are equal or nested, since writing to one would destroy data in the other."""
    folders = [qualify_path(spark, path).rstrip("/") + "/" for path in paths if path]
    for outer, inner in itertools.permutations(folders, 2):
        if inner.startswith(outer):
            raise ConfigurationError(
                f"the locations {outer} and {inner} overlap, but must lie apart"
            )


def _hadoop_path(spark: SparkSession, path: str) -> Any:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
