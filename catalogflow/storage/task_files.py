"""Executor-side file listing and I/O through PyArrow.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and its writers use one
schema for all files of a job. To work around these limits, tasks access storage directly (a shared mount,
HDFS, S3, GCS or Azure) with the credentials in the executor's environment.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from catalogflow.session import task_count
from catalogflow.storage import files
from catalogflow.storage.scratch import pin

# Maximum number of directory entries per Arrow record batch.
ENTRIES_PER_BATCH = 10_000

_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "byte_count": pa.int64(),
    }
)
_ENTRY_SCHEMA = _LISTING_SCHEMA.append(pa.field("is_file", pa.bool_()))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for an unescaped, fully qualified URI from :func:`files.qualify_path`."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``path`` on success. A task retry overwrites the file."""
    parent_dir = posixpath.dirname(path)
    system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.open"
    with system.open_output_stream(temp_path, buffer_size=2**16) as file:
        yield file
    system.move(temp_path, path)


def list_files(spark: SparkSession, root_dir: str) -> DataFrame:
    """Recursively list the ``file_path``, ``modified_at`` and ``byte_count`` of all files, including hidden ones.

    The traversal is breadth-first: each level's directories are distributed across tasks and the result is materialized.
    """
    list_entries = partial(
        _iter_listing_batches, files.qualify_path(spark, root_dir), ENTRIES_PER_BATCH
    )
    dirs_df = spark.range(1, numPartitions=1).selectExpr("'' AS file_path")
    level_dfs = []
    while True:
        entries_df = pin(
            dirs_df.mapInArrow(list_entries, from_arrow_schema(_ENTRY_SCHEMA))
        )
        level_dfs.append(entries_df.where("is_file").drop("is_file"))
        dirs_df = entries_df.where("NOT is_file").select("file_path")
        if dirs_df.isEmpty():
            return reduce(DataFrame.unionByName, level_dfs)
        dirs_df = dirs_df.repartition(task_count(spark), "file_path")


def _iter_listing_batches(
    uri: str, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    system, root = resolve_filesystem(uri)
    directories = (
        posixpath.join(root, path)
        for batch in batches
        for path in batch["file_path"].to_pylist()
    )
    rows = (
        (posixpath.relpath(entry.path, root), entry.mtime, entry.size, entry.is_file)
        for directory in directories
        for entry in _iter_dir_entries(system, directory.rstrip("/") or "/")
        if entry.type in (fs.FileType.File, fs.FileType.Directory)
    )
    while chunk := list(islice(rows, size)):
        yield pa.record_batch(list(map(list, zip(*chunk))), _ENTRY_SCHEMA)


def _iter_dir_entries(system: fs.FileSystem, directory: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's immediate children, or nothing if it no longer exists.

    Local mounts are scanned lazily, because PyArrow loads the entire listing into memory.
    """
    if isinstance(system, fs.LocalFileSystem):
        with suppress(FileNotFoundError), os.scandir(directory) as entries:
            yield from (system.get_file_info(entry.path) for entry in entries)
    else:
        yield from system.get_file_info(
            fs.FileSelector(directory, allow_not_found=True)
        )
