"""Read and write Parquet datasets with success markers, organized into zones (folders of named datasets).

This library writes a zone's datasets as ``dataset=<name>`` folders, so one Spark job can write
many of them and a reader can load either a single dataset or the whole zone as a partitioned table.
Folders and single Parquet files with unprefixed names, as written by other tools, can also be read.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from catalogflow.errors import NoDatasetError
from catalogflow.schemas import quoted
from catalogflow.session import settings, run_concurrently, task_count
from catalogflow.storage import files

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"
DATASET_COLUMN = "dataset"
HIDDEN_PREFIXES = ("_", ".")

_PARTITION_PREFIX = f"{DATASET_COLUMN}="

# Characters that Spark percent-encodes in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")

# On a local or mounted disk, Hadoop would add a checksum file for every part file. Parquet has its own page checksums.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}

# A task keeps one writer open per dataset up to this limit, then falls back to sorting its remaining rows by dataset.
MAX_OPEN_DATASETS = 32


class Dataset(NamedTuple):
    """A DataFrame and its dataset name within a zone."""

    name: str
    rows: DataFrame


def dataset_path(zone: str, name: str) -> str:
    """Return a dataset's path, escaping the name so it is always a direct child of the zone."""
    encoded = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", name
    )
    return files.join(zone, _PARTITION_PREFIX + encoded)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame without the Python worker that ``createDataFrame`` requires."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder using its stored schema."""
    if not files.exists(spark, path):
        raise NoDatasetError(f"there is no dataset at {path}")
    return spark.read.parquet(files.escape_glob(path))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset, or return an empty DataFrame if the path does not exist."""
    return read_partitions(
        spark, path, [""] if files.exists(spark, path) else [], schema
    )


def read_partitions(
    spark: SparkSession, path: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition folders under ``path`` without listing any others."""
    if not folders:
        return create_empty_df(spark, schema)
    paths = [files.escape_glob(files.join(path, folder)) for folder in folders]
    reader = (
        spark.read.schema(schema).option("basePath", path)
        if "=" in folders[0]
        else spark.read.schema(schema)
    )
    # By default, partition discovery launches one task per folder, which costs far more than the listing itself.
    with settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": task_count(spark)},
    ):
        return reader.parquet(*paths).select(*map(quoted, schema.names))


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset has a Parquet file, even one with no rows."""
    return files.is_file(spark, path) or files.has_entry_with_suffix(
        spark, path, ".parquet"
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a folder with a success marker, or a single Parquet file."""
    if path.endswith(".parquet") and files.is_file(spark, path):
        return True
    return files.exists(spark, files.join(path, SUCCESS_MARKER))


def overwrite(rows: DataFrame, path: str, mark: bool = True) -> DataFrame:
    """Overwrite a dataset and read it back. If ``mark`` is set, Spark writes the success marker after the data."""
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", mark).parquet(
        path, "overwrite"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))


def overwrite_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Overwrite a set of related tables, each in a subfolder named after it, and read them back.

    Existing tables are untouched until all the new ones have been staged. Success markers are written only once
    all tables are in place, so a failure never leaves a new table marked complete alongside a stale one.
    """

    def write_all(tables: Mapping[str, DataFrame], parent: str) -> dict[str, DataFrame]:
        writes = (
            partial(overwrite, rows, files.join(parent, name), mark=False)
            for name, rows in tables.items()
        )
        return dict(zip(tables, run_concurrently(spark, *writes)))

    if any(is_complete(spark, files.join(folder, name)) for name in tables):
        with files.passing_folder(spark, folder, "_staged") as staging_dir:
            stored_tables = write_all(write_all(tables, staging_dir), folder)
    else:
        stored_tables = write_all(tables, folder)
    for name in tables:
        files.touch(spark, files.join(folder, name, SUCCESS_MARKER))
    return stored_tables


def replace_dataset(
    dataset: Dataset, zone: str, row_count: int | None = None
) -> Dataset:
    """Write a dataset to a zone, mark it complete and read it back. A failed write preserves the previous version.

    Spark writes an overwritten partition to a staging folder and commits it only after every task succeeds.
    Passing a known ``row_count`` avoids the Spark job that checks whether the dataset is empty.
    """
    rows = dataset.rows
    path = dataset_path(zone, dataset.name)
    spark = rows.sparkSession
    is_partitionable = dataset.name and DATASET_COLUMN not in map(
        str.lower, rows.columns
    )
    if (
        is_partitionable
        and is_complete(spark, path)
        and (not rows.isEmpty() if row_count is None else row_count > 0)
    ):
        overwrite_datasets(
            rows.withColumn(DATASET_COLUMN, lit(dataset.name)), zone, [dataset.name]
        )
        return Dataset(dataset.name, read_or_empty(spark, path, rows.schema))
    (stored_df,) = overwrite_tables(
        spark, {path.rpartition("/")[2]: rows}, zone
    ).values()
    return Dataset(dataset.name, stored_df)


def overwrite_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``rows``, in a single job (dynamic partition overwrite)."""
    writer = rows.write.options(partitionOverwriteMode="dynamic", **_NO_CHECKSUM_FILES)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols))


def replace_snapshots(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the partition for each ``snapshot`` present in ``rows`` and return the full table.

    Partition values are prefixed because Spark reads an empty partition value back as null.
    """
    output_df = rows.withColumn(DATASET_COLUMN, concat(lit("snapshot_"), "snapshot"))
    overwrite_partitions(
        output_df.hint("rebalance", DATASET_COLUMN), path, DATASET_COLUMN
    )
    return read_or_empty(rows.sparkSession, path, output_df.schema).drop(DATASET_COLUMN)


def overwrite_datasets(rows: DataFrame, zone: str, names: Sequence[str]) -> None:
    """Write the named datasets in one job, partitioned by the ``dataset`` column, then mark each complete.

    Rows are streamed to concurrent writers, so a task buffers only compressed row groups, not all its uncompressed rows.
    """
    spark = rows.sparkSession
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_DATASETS + 1}
    ):
        overwrite_partitions(rows, zone, DATASET_COLUMN)
    for path in (dataset_path(zone, name) for name in names):
        if files.exists(spark, path) and has_data(spark, path):
            files.touch(spark, files.join(path, SUCCESS_MARKER))
        else:
            overwrite(create_empty_df(spark, rows.drop(DATASET_COLUMN).schema), path)


def list_datasets(spark: SparkSession, zone: str) -> dict[str, str]:
    """Map a zone's dataset names to paths, including incomplete datasets but excluding hidden entries.

    If a name exists in both forms, the ``dataset=<name>`` folder takes precedence over the unprefixed entry.
    """
    entries = files.list_entries(spark, zone)
    unprefixed = {
        entry: entry
        for entry in entries
        if not entry.startswith((_PARTITION_PREFIX, *HIDDEN_PREFIXES))
    }
    prefixed = {
        unquote(entry.removeprefix(_PARTITION_PREFIX)): entry
        for entry in entries
        if entry.startswith(_PARTITION_PREFIX)
    }
    return {
        name: files.join(zone, entry) for name, entry in (unprefixed | prefixed).items()
    }


def read_latest_dataset(spark: SparkSession, zone: str) -> Dataset:
    """Read the complete dataset whose name sorts last, ignoring file timestamps. No other dataset is opened."""
    for name, path in sorted(list_datasets(spark, zone).items(), reverse=True):
        if is_complete(spark, path):
            if not has_data(spark, path):
                raise NoDatasetError(f"the dataset {path} has no Parquet file")
            return Dataset(name, read_parquet(spark, path))
        log.warning("Passing over %s, which has no completion marker", path)
    raise NoDatasetError(f"no finished dataset in {zone}")


def select_latest_dataset(df: DataFrame, dataset_col: str) -> Dataset:
    """Select the dataset whose name in ``dataset_col`` sorts last.

    The name is used as a literal filter so Spark can prune other datasets' partitions and row groups.
    """
    name = df.agg(F.max(dataset_col)).first()[0]
    if name is None:
        raise NoDatasetError(f"the table has no value in its column {dataset_col}")
    return Dataset(str(name), df.filter(col(dataset_col) == name))


def publish(
    dataset: Dataset, zone: str, remote: str, row_count: int | None = None
) -> Dataset:
    """Copy a dataset from ``zone`` to a remote zone, replacing any previous copy and writing the success marker last."""
    target = dataset_path(remote, dataset.name)
    files.require_disjoint_paths(dataset.rows.sparkSession, zone, target)
    published = replace_dataset(dataset, remote, row_count)
    log.info("Published %s to %s", dataset.name, target)
    return published


@contextmanager
def optional_copy(what: str, remote: str) -> Iterator[None]:
    """Log remote storage errors instead of raising them, since the stage's primary output is unaffected."""
    try:
        yield
    except (OSError, Py4JJavaError, PySparkException) as error:
        log.error("Could not copy %s to %s: %s", what, remote, error)
