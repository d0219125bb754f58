"""Transform: clean the latest raw dataset and write it only if all data quality checks pass."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from catalogflow.errors import NoDatasetError, ValidationError
from catalogflow.operators.cleaning import clean
from catalogflow.operators.expectations import require
from catalogflow.schemas import CLEAN_COLUMNS
from catalogflow.sources.tables import (
    FULL_EXPORT,
    SNAPSHOTS,
    UNTYPED_EXPORT,
    read_clean,
    table_path,
)
from catalogflow.storage import files
from catalogflow.storage.datasets import (
    Dataset,
    dataset_path,
    read_latest_dataset,
    select_latest_dataset,
    optional_copy,
    publish,
    read_or_empty,
    read_parquet,
    replace_dataset,
)
from catalogflow.storage.raw_zone import RawZone
from catalogflow.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

PROCESSED_PREFIX = "processed_"


def transform(
    spark: SparkSession,
    raw: str,
    processed: str,
    remote: str | None = None,
    name_column: str | None = None,
) -> Dataset:
    """Clean and validate the latest raw dataset (by name), and write it as ``processed_<name>``.

    ``raw`` is a directory of datasets or, with ``name_column``, a single table in which that column identifies
    each row's dataset. A missing required column raises ``SchemaError`` and a failed check ``ValidationError``.
    These errors, like a failed write, leave the output unchanged. A failed remote copy is logged, not raised.
    """
    files.require_disjoint_paths(spark, raw, processed, remote)
    latest = read_latest_raw(spark, raw, name_column)
    log.info(
        "Transforming %s, which has the schema\n%s",
        latest.name,
        latest.rows.schema.treeString(),
    )
    name = PROCESSED_PREFIX + latest.name
    stored, _ = store_if_valid(Dataset(name, clean(latest.rows)), processed)
    if remote:
        with optional_copy(name, remote):
            publish(stored, processed, remote)
    else:
        log.warning("No remote folder given; %s stays in %s only", name, processed)
    return stored


def read_latest_raw(
    spark: SparkSession, raw: str, name_column: str | None = None
) -> Dataset:
    """Read the latest raw dataset (by name) from a single table, a ``RawZone`` or a directory of datasets."""
    if name_column:
        return select_latest_dataset(read_parquet(spark, raw), name_column)
    zone = RawZone(spark, raw)
    return zone.latest() if zone.has_manifest() else read_latest_dataset(spark, raw)


def store_if_valid(dataset: Dataset, zone_path: str) -> tuple[Dataset, list[Row]]:
    """Validate all rows, overwrite the dataset in the zone, and return the stored dataset and validation report.

    Validation runs first and reads only the five columns it needs, so a rejected dataset is never written.
    """
    report = require(dataset.rows)
    stored = replace_dataset(dataset, zone_path)
    row_count = report[0].element_count
    log.log(
        logging.INFO if row_count else logging.WARNING,
        "Stored %d rows as %s in %s",
        row_count,
        stored.name,
        zone_path,
    )
    return stored, report


def transform_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and write the latest snapshot, and return the stored rows (empty if validation fails)."""
    processed_path = new_scratch_path(spark, "processed")
    try:
        stored_df = transform(
            spark,
            table_path(data_dir, SNAPSHOTS),
            processed_path,
            name_column="snapshot",
        ).rows
    except (NoDatasetError, ValidationError) as error:
        log.error("Nothing was stored: %s", error)
        stored_df = read_clean(spark, data_dir, SNAPSHOTS).limit(0)
    return stored_df.select("snapshot", *CLEAN_COLUMNS)


def gated_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to overwrite one dataset with the full export, then the untyped export, and report on each attempt.

    An export that fails validation is rejected, leaving the last valid data in place.
    """
    zone_path = new_scratch_path(spark, "processed")
    name = "catalog"
    attempt_dfs = []
    for attempt, table in enumerate((FULL_EXPORT, UNTYPED_EXPORT), start=1):
        cleaned_df = read_clean(spark, data_dir, table)
        try:
            _, report = store_if_valid(Dataset(name, cleaned_df), zone_path)
        except ValidationError as error:
            report = error.report
        failed_checks = sum(not check.success for check in report)
        stored_count = read_or_empty(
            spark, dataset_path(zone_path, name), cleaned_df.schema
        ).count()
        attempt_dfs.append(
            spark.range(1, numPartitions=1).select(
                lit(attempt).alias("attempt"),
                lit(table).alias("source_table"),
                lit(report[0].element_count).cast("long").alias("clean_rows"),
                lit(failed_checks).cast("long").alias("failed_checks"),
                lit(failed_checks == 0).alias("written"),
                lit(stored_count).cast("long").alias("stored_rows"),
            )
        )
    return reduce(DataFrame.unionByName, attempt_dfs)
