"""Backfill: reprocess the full snapshot history, validating each snapshot independently."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit
from pyspark.sql.types import StringType, StructField, StructType

from catalogflow.operators.calendar import list_snapshot_names
from catalogflow.operators.cleaning import clean, conform, enrich, has_required_values
from catalogflow.operators.expectations import summarize
from catalogflow.plans.transform import PROCESSED_PREFIX
from catalogflow.sources.tables import SNAPSHOTS, read_table
from catalogflow.storage import files
from catalogflow.storage.datasets import (
    DATASET_COLUMN,
    MAX_OPEN_DATASETS,
    dataset_path,
    is_complete,
    overwrite_datasets,
    read_or_empty,
    replace_snapshots,
)
from catalogflow.storage.scratch import pin, new_scratch_path

log = logging.getLogger(__name__)

SNAPSHOTS_PER_WRITE = MAX_OPEN_DATASETS


def backfill(
    snapshots: DataFrame, processed: str, per_write: int = SNAPSHOTS_PER_WRITE
) -> DataFrame:
    """Write each snapshot that passes validation as the dataset a daily run would have produced.

    All snapshots are validated in one aggregation and written in batches of ``per_write``, so an interruption
    loses at most one batch. Snapshots that already have a complete dataset are skipped. Returns the validation
    results per snapshot, which are also saved under ``_checked`` in the processed zone alongside earlier results.
    """
    spark = snapshots.sparkSession
    results = pin(
        summarize(
            enrich(conform(snapshots)), by=["snapshot"], only=has_required_values()
        )
    )
    replace_snapshots(results, files.join(processed, "_checked", "snapshots"))
    is_valid = col("failed_checks") == 0
    for name in list_snapshot_names(results.filter(~is_valid)):
        log.error("The snapshot %s failed its checks and is not stored", name)

    pending = [
        name
        for name in list_snapshot_names(results.filter(is_valid))
        if not is_complete(spark, dataset_path(processed, PROCESSED_PREFIX + name))
    ]
    for start in range(0, len(pending), per_write):
        batch_names = pending[start : start + per_write]
        batch_df = clean(snapshots.filter(col("snapshot").isin(batch_names)))
        batch_df = batch_df.withColumn(
            DATASET_COLUMN, concat(lit(PROCESSED_PREFIX), "snapshot")
        )
        overwrite_datasets(
            batch_df, processed, [PROCESSED_PREFIX + name for name in batch_names]
        )
    return results


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all snapshots, skipping those that fail validation, and return row counts per snapshot."""
    processed = new_scratch_path(spark, "processed")
    results = backfill(read_table(spark, data_dir, SNAPSHOTS), processed)
    stored_df = read_or_empty(
        spark, processed, StructType([StructField("snapshot", StringType())])
    )
    return results.join(
        stored_df.groupBy("snapshot").count(), "snapshot", "left"
    ).select(
        "snapshot",
        col("row_count").alias("raw_rows"),
        col("checked_rows").alias("clean_rows"),
        "failed_checks",
        coalesce("count", lit(0)).alias("stored_rows"),
    )
