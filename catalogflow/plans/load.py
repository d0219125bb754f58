"""Load: publish the latest processed dataset to the remote store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from catalogflow.errors import ConfigurationError, NoDatasetError
from catalogflow.operators.cleaning import clean
from catalogflow.schemas import CLEAN_COLUMNS
from catalogflow.sources.tables import SNAPSHOTS, read_table
from catalogflow.storage.datasets import (
    Dataset,
    dataset_path,
    read_latest_dataset,
    select_latest_dataset,
    overwrite,
    publish,
)
from catalogflow.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


def load(spark: SparkSession, processed: str, target: str | None) -> Dataset:
    """Copy the latest complete processed dataset (by name) to ``target`` in full.

    The target can be any location Spark can write to; credentials come from the cluster configuration.
    """
    if not target:
        raise ConfigurationError("no target location to publish to")
    return publish(read_latest_dataset(spark, processed), processed, target)


def load_latest_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write and publish the latest snapshot without validation, and return the published rows."""
    snapshots_df = read_table(spark, data_dir, SNAPSHOTS)
    columns = ("snapshot", *CLEAN_COLUMNS)
    try:
        latest = select_latest_dataset(snapshots_df, "snapshot")
    except NoDatasetError as error:
        log.error("Nothing was published: %s", error)
        return clean(snapshots_df).select(*columns)
    processed_path = new_scratch_path(spark, "processed")
    overwrite(
        clean(latest.rows).select(*columns), dataset_path(processed_path, latest.name)
    )
    return load(spark, processed_path, new_scratch_path(spark, "published")).rows
