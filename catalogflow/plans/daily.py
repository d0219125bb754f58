"""Daily pipeline: run the stages in order, passing data between them through persisted datasets."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from catalogflow.errors import (
    ConfigurationError,
    NoDatasetError,
    SchemaError,
    ValidationError,
)
from catalogflow.operators.cleaning import clean
from catalogflow.plans.extract import extract
from catalogflow.plans.load import load
from catalogflow.plans.model import model
from catalogflow.plans.transform import transform
from catalogflow.schemas import CLEAN_COLUMNS
from catalogflow.sources.tables import LANDING, table_path
from catalogflow.storage import files
from catalogflow.storage.datasets import read_latest_dataset, create_empty_df
from catalogflow.storage.raw_zone import RAW_RECORDS, RawZone
from catalogflow.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 5 * 60


@dataclass(frozen=True)
class Lake:
    """Data lake paths for a run: the landing directory, the root of the internal zones, and the publish target.

    If ``remote`` is set, the raw datasets are also copied there.
    """

    landing: str
    root: str
    target: str | None = None
    remote: str | None = None

    @property
    def raw(self) -> str:
        return files.join(self.root, "raw")

    @property
    def processed(self) -> str:
        return files.join(self.root, "processed")

    @property
    def model(self) -> str:
        return files.join(self.root, "model")


STAGES: dict[str, Callable[[SparkSession, Lake], object]] = {
    "extract": lambda spark, lake: extract(spark, lake.landing, lake.raw, lake.remote),
    "transform": lambda spark, lake: transform(spark, lake.raw, lake.processed),
    "model": lambda spark, lake: model(spark, lake.processed, lake.model),
    "load": lambda spark, lake: load(spark, lake.processed, lake.target),
}
DAILY_STAGES = ("extract", "transform", "load")


def run_daily(
    spark: SparkSession,
    lake: Lake,
    stages: Sequence[str] = DAILY_STAGES,
    run_id: str | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> list[str]:
    """Run the given stages in pipeline order and return the names of those executed.

    A failed stage is retried once; a second failure aborts the run. With a ``run_id``, such as
    the date, completed stages get a marker file and are skipped on a restart with the same id.
    """
    unknown_stages = sorted(set(stages) - set(STAGES))
    if unknown_stages:
        raise ConfigurationError(
            f"unknown stages {', '.join(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    if "load" in stages and not lake.target:
        raise ConfigurationError("no target location to publish to")
    executed_stages = []
    for name in (name for name in STAGES if name in stages):
        marker_path = run_id and files.join(lake.root, "runs", run_id, f"{name}.done")
        if marker_path and files.exists(spark, marker_path):
            log.info("Run %s has already finished the stage %s", run_id, name)
            continue
        try:
            STAGES[name](spark, lake)
        except Exception as error:
            log.error(
                "The stage %s failed and is tried again in %g seconds: %s",
                name,
                retry_delay,
                error,
            )
            time.sleep(retry_delay)
            STAGES[name](spark, lake)
        if marker_path:
            files.touch(spark, marker_path)
        executed_stages.append(name)
    return executed_stages


def count_zone_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count rows and distinct ids per source in the raw zone and the latest processed and published datasets."""
    df = (
        RawZone(spark, lake.raw).read().select(lit("raw").alias("zone"), "source", "id")
    )
    for zone, zone_path in (("processed", lake.processed), ("published", lake.target)):
        df = df.union(
            _read_latest_rows(spark, zone_path).select(lit(zone), "source", "id")
        )
    return df.groupBy("zone", "source").agg(
        count("*").alias("row_count"), count_distinct("id").alias("product_count")
    )


def create_scratch_lake(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with empty scratch zones that reads the landing files in ``data_dir``."""
    return Lake(
        table_path(data_dir, LANDING),
        new_scratch_path(spark, "lake"),
        new_scratch_path(spark, "published"),
    )


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL on the landing files and return the published rows (empty if the input is rejected)."""
    lake = create_scratch_lake(spark, data_dir)
    try:
        run_daily(spark, lake, retry_delay=0)
    except (NoDatasetError, SchemaError, ValidationError) as error:
        log.error("Nothing was published: %s", error)
    return _read_latest_rows(spark, lake.target).select("source", *CLEAN_COLUMNS)


def _read_latest_rows(spark: SparkSession, zone_path: str) -> DataFrame:
    try:
        return read_latest_dataset(spark, zone_path).rows
    except NoDatasetError:
        return clean(create_empty_df(spark, RAW_RECORDS))
