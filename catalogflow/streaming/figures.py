"""Incremental aggregations over the snapshot stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, when, window, year

from catalogflow.functions.dates import utc_date
from catalogflow.functions.measures import exceeds
from catalogflow.operators.cleaning import clean, conform, has_required_values
from catalogflow.operators.expectations import RANGE_CHECKS, passes_checks
from catalogflow.sources.tables import SNAPSHOTS, table_path
from catalogflow.storage.scratch import new_scratch_path
from catalogflow.streaming.job import UpsertJob


class DailyBrandStats(UpsertJob):
    """Aggregates listings, prices and ratings by brand and UTC capture date. Averages are derived from stored sums."""

    def prepare(self, df: DataFrame) -> DataFrame:
        discount_flag = when(exceeds(col("discount_percentage"), 0), 1).otherwise(0)
        timestamped_df = clean(df).filter(col("captured_at").isNotNull())
        return timestamped_df.select(
            utc_date(col("captured_at")).alias("capture_date"),
            "brand",
            lit(1).cast("long").alias("row_count"),
            discount_flag.cast("long").alias("discounted_rows"),
            *(
                col("currentPrice").alias(name)
                for name in ("min_price", "max_price", "price_sum")
            ),
            col("rating").alias("rating_sum"),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        sum_aggs = [
            F.sum(name).alias(name)
            for name in ("row_count", "discounted_rows", "price_sum", "rating_sum")
        ]
        min_max_aggs = [
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        ]
        return (
            df.groupBy("capture_date", "brand")
            .agg(*sum_aggs, *min_max_aggs)
            .select(*df.columns)
        )

    def partition(self) -> Column:
        return trunc("capture_date", "week")

    def read(self) -> DataFrame:
        avg_cols = {
            f"avg_{name}": col(f"{name}_sum") / col("row_count")
            for name in ("price", "rating")
        }
        return super().read().withColumns(avg_cols).drop("price_sum", "rating_sum")


class QualityMonitor(UpsertJob):
    """Counts raw, dropped and invalid rows in six-hour windows that slide every hour.

    The table stores one row per arrival hour, so each input row is aggregated once rather than once per window.
    """

    WINDOW, STEP = "6 hours", "1 hour"
    COUNTS = ("raw_rows", "dropped_rows", "invalid_rows")

    def prepare(self, df: DataFrame) -> DataFrame:
        is_complete = has_required_values()
        conditions = (
            lit(True),
            ~is_complete,
            is_complete & ~passes_checks(tuple(RANGE_CHECKS.values())),
        )
        return conform(df).select(
            window("landed_at", self.STEP)["start"].alias("hour"),
            *(
                condition.cast("long").alias(name)
                for name, condition in zip(self.COUNTS, conditions)
            ),
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("hour").agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )

    def partition(self) -> Column:
        return year(utc_date(col("hour")))

    def read(self) -> DataFrame:
        by_window = (
            super()
            .read()
            .groupBy(
                window("hour", self.WINDOW, self.STEP)["start"].alias("window_start")
            )
        )
        counts_df = by_window.agg(*(F.sum(name).alias(name) for name in self.COUNTS))
        return counts_df.withColumn("alert", col("invalid_rows") > 0)


def stream_daily_brand_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the snapshot stream into daily brand statistics. Late rows count towards their capture date."""
    return DailyBrandStats(spark, new_scratch_path(spark, "stream")).run(
        table_path(data_dir, SNAPSHOTS)
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor snapshot data quality in sliding windows, setting ``alert`` where the quality gate would fail."""
    return QualityMonitor(spark, new_scratch_path(spark, "stream")).run(
        table_path(data_dir, SNAPSHOTS)
    )
