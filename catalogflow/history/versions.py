"""Build SCD Type 2 tables that preserve the history a daily catalogue overwrite would lose."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, struct

from catalogflow.history.prices import get_daily_prices
from catalogflow.operators.survivors import deduplicate_by_key
from catalogflow.sources.tables import SNAPSHOTS, read_clean
from catalogflow.storage.datasets import overwrite
from catalogflow.storage.scratch import new_scratch_path

TRACKED_ATTRIBUTES = ("name", "brand", "category", "size")


def price_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the price history: numbered versions of each product with their validity ranges."""
    return overwrite(
        build_price_versions(read_clean(spark, data_dir, SNAPSHOTS)),
        new_scratch_path(spark, "price_history"),
    )


def dim_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 product dimension, for point-in-time reporting on historical facts."""
    return overwrite(
        build_attribute_versions(read_clean(spark, data_dir, SNAPSHOTS)),
        new_scratch_path(spark, "product_history"),
    )


def build_price_versions(cleaned_df: DataFrame) -> DataFrame:
    """Apply :func:`build_scd2_versions` to each product's minimum ``price`` per snapshot."""
    return build_scd2_versions(get_daily_prices(cleaned_df), ["price"])


def build_attribute_versions(
    cleaned_df: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Deduplicate to one row per product and snapshot, then apply :func:`build_scd2_versions` to its attributes."""
    valid_df = cleaned_df.filter(col("id").isNotNull())
    return build_scd2_versions(
        deduplicate_by_key(valid_df, attributes, ("id", "snapshot")), attributes
    )


def build_scd2_versions(
    daily_df: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions, numbered from 1, from one row per ``id`` and ``snapshot``.

    Any change in the tracked values starts a new version, even a revert; a gap in snapshots does not. A version is
    valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null when ``is_current`` is true.
    """
    window = Window.partitionBy("id").orderBy("snapshot")
    tracked_values = struct(*tracked_columns)
    valid_to = lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    return (
        daily_df.withColumn(
            "changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .withColumn("version", count_if("changed").over(window).cast("int"))
        .groupBy("id", "version", *tracked_columns)
        .agg(F.min("snapshot").alias("valid_from"), count("*").alias("snapshot_count"))
        .withColumns({"valid_to": valid_to, "is_current": valid_to.isNull()})
        .select(
            "id",
            "version",
            *tracked_columns,
            "valid_from",
            "valid_to",
            "is_current",
            "snapshot_count",
        )
    )
