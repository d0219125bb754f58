"""Audits for issues that row-level checks miss: orphaned facts, outliers and distribution drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack, when

from catalogflow.functions.measures import is_finite
from catalogflow.operators.calendar import build_snapshot_calendar
from catalogflow.operators.joins import join_lookup
from catalogflow.operators.ordering import (
    exact_quantiles,
    nearest_rank,
    with_running_totals,
)
from catalogflow.operators.star import members
from catalogflow.sources.tables import FULL_EXPORT, SNAPSHOTS, read_clean
from catalogflow.storage.scratch import pin

# A price is an outlier if it is more than this many interquartile ranges outside its category's quartiles.
IQR_MULTIPLIER = 3
DRIFT_MEASURES = ("currentPrice", "rating")


def fact_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean rows per snapshot whose product, brand or category is missing from the full export."""
    return count_orphans(
        read_clean(spark, data_dir, SNAPSHOTS), read_clean(spark, data_dir, FULL_EXPORT)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the full export whose price passes the range check but is an outlier for its category."""
    return find_price_outliers(read_clean(spark, data_dir, FULL_EXPORT))


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price and rating drift between snapshots to detect broken exports and shop-wide sales."""
    return compute_distribution_drift(read_clean(spark, data_dir, SNAPSHOTS))


def count_orphans(facts_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Count the clean fact rows per snapshot with no match in the dimensions built from ``reference_df``.

    Rows are pre-aggregated by snapshot and member so that hot keys, such as the house brand, don't skew the join.
    """
    product_refs_df = _count_member_references(
        facts_df.select("snapshot", "id"), reference_df.select("id").distinct()
    )
    unpivoted_df = facts_df.unpivot(
        "snapshot", ["brand", "category"], "dimension", "member"
    )
    brand_category_refs_df = _count_member_references(
        unpivoted_df, members(reference_df, "brand", "category")
    )
    is_orphan = col("known").isNull()
    has_id = col("id").isNotNull()
    product_stats_df = product_refs_df.groupBy("snapshot").agg(
        F.sum("count").alias("fact_rows"),
        _count_rows_where(~has_id).alias("null_id_rows"),
        _count_rows_where(has_id & is_orphan).alias("unknown_product_rows"),
        count_if(has_id & is_orphan).alias("unknown_products"),
    )
    brand_category_stats_df = brand_category_refs_df.groupBy("snapshot").agg(
        _count_rows_where(is_orphan & (col("dimension") == "brand")).alias(
            "unknown_brand_rows"
        ),
        _count_rows_where(is_orphan & (col("dimension") == "category")).alias(
            "unknown_category_rows"
        ),
    )
    return product_stats_df.join(brand_category_stats_df, "snapshot")


def find_price_outliers(clean_df: DataFrame) -> DataFrame:
    """Return rows priced more than ``IQR_MULTIPLIER`` interquartile ranges outside their category's exact quartiles.

    Duplicates are included and infinite prices are excluded. ``side`` is ``high`` or ``low``.
    """
    price = col("currentPrice")
    q1 = col("q1")
    q3 = col("q3")
    finite_df = clean_df.filter(is_finite(price))
    quartiles_df = pin(
        exact_quantiles(
            finite_df,
            "currentPrice",
            ["category"],
            {"q1": 0.25, "q3": 0.75},
            nearest_rank,
        )
    )
    is_high = price > q3 + IQR_MULTIPLIER * (q3 - q1)
    is_low = price < q1 - IQR_MULTIPLIER * (q3 - q1)
    side = when(is_high, "high").otherwise("low").alias("side")
    joined_df = join_lookup(
        finite_df.select("id", "brand", "category", price), quartiles_df, ["category"]
    )
    return joined_df.filter(is_high | is_low).select(
        "id", "brand", "category", price, q1, q3, side
    )


def compute_distribution_drift(clean_df: DataFrame) -> DataFrame:
    """Compare each snapshot after the first with its ``previous_snapshot``, returning one row per ``measure``.

    ``distance`` is the exact Kolmogorov-Smirnov distance: the maximum absolute difference between the two
    cumulative distributions. ``row_ratio`` is the ratio of the current to the previous clean row count.
    """
    unpivoted_df = clean_df.unpivot(
        "snapshot", list(DRIFT_MEASURES), "measure", "value"
    )
    counts_df = pin(unpivoted_df.groupBy("snapshot", "measure", "value").count())
    count = col("count")
    zero = lit(0).cast("long")
    # Each snapshot takes part in two comparisons: as the later side, and as the earlier one.
    sides = stack(
        lit(2),
        "previous_snapshot",
        "snapshot",
        zero,
        count,
        "snapshot",
        "next_snapshot",
        count,
        zero,
    )
    group_keys = ["snapshot", "measure", "previous_snapshot"]
    paired_df = (
        counts_df.join(build_snapshot_calendar(counts_df), "snapshot")
        .select(
            "measure",
            "value",
            sides.alias("previous_snapshot", "snapshot", "earlier", "later"),
        )
        .dropna(subset=group_keys)
        .groupBy(*group_keys, "value")
        .agg(F.sum("earlier").alias("earlier"), F.sum("later").alias("later"))
    )
    prev_cdf, cdf = (
        col(f"running_{side}") / col(f"total_{side}") for side in ("earlier", "later")
    )
    return (
        with_running_totals(paired_df, ["earlier", "later"], ["value"], group_keys)
        .groupBy(*group_keys)
        .agg(
            F.max(F.abs(cdf - prev_cdf)).alias("distance"),
            (F.sum("later") / F.sum("earlier")).alias("row_ratio"),
        )
    )


def _count_member_references(df: DataFrame, dim_df: DataFrame) -> DataFrame:
    """Return each distinct row of ``df`` with its ``count`` and a ``known`` flag, null if not found in ``dim_df``."""
    return (
        df.groupBy(*df.columns)
        .count()
        .join(dim_df.withColumn("known", lit(True)), dim_df.columns, "left")
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
