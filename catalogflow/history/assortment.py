"""Assortment churn, snapshot completeness and review growth across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    nullif,
    stack,
    when,
)

from catalogflow.operators.calendar import build_snapshot_calendar
from catalogflow.operators.cleaning import clean
from catalogflow.sources.tables import SNAPSHOTS, read_clean, read_table


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed, new, returning and dropped products per snapshot and brand."""
    return compute_churn(read_table(spark, data_dir, SNAPSHOTS))


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect truncated exports by counting missing products that appear in both adjacent snapshots."""
    return compute_completeness(read_table(spark, data_dir, SNAPSHOTS))


def review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's growth in reviews and favourites, reporting withdrawn reviews separately."""
    return compute_counter_gains(read_clean(spark, data_dir, SNAPSHOTS))


def compute_churn(snapshots: DataFrame) -> DataFrame:
    """Compute listing churn per snapshot and brand from raw rows. Listings are keyed by cleaned brand and id.

    ``listed`` equals the previous snapshot's count, plus ``first_seen`` and ``returned``, minus ``dropped``.
    """
    listings = _listings_with_adjacent_snapshots(clean(snapshots), "brand").join(
        build_snapshot_calendar(snapshots), "snapshot"
    )
    listing_event = (
        when(col("listed_before").isNull(), "first_seen")
        .when(col("listed_before") != col("previous_snapshot"), "returned")
        .otherwise("stayed")
    )
    drop_snapshot = nullif("next_snapshot", "listed_next")
    events = stack(
        lit(2), "snapshot", listing_event, drop_snapshot, lit("dropped")
    ).alias("snapshot", "event")
    counts = [
        count_if(col("event") == event).alias(event)
        for event in ("first_seen", "returned", "dropped")
    ]
    return (
        listings.select("brand", events)
        .filter(col("snapshot").isNotNull())
        .groupBy("snapshot", "brand")
        .agg(count_if(col("event") != "dropped").alias("listed"), *counts)
    )


def compute_completeness(snapshots: DataFrame) -> DataFrame:
    """Count each snapshot's ``expected_products`` (those in both adjacent snapshots) and how many are missing.

    Unlike a row count check, this is not triggered by products that were actually delisted.
    Snapshots with no expected products, such as the first and the last, are omitted.
    """
    listings = _listings_with_adjacent_snapshots(snapshots).join(
        build_snapshot_calendar(snapshots), "snapshot"
    )
    in_both_adjacent = (col("listed_before") == col("previous_snapshot")) & (
        col("listed_next") == col("next_snapshot")
    )
    skips_next = col("listed_next") == col("next_but_one_snapshot")
    present = when(in_both_adjacent, col("snapshot"))
    missing = when(skips_next, col("next_snapshot"))
    return (
        listings.select(
            stack(lit(2), present, lit(False), missing, lit(True)).alias(
                "snapshot", "missing"
            )
        )
        .filter(col("snapshot").isNotNull())
        .groupBy("snapshot")
        .agg(
            count("*").alias("expected_products"),
            count_if("missing").alias("missing_products"),
        )
        .withColumn("missing_share", col("missing_products") / col("expected_products"))
    )


def compute_counter_gains(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate review and favourite deltas for each product with non-null counters in at least two snapshots.

    The source counters are cumulative, so positive deltas between a product's snapshots are gains and
    negative deltas are withdrawals. The maximum value within each snapshot is used.
    """
    counters = (
        cleaned_df.filter(
            col("id").isNotNull()
            & col("number_of_reviews").isNotNull()
            & col("liked").isNotNull()
        )
        .groupBy("id", "snapshot")
        .agg(F.max("number_of_reviews").alias("reviews"), F.max("liked").alias("liked"))
    )
    review_delta = col("reviews") - lag("reviews").over(
        Window.partitionBy("id").orderBy("snapshot")
    )
    return (
        counters.withColumn("rise", review_delta)
        .groupBy("id")
        .agg(
            F.min("snapshot").alias("first_snapshot"),
            F.max("snapshot").alias("last_snapshot"),
            count("*").alias("snapshot_count"),
            F.sum(greatest("rise", lit(0.0))).alias("reviews_gained"),
            F.sum(greatest(-col("rise"), lit(0.0))).alias("reviews_withdrawn"),
            (max_by("liked", "snapshot") - min_by("liked", "snapshot")).alias(
                "liked_change"
            ),
        )
        .filter(col("snapshot_count") > 1)
    )


def _listings_with_adjacent_snapshots(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate listings and add each one's previous (``listed_before``) and next (``listed_next``) snapshot."""
    window = Window.partitionBy("id", *extra_keys).orderBy("snapshot")
    adjacent_cols = {
        "listed_before": lag("snapshot").over(window),
        "listed_next": lead("snapshot").over(window),
    }
    return (
        df.filter(col("id").isNotNull())
        .select("id", *extra_keys, "snapshot")
        .distinct()
        .withColumns(adjacent_cols)
    )
