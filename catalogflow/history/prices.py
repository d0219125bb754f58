"""Daily price changes, discount checks and category price indices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    exp,
    inline,
    lag,
    lead,
    lit,
    log,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from catalogflow.functions.dates import utc_date
from catalogflow.functions.measures import exceeds, is_valid_price
from catalogflow.operators.calendar import build_snapshot_calendar
from catalogflow.operators.cleaning import clean
from catalogflow.sources.tables import SNAPSHOTS, read_clean, read_table

LOOKBACK_DAYS = 7


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full daily snapshots into a change feed of added, removed and repriced products."""
    return build_change_feed(read_table(spark, data_dir, SNAPSHOTS))


def lowest_prior_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each advertised discount with the product's lowest price in the previous seven days."""
    return check_discounts(read_clean(spark, data_dir, SNAPSHOTS))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's price index over time, unaffected by assortment changes."""
    return price_index(read_clean(spark, data_dir, SNAPSHOTS))


def get_daily_prices(cleaned_df: DataFrame) -> DataFrame:
    """Return the minimum ``price`` per product and snapshot, excluding null ids."""
    valid_df = cleaned_df.filter(col("id").isNotNull())
    return valid_df.groupBy("id", "snapshot").agg(F.min("currentPrice").alias("price"))


def build_change_feed(snapshots: DataFrame) -> DataFrame:
    """Clean raw snapshots and emit a row whenever a product's minimum price differs from the previous snapshot.

    Applying a snapshot's changes to the previous snapshot's prices reconstructs its own prices.
    """
    window = Window.partitionBy("id").orderBy("snapshot")
    prev_snapshot = col("previous_snapshot")
    current_snapshot = col("snapshot")
    next_snapshot = col("next_snapshot")
    listings = (
        get_daily_prices(clean(snapshots))
        .withColumn("listed_before", lag(struct("snapshot", "price")).over(window))
        .withColumn("listed_next", lead(current_snapshot).over(window))
        .join(build_snapshot_calendar(snapshots), "snapshot")
    )
    prev_price = when(
        col("listed_before.snapshot") == prev_snapshot, col("listed_before.price")
    )
    # Each listing yields a candidate upsert, plus a removal if the product is missing from the next snapshot.
    upsert = _step(prev_snapshot, current_snapshot, prev_price, col("price"))
    removal = _step(
        current_snapshot, next_snapshot, col("price"), lit(None).cast("double")
    )
    events = inline(
        array(upsert, when(~col("listed_next").eqNullSafe(next_snapshot), removal))
    )
    old_price = col("old_price")
    new_price = col("new_price")
    change_type = (
        when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .otherwise("repriced")
    )
    return (
        listings.select("id", events)
        .filter(
            prev_snapshot.isNotNull()
            & current_snapshot.isNotNull()
            & ~old_price.eqNullSafe(new_price)
        )
        .select(
            current_snapshot,
            "id",
            prev_snapshot,
            change_type.alias("change"),
            old_price,
            new_price,
        )
    )


def check_discounts(
    cleaned_df: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return one row per product and UTC date on which any row is priced below its original price.

    ``undercuts`` is true if the day's minimum price is below the minimum of the previous ``lookback_days``
    calendar days, discounted or not. It is null if the product was not captured in that period.
    """
    price = col("currentPrice")
    daily_prices = (
        cleaned_df.filter(
            col("id").isNotNull() & col("captured_at").isNotNull() & (price > 0)
        )
        .groupBy("id", utc_date(col("captured_at")).alias("capture_date"))
        .agg(
            F.min(price).alias("day_price"),
            bool_or(exceeds(col("originalPrice"), price)).alias("advertised"),
        )
    )
    lookback_window = (
        Window.partitionBy("id")
        .orderBy(unix_date("capture_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        daily_prices.withColumn("prior_low", F.min("day_price").over(lookback_window))
        .filter("advertised")
        .withColumn("undercuts", col("day_price") < col("prior_low"))
        .drop("advertised")
    )


def price_index(cleaned_df: DataFrame) -> DataFrame:
    """Compute a chained Jevons ``price_index`` (base 100) per category and snapshot.

    Each link is the geometric mean of the price ratios of the ``matched_products``: those with a valid price
    in the category in both the current and previous snapshots. With no matches, the index carries forward.
    """
    valid_df = cleaned_df.filter(
        col("id").isNotNull() & is_valid_price(col("currentPrice"))
    )
    log_prices = valid_df.groupBy("id", "category", "snapshot").agg(
        log(F.min("currentPrice")).alias("log_price")
    )
    window = Window.partitionBy("id", "category").orderBy("snapshot")
    log_ratios = log_prices.withColumns(
        {
            "listed_before": lag("snapshot").over(window),
            "log_ratio": col("log_price") - lag("log_price").over(window),
        }
    )
    matched_log_ratio = when(
        col("listed_before") == col("previous_snapshot"), col("log_ratio")
    )
    log_index = F.sum(zeroifnull(avg(matched_log_ratio))).over(
        Window.partitionBy("category").orderBy("snapshot")
    )
    return (
        log_ratios.join(build_snapshot_calendar(valid_df), "snapshot")
        .groupBy("category", "snapshot")
        .agg(
            count(matched_log_ratio).alias("matched_products"),
            (100 * exp(log_index)).alias("price_index"),
        )
    )


def _step(
    prev_snapshot: Column, snapshot: Column, old_price: Column, new_price: Column
) -> Column:
    return struct(
        prev_snapshot.alias("previous_snapshot"),
        snapshot.alias("snapshot"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
    )
