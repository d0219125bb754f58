"""Metrics over the full snapshot history, using sketches and aggregates whose size does not grow with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from catalogflow.functions.text import has_ingredients, parse_ingredients
from catalogflow.sources.tables import SNAPSHOTS, read_clean, read_table
from catalogflow.storage.datasets import replace_snapshots
from catalogflow.storage.scratch import pin, new_scratch_path

# HyperLogLog with 2**14 buckets: 16 KB at most, and a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

MIN_FREQUENCY_PERCENT = 2


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-snapshot and cumulative distinct product counts per category, within about 2%."""
    cleaned_df = read_clean(spark, data_dir, SNAPSHOTS)
    return products_to_date(
        store_product_sketches(cleaned_df, new_scratch_path(spark, "sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's price quantiles across all snapshots, with at most 0.1% rank error."""
    return estimate_brand_price_quantiles(read_clean(spark, data_dir, SNAPSHOTS))


def approx_common_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingredients that appear in at least 2% of the raw snapshot rows with ingredients."""
    return find_common_ingredients(read_table(spark, data_dir, SNAPSHOTS))


def store_product_sketches(cleaned_df: DataFrame, path: str) -> DataFrame:
    """Store a mergeable HyperLogLog sketch of the ids per snapshot and category, and return all stored sketches.

    Only snapshots present in the input are overwritten, so a daily run can pass just the new one.
    """
    sketches_df = (
        cleaned_df.filter(col("id").isNotNull())
        .groupBy("snapshot", "category")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", SKETCH_LG_CONFIG_K).alias("ids"),
        )
    )
    return replace_snapshots(sketches_df, path)


def products_to_date(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct product counts from one sketch per category and day."""
    cumulative_window = Window.partitionBy("category").orderBy("snapshot")
    return sketches_df.select(
        "snapshot",
        "category",
        "row_count",
        hll_sketch_estimate("ids").alias("products"),
        hll_sketch_estimate(hll_union_agg("ids").over(cumulative_window)).alias(
            "products_to_date"
        ),
    )


def estimate_brand_price_quantiles(cleaned_df: DataFrame) -> DataFrame:
    """Return each brand's exact ``row_count`` and approximate ``QUANTILES``, which are always observed prices.

    Tasks shuffle quantile summaries rather than prices, so the large house brand does not cause skew.
    """
    estimates = percentile_approx(
        "currentPrice", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return cleaned_df.groupBy("brand").agg(
        count("*").alias("row_count"), *quantile_columns
    )


def find_common_ingredients(
    df: DataFrame, min_percent: float = MIN_FREQUENCY_PERCENT
) -> DataFrame:
    """Return each ``ingredient`` found in at least ``min_percent`` of the rows with ingredients, with its row count.

    Each task keeps one counter per ingredient. Ingredient cardinality is low relative to the size
    of the history, so this is cheaper than a sketch and the counts are exact.
    """
    filtered_df = df.filter(has_ingredients(col("ingredients")))
    # Ingredient names are never empty, so an empty-string sentinel counts the total rows in the same pass.
    ingredient = explode(array_append(parse_ingredients(col("ingredients")), "")).alias(
        "ingredient"
    )
    counts_df = pin(
        filtered_df.select(ingredient)
        .groupBy("ingredient")
        .agg(count("*").alias("estimated_rows"))
    )
    is_total = col("ingredient") == ""
    total_rows = counts_df.filter(is_total).select("estimated_rows").scalar()
    return counts_df.filter(
        ~is_total & (col("estimated_rows") * 100 >= total_rows * min_percent)
    )
