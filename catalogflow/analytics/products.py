"""Product-level rankings and detail reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    size,
    try_divide,
    when,
)

from catalogflow.functions.measures import is_valid_price
from catalogflow.functions.sizes import parse_quantities
from catalogflow.functions.text import split_distinct
from catalogflow.operators.joins import join_lookup
from catalogflow.operators.ordering import with_running_totals, value_positions
from catalogflow.operators.survivors import get_identified_products
from catalogflow.sources.tables import (
    FULL_EXPORT,
    OUTLET_EXPORT,
    UNTYPED_EXPORT,
    read_clean,
    read_table,
)
from catalogflow.storage.scratch import pin

TOP_PRODUCTS = 10
MIN_REVIEWS = 20

PRICE_SOURCES = {"raw": FULL_EXPORT, "untyped": UNTYPED_EXPORT, "outlet": OUTLET_EXPORT}


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated products per category among those with at least 20 reviews."""
    return get_top_rated(read_clean(spark, data_dir, FULL_EXPORT))


def liked_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by favourites and flag the top products that account for 80% of the total."""
    return rank_by_favourites(read_clean(spark, data_dir, FULL_EXPORT))


def size_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pack count and amounts from each raw row's size text, which ``size_value`` misrepresents."""
    return (
        read_table(spark, data_dir, FULL_EXPORT)
        .select("id", "size")
        .withColumns(parse_quantities(col("size")))
    )


def unit_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products within their category by price per millilitre, falling back to price per gram."""
    return rank_by_unit_price(read_clean(spark, data_dir, FULL_EXPORT))


def product_option_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a bridge table for the star schema with one row per product and shade option."""
    return build_option_bridge(read_clean(spark, data_dir, FULL_EXPORT))


def source_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's price across the full, untyped and outlet exports."""
    return compare_prices(
        {
            source: read_clean(spark, data_dir, table)
            for source, table in PRICE_SOURCES.items()
        }
    )


def get_top_rated(
    cleaned_df: DataFrame, top_n: int = TOP_PRODUCTS, min_reviews: int = MIN_REVIEWS
) -> DataFrame:
    """Return the ``top_n`` products per category by rating, breaking ties by review count, then id.

    Spark applies the limit in each task before the shuffle, so a large category does not cause skew.
    """
    detail_columns = ("brand", "rating", "number_of_reviews", "currentPrice")
    rank_window = Window.partitionBy("category").orderBy(
        desc("rating"), desc("number_of_reviews"), "id"
    )
    return (
        get_identified_products(cleaned_df, "category", "name", *detail_columns)
        .filter(col("number_of_reviews") >= min_reviews)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "category",
            "position",
            col("id").alias("product_id"),
            col("name").alias("product_name"),
            *detail_columns,
        )
    )


def rank_by_favourites(cleaned_df: DataFrame) -> DataFrame:
    """Rank products with at least one favourite, adding ``position`` and ``cumulative_share`` of all favourites.

    ``in_core`` is true up to and including the product at which the cumulative share reaches 80%.
    """
    products_df = get_identified_products(cleaned_df, "brand", "liked").filter(
        col("liked") > 0
    )
    ranked_df = with_running_totals(
        products_df.withColumn("products", lit(1)),
        ["products", "liked"],
        [desc("liked"), "id"],
    )
    running_liked = col("running_liked")
    total_liked = col("total_liked")
    return ranked_df.select(
        col("id").alias("product_id"),
        "brand",
        "liked",
        col("running_products").alias("position"),
        (running_liked / total_liked).alias("cumulative_share"),
        (5 * (running_liked - col("liked")) < 4 * total_liked).alias("in_core"),
    )


def rank_by_unit_price(cleaned_df: DataFrame) -> DataFrame:
    """Compute each product's ``unit_price`` and ``price_rank`` within its category and unit, cheapest first.

    Equal unit prices share a rank. Products sized only in ounces are not comparable and are excluded.
    """
    sizes_df = get_identified_products(
        cleaned_df, "category", "size", "currentPrice"
    ).withColumns(parse_quantities(col("size")))
    total_amount = col("pack_count") * coalesce("millilitres", "grams")
    unit_prices_df = sizes_df.filter(col("currentPrice") > 0).select(
        col("id").alias("product_id"),
        "category",
        when(col("millilitres").isNotNull(), "ml").otherwise("g").alias("unit"),
        total_amount.alias("total_amount"),
        try_divide("currentPrice", total_amount).alias("unit_price"),
    )
    valid_df = pin(unit_prices_df).filter(col("total_amount") > 0)
    positions_df = value_positions(valid_df, "unit_price", ["category", "unit"])
    ranked_df = join_lookup(valid_df, positions_df, ["category", "unit", "unit_price"])
    return ranked_df.select(
        *valid_df.columns, col("first_position").alias("price_rank")
    )


def build_option_bridge(cleaned_df: DataFrame) -> DataFrame:
    """Explode each product's distinct shades, with their page ``position`` and the product's ``option_count``."""
    products_df = get_identified_products(cleaned_df, "options").withColumn(
        "shades", split_distinct(col("options"), "|")
    )
    options_df = products_df.withColumn("option_count", size("shades")).select(
        "id", "option_count", posexplode("shades").alias("index", "option_name")
    )
    return options_df.select(
        col("id").alias("product_id"),
        (col("index") + 1).alias("position"),
        "option_name",
        "option_count",
    )


def compare_prices(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the minimum valid price in each cleaned export for products priced in at least two of them.

    ``cheapest_source`` is the export with the lowest price; ties go to the first one in ``exports``.
    """
    source_dfs = (
        df.select("id", "currentPrice", lit(source).alias("source"))
        for source, df in exports.items()
    )
    min_price_aggs = [
        F.min(when(col("source") == source, col("currentPrice"))).alias(
            f"{source}_price"
        )
        for source in exports
    ]
    prices = {source: col(f"{source}_price") for source in exports}
    min_price = least(*prices.values())
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .filter(col("id").isNotNull() & is_valid_price(col("currentPrice")))
        .groupBy("id")
        .agg(*min_price_aggs)
        .filter(sum(price.isNotNull().cast("int") for price in prices.values()) >= 2)
        .withColumn("price_gap", greatest(*prices.values()) - min_price)
        .withColumn(
            "cheapest_source",
            coalesce(
                *(when(price == min_price, name) for name, price in prices.items())
            ),
        )
    )
