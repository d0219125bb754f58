"""Category reports on prices, discounts, sales channels, brand concentration and engagement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnan,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from catalogflow.functions.measures import is_finite
from catalogflow.operators.ordering import exact_quantiles
from catalogflow.operators.statistics import spearman
from catalogflow.operators.survivors import get_identified_products
from catalogflow.sources.tables import FULL_EXPORT, read_clean
from catalogflow.storage.scratch import pin

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def category_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's exact price range, percentiles and standard deviation in the full export."""
    return compute_price_distribution(read_clean(spark, data_dir, FULL_EXPORT))


def discount_depth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product share, average price and average rating by category and discount band."""
    return summarize_discount_bands(read_clean(spark, data_dir, FULL_EXPORT))


def channel_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare online-only and exclusive products with the rest of their category."""
    return compare_channels(read_clean(spark, data_dir, FULL_EXPORT))


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's most-reviewed brand and the concentration of reviews across brands."""
    return compute_review_concentration(read_clean(spark, data_dir, FULL_EXPORT))


def engagement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the correlation of favourites with review count, rating and price per category."""
    return compute_favourite_correlations(read_clean(spark, data_dir, FULL_EXPORT))


def compute_price_distribution(cleaned_df: DataFrame) -> DataFrame:
    """Compute min, max, interpolated percentiles and sample standard deviation of finite prices per category."""
    price = col("currentPrice")
    products_df = pin(
        get_identified_products(cleaned_df, "category", "currentPrice")
        .filter(is_finite(price))
        .drop("id")
    )
    percentiles_df = exact_quantiles(
        products_df, "currentPrice", ["category"], PERCENTILES
    )
    stats_df = products_df.groupBy("category").agg(
        count("*").alias("product_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        stddev_samp(price).alias("stddev_price"),
    )
    return stats_df.join(percentiles_df, "category").select(
        "category",
        "product_count",
        "min_price",
        *PERCENTILES,
        "max_price",
        "stddev_price",
    )


def summarize_discount_bands(cleaned_df: DataFrame) -> DataFrame:
    """Compute product count, category share, mean price and mean rating per category and discount ``band``."""
    products_df = get_identified_products(
        cleaned_df, "category", "currentPrice", "rating", "discount_percentage"
    )
    product_count = count("*")
    return products_df.groupBy(
        "category", _discount_band(col("discount_percentage")).alias("band")
    ).agg(
        product_count.alias("product_count"),
        (
            product_count / F.sum(product_count).over(Window.partitionBy("category"))
        ).alias("category_share"),
        avg("currentPrice").alias("avg_price"),
        avg("rating").alias("avg_rating"),
    )


def compare_channels(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate products by category and the two channel flags, grouping null flags separately.

    ``price_index`` is the group's mean price divided by the category's mean price.
    """
    group_columns = ("category", "online_only", "exclusive")
    products_df = get_identified_products(
        cleaned_df, *group_columns, "currentPrice", "rating", "review_density"
    )
    window = Window.partitionBy("category")
    category_avg_price = F.sum(F.sum("currentPrice")).over(window) / F.sum(
        count("*")
    ).over(window)
    return products_df.groupBy(*group_columns).agg(
        count("*").alias("product_count"),
        avg("currentPrice").alias("avg_price"),
        avg("rating").alias("avg_rating"),
        avg("review_density").alias("avg_review_density"),
        try_divide(avg("currentPrice"), category_avg_price).alias("price_index"),
    )


def compute_review_concentration(cleaned_df: DataFrame) -> DataFrame:
    """Compute each category's most-reviewed brand and ``concentration`` (sum of squared brand review shares)."""
    brand_reviews_df = (
        get_identified_products(cleaned_df, "category", "brand", "number_of_reviews")
        .filter(col("number_of_reviews") > 0)
        .groupBy("category", "brand")
        .agg(F.sum("number_of_reviews").alias("reviews"))
    )
    review_count = col("reviews")
    total_reviews = F.sum(review_count)
    return brand_reviews_df.groupBy("category").agg(
        total_reviews.alias("total_reviews"),
        count("*").alias("brand_count"),
        min_by("brand", struct(-review_count, "brand")).alias("top_brand"),
        (F.max(review_count) / total_reviews).alias("top_share"),
        (F.sum(review_count * review_count) / (total_reviews * total_reviews)).alias(
            "concentration"
        ),
    )


def compute_favourite_correlations(cleaned_df: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of favourites with review count, rating and price per category.

    Products without reviews are excluded because their rating is a placeholder.
    """
    metric_columns = {
        "reviews_correlation": "number_of_reviews",
        "rating_correlation": "rating",
        "price_correlation": "currentPrice",
    }
    products_df = get_identified_products(
        cleaned_df, "category", "liked", *metric_columns.values()
    )
    reviewed_df = products_df.filter(
        col("liked").isNotNull() & (col("number_of_reviews") > 0)
    )
    return spearman(reviewed_df, "category", "liked", metric_columns).withColumnRenamed(
        "row_count", "product_count"
    )


def _discount_band(discount: Column) -> Column:
    return (
        when(discount.isNull() | isnan(discount), "unknown")
        .when(discount < 0, "markup")
        .when(discount == 0, "none")
        .when(discount <= 20, "up_to_20")
        .when(discount <= 40, "up_to_40")
        .otherwise("over_40")
    )
