"""Performance reports for brands and marketing labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    lit,
    lower,
    when,
    zeroifnull,
)

from catalogflow.functions.measures import exceeds
from catalogflow.functions.text import split_distinct
from catalogflow.operators.survivors import get_identified_products
from catalogflow.sources.tables import FULL_EXPORT, SNAPSHOTS, read_clean

# Cube aggregation levels, indexed by Spark's grouping id for (brand, category).
_LEVELS = ["brand_category", "brand", "category", "total"]


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product, price, discount, review and favourite metrics per brand in the full export."""
    return build_brand_scorecard(read_clean(spark, data_dir, FULL_EXPORT))


def brand_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dashboard metrics across all snapshots by brand, by category, by both and overall."""
    return build_brand_category_cube(read_clean(spark, data_dir, SNAPSHOTS))


def marketing_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usage counts and average price, rating and favourites for each marketing label."""
    return summarize_marketing_labels(read_clean(spark, data_dir, FULL_EXPORT))


def build_brand_scorecard(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated products into one row per brand.

    ``weighted_rating`` is weighted by review count, and is null if the brand has no reviews.
    """
    products_df = get_identified_products(
        cleaned_df,
        "brand",
        "category",
        "currentPrice",
        "discount_percentage",
        "rating",
        "number_of_reviews",
        "liked",
    )
    review_count = when(col("number_of_reviews") > 0, col("number_of_reviews"))
    return products_df.groupBy("brand").agg(
        count("*").alias("product_count"),
        count_distinct("category").alias("category_count"),
        avg("currentPrice").alias("avg_price"),
        count_if(exceeds(col("discount_percentage"), 0)).alias("discounted_products"),
        zeroifnull(F.sum("number_of_reviews")).alias("total_reviews"),
        zeroifnull(F.sum("liked")).alias("total_liked"),
        (F.sum(col("rating") * review_count) / F.sum(review_count)).alias(
            "weighted_rating"
        ),
    )


def build_brand_category_cube(cleaned_df: DataFrame) -> DataFrame:
    """Compute row count, exact distinct product count, mean price and mean rating at each cube ``level``.

    Rows are pre-aggregated by brand, category and product so the cube does not expand every
    daily row. Dimensions that a level does not group by are null.
    """
    product_totals_df = cleaned_df.groupBy("brand", "category", "id").agg(
        count("*").alias("rows"),
        F.sum("currentPrice").alias("prices"),
        F.sum("rating").alias("ratings"),
    )
    cube_df = product_totals_df.cube("brand", "category").agg(
        lit(_LEVELS)[grouping_id().cast("int")].alias("level"),
        F.sum("rows").alias("row_count"),
        count_distinct("id").alias("product_count"),
        (F.sum("prices") / F.sum("rows")).alias("avg_price"),
        (F.sum("ratings") / F.sum("rows")).alias("avg_rating"),
    )
    return cube_df.select(
        "level",
        "brand",
        "category",
        "row_count",
        "product_count",
        "avg_price",
        "avg_rating",
    )


def summarize_marketing_labels(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate products by lower-cased marketing ``label``, counting each product once per label."""
    products_df = get_identified_products(
        cleaned_df, "brand", "currentPrice", "rating", "liked", "MarketingFlags_content"
    )
    return (
        products_df.withColumn(
            "label", explode(split_distinct(lower("MarketingFlags_content"), ";"))
        )
        .groupBy("label")
        .agg(
            count("*").alias("product_count"),
            count_distinct("brand").alias("brand_count"),
            avg("currentPrice").alias("avg_price"),
            avg("rating").alias("avg_rating"),
            avg("liked").alias("avg_liked"),
        )
    )
