"""Reports on ingredient usage and frequent ingredient itemsets."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    count_distinct,
    count_if,
    lit,
    size,
)

from catalogflow.functions.text import has_ingredients
from catalogflow.operators.formulas import explode_ingredients, build_product_formulas
from catalogflow.operators.itemsets import frequent_sets
from catalogflow.sources.tables import FULL_EXPORT, read_table
from catalogflow.storage.scratch import pin

# A frequent itemset must meet both the percentage and the product count threshold.
MIN_SUPPORT_PERCENT = 2
MIN_SUPPORT_COUNT = 20
MAX_ITEMSET_SIZE = 4


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products that contain each ingredient and those that list it first."""
    return count_ingredient_usage(read_table(spark, data_dir, FULL_EXPORT))


def frequent_ingredient_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all sets of two to four ingredients with a support of at least 2% and at least 20 products."""
    return find_frequent_itemsets(read_table(spark, data_dir, FULL_EXPORT))


def count_ingredient_usage(export_df: DataFrame) -> DataFrame:
    """Count products per ingredient, using all of a product's rows, including those that cleaning would drop.

    ``product_share`` is relative to the products with at least one ingredient.
    """
    total_products = (
        export_df.filter(has_ingredients(col("ingredients")))
        .agg(count_distinct("id"))
        .scalar()
    )
    return (
        explode_ingredients(export_df)
        .groupBy("id", "ingredient")
        .agg(F.min("index").alias("earliest"))
        .groupBy("ingredient")
        .agg(
            F.count("*").alias("product_count"),
            count_if(col("earliest") == 0).alias("lead_count"),
        )
        .select(
            "ingredient",
            "product_count",
            (col("product_count") / total_products).alias("product_share"),
            "lead_count",
        )
    )


def find_frequent_itemsets(export_df: DataFrame) -> DataFrame:
    """Return one row per frequent ``ingredient_set``, with the exact number of products that contain it.

    ``lift`` is the observed support divided by the support expected if the ingredients were independent.
    Products with the same formula are collapsed into one basket, weighted by product count.
    """
    grouped_formulas = build_product_formulas(export_df).groupBy(
        col("formula").alias("items")
    )
    baskets_df = pin(
        grouped_formulas.agg(F.min("id").alias("basket"), F.count("*").alias("weight"))
    )
    total_products = baskets_df.agg(F.sum("weight")).first()[0] or 1
    min_support = max(
        MIN_SUPPORT_COUNT, math.ceil(total_products * MIN_SUPPORT_PERCENT / 100)
    )
    expected_support = aggregate(
        "item_counts", lit(1.0), lambda acc, count: acc * (count / total_products)
    )
    return frequent_sets(baskets_df, min_support, MAX_ITEMSET_SIZE).select(
        array_join("items", ",").alias("ingredient_set"),
        size("items").alias("set_size"),
        col("count").alias("product_count"),
        (col("count") / total_products / expected_support).alias("lift"),
    )
