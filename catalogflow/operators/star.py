"""Build the star schema's dimension and fact tables from cleaned catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from catalogflow.operators.joins import join_lookup
from catalogflow.operators.ordering import assign_dense_keys
from catalogflow.operators.survivors import deduplicate_by_key

PRODUCT_ATTRIBUTES = (
    "size_value",
    "size_unit",
    "currentPrice",
    "originalPrice",
    "discount_percentage",
)
REVIEW_MEASURES = ("rating", "number_of_reviews", "liked", "review_density")


def members(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Unpivot string columns into distinct ``dimension`` (column name) and ``member`` (value) pairs, keeping nulls."""
    return cleaned.unpivot([], list(columns), "dimension", "member").distinct()


def lookup_dimension(cleaned: DataFrame, column: str) -> DataFrame:
    """Build a dimension of distinct ``<column>_name`` values with a 0-based ``<column>_id`` key in name order."""
    names = cleaned.select(col(column).alias(f"{column}_name")).distinct()
    return assign_dense_keys(names, f"{column}_id", [f"{column}_name"])


def with_dimension_key(df: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """Add ``<column>_id`` from a lookup dimension. Null or unmatched values get a null key.

    Dimensions grow with the product range, so only small ones are broadcast. Larger ones use salting for skewed keys.
    """
    return join_lookup(
        df, dimension.withColumnRenamed(f"{column}_name", column), [column], "left"
    )


def build_product_dimension(
    cleaned: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return one row per id with its brand and category keys, deduplicating before the joins."""
    products = deduplicate_by_key(
        cleaned, ("name", "brand", "category", *PRODUCT_ATTRIBUTES)
    )
    return with_dimension_key(
        with_dimension_key(products, brands, "brand"), categories, "category"
    ).select(
        col("id").alias("product_id"),
        col("name").alias("product_name"),
        *PRODUCT_ATTRIBUTES,
        "brand_id",
        "category_id",
    )


def build_review_facts(cleaned: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one fact per cleaned row, including duplicates, with any ``extra_columns``."""
    return cleaned.select(
        col("id").alias("product_id"), *REVIEW_MEASURES, *extra_columns
    )
