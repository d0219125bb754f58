"""Model: write the processed catalog as a star schema."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from catalogflow.operators.joins import join_lookup
from catalogflow.operators.ordering import assign_dense_keys
from catalogflow.operators.star import (
    REVIEW_MEASURES,
    lookup_dimension,
    members,
    build_product_dimension,
    build_review_facts,
)
from catalogflow.session import run_concurrently
from catalogflow.sources.tables import FULL_EXPORT, read_clean
from catalogflow.storage import files
from catalogflow.storage.datasets import (
    dataset_path,
    read_latest_dataset,
    overwrite,
    overwrite_tables,
)
from catalogflow.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)


class StarSchema(NamedTuple):
    """Three dimension tables and a fact table, each stored in a directory named after it."""

    dim_brand: DataFrame
    dim_category: DataFrame
    dim_product: DataFrame
    fact_reviews: DataFrame

    @classmethod
    def of(cls, cleaned_df: DataFrame) -> StarSchema:
        """Build from cleaned rows. Surrogate keys depend only on the distinct names, so they match across tables."""
        lookup_tasks = (
            partial(lookup_dimension, cleaned_df, column)
            for column in ("brand", "category")
        )
        brands_df, categories_df = run_concurrently(
            cleaned_df.sparkSession, *lookup_tasks
        )
        return cls(
            brands_df,
            categories_df,
            build_product_dimension(cleaned_df, brands_df, categories_df),
            build_review_facts(cleaned_df),
        )

    def store(self, folder: str) -> StarSchema:
        """Overwrite the four tables in ``folder``, writing success markers last, and return the persisted tables."""
        return StarSchema(
            **overwrite_tables(self.fact_reviews.sparkSession, self._asdict(), folder)
        )

    def with_products(self, df: DataFrame) -> DataFrame:
        """Add product, brand and category attributes using a null-safe join on ``product_id``."""
        join_keys = {
            "has_id": col("product_id").isNotNull(),
            "id_or_zero": zeroifnull("product_id"),
        }
        products_df = self.dim_product.withColumns(join_keys).drop("product_id")
        joined_df = join_lookup(
            df.withColumns(join_keys), products_df, list(join_keys), "left"
        ).drop(*join_keys)
        joined_df = join_lookup(joined_df, self.dim_brand, ["brand_id"], "left")
        return join_lookup(joined_df, self.dim_category, ["category_id"], "left")


def model(spark: SparkSession, processed: str, folder: str) -> StarSchema:
    """Rebuild the star schema in ``folder`` from the latest processed dataset (by name)."""
    files.require_disjoint_paths(spark, processed, folder)
    latest = read_latest_dataset(spark, processed)
    star = StarSchema.of(latest.rows).store(folder)
    log.info("Modelled %s in %s", latest.name, folder)
    return star


def dim_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the brand dimension: one row per normalized brand, with a surrogate key."""
    brands_df = lookup_dimension(read_clean(spark, data_dir, FULL_EXPORT), "brand")
    return overwrite(
        brands_df, files.join(new_scratch_path(spark, "model"), "dim_brand")
    )


def dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the category dimension: one row per normalized category, with a surrogate key."""
    categories_df = lookup_dimension(
        read_clean(spark, data_dir, FULL_EXPORT), "category"
    )
    return overwrite(
        categories_df, files.join(new_scratch_path(spark, "model"), "dim_category")
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dimensions and return the product dimension: one row per id, with brand and category foreign keys."""
    star = StarSchema.of(read_clean(spark, data_dir, FULL_EXPORT))
    dimensions = {
        "dim_brand": star.dim_brand,
        "dim_category": star.dim_category,
        "dim_product": star.dim_product,
    }
    return overwrite_tables(spark, dimensions, new_scratch_path(spark, "model"))[
        "dim_product"
    ]


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the review fact table: rating, reviews, likes and review density for every cleaned row."""
    facts_df = build_review_facts(read_clean(spark, data_dir, FULL_EXPORT))
    return overwrite(
        facts_df, files.join(new_scratch_path(spark, "model"), "fact_reviews")
    )


def dense_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive keys to all brands, categories and product names, ordered by name."""
    members_df = members(
        read_clean(spark, data_dir, FULL_EXPORT), "brand", "category", "name"
    )
    return assign_dense_keys(
        members_df, "member_key", order_by=["member"], by=["dimension"]
    )


def model_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned full export, build its star schema, and return the facts joined to their dimensions."""
    processed_path = new_scratch_path(spark, "processed")
    overwrite(
        read_clean(spark, data_dir, FULL_EXPORT),
        dataset_path(processed_path, FULL_EXPORT),
    )
    star = model(spark, processed_path, new_scratch_path(spark, "model"))
    return star.with_products(star.fact_reviews).select(
        "product_id",
        *REVIEW_MEASURES,
        "product_name",
        "currentPrice",
        "brand_id",
        "brand_name",
        "category_id",
        "category_name",
    )
