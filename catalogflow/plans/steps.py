"""Individual steps of the daily pipeline, run in isolation to debug changed values or dropped rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_json

from catalogflow.operators import cleaning
from catalogflow.operators.calendar import get_latest_snapshot_name
from catalogflow.operators.star import lookup_dimension, members, with_dimension_key
from catalogflow.schemas import FLAG_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS
from catalogflow.sources.landing import Landing, parse_catalog_rows
from catalogflow.sources.tables import (
    FULL_EXPORT,
    LANDING,
    SNAPSHOTS,
    UNTYPED_EXPORT,
    read_clean,
    read_table,
    table_path,
)
from catalogflow.storage.scratch import pin


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all valid sources into typed rows with their record numbers, without writing any output."""
    records_df = Landing.open(spark, table_path(data_dir, LANDING)).loaded().records()
    return parse_catalog_rows(records_df).withColumn(
        "extra_columns", to_json("extra_columns")
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of the latest snapshot (by name), which the next transform would read."""
    snapshots_df = read_table(spark, data_dir, SNAPSHOTS)
    return snapshots_df.filter(
        col("snapshot") == get_latest_snapshot_name(snapshots_df)
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ``love``, ``price`` and ``value_price`` in the full export to their cleaned names."""
    return cleaning.rename_export_columns(read_table(spark, data_dir, FULL_EXPORT))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the full export's two flag columns that are unused downstream."""
    return cleaning.drop_unused_columns(read_table(spark, data_dir, FULL_EXPORT))


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the untyped export's prices, rating and counts to double; malformed values become null."""
    return cleaning.conform(read_table(spark, data_dir, UNTYPED_EXPORT)).select(
        "id", *NUMERIC_COLUMNS
    )


def cast_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the untyped export's sales-channel flags to boolean; malformed values become null."""
    return cleaning.convert_flags(read_table(spark, data_dir, UNTYPED_EXPORT)).select(
        "id", *FLAG_COLUMNS
    )


def filter_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the full export to rows with all four required values, before name normalization."""
    return cleaning.drop_incomplete_rows(_read_conformed(spark, data_dir)).select(
        "id", *REQUIRED_COLUMNS
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized brand, category and name for each row of the full export."""
    return _read_enriched(spark, data_dir).select("id", "brand", "category", "name")


def size_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's size string and the number parsed from its digits and decimal points."""
    return _read_enriched(spark, data_dir).select("id", "size", "size_value")


def size_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's size string and its parsed unit; milliliters take precedence over ounces."""
    return _read_enriched(spark, data_dir).select("id", "size", "size_unit")


def discount_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's current price, original price and derived discount percentage."""
    return _read_enriched(spark, data_dir).select(
        "id", "currentPrice", "originalPrice", "discount_percentage"
    )


def review_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's review count, like count and review density (reviews per like)."""
    return _read_enriched(spark, data_dir).select(
        "id", "number_of_reviews", "liked", "review_density"
    )


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct brand and category dimension members, before surrogate keys are assigned."""
    return members(read_clean(spark, data_dir, FULL_EXPORT), "brand", "category")


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned row with its brand and category keys, before deduplication by product."""
    cleaned_df = keyed_df = read_clean(spark, data_dir, FULL_EXPORT)
    for column in ("brand", "category"):
        keyed_df = with_dimension_key(
            keyed_df, pin(lookup_dimension(cleaned_df, column)), column
        )
    return keyed_df.select("id", "brand", "brand_id", "category", "category_id")


def _read_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.conform(read_table(spark, data_dir, FULL_EXPORT))


def _read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.enrich(_read_conformed(spark, data_dir))
