"""Cleaning jobs for each export type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogflow.operators.survivors import deduplicate_by_key
from catalogflow.sources.tables import (
    FULL_EXPORT,
    OUTLET_EXPORT,
    UNTYPED_EXPORT,
    read_clean,
)


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename, cast and normalize the full export's columns, and derive size, discount and review density.

    Rows missing a brand, category, price or rating are dropped; duplicates and null ids are kept.
    """
    return read_clean(spark, data_dir, FULL_EXPORT)


def clean_untyped_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export that stores numbers and flags as strings; malformed values become null."""
    return read_clean(spark, data_dir, UNTYPED_EXPORT)


def clean_outlet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the available columns of the outlet export, which has a different schema."""
    return read_clean(spark, data_dir, OUTLET_EXPORT)


def dedup_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate cleaned rows by id, returning one intact row and the row count for each id."""
    return deduplicate_by_key(read_clean(spark, data_dir, FULL_EXPORT))
