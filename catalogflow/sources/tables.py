"""Readers for the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogflow.operators.cleaning import clean
from catalogflow.operators.survivors import get_identified_products
from catalogflow.storage import files
from catalogflow.storage.datasets import read_parquet

FULL_EXPORT = "catalog_raw"
SNAPSHOTS = "catalog_snapshots"
UNTYPED_EXPORT = "catalog_untyped"
OUTLET_EXPORT = "catalog_outlet"
LANDING = "landing_files"


def table_path(data_dir: str, table: str) -> str:
    return files.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw input table."""
    return read_parquet(spark, table_path(data_dir, table))


def read_clean(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read and clean a catalog table without deduplicating it."""
    return clean(read_table(spark, data_dir, table))


def read_products(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``id`` and the given cleaned columns from the full export, with one row per identified product."""
    return get_identified_products(read_clean(spark, data_dir, FULL_EXPORT), *columns)
