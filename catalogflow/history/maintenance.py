"""Update stored tables incrementally as snapshots arrive. Every step is idempotent and safe to interrupt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when, zeroifnull

from catalogflow.functions.dates import is_late_arrival
from catalogflow.operators.calendar import get_latest_snapshot_name, list_snapshot_names
from catalogflow.operators.cleaning import clean
from catalogflow.operators.ordering import assign_dense_keys
from catalogflow.operators.star import (
    PRODUCT_ATTRIBUTES,
    lookup_dimension,
    build_review_facts,
)
from catalogflow.operators.survivors import get_sort_columns, get_last_listed_products
from catalogflow.schemas import CLEAN_COLUMNS
from catalogflow.sources.tables import FULL_EXPORT, SNAPSHOTS, read_clean, read_table
from catalogflow.storage.datasets import replace_snapshots
from catalogflow.storage.merged_table import MergedTable, assign_bucket
from catalogflow.storage.scratch import pin, new_scratch_path

_PRODUCT_VALUE_COLUMNS = ("name", "brand", "category", *PRODUCT_ATTRIBUTES)

# Tiebreak columns are also stored, so a late-arriving row ranks as if it had arrived with its snapshot.
_TIEBREAK_COLUMNS = get_sort_columns(
    [name for name in CLEAN_COLUMNS if name != "id"], _PRODUCT_VALUE_COLUMNS
)


class ProductTable:
    """An upsert-only table with one row per product, taken from the latest snapshot that listed it.

    ``status`` is ``kept`` for a product found only in the initial export, ``inserted`` for one
    found only in snapshots, and ``updated`` otherwise. A merge writes only the incoming products;
    an id bucket is compacted only after many merges have touched it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark, path, self._latest_wins, partition=assign_bucket("id")
        )

    def start(self, export: DataFrame) -> None:
        """Initialise the table from a cleaned full export. No-op if the table exists."""
        self._table.add(
            self._products(
                export.withColumn("snapshot", lit(None).cast("string")), "kept"
            ),
            0,
        )

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert the cleaned rows of one or more snapshots. An older snapshot never overwrites a newer one."""
        self._table.add(self._products(snapshots, "inserted"))

    def read(self) -> DataFrame:
        df = self._table.read().select(
            "id", *_PRODUCT_VALUE_COLUMNS, "snapshot", "status"
        )
        return df.withColumnsRenamed(
            {"id": "product_id", "name": "product_name", "snapshot": "last_snapshot"}
        )

    @staticmethod
    def _products(cleaned_df: DataFrame, status: str) -> DataFrame:
        stored_columns = dict.fromkeys((*_TIEBREAK_COLUMNS, *_PRODUCT_VALUE_COLUMNS))
        products = get_last_listed_products(
            cleaned_df.select("id", "snapshot", *stored_columns), *stored_columns
        )
        return products.withColumn("status", lit(status))

    @staticmethod
    def _latest_wins(df: DataFrame) -> DataFrame:
        """Keep the latest row per id and resolve its status. Each batch has one row per id, so windows stay small."""
        window = Window.partitionBy("id")
        same_status = F.min("status").over(window) == F.max("status").over(window)
        rank = row_number().over(window.orderBy(desc("snapshot"), *_TIEBREAK_COLUMNS))
        ranked = df.withColumns(
            {
                "place": rank,
                "status": when(same_status, col("status")).otherwise("updated"),
            }
        )
        return ranked.filter(col("place") == 1).drop("place")


class BrandDimension:
    """An append-only brand dimension, so surrogate keys in stored rows remain valid."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path)

    def start(self, export: DataFrame) -> None:
        """Initialise from a cleaned full export, assigning keys in name order. No-op if the dimension exists."""
        self._table.add(
            lookup_dimension(export, "brand").withColumn(
                "first_snapshot", lit(None).cast("string")
            ),
            0,
        )

    def extend(self, snapshots: DataFrame) -> None:
        """Append new brands from cleaned snapshots, assigning the next keys by first snapshot and then name."""
        existing = self.read()
        incoming = snapshots.select(
            col("brand").alias("brand_name"), "snapshot"
        ).distinct()
        new_brands = incoming.join(existing, "brand_name", "left_anti").groupBy(
            "brand_name"
        )
        new_brands = new_brands.agg(F.min("snapshot").alias("first_snapshot"))
        keyed_df = assign_dense_keys(
            new_brands,
            "brand_id",
            ["first_snapshot", "brand_name"],
            start=existing.count(),
        )
        self._table.add(keyed_df.select(*existing.columns))

    def read(self) -> DataFrame:
        return self._table.read()


def store_daily_facts(cleaned_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the review facts for the snapshots in ``cleaned_df`` and return all stored facts."""
    return replace_snapshots(build_review_facts(cleaned_df, "snapshot"), path)


def reload_snapshots(cleaned_df: DataFrame, late_df: DataFrame, path: str) -> DataFrame:
    """Rebuild facts from ``cleaned_df`` for only the snapshots that appear in ``late_df``."""
    return store_daily_facts(
        cleaned_df.filter(col("snapshot").isin(list_snapshot_names(late_df))), path
    )


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a product table from the full export, upsert the snapshots, and return its rows."""
    table = ProductTable(spark, new_scratch_path(spark, "products"))
    table.start(read_clean(spark, data_dir, FULL_EXPORT))
    for snapshots in _load_backlog_and_latest(spark, data_dir):
        table.merge(snapshots)
    return table.read()


def dim_brand_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise the brand dimension from the full export, append new snapshot brands, and return its rows."""
    dimension = BrandDimension(spark, new_scratch_path(spark, "dim_brand"))
    dimension.start(read_clean(spark, data_dir, FULL_EXPORT))
    for snapshots in _load_backlog_and_latest(spark, data_dir):
        dimension.extend(snapshots)
    return dimension.read()


def reload_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store facts that landed within a day, backfill snapshots with late rows, and count rows before and after."""
    path = new_scratch_path(spark, "daily_facts")
    cleaned_df = read_clean(spark, data_dir, SNAPSHOTS)
    is_late = is_late_arrival(col("captured_at"), col("landed_at"))
    initial_counts = pin(
        store_daily_facts(cleaned_df.filter(~is_late), path).groupBy("snapshot").count()
    )
    final_counts = (
        reload_snapshots(cleaned_df, cleaned_df.filter(is_late), path)
        .groupBy("snapshot")
        .agg(
            count("*").alias("final_rows"),
            zeroifnull(F.sum("number_of_reviews")).alias("total_reviews"),
        )
    )
    initial_row_count = zeroifnull("count")
    return final_counts.join(initial_counts, "snapshot", "left").select(
        "snapshot",
        initial_row_count.alias("first_rows"),
        "final_rows",
        (col("final_rows") > initial_row_count).alias("reloaded"),
        "total_reviews",
    )


def _load_backlog_and_latest(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned snapshots as two batches in load order: the backlog, then the latest snapshot."""
    snapshots = read_table(spark, data_dir, SNAPSHOTS)
    latest_snapshot = get_latest_snapshot_name(snapshots)
    cleaned_df = clean(snapshots)
    return cleaned_df.filter(col("snapshot") < latest_snapshot), cleaned_df.filter(
        col("snapshot") == latest_snapshot
    )
