"""Streaming jobs that track each product's latest state, price changes and brand or category mismatches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    lit,
    max_by,
    stack,
    struct,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from catalogflow.functions.dates import utc_date
from catalogflow.functions.measures import is_valid_price
from catalogflow.operators.cleaning import clean
from catalogflow.operators.ordering import with_previous
from catalogflow.session import cached, run_concurrently
from catalogflow.sources.tables import SNAPSHOTS, read_products, table_path
from catalogflow.storage.daily_log import DailyLog
from catalogflow.storage.datasets import create_empty_df, overwrite
from catalogflow.storage.merged_table import MergedTable, assign_bucket
from catalogflow.storage.scratch import pin, scratch_scope, new_scratch_path
from catalogflow.streaming.job import (
    FileSource,
    UpsertJob,
    StreamJob,
    filter_valid_captures,
)

# Previous captures are looked up in time buckets of this size, to spread skewed products across tasks.
_PERIOD_SECONDS = 60


class CurrentProducts(UpsertJob):
    """Maintains each product's latest state by capture time. A late-arriving older capture never overwrites it.

    Timestamp ties are broken by the ``STATE`` columns in order, ascending.
    """

    STATE = (
        "currentPrice",
        "rating",
        "name",
        "brand",
        "category",
        "discount_percentage",
    )

    def prepare(self, df: DataFrame) -> DataFrame:
        return filter_valid_captures(df).select("id", "captured_at", *self.STATE)

    def merge(self, df: DataFrame) -> DataFrame:
        sort_key = struct(
            (-unix_micros("captured_at")).alias("age"), "captured_at", *self.STATE
        )
        return (
            df.groupBy("id")
            .agg(F.min(sort_key).alias("newest"))
            .select("id", "newest.*")
            .drop("age")
        )

    def partition(self) -> Column:
        return assign_bucket("id")


class DimensionLookup(UpsertJob):
    """Queues products that are missing from a dimension table or have a different brand or category there.

    ``dimension`` has one row per ``id``, with ``brand`` and ``category``.
    """

    def __init__(self, spark: SparkSession, folder: str, dimension: DataFrame):
        super().__init__(spark, folder)
        self.known = dimension.select("id", "brand", "category").toDF(
            "id", "known_brand", "known_category"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        metric_cols = [
            lit(1).cast("long").alias("row_count"),
            col("landed_at").alias("first_landed_at"),
        ]
        return (
            clean(df)
            .filter(col("id").isNotNull())
            .select("id", "brand", "category", *metric_cols)
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*df.drop("row_count", "first_landed_at").columns).agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_landed_at").alias("first_landed_at"),
        )

    def partition(self) -> Column:
        return assign_bucket("id")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return dimension mismatches, aggregating before the join so that a repeated product is looked up once."""
        is_reclassified = (col("brand") != col("known_brand")) | (
            col("category") != col("known_category")
        )
        reason = when(col("known_brand").isNull(), "unknown").when(
            is_reclassified, "moved"
        )
        joined_df = (
            self.merge(batch_df)
            .join(self.known, "id", "left")
            .withColumn("reason", reason)
        )
        return joined_df.filter(reason.isNotNull()).select(
            "id",
            "brand",
            "category",
            "reason",
            "known_brand",
            "known_category",
            "row_count",
            "first_landed_at",
        )


class PriceChanges(StreamJob):
    """Maintains a log of each product's price changes in capture-time order.

    ``steps`` stores every capture as a transition from the previous timestamp and price. An in-order row is
    compared with its product's latest price in ``newest``, which is bucketed by ID. For a late row, the next
    transition supplies both its predecessor and successor and is then rewritten; if it is no longer a price
    change, it is retracted from ``log``. ``steps`` and ``log`` are partitioned by date, and a batch touches
    only partitions near its own dates.
    """

    STEP = "id long, captured_at timestamp, previous_at timestamp, old_price double, new_price double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.steps = DailyLog(spark, self.path("steps"), StructType.fromDDL(self.STEP))
        self.newest = MergedTable(
            spark,
            self.path("newest"),
            self._newest_price,
            partition=assign_bucket("id"),
        )
        self.log = MergedTable(
            spark,
            self.path("log"),
            self._last_written,
            partition=utc_date(col("captured_at")),
        )

    def writers(self, feed: FileSource) -> dict[str, DataStreamWriter]:
        valid_df = filter_valid_captures(feed.rows()).filter(
            is_valid_price(col("currentPrice"))
        )
        prices_df = valid_df.select(
            "id", "captured_at", col("currentPrice").alias("price")
        )
        return {"log": prices_df.writeStream.foreachBatch(self.store)}

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. ``newest`` is written last, so a replay either finds it unchanged or is a no-op."""
        if self.newest.last_batch() >= batch_id:
            return
        with scratch_scope(batch_df.sparkSession), cached(batch_df), cached(
            self._steps_changed_by(batch_df, batch_id)
        ) as steps_df:
            changes_df = steps_df.filter(
                (col("old_price") != col("new_price")) | col("stored")
            ).drop("stored")
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.steps.append(steps_df, batch_id),
                lambda: self.log.add(
                    changes_df.withColumn("batch", lit(batch_id).cast("long")), batch_id
                ),
            )
            self.newest.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        log_df = (
            self.log.read()
            if self.log.last_batch() >= 0
            else create_empty_df(self.spark, self.steps.schema)
        )
        old_price = col("old_price")
        new_price = col("new_price")
        change_pct = ((new_price - old_price) / old_price * 100).alias(
            "change_percentage"
        )
        return log_df.filter(old_price != new_price).select(
            *self.steps.schema.names, change_pct
        )

    def _steps_changed_by(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the transitions to and from each capture that is new or now has a lower price.

        The ``stored`` column flags updates to existing transitions.
        """
        history_df = (
            self._known_neighbours(batch_df, batch_id)
            if self.newest.last_batch() >= 0
            else batch_df.limit(0)
        )
        history_df = history_df.join(
            batch_df.select("id").distinct(), "id", "left_semi"
        ).withColumn("stored_price", col("price"))
        captures_df = (
            batch_df.unionByName(history_df, allowMissingColumns=True)
            .groupBy("id", "captured_at")
            .agg(
                F.min("price").alias("price"),
                F.min("stored_price").alias("stored_price"),
            )
            .withColumn("changed", ~col("price").eqNullSafe(col("stored_price")))
        )
        time_bucket = floor(unix_seconds("captured_at") / _PERIOD_SECONDS)
        lagged_df = with_previous(
            captures_df,
            struct("captured_at", "price", "changed"),
            "id",
            "captured_at",
            time_bucket,
        )
        return lagged_df.filter(col("changed") | col("previous.changed")).select(
            "id",
            "captured_at",
            col("previous.captured_at").alias("previous_at"),
            col("previous.price").alias("old_price"),
            col("price").alias("new_price"),
            col("stored_price").isNotNull().alias("stored"),
        )

    def _known_neighbours(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return a superset of the stored prices immediately before and after each row in the batch.

        Most products are captured again within a day. The lookahead expands only for late rows with no successor yet.
        """
        history_df = self.newest.read(near=batch_df)
        capture_date = utc_date(col("captured_at"))
        daily_df = batch_df.groupBy("id", capture_date.alias("day")).agg(
            F.min("captured_at").alias("captured_at")
        )
        latest_df = history_df.select("id", col("captured_at").alias("last_at"))
        pending_df = pin(
            daily_df.join(latest_df, "id").filter("captured_at <= last_at")
        )
        lookahead_days = 1
        while not pending_df.isEmpty():
            steps_df = pin(
                self.steps.same_days(pending_df, batch_id, lookahead_days).join(
                    pending_df, "id", "left_semi"
                )
            )
            endpoints = stack(
                lit(2), "captured_at", "new_price", "previous_at", "old_price"
            )
            history_df = history_df.unionByName(
                steps_df.select("id", endpoints.alias("captured_at", "price")).dropna()
            )

            end_date = date_add("day", lookahead_days)
            dates_df = (
                steps_df.select("id", capture_date)
                .distinct()
                .toDF("read_id", "read_on")
            )
            has_successor = [
                col("read_id") == col("id"),
                col("read_on") > col("day"),
                col("read_on") <= end_date,
            ]
            pending_df = pin(
                pending_df.filter(utc_date(col("last_at")) > end_date).join(
                    dates_df, has_successor, "left_anti"
                )
            )
            lookahead_days *= 8
        return history_df

    @staticmethod
    def _newest_price(prices_df: DataFrame) -> DataFrame:
        latest_min_price = max_by("price", struct("captured_at", -col("price")))
        return prices_df.groupBy("id").agg(
            F.max("captured_at").alias("captured_at"), latest_min_price.alias("price")
        )

    @staticmethod
    def _last_written(log_df: DataFrame) -> DataFrame:
        latest_version = F.max(
            struct("batch", "previous_at", "old_price", "new_price")
        ).alias("last")
        return (
            log_df.groupBy("id", "captured_at")
            .agg(latest_version)
            .select("id", "captured_at", "last.*")
        )


def stream_current_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot rows into a table of each product's latest state, and return it."""
    return CurrentProducts(spark, new_scratch_path(spark, "stream")).run(
        table_path(data_dir, SNAPSHOTS)
    )


def stream_dimension_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the snapshot stream to the full export's product dimension, and return unknown or reclassified products."""
    dimension = overwrite(
        read_products(spark, data_dir, "brand", "category"),
        new_scratch_path(spark, "products"),
    )
    return DimensionLookup(spark, new_scratch_path(spark, "stream"), dimension).run(
        table_path(data_dir, SNAPSHOTS)
    )


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot rows into a price change log, corrected for late-arriving data, and return it."""
    return PriceChanges(spark, new_scratch_path(spark, "stream")).run(
        table_path(data_dir, SNAPSHOTS)
    )
