"""Exactly-once streaming ingestion of files and rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from catalogflow.operators.cleaning import clean
from catalogflow.operators.quarantine import accepted_rows, refused_rows
from catalogflow.schemas import CLEAN_COLUMNS, LANDING_FILES
from catalogflow.session import cached, run_concurrently
from catalogflow.sources.landing import (
    MAX_WHOLE_FILE_BYTES,
    Landing,
    parse_catalog_rows,
    is_packed,
    list_landed_files,
)
from catalogflow.sources.tables import LANDING, SNAPSHOTS, table_path
from catalogflow.storage.daily_log import DailyLog
from catalogflow.storage.datasets import create_empty_df, overwrite, read_or_empty
from catalogflow.storage.raw_zone import RAW_RECORDS
from catalogflow.storage.scratch import pin, scratch_scope, new_scratch_path
from catalogflow.streaming.job import FileSource, StreamJob, filter_valid_captures


class LandingIngest(StreamJob):
    """Appends records from incoming CSV files to ``raw``, and each file's ingestion status to ``files``.

    Spark's file stream source skips empty and hidden files, so a directory of unpacked files is listed on every
    trigger, and the batch consists of those not yet recorded in ``files``. Files larger than ``largest_whole``
    bytes are split across tasks.
    """

    feed_schema = LANDING_FILES
    largest_whole = MAX_WHOLE_FILE_BYTES

    def start(
        self, feed: str, every: str | None = None, files_per_batch: int | None = None
    ) -> list[StreamingQuery]:
        """Start ingestion. With no interval, an unpacked source triggers once, so ``files_per_batch`` is ignored."""
        return super().start(
            feed, every, files_per_batch if every or is_packed(feed) else None
        )

    def writers(self, feed: FileSource) -> dict[str, DataStreamWriter]:
        if is_packed(feed.location):
            stream_df = feed.rows().select("file_path", "content")
            write_batch = self.store
        else:
            stream_df = feed.ticks()
            write_batch = self._store_new_files
        return {"raw": stream_df.writeStream.foreachBatch(partial(write_batch, feed))}

    def store(self, feed: FileSource, files_df: DataFrame, batch_id: int) -> None:
        """Write the batch to its own partition in both tables. A replay overwrites those partitions."""
        landing = Landing.of(files_df, feed.location, self.largest_whole)
        records_df = parse_catalog_rows(landing.loaded().records()).drop("record_no")
        run_concurrently(
            records_df.sparkSession,
            lambda: overwrite(records_df, self.path("raw", f"batch={batch_id}")),
            lambda: overwrite(
                landing.profile(), self.path("files", f"batch={batch_id}")
            ),
        )

    def read(self) -> DataFrame:
        extra_fields = StructType.fromDDL(
            "extra_columns array<struct<name:string,value:string>>"
        )
        return read_or_empty(
            self.spark, self.path("raw"), StructType([*RAW_RECORDS, *extra_fields])
        )

    def _store_new_files(self, feed: FileSource, _: DataFrame, batch_id: int) -> None:
        ingested_df = read_or_empty(
            self.spark,
            self.path("files"),
            StructType.fromDDL("file_path string, batch long"),
        )
        ingested_df = ingested_df.filter(col("batch") < batch_id)
        with scratch_scope(self.spark):
            new_df = list_landed_files(self.spark, feed.location).join(
                ingested_df, "file_path", "left_anti"
            )
            new_df = pin(
                new_df.orderBy("modified_at").limit(feed.files_per_batch)
                if feed.files_per_batch
                else new_df
            )
            if not new_df.isEmpty():
                self.store(feed, new_df, batch_id)


class CleanCatalog(StreamJob):
    """Appends cleaned, valid rows to ``processed``, and rejected rows with their failure reasons to ``quarantine``."""

    def writers(self, feed: FileSource) -> dict[str, DataStreamWriter]:
        return {
            name: transform(feed.rows())
            .writeStream.format("parquet")
            .option("path", self.path(name))
            for name, transform in (
                ("processed", accepted_rows),
                ("quarantine", refused_rows),
            )
        }

    def read(self) -> DataFrame:
        schema = (
            clean(create_empty_df(self.spark, self.feed_schema))
            .select("snapshot", *CLEAN_COLUMNS)
            .schema
        )
        return read_or_empty(self.spark, self.path("processed"), schema)


class DistinctReadings(StreamJob):
    """Deduplicates product page captures across batches and appends them to ``facts``.

    Duplicates share the same ``captured_at``. The fact table is partitioned by capture date, so a batch is
    compared only with the partitions for its own dates, which avoids unbounded deduplication state.
    """

    READING = (
        "id",
        "captured_at",
        "currentPrice",
        "rating",
        "number_of_reviews",
        "liked",
    )

    def readings(self, df: DataFrame) -> DataFrame:
        return filter_valid_captures(df).select(*self.READING)

    def writers(self, feed: FileSource) -> dict[str, DataStreamWriter]:
        return {
            "facts": self.readings(feed.rows()).writeStream.foreachBatch(self.store)
        }

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        fact_table = DailyLog(self.spark, self.path("facts"), batch_df.schema)
        with cached(batch_df.distinct()) as captures_df:
            new_df = captures_df.alias("new")
            stored_df = fact_table.same_days(captures_df, batch_id).alias("stored")
            join_condition = [
                col(f"new.{name}").eqNullSafe(col(f"stored.{name}"))
                for name in self.READING
            ]
            # The batch is usually small enough to broadcast here, which avoids shuffling the stored partitions.
            matched_df = stored_df.join(new_df, join_condition, "left_semi")
            fact_table.append(
                new_df.join(matched_df, join_condition, "left_anti"), batch_id
            )

    def read(self) -> DataFrame:
        schema = self.readings(create_empty_df(self.spark, self.feed_schema)).schema
        return DailyLog(self.spark, self.path("facts"), schema).read()


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files as a stream, and count rows, products, brands and favourites per source."""
    records_df = LandingIngest(spark, new_scratch_path(spark, "stream")).run(
        table_path(data_dir, LANDING)
    )
    return records_df.groupBy("source").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("product_count"),
        count_distinct("brand").alias("brand_count"),
        zeroifnull(F.sum("love")).alias("total_love"),
    )


def stream_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate the snapshot stream, quarantine invalid rows, and return the valid ones."""
    return CleanCatalog(spark, new_scratch_path(spark, "stream")).run(
        table_path(data_dir, SNAPSHOTS)
    )


def stream_dedup_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot rows into a fact table of deduplicated page captures, and return it."""
    return DistinctReadings(spark, new_scratch_path(spark, "stream")).run(
        table_path(data_dir, SNAPSHOTS)
    )
