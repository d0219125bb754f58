"""Base classes for streaming jobs: opening a source, starting and resuming queries, and reading results."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from catalogflow.operators.cleaning import clean
from catalogflow.schemas import SNAPSHOT_FEED
from catalogflow.storage import files
from catalogflow.storage.datasets import create_empty_df
from catalogflow.storage.merged_table import MergedTable

log = logging.getLogger(__name__)


def filter_valid_captures(df: DataFrame) -> DataFrame:
    """Return the cleaned rows with a non-null product ID and capture timestamp."""
    return clean(df).filter(col("id").isNotNull() & col("captured_at").isNotNull())


@dataclass(frozen=True)
class FileSource:
    """A streaming source that monitors a path for new files."""

    spark: SparkSession
    location: str
    schema: StructType
    files_per_batch: int | None = None

    def rows(self) -> DataFrame:
        """Read the source's Parquet files as a streaming DataFrame with the declared schema."""
        path = files.escape_glob(self.location)
        if files.is_file(self.spark, self.location):
            # File streams require a directory or glob, so wrap a single file's name in a brace pattern.
            parent, name = files.escape_glob(
                files.qualify_path(self.spark, self.location)
            ).rsplit("/", 1)
            path = f"{parent}/{{{name}}}"
        return self._reader().schema(self.schema).parquet(path)

    def ticks(self) -> DataFrame:
        """Return a rate stream with one micro-batch per trigger, for jobs that poll for new files themselves."""
        return self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )

    def _reader(self) -> DataStreamReader:
        # By default, Spark skips files more than a week older than the latest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder`` and resumes from them on restart."""

    feed_schema: StructType = SNAPSHOT_FEED

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, feed: FileSource) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for a source, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output from storage."""

    def start(
        self, feed: str, every: str | None = None, files_per_batch: int | None = None
    ) -> list[StreamingQuery]:
        """Start streaming from ``feed`` with a trigger interval such as ``"5 minutes"``, or ``availableNow`` if unset."""
        files.require_disjoint_paths(self.spark, feed, self.folder)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.option("checkpointLocation", self.path("checkpoints", name))
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(
                FileSource(self.spark, feed, self.feed_schema, files_per_batch)
            ).items()
        ]

    def run(
        self, feed: str, every: str | None = None, files_per_batch: int | None = None
    ) -> DataFrame:
        """Like :meth:`start`, but await termination and return the result. If one query fails, all are stopped."""
        active_queries = self.start(feed, every, files_per_batch)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=5)
                ]
        finally:
            for query in active_queries:
                query.stop()
        log.info("The files at %s have been taken into %s", feed, self.folder)
        return self.read()

    def path(self, *parts: str) -> str:
        return files.join(self.folder, *parts)


class UpsertJob(StreamJob):
    """A streaming job that reduces each micro-batch to one row per key and upserts the result into a table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = MergedTable(
            spark, self.path("table"), self.merge, partition=self.partition()
        )

    @abstractmethod
    def prepare(self, df: DataFrame) -> DataFrame:
        """Filter and project the input. This runs in the streaming query, so it prunes the source scan."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce to one row per key. The operation must be associative and commutative."""

    @abstractmethod
    def partition(self) -> Column:
        """Return the expression that maps a key to its partition. A batch touches only its keys' partitions."""

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a prepared batch."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add(self.changes(batch_df), batch_id)

    def writers(self, feed: FileSource) -> dict[str, DataStreamWriter]:
        return {"table": self.prepare(feed.rows()).writeStream.foreachBatch(self.store)}

    def read(self) -> DataFrame:
        if self.table.last_batch() < 0:
            return self.changes(
                self.prepare(create_empty_df(self.spark, self.feed_schema))
            )
        return self.table.read()
