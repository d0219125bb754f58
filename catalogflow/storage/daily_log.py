"""An append-only table of timestamped rows, partitioned so streaming jobs can read only the dates they need."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, lit, sequence
from pyspark.sql.types import LongType, StringType, StructField, StructType

from catalogflow.functions.dates import utc_date
from catalogflow.storage import files
from catalogflow.storage.datasets import overwrite_partitions, read_partitions

_DAY, _BATCH = "capture_date", "batch"


class DailyLog:
    """A Parquet table partitioned by the UTC date of ``captured_at``, then by ``batch`` ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently: a replay overwrites the same partitions."""
        output_df = df.select(
            *self.schema.names, _capture_date().alias(_DAY), lit(batch_id).alias(_BATCH)
        )
        overwrite_partitions(output_df.hint("rebalance", _DAY), self.path, _DAY, _BATCH)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(self._days()).select(*self.schema.names)

    def same_days(
        self, batch_df: DataFrame, batch_id: int, days_after: int = 0
    ) -> DataFrame:
        """Read rows from earlier batches for each date in ``batch_df`` and the following ``days_after`` days."""
        stored_days = self._days()
        day = utc_date(col("captured_at"))
        days_df = batch_df.select(day.alias("first")).distinct()
        days_df = days_df.select(
            explode(
                sequence("first", date_add("first", days_after)).cast("array<string>")
            )
        )
        matching_days = (
            days_df.toDF(_DAY).filter(col(_DAY).isin(stored_days)).distinct().collect()
        )
        return (
            self._scan([day for (day,) in matching_days])
            .filter(col(_BATCH) < batch_id)
            .select(*self.schema.names)
        )

    def _days(self) -> list[str]:
        return [
            entry.removeprefix(f"{_DAY}=")
            for entry in files.list_entries(self.spark, self.path, f"{_DAY}=*")
        ]

    def _scan(self, days: Sequence[str]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                StructField(_DAY, StringType()),
                StructField(_BATCH, LongType()),
            ]
        )
        return read_partitions(
            self.spark, self.path, [f"{_DAY}={day}" for day in days], schema
        )


def _capture_date() -> Column:
    return utc_date(col("captured_at")).cast("string")
