"""Compact hash fingerprints for wide rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, xxhash64


def fingerprint(*columns: Column) -> Column:
    """Return a 128-bit hash of the columns that is never null and distinguishes nulls from other values."""
    inputs = [part for column in columns for part in (column.isNull(), column)]
    return struct(
        xxhash64(lit(1), *inputs).alias("high"), xxhash64(lit(2), *inputs).alias("low")
    )
