"""Date and timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_DAY = 24 * 60 * 60


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in fractional seconds; negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def is_late_arrival(captured_at: Column, landed_at: Column) -> Column:
    """Check whether a row landed more than a day after capture; false if either timestamp is null."""
    return coalesce(
        seconds_between(captured_at, landed_at) > SECONDS_PER_DAY, lit(False)
    )
