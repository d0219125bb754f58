"""Helpers for ordering daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, lit

from catalogflow.errors import SchemaError

# The snapshot count grows with time, not data volume. This limit allows for centuries of daily exports.
MAX_SNAPSHOTS = 100_000

_NEIGHBOUR_OFFSETS = {
    "previous_snapshot": -1,
    "snapshot": 0,
    "next_snapshot": 1,
    "next_but_one_snapshot": 2,
}


def get_latest_snapshot_name(df: DataFrame) -> str | None:
    """Return the maximum snapshot name. Filtering on it as a literal lets the scan prune all other snapshots."""
    return df.agg(F.max("snapshot")).first()[0]


def list_snapshot_names(df: DataFrame) -> list[str]:
    """Return the distinct ``snapshot`` values in code-point order."""
    rows = df.select("snapshot").distinct().orderBy("snapshot").take(MAX_SNAPSHOTS + 1)
    if len(rows) > MAX_SNAPSHOTS:
        raise SchemaError(
            f"the column snapshot has over {MAX_SNAPSHOTS} values, so it cannot name daily exports"
        )
    return [row.snapshot for row in rows]


def build_snapshot_calendar(df: DataFrame) -> DataFrame:
    """Build a lookup table of each ``snapshot`` and its neighbours. Its size is bounded, so it is broadcast."""
    names = list_snapshot_names(df)
    sorted_names = lit(names).cast("array<string>")
    index = col("id").cast("int")
    neighbours = (
        get(sorted_names, index + offset).alias(name)
        for name, offset in _NEIGHBOUR_OFFSETS.items()
    )
    return broadcast(
        df.sparkSession.range(len(names), numPartitions=1).select(*neighbours)
    )
