"""Joins that keep partitions balanced when join keys are skewed.

Adaptive query execution (AQE) splits skewed join partitions, but has two limitations handled here.
It skips joins that are preceded or followed by an aggregation on the same key
(:func:`with_group_aggregates`). It also detects skew by input size, so it misses keys where a few
megabytes expand into billions of pairs; these keys are split into tiles of bounded size without
dropping or duplicating pairs. Lookup joins don't rely on AQE at all (:func:`join_lookup`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from catalogflow.session import task_count
from catalogflow.storage.scratch import pin

TILE_SIDE = 512

# Broadcast the aggregates of up to MOST_LARGE_GROUPS groups with more than LARGE_GROUP_ROWS rows each.
MOST_LARGE_GROUPS = 1000
LARGE_GROUP_ROWS = 5000

# Assumes rows of a few dozen bytes each.
MOST_BROADCAST_ROWS = 500_000

# Target number of rows per salt value for a skewed key.
ROWS_PER_SALT = 100_000

_ROWS = "_rows_in_group"
_KEY = "_join_key"
_SALT = "_salt"
_SALTS = "_salts"


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow, fixed-width lookup table and mark it for broadcast if its row count is small enough."""
    df = pin(df)
    return broadcast(df) if df.count() <= MOST_BROADCAST_ROWS else df


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-tolerant inner or left join against a lookup table with one row per key.

    The lookup is broadcast if its stored size is within the session's broadcast threshold. Otherwise this uses
    :func:`salted_join`, salting by partition id so that even identical rows are spread across tasks.
    """
    plan = lookup._jdf.queryExecution().optimizedPlan()
    if int(plan.stats().sizeInBytes()) <= plan.conf().autoBroadcastJoinThreshold():
        return df.join(broadcast(lookup), keys, how)
    return salted_join(
        df, lookup, keys, count("*") / ROWS_PER_SALT, spark_partition_id(), how
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    copies: Column,
    salt_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys by the integer ``salt_by`` and replicating their lookup rows.

    The aggregate ``copies`` gives the number of salts per key. Only the hottest keys are salted; any other key needs
    one copy or has under 0.1% of the total load. Null keys never match, but are also salted.
    """
    join_key = struct(*keys).alias(_KEY)
    num_salts = coalesce(_SALTS, lit(1))
    hot_keys = (
        df.groupBy(join_key).agg(ceil(copies).alias(_SALTS)).filter(col(_SALTS) > 1)
    )
    hot_keys = broadcast(
        pin(hot_keys.orderBy(desc(_SALTS), _KEY).limit(MOST_LARGE_GROUPS))
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.select("*", join_key)
            .join(hot_keys, _KEY, "left")
            .withColumn(_SALT, salt)
            .drop(_KEY, _SALTS)
        )

    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return (
        add_salt(df, pmod(salt_by, num_salts))
        .join(salted_lookup.hint("merge"), [*keys, _SALT], how)
        .drop(_SALT)
    )


def with_group_aggregates(
    df: DataFrame, by: str, *aggregates: Column, having: Column | None = None
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending large groups to a single task.

    Aggregates for the largest groups are broadcast to avoid shuffling their rows. All other groups
    are small or hold under 0.1% of the rows each, and use a regular join. Rows with a null key
    and groups that don't satisfy ``having`` are dropped.
    """
    groups = (
        df.filter(col(by).isNotNull())
        .groupBy(by)
        .agg(count("*").alias(_ROWS), *aggregates)
    )
    return join_groups(
        df, pin(groups if having is None else groups.filter(having)), by, _ROWS
    )


def join_groups(df: DataFrame, groups: DataFrame, by: str, size: str) -> DataFrame:
    """Join materialized ``groups`` as in :func:`with_group_aggregates`; ``size`` names their row count column."""
    large_groups = groups.filter(col(size) > LARGE_GROUP_ROWS).orderBy(desc(size), by)
    if large_groups.first() is None:
        return df.join(groups, by).drop(size)
    broadcast_groups = broadcast(large_groups.limit(MOST_LARGE_GROUPS))
    remaining_df = df.join(broadcast_groups, by, "left_anti")
    return (
        df.join(broadcast_groups, by)
        .unionByName(remaining_df.join(groups, by))
        .drop(size)
    )


def tile_count(row_count: Column) -> Column:
    """Return the number of tiles for a key with ``row_count`` rows on one side of a join."""
    return ceil(row_count / TILE_SIDE).cast("int")


def assign_tile(row_id: Column, row_count: Column) -> Column:
    """Return a row's tile index by hashing ``row_id``."""
    return pmod(xxhash64(row_id), tile_count(row_count)).cast("int")


def explode_tiles(row_count: Column) -> Column:
    """Generate all tile indexes, replicating a row to every tile on the other side of the join."""
    return explode(sequence(lit(0), tile_count(row_count) - 1))


def repartitioned_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Run an inner join with a fixed, high partition count, regardless of the estimated input size.

    Neither side is broadcast, because Spark's size estimates ignore the rows added by ``explode``.
    """
    num_partitions = task_count(left.sparkSession)
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys).hint("merge"), keys
    )
