"""Running totals, ranks, surrogate keys and exact quantiles for groups too large for one task.

A window function sends each group to a single task. These operators instead range-partition the
rows evenly, sum each partition independently, and combine only the partition totals.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from catalogflow.storage.scratch import pin

_SLICE = "_slice"
_GLOBAL_GROUP = "_all"


def with_running_totals(
    df: DataFrame,
    measures: Sequence[str],
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<measure>``, which includes the current row, and the group's ``total_<measure>``.

    ``order_by`` must be unique within each group, and the measures must not be null.
    """
    if not by:
        single_group_df = df.withColumn(_GLOBAL_GROUP, lit(0))
        return with_running_totals(
            single_group_df, measures, order_by, [_GLOBAL_GROUP]
        ).drop(_GLOBAL_GROUP)

    # Range boundaries are sampled, so materialize the result to give both downstream plans the same partitions.
    partitioned_df = pin(
        df.repartitionByRange(*by, *order_by).withColumn(_SLICE, spark_partition_id())
    )
    partition_window = Window.partitionBy(_SLICE, *by)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {name: F.sum(name).over(running_window) for name in measures}
    group_totals = {name: F.sum(name).over(partition_window) for name in measures}

    # Each partition is written to its own files, so a single file needs no cross-partition offsets.
    file_count = len(partitioned_df.inputFiles())
    if file_count > 1:
        # Only a partition's first and last groups can span partitions, so this has at most two rows per partition.
        offsets = broadcast(_totals_across_slices(partitioned_df, measures, by))
        # Use one task per range partition; hash partitioning would give some tasks several and others none.
        partitioned_df = partitioned_df.repartitionById(file_count, _SLICE)
        partitioned_df = partitioned_df.join(
            offsets, struct(_SLICE, *by) == col("_piece"), "left"
        )
        running_totals = {
            name: total + zeroifnull(f"_before_{name}")
            for name, total in running_totals.items()
        }
        group_totals = {
            name: coalesce(f"_whole_{name}", total)
            for name, total in group_totals.items()
        }
    return partitioned_df.select(
        *df.columns,
        *(total.alias(f"running_{name}") for name, total in running_totals.items()),
        *(total.alias(f"total_{name}") for name, total in group_totals.items()),
    )


def _totals_across_slices(
    partitioned_df: DataFrame, measures: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the sum of preceding partitions and the group total for each partition of a multi-partition group."""
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned_df.groupBy(_SLICE, *by).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    return subtotals.select(
        struct(_SLICE, *by).alias("_piece"),
        count("*").over(group_window).alias("_pieces"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_whole_{name}") for name in measures),
    ).filter(col("_pieces") > 1)


def with_previous(
    df: DataFrame, value: Column, by: str, order_by: str, period: Column
) -> DataFrame:
    """Add ``previous``, the ``value`` of the preceding row in the group, like ``lag``.

    ``value`` must be non-null and ``period`` must be non-decreasing in ``order_by``. The window is
    partitioned by group and period; only each period's first and last rows are compared across periods.
    """
    window = Window.partitionBy(by, period).orderBy(order_by)
    lagged_df = df.withColumns(
        {
            "previous": lag(value).over(window),
            "_last": lead(value).over(window).isNull(),
        }
    )
    is_first = col("previous").isNull()
    cross_period_lag = lag(value).over(Window.partitionBy(by).orderBy(order_by))
    first_rows = (
        lagged_df.filter(is_first | col("_last"))
        .withColumn("_across", cross_period_lag)
        .filter(is_first)
    )
    return (
        lagged_df.filter(~is_first)
        .drop("_last")
        .union(first_rows.select(*df.columns, "_across"))
    )


def assign_dense_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Assign consecutive keys to each group's distinct rows, with nulls first and strings in code-point order."""
    numbered_df = with_running_totals(
        df.withColumn("members", lit(1)), ["members"], order_by, by
    )
    return numbered_df.select(
        *df.columns, (col("running_members") + (start - 1)).alias(key)
    )


def value_positions(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct values with their 1-based positions in ascending order.

    Each value occurs ``ties`` times, from ``first_position`` to ``last_position`` out of ``group_size`` rows.
    """
    counts = df.groupBy(*by, value).agg(count("*").alias("ties"))
    return with_running_totals(counts, ["ties"], [value], by).select(
        *by,
        value,
        "ties",
        (col("running_ties") - col("ties") + 1).alias("first_position"),
        col("running_ties").alias("last_position"),
        col("total_ties").alias("group_size"),
    )


def value_at(value: str, position: Column) -> Column:
    """Return the value at a 1-based position, as an aggregate over :func:`value_positions`."""
    return F.max(
        when(position.between(col("first_position"), col("last_position")), col(value))
    )


def nearest_rank(value: str, share: float) -> Column:
    """Return the nearest-rank quantile at ``share``, as an aggregate over :func:`value_positions`."""
    return value_at(value, ceil(col("group_size") * share))


def interpolated(value: str, share: float) -> Column:
    """Return the linearly interpolated quantile at ``share``, as an aggregate over :func:`value_positions`."""
    offset = (col("group_size") - 1) * share
    lower = value_at(value, floor(offset) + 1)
    upper = value_at(value, ceil(offset) + 1)
    return lower + (upper - lower) * F.max(offset - floor(offset))


def exact_quantiles(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probabilities: Mapping[str, float],
    method: Callable[[str, float], Column] = interpolated,
) -> DataFrame:
    """Return one row per group, with a quantile column for each entry in ``probabilities``."""
    quantiles = [
        method(value, probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return value_positions(df, value, by).groupBy(*by).agg(*quantiles)
