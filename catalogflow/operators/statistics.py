"""Rank statistics within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, signum, sqrt, try_divide, when

from catalogflow.operators.joins import join_lookup
from catalogflow.operators.ordering import value_positions
from catalogflow.storage.scratch import pin


def spearman(
    df: DataFrame, by: str, column: str, targets: Mapping[str, str]
) -> DataFrame:
    """Return ``row_count`` and the Spearman correlation of ``column`` with each target column, per group.

    ``targets`` maps output names to input columns. Values must not be null. Ties get their average
    rank, and a constant column yields null. Ranks are computed once per distinct value.
    """
    measures = [column, *targets.values()]
    ranked_df = pin(df.select(by, *(col(name).cast("double") for name in measures)))
    positions = value_positions(
        ranked_df.unpivot(by, measures, "measure", "value"), "value", [by, "measure"]
    )
    # Twice the offset from the mean rank: an integer whose mean over the group is exactly 0.
    centred_rank = col("first_position") + col("last_position") - col("group_size") - 1
    ranks = pin(
        positions.select(
            by, "measure", "value", centred_rank.cast("double").alias("rank")
        )
    )
    for name in measures:
        rank_lookup = (
            ranks.filter(col("measure") == name)
            .select(by, "value", "rank")
            .toDF(by, name, f"{name}_rank")
        )
        ranked_df = join_lookup(ranked_df, rank_lookup, [by, name])
    correlations = [
        _cosine(col(f"{column}_rank"), col(f"{target}_rank")).alias(name)
        for name, target in targets.items()
    ]
    return ranked_df.groupBy(by).agg(count("*").alias("row_count"), *correlations)


def _cosine(x: Column, y: Column) -> Column:
    cosine = try_divide(F.sum(x * y), sqrt(F.sum(x * x) * F.sum(y * y)))
    return when(F.abs(cosine) > 1, signum(cosine)).otherwise(cosine)
