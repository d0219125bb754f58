"""Deduplicate products deterministically, keeping one source row per product."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct

from catalogflow.schemas import DERIVED_FROM, quoted

_PRIMARY_SORT_COLUMNS = ("name", "currentPrice")


def deduplicate_by_key(
    cleaned: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the first row per key, with the keys, ``columns`` (all by default) and a ``source_rows`` count.

    Rows are ordered by name, then price, then the remaining columns in schema order, with nulls first.
    Null keys are treated as one product. The row is selected with a ``min`` aggregate, so heavily
    duplicated ids are partially aggregated before the shuffle.
    """
    value_columns = [name for name in cleaned.columns if name not in keys]
    output_columns = value_columns if columns is None else list(columns)
    fields = [
        *get_sort_columns(value_columns, output_columns),
        *(name for name in output_columns if name in DERIVED_FROM),
    ]
    deduplicated_df = cleaned.groupBy(*keys).agg(
        F.min(struct(*map(quoted, fields))).alias("least"),
        count("*").alias("source_rows"),
    )
    return deduplicated_df.select(
        *keys, *(f"least.{quoted(name)}" for name in output_columns), "source_rows"
    )


def get_identified_products(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Return ``id`` and the given columns for each deduplicated product with a non-null id."""
    return deduplicate_by_key(cleaned.filter(col("id").isNotNull()), columns).drop(
        "source_rows"
    )


def get_last_listed_products(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`get_identified_products`, but use the latest ``snapshot`` that contains each product.

    Spark keeps only the first row per id in each task before the shuffle.
    """
    sort_columns = get_sort_columns(cleaned.drop("id", "snapshot").columns, columns)
    latest_first = Window.partitionBy("id").orderBy(
        desc("snapshot"), *map(quoted, sort_columns)
    )
    ranked_df = cleaned.filter(col("id").isNotNull()).withColumn(
        "_place", row_number().over(latest_first)
    )
    return ranked_df.filter(col("_place") == 1).select(
        "id", *map(quoted, columns), "snapshot"
    )


def get_sort_columns(
    columns: Sequence[str], output_columns: Sequence[str]
) -> list[str]:
    """Return the shortest prefix of the sort order that covers ``output_columns`` or, if derived, their sources.

    Later columns cannot affect the result and are pruned, so most reports never read the large text columns.
    """
    order = [
        *_PRIMARY_SORT_COLUMNS,
        *(
            name
            for name in columns
            if name not in (*_PRIMARY_SORT_COLUMNS, *DERIVED_FROM)
        ),
    ]
    last_index = max(
        order.index(source)
        for name in output_columns
        for source in DERIVED_FROM.get(name, (name,))
    )
    return order[: last_index + 1]
