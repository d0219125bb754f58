"""Aggregate each product's ingredients across all of its raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, posexplode, sort_array

from catalogflow.functions.text import parse_ingredients


def explode_ingredients(export_df: DataFrame) -> DataFrame:
    """Explode raw rows with a non-null id into one row per ``ingredient``, with its list ``index``."""
    exploded = posexplode(parse_ingredients(col("ingredients"))).alias(
        "index", "ingredient"
    )
    return export_df.filter(col("id").isNotNull()).select("id", exploded)


def build_product_formulas(export_df: DataFrame) -> DataFrame:
    """Return ``id`` and ``formula`` (sorted distinct ingredients) for each product that has ingredients.

    Sets are partially aggregated before the shuffle, so their size depends on the number of distinct
    ingredients rather than the number of duplicate rows.
    """
    return (
        explode_ingredients(export_df)
        .groupBy("id")
        .agg(sort_array(collect_set("ingredient")).alias("formula"))
    )
