"""Find products with near-duplicate ingredient lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from catalogflow.operators.formulas import build_product_formulas
from catalogflow.operators.similarity import find_similar_sets
from catalogflow.sources.tables import FULL_EXPORT, read_table

MIN_INGREDIENTS = 5
MIN_SIMILARITY = 0.8


def similar_formula_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with an ingredient Jaccard similarity of at least 0.8, such as relaunches and imitations."""
    return find_similar_formulas(read_table(spark, data_dir, FULL_EXPORT))


def find_similar_formulas(
    export: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Return ``id_a``, ``id_b``, ``shared_count`` and ``similarity``, using the ingredients from all rows of each id.

    Products with fewer than five ingredients are excluded to avoid chance matches. Reported metrics are exact.
    Identical formulas are always found; any other qualifying pair is found with at least 99% probability.
    """
    formulas = build_product_formulas(export).withColumnRenamed("formula", "items")
    return find_similar_sets(
        formulas.filter(size("items") >= MIN_INGREDIENTS), threshold
    )
