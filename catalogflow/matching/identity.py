"""Entity resolution: group the ids and names that refer to the same product or brand."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    min_by,
    overlay,
    sequence,
    struct,
    substring_index,
    transform,
    when,
)

from catalogflow.functions.text import (
    strip_non_alphanumeric,
    normalize_name,
    hash_if_long,
)
from catalogflow.operators.components import shared_key_components
from catalogflow.operators.joins import with_group_aggregates
from catalogflow.sources.tables import FULL_EXPORT, read_clean
from catalogflow.storage.scratch import pin

# Matching shorter names at edit distance 1 produces too many false positives.
MIN_FUZZY_MATCH_LENGTH = 6


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the ids in the full export that are relistings of the same product."""
    return find_identity_groups(read_clean(spark, data_dir, FULL_EXPORT))


def brand_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each cleaned brand name to the most frequent spelling in its group, to standardise the brand dimension."""
    return find_preferred_spellings(read_clean(spark, data_dir, FULL_EXPORT))


def find_identity_groups(cleaned: DataFrame) -> DataFrame:
    """Return each ``id`` with its ``group_id`` (the group's minimum id) and ``group_size``.

    Ids match if they share a URL, ignoring query string and fragment, or have the same brand, name and
    size. Matching is transitive. Null and empty strings never match.
    """
    products = cleaned.filter(col("id").isNotNull()).withColumnRenamed("id", "node")
    url_key = _key_if_non_empty(substring_index(substring_index("URL", "?", 1), "#", 1))
    attribute_key = _key_if_non_empty(
        col("brand"), normalize_name(col("name")), normalize_name(col("size"))
    )
    components = shared_key_components(
        products.select("node", explode(array(url_key, attribute_key)).alias("key"))
    )
    grouped = with_group_aggregates(
        components,
        "component",
        F.min("node").alias("least"),
        count("*").alias("members"),
    )
    return (
        products.select("node")
        .distinct()
        .join(grouped, "node", "left")
        .select(
            col("node").alias("id"),
            coalesce("least", "node").alias("group_id"),
            coalesce("members", lit(1)).alias("group_size"),
        )
    )


def find_preferred_spellings(cleaned: DataFrame) -> DataFrame:
    """Return each ``brand_name`` with its ``row_count`` and its group's ``preferred_name`` and ``group_size``.

    Names match if their alphanumeric forms are equal, or are one edit apart and both at least six characters long.
    """
    brand_counts = pin(
        cleaned.groupBy(col("brand").alias("node")).agg(count("*").alias("row_count"))
    )
    normalized_names = brand_counts.select(
        "node", strip_non_alphanumeric(col("node")).alias("form")
    ).filter(col("form") != "")
    patterns = normalized_names.select(
        "node", explode(_one_edit_patterns(col("form"))).alias("key")
    )
    labelled = brand_counts.join(shared_key_components(patterns), "node", "left")
    grouped = with_group_aggregates(
        labelled.withColumn("component", coalesce("component", "node")),
        "component",
        min_by("node", struct(-col("row_count"), "node")).alias("preferred_name"),
        count("*").alias("group_size"),
    )
    return grouped.select(
        col("node").alias("brand_name"), "row_count", "preferred_name", "group_size"
    )


def _key_if_non_empty(*parts: Column) -> Column:
    return when(reduce(and_, (part != "" for part in parts)), array(*parts))


def _one_edit_patterns(name: Column) -> Column:
    """Generate match keys by substituting or inserting a wildcard at each position. Short names get only an exact key.

    Two names share a wildcard pattern if and only if their edit distance is at most 1, which avoids pairwise comparison.
    """
    length = F.length(name)

    def build_wildcard_patterns(replace_length: int) -> Column:
        return transform(
            sequence(lit(1), length + 1 - replace_length),
            lambda position: hash_if_long(
                overlay(name, lit("*"), position, replace_length)
            ),
        )

    patterns = concat(
        build_wildcard_patterns(replace_length=1),
        build_wildcard_patterns(replace_length=0),
    )
    return when(length >= MIN_FUZZY_MATCH_LENGTH, patterns).otherwise(
        array(hash_if_long(name))
    )
