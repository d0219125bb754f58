"""Set similarity self-join that avoids comparing all pairs.

1. Identical sets are deduplicated under their minimum id and expanded into pairs only in the output.
2. MinHash LSH assigns similar sets to the same buckets. Band width grows with the number of sets,
   so random collisions per set stay roughly constant and the cost stays close to linear.
3. Buckets that are still oversized, e.g. when many products share a base, are split losslessly by prefix
   filtering on the rarest items (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search").
4. The remaining candidate pairs are verified exactly in a tiled join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)

from catalogflow.functions.evaluation import evaluate_once
from catalogflow.functions.sets import band_hashes, hash_items, jaccard, shared_count
from catalogflow.operators.joins import (
    explode_tiles,
    assign_tile,
    repartitioned_join,
    with_group_aggregates,
)
from catalogflow.storage.scratch import pin

# Maximum false negative rate for a pair exactly at the threshold. It is far lower for more similar pairs.
MAX_MISS_RATE = 0.01
# Band width increases by one MinHash value each time the number of sets grows by this factor.
GROWTH_PER_HASH = 6
# Buckets with more sets than this are split by prefix filtering.
LARGE_BUCKET_THRESHOLD = 64

# Prevents floating-point error from dropping pairs exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9


def find_similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Find ``id`` pairs whose ``items`` have a Jaccard similarity of at least ``threshold``.

    ``items`` must be sorted, distinct and non-empty. Returns ``id_a`` < ``id_b`` with exact ``shared_count``
    and ``similarity``. Identical sets are always found; other pairs are found with at least 99% probability.
    """
    sets = pin(sets.select("id", hash_items(col("items")).alias("items")))
    distinct_sets = pin(
        sets.groupBy("items").agg(F.min("id").alias("set"), count("*").alias("copies"))
    )
    duplicate_sets = distinct_sets.filter(col("copies") > 1)
    unique_sets = distinct_sets.filter(col("copies") == 1)
    id_mapping = sets.join(duplicate_sets, "items").unionByName(
        unique_sets.withColumn("id", col("set"))
    )

    set_ref = struct("set", "copies")
    self_pairs = duplicate_sets.select(
        set_ref.alias("a"),
        set_ref.alias("b"),
        F.size("items").alias("shared_count"),
        lit(1.0).alias("similarity"),
    )
    return _expand_to_id_pairs(
        self_pairs.unionByName(_find_similar_pairs(distinct_sets, threshold)),
        id_mapping,
    )


def choose_lsh_bands(set_count: int, threshold: float) -> tuple[int, int]:
    """Return the band count and band width that keep the false negative rate within ``MAX_MISS_RATE``."""
    band_width = math.ceil(math.log(max(set_count, 2), GROWTH_PER_HASH))
    collision_prob = threshold**band_width
    return (
        math.ceil(math.log(MAX_MISS_RATE) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    ), band_width


def assign_candidate_buckets(distinct_sets: DataFrame, threshold: float) -> DataFrame:
    """Return one row per ``set`` and ``bucket`` that it shares with another set.

    A pair only needs comparing in buckets where ``leads`` is true for its smaller set. ``sets`` is the
    bucket size and ``leaders`` is the number of its sets with ``leads`` true.
    """
    buckets = band_hashes(
        col("items"), *choose_lsh_bands(distinct_sets.count(), threshold)
    )
    signatures = pin(distinct_sets.select("set", buckets.alias("buckets")))
    entries = pin(
        _filter_pairable_buckets(
            signatures.select(
                "set", explode("buckets").alias("bucket"), lit(True).alias("leads")
            )
        )
    )
    oversized_df = entries.filter(col("sets") > LARGE_BUCKET_THRESHOLD).select(
        "set", "bucket"
    )
    if oversized_df.isEmpty():
        return entries
    prefixes = _select_prefix_items(
        distinct_sets.join(oversized_df, "set", "left_semi"), threshold
    )
    split_df = pin(
        oversized_df.join(prefixes, "set").select(
            "set", xxhash64("bucket", "item").alias("bucket"), "leads"
        )
    )
    return entries.filter(col("sets") <= LARGE_BUCKET_THRESHOLD).unionByName(
        _filter_pairable_buckets(split_df)
    )


def _filter_pairable_buckets(entries: DataFrame) -> DataFrame:
    counts = count("*").alias("sets"), count_if("leads").alias("leaders")
    return with_group_aggregates(
        entries, "bucket", *counts, having=(col("sets") > 1) & (col("leaders") > 0)
    )


def _select_prefix_items(distinct_sets: DataFrame, threshold: float) -> DataFrame:
    """Return the prefix of each ``set``: every ``item`` that could be the rarest one shared with a similar set.

    An item qualifies if it and the set's more frequent items are enough to reach the threshold. ``leads`` is
    true if this also holds against a set of equal or greater size, which requires a larger overlap.
    """
    set_items = distinct_sets.select(
        "set", F.size("items").alias("size"), explode("items").alias("item")
    )
    item_frequencies = with_group_aggregates(
        set_items, "item", count("*").alias("uses")
    )
    max_overlap = row_number().over(
        Window.partitionBy("set").orderBy(desc("uses"), "item")
    )
    size = col("size")
    return (
        item_frequencies.withColumn("most_shared", max_overlap)
        .filter(col("most_shared") >= size * threshold - _ROUNDING_TOLERANCE)
        .select(
            "set",
            "item",
            (col("most_shared") >= _min_overlap(size, size, threshold)).alias("leads"),
        )
    )


def _min_overlap(size_a: Column, size_b: Column, threshold: float) -> Column:
    """Return the minimum overlap required for two sets of these sizes to reach the threshold."""
    return (size_a + size_b) * (threshold / (1 + threshold)) - _ROUNDING_TOLERANCE


def _find_similar_pairs(distinct_sets: DataFrame, threshold: float) -> DataFrame:
    """Find similar pairs of distinct sets. Candidates are verified in the join task, so only matches are shuffled."""
    entries = pin(
        assign_candidate_buckets(distinct_sets, threshold).join(distinct_sets, "set")
    )
    entry = struct("set", "copies", "items")
    set_id = col("set")
    num_rows = col("leaders")
    num_cols = col("sets")
    left = entries.filter("leads").select(
        "bucket", assign_tile(set_id, num_rows), explode_tiles(num_cols), entry
    )
    right = entries.select(
        "bucket", explode_tiles(num_rows), assign_tile(set_id, num_cols), entry
    )
    tile_keys = ["bucket", "row", "column"]
    candidates = repartitioned_join(
        left.toDF(*tile_keys, "a"), right.toDF(*tile_keys, "b"), tile_keys
    )

    items_a = col("a.items")
    items_b = col("b.items")
    size_a, size_b = F.size(items_a), F.size(items_b)
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("a.set") < col("b.set"))
    )
    min_overlap = _min_overlap(size_a, size_b, threshold)
    return (
        candidates.filter(is_ordered & (size_a >= min_overlap))
        .withColumn("shared_count", evaluate_once(shared_count(items_a, items_b)))
        .filter(col("shared_count") >= min_overlap)
        .withColumn("similarity", jaccard(items_a, items_b, col("shared_count")))
        .select(
            *(col(side).dropFields("items").alias(side) for side in "ab"),
            "shared_count",
            "similarity",
        )
        .distinct()
    )


def _expand_to_id_pairs(pairs: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Expand pairs of deduplicated sets into pairs of their original ids using tiled joins."""
    id_mapping = id_mapping.select("set", assign_tile(col("id"), col("copies")), "id")
    for side in "ab":
        pairs = pairs.withColumn(f"set_{side}", col(f"{side}.set"))
        pairs = pairs.withColumn(
            f"tile_{side}", explode_tiles(col(f"{side}.copies"))
        ).drop(side)
    for side in "ab":
        keys = [f"set_{side}", f"tile_{side}"]
        pairs = repartitioned_join(pairs, id_mapping.toDF(*keys, f"id_{side}"), keys)
    return pairs.filter(
        (col("set_a") != col("set_b")) | (col("id_a") < col("id_b"))
    ).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "shared_count",
        "similarity",
    )
