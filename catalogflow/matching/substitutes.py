"""Recommend currently listed substitutes for delisted products.

The search is exact: each delisted product is scored against every listed product in its category. Categories are
split into tiles bounded in both dimensions. A task scores a tile with matrix operations instead of materialising a
row per pair, and emits only each product's top-k candidates. A window function then ranks them across tiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from catalogflow.functions.measures import is_valid_price
from catalogflow.functions.sets import hash_items, iter_intersection_count_blocks
from catalogflow.functions.sizes import approx_total_amount
from catalogflow.functions.text import strip_non_alphanumeric, parse_ingredients, words
from catalogflow.operators import joins
from catalogflow.operators.calendar import get_latest_snapshot_name
from catalogflow.operators.cleaning import clean
from catalogflow.operators.survivors import deduplicate_by_key
from catalogflow.session import task_count
from catalogflow.sources.tables import SNAPSHOTS, read_table
from catalogflow.storage.scratch import pin, scratch_scope

MAX_SUGGESTIONS = 5
WEIGHTS = {
    "ingredient_similarity": 0.45,
    "description_similarity": 0.3,
    "price_similarity": 0.15,
    "size_similarity": 0.1,
}

# Rounding error tolerances for scores computed in single and double precision, respectively.
_ROUGH_ROUNDING, _ROUNDING = 1e-4, 1e-12

# Scoring a pair in a matrix is much cheaper than in a join, so the tile side is scaled up by this factor.
_TILE_FACTOR = 16
_ROWS_PER_TASK, _PAIRS_AT_ONCE = 2**16, 2**19
_FEATURE_COLUMNS = ("shelf", "ingredients", "words", "word_count", "amount", "price")

# Score components. A gap is the absolute difference between two logarithms.
_MEASURES = ("ingredient_similarity", "description_similarity", "price_gap", "size_gap")


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five listed products from the same category for each product missing from the latest snapshot."""
    return suggest_substitutes(read_table(spark, data_dir, SNAPSHOTS))


def suggest_substitutes(snapshots: DataFrame) -> DataFrame:
    """Return substitutes for each delisted ``product_id`` in the raw snapshots, ranked by ``position`` (1 is best).

    ``score`` ranges from 0 to 1 and is the weighted sum of ingredient, description, price and size similarity,
    each of which is also returned. A delisted product's features come from its latest cleaned row.
    """
    snapshots = snapshots.filter(col("id").isNotNull())
    is_latest = col("snapshot") == get_latest_snapshot_name(snapshots)
    cleaned = clean(snapshots)
    last_seen = cleaned.groupBy("id").agg(F.max("snapshot").alias("snapshot"))
    with scratch_scope(snapshots.sparkSession) as keep:
        delisted = joins.prepare_lookup_table(
            last_seen.join(
                snapshots.filter(is_latest).select("id").distinct(), "id", "left_anti"
            )
        )
        flagged = cleaned.join(
            delisted.withColumn("_is_last", lit(True)), ["id", "snapshot"], "left"
        )
        latest_rows = flagged.filter(is_latest | col("_is_last")).drop("_is_last")
        profiles = pin(_drop_singleton_words(pin(_build_profiles(latest_rows))))
        return keep(
            _select_top_substitutes(
                departed=profiles.filter(~is_latest), listed=profiles.filter(is_latest)
            )
        )


def _build_profiles(cleaned: DataFrame) -> DataFrame:
    """Build one feature row per product and snapshot, with text fields as sets of token hashes."""
    attribute_columns = (
        "name",
        "category",
        "size",
        "currentPrice",
        "details",
        "ingredients",
    )
    price = col("currentPrice")
    return deduplicate_by_key(cleaned, attribute_columns, ("id", "snapshot")).select(
        "id",
        "snapshot",
        "name",
        strip_non_alphanumeric(col("category")).alias("shelf"),
        hash_items(parse_ingredients(coalesce("ingredients", lit("")))).alias(
            "ingredients"
        ),
        hash_items(words(concat_ws(" ", "name", "details"))).alias("words"),
        approx_total_amount(col("size")).alias("amount"),
        when(is_valid_price(price), price).alias("price"),
    )


def _drop_singleton_words(profiles: DataFrame) -> DataFrame:
    """Drop words that occur in only one product, while still counting them in ``word_count``.

    These words never appear in an intersection, so scores are unchanged. Dropping them lets products that
    differ only by a SKU or a unique name be detected as duplicates.
    """
    by_word = profiles.select("id", explode("words").alias("word")).groupBy("word")
    singletons = by_word.agg(
        F.min("id").alias("id"), F.count("*").alias("uses")
    ).filter(col("uses") == 1)
    shared_words = coalesce(array_except("words", "lone"), "words")
    return (
        profiles.join(
            singletons.groupBy("id").agg(collect_list("word").alias("lone")),
            "id",
            "left",
        )
        .withColumns({"word_count": size("words"), "words": shared_words})
        .drop("lone")
    )


def _select_top_substitutes(departed: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the top-scoring listed products for each delisted product, breaking ties by lowest id."""
    # Among listed products with identical features, only the lowest ids can reach the top k.
    duplicate_rank = row_number().over(
        Window.partitionBy(*_FEATURE_COLUMNS).orderBy("id")
    )
    listed = pin(
        listed.withColumn("place", duplicate_rank)
        .filter(col("place") <= MAX_SUGGESTIONS)
        .drop("place")
    )
    return _ranked(_generate_candidates(departed, listed))


def _generate_candidates(departed: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the top candidate pairs per tile. Each delisted/listed pair in a category falls in exactly one tile."""
    is_listed = col("is_listed")
    tile_side = joins.TILE_SIDE * _TILE_FACTOR
    profiles = departed.withColumn("is_listed", lit(False)).unionByName(
        listed.withColumn("is_listed", lit(True))
    )
    profiles = profiles.select(
        *("id", "name", "snapshot", "is_listed", "ingredients", "words", "word_count"),
        xxhash64("shelf").alias("shelf"),
        size("ingredients").alias("ingredient_count"),
        log("price").alias("log_price"),
        log("amount").alias("log_amount"),
    )
    grid_shape = ceil(count_if(~is_listed) / tile_side).alias("rows"), ceil(
        count_if(is_listed) / tile_side
    ).alias("columns")
    grid_rows = col("rows")
    grid_columns = col("columns")
    with_grid_shape = joins.with_group_aggregates(
        profiles, "shelf", *grid_shape, having=grid_rows * grid_columns > 0
    )

    replica_count = when(is_listed, grid_rows).otherwise(grid_columns)
    num_tasks = max(
        task_count(listed.sparkSession),
        with_grid_shape.agg(zeroifnull(F.sum(replica_count))).first()[0]
        // _ROWS_PER_TASK,
    )
    tile_row = when(is_listed, col("copy")).otherwise(pmod(xxhash64("id"), grid_rows))
    tile_column = when(is_listed, pmod(xxhash64("id"), grid_columns)).otherwise(
        col("copy")
    )
    tiled = with_grid_shape.withColumn(
        "copy", explode(sequence(lit(0), replica_count - 1))
    )
    tiled = tiled.select(
        *profiles.columns, (tile_row * grid_columns + tile_column).alias("tile")
    )
    # Assign each category's tiles round-robin, since hash partitioning would spread them unevenly across tasks.
    tiled = tiled.withColumn(
        "task", ((pmod("shelf", lit(num_tasks)) + col("tile")) % num_tasks).cast("int")
    )
    schema = (
        "product_id {id}, product_name {name}, last_snapshot {snapshot}, substitute_id {id}, substitute_name {name}, "
        + ", ".join(f"{name} double" for name in _MEASURES)
    ).format(**dict(profiles.dtypes))
    return (
        tiled.repartitionById(num_tasks, "task")
        .groupBy("task", "shelf", "tile")
        .applyInArrow(_select_tile_candidates, schema)
    )


def _select_tile_candidates(tile: pa.Table) -> pa.Table:
    """Return each delisted product's top-k pairs in a tile, plus any within rounding tolerance of the cutoff."""
    delisted = tile.filter(pc.invert(tile["is_listed"]))
    listed = tile.filter(tile["is_listed"]).sort_by("id")
    # Fill with opposite infinities so that a missing price or size always gives an infinite gap.
    delisted_features = _extract_numeric_features(delisted, np.inf)
    listed_features = _extract_numeric_features(listed, -np.inf)
    delisted_f32 = delisted_features.astype(np.float32)[:, :, None]
    listed_f32 = listed_features.astype(np.float32)
    block_rows = max(_PAIRS_AT_ONCE // len(listed), 1)
    k = min(MAX_SUGGESTIONS, len(listed))
    blocks = (
        iter_intersection_count_blocks(delisted[name], listed[name], block_rows)
        for name in ("ingredients", "words")
    )
    candidates = []
    for offset, *intersection_counts in zip(
        range(0, len(delisted), block_rows), *blocks
    ):
        approx_scores = _compute_scores(
            *_compute_measures(
                intersection_counts,
                delisted_f32[:, offset : offset + block_rows],
                listed_f32,
            )
        )
        cutoff = np.partition(approx_scores, -k)[:, -k, None] - _ROUGH_ROUNDING
        row_idx, col_idx = np.divmod(
            np.flatnonzero(approx_scores >= cutoff), len(listed)
        )
        exact_measures = np.stack(
            _compute_measures(
                [counts[row_idx, col_idx] for counts in intersection_counts],
                delisted_features[:, offset + row_idx],
                listed_features[:, col_idx],
            )
        )
        top_k_idx = _select_top_k_pairs(row_idx, exact_measures, k)
        candidates.append(
            (
                offset + row_idx[top_k_idx],
                col_idx[top_k_idx],
                exact_measures[:, top_k_idx],
            )
        )
    row_idx, col_idx, exact_measures = map(np.hstack, zip(*candidates))
    products = delisted.select(["id", "name", "snapshot"]).take(row_idx)
    substitutes = listed.select(["id", "name"]).take(col_idx)
    names = [
        "product_id",
        "product_name",
        "last_snapshot",
        "substitute_id",
        "substitute_name",
        *_MEASURES,
    ]
    return pa.table(
        [*products.columns, *substitutes.columns, *exact_measures], names=names
    )


def _extract_numeric_features(profiles: pa.Table, fill_value: float) -> np.ndarray:
    names = "ingredient_count", "word_count", "log_price", "log_amount"
    features = np.stack([profiles[name].to_numpy() for name in names])
    return np.where(np.isfinite(features), features, fill_value)


def _compute_measures(
    intersection_counts: list[np.ndarray],
    left_features: np.ndarray,
    right_features: np.ndarray,
) -> list[np.ndarray]:
    """Compute ``_MEASURES`` from ingredient and word intersection counts and each side's :func:`_extract_numeric_features`."""
    similarities = [
        count / (np.maximum(left, 1) + right - count)
        for count, left, right in zip(
            intersection_counts, left_features, right_features
        )
    ]
    return similarities + [
        np.abs(left - right)
        for left, right in zip(left_features[2:], right_features[2:])
    ]


def _compute_scores(
    ingredients: np.ndarray, description: np.ndarray, *gaps: np.ndarray
) -> np.ndarray:
    similarities = ingredients, description, *(np.exp(-gap) for gap in gaps)
    return sum(value * weight for value, weight in zip(similarities, WEIGHTS.values()))


def _select_top_k_pairs(
    row_idx: np.ndarray, measures: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of pairs that reach their row's k-th best score, keeping the first ``k`` with identical measures."""
    scores = _compute_scores(*measures)
    order = np.lexsort((*measures, -scores, row_idx))
    row_idx = row_idx[order]
    scores = scores[order]
    measures = measures[:, order]
    is_candidate = (
        scores >= scores[np.searchsorted(row_idx, row_idx) + k - 1] - _ROUNDING
    )
    is_candidate[k:] &= (row_idx[k:] != row_idx[:-k]) | (
        measures[:, k:] != measures[:, :-k]
    ).any(axis=0)
    return order[is_candidate]


def _ranked(pairs: DataFrame) -> DataFrame:
    """Score the pairs and keep the top k per product. Price and size similarity are the ratio of smaller to larger."""
    ratios = {
        f"{name}_similarity": exp(-col(f"{name}_gap")) for name in ("price", "size")
    }
    position = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("score"), "substitute_id")
    )
    return (
        pairs.withColumns(ratios)
        .drop("price_gap", "size_gap")
        .withColumn(
            "score", sum(col(name) * weight for name, weight in WEIGHTS.items())
        )
        .withColumn("position", position)
        .filter(col("position") <= MAX_SUGGESTIONS)
    )
