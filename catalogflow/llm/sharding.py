"""Range-partition documents into shards of nearly equal byte size using sampled split points.

Each document gets a hash key, so every shard is a representative sample of the corpus. A size-weighted sample
of the keys gives boundaries for many small ranges. An exact aggregation finds the ranges that are still oversized,
and those are resampled and split again. A shard consists of consecutive ranges. The number of samples and
ranges depends on the shard count and the tolerance, not on the data volume.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
    zeroifnull,
)

from catalogflow.llm.arrays import lengths_to_offsets
from catalogflow.llm.columns import null_to_empty, temp_column_name
from catalogflow.storage.scratch import pin, scratch_scope

RECORD_OVERHEAD = 16
SAMPLES_PER_RANGE = 16

# A key's high bits hash the text and its low bits hash the id, so duplicates sort together but can still be split.
_ID_BITS = 24
_MIN_KEY = -(2**63)


class _KeyRanges(NamedTuple):
    """Statistics for the non-empty key ranges, in key order."""

    least: np.ndarray
    greatest: np.ndarray
    size: np.ndarray
    rows: np.ndarray


def record_size(text: Column | str = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text plus a fixed framing overhead."""
    return octet_length(null_to_empty(text)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs_df: DataFrame, num_shards: int, tolerance: float = 0.01
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the zero-based position in the shard) to rows with ``doc_id`` and ``text``.

    Shard sizes deviate from the mean by at most the relative ``tolerance`` or the size of the largest document,
    whichever is greater. Identical texts share a shard unless their combined size exceeds that bound. The result
    is independent of input order and partitioning.

    Null text is treated as empty, long texts are never split, and a null id is treated like any other id. Rows with
    the same id and text count as one large document and get consecutive slots. Small inputs may leave shards empty,
    and empty input returns no rows. Existing ``shard`` and ``slot`` columns are overwritten; others pass through.
    """
    if num_shards < 1 or tolerance <= 0:
        raise ValueError("the shard count and the tolerance must be positive")
    text_bits = shiftleft(xxhash64(null_to_empty("text")), _ID_BITS)
    key = text_bits.bitwiseOR(pmod(xxhash64("doc_id"), lit(2**_ID_BITS)))
    with scratch_scope(docs_df.sparkSession):
        ranges = _subdivide_key_ranges(
            pin(docs_df.select(key.alias("key"), record_size().alias("size"))),
            tolerance / num_shards,
        )

    byte_offsets = lengths_to_offsets(ranges.size)
    row_offsets = lengths_to_offsets(ranges.rows)[:-1]
    shard_ids = (
        (byte_offsets[:-1] + ranges.size / 2) * num_shards // byte_offsets[-1]
    ).astype(np.int64)
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    sort_col = temp_column_name()
    offset_col = temp_column_name()
    shard_cols = {
        "shard": _lookup_by_range(key, ranges.least, shard_ids).cast("int"),
        offset_col: _lookup_by_range(key, ranges.least, first_slots),
    }
    slot = (
        col(offset_col)
        + row_number().over(
            Window.partitionBy("shard", offset_col).orderBy(sort_col, "doc_id")
        )
        - 1
    )
    return (
        docs_df.withColumns({sort_col: key, **shard_cols})
        .withColumn("slot", slot)
        .drop(sort_col, offset_col)
    )


def write_shards(
    docs_df: DataFrame, path: str, num_shards: int, tolerance: float = 0.01
) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet table partitioned by shard."""
    assign_shards(docs_df, num_shards, tolerance).write.partitionBy("shard").parquet(
        path
    )


def _subdivide_key_ranges(records_df: DataFrame, max_fraction: float) -> _KeyRanges:
    """Split key ranges until no splittable range exceeds ``max_fraction`` of the total bytes."""
    total_size, max_record_size = records_df.agg(
        zeroifnull(F.sum("size")), zeroifnull(F.max("size"))
    ).first()
    limit = total_size * max_fraction
    bounds = np.array([_MIN_KEY])
    while True:
        ranges = _compute_range_stats(records_df, bounds)
        is_single_text = ranges.least >> _ID_BITS == ranges.greatest >> _ID_BITS
        needs_split = (ranges.least < ranges.greatest) & (
            ranges.size > np.where(is_single_text, max(limit, max_record_size), limit)
        )
        if not needs_split.any():
            return ranges
        # Split between texts unless the range has only one. Splitting before its last key guarantees progress.
        granularity = np.where(is_single_text, 1, 2**_ID_BITS) * needs_split
        last_keys = ranges.greatest[needs_split] & -granularity[needs_split]
        bounds = np.unique(
            np.concatenate(
                (
                    bounds,
                    last_keys,
                    _sample_split_points(
                        records_df, ranges.least, granularity, limit / 2
                    ),
                )
            )
        )


def _compute_range_stats(records_df: DataFrame, bounds: np.ndarray) -> _KeyRanges:
    range_id = _lookup_by_range(col("key"), bounds, np.arange(len(bounds))).alias(
        "range"
    )
    stats_df = (
        records_df.select("*", range_id)
        .groupBy("range")
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    return _KeyRanges(
        *(
            column.to_numpy()
            for column in stats_df.toArrow().sort_by("range").columns[1:]
        )
    )


def _sample_split_points(
    records_df: DataFrame, bounds: np.ndarray, granularity: np.ndarray, step: float
) -> np.ndarray:
    """Sample split points about ``step`` bytes apart, aligned to each range's ``granularity`` (0 skips the range).

    Sampling probability is proportional to record size. A key weighted above ``step`` gets its own range.
    """
    bytes_per_sample = step / SAMPLES_PER_RANGE
    uniform_hash = pmod(xxhash64("key", lit(len(bounds))), lit(2**53)) / 2**53
    sampled_df = records_df.filter(
        uniform_hash * bytes_per_sample < col("size")
    ).withColumn("grain", _lookup_by_range(col("key"), bounds, granularity))
    sample = sampled_df.filter(col("grain") > 0).groupBy(
        col("key").bitwiseAND(-col("grain")).alias("key"), "grain"
    )
    sample = (
        sample.agg(F.sum(F.greatest("size", lit(bytes_per_sample))))
        .toArrow()
        .sort_by("key")
    )
    keys, granularities, weights = (column.to_numpy() for column in sample.columns)

    cum_weights = np.cumsum(weights)
    return np.concatenate(
        (
            keys[cum_weights // step > (cum_weights - weights) // step],
            (keys + granularities)[weights > step],
        )
    )


def _lookup_by_range(key: Column, bounds: np.ndarray, values: np.ndarray) -> Column:
    """Return the value for the range containing ``key``, using a binary search over the ranges' lower bounds."""

    def look_up(keys: pa.Array) -> pa.Array:
        return pa.array(values[np.searchsorted(bounds, keys.to_numpy(), "right") - 1])

    return arrow_udf(look_up, "long")(key)
