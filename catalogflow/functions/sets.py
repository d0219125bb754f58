"""Compare and hash sets, represented as arrays of distinct items."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    size,
    transform,
    try_divide,
    xxhash64,
)

# An item gets a dense matrix column if at least 1 in _PAIRS_PER_DENSE_HIT set pairs shares it, up to a column limit.
_PAIRS_PER_DENSE_HIT = 500
_MOST_DENSE_ITEMS = 1024
_HITS_AT_ONCE = 2**20


def hash_items(items: Column) -> Column:
    """Map items to 64-bit hashes, which are much cheaper to shuffle and compare than strings."""
    return transform(items, lambda item: xxhash64(item))


def shared_count(left: Column, right: Column) -> Column:
    """Return the size of the intersection."""
    return size(array_intersect(left, right))


def jaccard(
    left: Column, right: Column, intersection_size: Column | None = None
) -> Column:
    """Return the Jaccard similarity (intersection over union); null if both sets are empty."""
    intersection_size = (
        shared_count(left, right) if intersection_size is None else intersection_size
    )
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def iter_intersection_count_blocks(
    left: pa.ChunkedArray, right: pa.ChunkedArray, block_size: int
) -> Iterator[np.ndarray]:
    """Yield the ``left`` by ``right`` matrix of intersection sizes in blocks of up to ``block_size`` rows.

    Runs inside a task. Frequent items are counted by matrix multiplication, the rest with an inverted index.
    """
    left_rows, right_rows = (
        np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())
        for sets in (left, right)
    )
    values = np.concatenate(
        [pc.list_flatten(sets).to_numpy() for sets in (left, right)]
    )
    vocabulary, item_ids = np.unique(values, return_inverse=True)
    left_items, right_items = np.split(item_ids, [len(left_rows)])
    right_freqs = np.bincount(right_items, minlength=len(vocabulary))
    pair_counts = np.bincount(left_items, minlength=len(vocabulary)) * right_freqs
    dense_items = np.argsort(-pair_counts)[:_MOST_DENSE_ITEMS]
    dense_items = dense_items[
        pair_counts[dense_items] * _PAIRS_PER_DENSE_HIT >= len(left) * len(right)
    ]
    item_to_column = np.full(len(vocabulary), -1)
    item_to_column[dense_items] = np.arange(len(dense_items))

    # Sparse items all map to the last column, which is excluded from the matrix product.
    left_matrix, right_matrix = (
        np.zeros((len(sets), len(dense_items) + 1), np.float32)
        for sets in (left, right)
    )
    left_matrix[left_rows, item_to_column[left_items]] = right_matrix[
        right_rows, item_to_column[right_items]
    ] = 1
    is_sparse = (item_to_column[left_items] < 0) & (right_freqs[left_items] > 0)
    left_rows = left_rows[is_sparse]
    left_items = left_items[is_sparse]
    postings = right_rows[np.argsort(right_items)]
    posting_ends = np.cumsum(right_freqs)
    batch_size = max(_HITS_AT_ONCE // right_freqs[left_items].max(initial=1), 1)

    for block_start in range(0, len(left), block_size):
        counts = (
            left_matrix[block_start : block_start + block_size, :-1]
            @ right_matrix[:, :-1].T
        )
        start, end = np.searchsorted(left_rows, (block_start, block_start + block_size))
        for batch in (
            slice(offset, min(offset + batch_size, end))
            for offset in range(start, end, batch_size)
        ):
            lengths = right_freqs[left_items[batch]]
            positions = np.repeat(
                posting_ends[left_items[batch]] - np.cumsum(lengths), lengths
            ) + np.arange(lengths.sum())
            flat_indices = (
                np.repeat(left_rows[batch] - block_start, lengths) * len(right)
                + postings[positions]
            )
            np.add.at(counts.reshape(-1), flat_indices, np.float32(1))
        yield counts


def band_hashes(items: Column, bands: int, width: int) -> Column:
    """Compute one LSH hash per band of ``width`` MinHash values, for a non-empty set from :func:`hash_items`.

    Two sets with Jaccard similarity s collide in a band with probability ``s ** width``. Each set needs
    hundreds of minima, which NumPy computes much faster than Spark's interpreted array functions.
    """
    # The items are already hashed, so multiplying by an odd number gives a new random permutation.
    multipliers = np.random.default_rng(0).integers(
        2**64, size=(bands, width), dtype=np.uint64
    ) | np.uint64(1)

    @arrow_udf("array<long>")
    def minhash_bands(sets: pa.Array) -> pa.Array:
        values = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        hashes = [
            sum(np.minimum.reduceat(values * factor, starts) for factor in band)
            for band in multipliers
        ]
        flat_hashes = np.column_stack(hashes).view(np.int64).ravel()
        return pa.FixedSizeListArray.from_arrays(flat_hashes, bands).cast(
            pa.list_(pa.int64())
        )

    return minhash_bands(items)
