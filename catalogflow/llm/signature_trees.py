"""Signature tree nodes, and the lower tree levels that compare two tiles of token sets within a single task.

A node stores the bitwise OR of its sets' token bitmaps and their minimum and maximum size. The bits shared by two
nodes bound the overlap of any two sets in their subtrees. Above the tile level, tokens are hashed into a fixed-width
bitmap. Within a tile pair, every shared token has a dedicated bit, so the bound is exact at the leaves.
"""

from __future__ import annotations

from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from catalogflow.llm.arrays import RaggedArray, to_ragged_array

FANOUT = 4
FOLDED_WORDS = 32
_WORDS_PER_BATCH = 2**20


class TreeLevel(NamedTuple):
    """One level of a tree. The children of node ``i`` are the ``FANOUT`` nodes starting at ``i * FANOUT``."""

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> TreeLevel:
        child_offsets = np.arange(0, len(self.bitmap), FANOUT)
        reducers = np.bitwise_or, np.minimum, np.maximum
        return TreeLevel(
            *(
                reducer.reduceat(values, child_offsets)
                for reducer, values in zip(reducers, self)
            )
        )


def can_meet_threshold(
    overlap: Any,
    left_sizes: tuple[Any, Any],
    right_sizes: tuple[Any, Any],
    min_percent: int,
) -> Any:
    """Check whether sets in two size ranges, sharing at most ``overlap`` tokens, can meet the Jaccard threshold.

    The check is exact for two individual sets and their true overlap. Accepts arrays or Spark columns.
    """
    (left_min, left_max), (right_min, right_max) = left_sizes, right_sizes
    has_min_overlap = (100 + min_percent) * overlap >= min_percent * (
        left_min + right_min
    )
    return (
        has_min_overlap
        & (100 * left_max >= min_percent * right_min)
        & (100 * right_max >= min_percent * left_min)
    )


def folded_bitmaps(tokens: pa.Array) -> pa.Array:
    """Hash each set into a bitmap of ``FOLDED_WORDS`` 64-bit words, setting one bit per token."""
    sets = to_ragged_array(tokens)
    bits = np.zeros((len(tokens), 64 * FOLDED_WORDS), bool)
    bits[
        np.repeat(np.arange(len(tokens)), sets.lengths), sets.values % bits.shape[1]
    ] = True
    return RaggedArray(
        np.packbits(bits).view(np.int64), np.arange(len(tokens) + 1) * FOLDED_WORDS
    ).to_arrow()


def find_spanning_edges(tiles: pa.Table, min_percent: int) -> pa.Table:
    """Return edges spanning each component of similar sets across sides 0 and 1, or within side 0 if 1 is absent."""
    tiles = tiles.sort_by("size")
    ids = tiles["set_id"].to_numpy()
    sides = tiles["side"].to_numpy()
    sets = to_ragged_array(tiles["tokens"])
    leaves = TreeLevel(_build_bitmaps(sets), sets.lengths, sets.lengths)
    left = np.flatnonzero(sides == 0)
    right = np.flatnonzero(sides == sides.max())
    left_idx, right_idx = find_leaf_pairs(
        *(TreeLevel(*(values[side] for values in leaves)) for side in (left, right)),
        min_percent,
    )

    component_ids = ids.copy()
    edges = np.stack((left[left_idx], right[right_idx]))
    while (component_ids[edges[0]] != component_ids[edges[1]]).any():
        np.minimum.at(component_ids, edges.ravel(), component_ids[edges[::-1]].ravel())
    return pa.table(
        {
            "node": ids[component_ids != ids],
            "other": component_ids[component_ids != ids],
        }
    )


def find_leaf_pairs(
    left: TreeLevel, right: TreeLevel, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree for each side and traverse both top-down, pruning node pairs that cannot meet the threshold."""
    levels = [(left, right)]
    while any(len(nodes.bitmap) > 1 for nodes in levels[-1]):
        levels.append(tuple(nodes.parents() for nodes in levels[-1]))

    child_offsets = np.indices((FANOUT, FANOUT)).reshape(2, 1, -1)
    pairs = np.zeros((2, 1), np.int64)
    for left_level, right_level in reversed(levels):
        pairs = (pairs[:, :, None] * FANOUT + child_offsets).reshape(2, -1)
        a, b = pairs = pairs[
            :,
            (pairs[0] < len(left_level.bitmap)) & (pairs[1] < len(right_level.bitmap)),
        ]
        batches = np.array_split(
            pairs, 1 + len(a) * left_level.bitmap.shape[1] // _WORDS_PER_BATCH, axis=1
        )
        overlaps = [
            np.bitwise_count(left_level.bitmap[x] & right_level.bitmap[y]).sum(
                axis=1, dtype=np.int64
            )
            for x, y in batches
        ]
        sizes = (left_level.smallest[a], left_level.largest[a]), (
            right_level.smallest[b],
            right_level.largest[b],
        )
        pairs = pairs[
            :, can_meet_threshold(np.concatenate(overlaps), *sizes, min_percent)
        ]
    return pairs[0], pairs[1]


def _build_bitmaps(sets: RaggedArray) -> np.ndarray:
    _, token_idx, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    set_idx = np.repeat(np.arange(len(sets.lengths)), sets.lengths)
    is_shared = token_counts > 1
    bit_idx = (np.cumsum(is_shared) - 1)[token_idx[is_shared[token_idx]]]
    bitmaps = np.zeros((len(sets.lengths), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitmaps,
        (set_idx[is_shared[token_idx]], bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    return bitmaps
