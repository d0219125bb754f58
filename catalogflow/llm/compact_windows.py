"""Compute min-hash signatures for all sliding windows of a text without enumerating the windows.

The Cartesian tree of a text's token hashes has the minimum hash as its root, and the trees of the intervals
to its left and right as children. All windows that lie within a node's interval and contain the node have it
as their min-hash, and form one compact window. Intervals shorter than a window need no node, which leaves
about two nodes per window length (Peng, Wang and Deng, "Near-duplicate sequence search at scale").
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from catalogflow.llm.arrays import (
    RaggedArray,
    combine_hashes,
    mixed,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

# Expected number of low hashes per window, and number of leaf-pruning passes. Both affect performance only.
_LOW_HASHES, _PRUNINGS = 5, 3


class WindowRuns(NamedTuple):
    """Runs of windows with start positions from ``first`` to ``last`` that share the min-hash at ``centre``."""

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray


def build_compact_windows(hashes: RaggedArray, window_size: int) -> WindowRuns:
    """Return the compact windows for a window length of ``window_size`` tokens, in text order.

    The Cartesian trees of all texts are built level by level. Among equal hashes the leftmost is the parent.
    All ties are split in one step, so that repetitive text does not produce a deep tree.
    """
    nodes = [np.zeros((3, 0), np.int64)]
    candidates = _find_minhash_candidates(hashes.values, window_size)
    prefix_counts = np.repeat(
        np.arange(len(candidates) + 1),
        np.diff(candidates, prepend=-1, append=len(hashes.values)),
    )
    starts = hashes.offsets[:-1]
    ends = hashes.offsets[1:]
    while (fits_window := ends - starts >= window_size).any():
        starts = starts[fits_window]
        ends = ends[fits_window]
        counts = prefix_counts[ends] - prefix_counts[starts]
        positions = candidates[concat_ranges(prefix_counts[starts], counts)]
        offsets = lengths_to_offsets(counts)
        values = hashes.values[positions]
        min_indices = np.flatnonzero(
            values == np.repeat(np.minimum.reduceat(values, offsets[:-1]), counts)
        )
        interval_ids = np.searchsorted(offsets, min_indices, "right") - 1
        centre = positions[min_indices]

        is_leftmost = is_run_start(interval_ids)
        left = np.where(
            is_leftmost,
            starts[interval_ids],
            centre[np.arange(-1, len(centre) - 1)] + 1,
        )
        nodes.append(
            np.stack(
                (
                    np.maximum(left, centre - window_size + 1),
                    np.minimum(centre, ends[interval_ids] - window_size),
                    centre,
                )
            )
        )
        rightmost = centre[np.append(is_leftmost[1:], True)]
        starts = np.concatenate((left, rightmost + 1))
        ends = np.concatenate((centre, ends))
    runs = np.concatenate(nodes, axis=1)
    runs = runs[:, runs[0] <= runs[1]]
    return WindowRuns(*runs[:, np.argsort(runs[0])])


def _find_minhash_candidates(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return candidate positions that include every window's minimum 32-bit hash, so the trees can skip the rest.

    A high hash can be a minimum only where a window fits between low hashes. A hash between two smaller
    hashes at most ``window_size`` apart is never a minimum.
    """
    is_candidate = hashes < min(2**32 * _LOW_HASHES // window_size, 2**32 - 1)
    starts = np.concatenate(([0], np.flatnonzero(is_candidate) + 1))
    gaps = np.diff(starts, append=len(hashes) + 1) - 1
    is_candidate[
        concat_ranges(starts[gaps >= window_size], gaps[gaps >= window_size])
    ] = True
    positions = np.flatnonzero(is_candidate)
    for _ in range(_PRUNINGS):
        values = hashes[positions]
        keep_mask = np.ones(len(positions), bool)
        keep_mask[1:-1] = (values[1:-1] <= np.maximum(values[:-2], values[2:])) | (
            positions[2:] - positions[:-2] > window_size
        )
        positions = positions.compress(keep_mask)
    return positions


def compute_window_signatures(
    tokens: RaggedArray, window_size: int, seeds: Iterable[int]
) -> tuple[np.ndarray, WindowRuns]:
    """Interval-join the compact windows of several hash functions, with one signature per run of equal min-hashes."""
    multipliers = mixed(np.fromiter(seeds, np.uint64) + 1) | 1
    trees = [
        build_compact_windows(
            RaggedArray(
                (tokens.values * multiplier >> 32).astype(np.uint32), tokens.offsets
            ),
            window_size,
        )
        for multiplier in multipliers
    ]
    run_starts = np.sort(np.concatenate([tree.first for tree in trees]))
    run_starts = run_starts[is_run_start(run_starts)]
    joined = [
        (tree, np.searchsorted(tree.first, run_starts, "right") - 1) for tree in trees
    ]
    centres = [tree.centre[node] for tree, node in joined]
    signature = combine_hashes(
        tokens.values[centre] * multiplier
        for centre, multiplier in zip(centres, multipliers)
    )
    return signature, WindowRuns(
        run_starts,
        np.min([tree.last[node] for tree, node in joined], axis=0),
        centres[0],
    )


def compute_window_overlaps(
    left: np.ndarray, right: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the intersection and union sizes of two aligned sequences' windows at each start position."""
    positions = np.arange(len(left), dtype=np.uint64)
    mismatches = np.flatnonzero(left != right)
    left, right = (
        tokens.view(np.uint32).astype(np.uint64) << 32 | positions
        for tokens in (left, right)
    )

    def count_intervals(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Count the ``[first, last]`` intervals fully contained in each window."""
        deltas = np.zeros(len(positions) + 1, np.int64)
        np.add.at(deltas, np.maximum(last - window_size + 1, 0), 1)
        np.subtract.at(deltas, first + 1, 1)
        return np.cumsum(deltas[:-1])

    def count_duplicates(occurrences: np.ndarray) -> np.ndarray:
        """Count the tokens in each window whose previous occurrence is in the same window."""
        ordered = np.sort(occurrences)
        pair_indices = np.flatnonzero(np.diff(ordered) < window_size)
        return count_intervals(
            *(
                (ordered[idx] & 0xFFFFFFFF).astype(np.int64)
                for idx in (pair_indices, pair_indices + 1)
            )
        )

    token_counts = np.minimum(np.arange(len(positions), 0, -1), window_size)
    union = (
        token_counts
        + count_intervals(mismatches, mismatches)
        - count_duplicates(np.concatenate((left, right[mismatches])))
    )
    return (
        2 * token_counts - count_duplicates(left) - count_duplicates(right) - union,
        union,
    )
