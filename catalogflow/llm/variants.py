"""Find the earliest similar excerpt for each window of shingles, using prefix filtering.

If a match must share n of a window's m shingles, it contains at least one of any m - n + 1 of them. Each window
is therefore compared only with excerpts that contain one of its rarest shingles, in order, stopping at the first
match. The filter produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from catalogflow.llm.arrays import (
    RaggedArray,
    combine_hashes,
    mixed,
    is_run_start,
    concat_ranges,
)

_WINDOWS_AT_ONCE, _PAIRS_AT_ONCE = 2**12, 2**14


class Excerpts:
    """A matrix of excerpts sorted by ``group`` and ``doc_id``, one per row, with the min-hash in the middle column.

    Each excerpt starts at column ``left_padding``, which is 0 unless its text starts partway through the row.
    """

    def __init__(
        self,
        tokens: RaggedArray,
        left_padding: np.ndarray,
        group: np.ndarray,
        doc_id: np.ndarray,
        span: int,
        min_percent: int,
    ):
        self.span = span
        self.min_percent = min_percent
        self.group = group
        self.begin = left_padding
        self.end = left_padding + tokens.lengths
        rows = np.arange(len(group))
        columns = np.arange(2 * span - 1)
        self.is_filled = (self.begin[:, None] <= columns) & (
            columns < self.end[:, None]
        )
        self.tokens = np.zeros(self.is_filled.shape, np.int32)
        self.tokens[self.is_filled] = tokens.values
        self.windows = sliding_window_view(self.tokens, span, axis=1)
        self.group_first = np.maximum.accumulate(rows * is_run_start(group))
        self.document_first = np.maximum.accumulate(
            rows * (is_run_start(group) | is_run_start(doc_id))
        )

    def matches(
        self, row: np.ndarray, column: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (row, column, first match) for windows similar to a candidate in an earlier document."""
        indexes = list(self._indexes(candidates))
        for start in range(0, len(row), _WINDOWS_AT_ONCE):
            batch = (
                row[start : start + _WINDOWS_AT_ONCE],
                column[start : start + _WINDOWS_AT_ONCE],
            )
            earliest = self.document_first[batch[0]]
            for postings, min_size in indexes:
                earliest = self._earliest(*batch, earliest, postings, min_size)
            yield np.stack((*batch, earliest))[
                :, earliest < self.document_first[batch[0]]
            ]

    def overlaps(
        self, row: np.ndarray, column: np.ndarray, candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of the windows at ``column`` in ``row`` and ``candidate``."""
        left = self.windows[row, column]
        right = self.windows[candidate, column]
        union = _count_distinct(np.hstack((left, right)))
        return _count_distinct(left) + _count_distinct(right) - union, union

    def _indexes(self, candidates: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Yield inverted indexes of sorted (shingle, row) postings, each with the minimum set size of its windows.

        Only the first occurrence of each distinct excerpt is indexed. Excerpts with a repeated shingle get a
        separate index, since their smaller sets would weaken the pruning bound for all the others.
        """
        weights = mixed(np.arange(1, 2 * self.span, dtype=np.uint64)) | 1
        parts = self.group, self.begin, self.end, self.tokens.view(np.uint32) @ weights
        digest = combine_hashes(
            mixed(part[candidates].astype(np.uint64)) for part in parts
        )
        candidates = candidates[np.unique(digest, return_index=True)[1]]
        postings = np.sort(
            (self.tokens[candidates].astype(np.int64) << 32 | candidates[:, None])[
                self.is_filled[candidates]
            ]
        )
        has_duplicates = np.zeros(len(self.group), bool)
        has_duplicates[postings[~is_run_start(postings)] & 0xFFFFFFFF] = True
        postings = postings[is_run_start(postings)]
        in_smaller_set = has_duplicates[postings & 0xFFFFFFFF]
        for part, min_size in (postings[~in_smaller_set], self.span), (
            postings[in_smaller_set],
            1,
        ):
            if len(part):
                yield part, min_size

    def _earliest(
        self,
        row: np.ndarray,
        column: np.ndarray,
        earliest: np.ndarray,
        postings: np.ndarray,
        min_size: int,
    ) -> np.ndarray:
        """Return each window's first matching row in ``postings``, or ``earliest`` if no match precedes it."""
        window, cursor, end = self._rarest(row, column, postings, min_size)
        earliest, step = earliest.copy(), 1
        while len(window):
            read_counts = np.minimum(end - cursor, step)
            pairs = np.sort(
                np.repeat(window, read_counts) << 32
                | postings[concat_ranges(cursor, read_counts)] & 0xFFFFFFFF
            )
            query_idx, candidate = np.divmod(pairs[is_run_start(pairs)], 2**32)
            intersection, union = self.overlaps(
                row[query_idx], column[query_idx], candidate
            )
            in_bounds = (self.begin[candidate] <= column[query_idx]) & (
                column[query_idx] + self.span <= self.end[candidate]
            )
            is_match = in_bounds & (100 * intersection >= self.min_percent * union)
            np.minimum.at(earliest, query_idx[is_match], candidate[is_match])

            cursor = cursor + read_counts
            is_active = (cursor < end) & (
                postings.take(cursor, mode="clip") & 0xFFFFFFFF < earliest[window]
            )
            window = window[is_active]
            cursor = cursor[is_active]
            end = end[is_active]
            step = min(2 * step, _PAIRS_AT_ONCE // max(len(window), 1) + 1)
        return earliest

    def _rarest(
        self, row: np.ndarray, column: np.ndarray, postings: np.ndarray, min_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (window index, start, end) for the posting ranges of the rarest shingles, which cover all matches."""
        rows, row = np.unique(row, return_inverse=True)
        keys = self.tokens[rows].astype(np.int64) << 32
        bounds = (
            keys
            | np.stack((self.group_first[rows], self.document_first[rows]))[:, :, None]
        )
        sort_order = np.argsort(bounds[1], axis=None)
        for bound in bounds.reshape(2, -1):
            bound[sort_order] = np.searchsorted(postings, bound[sort_order])
        begin, end = bounds
        frequency_keys = (end - begin) << 32 | self.tokens[rows].view(np.uint32)

        shared_counts = np.cumsum(
            np.pad(end > begin, ((0, 0), (1, 0))), axis=1, dtype=np.int32
        )
        shared_counts = (
            shared_counts[row, column + self.span] - shared_counts[row, column]
        )
        query_idx = np.flatnonzero(100 * shared_counts >= self.min_percent * min_size)
        frequency_keys = sliding_window_view(frequency_keys, self.span, axis=1)[
            row[query_idx], column[query_idx]
        ]
        sorted_keys = np.sort(frequency_keys)
        is_distinct = np.diff(sorted_keys, prepend=-1) > 0
        rank = np.cumsum(is_distinct, axis=1, dtype=np.int32)
        size, percent = rank[:, -1:], self.min_percent
        min_overlap = np.maximum(
            -(-percent * size // 100),
            -(-percent * (size + min_size) // (100 + percent)),
        )
        window, position = np.nonzero(
            is_distinct & (rank <= size - min_overlap + 1) & (sorted_keys >= 2**32)
        )
        position = (
            frequency_keys[window] == sorted_keys[window, position][:, None]
        ).argmax(axis=1)
        window = query_idx[window]
        shingle_idx = row[window], column[window] + position
        return window, begin[shingle_idx], end[shingle_idx]


def _count_distinct(windows: np.ndarray) -> np.ndarray:
    sorted_windows = np.sort(windows)
    return 1 + np.count_nonzero(sorted_windows[:, 1:] != sorted_windows[:, :-1], axis=1)
