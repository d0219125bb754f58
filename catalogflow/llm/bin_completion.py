"""Solve a bin packing instance with Korf's bin completion ("A new algorithm for optimal bin packing").

Best-fit decreasing provides the initial incumbent. A depth-first search then fills one bin at a time,
starting from the largest remaining item and trying only undominated completions. It backtracks as soon as
the accumulated waste plus a lower bound on the remaining waste rules out a solution with fewer bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from contextlib import suppress

import numpy as np

Bin = tuple[int, ...]


class _StepLimitExceeded(Exception):
    """Raised when the search exceeds its step budget."""


def solve_bin_packing(sizes: np.ndarray, capacity: int, steps: int) -> list[Bin]:
    """Return each bin's item sizes: optimal if the search ends within ``steps``, and never worse than best fit."""
    search = _BinCompletionSearch(sizes, capacity, steps)
    with suppress(_StepLimitExceeded):
        search.run()
    return search.incumbent


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins, open_bins = [], []
    for size in np.sort(sizes)[::-1].tolist():
        index = bisect_left(open_bins, (size, 0))
        free_space, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return [tuple(bin_items) for bin_items in bins]


class _BinCompletionSearch:
    """Branch-and-bound search. Equal-sized items are interchangeable, so ``stock`` counts unpacked items by size."""

    def __init__(self, sizes: np.ndarray, capacity: int, steps: int):
        self.capacity = capacity
        self.steps = steps
        self.total = int(sizes.sum())
        self.stock = np.bincount(sizes, minlength=capacity + 1)
        self.incumbent = best_fit_decreasing(sizes, capacity)

    def run(self) -> None:
        packed_bins: list[Bin] = []
        branch_stack = [self._completions(0)]
        waste_stack = [0]
        while branch_stack:
            if len(packed_bins) == len(branch_stack):
                np.add.at(self.stock, list(packed_bins.pop()), 1)
            bin_items = next(branch_stack[-1], None)
            if bin_items is None:
                del branch_stack[-1], waste_stack[-1]
                continue
            packed_bins.append(bin_items)
            np.subtract.at(self.stock, list(bin_items), 1)
            if self.stock.any():
                waste_stack.append(waste_stack[-1] + self.capacity - sum(bin_items))
                branch_stack.append(self._completions(waste_stack[-1]))
            else:
                self.incumbent = packed_bins.copy()

    def _affordable_waste(self) -> int:
        """Return the total waste of a packing with one bin fewer than the incumbent."""
        return (len(self.incumbent) - 1) * self.capacity - self.total

    def _certain_waste(self) -> int:
        """Return a lower bound on waste: the space left by items over half a bin that smaller items cannot fill."""
        gap_sizes = np.arange((self.capacity + 1) // 2)
        return int(
            np.cumsum(
                gap_sizes
                * (
                    self.stock[: -len(gap_sizes) - 1 : -1]
                    - self.stock[: len(gap_sizes)]
                )
            ).max()
        )

    def _completions(self, waste: int) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, ordered by least slack, then fewest items."""
        if waste + self._certain_waste() > self._affordable_waste():
            return
        sizes = np.flatnonzero(self.stock)
        smallest, largest = int(sizes[0]), int(sizes[-1])
        del sizes
        for slack in range(self.capacity - largest + 1):
            target = self.capacity - largest - slack
            for count in range(target // smallest + 1):
                if waste + slack > self._affordable_waste():
                    return
                for completion in self._subsets(
                    target, count, smallest, largest, largest
                ):
                    if (
                        waste + slack <= self._affordable_waste()
                        and not self._is_dominated(completion, largest, slack)
                    ):
                        yield (largest, *completion)

    def _subsets(
        self, target: int, count: int, min_size: int, max_size: int, reserved: int
    ) -> Iterator[Bin]:
        """Yield ``count``-item subsets summing to ``target``, most balanced first, excluding the ``reserved`` item."""
        self._spend(1)
        if count == 0:
            if target == 0:
                yield ()
            return
        low = -(-target // count)
        high = min(max_size, target - (count - 1) * min_size)
        for size in (self.stock[low : max(high + 1, low)].nonzero()[0] + low).tolist():
            for copies in range(
                min(self.stock[size] - (size == reserved), count, target // size), 0, -1
            ):
                for rest in self._subsets(
                    target - copies * size, count - copies, min_size, size - 1, reserved
                ):
                    yield (size,) * copies + rest

    def _is_dominated(self, completion: Bin, largest: int, slack: int) -> bool:
        """Check whether an unpacked item fits in the slack, or can replace a subset of no greater total size."""
        multi_item_sums, subset_sums = set(), set()
        for size in completion:
            multi_item_sums |= {total + size for total in subset_sums}
            subset_sums |= multi_item_sums | {size}
            self._spend(len(subset_sums))
        size_ranges = [(total, total + slack) for total in multi_item_sums] + [
            (size + 1, size + slack) for size in {0, *completion}
        ]
        bin_items = (largest, *completion)
        return any(
            self.stock[low : high + 1].sum()
            > sum(low <= size <= high for size in bin_items)
            for low, high in size_ranges
            if low <= high
        )

    def _spend(self, steps: int) -> None:
        self.steps -= steps
        if self.steps < 0:
            raise _StepLimitExceeded
