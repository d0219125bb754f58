"""Find approximate passage matches within a maximum edit distance, using the q-gram lemma.

An edit affects at most q of a passage's q-grams, so a match with k edits preserves at least m + 1 - q(k + 1)
of them, on at most k + 1 adjacent diagonals. Shared q-grams are counted in overlapping bands of
diagonals, and only bands that reach this bound are aligned (Rasmussen, Stoye and Myers, "Efficient q-gram
filters for finding all epsilon-matches over a given length"). The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from catalogflow.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges

_HITS_AT_ONCE, _BANDS_AT_ONCE = 2**21, 2**10

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE, _NO_CHARACTER = ord(" "), 0x110000


def case_folding_table() -> np.ndarray:
    """Build a lookup table that maps each code point to lowercase and all whitespace to a space."""
    table = np.arange(_NO_CHARACTER, dtype=np.uint32)
    chars = map(chr, range(0x1F000))
    table[:0x1F000] = [
        _SPACE if char.isspace() else ord(char.lower()[0]) for char in chars
    ]
    return table


class PassageIndex:
    """Hash index of the case-folded q-grams of passages. Passage whitespace must be normalized to single spaces.

    A passage may be up to 50% longer than ``window``, in which case it represents all its sliding windows of that
    length. Its last window must be the first window of another passage, and is reported under that passage.
    """

    def __init__(
        self,
        passages: Sequence[str],
        error_percent: int,
        q: int,
        folding: np.ndarray,
        window: int | None = None,
    ):
        self.q, self.folding = q, folding
        self.lengths = np.fromiter(map(len, passages), np.int64)
        self.offsets, self.letters = lengths_to_offsets(self.lengths), self._folded(
            "".join(passages)
        )
        self.windows = (
            self.lengths if window is None else np.minimum(self.lengths, window)
        )
        # Cap the edit budget for very short passages so that a match preserves at least one q-gram.
        self.budgets = np.minimum(
            self.windows * error_percent // 100, self.windows // q - 1
        )
        self.needed = self.windows + 1 - q * (self.budgets + 1)

        self.slot_bits = min(len(self.letters).bit_length() + 5, 24)
        counts = self.lengths - q + 1
        slots = self._slots(self.letters)[concat_ranges(self.offsets[:-1], counts)]
        order = np.argsort(slots)
        self.passage = np.repeat(np.arange(len(passages)), counts)[order]
        self.place = concat_ranges(0, counts)[order]
        self.begin = np.zeros(2**self.slot_bits + 1, np.int32)
        np.add.at(self.begin, slots + 1, 1)
        self.is_used = self.begin[1:] > 0
        np.cumsum(self.begin, out=self.begin)

    def search(self, texts: Sequence[str]) -> np.ndarray:
        """Find the best match, if any, of each passage in each text, breaking ties by leftmost position.

        Matches of a passage's first window are reported. Intermediate windows are used only if neither the first
        nor the last window matches. Returns five rows: text index, passage index, start and end offsets in the
        text, and edit distance.
        """
        # Pad between texts by more than the largest edit budget so that no match spans two texts.
        gap = self.budgets.max() + 1
        sizes = np.fromiter(map(len, texts), np.int64)
        starts, chars = lengths_to_offsets(sizes + gap), self._folded(
            (" " * gap).join((*texts, ""))
        )
        chars[concat_ranges(starts[1:] - gap, np.full(len(texts), gap))] = _NO_CHARACTER
        is_space = chars == _SPACE
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        chars = np.delete(chars, extra_spaces)

        removed_positions = extra_spaces - np.arange(len(extra_spaces))

        def find_matches(bands: np.ndarray, offset: np.ndarray) -> np.ndarray:
            band, start, end, edits = self._aligned_in_lots(
                chars, bands, offset, self.windows[bands >> 32]
            )
            start, end = (
                pos + np.searchsorted(removed_positions, pos, "right")
                for pos in (start, end)
            )
            text_idx = np.searchsorted(starts, (start + end) // 2, "right") - 1
            start, end = (
                np.clip(pos - starts[text_idx], 0, sizes[text_idx])
                for pos in (start, end)
            )
            return np.stack((text_idx, band >> 32, start, end, edits, band))

        # Every window contains the passage's middle section, so prune bands where it exceeds the edit budget.
        bands = np.unique(
            np.concatenate([np.zeros(0, np.int64), *self._full_bands(chars)])
        )
        max_offsets = self.lengths - self.windows
        bands = self._aligned_in_lots(
            chars,
            bands,
            max_offsets[bands >> 32],
            (self.windows - max_offsets)[bands >> 32],
        )[0]
        first_matches = find_matches(bands, np.zeros_like(bands))
        bands = bands[max_offsets[bands >> 32] > 0]
        edge_matches = np.hstack(
            (first_matches, find_matches(bands, max_offsets[bands >> 32]))
        )
        bands = np.setdiff1d(bands, edge_matches[5])
        counts = max_offsets[bands >> 32] - 1
        inner_matches = find_matches(np.repeat(bands, counts), concat_ranges(1, counts))
        inner_matches = inner_matches[
            :,
            ~np.isin(
                inner_matches[0] << 32 | inner_matches[1],
                edge_matches[0] << 32 | edge_matches[1],
            ),
        ]

        text_idx, passage_idx, _, end, edits = matches = np.hstack(
            (first_matches, inner_matches)
        )[:5]
        matches = matches[:, np.lexsort((end, edits, passage_idx, text_idx))]
        return matches[:, is_run_start(matches[0]) | is_run_start(matches[1])]

    def _folded(self, text: str) -> np.ndarray:
        return self.folding.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(max(len(chars) - self.q + 1, 0), np.uint32)
        for offset in range(self.q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> (32 - self.slot_bits)

    def _full_bands(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield bands with enough hits, packed as (passage, first strip). A band is two strips of k + 1 diagonals."""
        slots = self._slots(chars)
        max_length = self.lengths.max()
        positions = np.flatnonzero(self.is_used.take(slots))
        slot_starts = self.begin.take(slots[positions])
        counts = self.begin.take(slots[positions] + 1) - slot_starts
        batch_bounds = [
            *np.flatnonzero(
                is_run_start(lengths_to_offsets(counts)[:-1] // _HITS_AT_ONCE)
            ),
            len(positions),
        ]
        # Batches overlap by more than the maximum match length, so all hits of a match fall within one batch.
        for batch in (
            slice(start, end + 2 * max_length)
            for start, end in zip(batch_bounds, batch_bounds[1:])
        ):
            entries = concat_ranges(slot_starts[batch], counts[batch])
            passage_idx = self.passage.take(entries)
            diagonal = np.repeat(
                positions[batch] + max_length, counts[batch]
            ) - self.place.take(entries)
            hits = np.sort(
                passage_idx << 32 | diagonal // (self.budgets + 1).take(passage_idx)
            )
            strip_starts = np.flatnonzero(is_run_start(hits))
            strips = hits[strip_starts]
            hit_counts = np.diff(strip_starts, append=len(hits))
            hit_counts[:-1] += hit_counts[1:] * (np.diff(strips) == 1)
            yield strips[hit_counts >= self.needed.take(strips >> 32)]

    def _aligned_in_lots(
        self,
        chars: np.ndarray,
        bands: np.ndarray,
        offset: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        batches = np.array_split(
            np.argsort(length, kind="stable"), len(bands) // _BANDS_AT_ONCE + 1
        )
        return np.hstack(
            [
                self._aligned(chars, bands[batch], offset[batch], length[batch])
                for batch in batches
            ]
        )

    def _aligned(
        self,
        chars: np.ndarray,
        bands: np.ndarray,
        offset: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Compute banded edit distances and return the band, start, end and edit distance of each match.

        Aligns ``length`` characters of each passage starting at ``offset``, with bands widened by the edit budget.
        The computation is vectorized across bands, one passage character at a time. Each dynamic programming
        cell stores ``edits * width + start_diagonal``.
        """
        passage_idx = bands >> 32
        max_edits = self.budgets[passage_idx]
        min_diagonal = (
            (bands & 0xFFFFFFFF) * (max_edits + 1)
            - self.lengths.max()
            - max_edits
            + offset
        )
        width = 4 * int(max_edits.max(initial=0)) + 2
        num_rows = length.max(initial=0)
        positions = min_diagonal + np.arange(width + num_rows)[:, None]
        text = np.where(
            positions >= 0, chars.take(positions, mode="clip"), _NO_CHARACTER
        )
        pattern = self.letters.take(
            self.offsets[passage_idx] + offset + np.arange(num_rows)[:, None],
            mode="clip",
        )

        diagonals = np.arange(width, dtype=np.int32)[:, None]
        cells = final_cells = np.repeat(diagonals, len(bands), axis=1)
        for row in range(num_rows):
            next_cells = cells + (text[row : row + width] != pattern[row]) * np.int32(
                width
            )
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            cells = (
                np.minimum.accumulate(next_cells - diagonals * width)
                + diagonals * width
            )
            np.copyto(final_cells, cells, where=length == row + 1)
        best_diagonal = np.argmin(final_cells // width, axis=0)
        edits, start_diagonal = np.divmod(
            final_cells[best_diagonal, np.arange(len(bands))], width
        )
        return np.stack(
            (
                bands,
                min_diagonal + start_diagonal,
                min_diagonal + best_diagonal + length,
                edits,
            )
        )[:, edits <= max_edits]
