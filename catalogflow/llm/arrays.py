"""NumPy views of Arrow batches, for code that runs on executors."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 generator.
_STEP, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class RaggedArray(NamedTuple):
    """Variable-length lists in a flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def to_ragged_array(lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Convert an Arrow list column to a ragged array. The column must not contain nulls."""
    return RaggedArray(
        pc.list_flatten(lists).to_numpy(),
        lengths_to_offsets(pc.list_value_length(lists).to_numpy()),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def split_batch(
    batch: pa.RecordBatch, weights: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose row weights sum to about ``target_size``, to bound memory usage."""
    offsets = lengths_to_offsets(weights.fill_null(0).to_numpy())[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(offsets // target_size)), batch.num_rows]
    ):
        yield batch.slice(start, end - start)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte length of ``text`` using :func:`split_batch`, then release freed memory."""
    yield from (
        part
        for batch in batches
        for part in split_batch(batch, pc.binary_length(batch["text"]), target_size)
    )
    release_freed_memory()


def release_freed_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def utf8(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    filled = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine arrays of well-mixed hashes element-wise. The result depends on their order."""
    combined = np.zeros(1, np.uint64)
    for hashes in hash_arrays:
        combined = combined * _STEP + hashes
    return mixed(combined)


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash each word to 64 bits after lower-casing A-Z. Words are split on ASCII whitespace (codes 9-13 and 32)."""
    data, offsets = utf8(texts)
    in_word = np.concatenate(([False], (data != 32) & (data - 9 > 4), [False]))
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_start = next_in_word & ~prev_in_word
    is_end = prev_in_word & ~next_in_word
    is_start[offsets], is_end[offsets] = next_in_word[offsets], prev_in_word[offsets]
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end)

    # Hash each word in 8-byte chunks, salting each chunk with its distance from the end of the word.
    lowered = np.concatenate(
        (data + (data - 65 < 26) * np.uint8(32), np.zeros(8, np.uint8))
    )
    uint64_view = np.ndarray(len(data) + 1, "<u8", lowered, strides=1)
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    bytes_left = (np.repeat(ends, chunk_counts) - chunk_starts).astype(np.uint64)
    chunk_hashes = mixed(
        mixed(uint64_view[chunk_starts] << (64 - 8 * np.minimum(bytes_left, 8)))
        + bytes_left
    )
    return RaggedArray(
        np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]),
        np.searchsorted(starts, offsets),
    )


def hash_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash each ``width``-word shingle to 64 bits, in order. Shorter texts yield one shingle, blank texts none."""
    words = hash_words(texts)
    starts = words.offsets[:-1] + np.arange(len(texts)) * width
    padded = np.zeros(len(words.values) + (len(texts) + 1) * width, np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    hashes = combine_hashes(padded[shift : shift - width] for shift in range(width))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return RaggedArray(
        hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)
    )
