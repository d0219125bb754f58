"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from catalogflow.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
    utf8,
)
from catalogflow.llm.columns import sanitize_utf8

# A worker clears its word cache once the cached words exceed this many bytes.
_MEMORY_BYTES = 2**24
_WORDS_PER_CALL = 1000


def tokenize_documents(
    docs_df: DataFrame, tokenizer_file: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``eos_id``, and split those longer than ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values). Only a document's first piece can be shorter than ``max_tokens``. The tokenizer
    file, in the ``tokenizers`` library format, is read on the driver and broadcast to the executors.

    Null or empty text yields only ``eos_id``, and long texts are never truncated. Every row produces its own
    pieces, including duplicates and rows with null ids. Other columns are ignored, and empty input returns no rows.
    """
    # Workers reuse their copy of a broadcast across tasks, so storing the encoder in it preserves the word cache.
    worker_state = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_state.value:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            worker_state.value["encoder"] = CachingEncoder(
                worker_state.value["definition"]
            )
        for batch in split_text_batches(batches, 2**21):
            ids, offsets = worker_state.value["encoder"].encode(batch["text"])
            ids_with_eos = RaggedArray(
                np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                offsets + np.arange(len(offsets)),
            )
            yield _pieces(batch["doc_id"], ids_with_eos, max_tokens)

    schema = f"{docs_df.select('doc_id').schema.toDDL()}, piece int, start long, length long, ids binary"
    return docs_df.select("doc_id", sanitize_utf8("text").alias("text")).mapInArrow(
        tokenize, schema
    )


class CachingEncoder:
    """Tokenizer wrapper that caches the token ids of each distinct word when the tokenizer is byte-level."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self.by_word = (
            not config["normalizer"]
            and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        )
        self.added = [token["content"] for token in config["added_tokens"]]
        vocab = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.array(
            [len(token.encode() if token in self.added else token) for token in vocab]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids for each text, without adding special tokens."""
        if not self.by_word:
            ids_per_text = [
                self._ids(text, is_pretokenized=False) for text in texts.to_pylist()
            ]
            return RaggedArray(
                np.concatenate(ids_per_text),
                lengths_to_offsets([len(ids) for ids in ids_per_text]),
            )
        if self.words.nbytes > _MEMORY_BYTES:
            self._forget()
        words, word_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        cache_idx = self._learn(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        counts = self.ids.lengths[cache_idx]
        return RaggedArray(
            self.ids.values[concat_ranges(self.ids.offsets[cache_idx], counts)],
            lengths_to_offsets(counts)[word_offsets],
        )

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.large_string()), RaggedArray(
            np.zeros(0, np.uint32), lengths_to_offsets([])
        )

    def _ids(self, text: str | list[str], is_pretokenized: bool) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words only where adjacent ASCII bytes guarantee that the pre-tokenizer regex would split."""
        data, bounds = utf8(texts)
        is_letter = (data | 32) - 97 < 26
        is_visible = data - 33 < 94
        is_space = data == 32
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)) | (
            is_visible[:-1] & (is_space | (data == 10))[1:]
        )
        is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
        for added_token in self.added:
            has_token = pc.match_substring(texts, added_token).to_numpy(
                zero_copy_only=False
            )
            is_boundary[
                concat_ranges(bounds[:-1][has_token], np.diff(bounds)[has_token])
            ] = False
        is_boundary[bounds] = True
        starts = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return words, np.searchsorted(starts, bounds)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any that are missing."""
        input_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                self.ids.values[:0],
                *(self._ids(batch, is_pretokenized=True) for batch in batches),
            ]
        )
        ends = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), utf8(misses).offsets[1:]
        ) + len(self.ids.values)
        self.words = pa.concat_arrays([self.words, misses])
        self.ids = RaggedArray(
            np.concatenate((self.ids.values, ids)),
            np.concatenate((self.ids.offsets, ends)),
        )
        return cache_idx


def _pieces(doc_ids: pa.Array, tokens: RaggedArray, max_tokens: int) -> pa.RecordBatch:
    piece_counts = -(-tokens.lengths // max_tokens)
    row = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece = concat_ranges(0, piece_counts)
    end = tokens.lengths[row] - (piece_counts[row] - 1 - piece) * max_tokens
    start = np.maximum(end - max_tokens, 0)
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(end - start)).astype(np.int32)),
        pa.py_buffer(tokens.values),
    ]
    ids = pa.Array.from_buffers(pa.binary(), len(row), buffers)
    position_cols = {
        "piece": piece.astype(np.int32),
        "start": start,
        "length": end - start,
    }
    return pa.record_batch({"doc_id": doc_ids.take(row), **position_cols, "ids": ids})
