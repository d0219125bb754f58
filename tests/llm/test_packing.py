"""Tests for tokenization, chunking and packing, checked against the reference tokenizer and an exhaustive search."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from catalogflow.llm import tokens
from catalogflow.llm.bin_completion import best_fit_decreasing, solve_bin_packing
from catalogflow.llm.packing import assemble_sequences, pack_pieces
from catalogflow.llm.queries import TOKENIZER, packed_sequences, training_pieces
from catalogflow.llm.tokens import CachingEncoder
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def definition(name=TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def compute_expected_chunks(rows):
    tokenizer = Tokenizer.from_str(definition())
    chunks = Counter()
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(token_ids), 0, -2048)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks[
                doc_id,
                chunk_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end].tobytes()),
            ] += 1
    return chunks


def validate_sequences(packed_rows, input_rows):
    chunks = Counter(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32)
        for row in packed_rows
    )
    assert chunks == compute_expected_chunks(input_rows)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    return sequence_lengths


def compute_min_bins(sizes, capacity):
    """Compute the minimum number of bins by dynamic programming over all subsets."""
    best = [(1, 0)]
    for subset in range(1, 2 ** len(sizes)):
        prev_states = [
            (*best[subset ^ 1 << item], size)
            for item, size in enumerate(sizes)
            if subset >> item & 1
        ]
        candidates = [
            (bins, load + size) if load + size <= capacity else (bins + 1, size)
            for bins, load, size in prev_states
        ]
        best.append(min(candidates))
    return best[-1][0]


def test_bin_completion_is_optimal_and_sometimes_beats_best_fit():
    rng, bins_saved = random.Random(6), 0
    for _ in range(400):
        capacity = rng.choice((20, 41, 100))
        low, high = rng.choice(
            ((1, capacity), (capacity // 5, capacity // 2), (2, capacity * 2 // 3))
        )
        sizes = np.array([rng.randint(low, high) for _ in range(rng.randint(1, 11))])
        bins = solve_bin_packing(sizes, capacity, steps=10**6)
        assert (
            sorted(np.concatenate(bins)) == sorted(sizes)
            and max(map(sum, bins)) <= capacity
        )
        assert len(bins) == compute_min_bins(sizes.tolist(), capacity)
        bins_saved += len(best_fit_decreasing(sizes, capacity)) - len(bins)
    assert bins_saved > 5


def test_zero_search_steps_falls_back_to_best_fit():
    sizes = np.array([5, 4, 4, 3, 2, 2])
    assert (
        len(solve_bin_packing(sizes, 10, steps=0)),
        len(solve_bin_packing(sizes, 10, steps=100)),
    ) == (3, 2)


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    rng = random.Random(7)
    encoder = CachingEncoder(definition(name))
    tokenizer = Tokenizer.from_str(definition(name))
    fragments = [
        *"   \n\n\t\r\x00\x1c\x85  'aZs1²é語😀.@[`{",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|end",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(200)
        ]
        actual = encoder.encode(pa.array(texts)).to_arrow().to_pylist()
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_sample_documents_are_packed_tightly(spark, shop_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(shop_dir, "documents")
    ]
    sequence_lengths = validate_sequences(
        packed_sequences(spark, shop_dir).collect(), rows
    )
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths.values()) / 2048


def test_edge_case_rows_round_trip_across_multiple_pools(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * count for count in (2046, 2047, 2048, 4095)),
        generate_text(0, 100_000),
        "x" * 100_000,
    ]
    rows = [*enumerate(texts), *[(None, "same"), (3, generate_text(1, 100))] * 50]
    chunks_df = training_pieces(with_clashing_columns(documents(spark, rows), "tokens"))
    packed_df = pack_pieces(
        with_clashing_columns(chunks_df, "packing"), 2048, pool_pieces=25
    )
    packed_rows = packed_df.collect()
    sequence_lengths = validate_sequences(packed_rows, rows)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(row.ids) // 4 for sequence_id, row in sequences.items()
    } == sequence_lengths
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert (
            sequence.ids[4 * row.offset :].startswith(row.ids) and row.pool == "extra"
        )
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_chunk_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.createDataFrame([(length,), (10,)], "length long"), 10)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    packed_df = pack_pieces(training_pieces(documents(spark, rows)), 2048)
    assert [row.length for row in packed_df.collect()] == [1] * len(rows)
