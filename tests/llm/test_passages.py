"""Tests for repeated passage detection, checked against brute-force window comparison."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as some

from catalogflow.llm import passages as passage_search
from catalogflow.llm.arrays import RaggedArray, lengths_to_offsets, hash_shingles
from catalogflow.llm.compact_windows import (
    build_compact_windows,
    compute_window_signatures,
    compute_window_overlaps,
)
from catalogflow.llm.passages import (
    SearchConfig,
    remove_passages,
    find_repeated_passages,
)
from catalogflow.llm.queries import duplicate_passages
from catalogflow.sources.tables import read_table
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
    with_clashing_columns,
    split_words,
)


def assert_sound_and_complete(texts, passages):
    """Assert that each passage word is in a window similar to its source, and that no exact repeat is missed."""
    words = {doc_id: split_words(text) for doc_id, text in sorted(texts.items())}
    covered = defaultdict(set)

    def get_shingles(doc_id, start):
        return {tuple(words[doc_id][pos : pos + 5]) for pos in range(start, start + 46)}

    for passage in passages:
        verified = set()
        shift = passage.source_start_word - passage.start_word
        for start in range(max(passage.start_word - 49, 0, -shift), passage.end_word):
            target = get_shingles(passage.doc_id, start)
            source = get_shingles(passage.source_doc_id, start + shift)
            in_bounds = start + 50 <= min(
                len(words[passage.doc_id]), len(words[passage.source_doc_id]) - shift
            )
            if (
                in_bounds
                and len(target & source) / len(target | source) >= passage.similarity
            ):
                verified.update(range(start, start + 50))
        assert passage.source_doc_id < passage.doc_id and passage.similarity >= 0.8
        assert passage.end_word - passage.start_word >= 40 and verified.issuperset(
            range(passage.start_word, passage.end_word)
        )
        covered[passage.doc_id].update(range(passage.start_word, passage.end_word))

    first_doc_by_hash = {}
    slack = SearchConfig().slack
    for doc_id, doc_words in words.items():
        for start in range(len(doc_words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(doc_words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                assert covered[doc_id].issuperset(
                    range(start + slack, start + 50 - slack)
                )


@examples(database=None, deadline=None)
@given(
    some.lists(some.lists(some.integers(0, 6), max_size=30), max_size=5),
    some.integers(1, 8),
)
def test_compact_windows_select_leftmost_minimum(texts, span):
    hashes = RaggedArray(
        np.array(sum(texts, []), np.uint32), lengths_to_offsets(list(map(len, texts)))
    )
    runs = zip(*build_compact_windows(hashes, span))
    actual = [
        (start, min_pos)
        for first, last, min_pos in runs
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for begin, end in zip(hashes.offsets, hashes.offsets[1:])
        for start in range(begin, end - span + 1)
    ]
    assert actual == [
        (start, start + hashes.values[start : start + span].argmin())
        for start in starts
    ]


@pytest.mark.parametrize("span", [1, 5, 9, 46])
@pytest.mark.parametrize(
    "least, step", [(0, 1), (0, 2**28), (2**31, 1), (2**32 - 1, 1)]
)
def test_compact_windows_handle_large_and_tied_hashes(span, least, step):
    rng = np.random.default_rng(span)
    offsets = lengths_to_offsets(rng.integers(0, 400, 60))
    hashes = RaggedArray(
        (rng.integers(least, 2**32, offsets[-1]) // step * step).astype(np.uint32),
        offsets,
    )
    runs = zip(*build_compact_windows(hashes, span))
    actual = [
        (start, min_pos)
        for first, last, min_pos in runs
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for begin, end in zip(offsets, offsets[1:])
        for start in range(begin, end - span + 1)
    ]
    assert actual == [
        (start, start + hashes.values[start : start + span].argmin())
        for start in starts
    ]


@examples(database=None, deadline=None)
@given(
    some.lists(some.tuples(some.integers(-3, 3), some.integers(-3, 3)), min_size=1),
    some.integers(1, 8),
)
def test_window_overlaps_match_set_intersection_and_union_sizes(pairs, span):
    left, right = (np.array(side, np.int32) for side in zip(*pairs))
    windows = [
        (set(left[start : start + span]), set(right[start : start + span]))
        for start in range(len(pairs))
    ]
    assert list(zip(*compute_window_overlaps(left, right, span))) == [
        (len(a & b), len(a | b)) for a, b in windows
    ]


def test_finds_all_repeats_in_sample_documents(spark, shop_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(shop_dir, "documents")
    }
    passages = find_repeated_passages(
        read_table(spark, shop_dir, "documents")
    ).collect()
    assert_sound_and_complete(texts, passages)

    def count_word_positions(rows):
        return Counter(
            (row.doc_id, pos)
            for row in rows
            for pos in range(row.start_word, row.end_word)
        )

    spans = duplicate_passages(spark, shop_dir).collect()
    assert count_word_positions(spans) == dict.fromkeys(
        count_word_positions(passages), 1
    )
    assert {
        (row.doc_id, source_id) for row in spans for source_id in row.source_doc_ids
    } == {row[:2] for row in passages}


def test_finds_near_duplicates_and_repeats_preceded_by_partial_matches(spark):
    def pad_passage(passage, seed):
        return f"{generate_text(seed + 10_000, 70)} {passage} {generate_text(seed + 20_000, 70)}"

    passage = generate_text(1, 50).split()
    texts = [" ".join(passage[:40] if i % 2 else passage[10:]) for i in range(40)] + [
        " ".join(passage)
    ] * 2
    for seed in range(100):
        words = generate_text(seed + 100, 90).split()
        texts += [
            " ".join(words),
            " ".join(
                words[:45] + [["changed"], [], ["one", "more"]][seed % 3] + words[46:]
            ),
        ]
    texts += [" ".join([generate_text(2, 7)] * 40)] * 2 + [
        " ".join([generate_text(3, 60)] * 3)
    ]
    texts = {doc_id: pad_passage(text, doc_id) for doc_id, text in enumerate(texts)}
    actual = find_repeated_passages(documents(spark, list(texts.items()))).collect()
    assert_sound_and_complete(texts, actual)
    assert {(row.doc_id, row.source_doc_id) for row in actual} == {
        (doc_id, doc_id - 1) for doc_id in range(41, 245, 2)
    }


def test_word_recall_is_high_for_similar_windows(spark):
    """The baseline compares every pair of variants of the same text at every plausible offset."""
    texts = {
        doc_id: apply_word_edits(generate_text(doc_id // 8, 200), doc_id, 6)
        for doc_id in range(160)
    }
    shingles = {
        doc_id: list(zip(*(text.split()[offset:] for offset in range(5))))
        for doc_id, text in texts.items()
    }
    windows = {
        doc_id: [set(ngrams[i : i + 46]) for i in range(len(ngrams) - 45)]
        for doc_id, ngrams in shingles.items()
    }
    expected = set()
    for doc_id, start in (
        (doc_id, start) for doc_id in texts for start in range(len(windows[doc_id]))
    ):
        target, earlier_ids = windows[doc_id][start], range(doc_id - doc_id % 8, doc_id)
        candidates = (
            source
            for source_id in earlier_ids
            for source in windows[source_id][max(start - 12, 0) : start + 13]
        )
        if any(
            9 * len(target & source) >= 4 * (len(target) + len(source))
            for source in candidates
        ):
            expected.update((doc_id, pos) for pos in range(start + 5, start + 45))

    passages = find_repeated_passages(documents(spark, list(texts.items()))).collect()
    actual = {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    }
    assert len(expected & actual) >= 0.9 * len(expected) > 0


def changed(passage, positions, mark):
    """Return the passage with the words at `positions` replaced by synthetic words unique to `mark`."""
    return " ".join(
        f"{mark}x{pos}" if pos in positions else word
        for pos, word in enumerate(passage.split())
    )


def window_signatures(texts, config=SearchConfig()):
    """Return signatures indexed by text, window and band. All texts must have the same word count."""
    tokens = hash_shingles(pa.array(texts), config.shingle_words)
    seeds = np.arange(config.bands * config.band_hashes).reshape(config.bands, -1)
    band_results = (
        compute_window_signatures(tokens, config.span, band_seeds)
        for band_seeds in seeds
    )
    bands = [
        np.repeat(signature, runs.last - runs.first + 1)
        for signature, runs in band_results
    ]
    return np.stack(bands, axis=1).reshape(len(texts), -1, config.bands).tolist()


def test_finds_near_duplicate_when_another_variant_comes_first(spark):
    edit_positions = [{20}, set(), {40}]
    texts = {
        doc_id: changed(
            generate_text(doc_id // 3, 60), edit_positions[doc_id % 3], doc_id
        )
        for doc_id in range(300)
    }
    docs_df = documents(spark, list(texts.items()))
    actual, baseline = (
        find_repeated_passages(df).collect()
        for df in (docs_df, docs_df.filter("doc_id % 3 > 0"))
    )
    assert_sound_and_complete(texts, actual)
    assert len(baseline) >= 90 and {
        row for row in actual if row.doc_id % 3 == 2
    } == set(baseline)


@pytest.mark.parametrize("runs_per_tile", [None, 300])
def test_finds_near_duplicates_in_large_clusters(spark, monkeypatch, runs_per_tile):
    """Two windows are similar if the combined edits of both texts affect at most five shingles."""
    if runs_per_tile:
        monkeypatch.setattr("catalogflow.llm.passages.RUNS_PER_TILE", runs_per_tile)
    rng = random.Random(0)
    expected = set()
    signature_matches = set()
    seen = defaultdict(lambda: defaultdict(set))
    edit_positions = [rng.sample(range(60), rng.choice((1, 1, 2))) for _ in range(6000)]
    texts = [
        changed(generate_text(doc_id % 3, 60), positions, doc_id)
        for doc_id, positions in enumerate(edit_positions)
    ]
    for doc_id, (positions, windows) in enumerate(
        zip(edit_positions, window_signatures(texts))
    ):
        edit_mask = sum(
            1 << shingle
            for shingle in range(56)
            if any(0 <= pos - shingle < 5 for pos in positions)
        )
        for start, signatures in enumerate(windows):
            window_mask, variants = (
                edit_mask >> start & 2**46 - 1,
                seen[doc_id % 3, start],
            )
            sources = [
                source_sigs
                for source_mask, source_sigs in variants.items()
                if (window_mask | source_mask).bit_count() <= 5
            ]
            words = [(doc_id, pos) for pos in range(start + 5, start + 45)]
            expected.update(words if sources else ())
            signature_matches.update(
                words
                if any(source_sigs.intersection(signatures) for source_sigs in sources)
                else ()
            )
            variants[window_mask].update(signatures)

    passages = find_repeated_passages(
        documents(spark, list(enumerate(texts)))
    ).collect()
    actual = {
        (row.doc_id, pos)
        for row in passages
        for pos in range(row.start_word, row.end_word)
    }
    n_recalled = len(expected & actual)
    n_expected = len(expected)
    n_missed_signature_matches = len(signature_matches - actual)
    assert n_recalled >= 0.99 * n_expected > 0 and n_missed_signature_matches == 0
    assert {row.doc_id for row in passages} <= {doc_id for doc_id, _ in expected}


def test_replicated_hot_source_matches_all_quoting_documents(spark, monkeypatch):
    monkeypatch.setattr("catalogflow.llm.passages.SHINGLES_PER_COPY", 500)
    texts = {
        doc_id: f"{generate_text(doc_id + 1, 30)} {generate_text(0, 80)} {generate_text(doc_id + 1000, 30)}"
        for doc_id in range(200)
    }
    actual = find_repeated_passages(documents(spark, list(texts.items()))).collect()
    assert_sound_and_complete(texts, actual)
    assert {row.doc_id for row in actual if row.source_doc_id == 0} == set(
        range(1, 200)
    )


def test_removes_repeated_passages_from_edge_case_rows(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 200_000)
    prefix = generate_text(3, 20)
    suffix = generate_text(4, 20)
    cases = {
        row: row[1]
        for row in [
            *enumerate(EDGE_CASE_TEXTS),
            (None, passage),
            (10, passage),
            (11, long_text),
            (12, suffix),
        ]
    }
    cases |= {
        (10, f"{passage} again"): f"{passage} again",
        (
            12,
            f" {prefix}\n{passage.replace('k', 'K').replace(' ', '  ')}\t{suffix} ",
        ): f" {prefix}\n{suffix} ",
        (13, long_text): "",
    }
    docs_df = with_clashing_columns(documents(spark, list(cases) * 2), "passages")
    cleaned_df = remove_passages(docs_df, find_repeated_passages(docs_df))
    assert cleaned_df.columns == docs_df.columns
    assert Counter(row[:2] for row in cleaned_df.collect()) == {
        (row[0], text): 2 for row, text in cases.items()
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_input_without_a_full_window_returns_no_rows(spark, rows):
    assert find_repeated_passages(documents(spark, rows)).collect() == []


def test_run_sources_are_independent_of_common_signature_threshold(spark, monkeypatch):
    rows = [
        (i // 2 - 20, apply_word_edits(generate_text(i % 3, 120), i, i % 4))
        for i in range(90)
    ]
    rows += [(100 + i, f"{generate_text(50 + i // 2, 80)} " * 2) for i in range(9)]
    texts_df = documents(spark, rows + rows[::5]).selectExpr(
        "doc_id", "hash(text) AS text_hash", "text"
    )
    monkeypatch.setattr(passage_search, "PROBED_SHARE", 1.0)
    results = []
    for common_runs in (0, 8, 10**6):
        monkeypatch.setattr(passage_search, "COMMON_RUNS", common_runs)
        results.append(
            Counter(
                passage_search._find_repeated_runs(texts_df, SearchConfig()).collect()
            )
        )
    assert results[0] and results[0] == results[1] == results[2]


def test_run_sources_are_independent_of_bucket_size(spark, monkeypatch):
    rows = [
        (i - 20, apply_word_edits(generate_text(i % 3, 120), i, i % 4))
        for i in range(60)
    ]
    texts_df = documents(spark, rows).selectExpr(
        "doc_id", "hash(text) AS text_hash", "text"
    )
    monkeypatch.setattr(passage_search, "PROBED_SHARE", 1.0)
    expected = Counter(
        passage_search._find_repeated_runs(texts_df, SearchConfig()).collect()
    )
    monkeypatch.setattr(passage_search, "RUNS_PER_BUCKET", 10)
    assert (
        expected
        and Counter(
            passage_search._find_repeated_runs(texts_df, SearchConfig()).collect()
        )
        == expected
    )


def test_exact_duplicates_add_no_rows_to_variant_search(spark, monkeypatch):
    original_tiled = passage_search._tiled
    tile_row_counts = []

    def spy_on_tiled(excerpts_df):
        tile_row_counts.append(original_tiled(excerpts_df).count())
        return original_tiled(excerpts_df)

    monkeypatch.setattr(passage_search, "_tiled", spy_on_tiled)
    monkeypatch.setattr(passage_search, "RUNS_PER_TILE", 16)
    variants = {
        1000 + pos: changed(generate_text(0, 120), {pos, pos + 9}, pos)
        for pos in range(0, 100, 5)
    }
    for n_copies in (10, 400):
        texts = dict.fromkeys(range(n_copies), generate_text(0, 120)) | variants
        actual = find_repeated_passages(documents(spark, list(texts.items()))).collect()
        assert_sound_and_complete(texts, actual)
        assert {row.doc_id for row in actual} == set(texts) - {0}
    assert tile_row_counts[0] == tile_row_counts[1] > 0
