"""Tests for the Jaccard self-join, checked against brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as some

from catalogflow.llm import jaccard
from catalogflow.llm.arrays import hash_shingles
from catalogflow.llm.jaccard import drop_near_duplicates, find_similarity_components
from catalogflow.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from catalogflow.llm.signature_trees import find_spanning_edges
from catalogflow.operators import joins
from tests.helpers import find_connected_components, read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
    with_clashing_columns,
    split_words,
)


def make_shingles(text, width):
    words = split_words(text)
    return [
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]


def cluster_by_jaccard(sets, percent):
    pairs = itertools.combinations(enumerate(sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and (100 + percent) * len(a & b) >= percent * (len(a) + len(b))
    ]
    return find_connected_components(range(len(sets)), edges)


def compute_expected_components(rows, width, percent):
    sets = [set(make_shingles(text, width)) for _, text in rows]
    return Counter(
        (
            rows[member][0],
            len(sets[member]),
            min({rows[other][0] for other in component} - {None}, default=None),
        )
        for component in cluster_by_jaccard(sets, percent)
        for member in component
    )


@examples(database=None, deadline=None)
@given(
    some.lists(some.none() | some.text("aA \t\x00é\x1c", max_size=40), min_size=1),
    some.integers(1, 5),
)
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes = hash_shingles(pa.array(["sliced off", *texts], pa.string())[1:], width)
    shingles = [shingle for text in texts for shingle in make_shingles(text, width)]
    assert hashes.lengths.tolist() == [
        len(make_shingles(text, width)) for text in texts
    ]
    assert (
        len(set(shingles))
        == len(set(hashes.values))
        == len(set(zip(shingles, hashes.values)))
    )


@examples(database=None, deadline=None)
@given(
    some.lists(some.sets(some.integers(0, 9), min_size=1), min_size=1, max_size=70),
    some.integers(1, 100),
)
def test_spanning_edges_preserve_tile_components(sets, percent):
    columns = {
        "set_id": np.arange(len(sets)),
        "size": list(map(len, sets)),
        "tokens": list(map(list, sets)),
    }
    edges = find_spanning_edges(pa.table(columns | {"side": [0] * len(sets)}), percent)
    actual = find_connected_components(
        range(len(sets)), zip(*edges.to_pydict().values())
    )
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, cluster_by_jaccard(sets, percent))
    )


@pytest.mark.parametrize("width, percent, tile_sets", [(4, 85, 4), (5, 80, 128)])
def test_components_match_brute_force(spark, monkeypatch, width, percent, tile_sets):
    if tile_sets < jaccard.TILE_SETS:
        monkeypatch.setattr(jaccard, "TILE_SETS", tile_sets)
        monkeypatch.setattr(joins, "LARGE_GROUP_ROWS", 50)
        monkeypatch.setattr(joins, "MOST_BROADCAST_ROWS", 0)
    rng = random.Random(4)
    long_text = generate_text(1, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "A\tb\n",
        "a b c",
        "É",
        "é",
        long_text,
        apply_word_edits(long_text, 0, 500),
        *[generate_text(2, 40)] * 80,
    ]
    texts += [
        apply_word_edits(generate_text(3, 120), seed, seed % 7) for seed in range(300)
    ]
    texts += itertools.accumulate(
        range(40),
        lambda text, seed: apply_word_edits(text, seed, 1),
        initial=generate_text(4, 90),
    )
    texts += [
        apply_word_edits(generate_text(seed // 3 + 10, 30 + seed // 3), seed, seed % 3)
        for seed in range(300)
    ]
    texts += [
        f"{generate_text(5, 60)} {generate_text(seed + 500, seed % 12)}"
        for seed in range(100)
    ]
    texts += [
        generate_text(6, n_words) for n_words in (100 + width - 1, percent + width - 1)
    ]
    texts += [
        generate_text(7, n_words) for n_words in (100 + width - 1, percent + width - 2)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, generate_text(3, 120)),
        (None, generate_text(8, 9)),
        (None, None),
        *[(7, generate_text(9, 9))] * 2,
    ]
    components_df = find_similarity_components(
        with_clashing_columns(documents(spark, rows), "jaccard"), width, percent
    )
    assert Counter(map(tuple, components_df.collect())) == compute_expected_components(
        rows, width, percent
    )


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of tree pairs traversed and the number of candidate tile pairs left after pruning."""
    original_descend, counts = jaccard._descended, {}

    def descend_spy(root_pairs_df, *args):
        tile_pairs_df = original_descend(root_pairs_df, *args)
        counts.update(trees=root_pairs_df.count(), tiles=tile_pairs_df.count())
        return tile_pairs_df

    monkeypatch.setattr(jaccard, "_descended", descend_spy)
    return counts


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, meetings):
    rows = [
        (doc_id, f"{apply_word_edits(generate_text(0, 150), doc_id, 1)} page{doc_id}")
        for doc_id in range(6000)
    ]
    assert {
        row.component_id
        for row in find_similarity_components(documents(spark, rows)).collect()
    } == {0}
    assert meetings == {"trees": 1, "tiles": 0}


def test_bitmaps_prune_tree_pairs_with_incidental_shingle_overlap(spark, meetings):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(600)]
    assert all(
        row.component_id == row.doc_id
        for row in find_similarity_components(documents(spark, rows), 1).collect()
    )
    assert meetings["tiles"] < meetings["trees"] / 2


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [
        (1, text),
        (4, None),
        (5, None),
        (6, ""),
        (None, other_text),
        (1, generate_text(3, 50)),
    ]
    rows = [
        *expected,
        (1, text),
        (2, text),
        (3, apply_word_edits(text, 0, 2)),
        (None, text),
        (None, other_text),
        (4, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "jaccard")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_groups_match_reference_sql_on_sample_and_edge_case_documents(
    spark, shop_dir, tmp_path
):
    texts = [
        *(row["text"] for row in read_table_rows(shop_dir, "documents")),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = connection.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert sorted(
        map(tuple, near_duplicate_groups(spark, str(tmp_path)).collect())
    ) == sorted(expected)
