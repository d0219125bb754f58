"""Tests for benchmark leak detection, checked against brute-force edit distance. The misspelt texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from catalogflow.llm import decontamination, qgrams
from catalogflow.llm.decontamination import drop_contaminated, find_leaks
from catalogflow.llm.qgrams import PassageIndex, case_folding_table
from catalogflow.llm.queries import benchmark_leaks
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def compute_edit_distance(passage, text, match_substring=True):
    costs = [0] * (len(text) + 1) if match_substring else list(range(len(text) + 1))
    for passage_char in passage:
        prev_costs, costs = costs, [costs[0] + 1]
        for pos, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[pos] + (passage_char != text_char),
                    prev_costs[pos + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs) if match_substring else costs[-1]


def add_typos(text, rng, n_edits):
    chars = list(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(chars))
        chars[pos : pos + rng.randint(0, 1)] = rng.choices("abc", k=rng.randint(0, 1))
    return "".join(chars)


@pytest.mark.parametrize("q, percent, hits_at_once", [(8, 10, 2**21), (4, 20, 50)])
def test_qgram_filter_has_no_false_negatives(monkeypatch, q, percent, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(q)

    def generate_noise(length):
        return "".join(rng.choices("abc", k=length))

    passages = [
        "a" * 40,
        "ab" * 20,
        *(generate_noise(rng.randint(24, 70)) for _ in range(6)),
    ]
    texts = [
        generate_noise(rng.choice((0, 30)))
        + add_typos(rng.choice(passages), rng, rng.randint(0, 16))
        + generate_noise(rng.choice((0, 30)))
        for _ in range(150)
    ]
    texts += ["", passages[2][:20], passages[2][20:]]
    index = PassageIndex(passages, percent, q, case_folding_table())
    matches = index.search(texts).T.tolist()
    distances = {
        (t, p): compute_edit_distance(passages[p], texts[t])
        for t in range(len(texts))
        for p in range(len(passages))
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= index.budgets[pair[1]]
    }
    assert {(t, p): edits for t, p, _, _, edits in matches} == expected
    assert all(
        compute_edit_distance(passages[p], texts[t][start:end], False) == edits
        for t, p, start, end, edits in matches
    )


def test_detects_excerpt_at_any_offset(spark):
    essay = generate_text(1, 60)
    excerpts = [(start, essay[start : start + 96]) for start in range(len(essay) - 95)]
    docs_df = documents(spark, excerpts)
    items_df = table(spark, ITEM_SCHEMA, [(1, essay)])
    n_detected = len({row.doc_id for row in find_leaks(docs_df, items_df).collect()})
    n_expected = len(excerpts)
    assert n_detected == n_expected
    assert drop_contaminated(docs_df, items_df).isEmpty()


def test_detects_all_windows_within_edit_budget():
    rng = random.Random(0)
    item = "".join(rng.choices("abcd", k=60))
    starts = [rng.randrange(31) for _ in range(100)]
    texts = [
        add_typos(item[start : start + 30], rng, rng.randint(0, 8)) for start in starts
    ]
    windows = [item[start : start + 30] for start in range(31)]
    expected = {
        t
        for t, text in enumerate(texts)
        if any(compute_edit_distance(window, text) <= 3 for window in windows)
    }
    index = PassageIndex(
        [item[:45], item[15:], item[30:]], 10, 4, case_folding_table(), window=30
    )
    assert set(index.search(texts)[0]) == expected and 0 < len(expected) < len(texts)


def test_detects_leaks_in_sample_documents(spark, shop_dir):
    docs, items = (
        read_table_rows(shop_dir, name) for name in ("documents", "benchmark")
    )
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    actual = {row[:2] for row in benchmark_leaks(spark, shop_dir).collect()}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )


def test_handles_edge_case_rows_and_multi_block_benchmark(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1024)
    question = "Which é😀 river runs through the made-up town of Kalomi?"
    essay = generate_text(1, 200)
    reformatted = question.upper().replace(" ", " \n ")
    items = [
        (1, question),
        (1, question),
        (None, essay),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    items = with_clashing_columns(table(spark, ITEM_SCHEMA, items), "decontamination")
    clean = [
        *enumerate([*EDGE_CASE_TEXTS, question[:40]]),
        (None, generate_text(2, 50)),
        (20, generate_text(3, 50)),
    ]
    contaminated = [
        (20, f"a   b {reformatted} {question}"),
        *[(None, question)] * 2,
        (21, generate_text(4, 300_000) + question[:-2]),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*clean, *contaminated, (22, essay[300:444])]),
        "decontamination",
    )

    leaks = find_leaks(docs_df, items).collect()
    texts = dict(contaminated)
    assert Counter(
        (row.doc_id, texts[row.doc_id][row.start : row.end], row.edits)
        for row in leaks
        if row.item_id
    ) == {
        (20, reformatted, 0): 1,
        (None, question, 0): 2,
        (21, question[:-2], 2): 1,
    }
    assert [
        (row.doc_id, row.passage, row.edits) for row in leaks if row.item_id is None
    ] == [(22, 7, 0)]
    decontaminated_df = drop_contaminated(docs_df, items)
    assert decontaminated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in decontaminated_df.collect()) == Counter(clean)


def test_detects_leak_despite_invalid_utf8(spark):
    question = generate_text(0, 12)
    docs_df = spark.createDataFrame(
        [(1, b"\xff" + question.encode())], "doc_id long, text binary"
    )
    leaks_df = find_leaks(
        docs_df.withColumn("text", docs_df["text"].cast("string")),
        table(spark, ITEM_SCHEMA, [(1, question)]),
    )
    assert [(row.start, row.edits) for row in leaks_df.collect()] == [(1, 0)]


def test_handles_empty_documents_or_benchmark(spark):
    rows = [(1, generate_text(0, 20))]
    assert (
        find_leaks(documents(spark, []), table(spark, ITEM_SCHEMA, rows)).collect()
        == []
    )
    assert (
        drop_contaminated(documents(spark, rows), table(spark, ITEM_SCHEMA, [])).count()
        == 1
    )
