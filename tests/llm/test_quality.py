"""Tests for document quality rules and host-level filtering."""

import random
import re
from collections import Counter

import pytest

from catalogflow.llm.quality import (
    estimate_beta_prior,
    drop_low_quality,
    evaluate_quality,
)
from catalogflow.llm.queries import quality_verdicts
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id, text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_sample_document_metrics_match_brute_force(spark, shop_dir):
    actual = quality_verdicts(spark, shop_dir).select(*METRIC_COLUMNS, "kept").collect()
    expected = [
        compute_expected_metrics(row["doc_id"], row["text"])
        for row in read_table_rows(shop_dir, "documents")
    ]
    assert sorted(actual) == sorted((*row, not row[-1]) for row in expected)


def test_edge_case_and_long_text_metrics_match_brute_force(spark):
    line = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\r\nx\nx\n \n \n#*$%&|<>!",
        generate_text(2, 19),
        generate_text(2, 20),
    ]
    texts += [
        f"{line} {generate_text(3, n_filler_words)} {line}"
        for n_filler_words in (41, 42)
    ]
    texts += [
        generate_text(4, 150_000),
        "\n".join([generate_text(5, 50_000)] * 3),
        "la " * 100_000,
    ]
    rows = [*enumerate(texts), (None, line), (None, line), (3, line)]
    actual = (
        evaluate_quality(with_clashing_columns(documents(spark, rows), "quality"))
        .select(*METRIC_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        compute_expected_metrics(*row) for row in rows
    )


def test_drops_low_quality_host_but_not_host_with_small_sample(spark):
    host_counts = {f"site{i}": (100, 5 + i % 10) for i in range(30)}
    host_counts |= {"farm": (200, 170), "unlucky": (3, 2), None: (50, 49)}
    outcomes = [
        (host, i < failures)
        for host, (count, failures) in host_counts.items()
        for i in range(count)
    ]
    rows = [
        (
            None if host == "site0" else 7,
            "thin" if failed else generate_text(0, 25),
            host,
        )
        for host, failed in outcomes
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "quality")
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row.source for row in filtered_df.collect()) == {
        host: count - failures
        for host, (count, failures) in host_counts.items()
        if host != "farm"
    }


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = random.Random(3)
    host_params = [(rng.randint(5, 80), rng.betavariate(2, 8)) for _ in range(5000)]
    host_counts = [
        (count, sum(rng.random() < rate for _ in range(count)))
        for count, rate in host_params
    ]
    mean, strength = estimate_beta_prior(
        spark.createDataFrame(host_counts, "documents long, failures long")
    )
    assert (mean, strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "", "a"), (2, generate_text(0, 30), "b")]]
)
def test_handles_input_too_small_to_estimate_prior(spark, rows):
    assert [
        row.doc_id for row in drop_low_quality(documents(spark, rows)).collect()
    ] == [2] * (len(rows) == 2)
