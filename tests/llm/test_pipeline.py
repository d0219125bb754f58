"""End-to-end pipeline tests on synthetic documents. The credential is a dummy value."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from catalogflow.llm import decontamination
from catalogflow.llm.queries import TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_word_edits,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.llm.test_decontamination import ITEM_SCHEMA

QUESTION = generate_text(1, 20)
SECRET = "0123456789abcdef" * 2
CLEAN_DOCS = [
    (100, generate_text(100, 200)),
    (101, generate_text(101, 60_000)),
    (102, generate_text(102, 40), None),
    (None, generate_text(103, 40)),
]
DOC_WITH_SECRET = (104, f"{generate_text(104, 30)} token={SECRET} end")
REDACTED_DOC = (104, f"{generate_text(104, 30)} token=[REDACTED] end")
CONTAMINATED_DOCS = [(105, f"{generate_text(105, 100)} {QUESTION}")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (106, CLEAN_DOCS[0][1]),
    (107, apply_word_edits(CLEAN_DOCS[0][1], 0, 2)),
]
LOW_QUALITY_DOCS = [
    (doc_id, text, "farm")
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS * 3, "buy now " * 50, generate_text(108, 40)]
    )
]


def write_tables(spark, folder, docs_df):
    docs_df.write.parquet(str(folder / "documents.parquet"))
    table(spark, ITEM_SCHEMA, [(1, QUESTION)]).write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    input_df = documents(
        spark,
        [
            *CLEAN_DOCS,
            DOC_WITH_SECRET,
            *CONTAMINATED_DOCS,
            *DUPLICATE_DOCS,
            *LOW_QUALITY_DOCS,
        ],
    )
    docs_df = with_clashing_columns(
        input_df, "quality", "jaccard", "decontamination", "credentials", "packing"
    )
    folder = write_tables(spark, tmp_path, docs_df)
    expected_dtypes = docs_df.dtypes
    extra_docs_by_stage = [
        [DOC_WITH_SECRET, *CONTAMINATED_DOCS, *DUPLICATE_DOCS],
        [DOC_WITH_SECRET, *CONTAMINATED_DOCS],
        [DOC_WITH_SECRET],
        [REDACTED_DOC],
    ]
    for (name, stage), extra_docs in zip(corpus_pipeline.STAGES, extra_docs_by_stage):
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        expected = [(row[0], row[1], len(row[1])) for row in CLEAN_DOCS + extra_docs]
        assert docs_df.dtypes == expected_dtypes
        assert Counter(
            docs_df.select("doc_id", "text", "n_chars").collect()
        ) == Counter(expected)

    pieces = sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect(),
        key=lambda row: row.piece,
    )
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER)))
    for doc_id, text, *_ in [*CLEAN_DOCS, REDACTED_DOC]:
        token_ids = np.frombuffer(
            b"".join(row.ids for row in pieces if row.doc_id == doc_id), "<u4"
        ).tolist()
        assert (tokenizer.decode(token_ids[:-1]), token_ids[-1]) == (text, 0)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name):
    texts = [None, None, "", " \n", generate_text(2, 30)]
    rows = [
        (doc_id, text, None) for doc_id, text in zip([None, 1, 2, 3, None], texts)
    ] * 2
    docs_df = with_clashing_columns(
        documents(spark, rows), "queries", "tokens", "packing"
    )
    actual = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_tables(spark, tmp_path, docs_df)
    ).collect()
    expected = {"quality_rules": rows[4::5], "ngram_jaccard_join": rows[:5]}.get(
        name, rows
    )
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in expected)


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, documents(spark, []))
        ).collect()
        == []
    )


def test_python_workers_receive_small_batches(spark, tmp_path, monkeypatch):
    original_search = decontamination._search
    total_rows = spark.sparkContext.accumulator(0)
    oversized_batch_rows = spark.sparkContext.accumulator(0)

    def record_batch_size(batch):
        total_rows.add(batch.num_rows)
        oversized_batch_rows.add(batch.num_rows * (batch.nbytes > 2**22))
        return batch

    monkeypatch.setattr(
        decontamination,
        "_search",
        lambda *args: original_search(*args[:-1], map(record_batch_size, args[-1])),
    )
    docs_df = spark.range(1000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(id || ' word ', 1000) AS text"
    )
    assert (
        corpus_pipeline.decontaminate(
            spark, docs_df, write_tables(spark, tmp_path, docs_df)
        ).count()
        == 1000
    )
    assert (total_rows.value, oversized_batch_rows.value) == (1000, 0)
