"""Tests for splitting documents into shards balanced by byte size."""

import zlib
from collections import Counter, defaultdict

import pytest

from catalogflow.llm.queries import document_shards
from catalogflow.llm.sharding import assign_shards, write_shards
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_despite_duplicate_text_skew(spark):
    texts = [
        generate_text(n // 3 + 9, 3 + n // 3 % 40) if n % 3 else generate_text(-1, 30)
        for n in range(30_000)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    actual = assign_shards(docs_df, 8).collect()
    shard_sizes = Counter()
    shards_by_text = defaultdict(set)
    for row in actual:
        shard_sizes[row.shard] += len(row.text.encode()) + 16
        shards_by_text[row.text].add(row.shard)
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(8), shard_sizes.total() / 8), rel=0.01
    )
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        texts[0]
    ]
    assert_contiguous_slots(actual)
    assert sorted(assign_shards(docs_df.repartition(13), 8).collect()) == sorted(actual)


def test_assigns_every_sample_document_to_a_shard(spark, shop_dir):
    actual = document_shards(spark, shop_dir).collect()
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(shop_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)
    shard_sizes = [
        sum(row.size for row in actual if row.shard == shard) for shard in range(40)
    ]
    assert max(abs(size - sum(shard_sizes) / 40) for size in shard_sizes) <= max(
        row.size for row in actual
    )
    assert_contiguous_slots(actual)


def test_edge_case_rows_round_trip_through_shards(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 300_000)]),
        *[(None, "same"), (4, "same")] * 3,
    ]
    write_shards(
        with_clashing_columns(documents(spark, rows), "sharding"),
        str(tmp_path / "shards"),
        40,
    )
    actual = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert all(0 <= row.shard < 40 and row.key == "extra" for row in actual)
    assert_contiguous_slots(actual)


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_fewer_documents_than_shards(spark, rows):
    assert [
        row.slot for row in assign_shards(documents(spark, rows), 40).collect()
    ] == [0] * len(rows)
