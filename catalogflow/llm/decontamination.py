"""Find exact and approximate matches of benchmark items in training documents, and drop those documents.

The benchmark is split into passages and broadcast in blocks of bounded size. Each block is matched
in a single scan of the corpus (:mod:`catalogflow.llm.qgrams`), so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from catalogflow.llm.arrays import split_text_batches
from catalogflow.llm.columns import sanitize_utf8, document_key, exclude_by_keys
from catalogflow.llm.qgrams import PassageIndex, case_folding_table
from catalogflow.operators.ordering import assign_dense_keys
from catalogflow.storage.scratch import pin, scratch_scope

# Maximum number of characters in a broadcast block of passages.
BLOCK_CHARS = 2**21


class MatchConfig(NamedTuple):
    """Thresholds for detecting benchmark leakage.

    Any ``passage_chars``-character substring of an item (or all of a shorter item) counts as leaked if it matches
    a document substring with at most ``error_percent`` edits per hundred characters. Items shorter than
    ``min_chars`` are ignored because they match by chance. ``q`` is the q-gram length used by the count filter.
    """

    error_percent: int = 10
    passage_chars: int = 96
    min_chars: int = 24
    q: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Find passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns one row per matching document and passage: ``doc_id``, ``item_id``, the ``passage`` index within the
    item, and the best match's ``start`` and exclusive ``end`` in code points and edit distance (``edits``). Ties
    go to the first match. Matching ignores case and collapses whitespace. Uncontaminated documents have no rows.

    Consecutive passages overlap by at least half. A substring that starts between two passages is reported
    under the earlier one, unless the document already has a row for a direct match of either passage.

    Null and empty texts on either side match nothing, and long texts are searched in full. Null ids are
    preserved. Duplicate documents are each reported; benchmark items are deduplicated. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    return _match_passages(docs, benchmark, matching).drop("key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows for which :func:`find_leaks` reports no match, with all columns unchanged."""
    return exclude_by_keys(
        docs,
        document_key(docs),
        _match_passages(docs, benchmark, matching).select("key").distinct(),
    )


def _match_passages(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    if matching.q * matching.error_percent >= 100 or matching.q > min(
        matching.min_chars, matching.passage_chars
    ):
        raise ValueError(
            "q is too large for this error rate or these lengths: a match could keep no q-gram"
        )
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", document_key(docs).alias("key"), sanitize_utf8("text").alias("text")
    )
    items = benchmark.select("item_id", sanitize_utf8("text").alias("text")).distinct()
    doc_ddl = texts.drop("text").schema.toDDL()
    item_ddl = items.drop("text").schema.toDDL()
    schema = f"{doc_ddl}, {item_ddl}, passage int, start long, end long, edits long"

    with scratch_scope(spark) as persist_result:
        passages = items.mapInArrow(
            partial(_split_into_passages, matching),
            f"{item_ddl}, passage int, text string",
        )
        passages = assign_dense_keys(
            pin(passages), "number", ["item_id", "passage", "text"]
        )
        block_size = max(BLOCK_CHARS // ((3 * matching.passage_chars + 1) // 2), 1)
        leaks = spark.createDataFrame([], schema).limit(0)
        for start in range(0, passages.count(), block_size):
            table = (
                passages.filter(col("number").between(start, start + block_size - 1))
                .toArrow()
                .combine_chunks()
            )
            block = spark.sparkContext.broadcast(
                (table.to_batches()[0], case_folding_table())
            )
            leaks = leaks.union(
                persist_result(
                    texts.mapInArrow(partial(_search, block, matching), schema)
                )
            )
            block.destroy()
        return leaks


def _split_into_passages(
    matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield passages, each extended to the end of the next so that every passage-length substring fits in one."""
    size = matching.passage_chars
    for batch in batches:
        passages = []
        for row, text in enumerate(
            " ".join(text.split()) for text in batch["text"].to_pylist()
        ):
            if len(text) >= matching.min_chars:
                last_start = max(len(text) - size, 0)
                starts = np.linspace(
                    0, last_start, 1 - (-2 * last_start // size), dtype=int
                )
                bounds = zip(starts, np.append(starts[1:], last_start) + size)
                passages += [
                    (row, index, text[start:end])
                    for index, (start, end) in enumerate(bounds)
                ]
        if passages:
            row_indices, passage_indices, texts = map(list, zip(*passages))
            ids = batch["item_id"].take(row_indices)
            yield pa.record_batch(
                {
                    "item_id": ids,
                    "passage": pa.array(passage_indices, pa.int32()),
                    "text": texts,
                }
            )


def _search(
    block: Broadcast, matching: MatchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    passages, folding_table = block.value
    texts = passages["text"].to_pylist()
    index = PassageIndex(
        texts, matching.error_percent, matching.q, folding_table, matching.passage_chars
    )
    for batch in split_text_batches(batches):
        row_indices, passage_indices, starts, ends, edits = index.search(
            batch["text"].to_pylist()
        )
        doc_columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "key")
        }
        item_columns = {
            name: passages[name].take(passage_indices)
            for name in ("item_id", "passage")
        }
        yield pa.record_batch(
            {
                **doc_columns,
                **item_columns,
                "start": starts,
                "end": ends,
                "edits": edits,
            }
        )
