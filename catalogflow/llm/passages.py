"""Detect and remove passages that are exact or near duplicates of text in an earlier document.

Each window of ``min_words`` words gets one MinHash signature per LSH band, and consecutive windows with the
same signature are stored as a single run (:mod:`catalogflow.llm.compact_windows`). Each run is aligned with the
first occurrence of its signature in the corpus, so a passage in n documents produces n - 1 candidates. Candidate
windows are then verified by exact Jaccard similarity. Windows that fail verification may still be identical to
each other, so they are matched by content hash to ensure no exact duplicate is missed. Any remaining unmatched
windows are compared with all other earlier runs that share a signature (:mod:`catalogflow.llm.variants`).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    desc,
    exists,
    explode,
    floor,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from catalogflow.llm.arrays import (
    RaggedArray,
    combine_hashes,
    is_run_start,
    to_ragged_array,
    concat_ranges,
    release_freed_memory,
    hash_shingles,
    split_batch,
    split_text_batches,
)
from catalogflow.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    filter_by_keys,
    let,
    null_to_empty,
    temp_column_name,
    replace_spans,
)
from catalogflow.llm.compact_windows import (
    compute_window_signatures,
    compute_window_overlaps,
)
from catalogflow.llm.variants import Excerpts
from catalogflow.operators.joins import (
    MOST_BROADCAST_ROWS,
    MOST_LARGE_GROUPS,
    salted_join,
    with_group_aggregates,
)
from catalogflow.session import task_count
from catalogflow.storage.scratch import pin, scratch_scope

# The document key includes a text hash because the same id can appear with different texts.
_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]

# Frequently matched documents are replicated in a salted join so each replica serves about this many shingles.
SHINGLES_PER_COPY = 2**20

# Runs with a frequent signature are compared in tiles of about this many runs per side.
RUNS_PER_TILE = 2**13

# A signature is a hot key if it exceeds this run count in a sample of this fraction. Affects performance only.
COMMON_RUNS, PROBED_SHARE = 8, 1 / 64

# Target number of runs per shuffle bucket. Each task processes one bucket at a time.
RUNS_PER_BUCKET = 2**18

# Block size, in windows, for looking up matches within a long document.
_BLOCK_WINDOWS = 2**9

_RUNS_SCHEMA = (
    "signature long, doc_id long, text_hash int, start int, end int, centre int"
)
_PACKED_RUN_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("doc_id", "<i8"),
        ("text_hash", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("centre", "<i4"),
    ]
)
_SOURCES_SCHEMA = "source_doc_id long, source_hash int, shift long, has_others boolean"

# A match covers words ``[start, end)`` and represents ``windows`` consecutive windows starting at ``window``.
_MATCHES_SCHEMA = (
    "doc_id long, text_hash int, source_doc_id long, shift long, start long, end long, similarity double, "
    "window long, windows long"
)


class SearchConfig(NamedTuple):
    """Similarity threshold and MinHash LSH parameters for duplicate passage detection.

    Two windows of ``min_words`` words match if their shingle sets have a Jaccard similarity of at least
    ``min_percent``. They become a candidate pair if all ``band_hashes`` MinHashes agree in any of the ``bands``.
    The defaults give 95% recall for a single window at the threshold, and higher recall for longer passages.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 3
    band_hashes: int = 2

    @property
    def span(self) -> int:
        """Number of shingles per window."""
        return self.min_words - self.shingle_words + 1

    @property
    def slack(self) -> int:
        """Maximum number of words a window can extend past a repeated passage and still match."""
        return self.span * (100 - self.min_percent) // (100 + self.min_percent)


def find_repeated_passages(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the passages in ``docs`` (``doc_id``, ``text``) that also appear in a document with a lower id.

    Each row maps words ``[start_word, end_word)`` of ``doc_id`` to the passage of ``source_doc_id`` starting at
    ``source_start_word``, with the minimum ``similarity`` across its windows. Words are split on ASCII
    whitespace, indexed from 0 and compared with A-Z lowercased. Passages with different sources may
    overlap. Documents without repeated passages produce no rows.

    Null, empty and short texts have no windows; long texts are not truncated. Rows with a null id are dropped,
    and duplicate rows count once. Different texts with the same id are distinguished by ``text_hash`` and are
    never matched to each other. Other columns are ignored. Empty input returns an empty result.
    """
    if search.span < 1:
        raise ValueError("a window must be at least as long as a shingle")
    texts = docs.filter(col("doc_id").isNotNull()).select(
        *_document_key_columns(docs), null_to_empty("text").alias("text")
    )
    with scratch_scope(docs.sparkSession) as keep:
        runs = _find_repeated_runs(texts, search)
        candidates = pin(_build_candidates(runs))
        excerpts = _with_excerpts(candidates, texts, search)
        verified_schema = f"{_MATCHES_SCHEMA}, digests array<long>, is_inner boolean"
        verified = pin(
            excerpts.mapInArrow(partial(_verify_candidates, search), verified_schema)
        )

        similar = verified.filter("digests IS NULL AND NOT is_inner").drop(
            "digests", "is_inner"
        )
        dissimilar = verified.filter("digests IS NOT NULL")
        inner_spans = verified.filter("is_inner")
        matches = similar.unionByName(pin(_match_identical_windows(dissimilar, search)))
        matches = matches.unionByName(
            _match_alternate_sources(runs, matches, inner_spans, texts, search)
        )
        passages = _merge_intervals(
            matches,
            [*_DOCUMENT_KEY_COLUMNS, "source_doc_id", "shift"],
            F.min("similarity").alias("similarity"),
        )
        return keep(
            passages.select(
                "doc_id",
                "source_doc_id",
                col("start").alias("start_word"),
                col("end").alias("end_word"),
                (col("start") + col("shift")).alias("source_start_word"),
                "similarity",
                "text_hash",
            )
        )


def merge_repeated_passages(passages: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping passages from :func:`find_repeated_passages` within each document.

    Returns ``doc_id``, ``start_word``, ``end_word``, the minimum ``similarity``, all ``source_doc_ids``, and
    ``source_doc_id``, the source of the longest passage (ties are broken by lowest id).
    """
    longest_first = struct(col("start") - col("end"), "source_doc_id")
    aggregates = (
        min_by("source_doc_id", longest_first).alias("source_doc_id"),
        sort_array(collect_set("source_doc_id")).alias("source_doc_ids"),
        F.min("similarity").alias("similarity"),
    )
    spans = _merge_intervals(
        passages.withColumnsRenamed({"start_word": "start", "end_word": "end"}),
        _DOCUMENT_KEY_COLUMNS,
        *aggregates,
    )
    return spans.withColumnsRenamed({"start": "start_word", "end": "end_word"}).drop(
        "text_hash"
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages`, including each word's trailing whitespace.

    All rows are retained, even if their text becomes empty. Other texts and all other columns are unchanged.
    """
    key = temp_column_name()
    spans_col = temp_column_name()
    span = struct(
        col("start_word").cast("int").alias("start"),
        col("end_word").cast("int").alias("end"),
    )
    spans_by_doc = passages.groupBy(struct(*_DOCUMENT_KEY_COLUMNS).alias(key)).agg(
        collect_set(span).alias(spans_col)
    )
    words = regexp_extract_all(
        "text", lit(f"[{WHITESPACE_CHARS}]*{WORD_PATTERN}[{WHITESPACE_CHARS}]*"), 0
    )

    def remove_spans(words: Column) -> Column:
        return replace_spans(
            col(spans_col),
            size(words),
            lambda offset, count: concat_ws("", F.slice(words, offset + 1, count)),
        )

    text = when(col(spans_col).isNull(), col("text")).otherwise(
        let(words, remove_spans)
    )
    joined = docs.withColumn(key, struct(*_document_key_columns(docs))).join(
        spans_by_doc, key, "left"
    )
    return joined.withColumn("text", text).drop(key, spans_col)


def _document_key_columns(docs: DataFrame) -> tuple[Column, Column]:
    return docs["doc_id"].cast("long").alias("doc_id"), F.hash(docs["text"]).alias(
        "text_hash"
    )


def _merge_intervals(
    intervals: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent or overlapping ``[start, end)`` intervals that share the same keys."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands = intervals.withColumn("opens", col("start") > prev_max_end)
    islands = islands.withColumn("island", count_if("opens").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return islands.groupBy(*keys, "island").agg(*bounds, *aggregates).drop("island")


def _compute_signatures(
    search: SearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        tokens = hash_shingles(batch["text"], search.shingle_words)
        for seeds in np.arange(search.bands * search.band_hashes).reshape(
            search.bands, -1
        ):
            signature, windows = compute_window_signatures(tokens, search.span, seeds)
            row = np.searchsorted(tokens.offsets, windows.first, "right") - 1
            positions = {
                "start": windows.first,
                "end": windows.last + 1,
                "centre": windows.centre,
            }
            positions = {
                name: (pos - tokens.offsets[row]).astype(np.int32)
                for name, pos in positions.items()
            }
            doc_keys = {name: batch[name].take(row) for name in _DOCUMENT_KEY_COLUMNS}
            yield pa.record_batch(
                {"signature": signature.view(np.int64), **doc_keys, **positions}
            )


def _find_repeated_runs(texts: DataFrame, search: SearchConfig) -> DataFrame:
    """Return all but the first run of each signature, with the first as their source at word offset ``shift``.

    A single shuffle groups the runs of each signature into one bucket. Hot signatures are salted across buckets
    to avoid skew, and their sources are looked up in a broadcast table with one row per hot signature.
    """
    sample = texts.sample(PROBED_SHARE, seed=0).mapInArrow(
        partial(_compute_signatures, search), _RUNS_SCHEMA
    )
    sample = pin(sample.groupBy("signature").count())
    common = (
        sample.filter(col("count") > COMMON_RUNS)
        .orderBy(desc("count"))
        .limit(MOST_BROADCAST_ROWS)
    )
    common = np.array(
        [row.signature for row in common.select("signature").collect()], np.int64
    )
    estimated_runs = (sample.agg(F.sum("count")).first()[0] or 1) / PROBED_SHARE
    num_tasks = task_count(texts.sparkSession)
    buckets = num_tasks * math.ceil(estimated_runs / RUNS_PER_BUCKET / num_tasks)

    packed = texts.mapInArrow(
        partial(_pack_runs_by_bucket, search, common, buckets),
        "bucket int, is_common boolean, runs binary",
    )
    packed = packed.repartitionById(num_tasks, "bucket").groupBy("bucket", "is_common")
    runs = pin(
        packed.applyInArrow(
            _align_runs_to_sources,
            f"{_RUNS_SCHEMA}, is_common boolean, {_SOURCES_SCHEMA}",
        )
    )

    aggregates = F.min(struct(*_DOCUMENT_KEY_COLUMNS, "centre")).alias("source"), F.max(
        "doc_id"
    ).alias("last_doc_id")
    sources = pin(
        runs.filter("is_common")
        .groupBy("signature")
        .agg(*aggregates, F.count("*").alias("runs"))
    )
    source_cols = {
        "source_doc_id": col("source.doc_id"),
        "source_hash": col("source.text_hash"),
        "shift": (col("source.centre") - col("centre")).cast("long"),
        "has_others": col("runs") > 2,
    }
    is_repeat = (col("source.doc_id") < col("last_doc_id")) & (
        col("source") != struct(*_DOCUMENT_KEY_COLUMNS, "centre")
    )
    repeats = runs.join(broadcast(sources), "signature", "left").filter(
        ~col("is_common") | is_repeat
    )
    repeats = repeats.withColumns(
        {name: coalesce(value, name) for name, value in source_cols.items()}
    )
    return repeats.select(*runs.columns).drop("is_common")


def _pack_runs_by_bucket(
    search: SearchConfig,
    common: np.ndarray,
    buckets: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack the texts' runs into binary rows by bucket, avoiding per-row overhead for the majority that never repeat."""
    for signatures in _coalesce_batches(
        _compute_signatures(search, batches), RUNS_PER_BUCKET
    ):
        runs = np.rec.fromarrays(
            [column.to_numpy() for column in signatures.columns], _PACKED_RUN_DTYPE
        )
        is_common = pc.is_in(signatures["signature"], pa.array(common)).to_numpy()
        key = runs["signature"].astype(np.uint64)
        key[is_common] = combine_hashes(
            runs[name][is_common].astype(np.uint64)
            for name in ("signature", "doc_id", "start")
        )
        group_id = (key % buckets).astype(np.int32) * 2 + is_common
        order = np.argsort(group_id)
        group_starts = np.flatnonzero(is_run_start(group_id[order]))
        bucket, is_salted = np.divmod(group_id[order[group_starts]], 2)
        payloads = [
            part.tobytes()
            for part in np.split(
                runs.take(order).view(np.uint8), group_starts[1:] * runs.itemsize
            )
        ]
        yield pa.record_batch(
            {"bucket": bucket, "is_common": is_salted > 0, "runs": payloads}
        )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows. The last may be smaller, but none is empty."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _align_runs_to_sources(bucket: pa.Table) -> pa.Table:
    """Return the repeat runs of multi-document signatures with their source, or all runs for hot signatures."""
    runs, is_common = (
        np.frombuffer(b"".join(bucket["runs"].to_pylist()), _PACKED_RUN_DTYPE),
        bucket["is_common"][0].as_py(),
    )
    runs = runs.take(np.argsort(runs["signature"]))
    doc_id, text_hash, centre = (
        runs[name].astype(np.int64) for name in (*_DOCUMENT_KEY_COLUMNS, "centre")
    )
    is_group_start = is_run_start(runs["signature"])
    group_starts = np.flatnonzero(is_group_start)
    group_id = np.cumsum(is_group_start) - 1
    source_id, last_id = (
        ufunc.reduceat(doc_id, group_starts)[group_id]
        for ufunc in (np.minimum, np.maximum)
    )
    sort_key = np.where(
        doc_id == source_id, text_hash << 32 | centre, np.iinfo(np.int64).max
    )
    source_key = np.minimum.reduceat(sort_key, group_starts)[group_id]
    is_repeat = (source_id < last_id) & (sort_key != source_key)
    selected = np.flatnonzero(is_repeat | is_common)
    source_cols = {
        "is_common": np.full(len(selected), is_common),
        "source_doc_id": source_id[selected],
        "source_hash": (source_key[selected] >> 32).astype(np.int32),
        "shift": (source_key[selected] & 0xFFFFFFFF) - centre[selected],
        "has_others": np.diff(group_starts, append=len(group_id))[group_id[selected]]
        > 2,
    }
    return pa.table(
        {name: runs[name][selected] for name in _PACKED_RUN_DTYPE.names} | source_cols
    )


def _build_candidates(runs: DataFrame) -> DataFrame:
    """Merge runs into candidate ranges of window starts that may match a source at word offset ``shift``."""
    merged = _merge_intervals(
        runs, [*_DOCUMENT_KEY_COLUMNS, "source_doc_id", "source_hash", "shift"]
    )
    return merged.withColumn("candidate", monotonically_increasing_id())


def _shingle_texts(texts: DataFrame, search: SearchConfig) -> DataFrame:
    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2**18):
            hashes, offsets = hash_shingles(batch["text"], search.shingle_words)
            yield batch.select(_DOCUMENT_KEY_COLUMNS).append_column(
                "tokens", RaggedArray(hashes.astype(np.int32), offsets).to_arrow()
            )

    return texts.mapInArrow(tokenize, "doc_id long, text_hash int, tokens array<int>")


def _with_excerpts(
    candidates: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    """Add each candidate's shingles (``ours``) and its source's (``theirs``), copying only the required slices."""

    def build_request(
        is_ours: bool, doc_id: str, text_hash: str, shift: Column
    ) -> Column:
        first = greatest(col("start") + shift, lit(0))
        end = col("end") + shift + search.span - 1
        request = struct(lit(is_ours), doc_id, text_hash, first, end - first)
        return request.cast(
            "struct<is_ours:boolean,doc_id:long,text_hash:int,first:int,length:int>"
        )

    request_pair = build_request(True, *_DOCUMENT_KEY_COLUMNS, lit(0)), build_request(
        False, "source_doc_id", "source_hash", col("shift")
    )
    requests = candidates.select("candidate", inline(array(*request_pair)))
    tokens = _shingle_texts(texts, search)
    excerpt = F.slice("tokens", col("first") + 1, col("length")).alias("excerpt")
    num_replicas = F.sum("length") / greatest(
        F.max(col("first") + col("length")), lit(SHINGLES_PER_COPY)
    )
    excerpts = salted_join(
        requests, tokens, _DOCUMENT_KEY_COLUMNS, num_replicas, xxhash64("candidate")
    )
    ends_text = col("is_ours") & (col("first") + col("length") == size("tokens"))
    excerpts = excerpts.select(
        "candidate", "is_ours", excerpt, ends_text.alias("ends_text")
    )
    excerpt_cols = max_by("excerpt", "is_ours").alias("ours"), min_by(
        "excerpt", "is_ours"
    ).alias("theirs")
    return candidates.join(
        excerpts.groupBy("candidate").agg(
            *excerpt_cols, F.max("ends_text").alias("ends_text")
        ),
        "candidate",
    )


def _verify_candidates(
    search: SearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of similar windows, and one with content ``digests`` per run of dissimilar windows.

    Rows flagged ``is_inner`` describe shingle ranges instead: the interior of an exact duplicate, where every
    window covering those shingles is also entirely inside the duplicate.
    """
    for batch in (
        part
        for batch in batches
        for part in split_batch(batch, batch["ours"].value_lengths(), 2**17)
    ):
        target, source = to_ragged_array(batch["ours"]), to_ragged_array(
            batch["theirs"]
        )
        start, shift = batch["start"].to_numpy(), batch["shift"].to_numpy()
        is_cross_doc = batch["doc_id"].to_numpy() != batch["source_doc_id"].to_numpy()

        # Windows that extend beyond either end of the source have no counterpart.
        aligned_start = target.offsets[:-1] + np.maximum(-(start + shift), 0)
        aligned_source = np.zeros_like(target.values)
        is_similar = np.zeros(len(target.values), bool)
        aligned_source[concat_ranges(aligned_start, source.lengths)] = source.values
        paired = concat_ranges(
            aligned_start,
            np.maximum(source.lengths - search.span + 1, 0) * is_cross_doc,
        )
        intersection, union = compute_window_overlaps(
            target.values, aligned_source, search.span
        )
        is_similar[paired] = (
            100 * intersection[paired] >= search.min_percent * union[paired]
        )

        def build_batch(
            run_bounds: tuple[np.ndarray, ...],
            first: np.ndarray,
            word_counts: np.ndarray,
            similarity: np.ndarray,
            digests: RaggedArray | None = None,
            is_inner: bool = False,
        ) -> pa.RecordBatch:
            row = np.searchsorted(target.offsets, first, "right") - 1
            key_cols = {
                name: batch[name].take(row)
                for name in (*_DOCUMENT_KEY_COLUMNS, "source_doc_id", "shift")
            }
            start_word = first - target.offsets[row] + start[row]
            match_cols = {
                "start": start_word,
                "end": start_word + word_counts,
                "similarity": similarity,
            }
            window_cols = {
                "window": start_word - first + run_bounds[0],
                "windows": run_bounds[1] - run_bounds[0] + 1,
            }
            digest_lists = (
                pa.nulls(len(row), pa.list_(pa.int64()))
                if digests is None
                else digests.to_arrow()
            )
            status_cols = {
                "digests": digest_lists,
                "is_inner": np.full(len(row), is_inner),
            }
            return pa.record_batch(key_cols | match_cols | window_cols | status_cols)

        def group_into_runs(
            windows: np.ndarray,
        ) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
            run_starts = np.flatnonzero(
                (np.diff(windows, prepend=-2) > 1) | np.isin(windows, target.offsets)
            )
            return run_starts, (
                windows[run_starts],
                np.maximum.reduceat(windows, run_starts),
            )

        is_equal = target.values == aligned_source
        has_source = np.zeros(len(aligned_source), bool)
        has_source[concat_ranges(aligned_start, source.lengths * is_cross_doc)] = True
        ends_text = batch["ends_text"].to_numpy(zero_copy_only=False)
        inner_spans = _find_inner_shingles(
            RaggedArray(has_source & is_equal, target.offsets),
            start == 0,
            ends_text,
            search.span,
        )
        yield build_batch(
            inner_spans,
            inner_spans[0],
            inner_spans[1] - inner_spans[0] + search.shingle_words,
            np.ones(len(inner_spans[0])),
            is_inner=True,
        )

        windows = concat_ranges(target.offsets[:-1], target.lengths - search.span + 1)
        similar, dissimilar = (
            windows[is_similar[windows]],
            windows[~is_similar[windows]],
        )
        digest = combine_hashes(
            target.values[dissimilar + offset].astype(np.uint64)
            for offset in range(search.span)
        )
        run_starts, run_bounds = group_into_runs(dissimilar)
        digests = RaggedArray(
            digest.view(np.int64), np.append(run_starts, len(dissimilar))
        )
        yield build_batch(
            run_bounds,
            run_bounds[0],
            run_bounds[1] - run_bounds[0] + search.min_words,
            np.ones(len(run_starts)),
            digests,
        )
        if len(similar):
            run_starts, run_bounds = group_into_runs(similar)
            first, last = _trim_runs(*run_bounds, is_equal, search)
            similarity = np.minimum.reduceat(
                intersection[similar] / union[similar], run_starts
            )
            yield build_batch(
                run_bounds, first, last - first + search.shingle_words, similarity
            )


def _find_inner_shingles(
    is_duplicate: RaggedArray, begins_text: np.ndarray, ends_text: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive bounds of each shingle range that is covered only by exact-duplicate windows."""
    padded = np.concatenate(([False], is_duplicate.values, [False]))
    bounds = is_duplicate.offsets
    before, after = padded[:-1], padded[1:]
    is_start = after & ~before
    is_end = before & ~after
    is_start[bounds], is_end[bounds] = after[bounds], before[bounds]
    starts = np.flatnonzero(is_start)
    ends = np.flatnonzero(is_end)
    row = np.searchsorted(bounds, starts, "right") - 1
    first = np.where(
        begins_text[row] & (starts == bounds[row]), starts, starts + span - 1
    )
    last = np.where(ends_text[row] & (ends == bounds[row + 1]), ends - 1, ends - span)
    return first[first <= last], last[first <= last]


def _trim_runs(
    first: np.ndarray, last: np.ndarray, is_equal: np.ndarray, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's first and last shingle after trimming up to ``search.slack`` mismatches from each end."""
    last = last + search.span - 1
    for _ in range(search.slack):
        first = first + (~is_equal[first] & (first < last))
        last = last - (~is_equal[last] & (first < last))
    return first, last


def _match_identical_windows(dissimilar: DataFrame, search: SearchConfig) -> DataFrame:
    """Match each window to the first window with the same digest, if that window is in another document."""
    windows = dissimilar.select(
        *_DOCUMENT_KEY_COLUMNS, "window", posexplode("digests").alias("step", "digest")
    )
    windows = windows.select(
        *_DOCUMENT_KEY_COLUMNS, (col("window") + col("step")).alias("start"), "digest"
    )
    aggregates = F.min(struct("doc_id", "start")).alias("source"), F.max(
        "doc_id"
    ).alias("last_doc_id")
    matched = with_group_aggregates(
        windows, "digest", *aggregates, having=col("source.doc_id") < col("last_doc_id")
    )
    match_cols = {
        "source_doc_id": col("source.doc_id"),
        "shift": col("source.start") - col("start"),
        "end": col("start") + search.min_words,
        "similarity": lit(1.0),
        "window": col("start"),
        "windows": lit(1).cast("long"),
    }
    return (
        matched.withColumns(match_cols)
        .filter("source_doc_id < doc_id")
        .drop("digest", "source", "last_doc_id")
    )


def _match_alternate_sources(
    runs: DataFrame,
    known_matches: DataFrame,
    inner_spans: DataFrame,
    texts: DataFrame,
    search: SearchConfig,
) -> DataFrame:
    """Match each window not in ``known_matches`` to the earliest similar window in other runs sharing a signature."""
    runs = runs.filter("has_others").select(
        "signature", *_DOCUMENT_KEY_COLUMNS, "start", "end", "centre"
    )
    runs = pin(_with_unmatched_windows(runs, known_matches, inner_spans, search))
    has_unmatched = size("unmatched") > 0
    aggregates = (
        F.min("doc_id").alias("first_holder"),
        F.max(when(has_unmatched, col("doc_id"))).alias("last_asker"),
        ceil(count_if(has_unmatched) / RUNS_PER_TILE).alias("asker_tiles"),
        ceil(F.count("*") / RUNS_PER_TILE).alias("holder_tiles"),
    )
    runs = with_group_aggregates(
        runs, "signature", *aggregates, having=col("first_holder") < col("last_asker")
    )
    runs = pin(runs.filter("doc_id <= last_asker").drop("first_holder", "last_asker"))

    tokens = _shingle_texts(
        filter_by_keys(texts, texts["doc_id"], runs.select("doc_id").distinct()), search
    )
    first = greatest(col("centre") - search.span + 1, lit(0))
    excerpts = runs.join(
        tokens.dropDuplicates(_DOCUMENT_KEY_COLUMNS).hint("merge"),
        _DOCUMENT_KEY_COLUMNS,
    )
    excerpts = excerpts.withColumn(
        "tokens", F.slice("tokens", first + 1, col("centre") + search.span - first)
    )
    tiled = _tiled(
        excerpts.join(broadcast(_assign_tile_offsets(runs)), "signature", "left")
    )
    matches = tiled.sortWithinPartitions(
        "tile", *_DOCUMENT_KEY_COLUMNS, "centre"
    ).mapInArrow(partial(_match_tiles, search), f"{_MATCHES_SCHEMA}, source_hash int")
    earliest = F.min(
        struct("source_doc_id", "source_hash", "shift", "start", "end", "similarity")
    ).alias("match")
    matches = matches.groupBy(*_DOCUMENT_KEY_COLUMNS, "window", "windows").agg(earliest)
    return matches.select("*", "match.*").drop("match", "source_hash")


def _with_unmatched_windows(
    runs: DataFrame,
    known_matches: DataFrame,
    inner_spans: DataFrame,
    search: SearchConfig,
) -> DataFrame:
    """Replace each run's bounds with its ``unmatched`` windows, indexed from the first that could cover its centre.

    Runs centred in ``inner_spans`` are dropped: they have no unmatched windows, and anything that matches one of
    their windows matches an earlier document equally well.
    """

    def block_id(window: Column) -> Column:
        return floor(window / _BLOCK_WINDOWS)

    def contains_range(intervals_col: str, first: Column, last: Column) -> Column:
        is_contained = exists(
            intervals_col,
            lambda interval: (interval["start"] <= first) & (last < interval["end"]),
        )
        return coalesce(is_contained, lit(False))

    start = col("start")
    end = col("end")
    centre = col("centre")
    is_inner = col("is_inner")
    intervals = known_matches.withColumn("is_inner", lit(False))
    intervals = intervals.unionByName(
        inner_spans.select(*known_matches.columns, lit(True).alias("is_inner"))
    )
    intervals = intervals.withColumns(
        {"start": col("window"), "end": col("window") + col("windows")}
    )
    intervals = _merge_intervals(
        intervals.repartition(*_DOCUMENT_KEY_COLUMNS),
        [*_DOCUMENT_KEY_COLUMNS, "is_inner"],
    )
    intervals = intervals.withColumn(
        "block", explode(sequence(block_id(start - search.span), block_id(end)))
    )
    intervals = intervals.groupBy(*_DOCUMENT_KEY_COLUMNS, "block").agg(
        collect_list(when(~is_inner, struct(start, end))).alias("matched"),
        collect_list(when(is_inner, struct(start, end))).alias("inner"),
    )
    joined = runs.withColumn("block", block_id(start)).join(
        intervals.hint("merge"), [*_DOCUMENT_KEY_COLUMNS, "block"], "left"
    )
    origin = centre - search.span + 1
    windows = sequence(start - origin, end - 1 - origin)
    unmatched = F.filter(
        windows,
        lambda window: ~contains_range("matched", origin + window, origin + window),
    )
    overlaps_match = contains_range("matched", end - 1, start)
    unmatched = (
        when(contains_range("matched", start, end - 1), array())
        .when(overlaps_match, unmatched)
        .otherwise(windows)
    )
    joined = joined.filter(~contains_range("inner", centre, centre))
    return joined.select(
        "signature", *_DOCUMENT_KEY_COLUMNS, "centre", unmatched.alias("unmatched")
    )


def _assign_tile_offsets(runs: DataFrame) -> DataFrame:
    """Number the tiles of the most frequent signatures for round-robin partitioning, as hashing would cause skew."""
    num_tiles = F.max(col("asker_tiles") * col("holder_tiles"))
    by_size = (desc("runs"), "signature")
    sizes = runs.groupBy("signature").agg(
        F.count("*").alias("runs"), num_tiles.alias("tiles")
    )
    first_tile = F.sum("tiles").over(Window.orderBy(*by_size)) - col("tiles")
    return (
        sizes.orderBy(*by_size)
        .limit(MOST_LARGE_GROUPS)
        .select("signature", first_tile.alias("first_tile"))
    )


def _tiled(excerpts: DataFrame) -> DataFrame:
    """Replicate runs so each query (a run with unmatched windows) shares exactly one ``tile`` with each possible source.

    Every run with the same signature is a possible source. A run's first replicas go to the tiles where it is a
    source, and any others go to the remaining tiles where it is a query.
    """
    query_tiles = col("asker_tiles")
    source_tiles = col("holder_tiles")
    replica = col("copy")
    query_idx, source_idx = (
        pmod(xxhash64(*_DOCUMENT_KEY_COLUMNS, "centre"), count)
        for count in (query_tiles, source_tiles)
    )
    num_replicas = query_tiles + when(
        size("unmatched") > 0, source_tiles - 1
    ).otherwise(0)
    is_source = replica < query_tiles
    tile = (
        when(is_source, replica).otherwise(query_idx),
        (source_idx + greatest(replica - query_tiles + 1, lit(0))) % source_tiles,
    )
    num_tasks = task_count(excerpts.sparkSession)
    tile_number = (
        coalesce("first_tile", col("signature") % num_tasks)
        + tile[0] * source_tiles
        + tile[1]
    )
    tiled = excerpts.withColumn(
        "copy", explode(sequence(lit(0), num_replicas - 1))
    ).select(
        pmod(tile_number, num_tasks).cast("int").alias("task"),
        xxhash64("signature", *tile).alias("tile"),
        *_DOCUMENT_KEY_COLUMNS,
        "centre",
        "tokens",
        when(tile[0] == query_idx, col("unmatched"))
        .otherwise(array())
        .alias("unmatched"),
        is_source.alias("is_holder"),
    )
    return tiled.repartitionById(num_tasks, "task").drop("task")


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``key`` so that all rows with the same key are in the same batch."""
    buffer = []
    for batch in (batch for batch in batches if batch.num_rows):
        last_group_start = np.flatnonzero(is_run_start(batch[key].to_numpy())).max(
            initial=0
        )
        if last_group_start:
            yield from pa.Table.from_batches(
                [*buffer, batch.slice(0, last_group_start)]
            ).combine_chunks().to_batches()
            buffer = []
        elif buffer and batch[key][:1] != buffer[-1][key][:1]:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _match_tiles(
    search: SearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each unmatched window, yield one row per tile that contains a matching source."""
    for batch in _rebatch_by_key(batches, "tile"):
        tile, doc_id, text_hash = (
            batch[name].to_numpy() for name in ("tile", *_DOCUMENT_KEY_COLUMNS)
        )
        origin = batch["centre"].to_numpy().astype(np.int64) - search.span + 1
        tokens = to_ragged_array(batch["tokens"])
        unmatched = to_ragged_array(batch["unmatched"])
        excerpts = Excerpts(
            tokens,
            np.maximum(-origin, 0),
            tile,
            doc_id,
            search.span,
            search.min_percent,
        )
        query_rows = np.repeat(np.arange(batch.num_rows), unmatched.lengths)
        source_rows = np.flatnonzero(batch["is_holder"].to_numpy(zero_copy_only=False))
        for row, column, source in excerpts.matches(
            query_rows, unmatched.values, source_rows
        ):
            intersection, union = excerpts.overlaps(row, column, source)
            is_equal = excerpts.windows[row, column] == excerpts.windows[source, column]
            window, offsets = origin[row] + column, np.arange(len(row)) * search.span
            first, last = (
                window + pos - offsets
                for pos in _trim_runs(offsets, offsets, is_equal.ravel(), search)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_id[row],
                    "text_hash": text_hash[row],
                    "source_doc_id": doc_id[source],
                    "shift": origin[source] - origin[row],
                    "start": first,
                    "end": last + search.shingle_words,
                    "similarity": intersection / union,
                    "window": window,
                    "windows": np.ones_like(window),
                    "source_hash": text_hash[source],
                }
            )
    release_freed_memory()
