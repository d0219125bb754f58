"""Document-level and host-level quality filters.

A host whose documents mostly fail the rules indicates a content farm or a broken scraper, so its passing
documents are also suspect. Small hosts can have extreme failure rates by chance, so each rate is shrunk towards
a beta prior fitted across all hosts. Only built-in Spark functions are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from catalogflow.functions.hashing import fingerprint
from catalogflow.llm.columns import WORD_PATTERN, let, null_to_empty, exclude_by_keys
from catalogflow.operators.joins import join_groups
from catalogflow.storage.scratch import pin

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 8

# Lower and upper bounds on the prior's effective sample size, in documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2, 10_000


class QualityThresholds(NamedTuple):
    """Thresholds for failing a document and rejecting a host."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each document (``doc_id``, ``text`` and the ``host`` column).

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` (words covered by 8-word windows that occur more than once in the
    text). ``base_failed`` is true if a document is too short or too repetitive. A host is rejected if both its
    observed failure rate and the smoothed ``host_failure_rate`` exceed the threshold, so the prior can prevent
    a rejection but never cause one. A document is kept if it passes and its host is not rejected.

    Each input row, including duplicates and null ids, produces one output row and counts towards its host.
    Null or empty texts have no words and fail; long texts are not truncated. Rows with a null host are subject
    only to the document-level rules. Other columns are ignored. Empty input returns an empty result.
    """
    return _apply_quality_rules(docs, host, thresholds).drop("key")


def drop_low_quality(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as ``kept``, with all columns unchanged."""
    return exclude_by_keys(
        docs,
        _row_key(docs, host),
        _apply_quality_rules(docs, host, thresholds).filter(~col("kept")).select("key"),
    )


def estimate_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates (``failures / documents``) and return its mean and effective sample size.

    Uses the method of moments: observed variance combines sampling noise and between-host variance, and more
    between-host variance gives a weaker prior. Hosts are weighted equally so a large host cannot dominate.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = host_stats.agg(
        avg(rate), var_pop(rate), avg(1 / col("documents"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, STRONGEST_PRIOR
    overdispersion = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return mean, max(
        1 / max(overdispersion, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR
    )


def _row_key(docs: DataFrame, host: str) -> Column:
    return fingerprint(docs["doc_id"], docs["text"], docs[host])


def _apply_quality_rules(
    docs: DataFrame, host: str, thresholds: QualityThresholds
) -> DataFrame:
    # Wrap the host in a struct to make the join key null-safe.
    host_key = struct(docs[host].alias("name")).alias("host")
    doc_metrics = docs.select(
        "doc_id",
        _row_key(docs, host).alias("key"),
        host_key,
        _compute_quality_metrics(null_to_empty("text")),
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < thresholds.min_words) | (
        100 * n_repeat_words > thresholds.max_repeat_percent * n_words
    )
    doc_metrics = pin(doc_metrics.withColumn("base_failed", failed))

    evaluated = join_groups(
        doc_metrics,
        _evaluate_hosts(doc_metrics, thresholds.max_host_failure_rate),
        "host",
        "documents",
    )
    evaluated = evaluated.select(
        *doc_metrics.columns, "host_failure_rate", "host_rejected"
    )
    return evaluated.withColumns(
        {"host": col("host.name"), "kept": ~col("base_failed") & ~col("host_rejected")}
    )


def _evaluate_hosts(doc_metrics: DataFrame, max_failure_rate: float) -> DataFrame:
    counts = F.count("*").alias("documents"), count_if("base_failed").alias("failures")
    host_stats = pin(doc_metrics.groupBy("host").agg(*counts))
    has_host = col("host.name").isNotNull()
    prior_mean, prior_strength = estimate_beta_prior(host_stats.filter(has_host))
    observed_rate = col("failures") / col("documents")
    smoothed_rate = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    return host_stats.select(
        "host",
        "documents",
        when(has_host, smoothed_rate).alias("host_failure_rate"),
        (has_host & (least(observed_rate, smoothed_rate) > max_failure_rate)).alias(
            "host_rejected"
        ),
    )


def _compute_quality_metrics(text: Column) -> Column:
    """Return a generator column that expands to one row with the five quality metrics."""

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return inline(
        array(let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics))
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows, compared by 64-bit hash. Only the few texts with duplicates need a sort."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(entry: Column, idx: Column) -> Column:
            return entry["hash"].isin(
                get(sorted_windows, idx - 1)["hash"],
                get(sorted_windows, idx + 1)["hash"],
            )

        return sort_array(F.filter(sorted_windows, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts,
            lambda start, idx: least(get(starts, idx + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(word_counts, lit(0), lambda acc, count: acc + count)

    def count_from_hashes(hashes: Column) -> Column:
        windows = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(let(sort_array(windows), find_repeated_starts), count_covered_words),
        ).otherwise(0)

    def hash_window(start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(WINDOW_WORDS)))

    return let(
        transform(sequence(lit(0), size(words) - WINDOW_WORDS), hash_window),
        count_from_hashes,
    )
