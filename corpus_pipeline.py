"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. The first four preserve
their input columns, including any extra ones, and every stage returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from catalogflow.llm.columns import temp_column_name
from catalogflow.llm.credentials import redact_secrets
from catalogflow.llm.decontamination import drop_contaminated
from catalogflow.llm.jaccard import drop_near_duplicates
from catalogflow.llm.packing import pack_pieces
from catalogflow.llm.quality import drop_low_quality
from catalogflow.llm.queries import (
    BENCHMARK,
    DOCUMENTS,
    SEQUENCE_TOKENS,
    training_pieces,
)
from catalogflow.session import settings
from catalogflow.sources.tables import read_table
from catalogflow.storage.scratch import scratch_scope

# Spark's default batch sizes suit small rows. A batch of full documents takes tens of megabytes and is copied
# several times during transfer to Python, mostly off-heap.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**21,
    "spark.sql.parquet.columnarReaderBatchSize": 512,
}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and all documents from sources where most fail these checks.

    Null and empty texts are dropped. Rows without a source are evaluated individually, and duplicate rows
    are kept or dropped together.
    """
    with settings(spark, SMALL_BATCH_CONFIG):
        return drop_low_quality(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Null IDs sort last. Texts without words match nothing, and duplicate rows are reduced to one.
    """
    with settings(spark, SMALL_BATCH_CONFIG):
        return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length that contain a benchmark passage from ``sf_dir``. Null and empty texts are kept."""
    with settings(spark, SMALL_BATCH_CONFIG):
        return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars`` where the text changed. All rows are kept and nulls are preserved."""
    original_hash_col = temp_column_name()
    with settings(spark, SMALL_BATCH_CONFIG):
        masked_df = redact_secrets(docs.withColumn(original_hash_col, xxhash64("text")))
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return masked_df.withColumn("n_chars", n_chars).drop(original_hash_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and sequence position. Null text is treated as empty."""
    with settings(spark, SMALL_BATCH_CONFIG):
        return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("ngram_jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so executor loss
    requires recomputing at most one stage. A stage's intermediate tables are deleted when it finishes.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        with scratch_scope(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
