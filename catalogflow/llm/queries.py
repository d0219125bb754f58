"""Entry points that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from catalogflow.llm.chat import format_conversations
from catalogflow.llm.credentials import scan_secrets, expand_assignment_spans
from catalogflow.llm.decontamination import find_leaks
from catalogflow.llm.jaccard import find_similarity_components
from catalogflow.llm.packing import pack_pieces
from catalogflow.llm.passages import find_repeated_passages, merge_repeated_passages
from catalogflow.llm.quality import evaluate_quality
from catalogflow.llm.sharding import assign_shards, record_size
from catalogflow.llm.tokens import tokenize_documents
from catalogflow.llm.urls import ALLOW, BLOCK, UrlRule, is_thin_content, classify_urls
from catalogflow.llm.warc import build_page_index, read_archives, write_archives
from catalogflow.sources.tables import read_table
from catalogflow.storage.scratch import new_scratch_path

DOCUMENTS = "documents"
PAGES = "pages"
CONVERSATIONS = "conversations"
BENCHMARK = "benchmark"

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
NUM_SHARDS = 40
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# DuckDB reference query for archived_pages.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""

# DuckDB reference query for near_duplicate_groups. It computes all pairwise overlaps, so use it on small tables only.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS gram
    FROM placed
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT doc_id, count(gram) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    SELECT * FROM shingles JOIN sized USING (doc_id)
), links AS (
    SELECT ours.doc_id, theirs.doc_id AS other
    FROM members ours JOIN members theirs USING (gram)
    GROUP BY ours.doc_id, theirs.doc_id, ours.n_shingles, theirs.n_shingles
    HAVING 100 * count(*) >= 85 * (ours.n_shingles + theirs.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sized JOIN reached USING (doc_id) GROUP BY ALL
"""


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, skipping any that are a prefix of a longer one."""
    return format_conversations(read_table(spark, data_dir, CONVERSATIONS))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with duplicates as revisit records, then read them back into a page index."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_table(spark, data_dir, PAGES), archive_dir)
    return build_page_index(read_archives(spark, archive_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans as ``kind:start:end``, with counts and a hash of the unlinked spans.

    An ``assign`` span covers the full match, from the name to the end of the value.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(unlinked_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    unlinked_spans = F.filter("secrets", lambda span: ~span["linked"])
    scanned_df = scan_secrets(read_table(spark, data_dir, DOCUMENTS))
    return scanned_df.withColumn(
        "secrets", expand_assignment_spans(col("secrets"))
    ).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(format_spans(unlinked_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        (size("secrets") - size(unlinked_spans)).cast("long").alias("n_linked"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with at least 85% Jaccard similarity on four-word shingles."""
    return find_similarity_components(
        read_table(spark, data_dir, DOCUMENTS), shingle_words=4, min_percent=85
    )


def duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of about 50 words or more that duplicate earlier documents, along with their sources."""
    return merge_repeated_passages(
        find_repeated_passages(read_table(spark, data_dir, DOCUMENTS))
    )


def training_pieces(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces and add a checksum to each. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return tokenize_documents(
        docs_df, tokenizer_file, SEQUENCE_TOKENS, END_ID
    ).withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return each piece's position."""
    return pack_pieces(
        training_pieces(read_table(spark, data_dir, DOCUMENTS)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 40 shards balanced by byte size."""
    return assign_shards(read_table(spark, data_dir, DOCUMENTS), NUM_SHARDS).select(
        "doc_id",
        record_size().alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark passage, with its position and how much it was edited."""
    return find_leaks(
        read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to the thin-content rate of its URL template."""
    classified_df = classify_urls(
        read_table(spark, data_dir, PAGES),
        URL_RULES,
        is_bad=is_thin_content(col("html")),
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and keep each document unless it, or most of its source, fails the quality rules."""
    return evaluate_quality(read_table(spark, data_dir, DOCUMENTS))
