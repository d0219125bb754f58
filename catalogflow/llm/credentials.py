"""Detect credentials in text, including those that can only be identified from context.

A credential consists of an identifier, a secret and the endpoint they grant access to. Some parts can be
recognized by their format alone. Others, such as a user name, a short password or a random-looking token,
are common and harmless in isolation. An interval join reports these low-confidence matches only if a
complementary part occurs nearby in the same paragraph. Only built-in Spark functions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from catalogflow.llm.columns import document_key, let, temp_column_name, replace_spans
from catalogflow.operators.joins import MOST_BROADCAST_ROWS
from catalogflow.storage.scratch import pin, scratch_scope

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
BREAK = "break"
MASK = "[REDACTED]"

# Spark resolves a string offset by scanning from the start, so text is redacted in pages of this length.
_PAGE_CHARS = 256


class CredentialPattern(NamedTuple):
    """A regex for one kind of credential part. Its span is group 1, which must end where the match ends.

    Spans shorter than ``least_length`` are ignored. If ``evident_length`` is set, spans of at least that
    length are reported without a complementary part, and shorter ones are assigned the kind ``short``.
    """

    name: str
    role: str
    pattern: str
    evident_length: int | None = None
    least_length: int = 1


def _assignment_pattern(key_pattern: str, value_chars: str) -> str:
    return rf"""(?i:{key_pattern})["']?\x20*[:=]\x20*["']?([{value_chars}]+)"""


_BASE64 = "[A-Za-z0-9+/]"
_MIXED_TOKEN = rf"(?<!{_BASE64})(?={_BASE64}{{24}})(?={_BASE64}*[0-9])(?={_BASE64}*[A-Z])(?={_BASE64}*[a-z])"

# The user name and password in a connection string, as in scheme://name:password@host.
_URL_LOGIN, _URL_PASSWORD = r"""[^\s"'<>/?#@:]""", r"""[^\s"'<>/?#@]"""

# This order breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _assignment_pattern("password|passwd|secret|token|api_?key", "A-Za-z0-9+/_.=-"),
        8,
        least_length=4,
    ),
    CredentialPattern("access", IDENTIFIER, "(AKIA[A-Z0-9]{12,})", 16),
    CredentialPattern("hex", SECRET, "([0-9a-f]{32,})", 32),
    CredentialPattern("token", SECRET, f"{_MIXED_TOKEN}({_BASE64}+=*)"),
    CredentialPattern(
        "login",
        IDENTIFIER,
        _assignment_pattern(
            "user(?:_?name)?|login|account|(?:client|key)_?id", "A-Za-z0-9_.@-"
        ),
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _assignment_pattern("host(?:name)?|server|endpoint", "A-Za-z0-9_.:/-"),
    ),
    CredentialPattern(
        "url", ENDPOINT, r"""([A-Za-z][A-Za-z0-9+]{1,15}://[^\s"'<>]+)"""
    ),
    CredentialPattern(
        "url_login", IDENTIFIER, f"://({_URL_LOGIN}+)(?=:{_URL_PASSWORD}+@)"
    ),
    CredentialPattern(
        "url_password", SECRET, f"://{_URL_LOGIN}*:({_URL_PASSWORD}+)(?=@)"
    ),
    CredentialPattern(
        "url_host", ENDPOINT, f"://{_URL_LOGIN}*:{_URL_PASSWORD}+@([A-Za-z0-9_.-]+)"
    ),
)
_BLANK_LINE = CredentialPattern("blank_line", BREAK, r"(\n[\x20\t\r]*\n)")


def scan_secrets(
    docs: DataFrame, max_distance: int = 200, output_col: str = "secrets"
) -> DataFrame:
    """Add ``output_col``, an array of detected credential parts, to ``docs`` (``doc_id``, ``text``).

    Each part has a ``kind``, a ``role``, and ``start`` and exclusive ``end`` offsets in code points. It is
    ``linked`` if it is reported only because a complementary part lies within ``max_distance`` characters.
    A secret complements an identifier or an endpoint, and vice versa. Matches of the same kind are leftmost
    and non-overlapping; different kinds may overlap. Parts are sorted by start, then in
    ``CREDENTIAL_PATTERNS`` order. An assignment's span covers only the value; ``match_start`` is the start
    of the full match, including the key.

    All rows are preserved, including duplicates and null ids. Null and empty texts have no parts, and long
    texts are scanned in full. Other columns pass through, but an existing ``output_col`` is overwritten.
    """
    # Prefilter: only texts with a secret or a high-confidence part can produce results, and few have either.
    prefilter_patterns = [
        kind.pattern
        for kind in CREDENTIAL_PATTERNS
        if kind.role == SECRET or kind.evident_length
    ]
    candidate_docs = docs.filter(
        reduce(or_, map(docs["text"].rlike, prefilter_patterns))
    ).select(document_key(docs).alias("key"), "text")
    with scratch_scope(docs.sparkSession) as persist_result:
        parts = pin(_find_candidate_parts(candidate_docs))
        findings = persist_result(
            _collect_sorted_spans(
                parts.filter("evident").unionByName(
                    _find_paired_parts(parts, max_distance)
                )
            )
        )

    key_col = temp_column_name()
    spans_col = temp_column_name()
    can_broadcast = (
        findings.agg(zeroifnull(F.sum(size("spans")))).first()[0] <= MOST_BROADCAST_ROWS
    )
    findings = findings.toDF(key_col, spans_col)
    joined = docs.withColumn(key_col, document_key(docs)).join(
        broadcast(findings) if can_broadcast else findings, key_col, "left"
    )
    return joined.withColumn(output_col, coalesce(spans_col, array())).drop(
        key_col, spans_col
    )


def redact_secrets(
    docs: DataFrame, max_distance: int = 200, mask: str = MASK
) -> DataFrame:
    """Replace the identifiers and secrets detected by :func:`scan_secrets` with ``mask``.

    Overlapping spans are merged into one mask. Endpoints, all other text, nulls and other columns are unchanged.
    """
    spans_col = temp_column_name()
    sensitive_spans = F.filter(spans_col, lambda span: span["role"] != ENDPOINT)

    def redact_pages(pages: Column) -> Column:
        def get_substring(start: Column, length: Column) -> Column:
            first_page, full_pages = (
                floor(chars / _PAGE_CHARS).cast("int") for chars in (start, length)
            )
            return concat_ws("", F.slice(pages, first_page + 1, full_pages + 2)).substr(
                start % _PAGE_CHARS + 1, length
            )

        return replace_spans(sensitive_spans, F.length("text"), get_substring, mask)

    text_pages = regexp_extract_all("text", lit(f"(?s).{{1,{_PAGE_CHARS}}}"), 0)
    redacted_text = when(
        size(sensitive_spans) > 0, let(text_pages, redact_pages)
    ).otherwise(col("text"))
    return (
        scan_secrets(docs, max_distance, spans_col)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def expand_assignment_spans(spans: Column) -> Column:
    """Expand each ``assign`` span from :func:`scan_secrets` to include its key, then re-sort the spans."""

    def expand_span(span: Column) -> Column:
        start = when(span["kind"] == "assign", span["match_start"]).otherwise(
            span["start"]
        )
        return _span_sort_key(span.withField("start", start))

    return sort_array(transform(spans, expand_span))["span"]


def _relative_match_spans(kind: CredentialPattern) -> Column:
    """Return each match's span length and its end offset relative to the end of the previous match."""
    full_matches, spans = (
        regexp_extract_all("text", lit(kind.pattern), group) for group in (0, 1)
    )
    segments = arrays_zip(
        split("text", kind.pattern).alias("before"),
        full_matches.alias("whole"),
        spans.alias("span"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        length = F.length(segment["span"])
        is_high_confidence = length >= lit(kind.evident_length)
        return struct(
            when(~is_high_confidence, "short").otherwise(kind.name).alias("kind"),
            lit(kind.name).alias("pattern"),
            lit(kind.role).alias("role"),
            index.alias("number"),
            (F.length(segment["before"]) + F.length(segment["whole"])).alias("advance"),
            when(length >= kind.least_length, length).alias("length"),
            F.length(segment["whole"]).alias("match_length"),
            coalesce(is_high_confidence, lit(False)).alias("evident"),
        )

    return transform(segments, build_match_struct)


def _find_candidate_parts(candidate_docs: DataFrame) -> DataFrame:
    """Return every candidate part with its span and paragraph index (``scope``)."""
    matches = candidate_docs.select(
        "key",
        inline(
            concat(*map(_relative_match_spans, (*CREDENTIAL_PATTERNS, _BLANK_LINE)))
        ),
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "pattern").orderBy("number"))
        .cast("int")
    )
    paragraph_index = count_if(col("role") == BREAK).over(
        Window.partitionBy("key").orderBy("end")
    )
    return (
        matches.filter(col("advance").isNotNull())
        .distinct()
        .withColumn("end", end)
        .withColumns({"start": col("end") - col("length"), "scope": paragraph_index})
        .filter(col("start").isNotNull() & (col("role") != BREAK))
        .withColumn("match_start", col("end") - col("match_length"))
        .select(
            "key", "scope", "kind", "role", "start", "end", "evident", "match_start"
        )
    )


def _find_paired_parts(parts: DataFrame, max_distance: int) -> DataFrame:
    """Return low-confidence parts near a complementary part, joining on bins of ``max_distance`` characters."""

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        first_bin = floor((col("start") - margin) / max_distance)
        last_bin = floor((col("end") + margin) / max_distance)
        return df.withColumn("stretch", explode(sequence(first_bin, last_bin)))

    weak_parts = explode_bins(parts.filter(~col("evident")), 0).alias("weak")
    context_parts = explode_bins(parts, max_distance).alias("partner")
    key_conditions = [
        col(f"weak.{name}") == col(f"partner.{name}")
        for name in ("key", "scope", "stretch")
    ]
    is_complementary = (col("weak.role") == SECRET) != (col("partner.role") == SECRET)
    distance = greatest(
        col("partner.start") - col("weak.end"), col("weak.start") - col("partner.end")
    )
    paired_parts = weak_parts.join(
        context_parts,
        [*key_conditions, is_complementary, distance.between(0, max_distance)],
        "left_semi",
    )
    return paired_parts.drop("stretch").distinct()


def _span_sort_key(span: Column) -> Column:
    rank = array_position(
        lit([*(kind.name for kind in CREDENTIAL_PATTERNS), "short"]), span["kind"]
    )
    return struct(span["start"].alias("start"), rank.alias("rank"), span.alias("span"))


def _collect_sorted_spans(parts: DataFrame) -> DataFrame:
    span = struct(
        "kind", "role", "start", "end", (~col("evident")).alias("linked"), "match_start"
    )
    sorted_spans = sort_array(collect_list(_span_sort_key(span)))
    return parts.groupBy("key").agg(sorted_spans["span"].alias("spans"))
