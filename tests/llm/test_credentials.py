"""Tests for detecting and redacting credentials. All credentials here are fake."""

import hashlib
import random
import re
from collections import Counter

from catalogflow.llm.credentials import redact_secrets, scan_secrets
from catalogflow.llm.queries import secret_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
TOKEN = "MadeUp0Token" * 3
BASE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}


def find_base_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, min_length)) in enumerate(BASE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "\u017fecret",
        "to\u212aen",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
    ]
    fragments += ["😀", "abc", "AKIA", "user"]
    fragments += [ACCESS, ACCESS[:15], HEX, HEX[1:], TOKEN]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(400)),
    ]
    texts += [
        "token=token = abcdefghij",
        generate_text(1, 200_000) + f" secret={HEX}",
        f"é user=u token={HEX}\n" * 20_000,
    ]
    rows = [*enumerate(texts), *[(None, HEX), (20, f"passwd:{ACCESS}")] * 2]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    def build_expected_row(doc_id, text):
        spans = find_base_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in BASE_RULES]
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    actual = secret_findings(spark, str(tmp_path)).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        build_expected_row(*row) for row in rows
    )
    spans_by_row = {row[:5]: row.spans for row in actual}
    for doc_id, text in rows:
        actual_spans = spans_by_row[build_expected_row(doc_id, text)].split(",")
        assert [
            span for span in actual_spans if span.startswith(tuple(BASE_RULES))
        ] == find_base_spans(text)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    documents(spark, [(1, f'😀 token = "{HEX}"')]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    [actual] = secret_findings(spark, str(tmp_path)).collect()
    assert actual.spans == "assign:2:43,hex:11:43"
    assert actual.base_sha256 == hashlib.sha256(b"assign:2:43,hex:11:43").hexdigest()


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "user=ann": [],
        "password=abc1": [],
        f"{TOKEN} password=abc1": [],
        f"user=ann host=db.example\n\n{TOKEN}": [],
        f"https://example.org/{TOKEN}": [],
        "user=ann password=abc": [],
        "user=ann password=abc1": ["ann", "abc1"],
        f"{ACCESS}\n{TOKEN}": [TOKEN],
        f"😀 https://example.org/v1 {HEX}": ["https://example.org/v1"],
        f"user=ann{' ' * 200}{HEX}": ["ann"],
        f"user=ann{' ' * 201}{HEX}": [],
        f"user=ann\n \r\nlogin: bob {HEX}\n\nuser=eve": ["bob"],
    }
    actual = scan_secrets(documents(spark, list(enumerate(cases)))).collect()
    linked = {
        row.text: [
            row.text[span.start : span.end] for span in row.secrets if span.linked
        ]
        for row in actual
    }
    assert linked == cases


def test_redaction_changes_only_credentials(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        f'😀 token = "{HEX}" end': '😀 token = "#" end',
        f"{ACCESS} {HEX}": "# #",
        f"secret=x{HEX}x{HEX}x, user=ann, host=db.example": "secret=#, user=#, host=db.example",
        f"é {HEX} " * 30_000: "é # " * 30_000,
    }
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in cases] * 2), "credentials"
    )
    redacted_df = redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    actual = Counter((row.text, row.secrets) for row in redacted_df.collect())
    assert actual == {(text, "extra"): 2 for text in cases.values()}


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []


def test_redacts_username_and_password_in_connection_strings(spark):
    """The usernames and passwords are fake."""
    redaction_cases = {
        "é😀 postgres://ann:pa:ss%21@db.example.org:5432/shop": "é😀 postgres://*:*@db.example.org:5432/shop",
        "redis://:pw@cache and amqp://a:b@queue.": "redis://:*@cache and amqp://*:*@queue.",
    }
    safe_urls = [
        "http://example.org:8080/@ann",
        "http://example.org:80?to=ann@example.org",
        "ssh://ann@example.org:22",
    ]
    cases = redaction_cases | {
        text: text for text in [*safe_urls, "x://" + "a:" * 500_000]
    }
    actual = redact_secrets(
        documents(spark, list(enumerate(cases))), mask="*"
    ).collect()
    assert [row.text for row in sorted(actual)] == list(cases.values())
