"""Synthetic texts and small DataFrames for testing the text operators."""

import itertools
import random
import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql.functions import lit

from catalogflow import llm

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi nu pé ra st tö vi wu xy zh ß 語".split()
_VOCABULARY = ["".join(parts) for parts in itertools.product(_SYLLABLES, repeat=3)]

# Covers null and empty texts, unusual whitespace, and characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "a\x00b \x00",
    "no break space",
    "😀 𝒳 é\n😀 𝒳 é",
]


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=n_words))


def apply_word_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.choice((0, 1, 1))] = rng.choices(
            _VOCABULARY, k=rng.choice((0, 1, 1))
        )
    return " ".join(words)


def split_words(text, lower=True):
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def table(spark, schema, rows):
    """Create a DataFrame with a few partitions from tuples."""
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    full_rows = [
        (
            row[0],
            row[1],
            "en",
            (*row, "web")[2],
            None if row[1] is None else len(row[1]),
        )
        for row in rows
    ]
    return table(spark, DOCUMENT_SCHEMA, full_rows)


def with_clashing_columns(df, *modules):
    """Add a column for each name quoted in the modules, to collide with their intermediate and output columns."""
    source = "".join(
        Path(llm.__file__).with_name(f"{module}.py").read_text() for module in modules
    )
    names = {
        *re.findall(r'"([a-z_]+)"', source),
        "dotted.name",
        "_rows_in_group",
    } - set(df.columns)
    return df.select("*", *(lit("extra").alias(name) for name in sorted(names)))
