"""Column expressions and joins shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    lit,
    make_valid_utf8,
    sort_array,
    transform,
)

from catalogflow.functions.hashing import fingerprint
from catalogflow.operators.joins import prepare_lookup_table

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8, which Python cannot decode, with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would re-evaluate it per element inside a lambda."""
    return transform(array(value), body)[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def document_key(docs: DataFrame) -> Column:
    """Build a document key that tolerates null or duplicate ids and partitions duplicate texts evenly."""
    return fingerprint(docs["doc_id"], docs["text"])


def filter_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column DataFrame ``keys``."""
    keys = prepare_lookup_table(keys)
    return df.join(keys, key == keys[0], "left_semi")


def exclude_by_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the single-column DataFrame ``keys``."""
    keys = prepare_lookup_table(keys)
    return df.join(keys, key == keys[0], "left_anti")


def replace_spans(
    spans: Column,
    length: Column,
    slice_text: Callable[[Column, Column], Column],
    replacement: str = "",
) -> Column:
    """Rebuild a text of ``length`` units with ``replacement`` in place of each contiguous range the spans cover.

    ``spans`` holds structs of ``start`` and exclusive ``end`` in any order, and ``slice_text(start, count)``
    returns a slice of the text. With starts and ends sorted separately, each uncovered gap lies between an
    end and the next start, if that start is greater.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = sort_array(spans["start"])
    gaps = arrays_zip(gap_starts.alias("start"), gap_ends.alias("end"))
    gaps = F.filter(
        gaps,
        lambda gap, index: (index == 0)
        | gap["end"].isNull()
        | (gap["end"] > gap["start"]),
    )
    segments = transform(
        gaps,
        lambda gap: slice_text(
            gap["start"], coalesce(gap["end"], length) - gap["start"]
        ),
    )
    return array_join(segments, replacement)
