"""Normalise names, split delimited lists, and hash long text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha2,
    trim,
    unhex,
    when,
)

# Matches a comma-separated item, excluding leading and trailing whitespace and full stops.
_INGREDIENT_PATTERN = r"[^,\s.](?:[^,]*[^,\s.])?"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
_MAX_UNHASHED_LENGTH = 64


def normalize_name(name: Column) -> Column:
    """Lowercase a name and trim spaces. Tabs and non-breaking spaces are preserved."""
    return lower(trim(name))


def strip_non_alphanumeric(name: Column) -> Column:
    """Remove everything except letters and decimal digits, preserving accented letters."""
    return regexp_replace(name, r"[^\p{L}\p{Nd}]+", "")


def split_distinct(text: Column, separator: str) -> Column:
    """Split on ``separator`` into distinct, space-trimmed, non-empty tokens, preserving order."""
    token_pattern = f"[^{separator} ](?:[^{separator}]*[^{separator} ])?"
    return array_distinct(regexp_extract_all(text, lit(token_pattern), 0))


def parse_ingredients(text: Column) -> Column:
    """Parse a comma-separated list into distinct lowercase ingredients, preserving order."""
    return array_distinct(regexp_extract_all(lower(text), lit(_INGREDIENT_PATTERN), 0))


def has_ingredients(text: Column) -> Column:
    """Check whether :func:`parse_ingredients` would find any ingredient, without splitting the text."""
    return text.rlike(_INGREDIENT_PATTERN)


def words(text: Column) -> Column:
    """Extract distinct lowercase alphanumeric tokens. Null text gives an empty array."""
    return array_distinct(
        regexp_extract_all(lower(coalesce(text, lit(""))), lit(_WORD_PATTERN), 0)
    )


def digest(*texts: Column) -> Column:
    """Return a 32-byte SHA-256 digest to replace long strings in equality comparisons.

    Each string is length-prefixed, so nulls, empty strings and shifted boundaries all hash differently.
    """
    parts = [
        part for text in texts for part in (coalesce(octet_length(text), lit(-1)), text)
    ]
    return unhex(sha2(concat_ws(":", *parts), 256))


def hash_if_long(text: Column) -> Column:
    """Return the :func:`digest` of a long string or the raw bytes of a short one. Nulls are preserved."""
    return when(octet_length(text) > _MAX_UNHASHED_LENGTH, digest(text)).otherwise(
        text.cast("binary")
    )
