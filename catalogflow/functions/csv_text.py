"""Split CSV text into records and fields, and cast cell values.

Spark's CSV reader maps columns by position, uses one encoding for all files, and reports neither
a record's field count nor an unclosed quote at the end of a file. Input files vary in all of
these respects, so they are parsed with non-backtracking regular expressions.

A quote opens a quoted field only at the start of a field; anywhere else it is a literal character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    split,
    startswith,
    substr,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType

from catalogflow.functions.conversion import DECIMAL_PATTERN, INTEGER_PATTERN

# Values parsed as null. Matching is case-sensitive and applies to the whole cell.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Error codes for malformed files and records.
NO_HEADER = "no_header"
UNCLOSED_QUOTE = "unclosed_quote"
TOO_MANY_FIELDS = "too_many_fields"

UTF8 = "utf-8"
LATIN1 = "latin1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Character runs use atomic groups, which Java matches in a tighter loop than possessive quantifiers.
_UP_TO_QUOTE = r'(?>[^"]*)'
_UP_TO_SEPARATOR = r"(?>[^,\r\n]*)"
_OPEN_QUOTED_FIELD = rf'"{_UP_TO_QUOTE}(?:""{_UP_TO_QUOTE})*+'
_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"?+)?+{_UP_TO_SEPARATOR}'
_CLOSED_FIELD = rf'(?:{_OPEN_QUOTED_FIELD}"|(?!")){_UP_TO_SEPARATOR}'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"

_LITERAL_PATTERNS = {
    LongType(): rf"\A *+{INTEGER_PATTERN} *+\z",
    DoubleType(): rf"\A *+{DECIMAL_PATTERN} *+\z",
    BooleanType(): r"\A(?i:true|false)\z",
}


def is_utf8(content: Column) -> Column:
    return is_valid_utf8(content.cast("string"))


def decode(content: Column, use_utf8: Column) -> Column:
    """Decode bytes as UTF-8 where ``use_utf8`` is true, otherwise as Latin-1, which accepts any byte."""
    return when(use_utf8, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def strip_byte_order_mark(content: Column, use_utf8: Column) -> Column:
    has_bom = use_utf8 & startswith(content, lit(BYTE_ORDER_MARK))
    return when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )


def split_records(text: Column) -> Column:
    """Split text into records, skipping empty lines. An unclosed quote consumes the remaining text."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def parse_header(record: Column) -> Column:
    """Parse column names from a header record; null if it is empty or has an unclosed quote."""
    return when(
        (record != "") & ~has_unclosed_quote(record),
        transform(split_fields(record), unquoted),
    )


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text ends inside a quoted field. It must start at a record boundary."""
    return ~text.rlike(rf"\A{_CLOSED_FIELD}(?:[,\r\n]{_CLOSED_FIELD})*+\z")


def is_well_formed(text: Column, max_fields: Column) -> Column:
    """Check that every quote is closed and no record has more than ``max_fields`` fields."""
    prefix = lit(rf"\A(?:{_CLOSED_FIELD}(?:,{_CLOSED_FIELD}){{0,")
    return regexp_like(
        text,
        concat(prefix, (max_fields - 1).cast("string"), lit(r"}+(?:[\r\n]|\z))*+\z")),
    )


def flaw(text: Column, header: Column) -> Column:
    """Validate the text against the header and return an error code, or null if it is valid."""
    error_code = when(has_unclosed_quote(text), UNCLOSED_QUOTE).otherwise(
        TOO_MANY_FIELDS
    )
    return when(header.isNull(), NO_HEADER).when(
        ~is_well_formed(text, size(header)), error_code
    )


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = regexp_replace(
        field, rf'(?s)\G(?:\A"|)({_UP_TO_QUOTE})"(?:(")|(.*+))', "$1$2$3"
    )
    return when(field.startswith('"'), unescaped).otherwise(field)


def null_if_missing(value: Column) -> Column:
    """Replace an unquoted value with null if it is one of ``NULL_MARKERS``."""
    return when(~array_contains(split(lit(",".join(NULL_MARKERS)), ","), value), value)


def cell(field: Column) -> Column:
    """Unquote a field and convert null markers to null."""
    return null_if_missing(unquoted(field))


def parse_cell(value: Column, data_type: DataType) -> Column:
    """Cast a cell to long, double or boolean; null for invalid literals. Other types pass through as text."""
    pattern = _LITERAL_PATTERNS.get(data_type)
    return (
        value
        if pattern is None
        else when(value.rlike(pattern), value.try_cast(data_type))
    )
