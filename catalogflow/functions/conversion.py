"""Cast strings to numbers and booleans. Malformed values become null instead of failing the job.

Strings are validated against a regex before casting, because ``try_cast`` internally throws and
catches an exception for every malformed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, when
from pyspark.sql.types import DataType, StringType

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERN = rf"\A\s*+(?:{DECIMAL_PATTERN}|[+-]?(?i:nan|inf|infinity))\s*+\z"

# Accepted boolean strings, in lower case.
TRUE_VALUES = ("t", "true", "y", "yes", "1")
FALSE_VALUES = ("f", "false", "n", "no", "0")

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def to_number(value: Column, data_type: DataType) -> Column:
    """Cast a number, or a string containing a decimal number, NaN or infinity, to double."""
    number = value.try_cast("double")
    return (
        when(value.rlike(_NUMBER_PATTERN), number)
        if isinstance(data_type, StringType)
        else number
    )


def to_boolean(value: Column, data_type: DataType) -> Column:
    """Cast a number (true unless zero), or a string such as ``yes``, ``F`` or ``1``, to boolean."""
    if not isinstance(data_type, StringType):
        return value.try_cast("boolean")
    normalized = lower(btrim(value, lit(_ASCII_WHITE_SPACE)))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )
