"""Parse amounts and units from free-text sizes such as ``5 x 0.17oz/5mL``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

_SIZE_VALUE_PATTERN = r"\A(?=[^0-9]*+[0-9])[^.]*+\.?[^.]*+\z"

_AMOUNT_PATTERN = (
    r"(?<![0-9.,])((?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?|\.[0-9]++)"
)
_UNIT_PATTERNS = {"millilitres": "ml", "grams": "g", "ounces": r"(?:fl\.? *)?oz"}
_PACK_COUNT_PATTERN = r"\A *([0-9]{1,4}) *[xX]"
_MILLILITRES_PER_OUNCE = 29.5735


def has_size_value(size: Column) -> Column:
    """Check whether the digits and decimal points in the text form a valid number."""
    return size.rlike(_SIZE_VALUE_PATTERN)


def size_value(size: Column) -> Column:
    """Concatenate all digits and decimal points into one number: ``1.7 oz/ 50 mL`` gives 1.75.

    Kept for compatibility with stored datasets. Use :func:`parse_quantities` for the actual amounts.
    """
    return when(
        has_size_value(size), regexp_replace(size, "[^0-9.]+", "").try_cast("double")
    )


def size_unit(size: Column) -> Column:
    """Return ``ml`` or ``oz`` by case-insensitive substring match, preferring ``ml``; null if neither matches."""
    text = lower(size)
    return coalesce(*(when(text.contains(unit), unit) for unit in ("ml", "oz")))


def parse_quantities(size: Column) -> dict[str, Column]:
    """Extract ``pack_count`` and the first amount in ``millilitres``, ``grams`` and ``ounces``, unconverted.

    The pack count defaults to 1 without a prefix such as ``5 x``, and is null if the text has no amount.
    """
    amounts = {
        unit: replace(
            _first_match(size, _quantity_pattern(unit_pattern)), lit(",")
        ).try_cast("double")
        for unit, unit_pattern in _UNIT_PATTERNS.items()
    }
    count = coalesce(_first_match(size, _PACK_COUNT_PATTERN).try_cast("int"), lit(1))
    return {
        "pack_count": when(
            size.rlike(_quantity_pattern("|".join(_UNIT_PATTERNS.values()))), count
        ),
        **amounts,
    }


def approx_total_amount(size: Column) -> Column:
    """Estimate the total pack amount for size comparisons, treating millilitres and grams as equivalent."""
    parsed = parse_quantities(size)
    return parsed["pack_count"] * coalesce(
        parsed["millilitres"],
        parsed["grams"],
        parsed["ounces"] * _MILLILITRES_PER_OUNCE,
    )


def _quantity_pattern(unit_pattern: str) -> str:
    return rf"(?i){_AMOUNT_PATTERN} *+(?:{unit_pattern})(?![a-z])"


def _first_match(text: Column, pattern: str) -> Column:
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
