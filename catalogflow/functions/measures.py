"""Price and engagement metrics, and NaN-safe comparisons."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, try_divide


def discount_percentage(current_price: Column, original_price: Column) -> Column:
    """Return the discount percentage to 2 decimals: negative for a markup, null if the original price is 0."""
    return F.round(try_divide(original_price - current_price, original_price) * 100, 2)


def review_density(reviews: Column, favourites: Column) -> Column:
    """Return reviews per favourite to 3 decimals; null if the product has no favourites."""
    return F.round(try_divide(reviews, favourites), 3)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return ``value > threshold``, but false for NaN, which Spark orders above every number."""
    return (value > threshold) & ~isnan(value)


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Uses a range check to allow predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_valid_price(price: Column) -> Column:
    """Check that a price is finite and positive, so that ratios and logarithms are defined."""
    return (price > 0) & (price < math.inf)
