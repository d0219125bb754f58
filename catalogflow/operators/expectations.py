"""Data-quality checks. Each suite runs as a single aggregation, regardless of the number of checks."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
)
from pyspark.sql.types import DataType, DoubleType, FloatType

from catalogflow.errors import SchemaError, ValidationError
from catalogflow.functions.measures import exceeds

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Expectation:
    """A single-column check that passes if the data type is accepted and no row violates it."""

    name: ClassVar[str]
    column: str

    def unexpected(self) -> Column:
        """Return a predicate that is true for failing rows and false or null otherwise."""
        return lit(False)

    def accepts(self, data_type: DataType) -> bool:
        return True


@dataclass(frozen=True)
class NotNull(Expectation):
    """Check that the column has no nulls. Blank strings pass."""

    name = "not_null"

    def unexpected(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Between(Expectation):
    """Check that all values are within inclusive bounds. Null and NaN pass."""

    name = "between"
    low: float = -math.inf
    high: float = math.inf

    def unexpected(self) -> Column:
        return (col(self.column) < self.low) | exceeds(col(self.column), self.high)


@dataclass(frozen=True)
class FloatingType(Expectation):
    """Check that the column type is float or double."""

    name = "floating_type"

    def accepts(self, data_type: DataType) -> bool:
        return isinstance(data_type, (FloatType, DoubleType))


# Range checks, keyed by the rejection reason reported for failing rows.
RANGE_CHECKS = {
    "rating_out_of_range": Between("rating", low=0, high=5),
    "negative_price": Between("currentPrice", low=0),
    "negative_value_price": Between("originalPrice", low=0),
}

# Checks that a cleaned export must pass before it is written.
CATALOG_CHECKS = (
    NotNull("brand"),
    NotNull("category"),
    *RANGE_CHECKS.values(),
    FloatingType("discount_percentage"),
)


def summarize(
    df: DataFrame,
    suite: Sequence[Expectation] = CATALOG_CHECKS,
    by: Sequence[str] = (),
    only: Column | None = None,
) -> DataFrame:
    """Return ``row_count``, ``checked_rows``, ``failed_checks`` and a ``checks`` array for each group.

    If ``only`` is given, only matching rows are validated, but ``row_count`` still includes all rows.
    """
    missing_columns = sorted({check.column for check in suite} - set(df.columns))
    if missing_columns:
        raise SchemaError(
            f"the checks need columns that the rows lack: {', '.join(missing_columns)}"
        )
    row_filter = lit(True) if only is None else only
    results = []
    for check in suite:
        unexpected_count = count_if(row_filter & check.unexpected())
        results.append(
            struct(
                lit(check.name).alias("expectation"),
                lit(check.column).alias("column_name"),
                count_if(row_filter).alias("element_count"),
                unexpected_count.alias("unexpected_count"),
                (
                    (unexpected_count == 0)
                    & check.accepts(df.schema[check.column].dataType)
                ).alias("success"),
            )
        )
    summary_df = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        count_if(row_filter).alias("checked_rows"),
        array(*results).alias("checks"),
    )
    failed_count = size(F.filter("checks", lambda check: ~check["success"]))
    return summary_df.withColumn("failed_checks", failed_count.cast("long"))


def evaluate(
    df: DataFrame, suite: Sequence[Expectation] = CATALOG_CHECKS, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and check, with counts, ``success`` and ``suite_success``."""
    suite_success = (col("failed_checks") == 0).alias("suite_success")
    return summarize(df, suite, by).select(*by, inline("checks"), suite_success)


def require(df: DataFrame, suite: Sequence[Expectation] = CATALOG_CHECKS) -> list[Row]:
    """Return a report with one row per check, or raise :class:`ValidationError` with it if any check fails."""
    report = summarize(df, suite).first().checks
    if all(check.success for check in report):
        log.info("All %d checks passed", len(report))
        return report
    for check in report:
        log.log(
            logging.INFO if check.success else logging.ERROR,
            "Check result: %s",
            check.asDict(),
        )
    raise ValidationError(report)


def passes_checks(suite: Sequence[Expectation] = CATALOG_CHECKS) -> Column:
    """Return a predicate that is true for rows that violate none of the checks."""
    return reduce(and_, (~coalesce(check.unexpected(), lit(False)) for check in suite))
