"""Split an export into valid rows and rejected rows to quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, struct, when

from catalogflow.operators.cleaning import clean, conform, is_present
from catalogflow.operators.expectations import RANGE_CHECKS, passes_checks
from catalogflow.schemas import REQUIRED_COLUMNS, raw_name


def accepted_rows(export: DataFrame) -> DataFrame:
    """Return the cleaned rows that pass all range checks: the complement of :func:`refused_rows`."""
    return clean(export).filter(passes_checks(tuple(RANGE_CHECKS.values())))


def refused_rows(export: DataFrame) -> DataFrame:
    """Return the raw rows that lack required values or fail a range check, with comma-separated ``reasons``."""
    violations = {
        **{f"missing_{raw_name(name)}": ~is_present(name) for name in REQUIRED_COLUMNS},
        **{reason: check.unexpected() for reason, check in RANGE_CHECKS.items()},
    }
    reasons = concat_ws(
        ",", *(when(condition, reason) for reason, condition in violations.items())
    )
    conformed_df = conform(export.withColumn("_as_delivered", struct("*")))
    return conformed_df.filter(reasons != "").select(
        "_as_delivered.*", reasons.alias("reasons")
    )
