"""Exceptions raised by catalogflow jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Row


class CatalogError(Exception):
    """Base class for all errors explicitly raised by this library."""


class ConfigurationError(CatalogError):
    """A path or setting is missing, or would cause a job to corrupt its own input."""


class SchemaError(CatalogError):
    """An export is missing a required column or has ambiguous column names."""


class NoSourceError(CatalogError):
    """The landing directory contains no CSV files."""


class NoDatasetError(CatalogError):
    """There is no finished dataset to work on."""


class ValidationError(CatalogError):
    """An export failed its data quality checks. ``report`` has one row per check, including those that passed."""

    def __init__(self, report: Sequence[Row]):
        self.report = list(report)
        failures = "; ".join(
            f"{check.expectation} on {check.column_name} "
            f"({check.unexpected_count} of {check.element_count} rows)"
            for check in self.report
            if not check.success
        )
        super().__init__(f"quality checks failed: {failures}")


class TrainingError(CatalogError):
    """The requested model cannot be trained on the available data."""
