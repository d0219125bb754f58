"""Clean a catalogue export. Every step is a narrow transformation, so cleaning takes one scan and no shuffle."""

from __future__ import annotations

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, trim

from catalogflow.errors import SchemaError
from catalogflow.functions.conversion import to_boolean, to_number
from catalogflow.functions.measures import discount_percentage, review_density
from catalogflow.functions.sizes import size_unit, size_value
from catalogflow.functions.text import normalize_name
from catalogflow.schemas import (
    DROPPED_COLUMNS,
    FLAG_COLUMNS,
    CLEANING_INPUT_COLUMNS,
    NUMERIC_COLUMNS,
    COLUMN_RENAMES,
    REQUIRED_COLUMNS,
    raw_name,
)


def clean(export: DataFrame) -> DataFrame:
    """Rename and cast an export's columns, drop incomplete rows, normalise names and add derived columns.

    Unknown columns pass through, and optional columns may be missing. Duplicate rows, null ids,
    blank names and out-of-range values are kept. Also supports streaming DataFrames.
    """
    return enrich(drop_incomplete_rows(conform(export)))


def conform(export: DataFrame) -> DataFrame:
    """Conform an export to the cleaned schema's column names and types without dropping rows."""
    renamed = rename_export_columns(export)
    missing_columns = [
        raw_name(name) for name in CLEANING_INPUT_COLUMNS if name not in renamed.columns
    ]
    if missing_columns:
        raise SchemaError(
            f"the export lacks columns that cleaning needs: {', '.join(missing_columns)}"
        )
    return convert_flags(convert_numbers(drop_unused_columns(renamed)))


def rename_export_columns(export: DataFrame) -> DataFrame:
    """Rename any columns that still have their raw export names."""
    columns = set(export.columns)
    conflicts = [
        f"{old} and {new}"
        for old, new in COLUMN_RENAMES.items()
        if {old, new} <= columns
    ]
    if conflicts:
        raise SchemaError(
            f"the export has a column under its old and its new name: {'; '.join(conflicts)}"
        )
    return export.withColumnsRenamed(COLUMN_RENAMES)


def drop_unused_columns(export: DataFrame) -> DataFrame:
    """Drop columns that are not used downstream, if present."""
    return export.drop(*DROPPED_COLUMNS)


def convert_numbers(export: DataFrame) -> DataFrame:
    """Cast the price, rating and count columns to double."""
    fields = [field for field in export.schema if field.name in NUMERIC_COLUMNS]
    return export.withColumns(
        {field.name: to_number(col(field.name), field.dataType) for field in fields}
    )


def convert_flags(export: DataFrame) -> DataFrame:
    """Cast the sales-channel flags to boolean."""
    fields = [field for field in export.schema if field.name in FLAG_COLUMNS]
    return export.withColumns(
        {field.name: to_boolean(col(field.name), field.dataType) for field in fields}
    )


def is_present(name: str) -> Column:
    """Check that a conformed column is not null and, if numeric, not NaN."""
    is_not_null = col(name).isNotNull()
    return is_not_null & ~isnan(name) if name in NUMERIC_COLUMNS else is_not_null


@cache
def has_required_values() -> Column:
    """Check that a conformed row has every required value. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(and_, map(is_present, REQUIRED_COLUMNS))


def drop_incomplete_rows(conformed: DataFrame) -> DataFrame:
    """Drop rows with a missing brand, category, price or rating. Blank strings do not count as missing."""
    return conformed.filter(has_required_values())


def enrich(conformed: DataFrame) -> DataFrame:
    """Normalise names and add size, discount and review density columns without dropping rows."""
    return conformed.withColumns(_enriched_columns())


@cache
def _enriched_columns() -> dict[str, Column]:
    return {
        "brand": normalize_name(col("brand")),
        "category": normalize_name(col("category")),
        "name": trim("name"),
        "size_value": size_value(col("size")),
        "size_unit": size_unit(col("size")),
        "discount_percentage": discount_percentage(
            col("currentPrice"), col("originalPrice")
        ),
        "review_density": review_density(col("number_of_reviews"), col("liked")),
    }
