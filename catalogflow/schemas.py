"""Column names and types of the catalog at each pipeline stage."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Schema of a shop export, in source column order.
RAW_CATALOG = _build_schema(
    id=LongType(),
    brand=StringType(),
    category=StringType(),
    name=StringType(),
    size=StringType(),
    rating=DoubleType(),
    number_of_reviews=LongType(),
    love=LongType(),
    price=DoubleType(),
    value_price=DoubleType(),
    URL=StringType(),
    MarketingFlags=BooleanType(),
    MarketingFlags_content=StringType(),
    options=StringType(),
    details=StringType(),
    how_to_use=StringType(),
    ingredients=StringType(),
    online_only=LongType(),
    exclusive=LongType(),
    limited_edition=LongType(),
    limited_time_offer=LongType(),
)

# Schema of the daily feed: the product columns plus the snapshot, page capture time and arrival time.
SNAPSHOT_FEED = StructType(
    [
        *RAW_CATALOG,
        *_build_schema(
            snapshot=StringType(),
            captured_at=TimestampType(),
            landed_at=TimestampType(),
        ),
    ]
)

# Schema of a landing folder stored as a table, one row per file.
LANDING_FILES = _build_schema(
    file_path=StringType(), modified_at=TimestampType(), content=BinaryType()
)

# Columns affected by each cleaning step. All but the first two constants use the cleaned names.
COLUMN_RENAMES = {
    "love": "liked",
    "price": "currentPrice",
    "value_price": "originalPrice",
}
DROPPED_COLUMNS = ("limited_edition", "limited_time_offer")
NUMERIC_COLUMNS = (
    "currentPrice",
    "originalPrice",
    "rating",
    "number_of_reviews",
    "liked",
)
FLAG_COLUMNS = ("online_only", "exclusive")
REQUIRED_COLUMNS = ("brand", "category", "currentPrice", "rating")

# Derived columns added during cleaning, mapped to their input columns.
DERIVED_FROM = {
    "size_value": ("size",),
    "size_unit": ("size",),
    "discount_percentage": ("currentPrice", "originalPrice"),
    "review_density": ("number_of_reviews", "liked"),
}

# Columns required to clean an export.
CLEANING_INPUT_COLUMNS = ("brand", "category", "name", "size", *NUMERIC_COLUMNS)

CLEAN_COLUMNS = (
    *(
        COLUMN_RENAMES.get(name, name)
        for name in RAW_CATALOG.names
        if name not in DROPPED_COLUMNS
    ),
    *DERIVED_FROM,
)


def raw_name(column: str) -> str:
    """Return a cleaned column's original name in the shop export."""
    return next((old for old, new in COLUMN_RENAMES.items() if new == column), column)


def quoted(column: str) -> str:
    """Backtick-quote a column name so Spark treats it literally. Supplier column names may contain dots."""
    return "`" + column.replace("`", "``") + "`"
