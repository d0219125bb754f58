"""Raw data profiling: column statistics, duplicate keys and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnan,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from catalogflow.functions.dates import is_late_arrival, seconds_between
from catalogflow.functions.text import digest, hash_if_long
from catalogflow.operators.joins import with_group_aggregates
from catalogflow.schemas import quoted
from catalogflow.sources.tables import FULL_EXPORT, SNAPSHOTS, read_table


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema of the full export, with each column's null count, exact distinct count and range."""
    return profile_columns(read_table(spark, data_dir, FULL_EXPORT))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in the full export and the columns in which their rows differ.

    The product dimension keeps one row per id and would hide these conflicts.
    """
    return find_key_conflicts(read_table(spark, data_dir, FULL_EXPORT), "id")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and resent rows per snapshot, to help decide when a run can start."""
    return compute_arrival_stats(read_table(spark, data_dir, SNAPSHOTS))


def compute_arrival_stats(df: DataFrame) -> DataFrame:
    """Return arrival statistics per snapshot of a raw feed, with the latest arrival time as ``completed_at``.

    A row is late if it landed more than a day after capture, and resent if it duplicates another
    in every column except ``landed_at``. String columns are hashed so that only their digest is shuffled.
    """
    compared_fields = [
        field for field in df.schema if field.name not in ("snapshot", "landed_at")
    ]
    string_cols = [
        col(field.name)
        for field in compared_fields
        if isinstance(field.dataType, StringType)
    ]
    non_string_cols = [
        field.name
        for field in compared_fields
        if not isinstance(field.dataType, StringType)
    ]
    captured_at = col("captured_at")
    landed_at = col("landed_at")
    copies = col("copies")
    deduplicated_df = df.groupBy(
        "snapshot", *non_string_cols, digest(*string_cols)
    ).agg(
        count("*").alias("copies"),
        count_if(is_late_arrival(captured_at, landed_at)).alias("late"),
        F.max(landed_at).alias("landed_at"),
    )
    return deduplicated_df.groupBy("snapshot").agg(
        F.sum(copies).alias("row_count"),
        F.sum(when(captured_at.isNull(), copies).otherwise(0)).alias("untimed_rows"),
        F.sum("late").alias("late_rows"),
        F.max(seconds_between(captured_at, landed_at)).alias("max_delay_seconds"),
        F.sum(copies - 1).alias("resent_rows"),
        F.max(landed_at).alias("completed_at"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile a flat table in one scan, returning one row per column. Distinct counts exclude null and NaN.

    All cells are counted by column and value in a single aggregation. A ``count_distinct`` per
    column would instead expand each row into copies that each have a field for every column.
    """
    cells = [
        _encode_cell(position, field)
        for position, field in enumerate(df.schema, start=1)
    ]
    values_df = df.select(inline(array(*cells)))
    values_df = values_df.groupBy(*values_df.columns).agg(count("*").alias("cells"))
    is_null = col("whole").isNull() & col("number").isNull() & col("text").isNull()
    is_nan = isnan("number")
    number = when(~is_nan, col("number"))
    counts = {
        "null_count": F.sum(when(is_null, col("cells"))),
        "nan_count": F.sum(when(is_nan, col("cells"))),
        "distinct_count": count_if(~is_null & ~is_nan),
    }
    bounds = {
        "min_value": F.min(number),
        "max_value": F.max(number),
        "max_length": F.max("length"),
    }
    stats_df = values_df.groupBy("position").agg(
        *(expr.alias(name) for name, expr in (counts | bounds).items())
    )
    profile_df = describe_schema(df).join(stats_df, "position", "left")
    return profile_df.fillna(0, list(counts))


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the 1-based ``position``, ``column_name`` and ``data_type`` of each column."""
    fields = [
        struct(lit(position), lit(field.name), lit(field.dataType.typeName()))
        for position, field in enumerate(df.schema, start=1)
    ]
    schema_df = df.sparkSession.range(1, numPartitions=1).select(inline(array(*fields)))
    return schema_df.toDF("position", "column_name", "data_type")


def _encode_cell(position: int, field: StructField) -> Column:
    """Encode a cell of any type as a struct with a common schema, keeping distinct values distinct."""
    value = col(quoted(field.name))
    data_type = field.dataType
    is_integral = isinstance(data_type, (IntegralType, BooleanType))
    encode_as_text = not is_integral and not isinstance(
        data_type, (FloatType, DoubleType)
    )
    struct_fields = {
        "whole": (value if is_integral else lit(None)).cast("long"),
        "number": (value if isinstance(data_type, NumericType) else lit(None)).cast(
            "double"
        ),
        "text": (
            hash_if_long(value.cast("string")) if encode_as_text else lit(None)
        ).cast("binary"),
        "length": (
            length(value) if isinstance(data_type, StringType) else lit(None)
        ).cast("long"),
    }
    return struct(
        lit(position).alias("position"),
        *(expr.alias(name) for name, expr in struct_fields.items()),
    )


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate non-null key with its ``row_count``, ``distinct_rows`` and ``differing_columns``.

    Keys are counted first, so that only the few rows with duplicate keys are compared.
    """
    duplicates_df = with_group_aggregates(
        df, key, count("*").alias("_rows"), having=col("_rows") > 1
    )
    value_fields = [field for field in df.schema if field.name != key]
    string_cols = [
        field.name for field in value_fields if isinstance(field.dataType, StringType)
    ]
    unique_df = duplicates_df.withColumns(
        {name: hash_if_long(col(quoted(name))) for name in string_cols}
    ).distinct()
    differing_cols = (
        when(_has_conflicting_values(col(quoted(field.name))), field.name)
        for field in value_fields
    )
    return unique_df.groupBy(key).agg(
        F.max("_rows").alias("row_count"),
        count("*").alias("distinct_rows"),
        concat_ws(",", *differing_cols).alias("differing_columns"),
    )


def _has_conflicting_values(value: Column) -> Column:
    """Return an aggregate that is true if a group has multiple distinct values, or both nulls and non-nulls."""
    return (F.min(value) != F.max(value)) | count(value).between(1, count("*") - 1)
