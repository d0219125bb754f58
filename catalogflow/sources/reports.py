"""Data quality reports on source files in the landing zone, before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    bit_xor,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DoubleType, LongType

from catalogflow.functions import csv_text
from catalogflow.functions.csv_text import parse_cell
from catalogflow.operators.joins import with_group_aggregates
from catalogflow.schemas import CLEANING_INPUT_COLUMNS, RAW_CATALOG, raw_name
from catalogflow.sources.landing import Landing, parse_catalog_rows
from catalogflow.sources.tables import LANDING, table_path
from catalogflow.storage.scratch import pin

PREVIEW_RECORDS = 3


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status (ignored, skipped or loaded), encoding and shape of every landing file.

    A file is ignored unless it is a ``.csv`` directly in the folder, and skipped if it has no
    header, has an unclosed quote or has a record with more fields than its header.
    """
    return _open_landing(spark, data_dir).profile().drop("source", "flaw")


def source_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three records of every loaded source, for spot-checking a delivery."""
    return preview(_open_landing(spark, data_dir))


def source_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source column's inferred type, showing where a malformed value forces it to string."""
    return infer_types(_open_landing(spark, data_dir))


def source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sources whose header differs from the catalog schema, and whether required columns are missing."""
    return header_drift(_open_landing(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sources that duplicate another under a new name and would be double-counted in the warehouse."""
    return resent_sources(_open_landing(spark, data_dir))


def preview(landing: Landing, count: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the main columns of each loaded source's first ``count`` records, as extraction would store them."""
    records = landing.loaded().first(count).records()
    return parse_catalog_rows(records).select(
        "source", "record_no", "id", "brand", "category", "name", "price"
    )


def infer_types(landing: Landing) -> DataFrame:
    """Return one row per loaded source and header field, with its ``inferred_type`` and ``null_count``.

    Integer columns containing nulls are inferred as ``double``, as are all-null columns.
    """
    loaded = landing.loaded()
    header_fields = posexplode("header").alias("index", "column_name")
    cells = loaded.records(keep_empty=True).select(
        "source", "record_no", "fields", header_fields
    )
    cell = col("cell")
    non_null_count = F.count(cell)
    record_count = F.count("record_no")
    inferred_type = (
        when(record_count == 0, "string")
        .when(F.count(parse_cell(cell, LongType())) == record_count, "long")
        .when(F.count(parse_cell(cell, DoubleType())) == non_null_count, "double")
        .when(F.count(parse_cell(cell, BooleanType())) == non_null_count, "boolean")
        .otherwise("string")
    )
    return (
        cells.withColumn("cell", csv_text.cell(get("fields", "index")))
        .groupBy("source", (col("index") + 1).alias("position"), "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            (record_count - non_null_count).alias("null_count"),
        )
    )


def header_drift(landing: Landing) -> DataFrame:
    """Return one row per source whose header differs from the catalog schema, regardless of its records."""
    expected = lit(RAW_CATALOG.names)
    header = col("header")
    required = lit(["id", *map(raw_name, CLEANING_INPUT_COLUMNS)])
    missing = array_except(expected, header)
    extra = F.filter(header, lambda name: ~name.isin(RAW_CATALOG.names))
    return (
        landing.files()
        .filter(header != expected)
        .select(
            "source",
            array_join(missing, ",").alias("missing_columns"),
            concat_ws(",", extra).alias("extra_columns"),
            (
                array_intersect(header, expected) != array_intersect(expected, header)
            ).alias("reordered"),
            arrays_overlap(missing, required).alias("lacks_required"),
        )
    )


def resent_sources(landing: Landing) -> DataFrame:
    """Find loaded sources with the same header and records as one whose name sorts earlier (``repeats``).

    Encoding, line endings and blank lines may differ. Each source's 128-bit fingerprint is aggregated from
    the hashes of its numbered records, so no task has to load a whole file.
    """
    hashes = (
        bit_xor(xxhash64(lit(seed), "header", "record_no", "text")) for seed in (0, 1)
    )
    by_source = landing.loaded().records().groupBy("source")
    fingerprints = pin(
        by_source.agg(
            F.count("*").alias("row_count"), array(*hashes).alias("fingerprint")
        )
    )
    with_canonical_source = with_group_aggregates(
        fingerprints, "fingerprint", F.min("source").alias("repeats")
    )
    return with_canonical_source.filter(col("source") != col("repeats")).select(
        "source", "repeats", "row_count"
    )


def _open_landing(spark: SparkSession, data_dir: str) -> Landing:
    return Landing.open(spark, table_path(data_dir, LANDING))
