"""Schema evolution: append all sources to one processed table, adding new columns as they appear."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    lower,
    percentile_approx,
    posexplode,
    size,
    struct,
    transform,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from catalogflow.operators.cleaning import clean
from catalogflow.operators.expectations import summarize
from catalogflow.schemas import (
    CLEAN_COLUMNS,
    DERIVED_FROM,
    CLEANING_INPUT_COLUMNS,
    COLUMN_RENAMES,
    quoted,
    raw_name,
)
from catalogflow.session import cached
from catalogflow.sources.landing import Landing, parse_catalog_rows, list_landed_files
from catalogflow.sources.tables import LANDING, table_path
from catalogflow.storage import files
from catalogflow.storage.datasets import (
    SUCCESS_MARKER,
    create_empty_df,
    overwrite,
    read_partitions,
)
from catalogflow.storage.raw_zone import RAW_RECORDS
from catalogflow.storage.scratch import pin, scratch_scope, new_scratch_path

log = logging.getLogger(__name__)

_SOURCES_SCHEMA = "file_path string, source string, modified_at timestamp, header array<string>, refused_for array<string>"
_RESERVED_NAMES = sorted(
    {name.lower() for name in ("", *RAW_RECORDS.names, *CLEAN_COLUMNS)}
)


class EvolvingCatalog:
    """Append-only table of cleaned rows from accepted sources, with a string column for each extra header name.

    Each :meth:`append` writes a batch directory under ``rows`` and another under ``sources``, whose success marker
    commits both. Existing rows are never rewritten, so they read as null for columns added later. Extra column names
    are case-insensitive. Names that are empty or differ from a catalog column only in case are ignored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def sources(self) -> DataFrame:
        """Return every checked source with its ``header`` and any rejection reasons in ``refused_for``."""
        return self._stored("sources", StructType.fromDDL(_SOURCES_SCHEMA))

    def read(self) -> DataFrame:
        extra_fields = [
            StructField(name, StringType())
            for name in _get_extra_column_names(self.sources())
        ]
        return self._stored(
            "rows",
            StructType(
                [*clean(create_empty_df(self.spark, RAW_RECORDS)).schema, *extra_fields]
            ),
        )

    def append(self, landing: str, only: Column | None = None) -> None:
        """Validate and append sources that are new or have been modified since they were rejected.

        ``only`` is a filter on ``file_path`` and ``modified_at``; files it excludes are left for a later call.
        """
        files.require_disjoint_paths(self.spark, landing, self.path)
        with scratch_scope(self.spark):
            files_df, history_df = (
                list_landed_files(self.spark, landing),
                self.sources(),
            )
            files_df = files_df if only is None else files_df.filter(only)
            files_df = pin(_find_pending_files(files_df, history_df))
            loaded_files = Landing.of(files_df, landing).loaded()
            headers = pin(
                loaded_files.files()
                .join(files_df, "file_path")
                .select(*history_df.drop("refused_for").columns)
            )
            if not headers.isEmpty():
                self._add(loaded_files.with_export_names().records(), headers)

    def _add(self, records: DataFrame, headers: DataFrame) -> None:
        batch = f"batch-{len(self._batches())}"
        sources_path = files.join(self.path, "sources", batch)
        # Cache before cleaning, or Spark would re-parse each record for every predicate in the cleaning filter.
        with cached(parse_catalog_rows(records).drop("record_no")) as parsed_df:
            cleaned_df = clean(parsed_df)
            sources_df = overwrite(
                _with_rejection_reasons(headers, cleaned_df), sources_path, mark=False
            )
            extra_cols = [
                _extra_column_value(name).alias(name)
                for name in _get_extra_column_names(sources_df)
            ]
            accepted_df = cleaned_df.join(
                _filter_accepted(sources_df), "source", "left_semi"
            ).select("source", *CLEAN_COLUMNS, *extra_cols)
            overwrite(accepted_df, files.join(self.path, "rows", batch))
        files.touch(self.spark, files.join(sources_path, SUCCESS_MARKER))
        rejected_df = sources_df.filter(~_is_accepted())
        for reasons, count, example in (
            rejected_df.groupBy("refused_for")
            .agg(F.count("*"), F.min("source"))
            .collect()
        ):
            log.error(
                "%d sources were refused, such as %s: %s",
                count,
                example,
                "; ".join(reasons),
            )

    def _batches(self) -> list[str]:
        return [
            entry.split("/")[1]
            for entry in files.list_entries(
                self.spark, self.path, f"sources/batch-*/{SUCCESS_MARKER}"
            )
        ]

    def _stored(self, table: str, schema: StructType) -> DataFrame:
        return read_partitions(
            self.spark, files.join(self.path, table), self._batches(), schema
        )


def evolve_catalog_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to one table in two batches, older files first, and return its column lineage."""
    landing = table_path(data_dir, LANDING)
    table = EvolvingCatalog(spark, new_scratch_path(spark, "catalog"))
    median_mtime = (
        list_landed_files(spark, landing)
        .agg(percentile_approx(unix_micros("modified_at"), 0.5))
        .first()[0]
    )
    table.append(landing, only=unix_micros("modified_at") <= median_mtime)
    table.append(landing)
    return summarize_column_lineage(table)


def summarize_column_lineage(table: EvolvingCatalog) -> DataFrame:
    """Report each column's accepted source count, earliest source, and non-null and null row counts."""
    df = table.read().drop("source")
    count_exprs = [
        struct(lit(name).alias("column_name"), F.count(quoted(name)).alias("filled"))
        for name in df.columns
    ]
    counts_df = df.agg(
        array(*count_exprs).alias("counts"), F.count("*").alias("rows")
    ).select(inline("counts"), "rows")

    name_col = explode(array_union("header", lit(list(DERIVED_FROM)))).alias("name")
    columns_df = (
        _filter_accepted(table.sources())
        .select("source", "modified_at", name_col)
        .replace(COLUMN_RENAMES, subset="name")
    )
    columns_df = columns_df.filter(
        col("name").isin(*CLEAN_COLUMNS) | ~lower("name").isin(_RESERVED_NAMES)
    )
    lineage_df = columns_df.groupBy(lower("name").alias("name")).agg(
        count_distinct("source").alias("sources"),
        F.min(struct("modified_at", "source")).alias("first"),
    )
    return counts_df.join(
        lineage_df, lower("column_name") == col("name"), "left"
    ).select(
        "column_name",
        (~col("column_name").isin(*CLEAN_COLUMNS)).alias("is_extra"),
        zeroifnull("sources").alias("source_count"),
        col("first.source").alias("first_source"),
        col("filled").alias("filled_rows"),
        (col("rows") - col("filled")).alias("null_rows"),
    )


def _is_accepted() -> Column:
    return size("refused_for") == 0


def _filter_accepted(sources_df: DataFrame) -> DataFrame:
    return sources_df.filter(_is_accepted())


def _find_pending_files(files_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Exclude files that were already accepted, or were rejected and have not been modified since."""
    seen_df = history_df.select(
        "file_path", "modified_at", _is_accepted().alias("accepted")
    )
    should_skip = seen_df["accepted"] | (
        files_df["modified_at"] == seen_df["modified_at"]
    )
    return files_df.join(
        seen_df,
        (files_df["file_path"] == seen_df["file_path"]) & should_skip,
        "left_anti",
    )


def _get_extra_column_names(sources_df: DataFrame) -> list[str]:
    """Return the extra column names of accepted sources, preserving first-seen order and casing."""
    fields_df = _filter_accepted(sources_df).select(
        "modified_at", "source", posexplode("header").alias("place", "name")
    )
    first_seen_df = (
        fields_df.filter(~lower("name").isin(_RESERVED_NAMES))
        .groupBy(lower("name"))
        .agg(F.min(struct("*")))
    )
    return [
        field.name for field in sorted(field for _, field in first_seen_df.collect())
    ]


def _extra_column_value(name: str) -> Column:
    """Return the first ``extra_columns`` value for ``name`` (case-insensitive), or null if the source lacks it."""
    matches = F.filter(
        "extra_columns", lambda entry: lower(entry["name"]) == lower(lit(name))
    )
    return get(matches, 0)["value"]


def _with_rejection_reasons(headers: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Add ``refused_for``: missing required columns, columns under both raw and cleaned names, and failed checks."""

    def has_column(name: str) -> Column:
        return array_contains("header", name)

    missing = [
        when(~has_column(name) & ~has_column(raw_name(name)), f"no {raw_name(name)}")
        for name in CLEANING_INPUT_COLUMNS
    ]
    conflicts = [
        when(has_column(old) & has_column(new), f"both {old} and {new}")
        for old, new in COLUMN_RENAMES.items()
    ]
    failed_checks = transform(
        F.filter("checks", lambda check: ~check["success"]),
        lambda check: concat_ws(" on ", check["expectation"], check["column_name"]),
    )
    reasons = concat(
        array_compact(array(*missing, *conflicts)), coalesce(failed_checks, array())
    )
    checked_df = headers.join(summarize(cleaned_df, by=["source"]), "source", "left")
    return checked_df.select(*headers.columns, reasons.alias("refused_for"))
