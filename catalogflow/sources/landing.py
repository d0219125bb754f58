"""Read landed CSV files, which may vary in encoding and column order or be malformed.

A landing area is a folder of individual files, or the same files packed into a Parquet table with one
row per file (see ``LANDING_FILES``). Its *sources* are the top-level files that end in ``.csv``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from catalogflow.errors import NoSourceError
from catalogflow.functions import csv_text
from catalogflow.functions.evaluation import evaluate_once
from catalogflow.schemas import LANDING_FILES, RAW_CATALOG, COLUMN_RENAMES
from catalogflow.session import task_count
from catalogflow.sources.large_files import read_in_sections
from catalogflow.storage import files
from catalogflow.storage.scratch import pin
from catalogflow.storage.task_files import list_files, resolve_filesystem

LOADED = "loaded"
SKIPPED = "skipped"
IGNORED = "ignored"

# Unpacked files above this size are read by multiple tasks.
MAX_WHOLE_FILE_BYTES = 64 * 2**20
# Packed files above this size are repartitioned across tasks, in runs of up to RECORDS_PER_RUN records.
LARGEST_UNSPREAD_FILE = 2**20
RECORDS_PER_RUN = 1000
# If a packed table has fewer partitions per core than this, all its files are repartitioned to avoid idle cores.
SUFFICIENT_PARTITIONS_PER_CORE = 4

_SOURCE_PATTERN = r"\A([^/]*)\.csv\z"
_UNBOUNDED_LENGTH = 2**30
_RUN_COLUMNS = ("source", "header", "byte_count", "first_record", "records")


@dataclass(frozen=True)
class Landing:
    """Landed files, split into runs (chunks of consecutive records).

    Each row of ``runs`` holds file metadata (``file_path``, ``source``, ``byte_count``,
    ``encoding``, ``header``, ``status``, ``flaw``, ``row_count``) and a chunk of unparsed
    ``records``, numbered from ``first_record``. Exactly one run of each file has ``opens_file`` set.
    If ``tasks`` is set, the records of files above ``spread_above`` bytes are parsed by that many tasks.
    """

    runs: DataFrame
    tasks: int | None = None
    spread_above: int = 0

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Landing:
        """Open a location as a packed table if it ends in ``.parquet``, otherwise as a folder of files."""
        return cls.of(list_landed_files(spark, location), location)

    @classmethod
    def of(
        cls,
        files_df: DataFrame,
        location: str,
        largest_whole: int = MAX_WHOLE_FILE_BYTES,
    ) -> Landing:
        """Read a subset of the files that :func:`list_landed_files` returns for a location.

        Small unpacked files are read whole, without a shuffle, and large ones by multiple tasks. Both paths
        produce the same records for the same bytes. Files that aren't sources are never opened.
        """
        if is_packed(location):
            return cls.from_table(files_df)
        spark = files_df.sparkSession
        files_df = pin(
            files_df.select("file_path", "byte_count").repartition(
                task_count(spark), "file_path"
            )
        )
        landing_dir = files.qualify_path(spark, location)
        is_large = col("file_path").rlike(_SOURCE_PATTERN) & (
            col("byte_count") > largest_whole
        )
        runs_df = _read_whole_files(
            _with_content(files_df.filter(~is_large), landing_dir)
        )
        if not files_df.filter(is_large).isEmpty():
            runs_df = runs_df.unionByName(
                read_in_sections(files_df.filter(is_large), landing_dir)
            )
        return cls(_with_file_metadata(runs_df))

    @classmethod
    def from_table(cls, packed_df: DataFrame) -> Landing:
        """Read a table with one file per row. File sizes may be skewed, so parsing is distributed across tasks."""
        num_cores = packed_df.sparkSession.sparkContext.defaultParallelism
        num_partitions = packed_df.rdd.getNumPartitions()
        threshold_bytes = (
            LARGEST_UNSPREAD_FILE
            if num_partitions >= SUFFICIENT_PARTITIONS_PER_CORE * num_cores
            else 0
        )
        files_df = packed_df.select(
            "file_path", length("content").cast("long").alias("byte_count"), "content"
        )
        return cls(
            _with_file_metadata(_read_whole_files(files_df)),
            max(num_cores, num_partitions),
            threshold_bytes,
        )

    def files(self) -> DataFrame:
        """Return one row of metadata per file, without its records."""
        return self.runs.filter("opens_file").drop(
            "opens_file", "first_record", "records"
        )

    def profile(self) -> DataFrame:
        """Return each file's status and size, plus its encoding and shape if loaded, or its ``flaw`` if skipped."""
        return self.files().select(*_file_profile_columns())

    def loaded(self) -> Landing:
        """Filter to sources that have a header and no malformed records."""
        return replace(self, runs=self.runs.filter(col("status") == LOADED))

    def skipped(self) -> Landing:
        """Filter to sources that lack a header or have a malformed record."""
        return replace(self, runs=self.runs.filter(col("status") == SKIPPED))

    def first(self, limit: int) -> Landing:
        """Keep only the first ``limit`` records of each file."""
        limited_records = F.slice(
            "records", 1, (limit + 1 - col("first_record")).cast("int")
        )
        return Landing(
            self.runs.filter(col("first_record") <= limit).withColumn(
                "records", limited_records
            )
        )

    def with_export_names(self) -> Landing:
        """Map any cleaned column names in the header back to their raw export names."""
        clean_to_raw = map_from_arrays(
            lit(list(COLUMN_RENAMES.values())), lit(list(COLUMN_RENAMES))
        )
        header = transform(
            "header", lambda name: coalesce(try_element_at(clean_to_raw, name), name)
        )
        return replace(self, runs=self.runs.withColumn("header", header))

    def records(self, keep_empty: bool = False) -> DataFrame:
        """Return one row per record of each source with a header.

        Rows have ``source``, ``header``, ``record_no`` (1-based), ``text``, ``fields`` (still quoted) and,
        if the record is malformed, a ``fault``. ``places`` holds each catalog column's index in the header, or -1.
        With ``keep_empty``, a source without records produces a row whose ``record_no`` is null.
        """
        records_df = self._split(self.runs.filter(col("header").isNotNull()))
        return records_df if keep_empty else records_df.filter(col("text").isNotNull())

    def annotated_rows(self) -> DataFrame:
        """Return the typed rows of loaded sources and a placeholder row for each file without any, in one pass.

        Each row has the catalog columns under both raw and cleaned names, plus ``file_path`` and ``extra_cells``.
        On the first row of each run, the ``file`` struct holds the file's profile and header.
        """
        loaded_records = when(col("status") == LOADED, col("records"))
        run_cols = {
            "file": struct(*_file_profile_columns(), "header"),
            "records": loaded_records,
        }
        records_df = self._split(
            self.runs.withColumns(run_cols), "file_path", "file", "first_record"
        )
        renamed_cols = [
            csv_text.parse_cell(
                csv_text.unquoted(get("fields", _place(lit(new)))),
                RAW_CATALOG[old].dataType,
            ).alias(new)
            for old, new in COLUMN_RENAMES.items()
        ]
        is_run_start = col("record_no").isNull() | (
            col("record_no") == col("first_record")
        )
        df = parse_catalog_rows(
            records_df,
            *renamed_cols,
            "file_path",
            when(is_run_start, col("file")).alias("file"),
        )
        return df.withColumn("extra_cells", col("extra_columns.value")).drop(
            "extra_columns"
        )

    def _split(self, runs_df: DataFrame, *keep_cols: str) -> DataFrame:
        runs_df = self._spread(
            runs_df.select(*dict.fromkeys((*_RUN_COLUMNS, *keep_cols)))
        )
        is_unclosed = csv_text.has_unclosed_quote(try_element_at("records", lit(-1)))
        indices = transform(lit(RAW_CATALOG.names), _place)
        runs_df = runs_df.withColumns(
            {"places": indices, "unclosed_at": when(is_unclosed, size("records") - 1)}
        )
        exploded_df = runs_df.select(
            "*", posexplode_outer("records").alias("offset", "text")
        )
        df = exploded_df.withColumn("fields", csv_text.split_fields(col("text")))
        error = when(col("offset") == col("unclosed_at"), csv_text.UNCLOSED_QUOTE).when(
            size("fields") > size("header"), csv_text.TOO_MANY_FIELDS
        )
        record_no = (col("first_record") + col("offset")).alias("record_no")
        return df.select(
            "source",
            "header",
            "places",
            record_no,
            "text",
            "fields",
            error.alias("fault"),
            *keep_cols,
        )

    def _spread(self, runs_df: DataFrame) -> DataFrame:
        if self.tasks is None:
            return runs_df
        if not self.spread_above:
            return _rebalance_runs(runs_df, self.tasks)
        is_large = col("byte_count") > self.spread_above
        return _rebalance_runs(runs_df.filter(is_large), self.tasks).unionByName(
            runs_df.filter(~is_large)
        )


def list_landed_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per file in a landing area, with its ``file_path`` and ``modified_at``."""
    if not files.exists(spark, location):
        raise NoSourceError(f"the landing folder {location} does not exist")
    if is_packed(location):
        return spark.read.schema(LANDING_FILES).parquet(files.escape_glob(location))
    return list_files(spark, location)


def parse_catalog_rows(records_df: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Parse records into ``source``, ``record_no`` and the typed catalog columns, matched by header name.

    Missing columns are null. Unknown and duplicate columns are kept as text in
    ``extra_columns``, so that sources with different headers share one schema without data loss.
    """
    raw_cols, typed_cols = _build_catalog_projections()
    return records_df.withColumns(raw_cols).select(
        "source", "record_no", *typed_cols, *keep_cols
    )


@cache
def _build_catalog_projections() -> tuple[dict[str, Column], list[Column]]:
    """Build the two projections for :func:`parse_catalog_rows`. Cached to avoid rebuilding them per micro-batch."""
    fields = (get("fields", get("places", index)) for index in range(len(RAW_CATALOG)))
    typed_cols = [
        csv_text.parse_cell(
            csv_text.null_if_missing(col(field.name)), field.dataType
        ).alias(field.name)
        for field in RAW_CATALOG
    ]

    def to_entry(index: Column) -> Column:
        return struct(
            get("header", index).alias("name"),
            csv_text.cell(get("fields", index)).alias("value"),
        )

    extras = transform(
        array_except(sequence(lit(0), array_size("header") - 1), "places"), to_entry
    )
    return dict(zip(RAW_CATALOG.names, map(csv_text.unquoted, fields))), [
        *typed_cols,
        extras.alias("extra_columns"),
    ]


def is_packed(location: str) -> bool:
    """Return whether a landing location is a Parquet table of files rather than a folder of individual files."""
    return location.rstrip("/").endswith(".parquet")


def _place(name: Column) -> Column:
    return array_position("header", name).cast("int") - 1


def _file_profile_columns() -> list[str | Column]:
    column_count = size("header").cast("long")
    metadata = {
        "encoding": col("encoding"),
        "row_count": col("row_count"),
        "column_count": column_count,
    }
    loaded_only_cols = (
        when(col("status") == LOADED, expr).alias(name)
        for name, expr in metadata.items()
    )
    return ["file_path", "source", "status", *loaded_only_cols, "byte_count", "flaw"]


def _with_content(files_df: DataFrame, landing_dir: str) -> DataFrame:
    """Add a ``content`` column with the bytes of each source. It is empty for all other files."""

    def read_contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(landing_dir)
        for file in (file for batch in batches for file in batch.to_pylist()):
            content = b""
            if file.pop("is_source"):
                with filesystem.open_input_stream(
                    f"{root}/{file['file_path']}"
                ) as stream:
                    content = stream.read()
            yield pa.RecordBatch.from_pylist([file | {"content": content}])

    flagged_df = files_df.withColumn(
        "is_source", col("file_path").rlike(_SOURCE_PATTERN)
    )
    return flagged_df.mapInArrow(
        read_contents, "file_path string, byte_count long, content binary"
    )


def _read_whole_files(files_df: DataFrame) -> DataFrame:
    """Build one run per file from its ``file_path``, ``byte_count`` and ``content``."""
    content = col("content")
    is_utf8 = col("utf8")
    text = col("text")
    decoded = csv_text.decode(csv_text.strip_byte_order_mark(content, is_utf8), is_utf8)
    source_text = when(col("file_path").rlike(_SOURCE_PATTERN), decoded)
    return (
        files_df.withColumn("utf8", csv_text.is_utf8(content))
        .withColumn("text", evaluate_once(source_text))
        .withColumn("header", evaluate_once(csv_text.first_record(text)))
        .withColumn("header", csv_text.parse_header(col("header")))
        .withColumn(
            "records", F.slice(csv_text.split_records(text), 2, _UNBOUNDED_LENGTH)
        )
        .select(
            "file_path",
            "byte_count",
            "utf8",
            "header",
            csv_text.flaw(text, col("header")).alias("flaw"),
            array_size("records").cast("long").alias("row_count"),
            lit(True).alias("opens_file"),
            lit(1).cast("long").alias("first_record"),
            "records",
        )
    )


def _rebalance_runs(runs_df: DataFrame, num_partitions: int) -> DataFrame:
    """Split runs into chunks of at most ``RECORDS_PER_RUN`` records and repartition them."""
    starts = sequence(lit(1), greatest(size("records"), lit(1)), lit(RECORDS_PER_RUN))
    chunks = transform(starts, lambda start: F.slice("records", start, RECORDS_PER_RUN))
    chunks_df = runs_df.select(
        *runs_df.drop("records").columns, posexplode(chunks).alias("run", "records")
    )
    chunks_df = chunks_df.withColumn(
        "first_record", col("first_record") + col("run") * RECORDS_PER_RUN
    )
    return chunks_df.drop("run").repartition(num_partitions, "source", "first_record")


def _with_file_metadata(runs_df: DataFrame) -> DataFrame:
    """Add each file's ``source``, ``encoding`` and ``status``. ``flaw`` is null for files that aren't sources."""
    is_source = col("file_path").rlike(_SOURCE_PATTERN)
    return runs_df.withColumns(
        {
            "source": when(is_source, regexp_extract("file_path", _SOURCE_PATTERN, 1)),
            "encoding": when(col("utf8"), csv_text.UTF8).otherwise(csv_text.LATIN1),
            "status": when(~is_source, IGNORED)
            .when(col("flaw").isNull(), LOADED)
            .otherwise(SKIPPED),
            "flaw": when(is_source, col("flaw")),
        }
    ).drop("utf8")
