"""The raw zone: one Parquet dataset per source, each with its own schema, for any number of sources.

Each extraction is a numbered *delivery* with a new folder, to which tasks write the datasets directly.
The delivery is then committed by appending one row per dataset to the ``_manifest`` table, making each the
current version for its name. This avoids per-source commits, isolates failures to a single source, and
leaves existing datasets unchanged if an extraction is interrupted.
"""

from __future__ import annotations

import itertools
import shutil
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    format_string,
    lit,
    max_by,
    size,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from catalogflow.errors import NoDatasetError
from catalogflow.schemas import (
    CLEAN_COLUMNS,
    CLEANING_INPUT_COLUMNS,
    RAW_CATALOG,
    COLUMN_RENAMES,
    raw_name,
)
from catalogflow.session import task_count
from catalogflow.storage import files
from catalogflow.storage.datasets import (
    DATASET_COLUMN,
    Dataset,
    dataset_path,
    overwrite,
    read_or_empty,
    read_parquet,
    read_partitions,
)
from catalogflow.storage.scratch import pin
from catalogflow.storage.task_files import resolve_filesystem, new_file

DELIVERY_COLUMN = "delivery"
RAW_RECORDS = StructType([StructField("source", StringType()), *RAW_CATALOG])

_DATASET_NAME_FORMAT = "raw_%s.parquet"
_MANIFEST_SCHEMA = f"{DATASET_COLUMN} string, row_count long, header array<string>, parts array<string>, {DELIVERY_COLUMN} long"
_RESERVED_NAMES = frozenset(
    name.lower()
    for name in (*RAW_RECORDS.names, *CLEAN_COLUMNS, DATASET_COLUMN, DELIVERY_COLUMN)
)


class Delivery(NamedTuple):
    """The result of one extraction. ``report`` holds each file's profile and, if its write failed, the ``write_error``."""

    number: int
    report: DataFrame


class RawZone:
    """A folder of deliveries tracked by a manifest. Only one writer is supported at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.report_path = files.join(path, "_manifest", "last_report")
        self._manifest_path = files.join(path, "_manifest", "datasets")

    def has_manifest(self) -> bool:
        return files.exists(self.spark, self._manifest_path)

    def datasets(self) -> DataFrame:
        """Return the name and ``row_count`` of every current dataset."""
        return self._current().select(DATASET_COLUMN, "row_count")

    def read(self) -> DataFrame:
        """Read ``source`` and the catalog columns from all current datasets, with nulls for missing columns."""
        schema = StructType(
            [
                *RAW_RECORDS,
                StructField(DELIVERY_COLUMN, LongType()),
                StructField(DATASET_COLUMN, StringType()),
            ]
        )
        delivery_ids = self._in_use() if len(self._numbers()) > 1 else self._numbers()
        df = read_partitions(
            self.spark,
            self.path,
            [f"{DELIVERY_COLUMN}={delivery_id}" for delivery_id in delivery_ids],
            schema,
        )
        return df.join(
            self._current(), [DELIVERY_COLUMN, DATASET_COLUMN], "left_semi"
        ).select(*RAW_RECORDS.names)

    def latest(self) -> Dataset:
        """Read the current dataset whose name sorts last, without listing or opening any others.

        Missing optional catalog columns are added as nulls. Missing required columns are not, so that cleaning
        rejects the source. The row count is validated against the manifest, which reads only the Parquet footers.
        """
        entry = (
            self._manifest()
            .orderBy(desc(DATASET_COLUMN), desc(DELIVERY_COLUMN))
            .first()
        )
        if entry is None:
            raise NoDatasetError(f"no finished dataset in {self.path}")
        path = dataset_path(self._folder(entry[DELIVERY_COLUMN]), entry[DATASET_COLUMN])
        df = read_parquet(self.spark, path)
        if df.count() != entry.row_count:
            raise NoDatasetError(
                f"{path} does not hold the {entry.row_count} rows that were landed; extract it again"
            )
        present_or_required = {*df.columns, *map(raw_name, CLEANING_INPUT_COLUMNS)}
        null_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in RAW_CATALOG
            if field.name not in present_or_required
        }
        return Dataset(entry[DATASET_COLUMN], df.withColumns(null_columns))

    def superseded(self) -> list[str]:
        """List delivery folders with no current dataset. They are retained as history until explicitly expired."""
        return [
            self._folder(delivery_id)
            for delivery_id in sorted(set(self._numbers()) - set(self._in_use()))
        ]

    def land(self, df: DataFrame) -> Delivery:
        """Write the sources from ``Landing.annotated_rows()`` as a new delivery, superseding their previous datasets."""
        delivery_id = self._next_number()
        result_schema = StructType(
            [df.schema["file"], *StructType.fromDDL("part string, write_error string")]
        )
        write_partition = partial(
            _write_sources, files.qualify_path(self.spark, self._folder(delivery_id))
        )
        results = (
            df.sortWithinPartitions("file_path", "record_no")
            .mapInArrow(write_partition, result_schema)
            .groupBy("file")
        )
        results = results.agg(
            collect_list("part").alias("parts"),
            F.max("write_error").alias("write_error"),
        )
        results = overwrite(
            results.select("file.*", "parts", "write_error"), self.report_path
        )
        self._record(
            results.filter(size("parts") > 0).withColumn(
                DATASET_COLUMN, format_string(_DATASET_NAME_FORMAT, "source")
            ),
            delivery_id,
        )
        return Delivery(delivery_id, results.drop("header", "parts"))

    def copy_delivery(self, origin: RawZone, delivery_id: int) -> DataFrame:
        """Copy one delivery's files from another zone. Return each failed ``dataset`` with its ``write_error``."""
        target_id = self._next_number()
        entries = origin._manifest().filter(col(DELIVERY_COLUMN) == delivery_id)
        folders = [
            files.qualify_path(self.spark, folder)
            for folder in (origin._folder(delivery_id), self._folder(target_id))
        ]
        parts = entries.select(
            DATASET_COLUMN, explode("parts").alias("part")
        ).repartition(task_count(self.spark))
        failures = pin(
            parts.mapInArrow(
                partial(_copy_parts, *folders),
                f"{DATASET_COLUMN} string, write_error string",
            )
        )
        self._record(entries.join(failures, DATASET_COLUMN, "left"), target_id)
        return failures.dropDuplicates([DATASET_COLUMN])

    def _record(self, entries: DataFrame, delivery_id: int) -> None:
        successful = entries.filter(col("write_error").isNull()).withColumn(
            DELIVERY_COLUMN, lit(delivery_id).cast("long")
        )
        successful.select(*StructType.fromDDL(_MANIFEST_SCHEMA).names).write.parquet(
            self._manifest_path, "append"
        )

    def _manifest(self) -> DataFrame:
        return read_or_empty(
            self.spark, self._manifest_path, StructType.fromDDL(_MANIFEST_SCHEMA)
        )

    def _current(self) -> DataFrame:
        latest_aggs = F.max(DELIVERY_COLUMN).alias(DELIVERY_COLUMN), max_by(
            "row_count", DELIVERY_COLUMN
        ).alias("row_count")
        return self._manifest().groupBy(DATASET_COLUMN).agg(*latest_aggs)

    def _in_use(self) -> list[int]:
        return self._current().agg(collect_set(DELIVERY_COLUMN)).first()[0]

    def _numbers(self) -> list[int]:
        return [
            int(entry.partition("=")[2])
            for entry in files.list_entries(
                self.spark, self.path, f"{DELIVERY_COLUMN}=*"
            )
        ]

    def _next_number(self) -> int:
        return max(self._numbers(), default=-1) + 1

    def _folder(self, delivery_id: int) -> str:
        return files.join(self.path, f"{DELIVERY_COLUMN}={delivery_id}")


def _write_sources(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one part file per loaded source in this partition, and report the result for every input file."""
    fs, root = resolve_filesystem(folder)
    part_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
    results = []
    for _, chunks in itertools.groupby(
        _split_by_file(batches), lambda chunk: chunk["file_path"][0].as_py()
    ):
        first_chunk = next(chunks)
        file_info = first_chunk["file"][0].as_py()
        results.append({"file": file_info})
        if file_info["row_count"] is None:
            continue
        first_output = _project_source_columns(first_chunk, file_info["header"])
        try:
            with new_file(
                fs,
                f"{dataset_path(root, _DATASET_NAME_FORMAT % file_info['source'])}/{part_name}",
            ) as sink:
                with pq.ParquetWriter(
                    sink, first_output.schema, store_schema=False
                ) as writer:
                    writer.write(first_output)
                    for chunk in chunks:
                        writer.write(
                            _project_source_columns(chunk, file_info["header"])
                        )
            results[-1]["part"] = part_name
        except (OSError, pa.ArrowInvalid) as error:
            results[-1]["write_error"] = str(error)
    if results:
        schema = pa.schema(
            {
                "file": first_chunk["file"].type,
                "part": pa.string(),
                "write_error": pa.string(),
            }
        )
        yield pa.RecordBatch.from_pylist(results, schema)


def _split_by_file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        yield from (
            batch[start:end] for start, end in itertools.pairwise([0, *run_ends])
        )


def _project_source_columns(
    batch: pa.RecordBatch, header: Sequence[str]
) -> pa.RecordBatch:
    """Select ``source`` and one column per header field, typed if it matches a raw or renamed catalog column.

    Names that are empty or would be ambiguous in Spark get a numeric suffix: ``Price`` becomes ``Price_1``.
    """
    if batch["record_no"].null_count:
        batch = batch.filter(batch["record_no"].is_valid())
    columns = {"source": batch["source"]}
    used_names = {"", *_RESERVED_NAMES}
    extra_indices = itertools.count()
    for name in header:
        is_catalog_column = name in RAW_CATALOG.names and name not in columns
        extra_index = None if is_catalog_column else next(extra_indices)
        if is_catalog_column or (
            name in COLUMN_RENAMES.values() and name not in columns
        ):
            columns[name] = batch[name]
            continue
        candidates = itertools.chain(
            [name], (f"{name or 'unnamed'}_{suffix}" for suffix in itertools.count(1))
        )
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        columns[unique_name] = pc.list_element(batch["extra_cells"], extra_index)
    return pa.record_batch(columns)


def _copy_parts(
    origin: str, target: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (origin_fs, origin), (target_fs, target) = resolve_filesystem(
        origin
    ), resolve_filesystem(target)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        origin_path, target_path = (
            f"{dataset_path(folder, entry[DATASET_COLUMN])}/{entry['part']}"
            for folder in (origin, target)
        )
        try:
            with origin_fs.open_input_stream(origin_path) as input_stream, new_file(
                target_fs, target_path
            ) as output_stream:
                shutil.copyfileobj(input_stream, output_stream)
        except OSError as error:
            yield pa.record_batch(
                {DATASET_COLUMN: [entry[DATASET_COLUMN]], "write_error": [str(error)]}
            )
