"""Write web pages to Zstandard-compressed WARC archives and read them back as a DataFrame.

Tasks stream one record at a time, so memory use is independent of archive size. Large archives are split across tasks.
Executors access the folder through PyArrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lag,
    lit,
    nullif,
    octet_length,
    pmod,
    raise_error,
    sequence,
    sha1,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from catalogflow.errors import ConfigurationError
from catalogflow.llm.columns import null_to_empty
from catalogflow.llm.warc_format import (
    ReadPosition,
    parse_payload_sha1,
    encode_dictionary_frame,
    encode_record,
    format_digest,
    guess_frame_position,
    find_end_position,
    read_records,
)
from catalogflow.operators.joins import prepare_lookup_table
from catalogflow.session import task_count
from catalogflow.storage import files
from catalogflow.storage.datasets import SUCCESS_MARKER
from catalogflow.storage.scratch import pin, scratch_scope
from catalogflow.storage.task_files import resolve_filesystem, new_file

RESPONSE, REVISIT = "response", "revisit"
PLACEHOLDER_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Each archive's compression dictionary is trained on its first records, up to TRAINING_BYTES.
DICTIONARY_BYTES, TRAINING_BYTES = 2**15, 2**20
_BATCH_BYTES = 2**23

_POSITION_TYPE = pa.struct(dict.fromkeys(ReadPosition._fields, pa.int64()))
_SECTION_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "begin": pa.int64(),
        "end": pa.int64(),
        "start": _POSITION_TYPE,
        "stop": _POSITION_TYPE,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored
    as a response and the others as revisits of it. Each task commits its archive with a rename, so a retry
    overwrites it. A success marker is written last, even if there are no pages.

    Null html becomes an empty payload, and long html is never truncated. A null or empty URL becomes
    ``about:invalid``; spaces and control characters in URLs are percent-encoded. Null ids sort lowest.
    Duplicate rows are all written, as responses if they have the highest id. Other columns are ignored.
    """
    spark = pages.sparkSession
    if files.list_entries(spark, folder):
        raise ConfigurationError(
            f"archives need a folder of their own, but {folder} is in use"
        )
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, files.qualify_path(spark, folder), date)
    with scratch_scope(spark):
        counts = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
            write_partition, "records long"
        )
        record_count = counts.agg(zeroifnull(F.sum("records"))).first()[0]
    files.touch(spark, files.join(folder, SUCCESS_MARKER))
    return record_count


def read_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 2**29,
    section_bytes: int = 2**30,
) -> DataFrame:
    """Read a folder's ``*.warc.zst`` files into one row per record. The result is empty if no files match.

    Returns ``archive``, ``offset``, ``record_type``, ``record_id``, ``url``, all ``headers`` keyed by lower-case
    name, the ``payload`` without HTTP headers, and its SHA-1 as ``payload_digest`` (for a revisit, the digest of
    the referenced payload). A record with an invalid checksum, version, header, length or digest, or one that
    decompresses to more than ``max_record_bytes``, yields a row with only its location and the error in ``problem``.

    Archives larger than ``section_bytes`` are split across tasks, which costs an extra pass but returns the same rows.
    As in Spark's built-in sources, files whose names start with ``_`` or ``.`` are treated as incomplete and skipped.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.zst")
        .load(files.escape_glob(folder))
    )
    is_large = col("length") > section_bytes
    sections = archives.where(~is_large).select("path", col("length").alias("end"))
    if not archives.where(is_large).isEmpty():
        large_archive_sections = _split_into_sections(
            archives.where(is_large), section_bytes, max_record_bytes
        )
        sections = sections.unionByName(
            large_archive_sections, allowMissingColumns=True
        )
    return sections.mapInArrow(
        partial(_read_sections, max_record_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the pages written by :func:`write_archives`, resolving each revisit to its response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits, the
    referenced page id as ``refers_to``. A corrupt record fails the job.
    """
    fail_if_corrupt = when(
        col("problem").isNotNull(),
        raise_error(concat_ws(": ", "archive", "offset", "problem")),
    )
    entries = records.select(
        col("headers")["warc-page-id"].cast("long").alias("page_id"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        fail_if_corrupt.otherwise(col("record_type")).alias("record_type"),
        coalesce(col("headers")["warc-refers-to"], "record_id").alias("original"),
    )
    entries = pin(
        entries.withColumn(
            "salt", pmod(xxhash64("page_id"), lit(task_count(records.sparkSession)))
        )
    )
    responses, revisits = (
        entries.where(col("record_type") == record_type)
        for record_type in (RESPONSE, REVISIT)
    )

    # Replicate each response for every salt among its revisits, so heavily duplicated pages don't skew the join.
    targets = responses.select(
        "original", "payload_bytes", col("page_id").alias("refers_to")
    ).distinct()
    targets = targets.join(revisits.select("original", "salt").distinct(), "original")
    resolved = revisits.drop("payload_bytes").join(
        pin(targets), ["original", "salt"], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "original", "salt"
    )


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its ``digest`` and either its ``payload`` or the id of the ``original`` page storing it."""
    payload = null_to_empty("html").cast("binary")
    salt = pmod(xxhash64("page_id"), lit(task_count(pages.sparkSession)))
    pages = pages.select("page_id", "url", payload.alias("payload"), salt.alias("salt"))
    pages = pages.withColumn("digest", sha1("payload"))

    large_pages = pages.where(octet_length("payload") >= min_revisit_bytes)
    digest_stats = large_pages.groupBy("digest", "salt").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    digest_window = Window.partitionBy("digest")
    digest_stats = digest_stats.withColumns(
        {
            "original": F.max("original").over(digest_window),
            "copies": F.sum("copies").over(digest_window),
        }
    )
    joined = pages.join(
        prepare_lookup_table(digest_stats.where(col("copies") > 1).drop("copies")),
        ["digest", "salt"],
        "left",
    )

    original = nullif(col("original"), col("page_id"))
    stored_payload = when(original.isNull(), col("payload"))
    return joined.select(
        "page_id",
        "url",
        "digest",
        original.alias("original"),
        stored_payload.alias("payload"),
    )


def _encode_page_record(
    date: str,
    page_id: int,
    url: str,
    digest: str,
    original: int | None,
    payload: bytes | None,
) -> bytes:
    def make_record_id(record_page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}/{digest}').urn}>"

    headers = {
        "WARC-Type": RESPONSE if original is None else REVISIT,
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or PLACEHOLDER_URL
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    return encode_record(headers, http_headers + (payload or b""))


def _write_archive(
    folder: str, date: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _encode_page_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    samples, sample_bytes = [], 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    if not samples:
        return

    dictionary = _train_dictionary(samples)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    filesystem, path = resolve_filesystem(folder)
    record_count = 0
    with new_file(
        filesystem, f"{path}/part-{TaskContext.get().partitionId():05d}.warc.zst"
    ) as archive:
        if dictionary is not None:
            archive.write(encode_dictionary_frame(dictionary.as_bytes()))
        for record in itertools.chain(samples, records):
            archive.write(compressor.compress(record))
            record_count += 1
    yield pa.record_batch({"records": [record_count]})


def _train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train an archive's optional compression dictionary, or return None if there are too few samples."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _split_into_sections(
    archives: DataFrame, section_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Split archives into sections, each with the ``start`` position of its first frame and its ``end`` byte offset.

    Each section guesses its start from a magic number and scans frames to find its ``stop`` position. The guesses
    are verified once every section starts where the previous one stops. Misaligned sections are rescanned from there.
    """
    spark = archives.sparkSession
    scan_boundaries = partial(_scan_section_boundaries, max_record_bytes)
    begin = explode(sequence(lit(0), col("length") - 1, lit(section_bytes)))
    pending = archives.select("path", begin.alias("begin")).withColumn(
        "end", col("begin") + section_bytes
    )
    aligned = spark.createDataFrame([], from_arrow_schema(_SECTION_SCHEMA)).limit(0)
    expected_start = coalesce(
        lag("stop").over(Window.partitionBy("path").orderBy("begin")), "start"
    )
    with scratch_scope(spark) as keep:
        while not pending.isEmpty():
            scanned = pending.repartition(task_count(spark)).mapInArrow(
                scan_boundaries, aligned.schema
            )
            sections = pin(aligned.union(scanned)).withColumn(
                "agrees", col("start") == expected_start
            )
            aligned = sections.where("agrees").drop("agrees")
            pending = sections.withColumn("start", expected_start).where("NOT agrees")
        return keep(aligned.select("path", "start", "end")).repartition(
            task_count(spark)
        )


def _open_archive(uri: str) -> io.BufferedReader:
    filesystem, path = resolve_filesystem(uri)
    return io.BufferedReader(filesystem.open_input_file(path), 2**20)


def _scan_section_boundaries(
    max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for section in (section for batch in batches for section in batch.to_pylist()):
        with _open_archive(section["path"]) as archive:
            start = (
                ReadPosition(**section["start"])
                if "start" in section
                else guess_frame_position(archive, section["begin"])
            )
            stop = find_end_position(archive, max_record_bytes, start, section["end"])
        yield pa.RecordBatch.from_pylist(
            [section | {"start": start._asdict(), "stop": stop._asdict()}],
            _SECTION_SCHEMA,
        )


def _read_sections(
    max_record_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for section in (section for batch in batches for section in batch.to_pylist()):
        uri = section["path"]
        start = ReadPosition(**(section.get("start") or {}))
        with _open_archive(uri) as archive:
            for record in read_records(
                archive, max_record_bytes, start, section["end"]
            ):
                headers, payload = record.headers, record.payload
                has_payload = payload is not None and headers["warc-type"] != REVISIT
                metadata = {
                    "archive": uri,
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "url": headers.get("warc-target-uri"),
                    "payload_digest": (
                        hashlib.sha1(payload).hexdigest()
                        if has_payload
                        else parse_payload_sha1(headers)
                    ),
                }
                rows.append(record._asdict() | metadata)
                buffered_bytes += (
                    len(payload or b"") + sum(map(len, headers.values())) + len(uri)
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
