"""Tests for writing and reading Zstandard WARC archives. The corrupt archives are synthetic."""

import hashlib
import io
import random
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from catalogflow.errors import ConfigurationError
from catalogflow.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from catalogflow.llm.warc import build_page_index, read_archives, write_archives
from catalogflow.llm.warc_format import (
    DICTIONARY_MAGIC,
    encode_dictionary_frame,
    encode_record,
    read_records,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_clashing_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
RECORD = encode_record(HEADERS, b"sound")


def compress_zstd_frame(content, **options):
    return zstandard.ZstdCompressor(**{"write_checksum": True} | options).compress(
        content
    )


def test_duplicates_become_revisit_records_matching_reference_sql(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        *["x" * 999, "é" * 500, "\r\n\r\nWARC/1.1\r\n" * 100] * 3,
        *[generate_text(1, 400_000)] * 2,
    ]
    bodies += [generate_text(2, 300)] * 200
    rows = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(bodies)
    ]
    rows += [
        rows[-1],
        rows[-2],
        (None, None, generate_text(2, 300)),
        *[(None, None, generate_text(3, 300))] * 2,
    ]
    pages_df = table(spark, PAGE_SCHEMA, rows)
    with_clashing_columns(pages_df, "warc").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.toArrow())
        expected = connection.sql(ARCHIVED_PAGES_SQL).fetchall()
    assert Counter(
        map(tuple, archived_pages(spark, str(tmp_path)).collect())
    ) == Counter(expected)


def test_pages_round_trip_through_dictionary_compressed_archive(spark, tmp_path):
    archive_dir = tmp_path / "web [é] 100%"
    rows = [
        (
            page_id,
            f"http://example.org/{page_id}",
            f"<p>{generate_text(page_id, 200)}</p>",
        )
        for page_id in range(300)
    ]
    edge_case_rows = [
        (300, "http://a/ b\r\nWARC-Type: x", "\r\n\r\n"),
        (301, None, None),
    ]
    assert (
        write_archives(
            table(spark, PAGE_SCHEMA, rows + edge_case_rows).coalesce(1),
            str(archive_dir),
        )
        == 302
    )
    actual = read_archives(spark, str(archive_dir)).collect()
    expected = [
        *rows,
        (300, "http://a/%20b%0D%0AWARC-Type:%20x", "\r\n\r\n"),
        (301, "about:invalid", ""),
    ]
    assert (
        sorted(
            (int(row.headers["warc-page-id"]), row.url, row.payload.decode())
            for row in actual
        )
        == expected
    )

    (archive,) = (path.read_bytes() for path in archive_dir.glob("*.warc.zst"))
    assert archive.startswith(DICTIONARY_MAGIC)
    dictionary = zstandard.decompress(
        archive[8 : 8 + int.from_bytes(archive[4:8], "little")]
    )
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    assert all(
        decompressor.decompress(archive[row.offset :]).endswith(
            row.payload + b"\r\n\r\n"
        )
        for row in actual
    )
    with pytest.raises(ConfigurationError):
        write_archives(table(spark, PAGE_SCHEMA, rows), str(archive_dir))


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (b"stray bytes" * 10_000, "no Zstandard frame"),
        (compress_zstd_frame(RECORD)[:-1] + b"?", "checksum"),
        (compress_zstd_frame(b"HTTP" + RECORD[4:]), "version"),
        (compress_zstd_frame(RECORD.replace(b"WARC-Type:", b"WARC-Type")), "colon"),
        (compress_zstd_frame(RECORD.replace(b"WARC-Date", b"Date")), "warc-date"),
        (
            compress_zstd_frame(RECORD.replace(b"Length: 5", b"Length: 4")),
            "content-length",
        ),
        (
            compress_zstd_frame(RECORD.replace(b"Length: 5", b"Length: -4")),
            "content-length",
        ),
        (compress_zstd_frame(RECORD * 2), "content-length"),
        (
            compress_zstd_frame(
                encode_record(
                    HEADERS | {"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"x"
                )
            ),
            "digest",
        ),
        (compress_zstd_frame(encode_record(HEADERS, bytes(2_000_000))), "more than"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corruption_without_affecting_other_records(damaged, problem):
    before, corrupt, after = read_records(
        io.BytesIO(compress_zstd_frame(RECORD) + damaged + compress_zstd_frame(RECORD)),
        1_000_000,
    )
    assert before.payload == after.payload == b"sound"
    assert problem in corrupt.problem and corrupt.offset == len(
        compress_zstd_frame(RECORD)
    )


def test_reads_archives_from_third_party_writers():
    dictionary = zstandard.train_dictionary(
        2000,
        [encode_record(HEADERS, generate_text(n, 50).encode()) for n in range(100)],
    )
    payload = bytes(300_000) + generate_text(0, 50_000).encode()
    folded_headers = HEADERS | {
        "Note": "two\r\n\tlines",
        "WARC-Payload-Digest": f"SHA1:{hashlib.sha1(payload).hexdigest()}",
    }
    archive = (
        DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary.as_bytes()
    )
    archive += compress_zstd_frame(
        encode_record(folded_headers, payload),
        dict_data=dictionary,
        write_checksum=False,
        write_content_size=False,
    )
    archive += (
        b"\x50\x2a\x4d\x18\x01\x00\x00\x00?"
        + compress_zstd_frame(RECORD, dict_data=dictionary)
        + compress_zstd_frame(RECORD)[:20]
    )
    first, second, truncated = read_records(io.BytesIO(archive), 1_000_000)
    assert (first.payload, first.headers["note"], second.payload) == (
        payload,
        "two lines",
        b"sound",
    )
    assert "ends inside" in truncated.problem


def test_split_read_matches_whole_archive_read(spark, tmp_path):
    """Splits start in a dictionary, in corrupt data, in a payload with nested frames, and after a second dictionary."""

    def build_archive_with_dictionary(seeds):
        records = [
            encode_record(HEADERS, generate_text(seed, 50).encode()) for seed in seeds
        ]
        dictionary = zstandard.train_dictionary(20_000, records)
        return encode_dictionary_frame(dictionary.as_bytes()) + b"".join(
            compress_zstd_frame(record, dict_data=dictionary) for record in records
        )

    random_bytes = random.Random(0).randbytes
    outer_frame = compress_zstd_frame(
        encode_record(
            HEADERS,
            b"".join(
                random_bytes(1500) + compress_zstd_frame(random_bytes(50))
                for _ in range(8)
            ),
        )
    )
    assert outer_frame.count(compress_zstd_frame(b"")[:4]) > 1
    chunks = (
        build_archive_with_dictionary(range(200)),
        outer_frame,
        random_bytes(9000),
        compress_zstd_frame(RECORD),
        build_archive_with_dictionary(range(200, 250)),
    )
    (tmp_path / "large.warc.zst").write_bytes(
        b"".join(chunks) + compress_zstd_frame(RECORD)[:20]
    )
    (tmp_path / "small.warc.zst").write_bytes(compress_zstd_frame(RECORD))

    def read_rows_and_partitions(**options):
        rows = (
            read_archives(spark, str(tmp_path), **options)
            .select("*", spark_partition_id())
            .collect()
        )
        return sorted((row[:-1] for row in rows), key=lambda row: row[:2]), {
            row[-1] for row in rows
        }

    (unsplit_rows, _), (split_rows, partition_ids) = (
        read_rows_and_partitions(),
        read_rows_and_partitions(section_bytes=4000),
    )
    assert Counter(row[-1] is None for row in unsplit_rows) == {True: 253, False: 2}
    assert split_rows == unsplit_rows and len(partition_ids) > 4


def test_page_index_raises_on_corrupt_record(spark, tmp_path):
    (tmp_path / "broken.warc.zst").write_bytes(compress_zstd_frame(RECORD)[:-9])
    with pytest.raises(Exception, match="broken.warc.zst: 0: the archive ends"):
        build_page_index(read_archives(spark, str(tmp_path)))


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, PAGE_SCHEMA, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
