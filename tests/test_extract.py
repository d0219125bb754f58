"""Tests for extracting landing CSV files to raw Parquet. The malformed files are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from catalogflow.errors import ConfigurationError, NoDatasetError, NoSourceError
from catalogflow.plans.extract import (
    csv_reject_split,
    extract,
    extract_landing_files,
    rescue,
)
from catalogflow.sources.landing import Landing, list_landed_files
from catalogflow.storage.datasets import dataset_path, create_empty_df, overwrite
from catalogflow.storage.raw_zone import RAW_RECORDS, RawZone
from tests import plain_csv
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    get_file_mtimes,
    collect_rows,
    write_files,
)


def read_stored_ids(spark, raw_dir):
    return sorted(
        (row["source"], row["id"])
        for row in collect_rows(RawZone(spark, str(raw_dir)).read())
    )


def test_extracts_all_valid_sources(spark, data_dir):
    assert_same_rows(
        extract_landing_files(spark, data_dir),
        plain_csv.raw_rows(plain_csv.read_landing_files(data_dir)),
    )


def test_report_lists_skipped_files_and_loaded_row_counts(spark, tmp_path, caplog):
    files = {
        "good.csv": b"id,brand\n1,a\n2,b\n",
        "cut.csv": b'id\n"1',
        "note.txt": b"hello",
    }
    report = extract(
        spark, write_files(tmp_path / "landing", files), str(tmp_path / "raw")
    )
    assert_same_rows(report.drop("source", "write_error"), plain_csv.profile(files))
    assert "cut.csv" in caplog.text
    assert "No remote folder" in caplog.text


def test_new_delivery_replaces_only_matching_sources(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    first_delivery = {"a.csv": b"id\n1\n2", "b.csv": b"id\n3", "c.csv": b"id\n4"}
    extract(spark, write_files(tmp_path / "day1", first_delivery), str(raw_dir))
    mtimes_before = get_file_mtimes(raw_dir / "delivery=0/dataset=raw_b.parquet")
    extract(
        spark,
        write_files(tmp_path / "day2", {"a.csv": b"id\n5", "c.csv": b"id\n"}),
        str(raw_dir),
    )
    assert read_stored_ids(spark, raw_dir) == [("a", 5), ("b", 3)]
    assert (
        mtimes_before
        and get_file_mtimes(raw_dir / "delivery=0/dataset=raw_b.parquet")
        == mtimes_before
    )
    assert dict(RawZone(spark, str(raw_dir)).datasets().collect()) == {
        "raw_a.parquet": 1,
        "raw_b.parquet": 1,
        "raw_c.parquet": 0,
    }


def test_header_only_source_can_be_latest_dataset(spark, tmp_path):
    extract(
        spark,
        write_files(tmp_path / "landing", {"a.csv": b"id\n1", "b.csv": b"id\n"}),
        str(tmp_path / "raw"),
    )
    latest = RawZone(spark, str(tmp_path / "raw")).latest()
    assert (latest.name, latest.rows.count()) == ("raw_b.parquet", 0)


def test_rejects_dataset_when_row_count_differs_from_manifest(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    extract(spark, write_files(tmp_path / "landing", {"a.csv": b"id\n1\n2"}), raw_dir)
    overwrite(
        create_empty_df(spark, RAW_RECORDS),
        dataset_path(f"{raw_dir}/delivery=0", "raw_a.parquet"),
    )
    with pytest.raises(NoDatasetError, match="does not hold the 2 rows"):
        RawZone(spark, raw_dir).latest()
    extract(spark, str(tmp_path / "landing"), raw_dir)
    assert collect_sorted_column(RawZone(spark, raw_dir).latest().rows, "id") == [1, 2]


def test_write_failures_do_not_block_other_sources(spark, tmp_path, caplog):
    overlong_source_names = [f"{'z' * 243}{i:02d}" for i in range(11)]
    files = {
        f"{source}.csv": b"id\n1" for source in (*"abcdefgh", *overlong_source_names)
    }
    report = extract(
        spark, write_files(tmp_path / "landing", files), str(tmp_path / "raw")
    )
    assert read_stored_ids(spark, tmp_path / "raw") == [
        (source, 1) for source in "abcdefgh"
    ]
    assert RawZone(spark, str(tmp_path / "raw")).latest().name == "raw_h.parquet"
    assert (
        collect_sorted_column(report.filter("write_error IS NOT NULL"), "source")
        == overlong_source_names
    )
    assert f"Could not write the source {overlong_source_names[0]}" in caplog.text


def test_each_source_is_written_with_its_own_schema(spark, tmp_path):
    files = {
        "a.csv": b"market,id,liked,Price,id,,MARKET,source\n north ,1,7,2,x,y,NA,z\n",
        "b.csv": b"id,note\n",
    }
    extract(spark, write_files(tmp_path / "landing", files), str(tmp_path / "raw"))
    populated_table, empty_table = (
        pq.ParquetFile(path).read()
        for path in sorted(tmp_path.glob("raw/delivery=0/*/*.parquet"))
    )
    expected_values = dict(
        market=" north ",
        id=1,
        liked=7,
        Price_1="2",
        id_1="x",
        unnamed_1="y",
        MARKET_1=None,
        source_1="z",
    )
    assert populated_table.to_pylist() == [dict(source="a", **expected_values)]
    assert (empty_table.column_names, empty_table.num_rows) == (
        ["source", "id", "note"],
        0,
    )
    assert read_stored_ids(spark, tmp_path / "raw") == [("a", 1)]


def test_large_file_is_written_by_multiple_tasks_as_one_dataset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("catalogflow.sources.large_files.BLOCK_BYTES", 8)
    records = b"".join(b"%d,m%d\n" % (i, i) + b"\n" * (i % 30) for i in range(100))
    landing = write_files(
        tmp_path / "landing",
        {"a.csv": b"id,market\n" + records, "b.csv": b"id\n" + records},
    )
    zone = RawZone(spark, str(tmp_path / "raw"))
    _, report = zone.land(
        Landing.of(
            list_landed_files(spark, landing), landing, largest_whole=0
        ).annotated_rows()
    )
    assert sorted(report.select("source", "status").collect()) == [
        ("a", "loaded"),
        ("b", "skipped"),
    ]
    assert sorted(zone.latest().rows.select("id", "market").collect()) == [
        (n, f"m{n}") for n in range(100)
    ]
    assert len(zone.latest().rows.inputFiles()) > 1


def test_interrupted_extraction_preserves_previous_datasets(
    spark, tmp_path, monkeypatch
):
    raw_dir = str(tmp_path / "raw")
    extract(spark, write_files(tmp_path / "landing", {"a.csv": b"id\n1"}), raw_dir)
    landing = write_files(tmp_path / "landing", {"a.csv": b"id\n2"})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(RawZone, "_record", lambda *_: 1 / 0)
        extract(spark, landing, raw_dir)
    assert read_stored_ids(spark, raw_dir) == [("a", 1)]
    extract(spark, landing, raw_dir)
    assert read_stored_ids(spark, raw_dir) == [("a", 2)]
    assert [Path(folder).name for folder in RawZone(spark, raw_dir).superseded()] == [
        "delivery=0",
        "delivery=1",
    ]


def test_copies_raw_datasets_to_remote_directory(spark, tmp_path):
    landing = write_files(tmp_path / "landing", {"a.csv": b"id\n1", "b.csv": b"id\n2"})
    for _ in range(2):
        extract(spark, landing, str(tmp_path / "raw"), (tmp_path / "remote").as_uri())
    assert read_stored_ids(spark, tmp_path / "remote") == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    "files, error",
    [
        ({}, NoSourceError),
        ({"a.CSV": b"id\n1", "old/a.csv": b"id\n1"}, NoSourceError),
        ({"a.csv": b'"'}, NoDatasetError),
    ],
)
def test_raises_when_landing_directory_has_no_valid_sources(
    spark, tmp_path, files, error
):
    (tmp_path / "landing").mkdir()
    with pytest.raises(error):
        extract(spark, write_files(tmp_path / "landing", files), str(tmp_path / "raw"))


def test_remote_directory_must_differ_from_raw_directory(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        extract(
            spark,
            str(tmp_path / "landing"),
            str(tmp_path / "raw"),
            (tmp_path / "raw").as_uri(),
        )


def test_every_record_is_accepted_or_rejected_once(spark, data_dir):
    expected = [
        dict(
            source=parsed_file.source,
            accepted_rows=len(parsed_file.records) - len(parsed_file.too_long),
            padded_rows=sum(
                len(record) < len(parsed_file.header) for record in parsed_file.records
            ),
            overlong_rows=len(parsed_file.too_long),
            unclosed_rows=int(parsed_file.cut_off),
        )
        for parsed_file in plain_csv.parse_source_files(
            plain_csv.read_landing_files(data_dir)
        ).values()
        if parsed_file.header is not None
    ]
    assert_same_rows(csv_reject_split(spark, data_dir), expected)


def test_quarantined_records_preserve_raw_text(spark, tmp_path):
    landing = write_files(
        tmp_path / "landing", {"a.csv": b'id,name\n1,a\n2,b,\n3\n4,"d\ne'}
    )
    rescue(spark, landing, str(tmp_path / "accepted"), str(tmp_path / "quarantine"))
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "accepted")), "id"
    ) == [1, 3]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [
            dict(source="a", record_no=2, reason="too_many_fields", text="2,b,"),
            dict(source="a", record_no=4, reason="unclosed_quote", text='4,"d\ne'),
        ],
    )
