"""Tests for reading CSV files from the landing zone. The malformed files are synthetic."""

import random
from operator import attrgetter

import pytest
from pyspark.sql.functions import length, spark_partition_id

from catalogflow.errors import NoSourceError
from catalogflow.plans.steps import csv_scan
from catalogflow.schemas import RAW_CATALOG
from catalogflow.sources import large_files, reports
from catalogflow.sources.landing import (
    SUFFICIENT_PARTITIONS_PER_CORE,
    Landing,
    parse_catalog_rows,
    list_landed_files,
)
from tests import plain_csv
from tests.awkward import (
    make_edge_case_files,
    to_csv_bytes,
    make_file_rows,
    make_product,
)
from tests.helpers import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    write_files,
)

REQUIRED_COLUMNS = "id brand category name size rating number_of_reviews love price value_price".split()


def make_fuzzed_files(count, pieces=40):
    """Generate files of random CSV delimiters, quotes and values, with a wide header or no header."""
    rng = random.Random(3)
    tokens = [
        b'"',
        b'""',
        b',"',
        b'",',
        b",",
        b"\n",
        b"\n",
        b"\r\n",
        b'"\n',
        b"a",
        b"7",
        b" ",
        "é".encode(),
        b"NA",
    ]
    header = (
        ",".join(
            ["name", "brand", "details", "size", "id", "URL", "options", "category"]
        ).encode()
        + b"\n"
    )
    return {
        f"file{i}.csv": rng.choice([b"\n", *[header] * 5])
        + b"".join(rng.choices(tokens, k=rng.randrange(pieces)))
        + rng.choice([b"", b"", b"\xe9"])
        for i in range(count)
    }


def assert_matches_reference_parser(landing, files):
    assert_same_rows(landing.profile().drop("source"), plain_csv.profile(files))
    assert_same_rows(
        parse_catalog_rows(landing.loaded().records()).drop("extra_columns"),
        plain_csv.parse_numbered_rows(files),
    )


def test_scan_returns_typed_records_from_valid_sources(spark, data_dir):
    expected = plain_csv.parse_numbered_rows(plain_csv.read_landing_files(data_dir))
    assert_same_rows(csv_scan(spark, data_dir).drop("extra_columns"), expected)


def test_profile_includes_every_file(spark, data_dir):
    expected = plain_csv.profile(plain_csv.read_landing_files(data_dir))
    for row in expected:
        del row["flaw"]
    assert_same_rows(reports.source_profile(spark, data_dir), expected)


def test_preview_shows_the_first_three_records(spark, data_dir):
    preview_df = reports.source_preview(spark, data_dir)
    rows = plain_csv.parse_numbered_rows(plain_csv.read_landing_files(data_dir))
    assert preview_df.columns == [
        "source",
        "record_no",
        "id",
        "brand",
        "category",
        "name",
        "price",
    ]
    assert_same_rows(
        preview_df,
        [
            {name: row[name] for name in preview_df.columns}
            for row in rows
            if row["record_no"] <= 3
        ],
    )


def test_types_are_inferred_from_all_values(spark, data_dir):
    def infer_type(values):
        non_null_values = [value for value in values if value is not None]
        for data_type, values_to_check in (
            ("long", values),
            ("double", non_null_values),
            ("boolean", non_null_values),
        ):
            if values and all(
                plain_csv.cast_cell(value, data_type) is not None
                for value in values_to_check
            ):
                return data_type
        return "string"

    expected = [
        dict(source=parsed_file.source, position=index + 1, column_name=name)
        | dict(
            inferred_type=infer_type(parsed_file.cells(index)),
            null_count=parsed_file.cells(index).count(None),
        )
        for parsed_file in plain_csv.parse_source_files(
            plain_csv.read_landing_files(data_dir)
        ).values()
        if parsed_file.loaded
        for index, name in enumerate(parsed_file.header)
    ]
    assert_same_rows(reports.source_schema_report(spark, data_dir), expected)


def test_schema_drift_reports_every_mismatched_header(spark, data_dir):
    schema_columns, expected = RAW_CATALOG.names, []
    for parsed_file in plain_csv.parse_source_files(
        plain_csv.read_landing_files(data_dir)
    ).values():
        if parsed_file.header not in (None, schema_columns):
            positions = [
                parsed_file.header.index(name)
                for name in schema_columns
                if name in parsed_file.header
            ]
            expected.append(
                dict(
                    source=parsed_file.source,
                    missing_columns=",".join(
                        name
                        for name in schema_columns
                        if name not in parsed_file.header
                    ),
                    extra_columns=",".join(
                        name
                        for name in parsed_file.header
                        if name not in schema_columns
                    ),
                    reordered=positions != sorted(positions),
                    lacks_required=not set(REQUIRED_COLUMNS) <= set(parsed_file.header),
                )
            )
    assert_same_rows(reports.source_schema_drift(spark, data_dir), expected)


def test_reports_duplicate_sources(spark, data_dir):
    first_source_by_content, expected = {}, []
    for parsed_file in sorted(
        plain_csv.parse_source_files(plain_csv.read_landing_files(data_dir)).values(),
        key=attrgetter("source"),
    ):
        if parsed_file.loaded and parsed_file.records:
            first_source = first_source_by_content.setdefault(
                repr((parsed_file.header, parsed_file.records)), parsed_file.source
            )
            if first_source != parsed_file.source:
                expected.append(
                    dict(
                        source=parsed_file.source,
                        repeats=first_source,
                        row_count=len(parsed_file.records),
                    )
                )
    assert expected
    assert_same_rows(reports.duplicate_deliveries(spark, data_dir), expected)


def test_duplicate_detection_ignores_encoding_but_not_row_order(spark):
    rows = [make_product(id=1), make_product(id=2)]
    files = {
        "a.csv": to_csv_bytes(rows),
        "b.csv": to_csv_bytes(rows, encoding="latin-1", lineterminator="\n\n"),
        "c.csv": to_csv_bytes(rows[::-1]),
    }
    duplicates_df = reports.resent_sources(
        Landing.from_table(create_df(spark, make_file_rows(files), "landing_files"))
    )
    assert_same_rows(duplicates_df, [dict(source="b", repeats="a", row_count=2)])


def test_parsing_fuzzed_input_matches_csv_module(spark):
    files = make_fuzzed_files(1500)
    assert_matches_reference_parser(
        Landing.from_table(create_df(spark, make_file_rows(files), "landing_files")),
        files,
    )


def test_directory_read_matches_reference_parser_without_shuffle(spark, tmp_path):
    files = make_edge_case_files(random.Random(1))
    landing = Landing.open(spark, write_files(tmp_path / "landing zone [1] 5%", files))
    assert_matches_reference_parser(landing, files)
    assert "Exchange" not in get_physical_plan(
        parse_catalog_rows(landing.loaded().records())
    )


def read_as_large_files(spark, landing_dir, files):
    return Landing.of(
        list_landed_files(spark, write_files(landing_dir, files)),
        str(landing_dir),
        largest_whole=0,
    )


@pytest.mark.parametrize("block_bytes", [7, 60])
def test_large_files_can_be_split_inside_quoted_fields(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(large_files, "BLOCK_BYTES", block_bytes)
    files = {
        **make_edge_case_files(random.Random(1)),
        **make_fuzzed_files(200, pieces=60),
        "only marked.csv": b"\xef\xbb\xbf",
    }
    assert_matches_reference_parser(read_as_large_files(spark, tmp_path, files), files)


def test_blocks_after_unclosed_quote_are_not_concatenated(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(large_files, "BLOCK_BYTES", 1000)
    files = {"open.csv": b'id,name\n1,a\n2,"b\n' + b"3,c\n" * 50_000}
    landing = read_as_large_files(spark, tmp_path, files)
    assert_matches_reference_parser(landing, files)
    records = (
        landing.records().select("record_no", "fault", length("text") < 1100).collect()
    )
    assert sorted(records) == [(1, None, True), (2, "unclosed_quote", True)]


def test_large_file_in_landing_table_is_parsed_by_multiple_tasks(spark):
    files = {"big.csv": to_csv_bytes(make_product(id=i) for i in range(9000))}
    records_df = Landing.from_table(
        create_df(spark, make_file_rows(files), "landing_files")
    ).records()
    assert records_df.select(spark_partition_id()).distinct().count() > 1


def test_only_large_files_are_repartitioned_when_table_has_enough_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("catalogflow.sources.landing.LARGEST_UNSPREAD_FILE", 5000)
    files = make_edge_case_files(random.Random(1))
    num_partitions = (
        SUFFICIENT_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    landing = Landing.from_table(
        create_df(spark, make_file_rows(files), "landing_files").repartition(
            num_partitions
        )
    )
    assert landing.spread_above == 5000
    assert_matches_reference_parser(landing, files)


def test_multi_megabyte_field_is_not_truncated(spark):
    details = 'a "quoted", long\nline ' * 100_000
    files = {"a.csv": to_csv_bytes([make_product(details=details)])}
    landing = Landing.from_table(
        create_df(spark, make_file_rows(files), "landing_files")
    )
    assert parse_catalog_rows(landing.loaded().records()).first().details == details


def test_preserves_unknown_and_duplicate_columns(spark):
    files = {"a.csv": b"note,id,id\nfragile,1,2\nNA,3\n"}
    parsed_df = parse_catalog_rows(
        Landing.from_table(
            create_df(spark, make_file_rows(files), "landing_files")
        ).records()
    )
    assert {row["id"]: row["extra_columns"] for row in collect_rows(parsed_df)} == {
        1: [dict(name="note", value="fragile"), dict(name="id", value="2")],
        3: [dict(name="note", value=None), dict(name="id", value=None)],
    }


def test_missing_directory_error_includes_path(spark, tmp_path):
    with pytest.raises(NoSourceError, match="nowhere"):
        Landing.open(spark, str(tmp_path / "nowhere"))
