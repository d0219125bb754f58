"""Tests for schema evolution as new sources are appended to the catalog table."""

import re

import pytest

from catalogflow.plans import evolve
from catalogflow.plans.evolve import EvolvingCatalog, evolve_catalog_schema
from catalogflow.plans.sql import CLEAN_CATALOG_SQL
from catalogflow.schemas import (
    CLEAN_COLUMNS,
    DERIVED_FROM,
    CLEANING_INPUT_COLUMNS,
    RAW_CATALOG,
    raw_name,
)
from catalogflow.storage.datasets import overwrite
from catalogflow.storage.scratch import pin
from tests import plain_csv
from tests.awkward import write_tables
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    run_duckdb_query,
    read_table_rows,
    write_files,
)

HEADER = "id,brand,category,name,size,rating,number_of_reviews,love,price,value_price"


def delivery(product_id, header=HEADER, extra_fields="", rating=4):
    return (
        f"{header}\n{product_id},A,B,C,5 ml,{rating},1,2,8,10{extra_fields}\n".encode()
    )


def test_column_stats_match_reference_implementation(spark, data_dir, tmp_path):
    sources, accepted_sources, rows = (
        plain_csv.parse_source_files(plain_csv.read_landing_files(data_dir)),
        [],
        [],
    )
    mtimes = {
        row["file_path"]: row["modified_at"]
        for row in read_table_rows(data_dir, "landing_files")
    }
    for source in (
        sources[path]
        for path in sorted(
            sources, key=lambda path: (mtimes[path], sources[path].source)
        )
    ):
        if source.loaded and set(map(raw_name, CLEANING_INPUT_COLUMNS)) <= set(
            source.header
        ):
            source_rows = source.rows()
            for name in set(source.header) - set(RAW_CATALOG.names):
                source_rows = [
                    row | {name: cell}
                    for row, cell in zip(
                        source_rows, source.cells(source.header.index(name))
                    )
                ]
            source_rows = [
                row
                for row in source_rows
                if None
                not in (row["brand"], row["category"], row["price"], row["rating"])
            ]
            if all(
                0 <= row["rating"] <= 5
                and min(row["price"], row["value_price"] or 0) >= 0
                for row in source_rows
            ):
                accepted_sources.append(source)
                rows += source_rows

    def compute_column_stats(name, table_rows):
        source_names = [
            source.source
            for source in accepted_sources
            if name in DERIVED_FROM or raw_name(name) in source.header
        ]
        non_null_count = sum(row.get(name) is not None for row in table_rows)
        lineage = dict(
            source_count=len(source_names), first_source=next(iter(source_names), None)
        )
        counts = dict(filled_rows=non_null_count, null_rows=len(rows) - non_null_count)
        return dict(column_name=name, is_extra=table_rows is rows, **lineage, **counts)

    cleaned_rows = run_duckdb_query(
        write_tables(tmp_path, catalog_raw=rows), CLEAN_CATALOG_SQL
    )
    extra_columns = {
        name for source in accepted_sources for name in source.header
    } - set(RAW_CATALOG.names)
    expected = [compute_column_stats(name, cleaned_rows) for name in CLEAN_COLUMNS] + [
        compute_column_stats(name, rows) for name in extra_columns
    ]
    assert_same_rows(evolve_catalog_schema(spark, data_dir), expected)


def test_only_accepted_sources_add_rows_and_columns(spark, tmp_path):
    table = EvolvingCatalog(spark, str(tmp_path / "table"))
    landing = tmp_path / "landing"
    table.append(
        write_files(
            landing,
            {
                "a.csv": delivery(1),
                "b.csv": delivery(2, f"{HEADER},lost", ",x", rating=9),
            },
        )
    )
    second_batch = {
        "c.csv": delivery(
            3, f"{HEADER.replace('love', 'liked')},sales.area", ", north "
        ),
        "d.csv": delivery(4, HEADER.replace(",price", ",Price")),
        "e.csv": delivery(5, f"{HEADER},liked", ",3"),
        "f.csv": f"{HEADER},note\n".encode(),
    }
    table.append(write_files(landing, second_batch))
    mtimes_before = get_file_mtimes(table.path)
    table.append(str(landing))
    assert get_file_mtimes(table.path) == mtimes_before
    assert table.read().columns == ["source", *CLEAN_COLUMNS, "sales.area", "note"]
    assert sorted(table.read().select("id", "liked", "`sales.area`").collect()) == [
        (1, 2, None),
        (3, 2, " north "),
    ]
    assert {
        row.source: row.refused_for
        for row in table.sources().collect()
        if row.refused_for
    } == {
        "b": ["between on rating"],
        "d": ["no price"],
        "e": ["both love and liked"],
    }
    table.append(write_files(landing, {"a.csv": delivery(1), "d.csv": delivery(4)}))
    assert sorted(row.id for row in table.read().collect()) == [1, 3, 4]


def test_irregular_records_preserve_extra_column_values(spark, tmp_path):
    # Synthetic data: duplicate, short and incomplete records, with duplicate column names in the header.
    product_fields = "A,B,C,5 ml,4,1,2,8,10"
    duplicate_records = [f'1,{product_fields},"x, ""y""",second,7'] * 2
    irregular_records = [
        f",{product_fields},NA,second",
        f"2,{product_fields}",
        "3,,B,C,5 ml,4,1,2,8,10,x",
        "4,A,B,C,5 ml,9,1,2,free,10,x",
    ]
    files = {
        "a.csv": "\n".join(
            [f"{HEADER},Note,note,id", *duplicate_records, *irregular_records]
        ).encode(),
        "b.csv": delivery(5, f"{HEADER},,extra_columns,NOTE", ",nameless,own, z "),
        "c.csv": delivery(6),
        "d.csv": b"",
    }
    table = EvolvingCatalog(spark, str(tmp_path / "table"))
    table.append(write_files(tmp_path / "landing", files))

    stored_df = table.read()
    assert stored_df.columns == ["source", *CLEAN_COLUMNS, "Note", "extra_columns"]
    assert stored_df.select("id", "Note", "extra_columns").orderBy("id").collect() == [
        (None, None, None),
        (1, 'x, "y"', None),
        (1, 'x, "y"', None),
        (2, None, None),
        (5, " z ", "own"),
        (6, None, None),
    ]


def test_filter_conditions_do_not_reparse_records(spark, tmp_path, monkeypatch):
    def spy_overwrite(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return overwrite(df, *args, **kwargs)

    plans = []
    split_expr = "regexp_extract_all(concat(,, text"
    monkeypatch.setattr(evolve, "overwrite", spy_overwrite)
    EvolvingCatalog(spark, str(tmp_path / "table")).append(
        write_files(tmp_path / "landing", {"a.csv": delivery(1)})
    )
    assert any(split_expr in plan for plan in plans)
    assert (
        sum(
            condition.count(split_expr)
            for plan in plans
            for condition in re.findall("Condition : (.*)", plan)
        )
        == 0
    )


def test_previous_validation_results_are_read_once_and_new_results_are_not_materialized(
    spark, tmp_path, monkeypatch
):
    def spy_pin(df):
        pin_calls.append((df.columns, get_physical_plan(df)))
        return pin(df)

    table = EvolvingCatalog(spark, str(tmp_path / "table"))
    landing = tmp_path / "landing"
    pin_calls = []
    table.append(write_files(landing, {"a.csv": delivery(1)}))
    monkeypatch.setattr(evolve, "pin", spy_pin)
    table.append(write_files(landing, {"b.csv": delivery(2)}))
    assert sum(plan.count("/sources/batch-0") for _, plan in pin_calls) == 1
    assert not any("refused_for" in columns for columns, _ in pin_calls)


def test_sources_are_committed_only_after_rows_are_written(
    spark, tmp_path, monkeypatch
):
    def fail_on_rows_write(df, path, **kwargs):
        if path.endswith("/rows/batch-0"):
            raise OSError("the store is away")
        return overwrite(df, path, **kwargs)

    table = EvolvingCatalog(spark, str(tmp_path / "table"))
    landing = write_files(
        tmp_path / "landing", {"a.csv": delivery(1, f"{HEADER},note", ",x")}
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the store is away"
    ):
        patch.setattr(evolve, "overwrite", fail_on_rows_write)
        table.append(landing)
    assert table.sources().isEmpty()
    table.append(landing)
    assert table.read().select("id", "note").collect() == [(1, "x")]
