"""End-to-end tests for pipeline runs, from landing files to published tables."""

from collections import Counter
from dataclasses import replace

import pytest

from catalogflow.errors import ConfigurationError, SchemaError, ValidationError
from catalogflow.plans import daily
from catalogflow.plans.daily import Lake, daily_etl_run, run_daily, count_zone_rows
from catalogflow.plans.model import StarSchema
from catalogflow.plans.sql import CLEAN_CATALOG_SQL, MODEL_STAR_SCHEMA_SQL
from catalogflow.plans.transform import transform
from catalogflow.plans.warehouse import build_warehouse, landing_to_star_schema
from catalogflow.storage.datasets import dataset_path, read_latest_dataset
from catalogflow.storage.raw_zone import RawZone
from tests import plain_csv
from tests.awkward import (
    to_csv_bytes,
    make_file_rows,
    make_product,
    write_rows,
    write_tables,
)
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    get_file_mtimes,
    run_duckdb_query,
    write_files,
)

VALID_CSV = to_csv_bytes(
    [
        make_product(id=1),
        make_product(id=1),
        make_product(id=2),
        make_product(id=3, rating=None),
    ]
)
REJECTED_CSV = to_csv_bytes([make_product(id=8), make_product(id=9, price=-1.0)])


def make_lake(base_dir, **sources):
    landing_dir = write_files(
        base_dir / "landing",
        {f"{name}.csv": content for name, content in sources.items()},
    )
    return Lake(landing_dir, str(base_dir / "lake"), str(base_dir / "target"))


def count_calls(monkeypatch, fail_once=()):
    calls = Counter()
    for name, stage in daily.STAGES.items():

        def count_and_run(spark, lake, name=name, stage=stage):
            calls[name] += 1
            if name in fail_once and calls[name] == 1:
                raise OSError("the store is away for a moment")
            stage(spark, lake)

        monkeypatch.setitem(daily.STAGES, name, count_and_run)
    return calls


def test_publishes_latest_source_by_dataset_name(spark, data_dir, tmp_path):
    loaded_files = [
        parsed
        for parsed in plain_csv.parse_source_files(
            plain_csv.read_landing_files(data_dir)
        ).values()
        if parsed.loaded
    ]
    latest = max(loaded_files, key=lambda parsed: f"raw_{parsed.source}.parquet")
    expected = run_duckdb_query(
        write_tables(tmp_path, catalog_raw=latest.rows()), CLEAN_CATALOG_SQL
    )
    assert expected
    assert_same_rows(
        daily_etl_run(spark, data_dir),
        [{**row, "source": latest.source} for row in expected],
    )


@pytest.mark.parametrize(
    "refused",
    [REJECTED_CSV, VALID_CSV.replace(b",options,", b",liked,")],
    ids=["check", "header"],
)
def test_rejected_source_publishes_no_rows(spark, tmp_path, refused):
    data_dir = write_tables(
        tmp_path, landing_files=make_file_rows({"a.csv": VALID_CSV, "b.csv": refused})
    )
    assert daily_etl_run(spark, data_dir).count() == 0


def test_missing_required_column_leaves_published_data_unchanged(spark, tmp_path):
    lake = make_lake(tmp_path, site=VALID_CSV)
    run_daily(spark, lake)
    mtimes_before = get_file_mtimes(lake.processed), get_file_mtimes(lake.target)
    with pytest.raises(SchemaError, match="needs: price"):
        run_daily(
            spark,
            make_lake(tmp_path, site=VALID_CSV.replace(b",price,", b",Price,")),
            retry_delay=0,
        )
    assert (
        get_file_mtimes(lake.processed),
        get_file_mtimes(lake.target),
    ) == mtimes_before


def test_publishes_source_with_extra_and_already_renamed_columns(spark, tmp_path):
    header = "brand,category,name,size,rating,number_of_reviews,liked,currentPrice,value_price,market"
    lake = make_lake(
        tmp_path, outlet=f"{header}\nA,B,C,5 ml,4,10,40,8,10,north\n".encode()
    )
    run_daily(spark, replace(lake, remote=str(tmp_path / "remote")))
    (row,) = read_latest_dataset(spark, lake.target).rows.collect()
    assert (row.market, row.id, row.discount_percentage, row.review_density) == (
        "north",
        None,
        20.0,
        0.25,
    )
    assert collect_sorted_column(
        RawZone(spark, str(tmp_path / "remote")).latest().rows, "market"
    ) == ["north"]


@pytest.mark.parametrize("remote", ["{folder}/file/raw", "unknown://store/raw"])
def test_optional_remote_copy_failure_does_not_fail_stages(
    spark, tmp_path, caplog, remote
):
    lake = replace(
        make_lake(tmp_path, a=VALID_CSV),
        remote=remote.format(folder=write_files(tmp_path, {"file": b""})),
    )
    assert run_daily(spark, lake, retry_delay=0) == ["extract", "transform", "load"]
    assert transform(spark, lake.raw, lake.processed, lake.remote).rows.count() == 3
    assert (
        "Could not copy the raw datasets" in caplog.text
        and "Could not copy processed_raw_a" in caplog.text
    )


def test_failed_stage_is_retried_once(spark, tmp_path, monkeypatch):
    calls = count_calls(monkeypatch, fail_once=["transform"])
    assert run_daily(spark, make_lake(tmp_path, a=VALID_CSV), retry_delay=0) == [
        "extract",
        "transform",
        "load",
    ]
    assert calls == dict(extract=1, transform=2, load=1)


def test_run_aborts_when_stage_fails_twice(spark, tmp_path, monkeypatch):
    calls = count_calls(monkeypatch)
    lake = make_lake(tmp_path, a=REJECTED_CSV)
    with pytest.raises(ValidationError):
        run_daily(spark, lake, retry_delay=0)
    assert calls == dict(extract=1, transform=2)
    assert not get_file_mtimes(lake.processed) and not get_file_mtimes(lake.target)


def test_restarted_run_skips_completed_stages(spark, tmp_path):
    lake = make_lake(tmp_path, a=REJECTED_CSV, b=VALID_CSV)
    run_daily(spark, lake, ["extract"], run_id="monday")
    raw_mtimes = get_file_mtimes(lake.raw)
    write_rows(
        dataset_path(lake.processed, "processed_raw_b.parquet") + "/half.parquet",
        [make_product(id=99)],
    )
    assert run_daily(spark, lake, run_id="monday") == ["transform", "load"]
    assert get_file_mtimes(lake.raw) == raw_mtimes
    assert sorted(map(tuple, count_zone_rows(spark, lake).collect())) == [
        ("processed", "b", 3, 2),
        ("published", "b", 3, 2),
        ("raw", "a", 2, 2),
        ("raw", "b", 4, 3),
    ]
    assert run_daily(spark, lake, run_id="monday") == []
    assert run_daily(spark, lake, ["load", "model"], run_id="tuesday") == [
        "model",
        "load",
    ]


@pytest.mark.parametrize(
    "stages, target", [(["extrakt"], "somewhere"), (["extract", "load"], None)]
)
def test_misconfigured_run_fails_fast(spark, tmp_path, stages, target):
    with pytest.raises(ConfigurationError):
        run_daily(spark, Lake(str(tmp_path), str(tmp_path), target), stages)


def test_star_schema_combines_all_accepted_sources(spark, data_dir, tmp_path):
    def is_invalid(row):
        is_complete = None not in (
            row["brand"],
            row["category"],
            row["price"],
            row["rating"],
        )
        return is_complete and (
            not 0 <= row["rating"] <= 5
            or min(row["price"], row["value_price"] or 0) < 0
        )

    rows = plain_csv.raw_rows(plain_csv.read_landing_files(data_dir))
    rejected_sources = {row["source"] for row in rows if is_invalid(row)}
    accepted_dir = write_tables(
        tmp_path,
        catalog_raw=[row for row in rows if row["source"] not in rejected_sources],
    )
    summary_sql = f"""
        SELECT product_id, count(*) AS fact_rows, avg(rating) AS avg_rating, max(number_of_reviews) AS max_reviews,
               product_name, currentPrice, brand_name, category_name
        FROM ({MODEL_STAR_SCHEMA_SQL}) GROUP BY ALL"""
    assert_same_rows(
        landing_to_star_schema(spark, data_dir),
        run_duckdb_query(accepted_dir, summary_sql),
    )


def test_warehouse_reports_rejected_sources_and_publishes_accepted_sources(
    spark, tmp_path
):
    lake = make_lake(tmp_path, a=VALID_CSV, b=REJECTED_CSV)
    assert collect_sorted_column(
        build_warehouse(spark, lake).fact_reviews, "product_id"
    ) == [1, 1, 2]
    assert collect_sorted_column(
        spark.read.parquet(f"{lake.root}/all_sources/refused"), "source"
    ) == ["b"]
    assert all(
        (tmp_path / "target" / table / "_SUCCESS").exists()
        for table in StarSchema._fields
    )
