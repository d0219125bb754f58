"""Tests for input selection, validation and overwrite behavior in transform, model, load and backfill."""

import logging

import pytest

from catalogflow.errors import ConfigurationError, NoDatasetError, ValidationError
from catalogflow.operators.cleaning import clean
from catalogflow.plans import backfill as backfill_module
from catalogflow.plans.backfill import backfill
from catalogflow.plans.load import load
from catalogflow.plans.model import StarSchema, model
from catalogflow.plans.transform import transform, transform_latest_snapshot
from catalogflow.storage.datasets import (
    Dataset,
    dataset_path,
    read_latest_dataset,
    list_datasets,
    overwrite,
    publish,
)
from tests.awkward import make_product, make_capture, write_rows, write_tables
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    get_file_mtimes,
    create_df,
    write_files,
)


@pytest.fixture
def zones(tmp_path):
    return [str(tmp_path / name) for name in ("raw", "processed", "remote")]


def test_transform_reads_only_lexicographically_last_dataset(spark, zones, caplog):
    raw, processed, remote = zones
    write_rows(
        f"{raw}/raw_9.parquet",
        [make_product(id=9), make_product(id=None), make_product(id=8, brand=None)],
    )
    write_files(raw, {"raw_10.parquet": b"newer, but unreadable"})
    with caplog.at_level(logging.INFO, "catalogflow"):
        dataset = transform(spark, raw, processed, remote)
    assert dataset.name == "processed_raw_9.parquet"
    assert collect_sorted_column(dataset.rows, "id") == [None, 9]
    assert_same_rows(read_latest_dataset(spark, remote).rows, dataset.rows)
    assert "value_price: double" in caplog.text


def test_rejected_export_preserves_previous_output(spark, zones):
    raw, processed, remote = zones
    write_rows(f"{raw}/raw_a.parquet", [make_product(value_price=float("nan"))])
    transform(spark, raw, processed, remote)
    mtimes_before = get_file_mtimes(processed), get_file_mtimes(remote)
    write_rows(
        f"{raw}/raw_a.parquet", [*[make_product()] * 6000, make_product(rating=7.0)]
    )
    with pytest.raises(ValidationError, match="between on rating") as exc_info:
        transform(spark, raw, processed, remote)
    assert [check.unexpected_count for check in exc_info.value.report] == [
        0,
        0,
        1,
        0,
        0,
        0,
    ]
    assert (get_file_mtimes(processed), get_file_mtimes(remote)) == mtimes_before


def test_rejected_latest_snapshot_returns_no_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, catalog_snapshots=[make_capture(0), make_capture(24, price=-1.0)]
    )
    assert transform_latest_snapshot(spark, data_dir).count() == 0


@pytest.mark.parametrize("stage", [transform, model, load])
def test_stage_fails_without_input(spark, zones, stage):
    with pytest.raises(NoDatasetError, match="no finished dataset"):
        stage(spark, zones[0], zones[1])


def test_read_latest_dataset_skips_incomplete_and_hidden_entries(spark, tmp_path):
    for name in ("A", "B", "C", "_temporary", ".trash"):
        write_rows(tmp_path / name / "part.parquet", [make_product(name=name)])
    markers = {f"{name}/_SUCCESS": b"" for name in ("B", "A", "_temporary", ".trash")}
    write_files(tmp_path, markers | {"notes.txt": b"-"})
    latest = read_latest_dataset(spark, str(tmp_path))
    assert (latest.name, collect_sorted_column(latest.rows, "name")) == ("B", ["B"])
    assert [path.rsplit("/", 2)[1] for path in latest.rows.inputFiles()] == ["B"]


def test_new_dataset_supersedes_externally_written_dataset(spark, tmp_path):
    write_rows(tmp_path / "processed_a.parquet", [make_product(id=99)])
    overwrite(spark.range(1), dataset_path(str(tmp_path), "processed_a.parquet"))
    assert collect_sorted_column(
        read_latest_dataset(spark, str(tmp_path)).rows, "id"
    ) == [0]


@pytest.mark.parametrize("name", ["../outside", "a/b=c", "50%25 *[é]{x}?", "a+b c"])
def test_dataset_path_with_special_characters_stays_inside_zone(spark, tmp_path, name):
    overwrite(spark.range(3), dataset_path(str(tmp_path / "zone"), name))
    latest = read_latest_dataset(spark, str(tmp_path / "zone"))
    assert (latest.name, latest.rows.count()) == (name, 3)
    assert [entry.name for entry in tmp_path.iterdir()] == ["zone"]


def test_model_overwrites_all_four_tables(spark, zones):
    _, processed, output_dir = zones
    overwrite(
        clean(create_df(spark, [make_product(id=1, brand="Old"), make_product(id=2)])),
        dataset_path(processed, "a"),
    )
    model(spark, processed, output_dir)
    overwrite(
        clean(create_df(spark, [make_product(id=3, brand="New")])),
        dataset_path(processed, "b"),
    )
    model(spark, processed, output_dir)
    star_schema = StarSchema(
        *(spark.read.parquet(f"{output_dir}/{table}") for table in StarSchema._fields)
    )
    assert [table.count() for table in star_schema] == [1, 1, 1, 1]
    assert collect_sorted_column(
        star_schema.with_products(star_schema.fact_reviews), "brand_name"
    ) == ["new"]


def test_failed_star_schema_write_preserves_previous_tables(spark, tmp_path):
    star_schema = StarSchema.of(clean(create_df(spark, [make_product()])))
    failing_star_schema = star_schema._replace(
        dim_product=spark.range(1).filter(
            "assert_true(id < 0, 'the store is away') IS NULL"
        )
    )
    with pytest.raises(Exception, match="the store is away"):
        failing_star_schema.store(str(tmp_path))
    assert not list(tmp_path.glob("*/_SUCCESS"))
    star_schema.store(str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="the store is away"):
        failing_star_schema.store(str(tmp_path))
    assert (
        len(list(tmp_path.glob("*/_SUCCESS"))) == 4
        and get_file_mtimes(tmp_path) == mtimes_before
    )


@pytest.mark.parametrize("column", ["id", "Dataset"])
def test_failed_publish_preserves_previous_copy(spark, zones, column):
    def publish_and_collect(df):
        return collect_sorted_column(
            publish(Dataset("50% a/b", df.toDF(column)), processed, remote).rows, column
        )

    _, processed, remote = zones
    publish_and_collect(spark.range(3))
    with pytest.raises(Exception, match="stopped halfway"):
        publish_and_collect(
            spark.range(50).filter("assert_true(id < 49, 'stopped halfway') IS NULL")
        )
    assert collect_sorted_column(read_latest_dataset(spark, remote).rows, column) == [
        0,
        1,
        2,
    ]
    assert (
        publish_and_collect(spark.range(1))
        == collect_sorted_column(read_latest_dataset(spark, remote).rows, column)
        == [0]
    )
    assert (
        publish_and_collect(spark.range(0))
        == collect_sorted_column(read_latest_dataset(spark, remote).rows, column)
        == []
    )


def test_load_is_idempotent_and_preserves_source(spark, zones):
    _, processed, remote = zones
    overwrite(spark.range(100, numPartitions=5), dataset_path(processed, "a"))
    source_mtimes = get_file_mtimes(processed)
    load(spark, processed, remote)
    assert collect_sorted_column(load(spark, processed, remote).rows, "id") == list(
        range(100)
    )
    assert get_file_mtimes(processed) == source_mtimes
    remote_mtimes = get_file_mtimes(remote)
    assert remote_mtimes[f"{remote}/dataset=a/_SUCCESS"] >= max(
        mtime for path, mtime in remote_mtimes.items() if path.endswith(".parquet")
    )


@pytest.mark.parametrize(
    "target", [None, "", "{processed}", "file://{processed}/", "{processed}/dataset=a"]
)
def test_load_requires_target_outside_source(spark, zones, target):
    processed = zones[1]
    overwrite(spark.range(1), dataset_path(processed, "a"))
    with pytest.raises(ConfigurationError):
        load(spark, processed, target and target.format(processed=processed))


def test_load_rejects_dataset_without_parquet_files(spark, zones):
    with pytest.raises(NoDatasetError, match="no Parquet file"):
        load(spark, write_files(zones[1], {"a/_SUCCESS": b""}), zones[2])


def test_interrupted_backfill_resumes_without_rewriting(spark, zones, monkeypatch):
    processed = zones[1]
    rows = [
        make_capture(0),
        make_capture(24, rating=9.0),
        make_capture(48, brand=None),
        make_capture(72),
    ]
    snapshots_df = create_df(spark, rows, "catalog_snapshots")
    original_overwrite = backfill_module.overwrite_datasets

    def write_then_interrupt(*args):
        original_overwrite(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill_module, "overwrite_datasets", write_then_interrupt)
        backfill(snapshots_df, processed, per_write=1)
    completed_mtimes = get_file_mtimes(
        dataset_path(processed, "processed_site_2024-03-01")
    )
    write_rows(
        dataset_path(processed, "processed_site_2024-03-04") + "/left-over.parquet",
        [make_product(id=99)],
    )

    assert collect_sorted_column(
        backfill(snapshots_df, processed), "failed_checks"
    ) == [0, 0, 0, 1]
    assert (
        completed_mtimes
        and get_file_mtimes(dataset_path(processed, "processed_site_2024-03-01"))
        == completed_mtimes
    )
    paths = list_datasets(spark, processed)
    ids_by_day = {
        name[-2:]: collect_sorted_column(spark.read.parquet(path), "id")
        for name, path in paths.items()
    }
    assert ids_by_day == {"01": [1], "03": [], "04": [1]}


def test_subsequent_backfill_preserves_previous_check_results(spark, zones):
    for rows in ([make_capture(0), make_capture(24, rating=9.0)], [make_capture(48)]):
        backfill(create_df(spark, rows, "catalog_snapshots"), zones[1])
    check_results = spark.read.parquet(f"{zones[1]}/_checked/snapshots").collect()
    assert {row.snapshot[-2:]: row.failed_checks for row in check_results} == {
        "01": 0,
        "02": 1,
        "03": 0,
    }
