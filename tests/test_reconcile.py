"""Tests for reconciling processed datasets with their remote copies and repairing mismatches."""

import math
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from catalogflow.plans.reconcile import reconcile
from catalogflow.session import settings
from catalogflow.storage.datasets import Dataset, dataset_path, overwrite, publish
from tests.helpers import get_file_mtimes, count_spark_jobs, make_write_probe_df

ROWS = [("a", None, math.nan), ("a", None, math.nan), (None, "b", 1.0)]


def store_ids(zone, ids_by_dataset):
    for name, ids in ids_by_dataset.items():
        dataset_dir = Path(dataset_path(str(zone), name))
        dataset_dir.mkdir(parents=True)
        with open(dataset_dir / "part-0.parquet", "wb") as file:
            pq.write_table(pa.table({"id": pa.array(ids, pa.int64())}), file)
        (dataset_dir / "_SUCCESS").touch()
    return str(zone)


def test_republishes_only_mismatched_or_missing_copies(spark, tmp_path):
    def write_dataset(rows, zone, name):
        df = spark.createDataFrame(
            rows, "first string, second string, price double"
        ).coalesce(2)
        overwrite(
            df, dataset_path(zone, name), mark=(zone, name) != (remote, "unmarked")
        )

    processed = str(tmp_path / "processed")
    remote = str(tmp_path / "remote")
    altered_rows = [*ROWS[:2], ("b", None, 1.0)]
    remote_datasets = dict(
        equal=ROWS[::-1],
        short=ROWS[1:],
        doubled=ROWS * 2,
        altered=altered_rows,
        unmarked=ROWS,
    )
    for name in (*remote_datasets, "never sent"):
        write_dataset(ROWS, processed, name)
    for name, rows in remote_datasets.items():
        write_dataset(rows, remote, name)
    mtimes_before = get_file_mtimes(processed), get_file_mtimes(
        dataset_path(remote, "equal")
    )

    assert sorted(reconcile(spark, processed, remote).collect()) == [
        ("altered", "differs", 1, 1, 3),
        ("doubled", "differs", 0, 3, 3),
        ("equal", "equal", 0, 0, 3),
        ("never sent", "absent", 3, 0, 3),
        ("short", "differs", 1, 0, 3),
        ("unmarked", "absent", 3, 0, 3),
    ]
    assert {row.status for row in reconcile(spark, processed, remote).collect()} == {
        "equal"
    }
    assert (
        get_file_mtimes(processed),
        get_file_mtimes(dataset_path(remote, "equal")),
    ) == mtimes_before


def test_row_counts_handle_empty_datasets_nulls_and_duplicates(spark, tmp_path):
    processed_ids = {
        "both empty": [],
        "emptied": [],
        "lost": [1, 1],
        "": [None, None],
        "50% a/b": [None, 2, 2],
    }
    remote_ids = {
        "both empty": [],
        "emptied": [1, None],
        "lost": [],
        "": [None],
        "50% a/b": [2, None, 2],
    }
    processed = store_ids(
        tmp_path / "processed",
        processed_ids | {"unsent": [None, None, 3], "unsent empty": []},
    )
    remote = store_ids(tmp_path / "remote", remote_ids)

    assert sorted(reconcile(spark, processed, remote).collect()) == [
        ("", "differs", 1, 0, 2),
        ("50% a/b", "equal", 0, 0, 3),
        ("both empty", "equal", 0, 0, 0),
        ("emptied", "differs", 0, 2, 0),
        ("lost", "differs", 2, 0, 2),
        ("unsent", "absent", 3, 0, 3),
        ("unsent empty", "absent", 0, 0, 0),
    ]
    assert {row.status for row in reconcile(spark, processed, remote).collect()} == {
        "equal"
    }


@pytest.mark.parametrize(
    "copy, writes", [([1, 2], 0), ([1], 1)], ids=["equal", "short"]
)
def test_extra_dataset_adds_only_schema_inference_and_repair_jobs(
    spark, tmp_path, copy, writes
):
    def count_reconcile_jobs(names):
        processed = store_ids(
            tmp_path / names / "processed", dict.fromkeys(names, [1, 2])
        )
        remote = store_ids(tmp_path / names / "remote", dict.fromkeys(names, copy))
        return count_spark_jobs(spark, lambda: reconcile(spark, processed, remote))

    assert count_reconcile_jobs("ab") - count_reconcile_jobs("a") == 2 + writes


def test_publish_overwrites_remote_copy_without_buffering_rows(spark, tmp_path):
    remote = tmp_path / "remote"
    overwrite(spark.range(3), dataset_path(str(remote), "day"))
    dataset = Dataset("day", make_write_probe_df(spark, remote))
    published_df = publish(dataset, str(tmp_path / "processed"), str(remote)).rows
    assert published_df.selectExpr("min(id)", "count(*)").first() == (-1, 100_001)


def test_overlapping_settings_contexts_restore_config_after_last_exit(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(key)
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(settings(spark, {key: 7}))
        second.enter_context(settings(spark, {key: 7}))
        first.close()
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == original_value
