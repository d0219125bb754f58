"""Tests for scratch storage and incrementally updated tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, count, lit, pmod

from catalogflow.errors import ConfigurationError, NoDatasetError
from catalogflow.functions.dates import is_late_arrival
from catalogflow.history.maintenance import (
    BrandDimension,
    ProductTable,
    reload_snapshots,
    store_daily_facts,
)
from catalogflow.history.sql import DIM_BRAND_INCREMENTAL_SQL, PRODUCT_UPSERT_SQL
from catalogflow.operators.calendar import list_snapshot_names
from catalogflow.operators.cleaning import clean
from catalogflow.sources.tables import FULL_EXPORT, SNAPSHOTS, read_clean
from catalogflow.storage import files
from catalogflow.storage.datasets import DATASET_COLUMN, overwrite_datasets
from catalogflow.storage.merged_table import MergedTable, assign_bucket
from catalogflow.storage.scratch import pin, scratch_scope, get_checkpoint_dir
from tests.awkward import make_capture
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    get_file_mtimes,
    create_df,
    make_write_probe_df,
    run_duckdb_query,
)


def summed(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


def make_unit_amount_df(spark, num_rows):
    return spark.range(num_rows).withColumn("amount", lit(1).cast("long"))


def test_pin_writes_to_checkpoint_dir(spark):
    checkpoint_dir = files.qualify_path(spark, get_checkpoint_dir(spark)).removeprefix(
        "file:"
    )
    pinned_files = pin(spark.range(3)).inputFiles()
    assert pinned_files and all(checkpoint_dir in path for path in pinned_files)


def test_scratch_scope_deletes_all_but_retained_tables(spark):
    def files_exist(df):
        return all(
            Path(path.removeprefix("file:")).exists() for path in df.inputFiles()
        )

    with scratch_scope(spark) as retain_outer:
        with scratch_scope(spark) as retain_inner:
            inner_df = pin(spark.range(1))
            outer_df = retain_inner(spark.range(2))
        assert (files_exist(inner_df), files_exist(outer_df)) == (False, True)
        retained_df = retain_outer(outer_df)
    assert not files_exist(outer_df) and retained_df.count() == 2


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize("batches_per_copy", [1, 3])
def test_merged_table_applies_batches_exactly_once_with_bounded_storage(
    spark, tmp_path, batches_per_copy
):
    table = MergedTable(spark, str(tmp_path), summed, batches_per_copy)
    with pytest.raises(NoDatasetError):
        table.read()
    for batch_id in range(9):
        table.add(make_unit_amount_df(spark, batch_id + 1), batch_id)
        table.add(make_unit_amount_df(spark, 5), batch_id // 2)
        assert dict(table.read().collect()) == {
            key: batch_id + 1 - key for key in range(batch_id + 1)
        }
    assert len(list(tmp_path.glob("part=*/slot=*"))) == 2 * batches_per_copy


@pytest.mark.parametrize("batches_per_copy", [1, 2])
def test_failed_batch_leaves_table_unchanged(spark, tmp_path, batches_per_copy):
    table = MergedTable(spark, str(tmp_path), summed, batches_per_copy)
    failing_df = make_unit_amount_df(spark, 9).filter(
        assert_true(col("id") < 8, "stopped halfway").isNull()
    )
    for expected in range(1, 6):
        table.add(make_unit_amount_df(spark, 1))
        with pytest.raises(Exception, match="stopped halfway"):
            table.add(failing_df)
        assert dict(table.read().collect()) == {0: expected}


def test_small_batches_do_not_rewrite_other_buckets(spark, tmp_path):
    def get_other_bucket_mtimes():
        return {
            path: mtime
            for path, mtime in get_file_mtimes(tmp_path).items()
            if "/part=" in path and bucket_dir not in path
        }

    table = MergedTable(spark, str(tmp_path), summed, partition=assign_bucket("id"))
    table.add(make_unit_amount_df(spark, 200))
    bucket_dir = f"/part={spark.range(1).select(assign_bucket('id')).first()[0]}/"
    mtimes_before = get_other_bucket_mtimes()
    for _ in range(18):
        table.add(make_unit_amount_df(spark, 1))
    assert mtimes_before and get_other_bucket_mtimes() == mtimes_before
    assert dict(table.read().collect()) == dict.fromkeys(range(200), 1) | {0: 19}
    assert [
        bucket_dir in path for path in table.read(near=spark.range(1)).inputFiles()
    ] == [True] * 3


def test_batch_with_truncated_commit_record_is_ignored(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), summed)
    for batch_id in range(2):
        table.add(make_unit_amount_df(spark, 1), batch_id)
    files.write_text(spark, str(tmp_path / "_batches/0.json"), "[2, 1, {")
    assert (table.last_batch(), table.read().collect()) == (0, [(0, 1)])


def test_incremental_merge_of_late_rows_matches_single_merge(spark, tmp_path):
    initial_rows = [
        make_capture(0, id=1, name="B"),
        make_capture(0, id=2, rating=5.0, value_price=9.0),
        make_capture(0, id=3, name="A"),
    ]
    late_rows = [
        make_capture(1, id=1, name="A"),
        make_capture(1, id=2, rating=1.0, value_price=99.0),
        make_capture(1, id=3, name="B"),
    ]
    incremental_table, single_merge_table = (
        ProductTable(spark, str(tmp_path / name)) for name in ("apart", "together")
    )
    for table, rows in (
        (incremental_table, initial_rows),
        (incremental_table, late_rows),
        (single_merge_table, initial_rows + late_rows),
    ):
        table.merge(clean(create_df(spark, rows, "catalog_snapshots")))
    assert_same_rows(incremental_table.read(), single_merge_table.read())
    assert collect_sorted_column(incremental_table.read(), "product_name") == [
        "A",
        "A",
        "Dew",
    ]


def test_snapshot_upserts_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path
):
    export_df, snapshots_df = (
        read_clean(spark, awkward_dir, table) for table in (FULL_EXPORT, SNAPSHOTS)
    )
    names = list_snapshot_names(snapshots_df)
    table = ProductTable(spark, str(tmp_path))
    table.start(export_df)
    for name in [*names[::-1], names[-1], names[1]]:
        table.merge(snapshots_df.filter(col("snapshot") == name))
    table.start(export_df)
    assert_same_rows(table.read(), run_duckdb_query(awkward_dir, PRODUCT_UPSERT_SQL))


def test_brand_surrogate_keys_are_stable_and_unique_across_incremental_loads(
    spark, shop_dir, tmp_path
):
    snapshots_df = read_clean(spark, shop_dir, SNAPSHOTS)
    dimension = BrandDimension(spark, str(tmp_path))
    dimension.start(read_clean(spark, shop_dir, FULL_EXPORT))
    first, second, *_ = list_snapshot_names(snapshots_df)
    for name in (first, second, first):
        dimension.extend(snapshots_df.filter(col("snapshot") == name))
    dimension.extend(snapshots_df)
    assert_same_rows(
        dimension.read(), run_duckdb_query(shop_dir, DIM_BRAND_INCREMENTAL_SQL)
    )


def test_reload_rewrites_only_snapshots_with_late_rows(spark, tmp_path):
    late_row = make_capture(24, id=3, landed_at=make_capture(49)["landed_at"])
    snapshots_df = clean(
        create_df(
            spark,
            [make_capture(0, id=1), make_capture(24, id=2), late_row],
            "catalog_snapshots",
        )
    )
    is_late = is_late_arrival(col("captured_at"), col("landed_at"))
    store_daily_facts(snapshots_df.filter(~is_late), str(tmp_path))
    on_time_mtimes = get_file_mtimes(tmp_path / "dataset=snapshot_site_2024-03-01")
    for _ in range(2):
        assert collect_sorted_column(
            reload_snapshots(snapshots_df, snapshots_df.filter(is_late), str(tmp_path)),
            "product_id",
        ) == [1, 2, 3]
    assert (
        on_time_mtimes
        and get_file_mtimes(tmp_path / "dataset=snapshot_site_2024-03-01")
        == on_time_mtimes
    )


def test_overwrite_datasets_writes_without_buffering_rows(spark, tmp_path):
    probe_df = make_write_probe_df(spark, tmp_path).withColumn(
        DATASET_COLUMN, pmod("id", lit(14)).cast("string")
    )
    overwrite_datasets(probe_df, str(tmp_path), [str(i) for i in range(14)])
    written_df = spark.read.parquet(str(tmp_path)).filter(
        col(DATASET_COLUMN) == pmod("id", lit(14))
    )
    assert written_df.agg(F.min("id"), count("*")).first() == (-1, 100_001)
