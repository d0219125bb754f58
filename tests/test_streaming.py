"""Streams give the result of a single pass whatever the batches, their order, restarts and replays."""

import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from catalogflow.sources.landing import MAX_WHOLE_FILE_BYTES
from catalogflow.sources.tables import read_products
from catalogflow.storage.scratch import get_checkpoint_dir
from catalogflow.streaming import sql
from catalogflow.streaming.figures import DailyBrandStats, QualityMonitor
from catalogflow.streaming.ingest import (
    CleanCatalog,
    DistinctReadings,
    LandingIngest,
    stream_landing_ingest,
)
from catalogflow.streaming.products import (
    CurrentProducts,
    DimensionLookup,
    PriceChanges,
)
from tests import plain_csv
from tests.awkward import make_edge_case_files, make_capture, write_rows
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    run_duckdb_query,
    read_table_rows,
    write_files,
)

EXPECTED_SQL_BY_JOB = {
    CleanCatalog: sql.ACCEPTED_ROWS_SQL,
    DistinctReadings: sql.DEDUPLICATED_CAPTURES_SQL,
    CurrentProducts: sql.CURRENT_PRODUCTS_SQL,
    DailyBrandStats: sql.DAILY_BRAND_STATS_SQL,
    QualityMonitor: sql.QUALITY_WINDOWS_SQL,
    PriceChanges: sql.PRICE_CHANGES_SQL,
    DimensionLookup: sql.MISMATCH_QUEUE_SQL,
}


def write_feed_file(feed, rows):
    write_rows(
        Path(feed, f"delivery-{len(list(Path(feed).glob('*')))}.parquet"),
        rows,
        "catalog_snapshots",
    )


def stop_after(action):
    def stopping(*arguments):
        action(*arguments)
        raise InterruptedError("stopped before the checkpoint")

    return stopping


@pytest.mark.parametrize("order", ["as landed", "shuffled"])
@pytest.mark.parametrize("kind", EXPECTED_SQL_BY_JOB, ids=lambda kind: kind.__name__)
def test_batches_restarts_and_replays_change_nothing(
    spark, awkward_dir, tmp_path, kind, order
):
    def job():
        dimension = (
            [read_products(spark, awkward_dir, "brand", "category")]
            if kind is DimensionLookup
            else []
        )
        return kind(spark, str(tmp_path / "job"), *dimension)

    rows = read_table_rows(awkward_dir, "catalog_snapshots")
    feed = str(tmp_path / "feed")
    if order == "as landed":
        rows.sort(key=lambda row: row["landed_at"])
    write_feed_file(feed, rows[:400])
    job().run(feed)
    write_feed_file(feed, rows[400:800])
    if hasattr(kind, "store"):
        stopping = job()
        stopping.store = stop_after(stopping.store)
        with pytest.raises(
            StreamingQueryException, match="stopped before the checkpoint"
        ):
            stopping.run(feed)
    for rest in (rows[800:1200], [], rows[1200:]):
        write_feed_file(feed, rest)
    assert_same_rows(
        job().run(feed, files_per_batch=1),
        run_duckdb_query(awkward_dir, EXPECTED_SQL_BY_JOB[kind]),
    )


@pytest.mark.parametrize(
    "kind", [kind for kind in EXPECTED_SQL_BY_JOB if kind is not DimensionLookup]
)
def test_a_feed_without_files_gives_no_rows(spark, tmp_path, kind):
    (tmp_path / "feed").mkdir()
    assert kind(spark, str(tmp_path / "job")).run(str(tmp_path / "feed")).count() == 0


def test_every_row_reaches_one_of_the_two_outputs(spark, tmp_path):
    write_feed_file(
        tmp_path / "feed",
        [
            make_capture(0),
            make_capture(1, rating=6.0, brand=None),
            make_capture(2, value_price=-1.0),
        ],
    )
    assert (
        CleanCatalog(spark, str(tmp_path / "job")).run(str(tmp_path / "feed")).count()
        == 1
    )
    reasons = {
        row.reasons
        for row in spark.read.parquet(str(tmp_path / "job" / "quarantine")).collect()
    }
    assert reasons == {"missing_brand,rating_out_of_range", "negative_value_price"}


def test_late_rows_move_and_withdraw_price_changes(spark, tmp_path, monkeypatch):
    def changes_after(*prices):
        write_feed_file(
            feed, [make_capture(24 * day, price=price) for day, price in prices]
        )
        stopping = PriceChanges(spark, str(tmp_path / "job"))
        monkeypatch.setattr(stopping.log, "add", stop_after(stopping.log.add))
        with pytest.raises(StreamingQueryException):
            stopping.run(feed)
        log = PriceChanges(spark, str(tmp_path / "job")).run(feed).toArrow().to_pylist()
        return sorted(
            (row["previous_at"].day - 1, row["captured_at"].day - 1, row["new_price"])
            for row in log
        )

    feed = str(tmp_path / "feed")
    assert changes_after((1, 10.0), (9, 12.0)) == [(1, 9, 12.0)]
    assert changes_after((5, 12.0)) == [(1, 5, 12.0)]
    assert changes_after((5, 10.0), (20, 12.0)) == [(5, 9, 12.0)]
    assert changes_after((25, 7.0)) == [(5, 9, 12.0), (20, 25, 7.0)]


def test_a_late_row_needs_only_the_days_next_to_its_own(spark, tmp_path):
    feed = str(tmp_path / "feed")
    job = PriceChanges(spark, str(tmp_path / "job"))
    write_feed_file(
        feed, [make_capture(24 * day, price=10.0 + day) for day in range(25)]
    )
    job.run(feed)
    far_log = get_file_mtimes(tmp_path / "job/log/part=2024-03-20")
    for steps in tmp_path.glob("job/steps/capture_date=2024-03-[12]*/*/*.parquet"):
        steps.write_bytes(b"unreadable on purpose")
    write_feed_file(feed, [make_capture(30, price=1.0)])
    assert job.run(feed).count() == 25
    assert far_log and get_file_mtimes(tmp_path / "job/log/part=2024-03-20") == far_log


def test_streamed_sources_are_counted(spark, data_dir):
    by_source = defaultdict(list)
    for row in plain_csv.raw_rows(plain_csv.read_landing_files(data_dir)):
        by_source[row["source"]].append(row)
    expected = [
        dict(
            source=source,
            row_count=len(rows),
            product_count=len({row["id"] for row in rows} - {None}),
            brand_count=len({row["brand"] for row in rows} - {None}),
            total_love=sum(row["love"] or 0 for row in rows),
        )
        for source, rows in by_source.items()
    ]
    assert_same_rows(stream_landing_ingest(spark, data_dir), expected)


@pytest.mark.parametrize("largest_whole", [MAX_WHOLE_FILE_BYTES, 2000])
def test_loose_files_land_once_however_old_or_large_they_are(
    spark, tmp_path, monkeypatch, largest_whole
):
    monkeypatch.setattr(LandingIngest, "largest_whole", largest_whole)
    files = make_edge_case_files(random.Random(2))
    scratch = get_checkpoint_dir(spark).removeprefix("file:")
    scratch_before = get_file_mtimes(scratch)
    landing = tmp_path / "landing"
    names = sorted(files)
    stopping = LandingIngest(spark, str(tmp_path / "job"))
    stopping.store = stop_after(stopping.store)
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        stopping.run(write_files(landing, {name: files[name] for name in names[::2]}))
    write_files(landing, {name: files[name] for name in names[1::2]})
    for name in names[1::2]:
        os.utime(landing / name, (1, 1))
    job = LandingIngest(spark, str(tmp_path / "job"))
    assert_same_rows(
        job.run(str(landing)).drop("extra_columns"), plain_csv.raw_rows(files)
    )
    assert_same_rows(
        spark.read.parquet(job.path("files")).drop("source", "batch"),
        plain_csv.profile(files),
    )
    assert get_file_mtimes(scratch) == scratch_before
