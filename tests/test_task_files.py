"""Tests for distributed directory listing in Spark tasks."""

import pyarrow as pa

from catalogflow.storage import task_files
from catalogflow.storage.task_files import list_files


def test_list_files_distributes_subdirectories_across_tasks(spark, tmp_path):
    file_names = [
        "_top.csv",
        ".hidden/a b/[é] 100%/deep.csv",
        *(f"feed{i}/data.csv" for i in range(40)),
    ]
    for size, name in enumerate(file_names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    (tmp_path / "empty").mkdir()
    listing_df = list_files(spark, str(tmp_path))
    rows = listing_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert listing_df.columns == ["file_path", "modified_at", "byte_count"]
    assert sorted(
        (row.byte_count, row.file_path) for row in rows if row.modified_at
    ) == list(enumerate(file_names))
    assert len({row.task for row in rows if row.file_path.startswith("feed")}) > 1
    assert list_files(spark, str(tmp_path / "empty")).collect() == []


def test_large_directory_is_listed_in_bounded_batches(tmp_path):
    for i in range(25):
        (tmp_path / f"{i}.csv").touch()
    batches = task_files._iter_listing_batches(
        f"file:{tmp_path}", 10, [pa.record_batch({"file_path": ["", "gone"]})]
    )
    assert [batch.num_rows for batch in batches] == [10, 10, 5]
