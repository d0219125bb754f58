"""Helpers for building small DataFrames and comparing results."""

import math
import time
import uuid
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from catalogflow.session import settings
from tests.awkward import SCHEMAS


def create_df(spark, rows, table="catalog_raw"):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def collect_rows(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def collect_sorted_column(df, column):
    return sorted((row[column] for row in collect_rows(df)), key=_sort_key)


def read_table_rows(data_dir, table):
    return _read_table(data_dir, table).to_pylist()


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query over the tables in a data directory and return a list of dicts."""
    with duckdb.connect() as connection:
        for table in (table for table in SCHEMAS if table in sql):
            connection.from_arrow(_read_table(data_dir, table)).create(table)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that rows and columns match in any order, comparing doubles with a tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(_sort_rows(actual), _sort_rows(expected)):
        assert left.keys() == right.keys()
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not mismatches, left


def find_connected_components(nodes, edges):
    """Return the connected components as sets of nodes. An edge may connect any number of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for edge in edges:
        components = [component_by_node.setdefault(node, {node}) for node in edge]
        largest = max(components, key=len)
        for other in (other for other in components if other is not largest):
            largest |= other
            component_by_node.update(dict.fromkeys(other, largest))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def get_physical_plan(df):
    """Return the formatted physical plan, raising the metadata length limit to avoid truncation."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10000}):
        return df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )


def count_spark_jobs(spark, action):
    """Run an action and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def get_file_mtimes(folder):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_write_probe_df(spark, folder):
    """Build a single-partition DataFrame of ids that detects whether a write starts before its input ends.

    The last id is -1 if a new Parquet file appeared under `folder` before that row was emitted, otherwise -2.
    """
    existing_files = set(folder.rglob("*.parquet"))

    def append_sentinel(batches):
        yield from (pa.record_batch({"id": batch["id"]}) for batch in batches)
        deadline = time.monotonic() + 20
        while (
            not (new_files := set(folder.rglob("*.parquet")) - existing_files)
            and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        yield pa.record_batch({"id": [-1 if new_files else -2]})

    return spark.range(100_000, numPartitions=1).mapInArrow(append_sentinel, "id long")


def write_files(folder, files):
    for name, content in files.items():
        Path(folder, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, name).write_bytes(content)
    return str(folder)


def _read_table(data_dir, table):
    with open(Path(data_dir, f"{table}.parquet"), "rb") as file:
        return pq.read_table(file)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def _sort_rows(rows):
    columns = (
        sorted(
            rows[0],
            key=lambda name: (any(isinstance(row[name], float) for row in rows), name),
        )
        if rows
        else []
    )
    return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in columns])


def _sort_key(value):
    if value is None or value != value:
        return (0, value is None)
    if isinstance(value, float):
        return (1, float(f"{value:.9g}"))
    return (
        1,
        (
            value.timestamp()
            if isinstance(value, datetime)
            else repr(value) if isinstance(value, list) else value
        ),
    )
