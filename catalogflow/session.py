"""SparkSession setup for the CLI, plus helpers for concurrency, config overrides and caching."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Tuning only: no result depends on these, so the jobs also run in an externally created session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value, followed by the override of each active context.
_active_overrides: dict[tuple[SparkSession, str], dict[object, object]] = {}
_settings_lock = Lock()


def build_session(
    name: str = "catalogflow",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the task count for expensive work on a small input, which Spark would otherwise under-partition."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run a few independent Spark actions concurrently, so that small stages don't leave cores idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config values and restore them on exit.

    Concurrent contexts may exit in any order: the original value is restored when the last one exits.
    """
    token, overridden_keys = object(), []
    try:
        with _settings_lock:
            for key, value in values.items():
                previous_value = spark.conf.get(key)
                spark.conf.set(key, value)
                _active_overrides.setdefault((spark, key), {None: previous_value})[
                    token
                ] = value
                overridden_keys.append(key)
        yield
    finally:
        with _settings_lock:
            for key in overridden_keys:
                overrides = _active_overrides[spark, key]
                del overrides[token]
                if len(overrides) == 1:
                    del _active_overrides[spark, key]
                spark.conf.set(key, next(reversed(overrides.values())))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
