"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from catalogflow.errors import ConfigurationError
from catalogflow.session import settings
from catalogflow.storage import files

_SCRATCH_FOLDER_NAME = f"catalogflow-{uuid.uuid4().hex}"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="catalogflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory, valid until the application exits."""
    return files.join(_get_app_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory and read it back.

    This truncates the lineage, freezes partition-dependent values, and gives the planner accurate
    size statistics, so the result is broadcast only if it is below the broadcast threshold.
    """
    return _materialize_to_parquet(_scope.get(), rows)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables materialized in the block on exit, and clean up shuffle files after each action.

    Yields a function like :func:`pin` for materializing results that must outlive the scope.
    """
    pin_in_parent = partial(_materialize_to_parquet, _scope.get())
    with files.passing_folder(
        spark, _get_app_scratch_dir(spark), "scope"
    ) as folder, settings(spark, _SHUFFLE_CLEANUP_CONF):
        token = _scope.set(folder)
        try:
            yield pin_in_parent
        finally:
            _scope.reset(token)


def _get_app_scratch_dir(spark: SparkSession) -> str:
    scratch_dir = files.join(get_checkpoint_dir(spark), _SCRATCH_FOLDER_NAME)
    files.create_temporary_folder(spark, scratch_dir)
    return scratch_dir


def _materialize_to_parquet(folder: str | None, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = files.join(
        folder or _get_app_scratch_dir(spark), f"pinned-{uuid.uuid4().hex}"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(path))
