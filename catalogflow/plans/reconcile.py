"""Reconcile: find remote copies that are absent or have missing or surplus rows, and republish only those."""

from __future__ import annotations

import logging
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from catalogflow.functions.hashing import fingerprint
from catalogflow.schemas import quoted
from catalogflow.session import run_concurrently
from catalogflow.storage import files
from catalogflow.storage.datasets import (
    Dataset,
    dataset_path,
    has_data,
    is_complete,
    list_datasets,
    publish,
    read_parquet,
)

log = logging.getLogger(__name__)

ABSENT = "absent"
EQUAL = "equal"
DIFFERS = "differs"
DATASETS_PER_JOB = 16

_REPORT_SCHEMA = "dataset string, status string, missing_rows long, surplus_rows long, final_rows long"


class _Comparison(NamedTuple):
    """Result of comparing a remote copy with its original, including the original's row count."""

    status: str
    missing: int
    surplus: int
    original_rows: int


def reconcile(spark: SparkSession, processed: str, remote: str) -> DataFrame:
    """Compare each complete processed dataset with its remote copy, and overwrite the copies that don't match.

    Rows are compared on all columns, counting duplicates and ignoring row order and file layout. A copy without a
    success marker is ``absent``. Returns one row per ``dataset`` with the copy's ``status``, ``missing_rows``
    and ``surplus_rows`` before the repair, and its ``final_rows`` afterwards.
    """
    files.require_disjoint_paths(spark, processed, remote)
    datasets = sorted(list_datasets(spark, processed).items())
    report = []
    for start in range(0, len(datasets), DATASETS_PER_JOB):
        report += _reconcile_batch(
            spark, dict(datasets[start : start + DATASETS_PER_JOB]), processed, remote
        )
    return spark.createDataFrame(report, _REPORT_SCHEMA)


def _reconcile_batch(
    spark: SparkSession, paths: dict[str, str], processed: str, remote: str
) -> list[tuple]:
    originals = _read_complete_datasets(spark, paths)
    copies = _read_complete_datasets(
        spark, {name: dataset_path(remote, name) for name in originals}
    )
    comparisons = _compare_datasets(originals, copies) if originals else {}

    def republish(name: str) -> DataFrame:
        status, missing, surplus, original_rows = comparisons[name]
        log.warning(
            "The copy of %s lacks %d rows and has %d too many (%s)",
            name,
            missing,
            surplus,
            status,
        )
        return publish(
            Dataset(name, originals[name]), processed, remote, row_count=original_rows
        ).rows

    mismatched = [
        name for name, result in comparisons.items() if result.status != EQUAL
    ]
    republished_dfs = run_concurrently(
        spark, *(partial(republish, name) for name in mismatched)
    )
    republished_counts = (
        _count_rows(dict(zip(mismatched, republished_dfs))) if mismatched else {}
    )
    return [
        (
            name,
            result.status,
            result.missing,
            result.surplus,
            republished_counts.get(name, result.original_rows),
        )
        for name, result in comparisons.items()
    ]


def _read_complete_datasets(
    spark: SparkSession, paths: dict[str, str]
) -> dict[str, DataFrame]:
    paths = {
        name: path
        for name, path in paths.items()
        if is_complete(spark, path) and has_data(spark, path)
    }
    return dict(
        zip(
            paths,
            run_concurrently(
                spark, *(partial(read_parquet, spark, path) for path in paths.values())
            ),
        )
    )


def _compare_datasets(
    originals: dict[str, DataFrame], copies: dict[str, DataFrame]
) -> dict[str, _Comparison]:
    """Compare all datasets with their copies in one pass, shuffling only pre-aggregated row fingerprints."""
    dataset_ids = {name: dataset_id for dataset_id, name in enumerate(originals)}

    def hash_rows(name: str, df: DataFrame, sign: int) -> DataFrame:
        # If there is no copy, every row is missing regardless of its values, so skip reading the columns.
        columns = sorted(df.dtypes) if name in copies else []
        row_hash = fingerprint(
            lit(str(columns)), *(col(quoted(column)) for column, _ in columns)
        )
        return df.select(
            lit(dataset_ids[name]).alias("number"),
            row_hash.alias("row"),
            lit(sign).alias("sign"),
        )

    hashed_dfs = [
        hash_rows(name, df, sign)
        for side, sign in ((originals, -1), (copies, 1))
        for name, df in side.items()
    ]
    by_hash = reduce(DataFrame.union, hashed_dfs).groupBy("number", "row")
    diff_df = by_hash.agg(
        F.sum("sign").alias("balance"), count_if(col("sign") < 0).alias("in_original")
    )
    mismatch_exprs = (
        F.sum(greatest(sign * col("balance"), lit(0))) for sign in (-1, 1)
    )
    totals_df = diff_df.groupBy("number").agg(*mismatch_exprs, F.sum("in_original"))
    totals = {dataset_id: counts for dataset_id, *counts in totals_df.collect()}

    def build_comparison(name: str) -> _Comparison:
        missing, surplus, original_rows = totals.get(dataset_ids[name], (0, 0, 0))
        status = (
            ABSENT if name not in copies else DIFFERS if missing or surplus else EQUAL
        )
        return _Comparison(status, missing, surplus, original_rows)

    return {name: build_comparison(name) for name in originals}


def _count_rows(datasets: dict[str, DataFrame]) -> dict[str, int]:
    """Count the rows of each dataset in a single aggregation, without reading any columns."""
    names_df = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("name")) for name, df in datasets.items()),
    )
    return dict.fromkeys(datasets, 0) | dict(names_df.groupBy("name").count().collect())
