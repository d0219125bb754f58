"""The command line: one subcommand per job. Locations are paths or URIs that Spark can reach."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from catalogflow.errors import CatalogError, ConfigurationError
from catalogflow.history.maintenance import (
    BrandDimension,
    ProductTable,
    store_daily_facts,
)
from catalogflow.operators.cleaning import clean
from catalogflow.plans.backfill import backfill
from catalogflow.plans.daily import (
    DAILY_STAGES,
    RETRY_DELAY_SECONDS,
    STAGES,
    Lake,
    run_daily,
)
from catalogflow.plans.evolve import EvolvingCatalog
from catalogflow.plans.extract import extract, rescue
from catalogflow.plans.load import load
from catalogflow.plans.model import model
from catalogflow.plans.reconcile import reconcile
from catalogflow.plans.transform import transform
from catalogflow.plans.warehouse import build_warehouse
from catalogflow.queries import all_queries, summary
from catalogflow.session import build_session
from catalogflow.sources import reports
from catalogflow.sources.landing import Landing
from catalogflow.storage import files
from catalogflow.storage.datasets import read_parquet
from catalogflow.streaming.figures import DailyBrandStats, QualityMonitor
from catalogflow.streaming.ingest import CleanCatalog, DistinctReadings, LandingIngest
from catalogflow.streaming.products import (
    CurrentProducts,
    DimensionLookup,
    PriceChanges,
)

log = logging.getLogger(__name__)

STREAM_JOBS = {
    "landing": LandingIngest,
    "clean": CleanCatalog,
    "readings": DistinctReadings,
    "products": CurrentProducts,
    "brand-stats": DailyBrandStats,
    "quality": QualityMonitor,
    "price-changes": PriceChanges,
    "lookup": DimensionLookup,
}

LANDING_REPORTS = {
    "files": Landing.profile,
    "preview": reports.preview,
    "types": reports.infer_types,
    "headers": reports.header_drift,
    "resent": reports.resent_sources,
}

LOCATIONS = {
    "landing": "folder of CSV files, or a .parquet table with one row per file",
    "raw": "folder of raw datasets",
    "processed": "folder of processed datasets",
    "remote": "folder in the remote store that gets a copy",
    "target": "folder in the remote store to publish to",
    "root": "folder that holds the run's own raw, processed and model folders",
    "folder": "folder that holds the job's tables",
    "accepted": "dataset for the sound records",
    "quarantine": "dataset for the broken records",
    "snapshots": "Parquet table of raw rows with a column 'snapshot'",
    "export": "Parquet table of raw rows to start a new table from",
    "feed": "folder in which new files arrive",
    "dimension": "Parquet table with id, brand and category, for the job 'lookup'",
    "data": "folder of input tables",
    "output": "new dataset to write; without it, the first rows are shown",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 if the job raises a ``CatalogError``."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    if handler is None:
        for name, query in all_queries().items():
            print(f"{name:30}{summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(name)s: %(message)s")
    logging.getLogger("catalogflow").setLevel(logging.INFO)
    try:
        handler(build_session(), **options)
    except CatalogError as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="catalogflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable | None,
        help_text: str,
        required: str = "",
        optional: str = "",
    ) -> ArgumentParser:
        """Add a subcommand with required and optional arguments, given as space-separated ``LOCATIONS`` keys."""
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for location in (*required.split(), *optional.split()):
            subparser.add_argument(
                f"--{location}",
                required=location in required.split(),
                help=LOCATIONS[location],
            )
        subparser.set_defaults(run=handler)
        return subparser

    inspect_parser = add_command(
        "inspect",
        _run_inspect,
        "report on the landed files without loading them",
        "landing",
        "output",
    )
    inspect_parser.add_argument("report", choices=LANDING_REPORTS)
    add_command(
        "extract", extract, "land the CSV files as raw Parquet", "landing raw", "remote"
    )
    add_command(
        "rescue",
        rescue,
        "keep the sound records of damaged CSV files",
        "landing accepted quarantine",
    )
    transform_parser = add_command(
        "transform",
        transform,
        "clean, check and store the latest raw dataset",
        "raw processed",
        "remote",
    )
    transform_parser.add_argument(
        "--name-column",
        help="take --raw for one table in which this column names the datasets",
    )
    add_command(
        "model",
        model,
        "store the latest processed dataset as a star schema",
        "processed folder",
    )
    add_command(
        "load", load, "publish the latest processed dataset", "processed target"
    )

    daily_parser = add_command(
        "daily", _run_daily, "run the stages in order", "landing root", "target remote"
    )
    daily_parser.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=DAILY_STAGES,
        help="by default all but model",
    )
    daily_parser.add_argument(
        "--run-id",
        help="such as the date; a restart under the same id skips finished stages",
    )
    daily_parser.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before the one retry",
    )
    add_command(
        "warehouse",
        _run_warehouse,
        "publish one star schema over all landed sources",
        "landing root target",
    )
    add_command(
        "grow",
        _run_grow,
        "append new sources to one table that takes on their columns",
        "landing folder",
    )
    add_command(
        "reconcile",
        reconcile,
        "publish again the datasets whose remote copies differ",
        "processed remote",
    )
    add_command(
        "backfill",
        _run_backfill,
        "check and store every snapshot that isn't stored yet",
        "snapshots processed",
    )

    add_command(
        "merge-products",
        _run_merge_products,
        "merge snapshots into the product table",
        "snapshots folder",
        "export",
    )
    add_command(
        "extend-brands",
        _run_extend_brands,
        "add new brands to the brand dimension",
        "snapshots folder",
        "export",
    )
    add_command(
        "store-facts",
        _run_store_facts,
        "replace the daily review facts of the given snapshots",
        "snapshots folder",
    )

    stream_parser = add_command(
        "stream",
        _run_stream,
        "start or resume a streaming job",
        "feed folder",
        "dimension",
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every",
        help="keep running at an interval such as '5 minutes'; by default stop when drained",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one batch takes"
    )

    query_parser = add_command(
        "query", _run_query, "run a query on a folder of tables", "data", "output"
    )
    query_parser.add_argument("name", help="one of the names that 'list' prints")
    add_command("list", None, "print the name and purpose of every query")
    return parser


def _run_daily(
    spark: SparkSession,
    landing: str,
    root: str,
    target: str | None,
    remote: str | None,
    **options,
) -> None:
    run_daily(spark, Lake(landing, root, target, remote), **options)


def _run_grow(spark: SparkSession, landing: str, folder: str) -> None:
    EvolvingCatalog(spark, folder).append(landing)


def _run_warehouse(spark: SparkSession, landing: str, root: str, target: str) -> None:
    build_warehouse(spark, Lake(landing, root, target))


def _run_backfill(spark: SparkSession, snapshots: str, processed: str) -> None:
    backfill(read_parquet(spark, snapshots), processed)


def _run_merge_products(
    spark: SparkSession, snapshots: str, folder: str, export: str | None
) -> None:
    table = ProductTable(spark, folder)
    if export:
        table.start(_read_cleaned(spark, export))
    table.merge(_read_cleaned(spark, snapshots))


def _run_extend_brands(
    spark: SparkSession, snapshots: str, folder: str, export: str | None
) -> None:
    dimension = BrandDimension(spark, folder)
    if export:
        dimension.start(_read_cleaned(spark, export))
    dimension.extend(_read_cleaned(spark, snapshots))


def _run_store_facts(spark: SparkSession, snapshots: str, folder: str) -> None:
    store_daily_facts(_read_cleaned(spark, snapshots), folder)


def _run_stream(
    spark: SparkSession,
    job: str,
    feed: str,
    folder: str,
    dimension: str | None,
    **options,
) -> None:
    if (job == "lookup") != bool(dimension):
        raise ConfigurationError(
            "the job 'lookup' needs --dimension, and no other job takes it"
        )
    static_dfs = [read_parquet(spark, dimension)] if dimension else []
    STREAM_JOBS[job](spark, folder, *static_dfs).run(feed, **options)


def _run_query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    query = all_queries().get(name)
    if query is None:
        raise ConfigurationError(
            f"there is no query {name}; the command 'list' prints them all"
        )
    _validate_output_path(spark, output, data)
    _write_or_show(query(spark, data), output)


def _run_inspect(
    spark: SparkSession, report: str, landing: str, output: str | None
) -> None:
    _validate_output_path(spark, output, landing)
    _write_or_show(LANDING_REPORTS[report](Landing.open(spark, landing)), output)


def _validate_output_path(
    spark: SparkSession, output: str | None, source_path: str
) -> None:
    files.require_disjoint_paths(spark, source_path, output)
    if output and files.exists(spark, output):
        raise ConfigurationError(
            f"{output} exists already; a report is only written to a new location"
        )


def _write_or_show(result_df: DataFrame, output: str | None) -> None:
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    return clean(read_parquet(spark, path))
