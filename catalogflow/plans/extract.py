"""Extract: ingest CSV files from the landing zone as raw Parquet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, struct

from catalogflow.errors import NoDatasetError, NoSourceError
from catalogflow.functions.csv_text import TOO_MANY_FIELDS, UNCLOSED_QUOTE
from catalogflow.functions.evaluation import evaluate_once
from catalogflow.session import run_concurrently
from catalogflow.sources.landing import IGNORED, LOADED, Landing, parse_catalog_rows
from catalogflow.sources.tables import LANDING, table_path
from catalogflow.storage import files
from catalogflow.storage.datasets import optional_copy, overwrite
from catalogflow.storage.raw_zone import RawZone
from catalogflow.storage.scratch import scratch_scope, new_scratch_path

log = logging.getLogger(__name__)


def extract(
    spark: SparkSession, landing: str, raw: str, remote: str | None = None
) -> DataFrame:
    """Write each valid source in the landing directory as a raw dataset, replacing its previous version.

    Malformed files are skipped, and a write failure in one source does not block the others. Returns the report,
    which is also saved in the raw zone: one row per file with its status and either its encoding, row and column
    counts, its skip reason, or its ``write_error``. A failed remote copy is logged, not raised.
    """
    files.require_disjoint_paths(spark, landing, raw, remote)
    zone = RawZone(spark, raw)
    delivery_id, report_df = zone.land(Landing.open(spark, landing).annotated_rows())
    check_extract_report(report_df, zone.report_path, landing)
    if remote:
        _copy_to_remote(zone, delivery_id, remote)
    else:
        log.warning("No remote folder given; the raw datasets stay in %s only", raw)
    return report_df


def _copy_to_remote(zone: RawZone, delivery_id: int, remote: str) -> None:
    with scratch_scope(zone.spark), optional_copy("the raw datasets", remote):
        failures_df = RawZone(zone.spark, remote).copy_delivery(zone, delivery_id)
        if example := failures_df.first():
            log.error(
                "Could not copy %d raw datasets to %s, such as %s: %s",
                failures_df.count(),
                remote,
                *example,
            )


def check_extract_report(report_df: DataFrame, report_path: str, landing: str) -> None:
    """Log a summary of the report saved at ``report_path``, and raise if no source was loaded."""
    write_error = (
        col("write_error")
        if "write_error" in report_df.columns
        else lit(None).cast("string")
    )
    groups = report_df.groupBy("status", "flaw", write_error.isNotNull().alias("lost"))
    totals = groups.agg(
        count("*"), F.sum("row_count"), F.min(struct("file_path", write_error))
    ).collect()
    for (
        status,
        skip_reason,
        write_failed,
        file_count,
        row_count,
        (example, error_message),
    ) in totals:
        if write_failed:
            log.error(
                "Could not write the source %s and %d more: %s",
                example,
                file_count - 1,
                error_message,
            )
        elif skip_reason:
            log.error(
                "%d files skipped for %s, such as %s", file_count, skip_reason, example
            )
        else:
            log.info(
                "%d files %s, such as %s, giving %d rows",
                file_count,
                status,
                example,
                row_count or 0,
            )
    log.info("Every file is listed, with its rows and columns, in %s", report_path)

    if all(total.status == IGNORED for total in totals):
        raise NoSourceError(f"no CSV file in {landing}")
    if not any(total.status == LOADED and not total.lost for total in totals):
        raise NoDatasetError(
            f"none of the CSV files in {landing} could be read and written"
        )


def rescue(
    spark: SparkSession, landing: str, accepted: str, quarantine: str
) -> DataFrame:
    """Write the valid records from all sources, including malformed files, and quarantine the malformed records.

    Returns counts for each source with a header: accepted records, accepted records that were
    padded with nulls, and records rejected for too many fields or an unclosed quote.
    """
    files.require_disjoint_paths(spark, landing, accepted, quarantine)
    landing_zone = Landing.open(spark, landing)
    records_df = landing_zone.records().withColumn(
        "broken", evaluate_once(col("fault").isNotNull())
    )
    valid_df = records_df.filter(~col("broken")).withColumn(
        "padded", size("fields") < size("header")
    )
    malformed_df = landing_zone.skipped().records().filter(col("fault").isNotNull())
    parsed_df = parse_catalog_rows(valid_df, "padded")
    quarantine_df = malformed_df.select(
        "source", "record_no", col("fault").alias("reason"), "text"
    )
    accepted_df, rejected_df = run_concurrently(
        spark,
        lambda: overwrite(parsed_df, accepted),
        lambda: overwrite(quarantine_df, quarantine),
    )
    outcomes_df = (
        landing_zone.files()
        .filter(col("header").isNotNull())
        .select("source")
        .unionByName(accepted_df.select("source", "padded"), allowMissingColumns=True)
        .unionByName(rejected_df.select("source", "reason"), allowMissingColumns=True)
    )
    return outcomes_df.groupBy("source").agg(
        count("padded").alias("accepted_rows"),
        count_if("padded").alias("padded_rows"),
        count_if(col("reason") == TOO_MANY_FIELDS).alias("overlong_rows"),
        count_if(col("reason") == UNCLOSED_QUOTE).alias("unclosed_rows"),
    )


def extract_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every valid CSV file, regardless of encoding, and return the rows written to the raw zone."""
    zone = RawZone(spark, new_scratch_path(spark, "raw"))
    try:
        extract(spark, table_path(data_dir, LANDING), zone.path)
    except NoDatasetError as error:
        log.error("Nothing was landed: %s", error)
    return zone.read()


def csv_reject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid records from malformed files, and count accepted and quarantined records per source."""
    accepted_path = new_scratch_path(spark, "accepted")
    quarantine_path = new_scratch_path(spark, "quarantine")
    return rescue(spark, table_path(data_dir, LANDING), accepted_path, quarantine_path)
