"""Build and publish a single star schema from all sources in the landing folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from catalogflow.errors import ConfigurationError
from catalogflow.operators.cleaning import clean
from catalogflow.operators.expectations import summarize
from catalogflow.plans.daily import Lake, create_scratch_lake
from catalogflow.plans.extract import check_extract_report
from catalogflow.plans.model import StarSchema
from catalogflow.schemas import CLEAN_COLUMNS
from catalogflow.sources.landing import Landing, parse_catalog_rows
from catalogflow.storage import files
from catalogflow.storage.datasets import overwrite

log = logging.getLogger(__name__)


def build_warehouse(spark: SparkSession, lake: Lake) -> StarSchema:
    """Ingest and validate each source, then build and publish a star schema from those that pass.

    Writes ``files`` (per-file status), ``raw``, ``refused`` (check results per rejected source),
    ``processed`` and ``model`` under ``all_sources`` in the lake root. All are rebuilt from the
    entire landing folder, so the output files are not partitioned by source.
    Returns the published tables.
    """
    if not lake.target:
        raise ConfigurationError("no target location to publish to")
    staging_dir = files.join(lake.root, "all_sources")
    files.require_disjoint_paths(spark, lake.landing, staging_dir, lake.target)

    landing = Landing.open(spark, lake.landing)
    report_path = files.join(staging_dir, "files")
    check_extract_report(
        overwrite(landing.profile(), report_path), report_path, lake.landing
    )
    clean_df = clean(
        overwrite(
            parse_catalog_rows(landing.loaded().records()),
            files.join(staging_dir, "raw"),
        )
    )
    rejected_df = _find_rejected_sources(clean_df, files.join(staging_dir, "refused"))
    accepted_df = clean_df.join(rejected_df, "source", "left_anti").select(
        *CLEAN_COLUMNS, "extra_columns", "source"
    )
    processed_df = overwrite(accepted_df, files.join(staging_dir, "processed"))
    star_schema = StarSchema.of(processed_df).store(files.join(staging_dir, "model"))
    return star_schema.store(lake.target)


def _find_rejected_sources(clean_df: DataFrame, path: str) -> DataFrame:
    rejected_df = overwrite(
        summarize(clean_df, by=["source"]).filter(col("failed_checks") > 0), path
    )
    count, example = rejected_df.agg(F.count("*"), F.min("source")).first()
    if count:
        log.error(
            "%d sources failed their checks, such as %s; each is listed in %s",
            count,
            example,
            path,
        )
    return rejected_df


def landing_to_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a star schema from all sources that pass validation and return a summary per product."""
    star_schema = build_warehouse(spark, create_scratch_lake(spark, data_dir))
    review_stats_df = star_schema.fact_reviews.groupBy("product_id").agg(
        F.count("*").alias("fact_rows"),
        avg("rating").alias("avg_rating"),
        F.max("number_of_reviews").alias("max_reviews"),
    )
    return star_schema.with_products(review_stats_df).select(
        *review_stats_df.columns,
        "product_name",
        "currentPrice",
        "brand_name",
        "category_name",
    )
