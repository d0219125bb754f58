"""Tests that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import lit

from catalogflow.analytics.estimates import (
    approx_distinct_products,
    approx_price_quantiles,
    products_to_date,
    store_product_sketches,
)
from catalogflow.operators.sql import CLEAN_SNAPSHOTS
from tests.helpers import collect_rows, run_duckdb_query


def test_approx_distinct_counts_are_close_to_exact_counts(spark, data_dir):
    groups = run_duckdb_query(
        data_dir,
        f"SELECT snapshot, category, list(id) AS ids FROM {CLEAN_SNAPSHOTS} WHERE id IS NOT NULL GROUP BY ALL",
    )
    estimates = {
        (row["snapshot"], row["category"]): row
        for row in collect_rows(approx_distinct_products(spark, data_dir))
    }
    assert len(estimates) == len(groups)
    ids_by_category = {}
    for group in sorted(groups, key=lambda group: group["snapshot"]):
        seen_ids = ids_by_category[group["category"]] = ids_by_category.get(
            group["category"], set()
        ) | set(group["ids"])
        row = estimates[group["snapshot"], group["category"]]
        assert row["row_count"] == len(group["ids"])
        for estimate, exact in (
            (row["products"], len(set(group["ids"]))),
            (row["products_to_date"], len(seen_ids)),
        ):
            assert abs(estimate - exact) <= 0.03 * exact + 1


def test_daily_sketches_merge_into_cumulative_counts(spark, tmp_path):
    for day, first_id in (("day 1", 0), ("day 2", 200_000), ("day 2", 100_000)):
        ids_df = spark.range(first_id, first_id + 300_000)
        snapshot_df = ids_df.withColumns(
            {"snapshot": lit(day), "category": lit("soap")}
        )
        sketches = store_product_sketches(snapshot_df, str(tmp_path))
    estimates = [
        row.products_to_date
        for row in products_to_date(sketches).orderBy("snapshot").collect()
    ]
    assert all(
        abs(estimate / exact - 1) < 0.03
        for estimate, exact in zip(estimates, (300_000, 400_000), strict=True)
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    brands = run_duckdb_query(
        data_dir,
        f"SELECT brand, list(currentPrice) AS prices FROM {CLEAN_SNAPSHOTS} GROUP BY brand",
    )
    estimates = {
        row["brand"]: row
        for row in collect_rows(approx_price_quantiles(spark, data_dir))
    }
    assert len(estimates) == len(brands)
    for brand in brands:
        prices, row = sorted(brand["prices"]), estimates[brand["brand"]]
        tolerance = 0.01 * len(prices) + 1
        assert row["row_count"] == len(prices)
        for name, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in prices
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert (
                min_rank - tolerance <= quantile * len(prices) <= max_rank + tolerance
            )
