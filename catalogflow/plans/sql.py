"""DuckDB SQL queries that reproduce the batch jobs' results from the input tables."""

from catalogflow.operators.sql import (
    CLEAN_EXPORT,
    CLEAN_OUTLET,
    CLEAN_SNAPSHOTS,
    CLEAN_UNTYPED,
    IS_COMPLETE,
    REVIEW_DENSITY,
    DISCOUNT,
    FAILED_CHECKS,
    SIZE_UNIT,
    SIZE_VALUE,
    SURVIVORS,
    TYPED,
    conformed,
)

CLEAN_CATALOG_SQL = f"SELECT * FROM {CLEAN_EXPORT}"

CLEAN_UNTYPED_CATALOG_SQL = f"SELECT * FROM {CLEAN_UNTYPED}"

CLEAN_OUTLET_CATALOG_SQL = f"SELECT * FROM {CLEAN_OUTLET}"

DEDUP_PRODUCTS_SQL = f"SELECT * FROM {SURVIVORS}"

DIM_BRAND_SQL = f"""
SELECT brand AS brand_name, row_number() OVER (ORDER BY brand) - 1 AS brand_id
FROM {CLEAN_EXPORT} GROUP BY brand"""

DIM_CATEGORY_SQL = f"""
SELECT category AS category_name, row_number() OVER (ORDER BY category) - 1 AS category_id
FROM {CLEAN_EXPORT} GROUP BY category"""

DIM_PRODUCT_SQL = f"""
SELECT id AS product_id, name AS product_name, size_value, size_unit, currentPrice, originalPrice,
       discount_percentage, brand_id, category_id
FROM {SURVIVORS} p
JOIN ({DIM_BRAND_SQL}) b ON brand = brand_name
JOIN ({DIM_CATEGORY_SQL}) c ON category = category_name"""

FACT_REVIEWS_SQL = f"""
SELECT id AS product_id, rating, number_of_reviews, liked, review_density FROM {CLEAN_EXPORT}"""

DENSE_MEMBER_KEYS_SQL = f"""
WITH clean AS {CLEAN_EXPORT}
SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY member NULLS FIRST) - 1 AS member_key
FROM (SELECT 'brand' AS dimension, brand AS member FROM clean
      UNION SELECT 'category', category FROM clean
      UNION SELECT 'name', name FROM clean)"""

MODEL_STAR_SCHEMA_SQL = f"""
SELECT f.*, product_name, currentPrice, brand_id, brand_name, category_id, category_name
FROM ({FACT_REVIEWS_SQL}) f
JOIN ({DIM_PRODUCT_SQL}) p ON f.product_id IS NOT DISTINCT FROM p.product_id
JOIN ({DIM_BRAND_SQL}) b USING (brand_id)
JOIN ({DIM_CATEGORY_SQL}) c USING (category_id)"""

LOAD_LATEST_PROCESSED_SQL = f"""
SELECT * EXCLUDE (captured_at, landed_at) FROM {CLEAN_SNAPSHOTS}
WHERE snapshot = (SELECT max(snapshot) FROM catalog_snapshots)"""

TRANSFORM_LATEST_SNAPSHOT_SQL = f"""
WITH latest AS ({LOAD_LATEST_PROCESSED_SQL})
SELECT * FROM latest WHERE (SELECT {FAILED_CHECKS} FROM latest) = 0"""

GATED_OVERWRITE_SQL = f"""
WITH attempts AS (
    SELECT 1 AS attempt, 'catalog_raw' AS source_table, count(*) AS clean_rows, {FAILED_CHECKS} AS failed_checks
    FROM {CLEAN_EXPORT}
    UNION ALL SELECT 2, 'catalog_untyped', count(*), {FAILED_CHECKS} FROM {CLEAN_UNTYPED})
SELECT *, failed_checks = 0 AS written,
       coalesce(arg_max(clean_rows, attempt) FILTER (failed_checks = 0) OVER (ORDER BY attempt), 0) AS stored_rows
FROM attempts"""

BACKFILL_SNAPSHOTS_SQL = f"""
SELECT snapshot, raw_rows, coalesce(kept, 0) AS clean_rows, coalesce(failed, 0) AS failed_checks,
       CASE WHEN failed = 0 THEN kept ELSE 0 END AS stored_rows
FROM (SELECT snapshot, count(*) AS raw_rows FROM catalog_snapshots GROUP BY snapshot) r
LEFT JOIN (SELECT snapshot, count(*) AS kept, {FAILED_CHECKS} AS failed
           FROM {CLEAN_SNAPSHOTS} GROUP BY snapshot) c USING (snapshot)"""

LATEST_SNAPSHOT_SQL = (
    "SELECT * FROM catalog_snapshots QUALIFY snapshot = max(snapshot) OVER ()"
)

RENAMED_COLUMNS_SQL = """
SELECT * RENAME (love AS liked, price AS currentPrice, value_price AS originalPrice) FROM catalog_raw"""

KEPT_COLUMNS_SQL = (
    "SELECT * EXCLUDE (limited_edition, limited_time_offer) FROM catalog_raw"
)

CONVERTED_NUMBERS_SQL = f"""
SELECT id, currentPrice, originalPrice, rating, number_of_reviews, liked FROM {conformed(TYPED)}"""

CONVERTED_FLAGS_SQL = f"SELECT id, online_only, exclusive FROM {TYPED}"

COMPLETE_ROWS_SQL = f"""
SELECT id, brand, category, currentPrice, rating FROM {conformed("catalog_raw")} WHERE {IS_COMPLETE}"""

NORMALIZED_NAMES_SQL = """
SELECT id, lower(trim(brand, ' ')) AS brand, lower(trim(category, ' ')) AS category, trim(name, ' ') AS name
FROM catalog_raw"""

SIZE_VALUE_SQL = f"SELECT id, size, {SIZE_VALUE} AS size_value FROM catalog_raw"

SIZE_UNIT_SQL = f"SELECT id, size, {SIZE_UNIT} AS size_unit FROM catalog_raw"

DISCOUNT_PERCENTAGE_SQL = f"""
SELECT id, currentPrice, originalPrice, {DISCOUNT} AS discount_percentage FROM {conformed("catalog_raw")}"""

REVIEW_DENSITY_SQL = f"""
SELECT id, number_of_reviews, liked, {REVIEW_DENSITY} AS review_density FROM {conformed("catalog_raw")}"""

DISTINCT_MEMBERS_SQL = f"""
SELECT 'brand' AS dimension, brand AS member FROM {CLEAN_EXPORT}
UNION SELECT 'category', category FROM {CLEAN_EXPORT}"""

KEYED_ROWS_SQL = f"""
SELECT id, brand, dense_rank() OVER (ORDER BY brand) - 1 AS brand_id,
       category, dense_rank() OVER (ORDER BY category) - 1 AS category_id
FROM {CLEAN_EXPORT}"""
