"""DuckDB SQL equivalents of the data quality reports, run against the input tables."""

from catalogflow.operators.sql import (
    RATING_OUT_OF_RANGE,
    CLEAN_EXPORT,
    CLEAN_SNAPSHOTS,
    CLEAN_UNTYPED,
    IS_COMPLETE,
    DELAY_SECONDS,
    SIZE_VALUE,
    conformed,
    flag,
    number,
)
from catalogflow.schemas import RAW_CATALOG

_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS source_table, '{expectation}' AS expectation, '{column}' AS column_name,
               count(*) AS element_count, count(*) FILTER ({failure_condition}) AS unexpected_count
        FROM clean_{table}"""
    for table in ("catalog_raw", "catalog_untyped")
    for expectation, column, failure_condition in (
        ("not_null", "brand", "brand IS NULL"),
        ("not_null", "category", "category IS NULL"),
        ("between", "rating", RATING_OUT_OF_RANGE),
        ("between", "currentPrice", "currentPrice < 0"),
        ("between", "originalPrice", "originalPrice < 0"),
        ("floating_type", "discount_percentage", "false"),
    )
)
EXPECTATION_REPORT_SQL = f"""
WITH clean_catalog_raw AS {CLEAN_EXPORT}, clean_catalog_untyped AS {CLEAN_UNTYPED}
SELECT *, unexpected_count = 0 AS success,
       max(unexpected_count) OVER (PARTITION BY source_table) = 0 AS suite_success
FROM ({_CHECKS_SQL})"""

QUARANTINE_INVALID_ROWS_SQL = f"""
SELECT id, brand, category, name, rating, price, value_price, concat_ws(',',
    CASE WHEN brand IS NULL THEN 'missing_brand' END,
    CASE WHEN category IS NULL THEN 'missing_category' END,
    CASE WHEN paid IS NULL OR isnan(paid) THEN 'missing_price' END,
    CASE WHEN stars IS NULL OR isnan(stars) THEN 'missing_rating' END,
    CASE WHEN (stars < 0 OR stars > 5) AND NOT isnan(stars) THEN 'rating_out_of_range' END,
    CASE WHEN paid < 0 THEN 'negative_price' END,
    CASE WHEN worth < 0 THEN 'negative_value_price' END) AS reasons
FROM (SELECT *, {number("rating")} AS stars, {number("price")} AS paid, {number("value_price")} AS worth
      FROM catalog_untyped)
WHERE reasons <> ''"""

CLEANING_LOSS_REPORT_SQL = f"""
SELECT snapshot, count(*) AS raw_rows,
       count(*) FILTER (brand IS NULL) AS missing_brand,
       count(*) FILTER (category IS NULL) AS missing_category,
       count(*) FILTER (currentPrice IS NULL OR isnan(currentPrice)) AS missing_price,
       count(*) FILTER (rating IS NULL OR isnan(rating)) AS missing_rating,
       count(*) FILTER (NOT kept) AS dropped_rows,
       count(*) FILTER (kept) AS clean_rows,
       count(*) FILTER (kept AND trim(brand, ' ') = '') AS blank_brand,
       count(*) FILTER (kept AND trim(category, ' ') = '') AS blank_category,
       count(*) FILTER (kept AND id IS NULL) AS null_ids,
       count(*) FILTER (kept AND size IS NOT NULL AND {SIZE_VALUE} IS NULL) AS unparsed_sizes
FROM (SELECT *, {IS_COMPLETE} AS kept FROM {conformed("catalog_snapshots")})
GROUP BY snapshot"""

CAST_FAILURE_REPORT_SQL = " UNION ALL ".join(
    f"""(
    WITH failures AS (
        SELECT {column} AS cell, count(*) AS cells FROM catalog_untyped
        WHERE {column} IS NOT NULL AND {convert(column)} IS NULL GROUP BY 1)
    SELECT '{column}' AS column_name, (SELECT count({column}) FROM catalog_untyped) AS filled_cells,
           CAST(coalesce(sum(cells), 0) AS BIGINT) AS failed_cells,
           first(cell ORDER BY cells DESC, cell) AS top_failure, coalesce(max(cells), 0) AS top_failure_cells
    FROM failures)"""
    for columns, convert in (
        (("rating", "number_of_reviews", "love", "price", "value_price"), number),
        (("online_only", "exclusive"), flag),
    )
    for column in columns
)


def _build_profile_sql(position: int, column: str, data_type: str) -> str:
    value = (
        f"CASE WHEN NOT isnan({column}) THEN {column} + 0.0 END"
        if data_type == "double"
        else column
    )
    numeric = f"CAST({value if data_type in ('long', 'double') else 'NULL'} AS DOUBLE)"
    length = f"length({column})" if data_type == "string" else "CAST(NULL AS BIGINT)"
    return f"""
    SELECT {position} AS position, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) - count({column}) AS null_count, count({column}) - count({value}) AS nan_count,
           count(DISTINCT {value}) AS distinct_count, min({numeric}) AS min_value,
           max({numeric}) AS max_value, max({length}) AS max_length
    FROM export"""


COLUMN_PROFILE_SQL = (
    "WITH export AS MATERIALIZED (SELECT * FROM catalog_raw)"
    + " UNION ALL ".join(
        _build_profile_sql(position, field.name, field.dataType.typeName())
        for position, field in enumerate(RAW_CATALOG, 1)
    )
)

_DIFFERING_COLUMNS_SQL = ", ".join(
    f"CASE WHEN count(DISTINCT {column}) + bool_or({column} IS NULL)::INT > 1 THEN '{column}' END"
    for column in RAW_CATALOG.names
)
DUPLICATE_ID_CONFLICTS_SQL = f"""
SELECT id, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
       concat_ws(',', {_DIFFERING_COLUMNS_SQL}) AS differing_columns
FROM (SELECT *, count(*) AS copies FROM catalog_raw WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING row_count > 1"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH different AS (
    SELECT snapshot, count(*) AS readings
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM catalog_snapshots) GROUP BY snapshot)
SELECT snapshot, count(*) AS row_count, count(*) - count(captured_at) AS untimed_rows,
       count(*) FILTER ({DELAY_SECONDS} > 86400) AS late_rows, max({DELAY_SECONDS}) AS max_delay_seconds,
       count(*) - max(readings) AS resent_rows, max(landed_at) AS completed_at
FROM catalog_snapshots JOIN different USING (snapshot) GROUP BY snapshot"""

FACT_ORPHAN_AUDIT_SQL = f"""
WITH known AS {CLEAN_EXPORT},
facts AS (
    SELECT snapshot, id, id IS NOT NULL AND id NOT IN (SELECT id FROM known WHERE id IS NOT NULL) AS new_id,
           brand NOT IN (SELECT brand FROM known) AS new_brand,
           category NOT IN (SELECT category FROM known) AS new_category
    FROM {CLEAN_SNAPSHOTS})
SELECT snapshot, count(*) AS fact_rows, count(*) - count(id) AS null_id_rows,
       count(*) FILTER (new_id) AS unknown_product_rows, count(DISTINCT id) FILTER (new_id) AS unknown_products,
       count(*) FILTER (new_brand) AS unknown_brand_rows, count(*) FILTER (new_category) AS unknown_category_rows
FROM facts GROUP BY snapshot"""

PRICE_OUTLIERS_SQL = f"""
WITH priced AS (SELECT * FROM {CLEAN_EXPORT} WHERE isfinite(currentPrice)),
quartiles AS (
    SELECT category, prices[(len(prices) + 3) // 4] AS q1, prices[(3 * len(prices) + 3) // 4] AS q3
    FROM (SELECT category, list(currentPrice ORDER BY currentPrice) AS prices FROM priced GROUP BY category))
SELECT id, brand, category, currentPrice, q1, q3,
       CASE WHEN currentPrice > q3 + 3 * (q3 - q1) THEN 'high'
            WHEN currentPrice < q1 - 3 * (q3 - q1) THEN 'low' END AS side
FROM priced JOIN quartiles USING (category) WHERE side IS NOT NULL"""

SNAPSHOT_DRIFT_SQL = f"""
WITH clean AS {CLEAN_SNAPSHOTS},
measured AS (SELECT snapshot, 'currentPrice' AS measure, currentPrice AS x FROM clean
             UNION ALL SELECT snapshot, 'rating', rating FROM clean),
pairs AS (
    SELECT snapshot, count(*) AS n, lag(snapshot) OVER w AS previous_snapshot, lag(count(*)) OVER w AS previous_n
    FROM clean GROUP BY snapshot WINDOW w AS (ORDER BY snapshot)),
gaps AS (
    SELECT p.snapshot, measure, previous_snapshot, n / previous_n AS row_ratio,
           count(*) FILTER (m.snapshot = p.snapshot) OVER w / n
           - count(*) FILTER (m.snapshot <> p.snapshot) OVER w / previous_n AS gap
    FROM pairs p JOIN measured m ON m.snapshot IN (p.snapshot, previous_snapshot)
    WHERE previous_snapshot IS NOT NULL WINDOW w AS (PARTITION BY p.snapshot, measure ORDER BY x))
SELECT snapshot, measure, previous_snapshot, max(abs(gap)) AS distance, row_ratio FROM gaps GROUP BY ALL"""
