"""DuckDB reference queries that reproduce the history jobs' results from the input tables."""

from catalogflow.operators.sql import (
    CAPTURE_DATE,
    CLEAN_EXPORT,
    CLEAN_SNAPSHOTS,
    DELAY_SECONDS,
    SURVIVOR_ORDER,
)

_DAYS = """(
    SELECT snapshot, lag(snapshot) OVER (ORDER BY snapshot) AS previous_snapshot
    FROM catalog_snapshots GROUP BY snapshot)"""
_PRICES = f"""(
    SELECT id, snapshot, min(currentPrice) AS price FROM {CLEAN_SNAPSHOTS} WHERE id IS NOT NULL GROUP BY 1, 2)"""

SNAPSHOT_CHANGES_SQL = f"""
WITH days AS {_DAYS}, prices AS {_PRICES}
SELECT *, CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'repriced' END AS change
FROM (SELECT d.snapshot, id, previous_snapshot, min(price) FILTER (p.snapshot <> d.snapshot) AS old_price,
             min(price) FILTER (p.snapshot = d.snapshot) AS new_price
      FROM days d JOIN prices p ON p.snapshot IN (d.snapshot, previous_snapshot)
      WHERE previous_snapshot IS NOT NULL GROUP BY 1, 2, 3)
WHERE old_price IS DISTINCT FROM new_price"""

PRICE_HISTORY_VERSIONS_SQL = f"""
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot)
              - row_number() OVER (PARTITION BY id, price ORDER BY snapshot) AS island
    FROM {_PRICES})
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, price, valid_from,
       lead(valid_from) OVER w AS valid_to, valid_to IS NULL AS is_current, snapshot_count
FROM (SELECT id, price, min(snapshot) AS valid_from, count(*) AS snapshot_count
      FROM islands GROUP BY id, price, island)
WINDOW w AS (PARTITION BY id ORDER BY valid_from)"""

LOWEST_PRIOR_PRICE_SQL = f"""
WITH kept AS (
    SELECT id, {CAPTURE_DATE} AS capture_date, currentPrice, originalPrice FROM {CLEAN_SNAPSHOTS}
    WHERE id IS NOT NULL AND captured_at IS NOT NULL AND currentPrice > 0),
advertised AS (
    SELECT id, capture_date, min(currentPrice) AS day_price FROM kept GROUP BY 1, 2
    HAVING bool_or(originalPrice > currentPrice AND NOT isnan(originalPrice)))
SELECT a.id, a.capture_date, day_price, min(currentPrice) AS prior_low, day_price < prior_low AS undercuts
FROM advertised a LEFT JOIN kept k ON a.id = k.id AND a.capture_date - k.capture_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3"""

ASSORTMENT_CHURN_SQL = f"""
WITH days AS {_DAYS},
listings AS (
    SELECT brand, id, snapshot, min(snapshot) OVER (PARTITION BY brand, id) AS debut
    FROM {CLEAN_SNAPSHOTS} WHERE id IS NOT NULL GROUP BY 1, 2, 3),
states AS (
    SELECT d.snapshot, brand, id, debut, bool_or(l.snapshot = d.snapshot) AS today,
           bool_or(l.snapshot <> d.snapshot) AS yesterday
    FROM days d JOIN listings l ON l.snapshot IN (d.snapshot, previous_snapshot) GROUP BY 1, 2, 3, 4)
SELECT snapshot, brand, count(*) FILTER (today) AS listed, count(*) FILTER (debut = snapshot) AS first_seen,
       count(*) FILTER (NOT yesterday AND debut < snapshot) AS returned, count(*) FILTER (NOT today) AS dropped
FROM states GROUP BY 1, 2"""

REVIEW_GROWTH_SQL = f"""
SELECT id, min(snapshot) AS first_snapshot, max(snapshot) AS last_snapshot, count(*) AS snapshot_count,
       coalesce(sum(rise) FILTER (rise > 0), 0) AS reviews_gained,
       coalesce(sum(-rise) FILTER (rise < 0), 0) AS reviews_withdrawn,
       arg_max(favourites, snapshot) - arg_min(favourites, snapshot) AS liked_change
FROM (SELECT id, snapshot, max(liked) AS favourites,
             max(number_of_reviews) - lag(max(number_of_reviews)) OVER (PARTITION BY id ORDER BY snapshot) AS rise
      FROM {CLEAN_SNAPSHOTS} WHERE id IS NOT NULL AND number_of_reviews IS NOT NULL AND liked IS NOT NULL
      GROUP BY 1, 2)
GROUP BY id HAVING count(*) > 1"""

_ALL_ROWS = (
    f"(SELECT * FROM {CLEAN_EXPORT} UNION ALL BY NAME SELECT * FROM {CLEAN_SNAPSHOTS})"
)

PRODUCT_UPSERT_SQL = f"""
SELECT id AS product_id, name AS product_name, brand, category, size_value, size_unit, currentPrice,
       originalPrice, discount_percentage, snapshot AS last_snapshot,
       CASE WHEN snapshot IS NULL THEN 'kept'
            WHEN bool_or(snapshot IS NULL) OVER (PARTITION BY id) THEN 'updated' ELSE 'inserted' END AS status
FROM {_ALL_ROWS} WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot DESC NULLS LAST, {SURVIVOR_ORDER}) = 1"""

DIM_BRAND_INCREMENTAL_SQL = f"""
SELECT brand AS brand_name, row_number() OVER (ORDER BY first_snapshot NULLS FIRST, brand) - 1 AS brand_id,
       first_snapshot
FROM (SELECT brand, CASE WHEN count(snapshot) = count(*) THEN min(snapshot) END AS first_snapshot
      FROM {_ALL_ROWS} GROUP BY brand)"""

RELOAD_LATE_SNAPSHOTS_SQL = f"""
SELECT snapshot, count(*) FILTER (NOT late) AS first_rows, count(*) AS final_rows, bool_or(late) AS reloaded,
       sum(coalesce(number_of_reviews, 0)) AS total_reviews
FROM (SELECT *, coalesce({DELAY_SECONDS} > 86400, false) AS late FROM {CLEAN_SNAPSHOTS}) GROUP BY snapshot"""

DIM_PRODUCT_HISTORY_SQL = f"""
WITH daily AS (
    SELECT id, snapshot, name, brand, category, size FROM {CLEAN_SNAPSHOTS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot ORDER BY {SURVIVOR_ORDER}) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY snapshot)
              - row_number() OVER (PARTITION BY id, name, brand, category, size ORDER BY snapshot) AS island
    FROM daily)
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(valid_from) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM (SELECT id, name, brand, category, size, min(snapshot) AS valid_from, count(*) AS snapshot_count
      FROM islands GROUP BY id, name, brand, category, size, island)
WINDOW w AS (PARTITION BY id ORDER BY valid_from)"""

CATEGORY_PRICE_INDEX_SQL = f"""
WITH prices AS (
    SELECT id, category, snapshot, min(currentPrice) AS price, dense_rank() OVER (ORDER BY snapshot) AS day
    FROM {CLEAN_SNAPSHOTS} WHERE id IS NOT NULL AND isfinite(currentPrice) AND currentPrice > 0 GROUP BY 1, 2, 3),
links AS (
    SELECT t.category, t.snapshot, count(y.price) AS matched_products, coalesce(geomean(t.price / y.price), 1) AS link
    FROM prices t LEFT JOIN prices y ON t.id = y.id AND t.category = y.category AND t.day = y.day + 1 GROUP BY 1, 2)
SELECT category, snapshot, matched_products,
       100 * product(link) OVER (PARTITION BY category ORDER BY snapshot) AS price_index
FROM links"""

SNAPSHOT_COMPLETENESS_SQL = """
WITH days AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS day FROM catalog_snapshots GROUP BY snapshot),
listed AS (SELECT DISTINCT id, day FROM catalog_snapshots JOIN days USING (snapshot))
SELECT snapshot, count(*) AS expected_products, count(*) - count(today.id) AS missing_products,
       missing_products / expected_products AS missing_share
FROM listed earlier
JOIN listed later ON later.id = earlier.id AND later.day = earlier.day + 2
JOIN days ON days.day = earlier.day + 1
LEFT JOIN listed today ON today.id = earlier.id AND today.day = days.day
GROUP BY snapshot"""
