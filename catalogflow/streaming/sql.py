"""DuckDB queries over the input tables that reproduce the streaming jobs' output once all input is processed."""

from catalogflow.operators.sql import (
    CAPTURE_DATE,
    CLEAN_SNAPSHOTS,
    IS_COMPLETE,
    OUT_OF_RANGE,
    PRODUCTS,
    conformed,
)

_CAPTURES_SQL = f"(SELECT * FROM {CLEAN_SNAPSHOTS} WHERE id IS NOT NULL AND captured_at IS NOT NULL)"

ACCEPTED_ROWS_SQL = f"SELECT * EXCLUDE (captured_at, landed_at) FROM {CLEAN_SNAPSHOTS} WHERE NOT {OUT_OF_RANGE}"

DEDUPLICATED_CAPTURES_SQL = f"""
SELECT DISTINCT id, captured_at, currentPrice, rating, number_of_reviews, liked FROM {_CAPTURES_SQL}"""

CURRENT_PRODUCTS_SQL = f"""
SELECT id, captured_at, currentPrice, rating, name, brand, category, discount_percentage FROM {_CAPTURES_SQL}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY captured_at DESC, currentPrice, rating, name NULLS FIRST,
                           brand, category, discount_percentage NULLS FIRST) = 1"""

DAILY_BRAND_STATS_SQL = f"""
SELECT {CAPTURE_DATE} AS capture_date, brand, count(*) AS row_count,
       count(*) FILTER (discount_percentage > 0 AND NOT isnan(discount_percentage)) AS discounted_rows,
       min(currentPrice) AS min_price, max(currentPrice) AS max_price, avg(currentPrice) AS avg_price,
       avg(rating) AS avg_rating
FROM {CLEAN_SNAPSHOTS} WHERE captured_at IS NOT NULL GROUP BY 1, 2"""

QUALITY_WINDOWS_SQL = f"""
SELECT to_timestamp((floor(epoch_us(landed_at) / 3600e6) - hours_back) * 3600) AS window_start,
       count(*) AS raw_rows, count(*) FILTER (NOT {IS_COMPLETE}) AS dropped_rows,
       count(*) FILTER ({IS_COMPLETE} AND {OUT_OF_RANGE}) AS invalid_rows, invalid_rows > 0 AS alert
FROM (SELECT *, unnest(range(6)) AS hours_back FROM {conformed("catalog_snapshots")}) GROUP BY 1"""

PRICE_CHANGES_SQL = f"""
SELECT *, (new_price - old_price) / old_price * 100 AS change_percentage
FROM (SELECT id, captured_at, lag(captured_at) OVER w AS previous_at, lag(min(currentPrice)) OVER w AS old_price,
             min(currentPrice) AS new_price
      FROM {_CAPTURES_SQL} WHERE isfinite(currentPrice) AND currentPrice > 0 GROUP BY 1, 2
      WINDOW w AS (PARTITION BY id ORDER BY captured_at))
WHERE old_price <> new_price"""

MISMATCH_QUEUE_SQL = f"""
SELECT id, s.brand, s.category, CASE WHEN p.brand IS NULL THEN 'unknown' ELSE 'moved' END AS reason,
       p.brand AS known_brand, p.category AS known_category, count(*) AS row_count,
       min(landed_at) AS first_landed_at
FROM {CLEAN_SNAPSHOTS} s LEFT JOIN {PRODUCTS} p USING (id)
WHERE id IS NOT NULL AND (s.brand IS DISTINCT FROM p.brand OR s.category <> p.category)
GROUP BY 1, 2, 3, 4, 5, 6"""
