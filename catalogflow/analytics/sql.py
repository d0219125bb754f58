"""DuckDB SQL equivalents of the catalogue reports, defined over the input tables."""

from catalogflow.operators.sql import (
    CLEAN_EXPORT,
    CLEAN_OUTLET,
    CLEAN_SNAPSHOTS,
    CLEAN_UNTYPED,
    INGREDIENTS,
    PRODUCT_INGREDIENTS,
    PRODUCTS,
    with_quantities,
)

BRAND_SCORECARD_SQL = f"""
SELECT brand, count(*) AS product_count, count(DISTINCT category) AS category_count,
       avg(currentPrice) AS avg_price,
       count(*) FILTER (discount_percentage > 0 AND NOT isnan(discount_percentage)) AS discounted_products,
       sum(coalesce(number_of_reviews, 0)) AS total_reviews, sum(coalesce(liked, 0)) AS total_liked,
       sum(rating * number_of_reviews) FILTER (number_of_reviews > 0)
           / sum(number_of_reviews) FILTER (number_of_reviews > 0) AS weighted_rating
FROM {PRODUCTS} GROUP BY brand"""

BRAND_CATEGORY_CUBE_SQL = f"""
SELECT ['brand_category', 'brand', 'category', 'total'][grouping(brand, category) + 1] AS level,
       brand, category, count(*) AS row_count, count(DISTINCT id) AS product_count,
       avg(currentPrice) AS avg_price, avg(rating) AS avg_rating
FROM {CLEAN_SNAPSHOTS} GROUP BY CUBE (brand, category) HAVING count(*) > 0"""

MARKETING_LABEL_SUMMARY_SQL = f"""
SELECT label, count(*) AS product_count, count(DISTINCT brand) AS brand_count,
       avg(currentPrice) AS avg_price, avg(rating) AS avg_rating, avg(liked) AS avg_liked
FROM (SELECT DISTINCT id, brand, currentPrice, rating, liked,
             trim(lower(unnest(string_split(MarketingFlags_content, ';'))), ' ') AS label
      FROM {PRODUCTS})
WHERE label <> '' GROUP BY label"""

CATEGORY_PRICE_DISTRIBUTION_SQL = f"""
SELECT category, count(*) AS product_count, min(currentPrice) AS min_price,
       quantile_cont(currentPrice, 0.25) AS p25, quantile_cont(currentPrice, 0.5) AS p50,
       quantile_cont(currentPrice, 0.75) AS p75, quantile_cont(currentPrice, 0.9) AS p90,
       max(currentPrice) AS max_price, stddev_samp(currentPrice) AS stddev_price
FROM {PRODUCTS} WHERE isfinite(currentPrice) GROUP BY category"""

DISCOUNT_DEPTH_SUMMARY_SQL = f"""
SELECT category,
       CASE WHEN discount_percentage IS NULL OR isnan(discount_percentage) THEN 'unknown'
            WHEN discount_percentage < 0 THEN 'markup' WHEN discount_percentage = 0 THEN 'none'
            WHEN discount_percentage <= 20 THEN 'up_to_20' WHEN discount_percentage <= 40 THEN 'up_to_40'
            ELSE 'over_40' END AS band,
       count(*) AS product_count, count(*) / max(in_category) AS category_share,
       avg(currentPrice) AS avg_price, avg(rating) AS avg_rating
FROM (SELECT *, count(*) OVER (PARTITION BY category) AS in_category FROM {PRODUCTS}) GROUP BY 1, 2"""

CHANNEL_COMPARISON_SQL = f"""
SELECT category, online_only, exclusive, count(*) AS product_count, avg(currentPrice) AS avg_price,
       avg(rating) AS avg_rating, avg(review_density) AS avg_review_density,
       avg(currentPrice) / nullif(max(category_price), 0) AS price_index
FROM (SELECT *, avg(currentPrice) OVER (PARTITION BY category) AS category_price FROM {PRODUCTS})
GROUP BY 1, 2, 3"""

CATEGORY_CONCENTRATION_SQL = f"""
SELECT category, sum(reviews) AS total_reviews, count(*) AS brand_count,
       first(brand ORDER BY reviews DESC, brand) AS top_brand, max(share) AS top_share,
       sum(share * share) AS concentration
FROM (SELECT category, brand, sum(number_of_reviews) AS reviews,
             reviews / sum(reviews) OVER (PARTITION BY category) AS share
      FROM {PRODUCTS} WHERE number_of_reviews > 0 GROUP BY 1, 2)
GROUP BY category"""


def _average_rank_sql(column: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY category, {column})"
    return (
        f"rank() OVER (PARTITION BY category ORDER BY {column}) + ({tie_count} - 1) / 2"
    )


def _correlation_sql(rank: str) -> str:
    return f"CASE WHEN min(by_liked) < max(by_liked) AND min({rank}) < max({rank}) THEN corr(by_liked, {rank}) END"


ENGAGEMENT_CORRELATIONS_SQL = f"""
SELECT category, count(*) AS product_count, {_correlation_sql("by_reviews")} AS reviews_correlation,
       {_correlation_sql("by_rating")} AS rating_correlation, {_correlation_sql("by_price")} AS price_correlation
FROM (SELECT category, {_average_rank_sql("liked")} AS by_liked, {_average_rank_sql("number_of_reviews")} AS by_reviews,
             {_average_rank_sql("rating")} AS by_rating, {_average_rank_sql("currentPrice")} AS by_price
      FROM {PRODUCTS} WHERE liked IS NOT NULL AND number_of_reviews > 0)
GROUP BY category"""

TOP_RATED_PRODUCTS_SQL = f"""
SELECT category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY rating DESC, number_of_reviews DESC, id)
            AS INTEGER) AS position,
       id AS product_id, name AS product_name, brand, rating, number_of_reviews, currentPrice
FROM {PRODUCTS} WHERE number_of_reviews >= 20 QUALIFY position <= 10"""

LIKED_PARETO_SQL = f"""
SELECT id AS product_id, brand, liked, row_number() OVER w AS position,
       sum(liked) OVER w / sum(liked) OVER () AS cumulative_share,
       5 * (sum(liked) OVER w - liked) < 4 * sum(liked) OVER () AS in_core
FROM {PRODUCTS} WHERE liked > 0 WINDOW w AS (ORDER BY liked DESC, id)"""

SIZE_QUANTITIES_SQL = f"""
SELECT id, size, pack_count, millilitres, grams, ounces FROM {with_quantities("catalog_raw")}"""

UNIT_PRICE_RANKING_SQL = f"""
SELECT *, rank() OVER (PARTITION BY category, unit ORDER BY unit_price) AS price_rank
FROM (SELECT id AS product_id, category, CASE WHEN millilitres IS NULL THEN 'g' ELSE 'ml' END AS unit,
             pack_count * coalesce(millilitres, grams) AS total_amount, currentPrice / total_amount AS unit_price
      FROM {with_quantities(PRODUCTS)} WHERE total_amount > 0 AND currentPrice > 0)"""

PRODUCT_OPTION_BRIDGE_SQL = f"""
SELECT id AS product_id, CAST(row_number() OVER (PARTITION BY id ORDER BY min(place)) AS INTEGER) AS position,
       option_name, CAST(count(*) OVER (PARTITION BY id) AS INTEGER) AS option_count
FROM (SELECT id, trim(unnest(pieces), ' ') AS option_name, generate_subscripts(pieces, 1) AS place
      FROM (SELECT id, string_split(options, '|') AS pieces FROM {PRODUCTS}))
WHERE option_name <> '' GROUP BY id, option_name"""

SOURCE_PRICE_COMPARISON_SQL = f"""
WITH offers AS (
    SELECT id, place, min(currentPrice) AS price
    FROM (SELECT id, currentPrice, 1 AS place FROM {CLEAN_EXPORT}
          UNION ALL SELECT id, currentPrice, 2 FROM {CLEAN_UNTYPED}
          UNION ALL SELECT id, currentPrice, 3 FROM {CLEAN_OUTLET})
    WHERE id IS NOT NULL AND isfinite(currentPrice) AND currentPrice > 0 GROUP BY id, place)
SELECT id, min(price) FILTER (place = 1) AS raw_price, min(price) FILTER (place = 2) AS untyped_price,
       min(price) FILTER (place = 3) AS outlet_price, max(price) - min(price) AS price_gap,
       ['raw', 'untyped', 'outlet'][first(place ORDER BY price, place)] AS cheapest_source
FROM offers GROUP BY id HAVING count(*) > 1"""

INGREDIENT_USAGE_SQL = f"""
WITH mentions AS (
    SELECT id, unnest(pieces) AS ingredient, pieces[1] AS head
    FROM (SELECT id, {INGREDIENTS} AS pieces FROM catalog_raw WHERE id IS NOT NULL))
SELECT ingredient, count(DISTINCT id) AS product_count,
       count(DISTINCT id) / (SELECT count(DISTINCT id) FROM mentions) AS product_share,
       count(DISTINCT id) FILTER (ingredient = head) AS lead_count
FROM mentions GROUP BY ingredient"""

FREQUENT_INGREDIENT_SETS_SQL = f"""
WITH holds AS MATERIALIZED {PRODUCT_INGREDIENTS},
total AS (SELECT count(DISTINCT id) AS n FROM holds),
items AS MATERIALIZED (
    SELECT id, ingredient AS item, count(*) OVER (PARTITION BY ingredient) / (SELECT n FROM total) AS share
    FROM holds QUALIFY count(*) OVER (PARTITION BY ingredient) * 50 >= (SELECT n FROM total)),
twos AS (SELECT id, a.item || ',' || b.item AS members, b.item, a.share * b.share AS share
         FROM items a JOIN items b USING (id) WHERE a.item < b.item),
threes AS (SELECT id, members || ',' || b.item AS members, b.item, a.share * b.share AS share
           FROM twos a JOIN items b USING (id) WHERE a.item < b.item),
fours AS (SELECT id, members || ',' || b.item AS members, b.item, a.share * b.share AS share
          FROM (SELECT * FROM threes QUALIFY count(*) OVER (PARTITION BY members) >= 20) a
          JOIN items b USING (id) WHERE a.item < b.item)
SELECT members AS ingredient_set, set_size, count(*) AS product_count,
       count(*) / (SELECT n FROM total) / max(share) AS lift
FROM (SELECT *, 2 AS set_size FROM twos UNION ALL SELECT *, 3 FROM threes UNION ALL SELECT *, 4 FROM fours)
GROUP BY 1, 2 HAVING count(*) >= 20 AND count(*) * 50 >= (SELECT n FROM total)"""

COMMON_INGREDIENTS_SQL = f"""
WITH listing AS (SELECT list_distinct({INGREDIENTS}) AS pieces FROM catalog_snapshots)
SELECT ingredient, count(*) AS estimated_rows FROM (SELECT unnest(pieces) AS ingredient FROM listing)
GROUP BY ingredient HAVING count(*) * 50 >= (SELECT count(*) FROM listing WHERE len(pieces) > 0)"""
