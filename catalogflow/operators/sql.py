"""DuckDB SQL equivalents of the cleaning rules, shared by each package's ``sql`` module.

No job runs this SQL. It is a reference implementation that tests compare job output against.
"""

from __future__ import annotations


def rounded(value: str, scale: int) -> str:
    """Return SQL that rounds a double's shortest decimal representation half away from zero."""
    rounded_decimal = (
        f"round(CAST(CAST({value} AS VARCHAR) AS DECIMAL(38, 20)), {scale})"
    )
    return f"CASE WHEN abs({value}) < 1e17 THEN CAST(CAST({rounded_decimal} AS VARCHAR) AS DOUBLE) ELSE {value} END"


def number(text: str) -> str:
    trimmed = rf"regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g')"
    pattern = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DOUBLE) END"


def flag(text: str) -> str:
    normalized = rf"lower(regexp_replace({text}, '^[\s\v]+|[\s\v]+$', '', 'g'))"
    return f"""CASE WHEN {normalized} IN ('t', 'true', 'y', 'yes', '1') THEN true
                    WHEN {normalized} IN ('f', 'false', 'n', 'no', '0') THEN false END"""


def conformed(table: str) -> str:
    return f"""(
    SELECT * EXCLUDE (love, price, value_price, limited_edition, limited_time_offer)
             REPLACE (CAST(number_of_reviews AS DOUBLE) AS number_of_reviews,
                      CAST(online_only AS BOOLEAN) AS online_only, CAST(exclusive AS BOOLEAN) AS exclusive),
           CAST(love AS DOUBLE) AS liked, price AS currentPrice, value_price AS originalPrice
    FROM {table})"""


IS_COMPLETE = """(brand IS NOT NULL AND category IS NOT NULL
    AND NOT coalesce(isnan(currentPrice), true) AND NOT coalesce(isnan(rating), true))"""
RATING_OUT_OF_RANGE = (
    "coalesce((rating < 0 OR rating > 5) AND NOT isnan(rating), false)"
)
OUT_OF_RANGE = f"({RATING_OUT_OF_RANGE} OR coalesce(currentPrice < 0, false) OR coalesce(originalPrice < 0, false))"
FAILED_CHECKS = f"""CAST(coalesce(bool_or({RATING_OUT_OF_RANGE})::INT, 0) + coalesce(bool_or(currentPrice < 0)::INT, 0)
    + coalesce(bool_or(originalPrice < 0)::INT, 0) AS BIGINT)"""

SIZE_VALUE = "TRY_CAST(regexp_replace(size, '[^0-9.]', '', 'g') AS DOUBLE)"
SIZE_UNIT = "CASE WHEN size ILIKE '%ml%' THEN 'ml' WHEN size ILIKE '%oz%' THEN 'oz' END"
DISCOUNT = rounded("(originalPrice - currentPrice) / nullif(originalPrice, 0) * 100", 2)
REVIEW_DENSITY = rounded("number_of_reviews / nullif(liked, 0)", 3)


def cleaned(table: str) -> str:
    return f"""(
    SELECT * REPLACE (lower(trim(brand, ' ')) AS brand, lower(trim(category, ' ')) AS category,
                      trim(name, ' ') AS name),
           {SIZE_VALUE} AS size_value, {SIZE_UNIT} AS size_unit,
           {DISCOUNT} AS discount_percentage, {REVIEW_DENSITY} AS review_density
    FROM {table} WHERE {IS_COMPLETE})"""


TYPED = f"""(
    SELECT * REPLACE ({number("rating")} AS rating, {number("number_of_reviews")} AS number_of_reviews,
                      {number("love")} AS love, {number("price")} AS price,
                      {number("value_price")} AS value_price,
                      {flag("online_only")} AS online_only, {flag("exclusive")} AS exclusive)
    FROM catalog_untyped)"""

CLEAN_EXPORT = cleaned(conformed("catalog_raw"))
CLEAN_SNAPSHOTS = cleaned(conformed("catalog_snapshots"))
CLEAN_UNTYPED = cleaned(conformed(TYPED))
CLEAN_OUTLET = cleaned("""(
    SELECT * EXCLUDE (value_price, limited_edition)
             REPLACE (CAST(number_of_reviews AS DOUBLE) AS number_of_reviews, CAST(liked AS DOUBLE) AS liked),
           value_price AS originalPrice
    FROM catalog_outlet)""")

SURVIVOR_ORDER = ", ".join(
    f"{column} NULLS FIRST"
    for column in """name currentPrice brand category size rating number_of_reviews liked originalPrice URL
    MarketingFlags MarketingFlags_content options details how_to_use ingredients online_only exclusive""".split()
)
SURVIVORS = f"""(
    SELECT *, count(*) OVER (PARTITION BY id) AS source_rows FROM {CLEAN_EXPORT}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {SURVIVOR_ORDER}) = 1)"""
PRODUCTS = f"(SELECT * FROM {SURVIVORS} WHERE id IS NOT NULL)"

CAPTURE_DATE = "CAST(make_timestamp(epoch_us(captured_at)) AS DATE)"
DELAY_SECONDS = "((epoch_us(landed_at) - epoch_us(captured_at)) / 1e6)"

INGREDIENTS = r"""list_filter(
    list_transform(string_split(lower(ingredients), ','),
                   lambda piece: regexp_replace(piece, '^[\s\v.]+|[\s\v.]+$', '', 'g')),
    lambda piece: piece <> '')"""
PRODUCT_INGREDIENTS = f"""(
    SELECT DISTINCT id, unnest({INGREDIENTS}) AS ingredient FROM catalog_raw WHERE id IS NOT NULL)"""


def with_quantities(table: str) -> str:
    """Return a subquery that adds ``pack_count``, ``millilitres``, ``grams`` and ``ounces``."""

    def extract_quantity(unit: str) -> str:
        candidates = f"regexp_extract_all(lower(size), '([0-9.,]+) *(fl\\.? *oz|[a-z]+)[a-z]*', 0)"
        pattern = rf"((\d{{1,3}}(,\d{{3}})+|\d+)(\.\d+)?|\.\d+) *{unit}"
        first_match = f"list_filter({candidates}, lambda run: regexp_full_match(run, '{pattern}'))[1]"
        return f"CAST(replace(regexp_extract({first_match}, '^[0-9.,]+'), ',', '') AS DOUBLE)"

    ounces = extract_quantity(r"(fl\.? *)?oz")
    return rf"""(
    SELECT *, CASE WHEN coalesce(millilitres, grams, ounces) IS NOT NULL THEN
        coalesce(TRY_CAST(regexp_extract(lower(size), '^ *(\d{{1,4}}) *x', 1) AS INTEGER), 1) END AS pack_count
    FROM (SELECT *, {extract_quantity("ml")} AS millilitres, {extract_quantity("g")} AS grams, {ounces} AS ounces FROM {table}))"""
