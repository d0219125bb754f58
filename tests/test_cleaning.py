"""Tests for individual cleaning rules and data quality checks."""

import math

import pytest
from pyspark.sql.functions import col, lit, struct

from catalogflow.errors import SchemaError, ValidationError
from catalogflow.functions.sizes import parse_quantities
from catalogflow.operators.cleaning import clean
from catalogflow.operators.expectations import (
    Between,
    FloatingType,
    NotNull,
    evaluate,
    require,
)
from catalogflow.operators.survivors import deduplicate_by_key
from catalogflow.schemas import CLEAN_COLUMNS
from catalogflow.sources.tables import FULL_EXPORT, read_clean, read_table
from tests.awkward import TEXT_COLUMNS, make_product
from tests.helpers import assert_same_rows, collect_sorted_column, create_df


def collect_cleaned_values(spark, rows, *columns, table="catalog_raw"):
    rows_with_ids = [{**row, "id": row_id} for row_id, row in enumerate(rows)]
    return [
        tuple(row)
        for row in clean(create_df(spark, rows_with_ids, table))
        .orderBy("id")
        .select(*columns)
        .collect()
    ]


def untyped(**overrides):
    return make_product(**{**dict.fromkeys(TEXT_COLUMNS, "1"), **overrides})


def test_renames_and_orders_columns(spark):
    assert tuple(clean(create_df(spark, [make_product()])).columns) == CLEAN_COLUMNS


def test_size_value_concatenates_all_digits(spark):
    cases = {
        "1.7 oz/ 50 mL": (1.75, "ml"),
        "5 x 0.16oz/5mL": (50.165, "ml"),
        "0.5 fl. oz.": (None, "oz"),
        "30ML": (30.0, "ml"),
        "1.": (1.0, None),
        "Dozen": (None, "oz"),
        **dict.fromkeys([".", "no size", "", None], (None, None)),
    }
    assert collect_cleaned_values(
        spark, [make_product(size=size) for size in cases], "size_value", "size_unit"
    ) == [*cases.values()]


def test_parses_quantities_by_unit(spark):
    cases = {
        "5 x 0.16oz/5mL": (5, 5.0, None, 0.16),
        "0.5 fl. oz.": (1, None, None, 0.5),
        "1,000 mL or 2 ml": (1, 1000.0, None, None),
        " 2X .5 G": (2, None, 0.5, None),
        "12345 x 3 g": (1, None, 3.0, None),
        **dict.fromkeys(
            ["Dozen", "3 grams", "1,00 ml", "2 x large", None], (None, None, None, None)
        ),
    }
    df = create_df(spark, [make_product(size=size) for size in cases])
    parsed_df = df.select("size", struct(*parse_quantities(col("size")).values()))
    assert {
        size: tuple(quantities) for size, quantities in parsed_df.collect()
    } == cases


def test_ratios_round_half_away_from_zero_and_handle_division_by_zero(spark):
    rows = [
        make_product(price=799.0, value_price=800.0, number_of_reviews=2001, love=2000),
        make_product(price=801.0, value_price=800.0, number_of_reviews=None),
        make_product(value_price=0.0, love=0),
    ]
    expected = [(0.13, 1.001), (-0.13, None), (None, None)]
    assert (
        collect_cleaned_values(spark, rows, "discount_percentage", "review_density")
        == expected
    )


def test_drops_rows_only_for_null_or_nan(spark):
    missing_values = [
        dict(brand=None),
        dict(category=None),
        dict(price=math.nan),
        dict(rating=None),
    ]
    rows = [
        *(make_product(**overrides) for overrides in missing_values),
        make_product(brand="  "),
        make_product(brand=" \tÉ\u00a0 ", price=-1.0),
    ]
    assert collect_cleaned_values(spark, rows, "brand") == [("",), ("\té\u00a0",)]


def test_string_values_are_cast_or_become_null(spark):
    numbers = {
        " 1.5 ": 1.5,
        "1e3": 1000.0,
        "+.5": 0.5,
        "-INF": -math.inf,
        "1,200": None,
        "$5": None,
        "": None,
    }
    flags = {
        "yes": True,
        " Y": True,
        "False": False,
        "0": False,
        "2": None,
        "1.0": None,
        "maybe": None,
    }
    rows = [
        untyped(love=number, exclusive=flag) for number, flag in zip(numbers, flags)
    ]
    actual = collect_cleaned_values(
        spark, rows, "liked", "exclusive", table="catalog_untyped"
    )
    assert actual == [*zip(numbers.values(), flags.values())]


def test_allows_missing_optional_columns_and_preserves_unknown_columns(spark):
    export_df = (
        create_df(spark, [make_product()])
        .drop("exclusive", "limited_edition")
        .withColumn("stock.note", lit("low"))
    )
    row = deduplicate_by_key(clean(export_df)).first()
    assert row["stock.note"] == "low" and "exclusive" not in row


def test_schema_error_lists_missing_required_columns(spark):
    with pytest.raises(SchemaError, match="size, love"):
        clean(create_df(spark, []).drop("love", "size"))


def test_rejects_input_with_both_original_and_renamed_column(spark):
    with pytest.raises(SchemaError, match="love and liked"):
        clean(create_df(spark, []).withColumn("liked", lit(1)))


def test_range_checks_accept_null_nan_and_boundary_values(spark):
    df = create_df(
        spark,
        [
            make_product(rating=rating)
            for rating in (math.nan, None, 0.0, 5.0, -1.0, math.inf)
        ],
    )
    suite = [
        Between("rating", 0, 5),
        Between("rating", 0),
        NotNull("rating"),
        FloatingType("id"),
        FloatingType("price"),
    ]
    report = [
        (check.unexpected_count, check.success, check.suite_success)
        for check in evaluate(df, suite).collect()
    ]
    assert report == [
        (2, False, False),
        (1, False, False),
        (1, False, False),
        (0, False, False),
        (0, True, False),
    ]
    with pytest.raises(ValidationError, match="floating_type on id"):
        require(df, suite)


@pytest.mark.parametrize(
    "column",
    [
        "brand",
        "size_unit",
        "discount_percentage",
        "review_density",
        "options",
        "exclusive",
    ],
)
def test_deduplication_selects_same_row_for_column_subset(spark, awkward_dir, column):
    df = read_clean(spark, awkward_dir, FULL_EXPORT)
    expected_df = deduplicate_by_key(df).select("id", column, "source_rows")
    assert_same_rows(deduplicate_by_key(df.repartition(5), [column]), expected_df)


def test_null_ids_deduplicate_to_one_product(spark):
    df = clean(
        create_df(
            spark,
            [
                make_product(id=None, name="b"),
                make_product(id=None, name=None),
                make_product(id=None, name="a"),
            ],
        )
    )
    assert collect_sorted_column(deduplicate_by_key(df), "name") == [None]
