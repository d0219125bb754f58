"""Tests that evaluate models on held-out products or against reference solutions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, spark_partition_id, when

from catalogflow.errors import TrainingError
from catalogflow.learning import categories as category_model
from catalogflow.learning.categories import category_prediction, predict_categories
from catalogflow.learning.premium import fit_brand_premiums, brand_price_premium
from catalogflow.learning.regression import (
    RATING_ATTRIBUTES,
    impute_ratings,
    predict_prices,
    price_prediction,
    rating_imputation,
)
from catalogflow.learning.segments import product_segments
from catalogflow.operators.sql import PRODUCTS
from catalogflow.sources.tables import FULL_EXPORT, read_products, read_table
from tests.awkward import make_product, write_tables
from tests.helpers import (
    assert_same_rows,
    collect_sorted_column,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
)

PRICED_PRODUCTS_SQL = f"SELECT id, brand, category, currentPrice FROM {PRODUCTS} WHERE isfinite(currentPrice) AND currentPrice > 0"


def get_labels_by_id(data_dir):
    labels_by_id = defaultdict(list)
    for row in read_table_rows(data_dir, "catalog_raw"):
        if row["id"] is not None:
            labels_by_id[row["id"]] += filter(
                None, [(row["category"] or "").strip(" ").lower()]
            )
    return labels_by_id, Counter(
        label
        for product_id, labels in labels_by_id.items()
        if product_id % 5
        for label in labels
    )


def test_categories_are_predicted_for_held_out_and_unlabelled_ids(spark, data_dir):
    labels_by_id, train_label_counts = get_labels_by_id(data_dir)
    rows = collect_rows(category_prediction(spark, data_dir))
    expected = [
        (product_id, bool(labels))
        for product_id, labels in labels_by_id.items()
        if product_id % 5 == 0 or not labels
    ]
    assert sorted((row["id"], row["has_label"]) for row in rows) == sorted(expected)
    assert {row["predicted_category"] for row in rows} <= set(train_label_counts)


def test_category_accuracy_exceeds_threshold(spark, shop_dir):
    labels_by_id, train_label_counts = get_labels_by_id(shop_dir)
    predictions_df, evaluation = predict_categories(
        read_table(spark, shop_dir, FULL_EXPORT)
    )
    predictions = [
        (row.predicted_category, labels_by_id[row.id])
        for row in predictions_df.collect()
        if row.has_label
    ]
    assert evaluation.model == pytest.approx(
        np.mean([predicted in labels for predicted, labels in predictions])
    )
    assert evaluation.baseline == pytest.approx(
        np.mean(
            [
                train_label_counts.most_common(1)[0][0] in labels
                for _, labels in predictions
            ]
        )
    )
    assert evaluation.model > 0.75


def test_predicts_rarest_of_thousands_of_labels(spark, tmp_path):
    def make_example(index, **overrides):
        return make_product(
            **dict(
                id=5 * index + 1,
                category=f"c{index}",
                name=f"n{index}",
                size=str(index),
            )
            | overrides
        )

    rows = [
        make_example(index)
        for index in range(2100)
        for _ in range(1 if index == 2099 else 2)
    ]
    rows += [
        make_example(2099, id=0, category=None),
        make_example(7, id=5),
        make_example(9999, id=10),
    ]
    predictions = category_prediction(
        spark, write_tables(tmp_path, catalog_raw=rows)
    ).collect()
    assert sorted(predictions) == [
        (0, False, "c2099"),
        (5, True, "c7"),
        (10, True, "c0"),
    ]


def test_scoring_parallelism_scales_with_input_when_weights_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(category_model, "MOST_BROADCAST_ROWS", 5)
    monkeypatch.setattr(category_model, "TERMS_PER_TASK", 100)
    features_df = spark.range(1, 1001).select("id", array(lit(0), "id").alias("terms"))
    terms_df = spark.range(1001).selectExpr(
        "id AS term", "explode(array(1L, 2L, 3L)) AS label"
    )
    weights_df = terms_df.selectExpr(
        "*", "if(term = 0, 1000, 3) AS uses", "term + label AS weight"
    )
    scores = (
        category_model._sum_term_weights(features_df, weights_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = [
        (product_id, label, product_id + 2 * label)
        for product_id in range(1, 1001)
        for label in (1, 2, 3)
    ]
    assert sorted(row[:3] for row in scores) == expected
    assert max(Counter(row.task for row in scores).values()) < 3 * 80


def test_prices_are_predicted_for_held_out_products(spark, data_dir):
    rows = collect_rows(price_prediction(spark, data_dir))
    expected = [
        (row["id"], row["currentPrice"])
        for row in run_duckdb_query(data_dir, f"{PRICED_PRODUCTS_SQL} AND id % 5 = 0")
    ]
    assert sorted((row["product_id"], row["currentPrice"]) for row in rows) == sorted(
        expected
    )
    assert all(0 < row["predicted_price"] < math.inf for row in rows)


def test_price_model_outperforms_mean_baseline(spark, shop_dir):
    mean_log_price = np.mean(
        [
            math.log(row["currentPrice"])
            for row in run_duckdb_query(
                shop_dir, f"{PRICED_PRODUCTS_SQL} AND id % 5 <> 0"
            )
        ]
    )
    predictions_df, evaluation = predict_prices(
        read_products(spark, shop_dir, *RATING_ATTRIBUTES)
    )
    actual, predicted = np.log(
        predictions_df.select("currentPrice", "predicted_price").collect()
    ).T
    expected_mae = [
        abs(estimate - actual).mean() for estimate in (predicted, mean_log_price)
    ]
    assert [evaluation.model, evaluation.baseline] == pytest.approx(expected_mae)
    assert evaluation.model < 0.55 * evaluation.baseline


def test_ratings_are_predicted_for_unreviewed_and_held_out_products(spark, data_dir):
    predictions_df = rating_imputation(spark, data_dir)
    expected_sql = f"""SELECT id AS product_id, coalesce(number_of_reviews > 0, false) AS reviewed, rating
                   FROM {PRODUCTS} WHERE id % 5 = 0 OR NOT reviewed"""
    assert_same_rows(
        predictions_df.drop("predicted_rating"),
        run_duckdb_query(data_dir, expected_sql),
    )
    assert all(
        0 <= rating <= 5
        for rating in collect_sorted_column(predictions_df, "predicted_rating")
    )


def test_rating_model_outperforms_mean_baseline(spark, shop_dir):
    mean_rating_sql = f"SELECT avg(rating) AS mean FROM {PRODUCTS} WHERE number_of_reviews > 0 AND id % 5 <> 0"
    [train_stats] = run_duckdb_query(shop_dir, mean_rating_sql)
    predictions_df, evaluation = impute_ratings(
        read_products(spark, shop_dir, *RATING_ATTRIBUTES)
    )
    actual, predicted = np.array(
        predictions_df.filter("reviewed").select("rating", "predicted_rating").collect()
    ).T
    expected_rmse = [
        np.sqrt(np.mean((estimate - actual) ** 2))
        for estimate in (predicted, train_stats["mean"])
    ]
    assert [evaluation.model, evaluation.baseline] == pytest.approx(expected_rmse)
    assert evaluation.model < 0.82 * evaluation.baseline


@pytest.mark.parametrize(
    "predict, column, value",
    [
        (predict_categories, "category", "x"),
        (predict_prices, "currentPrice", 3.0),
        (impute_ratings, "rating", 1.0),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, shop_dir, predict, column, value
):
    if predict is predict_categories:
        input_df = read_table(spark, shop_dir, FULL_EXPORT)
    else:
        input_df = read_products(spark, shop_dir, *RATING_ATTRIBUTES).filter(
            "currentPrice > 0"
        )
    altered_df = input_df.withColumn(
        column, when(col("id") % 5 == 0, value).otherwise(col(column))
    )
    original_predictions_df, altered_predictions_df = (
        predict(df).rows.drop(column, "has_label") for df in (input_df, altered_df)
    )
    assert_same_rows(original_predictions_df, altered_predictions_df)


@pytest.mark.parametrize(
    "job", [category_prediction, price_prediction, rating_imputation]
)
def test_training_requires_at_least_one_product(spark, tmp_path, job):
    single_example_dir = write_tables(
        tmp_path / "one",
        catalog_raw=[make_product(id=1), make_product(id=5, brand="New")],
    )
    assert job(spark, single_example_dir).count() == 1
    with pytest.raises(TrainingError):
        job(spark, write_tables(tmp_path / "none", catalog_raw=[make_product(id=5)]))


def fit_least_squares_premiums(products):
    brands, categories = (
        sorted({row[name] for row in products}) for name in ("brand", "category")
    )
    design_matrix = np.zeros((len(products), len(brands) + len(categories)))
    for design_row, row in zip(design_matrix, products):
        design_row[
            [
                brands.index(row["brand"]),
                len(brands) + categories.index(row["category"]),
            ]
        ] = 1
    penalty = np.diag([5.0] * len(brands) + [0.0] * len(categories))
    log_prices = np.log([row["currentPrice"] for row in products])
    coefficients = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty, design_matrix.T @ log_prices
    )
    return dict(zip(brands, np.exp(coefficients)))


def test_premiums_match_least_squares_solution(spark, data_dir):
    products = run_duckdb_query(data_dir, PRICED_PRODUCTS_SQL)
    rows = brand_price_premium(spark, data_dir).collect()
    assert {row.brand: row.premium for row in rows} == pytest.approx(
        fit_least_squares_premiums(products), rel=1e-8
    )
    assert {row.brand: row.product_count for row in rows} == Counter(
        row["brand"] for row in products
    )


def test_premiums_match_least_squares_solution_with_many_categories(spark):
    rng = np.random.default_rng(1)
    rows = [
        (f"b{rng.integers(60)}", f"c{rng.integers(700)}", float(rng.uniform(1, 90)))
        for _ in range(3000)
    ]
    products_df = spark.createDataFrame(
        rows, "brand string, category string, currentPrice double"
    )
    expected = fit_least_squares_premiums(collect_rows(products_df))
    assert {
        row.brand: row.premium for row in fit_brand_premiums(products_df).collect()
    } == pytest.approx(expected, rel=1e-8)


def compute_squared_distances(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, data_dir):
    features_sql = f"""SELECT id, rating, ln(1 + currentPrice), ln(1 + number_of_reviews), ln(1 + liked) FROM {PRODUCTS}
               WHERE isfinite(currentPrice) AND currentPrice >= 0 AND number_of_reviews >= 0 AND liked >= 0
               ORDER BY id"""
    ids, *features = zip(
        *(row.values() for row in run_duckdb_query(data_dir, features_sql))
    )
    points = np.array(
        [(values - np.mean(values)) / np.std(values) for values in features]
    ).T
    actual_ids, segments = zip(*sorted(product_segments(spark, data_dir).collect()))
    assert actual_ids == ids and set(segments) == set(range(6))

    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(20):
        labels = (
            ((points[:, None] - rng.choice(points, 6)) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(40):
            labels = compute_squared_distances(points, labels).argmin(axis=1)
        best_inertia = min(
            best_inertia, compute_squared_distances(points, labels).min(axis=1).sum()
        )
    distances = compute_squared_distances(points, np.array(segments))
    assert np.mean(distances.argmin(axis=1) == segments) > 0.97
    assert distances[np.arange(len(points)), segments].sum() < 1.15 * best_inertia


@pytest.mark.parametrize(
    "prices", [[], [5.0], [5.0, 9.0], [1.0, 1.001, 1.002, 50.0, 50.01, 9e9]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_point(
    spark, tmp_path, prices
):
    rows = [
        make_product(id=product_id, price=price)
        for product_id, price in enumerate(prices + prices[:1] * 500)
    ]
    segments_df = product_segments(spark, write_tables(tmp_path, catalog_raw=rows))
    assert segments_df.count() == len(rows) and len(
        set(collect_sorted_column(segments_df, "segment"))
    ) == len(prices)
