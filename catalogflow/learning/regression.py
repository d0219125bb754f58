"""Predict prices and ratings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from catalogflow.errors import TrainingError
from catalogflow.functions.measures import is_finite, is_valid_price
from catalogflow.functions.sizes import parse_quantities, approx_total_amount
from catalogflow.functions.text import words
from catalogflow.learning.holdout import Predictions, evaluate, is_held_out
from catalogflow.operators.joins import join_lookup
from catalogflow.session import cached
from catalogflow.sources.tables import read_products
from catalogflow.storage.scratch import pin

CATEGORY_HASH_BUCKETS = 256
WORD_HASH_BUCKETS = 128
# Regularisation strength, expressed as a pseudo-count of products with zero effect.
SHRINKAGE = 3.0

PRICE_ATTRIBUTES = ("brand", "category", "size", "details", "currentPrice")
RATING_ATTRIBUTES = (*PRICE_ATTRIBUTES, "rating", "number_of_reviews", "liked")


def price_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each held-out product from its brand, category, size and description.

    Every fifth id is held out, and the holdout error is logged.
    """
    return predict_prices(read_products(spark, data_dir, *PRICE_ATTRIBUTES)).rows


def rating_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a rating for each product without reviews, whose stored 0 is only a placeholder.

    Every fifth id among the reviewed products is held out and also predicted, and the holdout error is logged.
    """
    return impute_ratings(read_products(spark, data_dir, *RATING_ATTRIBUTES)).rows


def predict_prices(products: DataFrame) -> Predictions:
    """Predict prices by regressing on log price, so that brand and size effects are multiplicative."""
    size = col("size")
    measures = {
        "amount": approx_total_amount(size),
        "pack": parse_quantities(size)["pack_count"],
    }
    priced = products.filter(is_valid_price(col("currentPrice")))
    scored = estimate(priced, log("currentPrice"), ~is_held_out(), measures)
    errors = (
        avg(F.abs(col(col_name) - col("target")))
        for col_name in ("estimate", "baseline")
    )
    evaluation = evaluate(scored, "mean absolute error of ln(price)", *errors)
    predictions = scored.select(
        col("id").alias("product_id"),
        "currentPrice",
        exp("estimate").alias("predicted_price"),
    )
    return Predictions(predictions, evaluation)


def impute_ratings(products: DataFrame) -> Predictions:
    """Impute ratings with a model trained on reviewed products only. Training targets are clamped to [0, 5]."""
    products = products.withColumn(
        "reviewed", coalesce(col("number_of_reviews") > 0, lit(False))
    )
    measures = {
        name: col(name) for name in ("number_of_reviews", "liked", "currentPrice")
    }
    scored = estimate(
        products,
        _clamp(col("rating"), 0.0, 5.0),
        col("reviewed") & ~is_held_out(),
        measures,
    )
    errors = (
        sqrt(avg((col(col_name) - col("rating")) ** 2))
        for col_name in ("estimate", "baseline")
    )
    evaluation = evaluate(
        scored.filter("reviewed"), "root mean squared error of the rating", *errors
    )
    predicted = col("estimate").alias("predicted_rating")
    return Predictions(
        scored.select(col("id").alias("product_id"), "reviewed", "rating", predicted),
        evaluation,
    )


def estimate(
    products: DataFrame,
    target: Column,
    is_training: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return the non-training products with ``target``, its ``estimate`` and the training mean as ``baseline``.

    A ridge regression with a fixed number of features is fitted in one pass on the category, description
    words and log-transformed measures. Brand cardinality grows with the catalogue, so brand is not a
    feature. Instead, the residuals are averaged per category and per brand, and joined back.
    """
    examples = _with_features(
        products.withColumns({"target": target, "learned": is_training}), measures
    )
    with cached(examples):
        train_df = examples.filter("learned")
        count, mean, low, high = train_df.agg(
            F.count("*"), avg("target"), F.min("target"), F.max("target")
        ).first()
        if not count:
            raise TrainingError("there is no product to learn from")
        ridge = LinearRegression(
            labelCol="target",
            solver="normal",
            regParam=SHRINKAGE / count,
            standardization=False,
        )
        scored = pin(
            ridge.setPredictionCol("estimate")
            .fit(train_df)
            .transform(examples)
            .drop("features")
        )
    for group_col in ("category", "brand"):
        scored = _with_group_effects(scored, group_col)
    prediction_cols = {
        "estimate": _clamp(col("estimate"), low, high),
        "baseline": lit(mean),
    }
    return scored.filter(~col("learned")).withColumns(prediction_cols)


def _with_features(examples: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Replace ``details`` with a ``features`` vector. Missing measures are imputed as 0 and flagged by an indicator."""
    numeric_features = {}
    for name in measures:
        is_known = coalesce(is_finite(col(f"log_{name}")), lit(False))
        numeric_features[f"known_{name}"] = when(
            is_known, col(f"log_{name}")
        ).otherwise(0.0)
        numeric_features[f"unknown_{name}"] = (~is_known).cast("double")
    inputs = examples.withColumns(
        {f"log_{name}": log1p(value) for name, value in measures.items()}
    )
    inputs = inputs.withColumns(
        {**numeric_features, "shelf": array("category"), "words": words(col("details"))}
    )
    stages = [
        HashingTF(
            inputCol="shelf", outputCol="shelf_terms", numFeatures=CATEGORY_HASH_BUCKETS
        ),
        HashingTF(
            inputCol="words",
            outputCol="word_terms",
            numFeatures=WORD_HASH_BUCKETS,
            binary=True,
        ),
        VectorAssembler(
            inputCols=["shelf_terms", "word_terms", *numeric_features],
            outputCol="features",
        ),
    ]
    return (
        PipelineModel(stages)
        .transform(inputs)
        .select(*examples.drop("details").columns, "features")
    )


def _with_group_effects(scored: DataFrame, group_col: str) -> DataFrame:
    """Adjust each ``estimate`` by the shrunken mean residual of its group's training rows."""
    effect = F.sum(col("target") - col("estimate")) / (F.count("*") + SHRINKAGE)
    effects = pin(
        scored.filter("learned").groupBy(group_col).agg(effect.alias("effect"))
    )
    corrected = col("estimate") + zeroifnull("effect")
    return (
        join_lookup(scored, effects, [group_col], "left")
        .withColumn("estimate", corrected)
        .drop("effect")
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
