"""Predict a product's category from its text fields with a naive Bayes classifier.

The model is a table with a weight for each observed (term, label) pair, and products are scored with
a join. This scales to any number of labels and terms without sampling the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    log,
    log1p,
    log2,
    lower,
    min_by,
    nullif,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from catalogflow.errors import TrainingError
from catalogflow.functions.sets import hash_items
from catalogflow.functions.text import parse_ingredients, normalize_name, words
from catalogflow.learning.holdout import Predictions, evaluate, is_held_out
from catalogflow.operators.joins import MOST_BROADCAST_ROWS, with_group_aggregates
from catalogflow.session import task_count
from catalogflow.sources.tables import FULL_EXPORT, read_table
from catalogflow.storage.scratch import pin

# Jelinek-Mercer smoothing: the weight of the catalogue-wide term distribution in each label's distribution.
SMOOTHING = 0.1

# Target number of terms per scoring task, regardless of catalogue size.
TERMS_PER_TASK = 500_000

# Weights are fixed-point integers (millionths), so sums do not depend on the order of addition.
_PRECISION = 10**6


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlabelled product, so that cleaning need not drop it.

    Every fifth id is held out and also predicted, and the holdout accuracy is logged.
    """
    return predict_categories(read_table(spark, data_dir, FULL_EXPORT)).rows


def predict_categories(export: DataFrame) -> Predictions:
    """Assign each non-training id the most likely label it shares a term with, defaulting to the majority label."""
    label = nullif(normalize_name(col("category")), lit(""))
    examples = pin(
        export.filter(col("id").isNotNull()).select(
            "id", label.alias("category"), _extract_terms().alias("terms")
        )
    )
    is_training = col("category").isNotNull() & ~is_held_out()
    train_df = examples.filter(is_training)
    label_aggs = F.count("*").alias("rows"), F.sum(size("terms")).alias("label_terms")
    label_stats = pin(
        train_df.groupBy("category", xxhash64("category").alias("label")).agg(
            *label_aggs
        )
    )
    majority_label = min_by("category", struct(-col("rows"), "category"))
    majority_label, total_terms = label_stats.agg(
        majority_label, F.sum("label_terms")
    ).first()
    if majority_label is None:
        raise TrainingError("there is no labelled product to learn from")

    inference_df = pin(
        examples.filter(~is_training).join(
            train_df.select("id").distinct(), "id", "left_anti"
        )
    )
    weight_sums = _sum_term_weights(
        inference_df, pin(_compute_term_weights(train_df, label_stats, total_terms))
    )
    score = col("evidence") + log("rows") * _PRECISION
    best = (
        weight_sums.join(label_stats, "label")
        .groupBy("id")
        .agg(F.max(struct(score, "category")).alias("best"))
    )
    products = (
        inference_df.groupBy("id")
        .agg(collect_set("category").alias("labels"))
        .join(best, "id", "left")
    )
    products = pin(
        products.withColumn(
            "predicted_category", coalesce("best.category", lit(majority_label))
        )
    )

    products = products.withColumn("has_label", size("labels") > 0)
    prediction_cols = col("predicted_category"), lit(majority_label)
    accuracies = (
        avg(array_contains("labels", prediction).cast("int"))
        for prediction in prediction_cols
    )
    evaluation = evaluate(
        products.filter("has_label"), "accuracy of the category", *accuracies
    )
    return Predictions(
        products.select("id", "has_label", "predicted_category"), evaluation
    )


def _extract_terms() -> Column:
    """Extract distinct hashed terms from the text fields, ingredients and size. Name words are separate features."""
    terms = concat(
        transform(words(col("name")), lambda word: concat(lit("name:"), word)),
        words(concat_ws(" ", "details", "how_to_use")),
        parse_ingredients(coalesce("ingredients", lit(""))),
        array(concat_ws(":", lit("size"), lower("size"))),
    )
    return array_distinct(hash_items(terms))


def _compute_term_weights(
    train_df: DataFrame, label_stats: DataFrame, total_terms: int
) -> DataFrame:
    """Compute the log-likelihood ratio of each ``term`` under a ``label`` versus a label it never occurs with."""
    occurrences = train_df.select(
        xxhash64("category").alias("label"), explode("terms").alias("term")
    )
    counts = with_group_aggregates(
        pin(occurrences.groupBy("term", "label").count()),
        "term",
        F.sum("count").alias("uses"),
    )
    lift = (col("count") / col("label_terms")) / (col("uses") / total_terms)
    weight = log1p(lift * (1 - SMOOTHING) / SMOOTHING) * _PRECISION
    return counts.join(label_stats, "label").select(
        "term", "label", "uses", weight.cast("long").alias("weight")
    )


def _sum_term_weights(inference_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum the term weights for each ``id`` and ``label``, partitioned by product.

    Shuffling by term causes skew: a task with a frequent term would hold sums for nearly every product and label.
    Weights of frequent terms are therefore broadcast, and only the remaining terms use a sort-merge join.
    """
    total_terms = inference_df.agg(zeroifnull(F.sum(size("terms")))).first()[0]
    num_partitions = max(
        task_count(inference_df.sparkSession), -(-total_terms // TERMS_PER_TASK)
    )
    terms = (
        inference_df.repartition(num_partitions, "id")
        .select("id", explode("terms").alias("term"))
        .distinct()
    )

    is_frequent = _is_frequent_term(weights)
    frequent_weights = weights.filter(is_frequent)
    rare_weights = weights.filter(~is_frequent)
    frequent_sums = (
        terms.join(broadcast(frequent_weights), "term")
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    rare_terms = terms.join(
        broadcast(frequent_weights.select("term").distinct()), "term", "left_anti"
    )
    rare_matches = rare_terms.join(rare_weights.hint("merge"), "term").select(
        "id", "label", "weight"
    )
    return (
        frequent_sums.union(rare_matches)
        .repartition(num_partitions, "id")
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("evidence"))
    )


def _is_frequent_term(weights: DataFrame) -> Column:
    """Return a predicate that selects the most frequent terms whose weights fit within the broadcast limit."""
    frequency_bucket = floor(4 * log2("uses"))
    cumulative_rows = 0
    for bucket, count in sorted(
        weights.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        cumulative_rows += count
        if cumulative_rows > MOST_BROADCAST_ROWS:
            return frequency_bucket > bucket
    return lit(True)
