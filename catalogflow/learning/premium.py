"""Estimate each brand's price premium, controlling for its category mix.

The model is ``ln(price) = category level + brand effect``, fitted by least squares with a ridge
penalty on the effects. Given the levels, each effect is a shrunken mean, so all brand effects can be
eliminated, leaving one linear equation per category. The system is solved by conjugate gradients
on DataFrames, so it scales to any number of brands and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, zeroifnull

from catalogflow.errors import TrainingError
from catalogflow.functions.measures import is_valid_price
from catalogflow.sources.tables import read_products
from catalogflow.storage.scratch import pin, scratch_scope

RIDGE_PENALTY = 5.0

MAX_ITERATIONS = 1000

# The solver has converged when the squared error falls to this fraction of its initial value.
SQUARED_TOLERANCE = 1e-20


def brand_price_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's ``premium``: its price multiplier relative to typical prices in its categories."""
    return fit_brand_premiums(
        read_products(spark, data_dir, "brand", "category", "currentPrice")
    )


def fit_brand_premiums(products: DataFrame) -> DataFrame:
    """Fit the model to products with a valid price. Only the initial aggregation scans the products."""
    grouped = products.filter(is_valid_price(col("currentPrice"))).groupBy(
        "brand", "category"
    )
    effect = F.sum(col("log_prices") - col("products") * col("level")) / (
        F.sum("products") + RIDGE_PENALTY
    )
    with scratch_scope(products.sparkSession) as persist_result:
        group_stats = pin(
            grouped.agg(
                count("*").alias("products"),
                F.sum(log("currentPrice")).alias("log_prices"),
            )
        )
        brands = group_stats.join(
            _solve_category_levels(group_stats), "category"
        ).groupBy("brand")
        return persist_result(
            brands.agg(
                F.sum("products").alias("product_count"), exp(effect).alias("premium")
            )
        )


def _compute_category_residuals(group_stats: DataFrame) -> DataFrame:
    """Compute each category's residual (``rest``) after subtracting the fitted brand effects from ``total``."""
    effects = group_stats.groupBy("brand").agg(
        (F.sum("total") / (F.sum("products") + RIDGE_PENALTY)).alias("effect")
    )
    residual = F.sum(col("total") - col("products") * col("effect"))
    return (
        group_stats.join(effects, "brand")
        .groupBy("category")
        .agg(residual.alias("rest"))
    )


def _solve_category_levels(group_stats: DataFrame) -> DataFrame:
    """Solve for each category's ``level`` by conjugate gradients, preconditioned by category size."""
    residual, direction, matvec, size = map(
        col, ("residual", "direction", "rest", "size")
    )
    targets = _compute_category_residuals(
        group_stats.withColumnRenamed("log_prices", "total")
    ).withColumnRenamed("rest", "residual")
    state = pin(
        targets.join(
            group_stats.groupBy("category").agg(F.sum("products").alias("size")),
            "category",
        )
    )
    state = state.withColumns({"level": lit(0.0), "direction": residual / size})
    error = state.agg(zeroifnull(F.sum(residual**2 / size))).first()[0]
    convergence_threshold = error * SQUARED_TOLERANCE
    for _ in range(MAX_ITERATIONS):
        if error <= convergence_threshold:
            return state.select("category", "level")
        direction_totals = group_stats.join(state, "category").withColumn(
            "total", col("products") * direction
        )
        state = pin(
            state.join(_compute_category_residuals(direction_totals), "category")
        )
        step = error / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "level": col("level") + direction * step,
                "residual": residual - matvec * step,
            }
        )
        error, prev_error = state.agg(F.sum(residual**2 / size)).first()[0], error
        state = state.withColumn(
            "direction", residual / size + direction * (error / prev_error)
        ).drop("rest")
    raise TrainingError(
        f"the category levels did not settle in {MAX_ITERATIONS} iterations"
    )
