"""Cluster products into segments of similar price, rating and popularity.

k-means scans its input dozens of times per initialisation, so products are pre-aggregated into a
fine grid. k-means then runs on the cell means, weighted by product count. Product rows are only
scanned to build the grid and to assign each product to its nearest centroid.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from catalogflow.functions.measures import is_finite
from catalogflow.session import cached, run_concurrently
from catalogflow.sources.tables import read_products
from catalogflow.storage.scratch import pin

NUM_SEGMENTS = 6
NUM_INITS = 3
# k-means stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

# Initial cell width, in standard deviations. The grid is refined until enough cells are non-empty.
MAX_CELL_WIDTH = 0.25
MIN_CELLS = 1000

# These span orders of magnitude, so they are log-transformed.
SKEWED_MEASURES = ("currentPrice", "number_of_reviews", "liked")
MEASURES = ("rating", *SKEWED_MEASURES)


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product a ``segment`` from 0 to 5 by k-means on rating, price, reviews and favourites."""
    return segment(read_products(spark, data_dir, *MEASURES))


def segment(products: DataFrame) -> DataFrame:
    """Cluster the standardised measures, using the lowest-cost model from several initialisations.

    Products with a missing, negative or infinite measure are dropped.
    """
    for name in MEASURES:
        products = products.filter((col(name) >= 0) & is_finite(col(name)))
    measures = pin(
        products.select(
            "id", "rating", *(log1p(name).alias(name) for name in SKEWED_MEASURES)
        )
    )
    if measures.isEmpty():
        return measures.select(col("id").alias("product_id"), lit(0).alias("segment"))
    points = _standardise(measures)
    with cached(_with_features(_aggregate_to_grid(points))) as cells:
        model = _fit_best_kmeans(cells, init_steps=2)
        if _count_nonempty_clusters(model) < NUM_SEGMENTS:
            # A short initialisation can miss centroids on small, highly skewed inputs.
            model = _fit_best_kmeans(cells, init_steps=2 * NUM_SEGMENTS)
    return model.transform(_with_features(points)).select(
        col("id").alias("product_id"), "segment"
    )


def _standardise(measures: DataFrame) -> DataFrame:
    """Scale each measure to zero mean and unit variance. Constant measures become 0."""
    moments = measures.agg(
        *(struct(avg(name), stddev_pop(name)) for name in MEASURES)
    ).first()
    scaled = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(MEASURES, moments)
    }
    return measures.withColumns(scaled)


def _aggregate_to_grid(points: DataFrame, width: float = MAX_CELL_WIDTH) -> DataFrame:
    """Compute each cell's ``weight`` and means, refining until there are enough cells or one per distinct point."""
    cells = pin(
        points.groupBy(
            *(rint(col(name) / width).alias(f"{name}_step") for name in MEASURES)
        ).agg(
            count("*").alias("weight"),
            greatest(*(F.min(name) < F.max(name) for name in MEASURES)).alias("mixed"),
            *(avg(name).alias(name) for name in MEASURES),
        )
    )
    num_cells, can_refine = cells.agg(count("*"), bool_or("mixed")).first()
    return (
        _aggregate_to_grid(points, width / 4)
        if can_refine and num_cells < MIN_CELLS
        else cells
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*MEASURES)))


def _fit_best_kmeans(cells: DataFrame, init_steps: int) -> KMeansModel:
    # MLlib's block solver fails if there are fewer cells than segments.
    kmeans = KMeans(
        k=NUM_SEGMENTS, initSteps=init_steps, tol=TOLERANCE, maxIter=100, solver="row"
    )
    kmeans.setParams(weightCol="weight", predictionCol="segment")
    fit_jobs = (
        partial(kmeans.fit, cells, {kmeans.seed: seed}) for seed in range(NUM_INITS)
    )
    return min(
        run_concurrently(cells.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
