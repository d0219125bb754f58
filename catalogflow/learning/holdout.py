"""Split products into training and holdout sets, and evaluate models on the holdout set."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A holdout metric for a model and for a constant baseline."""

    metric: str
    products: int
    model: float | None
    baseline: float | None


class Predictions(NamedTuple):
    rows: DataFrame
    evaluation: Evaluation


def is_held_out() -> Column:
    """Return true for every fifth id. The split is deterministic and keeps all rows of a product together."""
    return col("id") % 5 == 0


def evaluate(
    holdout_df: DataFrame, metric: str, model_agg: Column, baseline_agg: Column
) -> Evaluation:
    """Compute and log the model and baseline metrics on the holdout set."""
    evaluation = Evaluation(
        metric, *holdout_df.agg(count("*"), model_agg, baseline_agg).first()
    )
    log.info(
        "Held-out %s over %d products: %s, against %s for the baseline", *evaluation
    )
    return evaluation
