"""Fitting a deployable model: intercept, mean-scaled step, held-out checks.

The trainer in :mod:`sparselearn.plans.training` follows the original job's
schedule exactly (summed loss, decaying step, no intercept).  A model meant
for scoring new samples wants an intercept, for calibration, and a step that
does not shrink as the data grows.  Both are had without a new trainer: the
intercept is one more stored entry per sample under a reserved feature id,
and the step is a learning rate divided by the number of samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselearn.operators.model import attach_weights, margins
from sparselearn.operators.samples import sample_entries
from sparselearn.plans.training import TrainResult, train

# Reserved feature id that carries the intercept (the smallest bigint).
INTERCEPT_ID = -(2**63)
ENTRY_TYPE = "array<struct<feature_id:bigint,value:double>>"


def with_intercept(samples: DataFrame) -> DataFrame:
    """Append an always-on entry ``(INTERCEPT_ID, 1.0)`` to every sample."""
    bias = F.array(
        F.struct(
            F.lit(INTERCEPT_ID).cast("bigint").alias("feature_id"),
            F.lit(1.0).alias("value"),
        )
    )
    return samples.withColumn(
        "features",
        F.concat(F.coalesce(F.col("features"), F.array().cast(ENTRY_TYPE)), bias),
    )


def fit_logistic(
    samples: DataFrame,
    iterations: int = 30,
    rate: float = 1.0,
    reg: float = 0.0,
) -> TrainResult:
    """Fit a logistic model with intercept to trainable array-form samples.

    Uses the full-batch trainer with step ``rate / samples`` and no decay,
    i.e. gradient descent on the mean loss.  The intercept's weight is
    returned under a null ``feature_id``.
    """
    entries = sample_entries(with_intercept(samples))
    n = entries.select("sample_id").distinct().count()
    result = train(entries, iterations, rate / max(n, 1), reg=reg, decay=1.0)
    weights = result.weights.select(
        F.when(F.col("feature_id") != F.lit(INTERCEPT_ID), F.col("feature_id")).alias(
            "feature_id"
        ),
        "weight",
    )
    return TrainResult(weights, result.history, result.workdir)


def score_with_intercept(samples: DataFrame, weights: DataFrame, strategy: str = "auto") -> DataFrame:
    """``(sample_id, label, margin)`` under a model whose intercept has a null id.

    The intercept is one number, added to each sample's sum.
    """
    bias = weights.where(F.col("feature_id").isNull()).agg(F.sum("weight")).first()[0] or 0.0
    model = weights.where(F.col("feature_id").isNotNull())
    sums = margins(attach_weights(sample_entries(samples), model, strategy=strategy))
    return sums.withColumn("margin", F.col("margin") + F.lit(float(bias)))
