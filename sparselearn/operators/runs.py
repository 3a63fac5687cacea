"""Training runs and their loss logs: cleaning, summaries and audits.

``loss_log`` may log an iteration again after a restart and may repeat whole
rows; the latest ``logged_at`` wins.  ``train_runs`` is the run catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselearn.operators.checkpoints import last_iterations


def clean_loss_log(log: DataFrame) -> DataFrame:
    """One row per run and iteration: the latest logged value, and how often."""
    latest = F.max_by(
        F.struct("step_size", "loss", "logged_at"), "logged_at"
    )
    return (
        log.groupBy("run_id", "iteration")
        .agg(
            latest.alias("last"),
            F.count_distinct("logged_at").alias("times_logged"),
        )
        .select(
            "run_id",
            F.col("iteration").cast("int"),
            "last.step_size",
            "last.loss",
            "last.logged_at",
            "times_logged",
        )
    )


def run_summary(runs: DataFrame, log: DataFrame, weights: DataFrame) -> DataFrame:
    """Progress, first and last loss, newest checkpoint and completeness."""
    clean = clean_loss_log(log)
    progress = clean.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("iterations_logged"),
        F.max(F.when(F.col("iteration") == 0, F.col("loss"))).alias("first_loss"),
        F.max_by("loss", "iteration").alias("last_loss"),
        F.count_if(F.isnan("loss")).alias("nan_losses"),
    )
    ckpt = last_iterations(weights).withColumnRenamed("iteration", "last_checkpoint")
    joined = runs.join(progress, "run_id", "left").join(ckpt, "run_id", "left")
    logged = F.coalesce("iterations_logged", F.lit(0))
    return joined.select(
        "run_id",
        "dataset",
        "status",
        F.col("num_iterations").cast("int"),
        logged.cast("bigint").alias("iterations_logged"),
        "first_loss",
        "last_loss",
        F.col("last_checkpoint").cast("int"),
        (
            (logged == F.col("num_iterations"))
            & (F.coalesce("nan_losses", F.lit(0)) == 0)
        ).alias("complete"),
    )


def relative_difference(a: F.Column, b: F.Column) -> F.Column:
    """``|a - b| / |b|``; NaN when either side is NaN."""
    return F.when(F.isnan(a) | F.isnan(b), F.lit(float("nan"))).otherwise(
        F.abs(a - b) / F.abs(b)
    )
