"""Where deployed models are wrong, and what their scores are worth."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselearn.operators.samples import explode_features, trainable_samples
from sparselearn.plans import datasets as ds
from sparselearn.plans.queries import score_staged, staged_models

#: Decimals of a score that count in calibration.
SCORE_DIGITS = 6
#: A pair of features is reported if at least one sample in so many has it.
PAIR_RARITY = 100


def deployed_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Held-out samples, and their scores by their dataset's newest finished model.

    Labels are classes 0 and 1.  Samples without a score are left out of the scores.
    """
    chosen, weights = staged_models(spark, data_dir)
    samples = trainable_samples(ds.staged_samples(spark, data_dir).where(F.col("split") == "holdout"))
    scored = score_staged(samples, chosen, weights).where(~F.isnan("probability") & F.col("probability").isNotNull())
    return samples, scored.select("dataset", "sample_id", "label", "probability")


def rising_steps(scores: Iterable[tuple[float, int, int]]) -> list[list]:
    """The rising step function closest to the outcomes, by least squares.

    ``scores`` are (score, samples, positives) by rising score.  Returns steps [lowest
    score, highest score, samples, positives] with rising shares of positives.
    """
    steps: list[list] = []
    for score, samples, positives in scores:
        step = [score, score, samples, positives]
        # A step that isn't above the one before it joins it.
        while steps and steps[-1][3] * step[2] >= step[3] * steps[-1][2]:
            low, _, n, p = steps.pop()
            step = [low, step[1], n + step[2], p + step[3]]
        steps.append(step)
    return steps


def calibration_steps(scored: DataFrame) -> DataFrame:
    """How often each score comes true: one row per dataset and step of scores.

    ``scored`` has ``(dataset, label, probability)``.  Samples are first counted by
    rounded score, so a dataset's steps are found among a million rows at most,
    however many samples it has.
    """
    counts = scored.groupBy("dataset", F.round("probability", SCORE_DIGITS).alias("score")).agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("label") == 1).alias("positives")
    )

    def steps(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score")
        found = rising_steps(zip(rows["score"].tolist(), rows["samples"].tolist(), rows["positives"].tolist()))
        return pd.DataFrame(
            [(key[0], i, low, high, n, p, p / n) for i, (low, high, n, p) in enumerate(found, 1)],
            columns=["dataset", "step", "min_score", "max_score", "samples", "positives", "calibrated"],
        )

    return counts.groupBy("dataset").applyInPandas(
        steps,
        "dataset string, step int, min_score double, max_score double, samples bigint, positives bigint, calibrated double",
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honest probabilities for the scores of each staged dataset's deployed model."""
    return calibration_steps(deployed_scores(spark, data_dir)[1])


def surprising_pairs(samples: DataFrame, scored: DataFrame) -> DataFrame:
    """Pairs of features that are common in samples, with expected and real outcomes.

    ``samples`` are in array form with ``dataset``, and ``scored`` has ``(dataset,
    sample_id, label, probability)`` for those that count.  ``surprise`` is the
    difference in standard deviations.

    A pair is no more common than either of its features, so only common features
    are paired.  There are at most ``PAIR_RARITY`` times as many of them as a sample
    has features on average.
    """
    own = ["dataset", "sample_id"]
    totals = F.broadcast(scored.groupBy("dataset").agg(F.count(F.lit(1)).alias("total")))
    stored = explode_features(samples, own).where(F.col("feature_id").isNotNull())
    held = stored.select(*own, "feature_id").distinct().join(scored, own)
    enough = F.col("samples") * PAIR_RARITY >= F.col("total")
    common = held.groupBy("dataset", "feature_id").agg(F.count(F.lit(1)).alias("samples")).join(totals, "dataset").where(enough)
    sets = (
        held.join(F.broadcast(common.select("dataset", "feature_id")), ["dataset", "feature_id"], "left_semi")
        .groupBy(*own, "label", "probability")
        .agg(F.array_sort(F.collect_list("feature_id")).alias("features"))
    )
    firsts = sets.select("dataset", "label", "probability", "features", F.posexplode("features").alias("place", "feature_a"))
    others = F.slice("features", F.col("place") + 2, F.size("features"))
    pairs = firsts.select("dataset", "label", "probability", "feature_a", F.explode(others).alias("feature_b"))
    p = F.col("probability")
    sums = pairs.groupBy("dataset", "feature_a", "feature_b").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("label") == 1).alias("positives"),
        F.sum(p).alias("expected"),
        F.sqrt(F.sum(p * (1 - p))).alias("deviation"),
    )
    surprise = F.when(F.col("deviation") > 0, (F.col("positives") - F.col("expected")) / F.col("deviation"))
    return sums.join(totals, "dataset").where(enough).select(
        "dataset", "feature_a", "feature_b", "samples", "positives", "expected", surprise.alias("surprise")
    )


def missing_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of features on which the staged datasets' deployed models are wrong."""
    return surprising_pairs(*deployed_scores(spark, data_dir))
