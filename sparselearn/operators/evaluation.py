"""Ranking quality of scored samples: exact and sketched AUC.

AUC is the probability that a random class-1 sample scores above a random
class-0 sample, ties counting one half.  Neither version pairs samples.

* :func:`exact_auc` counts, for each distinct score, the negatives scoring
  below it.  Scores are range-partitioned (balanced by sampling), each range
  keeps a running sum, and a small table of per-range totals supplies the
  offsets, so no task ever holds all scores of a model.
* :func:`approx_auc` compares two quantile sketches, one per class, built
  with partial aggregation in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparselearn.session import checkpoint_dir, shuffle_partitions


def exact_auc(
    scored: DataFrame,
    keys: Sequence[str] = (),
    score: str = "probability",
    label: str = "label",
) -> DataFrame:
    """``(keys..., positives, negatives, auc)``; auc null without both classes."""
    keys = list(keys)
    spark = scored.sparkSession
    checkpoint_dir(spark)
    per_score = scored.groupBy(*keys, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    # Range partitions are fixed once the table is checkpointed, so the
    # partition ids stay consistent between the two uses below.
    ranged = (
        per_score.repartitionByRange(shuffle_partitions(spark), *keys, score)
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    before = Window.partitionBy(*keys, "part").orderBy(score).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("below", F.coalesce(F.sum("neg").over(before), F.lit(0)))
    part_order = Window.partitionBy(*keys).orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranged.groupBy(*keys, "part")
        .agg(F.sum("neg").alias("part_neg"))
        .withColumn("offset", F.coalesce(F.sum("part_neg").over(part_order), F.lit(0)))
        .select(*keys, "part", "offset")
    )
    wins = F.col("pos") * (
        F.col("below") + F.col("offset") + F.lit(0.5) * F.col("neg")
    )
    totals = local.join(F.broadcast(offsets), [*keys, "part"]).groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(wins).alias("wins"),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return totals.select(
        *keys,
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
        F.when(both, F.col("wins") / F.col("positives").cast("double") / F.col("negatives")).alias(
            "auc"
        ),
    )


def approx_auc(
    scored: DataFrame,
    keys: Sequence[str] = (),
    score: str = "probability",
    label: str = "label",
    points: int = 1000,
    accuracy: int = 20000,
) -> DataFrame:
    """``(keys..., positives, negatives, auc_estimate)`` from class sketches.

    Each class is summarised by ``points`` quantiles at mid-bin levels; the
    estimate compares every positive point with every negative point (ties
    one half).  Discretisation adds at most about ``2 / points`` error.
    """
    keys = list(keys)
    levels = F.array(*[F.lit((i + 0.5) / points) for i in range(points)])
    sketches = scored.groupBy(*keys).agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.percentile_approx(
            F.when(F.col(label) == 1, F.col(score)), levels, accuracy
        ).alias("pos_q"),
        F.percentile_approx(
            F.when(F.col(label) == 0, F.col(score)), levels, accuracy
        ).alias("neg_q"),
    )
    wins = F.aggregate(
        F.col("pos_q"),
        F.lit(0.0),
        lambda acc, x: acc
        + F.size(F.filter(F.col("neg_q"), lambda y: y < x))
        + F.lit(0.5) * F.size(F.filter(F.col("neg_q"), lambda y: y == x)),
    )
    both = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return sketches.select(
        *keys,
        "positives",
        "negatives",
        F.when(both, wins / F.lit(float(points * points))).alias("auc_estimate"),
    )
