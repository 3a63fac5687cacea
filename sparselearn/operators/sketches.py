"""Cheap one-pass summaries used before training.

All of them are single aggregations with map-side partial state of bounded
size (HyperLogLog++ registers, quantile summaries, one partial count per
feature and partition), so they scale with the data and never gather a group
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselearn.functions.logistic import INIT_WEIGHT, log_loss, sigmoid


def approx_distinct_features(
    entries: DataFrame, keys: Sequence[str] = ("dataset",), rsd: float = 0.008
) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null feature ids per key.

    A relative standard deviation of 0.8% (32k registers) keeps a 2% bound at
    about 3.5 standard errors; below about 12k distinct ids the estimate is
    a near-exact linear count.  Much finer settings cost more in register
    merging than the scan itself.
    """
    return (
        entries.where(F.col("feature_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.approx_count_distinct("feature_id", rsd)
            .cast("double")
            .alias("features_estimate")
        )
    )


def heavy_hitters(entries: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Features holding at least ``min_share`` of all rows, with their share.

    One scan: the per-feature counts (label-only rows in their own null
    group) are cached, and the total is the sum of that small table.  The
    counts are exact, so the reported share is the true share.
    """
    counts = (
        entries.groupBy("feature_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = counts.agg(F.sum("rows")).first()[0] or 0
    share = F.col("rows") / F.lit(float(max(total, 1)))
    return counts.where(
        F.col("feature_id").isNotNull() & (share >= F.lit(min_share))
    ).select("feature_id", share.alias("share_estimate"))


def value_quantiles(
    entries: DataFrame,
    levels: Sequence[float] = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of stored values (rank error about 1/accuracy).

    Every returned value is one of the input values.
    """
    lv = F.array(*[F.lit(float(x)) for x in levels])
    summary = entries.where(F.col("feature_id").isNotNull()).agg(
        F.percentile_approx("value", lv, accuracy).alias("values")
    )
    return summary.select(
        F.inline(
            F.arrays_zip(lv.alias("level"), F.col("values").alias("value"))
        )
    )


def sample_fraction(key: F.Column, fraction: float, seed: int) -> F.Column:
    """Bernoulli draw per key from a seeded 64-bit hash: whole samples in or out."""
    bits = F.xxhash64(key, F.lit(seed))
    uniform = (F.pmod(bits, F.lit(1 << 30)).cast("double") + 0.5) / float(1 << 30)
    return uniform < F.lit(fraction)


def sampled_loss_estimate(
    entries: DataFrame, fraction: float = 0.01, seed: int = 17, init: float = INIT_WEIGHT
) -> DataFrame:
    """Initial-model loss scaled up from a random fraction of the samples.

    Rows are drawn by a hash of their sample id, so each drawn sample keeps
    all its rows.  The total sample count comes from the same scan and the
    same per-sample aggregate, whose shuffle carries one partial row per
    sample and partition.
    """
    drawn = sample_fraction(F.col("sample_id"), fraction, seed)
    per_sample = entries.groupBy("sample_id").agg(
        F.max("label").alias("label"),
        F.coalesce(
            F.sum(F.when(F.col("feature_id").isNotNull(), F.col("value"))), F.lit(0.0)
        ).alias("value_sum"),
        F.max(drawn).alias("drawn"),
    )
    p = sigmoid(F.lit(init) * F.col("value_sum"))
    scored = per_sample.select(
        "drawn", log_loss(F.col("label"), p).alias("loss")
    )
    agg = scored.agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if("drawn").alias("sampled"),
        F.sum(F.when(F.col("drawn"), F.col("loss"))).alias("sampled_loss"),
    )
    return agg.select(
        F.col("sampled").cast("bigint"),
        F.when(
            F.col("sampled") > 0,
            F.col("sampled_loss") * F.col("samples") / F.col("sampled"),
        ).alias("loss_estimate"),
    )
