"""Sharded views of a dataset: keyed sample groups, vocabularies, routing.

A shard is an ordinary column, ``pmod(sample_id, n)``, so sharded results do
not depend on file splits.  All per-shard results are sums or distinct sets,
so every shard's part is computed with partial aggregation and no shard's
rows are ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselearn.functions.logistic import INIT_WEIGHT, L2, log_loss, sigmoid


#: Feature ids that one update vector may span.
VECTOR_SPAN = 65536


def shard_of(key: F.Column, n: int) -> F.Column:
    """Non-negative shard in ``[0, n)``: ``pmod`` for integers, else a hash."""
    return F.pmod(key, F.lit(n)).cast("int")


def assign_shards(entries: DataFrame, n: int, key: str = "sample_id") -> DataFrame:
    """Add ``shard_id``; every row of a sample lands in the same shard."""
    col = F.col(key)
    if dict(entries.dtypes)[key] not in ("int", "bigint", "smallint", "tinyint"):
        col = F.xxhash64(col)
    return entries.withColumn("shard_id", shard_of(col, n))


def sample_shards(entries: DataFrame, n: int) -> DataFrame:
    """``(sample_id, shard_id)``, one row per sample."""
    return assign_shards(entries.select("sample_id").distinct(), n)


def shard_vocabulary(sharded: DataFrame) -> DataFrame:
    """``(shard_id, feature_id)`` for every feature a shard uses."""
    return (
        sharded.where(F.col("feature_id").isNotNull())
        .select("shard_id", "feature_id")
        .distinct()
    )


def feature_index(sharded: DataFrame) -> DataFrame:
    """Inverted index: each feature and the sorted shards holding it.

    Deduplicated per ``(feature_id, shard_id)`` first, so each list holds at
    most ``n`` elements whatever the skew of the feature.
    """
    return (
        shard_vocabulary(sharded)
        .groupBy("feature_id")
        .agg(F.sort_array(F.collect_set("shard_id")).alias("shard_ids"))
    )


def initial_residuals(
    entries: DataFrame, init: float = INIT_WEIGHT, keys: Sequence[str] = ()
) -> DataFrame:
    """Per sample under the initial model: label, probability and loss.

    Every observed feature weighs ``init``, so the margin is ``init`` times
    the sum of the sample's stored values; no model join is needed.  ``keys``
    are columns that all rows of a sample share and that the result keeps.
    """
    per_sample = entries.groupBy(*keys, "sample_id").agg(
        F.max("label").alias("label"),
        F.coalesce(
            F.sum(F.when(F.col("feature_id").isNotNull(), F.col("value"))),
            F.lit(0.0),
        ).alias("value_sum"),
    )
    p = sigmoid(F.lit(init) * F.col("value_sum"))
    return per_sample.select(
        *keys,
        "sample_id",
        "label",
        p.alias("probability"),
        log_loss(F.col("label"), p).alias("loss"),
    )


def shard_partials(sharded: DataFrame, init: float = INIT_WEIGHT) -> DataFrame:
    """Each shard's sample count and summed initial-model loss."""
    return initial_residuals(sharded, init, ["shard_id"]).groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum("loss").alias("loss"),
    )


def shard_partial_deltas(
    sharded: DataFrame, step: float, reg: float = L2, init: float = INIT_WEIGHT
) -> DataFrame:
    """Each shard's summed update per feature under the initial model."""
    res = initial_residuals(sharded, init).select("sample_id", "probability")
    stored = sharded.where(F.col("feature_id").isNotNull())
    residual = F.col("label") - F.col("probability")
    delta = F.lit(step) * (residual * F.col("value") - F.lit(reg) * F.lit(init))
    return (
        stored.join(res, "sample_id")
        .groupBy("shard_id", "feature_id")
        .agg(F.sum(delta).alias("delta"))
    )


def route_updates(updates: DataFrame, index: DataFrame) -> DataFrame:
    """Send each feature's update to exactly the shards that use it.

    Returns ``(shard_id, feature_id, delta)``; a shard not using a feature
    gets no row for it.
    """
    return updates.join(index, "feature_id").select(
        F.explode("shard_ids").alias("shard_id"), "feature_id", "delta"
    )


def routed_vectors(routed: DataFrame, span: int = VECTOR_SPAN) -> DataFrame:
    """Sparse update vectors of each shard, sorted by feature id.

    A shard has one vector per range of ``span`` feature ids, named by the
    first id of the range, so no row outgrows the range however large the
    model.
    """
    first = F.col("feature_id") - F.pmod(F.col("feature_id"), F.lit(span))
    return routed.groupBy("shard_id", first.alias("first_feature_id")).agg(
        F.sort_array(F.collect_list(F.struct("feature_id", "delta"))).alias("deltas")
    )


def shard_balance(sharded: DataFrame) -> DataFrame:
    """Samples, label-only samples, entries, features and positives per shard."""
    per_sample = sharded.groupBy("shard_id", "sample_id").agg(
        F.count("feature_id").alias("nnz"),
        F.max("label").alias("label"),
    )
    samples = per_sample.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("nnz") == 0).alias("label_only"),
        F.sum("nnz").alias("entries"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    features = shard_vocabulary(sharded).groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("features")
    )
    return samples.join(features, "shard_id", "left").select(
        "shard_id",
        "samples",
        "label_only",
        F.col("entries").cast("bigint"),
        F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
        "positives",
    )
