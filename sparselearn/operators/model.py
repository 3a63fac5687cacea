"""Model operators: weights, scoring, loss and gradients as table operators.

A model is ``weights(feature_id, weight)``, one row per feature, optionally
under model key columns (``keys``) so many models are scored in one plan.
Weights reach the entries through joins and never visit the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselearn.functions.logistic import INIT_WEIGHT, L2, log_loss, sigmoid
from sparselearn.session import max_broadcast_weights, partitions_for


def join_by_feature(
    entries: DataFrame, table: DataFrame, keys: Sequence[str] = (), strategy: str = "auto"
) -> DataFrame:
    """Left join of ``entries`` with a table of one row per feature.

    * ``auto``: ``broadcast`` up to the limit for broadcast weights, else ``shuffle``.
      Adaptive execution chooses for a stream.
    * ``broadcast``: for a table that the caller knows to be small.
    * ``shuffle``: for a table of any size, with hot features spread.  A hot
      feature holds over ``1 / (2 * partitions)`` of the entries, so there are
      at most ``2 * partitions`` of them.  Their rows of the table are
      broadcast, and their entries are dealt over all partitions, as are
      entries without a feature.  No task sorts entries or holds more of them
      when there are more.
    """
    on = [*keys, "feature_id"]
    if strategy == "auto" and entries.isStreaming:
        return entries.join(table, on, "left")
    if strategy == "auto":
        small = table.count() <= max_broadcast_weights(entries.sparkSession)
        strategy = "broadcast" if small else "shuffle"
    if strategy == "broadcast":
        return entries.join(F.broadcast(table), on, "left")
    if strategy != "shuffle":
        raise ValueError(f"unknown join strategy {strategy!r}")
    partitions = partitions_for(entries)
    values = [c for c in table.columns if c not in on]
    sizes = entries.where(F.col("feature_id").isNotNull()).groupBy(*on).agg(F.count(F.lit(1)).alias("entries"))
    total = sizes.agg(F.sum("entries")).first()[0] or 0
    hot = sizes.where(F.col("entries") > max(1, total // (2 * partitions))).select(*on)
    hot_rows = table.join(F.broadcast(hot), on, "left_semi").select(*on, F.struct(*values).alias("hot_row"))
    hot_rows = hot.withColumn("is_hot", F.lit(True)).join(F.broadcast(hot_rows), on, "left")
    # A computed zero: a literal would drop out of the join's keys.
    place = F.pmod(F.xxhash64("feature_id"), F.lit(1))
    # Many more places than partitions, as places are dealt to partitions by hash.
    dealt = F.pmod(F.xxhash64(*entries.columns), F.lit(16 * partitions)) + 1
    spread = entries.join(F.broadcast(hot_rows), on, "left").withColumn(
        "place", F.when(F.col("is_hot") | F.col("feature_id").isNull(), dealt).otherwise(place)
    )
    placed = table.withColumn("place", place.cast("bigint")).repartition(partitions, *on, "place")
    joined = spread.repartition(partitions, *on, "place").join(placed.hint("shuffle_hash"), [*on, "place"], "left")
    return joined.select(
        *entries.columns, *(F.coalesce(F.col("hot_row")[c], F.col(c)).alias(c) for c in values)
    )


def feature_counts(entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Stored entries per feature: how often the L2 term is charged.

    Entries without a value are counted out, as they add no gradient.
    """
    return (
        entries.where(F.col("feature_id").isNotNull())
        .groupBy(*keys, "feature_id")
        .agg(F.count("value").alias("n"))
    )


def init_weights(
    entries: DataFrame, value: float = INIT_WEIGHT, keys: Sequence[str] = ()
) -> DataFrame:
    """Every observed feature gets the same starting weight."""
    return (
        entries.where(F.col("feature_id").isNotNull())
        .select(*keys, "feature_id")
        .distinct()
        .withColumn("weight", F.lit(float(value)))
    )


def attach_weights(
    entries: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = (),
    strategy: str = "auto",
) -> DataFrame:
    """Pair every entry with its weight; null when the model lacks it.

    A left join keeps label-only rows and features the model does not hold.
    See :func:`join_by_feature` for ``strategy``.
    """
    return join_by_feature(entries, weights.select(*keys, "feature_id", "weight"), keys, strategy)


def margins(weighted: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sparse dot product of every sample with the model.

    Rows without a weight (label-only rows, unknown features) add nothing;
    a sample with nothing to add has margin 0.  NaN values or weights make
    the margin NaN.
    """
    return weighted.groupBy(*keys, "sample_id").agg(
        F.max("label").alias("label"),
        F.coalesce(F.sum(F.col("value") * F.col("weight")), F.lit(0.0)).alias(
            "margin"
        ),
    )


def predict(margin_rows: DataFrame) -> DataFrame:
    """Add the logistic probability of each sample's margin."""
    return margin_rows.withColumn("probability", sigmoid(F.col("margin")))


def sample_loss(predictions: DataFrame) -> DataFrame:
    """Add each sample's clamped cross-entropy."""
    return predictions.withColumn(
        "loss", log_loss(F.col("label"), F.col("probability"))
    )


def score(
    entries: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = (),
    strategy: str = "auto",
) -> DataFrame:
    """Per sample: label, margin, probability and loss under a model."""
    return sample_loss(
        predict(margins(attach_weights(entries, weights, keys, strategy), keys))
    )


def total_loss(losses: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Samples and summed cross-entropy (no L2 term); 0 and 0 when empty."""
    return losses.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("samples"),
        F.coalesce(F.sum("loss"), F.lit(0.0)).alias("loss"),
    )


def entry_gradients(
    weighted: DataFrame, step: float, reg: float = L2, keys: Sequence[str] = ()
) -> DataFrame:
    """Residual, L2-regularised gradient and step-scaled update per entry.

    The sample's margin is aggregated once and joined back on
    ``sample_id``; the aggregate and the join share one exchange.  Every
    stored entry, zero values included, carries the L2 term.
    """
    probs = predict(margins(weighted, keys)).select(
        *keys, "sample_id", "probability"
    )
    stored = weighted.where(F.col("feature_id").isNotNull())
    residual = F.col("label") - F.col("probability")
    gradient = residual * F.col("value") - F.lit(reg) * F.col("weight")
    return stored.join(probs, [*keys, "sample_id"]).select(
        *keys,
        "sample_id",
        "feature_id",
        "value",
        residual.alias("residual"),
        gradient.alias("gradient"),
        (F.lit(step) * gradient).alias("delta"),
    )


def sum_updates(deltas: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Total update of each feature (partial, then final hash aggregate)."""
    return deltas.groupBy(*keys, "feature_id").agg(F.sum("delta").alias("delta"))


def apply_updates(
    weights: DataFrame, updates: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add updates to weights by feature; unmatched weights stay as they are.

    Updates for features the model lacks are dropped, so features are never
    added or removed.
    """
    return weights.join(
        updates.select(*keys, "feature_id", "delta"), [*keys, "feature_id"], "left"
    ).select(
        *keys,
        "feature_id",
        (F.col("weight") + F.coalesce(F.col("delta"), F.lit(0.0))).alias("weight"),
    )
