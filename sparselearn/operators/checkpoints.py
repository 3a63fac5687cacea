"""Checkpointed models: cleaning, choosing, merging and comparing them.

``model_weights(run_id, iteration, feature_id, weight, written_at)`` holds
some iterations of each run.  A retried write repeats whole rows, so every
reader dedupes on ``(run_id, iteration, feature_id)``.  Choosing a model
narrows the table by joins first and dedupes only what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparselearn.functions.logistic import log_loss, sigmoid
from sparselearn.operators.model import join_by_feature
from sparselearn.session import max_broadcast_weights

CHECKPOINT_KEY = ["run_id", "iteration", "feature_id"]


def dedupe_checkpoints(weights: DataFrame) -> DataFrame:
    """One row per run, iteration and feature (retried writes once)."""
    return weights.dropDuplicates(CHECKPOINT_KEY).select(
        "run_id", "iteration", "feature_id", "weight", "written_at"
    )


def last_iterations(weights: DataFrame) -> DataFrame:
    """``(run_id, iteration)`` of each run's largest checkpointed iteration."""
    return weights.groupBy("run_id").agg(F.max("iteration").alias("iteration"))


def newest_finished_runs(runs: DataFrame) -> DataFrame:
    """``(dataset, run_id)``: each dataset's finished run with largest id."""
    return (
        runs.where(F.col("status") == "finished")
        .groupBy("dataset")
        .agg(F.max("run_id").alias("run_id"))
    )


def weights_at(weights: DataFrame, run_iterations: DataFrame) -> DataFrame:
    """Deduped ``(run_id, feature_id, weight)`` at the given run iterations."""
    chosen = weights.join(
        run_iterations.select("run_id", "iteration"), ["run_id", "iteration"]
    )
    return chosen.dropDuplicates(CHECKPOINT_KEY).select(
        "run_id", "feature_id", "weight"
    )


def latest_weights(weights: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Deduped weights of the given runs at their largest iteration.

    Returns ``(run_id, feature_id, weight)`` plus any other columns of
    ``run_ids`` (such as ``dataset``).
    """
    runs_iter = last_iterations(
        weights.join(run_ids.select("run_id"), "run_id", "left_semi")
    )
    chosen = weights_at(weights, runs_iter)
    return chosen.join(run_ids, "run_id")


def newest_finished_model(
    runs: DataFrame, weights: DataFrame, dataset: str
) -> DataFrame:
    """``(feature_id, weight)`` of a dataset's newest finished model.

    Empty when the dataset has no finished run with a checkpoint.
    """
    run = newest_finished_runs(runs.where(F.col("dataset") == dataset)).select(
        "run_id"
    )
    return latest_weights(weights, run).select("feature_id", "weight")


def latest_checkpoint(runs: DataFrame, weights: DataFrame) -> DataFrame:
    """Each run's newest checkpoint and whether it can be used.

    ``usable`` means no NaN weight; a run without a checkpoint has null
    iteration and time, zero counts and is not usable.
    """
    last = last_iterations(weights)
    at_last = weights.join(last, ["run_id", "iteration"])
    summary = at_last.groupBy("run_id", "iteration").agg(
        F.count_distinct("feature_id").alias("features"),
        F.count_distinct(
            F.when(F.isnan("weight"), F.col("feature_id"))
        ).alias("nan_weights"),
        F.max("written_at").alias("written_at"),
    )
    return runs.select("run_id").join(summary, "run_id", "left").select(
        "run_id",
        "iteration",
        F.coalesce("features", F.lit(0)).cast("bigint").alias("features"),
        F.coalesce("nan_weights", F.lit(0)).cast("bigint").alias("nan_weights"),
        (F.col("iteration").isNotNull() & (F.coalesce("nan_weights", F.lit(0)) == 0)).alias(
            "usable"
        ),
        "written_at",
    )


def usable_checkpoints(weights: DataFrame, run_ids: DataFrame) -> DataFrame:
    """``(run_id, iteration)``: each run's largest NaN-free checkpoint."""
    scoped = weights.join(run_ids.select("run_id"), "run_id", "left_semi")
    per_iteration = scoped.groupBy("run_id", "iteration").agg(
        F.count_if(F.isnan("weight")).alias("nans")
    )
    return (
        per_iteration.where(F.col("nans") == 0)
        .groupBy("run_id")
        .agg(F.max("iteration").alias("iteration"))
    )


def merge_checkpoints(weights: DataFrame) -> DataFrame:
    """Current model per run: each feature's weight at its last checkpoint.

    Equal to upserting the checkpoints in ascending iteration order: a later
    row replaces a stored weight, an absent feature keeps its last one.
    Expressed as a max-by aggregate, so re-running gives the same table.
    """
    deduped = weights.dropDuplicates(CHECKPOINT_KEY)
    return deduped.groupBy("run_id", "feature_id").agg(
        F.max_by("weight", "iteration").alias("weight"),
        F.max("iteration").alias("iteration"),
    )


def upsert_current_model(current: DataFrame | None, weights: DataFrame) -> DataFrame:
    """Merge new checkpoint rows into an existing current-model table.

    Rows of a later (or equal) iteration replace the stored weight; new keys
    are inserted.  Merging the same rows twice changes nothing.
    """
    incoming = merge_checkpoints(weights)
    if current is None:
        return incoming
    both = current.select("run_id", "feature_id", "weight", "iteration").unionByName(
        incoming
    )
    return both.groupBy("run_id", "feature_id").agg(
        F.max_by("weight", "iteration").alias("weight"),
        F.max("iteration").alias("iteration"),
    )


def checkpoint_losses(entries: DataFrame, weights: DataFrame) -> DataFrame:
    """Loss of every checkpoint in ``weights`` over all ``entries``.

    A feature's weights in all checkpoints stand side by side in one row, so
    each entry is read and shuffled once however many checkpoints there are.
    A feature that a checkpoint lacks adds nothing to its margins.
    """
    found = weights.select("run_id", "iteration").distinct().orderBy("run_id", "iteration").collect()
    if not found:
        return weights.select("run_id", "iteration", F.lit(0.0).alias("loss")).limit(0)
    names = [f"w{k}" for k in range(len(found))]
    model = weights.groupBy("feature_id").agg(
        *(
            F.max(F.when((F.col("run_id") == r) & (F.col("iteration") == i), F.col("weight"))).alias(w)
            for w, (r, i) in zip(names, found)
        )
    )
    small = model.count() * len(names) <= max_broadcast_weights(entries.sparkSession)
    rows = join_by_feature(
        entries.select("sample_id", "label", "feature_id", "value"), model, strategy="broadcast" if small else "shuffle"
    )
    margins = rows.groupBy("sample_id").agg(
        F.max("label").alias("label"),
        *(F.coalesce(F.sum(F.col("value") * F.col(w)), F.lit(0.0)).alias(w) for w in names),
    )
    losses = margins.agg(*(F.sum(log_loss(F.col("label"), sigmoid(F.col(w)))).alias(w) for w in names))
    return losses.select(
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(r).cast("bigint").alias("run_id"),
                        F.lit(i).cast("int").alias("iteration"),
                        F.coalesce(w, F.lit(0.0)).alias("loss"),
                    )
                    for w, (r, i) in zip(names, found)
                )
            )
        )
    )


def top_weights(weights: DataFrame, k: int = 10, buckets: int = 64) -> DataFrame:
    """The ``k`` largest absolute weights of each run's newest checkpoint.

    Ties go to the smaller feature id; NaN weights are left out.  A model
    can hold tens of millions of features, so no task ranks a whole run:
    each run's features are first cut to the top ``k`` of ``buckets`` hash
    buckets, and only those ``k * buckets`` candidates are ranked per run.
    """
    last = last_iterations(weights)
    chosen = weights_at(weights, last).where(~F.isnan("weight"))
    strength = [F.abs("weight").desc(), F.col("feature_id").asc()]
    bucket = F.pmod(F.xxhash64("feature_id"), F.lit(buckets))
    local = Window.partitionBy("run_id", "bucket").orderBy(*strength)
    candidates = (
        chosen.withColumn("bucket", bucket)
        .withColumn("local_rank", F.row_number().over(local))
        .where(F.col("local_rank") <= k)
    )
    order = Window.partitionBy("run_id").orderBy(*strength)
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("run_id", F.col("rank").cast("int"), "feature_id", "weight")
    )


def weight_drift(weights: DataFrame) -> DataFrame:
    """How far each run's model moved between consecutive checkpoints.

    Consecutive iterations are paired from the small per-run list of
    checkpoint iterations, then each checkpoint's rows are joined to the
    previous checkpoint's rows on ``(run_id, feature_id)``.
    """
    deduped = weights.dropDuplicates(CHECKPOINT_KEY)
    iterations = deduped.select("run_id", "iteration").distinct()
    pairs = iterations.withColumn(
        "prev_iteration",
        F.lag("iteration").over(Window.partitionBy("run_id").orderBy("iteration")),
    ).where(F.col("prev_iteration").isNotNull())
    cur = deduped.where(~F.isnan("weight")).select(
        "run_id", "iteration", "feature_id", F.col("weight").alias("w")
    )
    prev = deduped.where(~F.isnan("weight")).select(
        "run_id",
        F.col("iteration").alias("prev_iteration"),
        "feature_id",
        F.col("weight").alias("w_prev"),
    )
    diffs = (
        cur.join(pairs, ["run_id", "iteration"])
        .join(prev, ["run_id", "prev_iteration", "feature_id"])
        .select("run_id", "iteration", (F.col("w") - F.col("w_prev")).alias("d"))
    )
    stats = diffs.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("common_features"),
        F.sqrt(F.sum(F.col("d") * F.col("d"))).alias("l2_change"),
        F.max(F.abs("d")).alias("max_abs_change"),
    )
    return pairs.join(stats, ["run_id", "iteration"], "left").select(
        "run_id",
        F.col("iteration").cast("int"),
        F.col("prev_iteration").cast("int"),
        F.coalesce("common_features", F.lit(0)).cast("bigint").alias("common_features"),
        F.coalesce("l2_change", F.lit(0.0)).alias("l2_change"),
        F.coalesce("max_abs_change", F.lit(0.0)).alias("max_abs_change"),
    )
