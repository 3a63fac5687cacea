"""Models made ready to serve: chosen, published, explained and renumbered."""

from __future__ import annotations

import os
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselearn.functions.logistic import is_finite
from sparselearn.operators import checkpoints as ck
from sparselearn.operators.model import join_by_feature
from sparselearn.operators.samples import explode_features
from sparselearn.plans import datasets as ds
from sparselearn.session import max_broadcast_weights, output_dir, read_table, shuffle_partitions
from sparselearn.sources.published import publish_table, published_table

#: Features that explain a score, and groups in which a sample's features are ranked first.
EXPLAINED, BUCKETS = 5, 64
#: Bits of a generated row number that count within a partition.
PLACE_BITS = 33


def holdout_checkpoint_losses(samples: DataFrame, weights: DataFrame) -> DataFrame:
    """Loss of each checkpoint on its dataset's held-out samples.

    ``samples`` are staged samples; ``weights`` holds ``(dataset, run_id, iteration,
    feature_id, weight)``.  Returns ``(run_id, iteration, samples, loss)``.
    """
    from_holdout = samples.where(F.col("split") == "holdout")
    entries = ds.trainable_entries(from_holdout)
    counts = {r.dataset: r.samples for r in entries.groupBy("dataset").agg(F.count_distinct("sample_id").alias("samples")).collect()}
    losses = [
        ck.checkpoint_losses(entries.where(F.col("dataset") == name), weights.where(F.col("dataset") == name)).withColumn(
            "samples", F.lit(counts.get(name, 0)).cast("bigint")
        )
        for name in ds.STAGED
    ]
    return reduce(DataFrame.unionByName, losses).select("run_id", "iteration", "samples", "loss")


def publish_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each staged dataset's finished model with the lowest holdout loss.

    Models with a weight that isn't finite are no candidates.  Every candidate's
    loss is reported in a table of its own.
    """
    runs = read_table(spark, data_dir, "train_runs").where(
        F.col("dataset").isin(*ds.STAGED) & (F.col("status") == "finished")
    )
    checkpoints = read_table(spark, data_dir, "model_weights")
    last = ck.last_iterations(checkpoints.join(F.broadcast(runs.select("run_id")), "run_id", "left_semi"))
    models = ck.latest_weights(checkpoints, runs.select("run_id", "dataset")).join(F.broadcast(last), "run_id")
    broken = models.where(~is_finite(F.col("weight"))).select("run_id").distinct()
    candidates = models.join(F.broadcast(broken), "run_id", "left_anti")
    root = output_dir(spark, "publish_best_model")
    losses = os.path.join(root, "candidates")
    scored = holdout_checkpoint_losses(ds.staged_samples(spark, data_dir), candidates)
    scored.join(F.broadcast(runs.select("run_id", "dataset")), "run_id").write.parquet(losses)
    best = spark.read.parquet(losses).groupBy("dataset").agg(
        F.min_by("run_id", F.struct("loss", -F.col("run_id"))).alias("run_id")
    )
    chosen = candidates.join(F.broadcast(best), ["dataset", "run_id"], "left_semi")
    models_path = os.path.join(root, "models")
    publish_table(chosen.select("dataset", "feature_id", "run_id", "weight"), models_path)
    return published_table(spark, models_path)


def top_contributions(entries: DataFrame, models: DataFrame, count: int = EXPLAINED) -> DataFrame:
    """The features that moved each sample's score most.

    ``entries`` are ``(dataset, sample_id, feature_id, value)`` and ``models``
    ``(dataset, feature_id, weight)``.  Returns ``(sample_id, rank, feature_id,
    contribution)``, largest absolute contribution first, ties by feature.  Samples
    that use a NaN weight are left out.

    A sample may have any number of features.  They are first ranked in groups by
    hash, and only the best of each group are ranked together, so no task sorts all
    features of a sample.
    """
    own = ["dataset", "sample_id"]
    sums = entries.where(F.col("feature_id").isNotNull()).groupBy(*own, "feature_id").agg(F.sum("value").alias("value"))
    moved = join_by_feature(sums, models, ["dataset"]).where(F.col("weight").isNotNull() & F.col("value").isNotNull())
    moved = moved.select(
        *own,
        "feature_id",
        (F.col("weight") * F.col("value")).alias("contribution"),
        F.isnan("weight").alias("broken"),
        F.pmod(F.xxhash64("feature_id"), F.lit(BUCKETS)).alias("bucket"),
    )
    # NaN weights come first, so that a sample that uses one shows it in the end.
    order = [F.col("broken").desc(), F.abs("contribution").desc(), F.col("feature_id")]
    in_bucket = F.row_number().over(Window.partitionBy(*own, "bucket").orderBy(*order))
    in_sample = F.row_number().over(Window.partitionBy(*own).orderBy(*order))
    best = moved.withColumn("rank", in_bucket).where(F.col("rank") <= count)
    best = best.withColumn("rank", in_sample).where(F.col("rank") <= count)
    spoilt = F.max("broken").over(Window.partitionBy(*own))
    return best.withColumn("spoilt", spoilt).where(~F.col("spoilt")).select("sample_id", "rank", "feature_id", "contribution")


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five features that moved each holdout sample's score most."""
    runs = read_table(spark, data_dir, "train_runs").where(F.col("dataset").isin(*ds.STAGED))
    models = ck.latest_weights(read_table(spark, data_dir, "model_weights"), ck.newest_finished_runs(runs))
    infinite = F.exists("features", lambda f: F.isnan(f["value"]) | (F.abs(f["value"]) == float("inf")))
    holdout = ds.staged_samples(spark, data_dir).where(
        (F.col("split") == "holdout") & ~F.coalesce(infinite, F.lit(False))
    )
    entries = explode_features(holdout, ["dataset", "sample_id"])
    return top_contributions(entries, models.select("dataset", "feature_id", "weight"))


def number_features(entries: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Number the features of ``entries`` from 0 without gaps, in order of their ids.

    Writes ``(feature_id, new_id)`` to ``path``, and returns it with the number of
    features.  Each partition holds a range of ids and numbers its own; how many
    features the partitions before it hold is all that it needs to know of them.
    """
    spark = entries.sparkSession
    place = F.monotonically_increasing_id()
    ids = entries.where(F.col("feature_id").isNotNull()).select("feature_id").distinct()
    ranges = ids.repartitionByRange(shuffle_partitions(spark), "feature_id").sortWithinPartitions("feature_id")
    # Written before it is counted: a second run might cut the ranges elsewhere.
    ranges.select("feature_id", place.alias("place")).write.parquet(os.path.join(path, "ranges"))
    numbered = spark.read.parquet(os.path.join(path, "ranges")).select(
        "feature_id",
        F.shiftright("place", PLACE_BITS).alias("part"),
        F.col("place").bitwiseAND((1 << PLACE_BITS) - 1).alias("place"),
    )
    sizes = sorted(tuple(row) for row in numbered.groupBy("part").agg(F.count(F.lit(1))).collect())
    before = list(accumulate((size for _, size in sizes), initial=0))
    starts = spark.createDataFrame([(part, n) for (part, _), n in zip(sizes, before)], "part bigint, start bigint")
    table = numbered.join(F.broadcast(starts), "part").select("feature_id", (F.col("start") + F.col("place")).alias("new_id"))
    table.write.parquet(os.path.join(path, "ids"))
    return spark.read.parquet(os.path.join(path, "ids")), before[-1]


def compact_feature_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ad_impressions`` with its features numbered from 0 without gaps.

    The table of old and new ids is written too, so that weights can be translated
    back.
    """
    entries = ds.impression_entries(spark, data_dir)
    ids, features = number_features(entries, output_dir(spark, "compact_feature_ids"))
    strategy = "broadcast" if features <= max_broadcast_weights(spark) else "shuffle"
    return join_by_feature(entries, ids, strategy=strategy).select(
        "sample_id", "label", F.col("new_id").alias("feature_id"), "value"
    )
