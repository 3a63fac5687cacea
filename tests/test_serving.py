"""Publishing, explaining and renumbering: interrupted writers, ties and hot features."""

import os

import pytest
from pyspark.sql import functions as F

from sparselearn.operators.model import join_by_feature
from sparselearn.plans import serving
from sparselearn.sources import published


def test_readers_see_the_old_table_until_the_new_one_is_whole(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "model")
    assert published.published_table(spark, path) is None
    published.publish_table(spark.range(3), path)
    old = published.published_table(spark, path)
    # A writer that fails midway.
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        published.publish_table(failing, path)
    assert published.published_table(spark, path).count() == 3
    # A writer that is stopped between its table and the switch.
    monkeypatch.setattr(published, "_hadoop", lambda spark: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        published.publish_table(spark.range(7), path)
    monkeypatch.undo()
    assert published.published_table(spark, path).count() == 3
    published.publish_table(spark.range(7), path)
    assert published.published_table(spark, path).count() == 7 and old.count() == 3


def test_contributions_with_ties_repeats_and_nan_weights(spark):
    models = [("a", f, w) for f, w in [(0, 1.0), (1, -1.0), (2, 0.5), (3, 0.0), (4, 2.0), (5, -3.0), (9, float("nan"))]]
    entries = [("a", 1, f, 1.0) for f in (5, 4, 3, 2, 1, 0)]
    entries += [("a", 2, 2, 1.0), ("a", 2, 2, 3.0), ("a", 2, 7, 100.0), ("a", 2, None, None), ("a", 3, 9, 0.0), ("a", 3, 0, 1.0), ("a", 4, 7, 1.0)]
    # A sample with far more features than are ranked together.
    models += [("b", f, float(f % 1000)) for f in range(5000)]
    entries += [("b", 5, f, -1.0) for f in range(5000)]
    found = serving.top_contributions(
        spark.createDataFrame(entries, "dataset string, sample_id bigint, feature_id bigint, value double"),
        spark.createDataFrame(models, "dataset string, feature_id bigint, weight double"),
    )
    rows = sorted(tuple(r) for r in found.collect())
    assert rows == [
        (1, 1, 5, -3.0), (1, 2, 4, 2.0), (1, 3, 0, 1.0), (1, 4, 1, -1.0), (1, 5, 2, 0.5), (2, 1, 2, 2.0),
        *((5, i + 1, 999 + 1000 * i, -999.0) for i in range(5)),
    ]


def test_renumbering_again_changes_nothing(spark, scratch):
    features = [None, -5, 2**62, 7, 7, 10**12, *range(100, 160)]
    entries = spark.createDataFrame([(i, f) for i, f in enumerate(features)], "sample_id bigint, feature_id bigint")
    ids, count = serving.number_features(entries, os.path.join(scratch, "once"))
    distinct = sorted({f for f in features if f is not None})
    assert count == len(distinct) and sorted(map(tuple, ids.collect())) == [(f, i) for i, f in enumerate(distinct)]
    again, _ = serving.number_features(ids.select(F.col("new_id").alias("feature_id")), os.path.join(scratch, "twice"))
    assert again.where("feature_id <> new_id").count() == 0 and again.count() == count
    none, count = serving.number_features(entries.where("false"), os.path.join(scratch, "none"))
    assert none.count() == count == 0


def test_a_feature_in_every_sample_is_spread(spark):
    # Made-up entries: feature 0 in each of 4000 samples, and as many rows without any.
    rows = [(s, f) for s in range(4000) for f in (0, s % 500 + 1, None)]
    entries = spark.createDataFrame(rows, "sample_id bigint, feature_id bigint")
    table = spark.createDataFrame([(f, f * 0.5, "x") for f in range(0, 500, 2)], "feature_id bigint, weight double, note string")
    # So few rows would otherwise be put back into one partition.
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalescing, "false")
    try:
        found = join_by_feature(entries, table, strategy="shuffle").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(coalescing)
    assert sorted((r.sample_id, r.feature_id or 0, r.weight or 0) for r in found) == sorted(
        (s, f or 0, f * 0.5 if f is not None and f % 2 == 0 and f < 500 else 0) for s, f in rows
    )
    for feature in (0, None):
        tasks = {}
        for r in found:
            if r.feature_id == feature:
                tasks[r.task] = tasks.get(r.task, 0) + 1
        assert max(tasks.values()) < 1000
