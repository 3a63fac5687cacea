"""Checkpoint losses and merges on small tables built here."""

import math

import pytest
from pyspark.sql import functions as F

from sparselearn.operators.checkpoints import checkpoint_losses, upsert_current_model
from sparselearn.operators.shards import routed_vectors
from sparselearn.session import MAX_BROADCAST_CONF

ENTRIES = "sample_id bigint, label int, feature_id bigint, value double"
WEIGHTS = "run_id bigint, iteration int, feature_id bigint, weight double"


def _losses(entries, weights):
    """Loss of each checkpoint, by a loop over samples."""
    models = {}
    for run, iteration, feature, weight in weights:
        models.setdefault((run, iteration), {})[feature] = weight
    found = {}
    for key, model in models.items():
        margins, labels = {}, {}
        for sample, label, feature, value in entries:
            labels[sample] = label
            margins[sample] = margins.get(sample, 0.0) + (value or 0.0) * model.get(feature, 0.0)
        found[key] = sum(math.log1p(math.exp(-z if labels[s] else z)) for s, z in margins.items())
    return found


@pytest.mark.parametrize("limit", [1000, 0])
def test_checkpoint_losses_with_and_without_broadcast(spark, limit):
    entries = [(s, s % 2, f, 0.5 * f - s % 3) for s in range(40) for f in (0, 1 + s % 7)]
    entries += [(100, 1, None, None), (101, 0, 0, None), (101, 0, 1, None)]
    weights = [(r, i, f, 0.1 * r - 0.2 * i + 0.05 * f) for r in (1, 2) for i in (0, 3) for f in range(4 + r)]
    spark.conf.set(MAX_BROADCAST_CONF, str(limit))
    try:
        result = checkpoint_losses(
            spark.createDataFrame(entries, ENTRIES),
            spark.createDataFrame(weights + weights[:3], WEIGHTS),
        )
        got = {(r.run_id, r.iteration): r.loss for r in result.collect()}
    finally:
        spark.conf.unset(MAX_BROADCAST_CONF)
    assert got == pytest.approx(_losses(entries, weights))


def test_sample_with_only_null_values_costs_ln_2(spark):
    entries = spark.createDataFrame([(1, 1, 0, None)], ENTRIES)
    weights = spark.createDataFrame([(1, 0, 0, 5.0)], WEIGHTS)
    assert checkpoint_losses(entries, weights).first().loss == pytest.approx(math.log(2))
    assert checkpoint_losses(entries, weights.limit(0)).collect() == []


def test_merging_checkpoints_again_changes_nothing(spark):
    rows = [(1, 0, 0, 0.1), (1, 0, 1, 0.2), (1, 5, 0, 0.3), (1, 5, 0, 0.3), (2, 1, 0, 0.4)]
    weights = spark.createDataFrame(rows, WEIGHTS)
    once = upsert_current_model(None, weights)
    expected = [(1, 0, 0.3, 5), (1, 1, 0.2, 0), (2, 0, 0.4, 1)]
    for table in (once, upsert_current_model(once, weights)):
        assert sorted(map(tuple, table.collect())) == expected


def test_update_vectors_are_cut_at_feature_ranges(spark):
    routed = spark.range(10).select(
        F.lit(0).alias("shard_id"), F.col("id").alias("feature_id"), F.lit(1.0).alias("delta")
    )
    sizes = {r.first_feature_id: len(r.deltas) for r in routed_vectors(routed, span=4).collect()}
    assert sizes == {0: 4, 4: 4, 8: 2}
