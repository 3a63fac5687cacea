"""AUC, sketches and sampled estimates against brute force on built rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from sparselearn.operators import evaluation as ev
from sparselearn.operators import sketches as sk


def brute_auc(rows):
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return wins / (len(pos) * len(neg))


def _scored(spark, rows, key="a"):
    return spark.createDataFrame(
        [(key, p, y) for p, y in rows], "dataset string, probability double, label int"
    )


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_auc_with_ties_matches_pairs(spark, seed):
    rnd = random.Random(seed)
    # Scores rounded to force many ties, including ties across classes.
    rows = [(round(rnd.random(), 2), int(rnd.random() < 0.3)) for _ in range(800)]
    other = [(0.5, 1), (0.5, 0), (0.7, 1)]
    df = _scored(spark, rows).unionByName(_scored(spark, other, "b"))
    got = {r.dataset: r for r in ev.exact_auc(df, ["dataset"]).collect()}
    assert got["a"].auc == pytest.approx(brute_auc(rows), abs=1e-12)
    assert got["b"].auc == pytest.approx(brute_auc(other), abs=1e-12)
    assert got["a"].positives == sum(y for _, y in rows)


def test_exact_auc_one_class_is_null(spark):
    got = ev.exact_auc(_scored(spark, [(0.1, 1), (0.2, 1)]), ["dataset"]).first()
    assert got.auc is None and got.negatives == 0


def test_approx_auc_close_to_exact(spark):
    rnd = random.Random(7)
    rows = [(1 / (1 + math.exp(-rnd.gauss(y, 1.0))), y) for y in [rnd.random() < 0.4 for _ in range(3000)]]
    rows = [(p, int(y)) for p, y in rows]
    got = ev.approx_auc(_scored(spark, rows), ["dataset"]).first()
    assert abs(got.auc_estimate - brute_auc(rows)) < 0.01


def test_heavy_hitters_bounds(spark):
    # Feature 1 holds 30% of rows, feature 2 holds 1.2%, feature 3 holds 0.3%.
    rows = [(i, 0, 1, 1.0) for i in range(300)] + [(i, 0, 2, 1.0) for i in range(12)]
    rows += [(i, 0, 3, 1.0) for i in range(3)] + [(i, 0, 100 + i, 1.0) for i in range(680)]
    rows += [(9999, 1, None, None)] * 5
    df = spark.createDataFrame(rows, "sample_id bigint, label int, feature_id bigint, value double")
    got = {r.feature_id: r.share_estimate for r in sk.heavy_hitters(df).collect()}
    assert set(got) == {1, 2}
    assert got[1] == pytest.approx(300 / 1000)


def test_value_quantiles_rank_error(spark):
    values = [float(v) for v in range(1000)] + [0.0] * 200
    df = spark.createDataFrame([(1, 0, 1, v) for v in values], "sample_id bigint, label int, feature_id bigint, value double")
    n = len(values)
    for row in sk.value_quantiles(df).collect():
        below = sum(v < row.value for v in values)
        at_or_below = sum(v <= row.value for v in values)
        assert row.value in values
        assert below <= (row.level + 0.005) * n
        assert at_or_below >= (row.level - 0.005) * n


def test_approx_distinct_within_two_percent(spark):
    df = spark.range(20000).select(F.lit("d").alias("dataset"), (F.col("id") % 7919).alias("feature_id"))
    got = sk.approx_distinct_features(df).first().features_estimate
    assert abs(got - 7919) / 7919 < 0.02


def test_sampled_loss_keeps_whole_samples(spark):
    rows = [(s, s % 2, f, 1.0) for s in range(20000) for f in range(2)]
    df = spark.createDataFrame(rows, "sample_id bigint, label int, feature_id bigint, value double")
    got = sk.sampled_loss_estimate(df).first()
    exact = sum(-math.log(1 / (1 + math.exp(-0.002)) if y == 1 else 1 - 1 / (1 + math.exp(-0.002))) for y in [s % 2 for s in range(20000)])
    assert 100 < got.sampled < 300
    assert abs(got.loss_estimate - exact) / exact < 0.02
