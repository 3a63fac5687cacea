"""The memory of a task doesn't grow with the tables."""

import datetime as dt
import os

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from sparselearn import session
from sparselearn.operators.profile import repeated_feature_entries
from sparselearn.plans import queries
from sparselearn.plans.features import feature_history, order_features

DAY = dt.datetime(2026, 3, 1)
ENTRIES = "sample_id bigint, label int, feature_id bigint, value double, event_time timestamp"


def made_up_entries(spark):
    """Forty samples of 25 features each, one of them in every sample."""
    rows = [(s, s % 2, f and s * 25 + f, 1.0, DAY + dt.timedelta(hours=s)) for s in range(40) for f in range(25)]
    return spark.createDataFrame(rows, ENTRIES)


@pytest.fixture()
def tables(spark, scratch):
    """A folder with the entries, and a finished run with one weight per feature."""
    entries = made_up_entries(spark)
    run = [(1, "ad_impressions", "a", 1000, 1, 0.1, "loss", "finished", DAY)]
    names = "run_id bigint, dataset string, data_path string, num_features bigint, num_iterations int, step_size double, loss_file string, status string, submitted_at timestamp"
    weights = entries.selectExpr("1L run_id", "0 iteration", "feature_id", "0.5D weight", f"timestamp'{DAY}' written_at").distinct()
    log = spark.createDataFrame([(1, 0, 0.1, 9.0, DAY)], "run_id bigint, iteration int, step_size double, loss double, logged_at timestamp")
    for name, table in {"feature_entries": entries, "train_runs": spark.createDataFrame(run, names), "model_weights": weights, "loss_log": log}.items():
        table.write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


@pytest.fixture()
def large_model(spark, monkeypatch):
    """Models count as too large to broadcast, and a task takes 50 rows."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    own = {"spark.sql.autoBroadcastJoinThreshold": "-1", session.MAX_BROADCAST_CONF: "10"}
    for key, value in own.items():
        spark.conf.set(key, value)
    yield
    for key in own:
        spark.conf.unset(key)


def plan_of(table):
    return table._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["clamped_samples", "margins", "predict", "sample_loss", "total_loss"])
def test_scoring_never_sorts_entries(spark, tables, large_model, name):
    scored = getattr(queries, name)(spark, tables)
    assert "SortMergeJoin [feature_id" not in plan_of(scored)
    scored.collect()


@pytest.mark.parametrize("name", ["checkpoint_losses", "loss_log_audit"])
def test_checkpoint_losses_never_sort_entries(spark, tables, large_model, name):
    found = getattr(queries, name)(spark, tables)
    assert "SortMergeJoin [feature_id" not in plan_of(found)
    assert found.count() == 1


def test_repeated_features_are_shuffled_first(spark, large_model):
    entries = made_up_entries(spark)
    found = repeated_feature_entries(entries.unionByName(entries.where("feature_id = 30")))
    assert found.rdd.getNumPartitions() == 20
    assert [(r.sample_id, r.feature_id, r.rows) for r in found.collect()] == [(1, 30, 2)]


def test_history_is_dealt_to_more_tasks_when_longer(spark, large_model):
    found = feature_history(made_up_entries(spark))
    assert found.rdd.getNumPartitions() == 20
    assert found.count() == 1000


def test_order_features_are_dealt_to_more_tasks_when_longer(spark, large_model):
    samples = spark.range(100).selectExpr("id sample_id", "id o_custkey", "1 label", "id past_orders")
    lines = spark.range(1000).selectExpr("id % 100 l_orderkey", "id % 7 l_partkey", "2.0D l_quantity")
    part = spark.range(7).selectExpr("id p_partkey", "'a' p_brand", "'b' p_type")
    customer = spark.range(100).selectExpr("id c_custkey", "'c' c_mktsegment")
    found = order_features(samples, lines, part, customer)
    assert found.rdd.getNumPartitions() > 60
    assert found.where("feature = 'brand=a'").selectExpr("sum(value)").first()[0] == 2000
