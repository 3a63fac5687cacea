"""Training samples and features made from the histories in raw tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselearn.functions.logistic import is_finite
from sparselearn.operators.model import join_by_feature
from sparselearn.operators.samples import pack_entries
from sparselearn.operators.timelines import followed_within, microseconds, sums_before
from sparselearn.plans.serving import number_features
from sparselearn.session import output_dir, partitions_for, read_table
from sparselearn.sources.text import render_samples

DAY = 86_400_000_000
#: How long a customer may take to order again, in microseconds.
RETURNS_WITHIN = 90 * DAY


def feature_history(entries: DataFrame) -> DataFrame:
    """How the earlier samples that hold a feature turned out.

    ``entries`` are ``(sample_id, label, feature_id, value, event_time)``.  Returns
    ``(sample_id, feature_id, prior_samples, prior_positives)`` for each feature that
    a sample holds.  Samples of one moment don't see each other.
    """
    partitions, own = partitions_for(entries), Window.partitionBy("sample_id")
    samples = entries.repartition(partitions, "sample_id").withColumns(
        {"label": F.max("label").over(own), "event_time": F.min("event_time").over(own)}
    )
    stored = samples.where(F.col("feature_id").isNotNull() & F.col("value").isNotNull())
    distinct = stored.select("sample_id", "feature_id", "label", "event_time").distinct()
    # Pairs hardly repeat, so each task gets a bounded number of them.
    held = distinct.repartition(partitions, "feature_id", "event_time")
    moments = held.groupBy("feature_id", "event_time").agg(
        F.count(F.lit(1)).alias("samples"), F.count_if(F.col("label") == 1).alias("positives")
    )
    past = sums_before(moments, ["feature_id"], "event_time", ["samples", "positives"], partitions)
    past = past.repartition(partitions, "feature_id", "event_time")
    return held.join(past, ["feature_id", "event_time"]).select(
        "sample_id",
        "feature_id",
        F.col("samples_before").alias("prior_samples"),
        F.col("positives_before").alias("prior_positives"),
    )


def encode_feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past results of every feature of each ``ad_impressions`` sample.

    They let a small dense model learn from millions of features, without looking
    ahead.
    """
    return feature_history(read_table(spark, data_dir, "feature_entries"))


def order_outcomes(orders: DataFrame) -> DataFrame:
    """Orders old enough to know whether the customer came back within 90 days.

    Returns ``(sample_id, o_custkey, label, past_orders)``.
    """
    at = microseconds(F.col("o_orderdate"))
    placed = orders.select(F.col("o_orderkey").alias("sample_id"), "o_custkey", at.alias("at"))
    latest = placed.agg(F.max("at")).first()[0]
    placed = placed.where(F.col("o_custkey").isNotNull() & F.col("at").isNotNull())
    moments = placed.groupBy("o_custkey", "at").agg(F.count(F.lit(1)).alias("orders"))
    past = sums_before(moments, ["o_custkey"], "at", ["orders"])
    known = past.where(F.col("at") <= F.lit(latest).cast("bigint") - RETURNS_WITHIN)
    outcomes = followed_within(known, moments.select("o_custkey", "at"), ["o_custkey"], "at", RETURNS_WITHIN)
    return placed.join(outcomes, ["o_custkey", "at"]).select(
        "sample_id", "o_custkey", F.col("followed").cast("int").alias("label"), F.col("orders_before").alias("past_orders")
    )


def order_features(samples: DataFrame, lineitem: DataFrame, part: DataFrame, customer: DataFrame) -> DataFrame:
    """Named features of orders: ``(sample_id, label, feature, value)``.

    ``samples`` are those of :func:`order_outcomes`.  Quantities are summed up by part
    first.
    """

    def named(prefix: str, column: str) -> F.Column:
        return F.concat(F.lit(f"{prefix}="), F.col(column).cast("string"))

    counted = lineitem.where(F.col("l_partkey").isNotNull() & is_finite(F.col("l_quantity")))
    # Each line becomes three features.  Everything about an order stays in its partition.
    partitions = 3 * partitions_for(lineitem)
    lines = counted.select("l_orderkey", "l_partkey", "l_quantity").join(
        part.select("p_partkey", "p_brand", "p_type").hint("shuffle_hash"), F.col("l_partkey") == F.col("p_partkey"), "left"
    )
    parts = lines.repartition(partitions, "l_orderkey").groupBy("l_orderkey", "l_partkey", "p_brand", "p_type").agg(
        F.sum("l_quantity").alias("value")
    )
    known = samples.select("sample_id", "label").repartition(partitions, "sample_id")
    names = F.array(named("part", "l_partkey"), named("brand", "p_brand"), named("type", "p_type"))
    bought = (
        parts.join(known, F.col("l_orderkey") == F.col("sample_id"))
        .select("sample_id", "label", F.explode(names).alias("feature"), "value")
        .groupBy("sample_id", "label", "feature")
        .agg(F.sum("value").alias("value"))
    )
    own = F.array(
        F.struct(F.lit("past_orders").alias("feature"), F.col("past_orders").cast("double").alias("value")),
        F.struct(named("segment", "c_mktsegment").alias("feature"), F.lit(1.0).alias("value")),
    )
    buyers = samples.join(
        customer.select("c_custkey", "c_mktsegment"), F.col("o_custkey") == F.col("c_custkey"), "left"
    ).select("sample_id", "label", F.inline(own))
    return bought.unionByName(buyers).where(F.col("feature").isNotNull())


def write_training_text(features: DataFrame, path: str) -> None:
    """Write named features as training text, and the names of its feature ids.

    ``text`` has a line per sample, and ``names`` a row ``(feature, feature_id)`` per
    feature, with the one-based id that stands for it in the text.
    """
    ids, _ = number_features(features.select(F.col("feature").alias("feature_id")), os.path.join(path, "numbering"))
    ids.select(F.col("feature_id").alias("feature"), (F.col("new_id") + 1).alias("feature_id")).write.parquet(os.path.join(path, "names"))
    # Some features, such as the past orders, are in every sample.
    numbered = join_by_feature(features.withColumnRenamed("feature", "feature_id"), ids)
    entries = numbered.select("sample_id", "label", F.col("new_id").alias("feature_id"), "value")
    entries = entries.repartition(partitions_for(features), "sample_id")
    render_samples(pack_entries(entries)).select("line").write.text(os.path.join(path, "text"))


def samples_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples that predict whether a customer orders again within 90 days.

    Also writes them as training text, with the table of feature names.
    """
    orders, lineitem, part, customer = (read_table(spark, data_dir, t) for t in ("orders", "lineitem", "part", "customer"))
    root = output_dir(spark, "samples_from_orders")
    table = os.path.join(root, "samples")
    order_features(order_outcomes(orders), lineitem, part, customer).write.parquet(table)
    features = spark.read.parquet(table)
    write_training_text(features, root)
    return features
