"""Dataset profiles and data-quality reports over long-form entries.

Nearly every report here is a grouped aggregate that Spark computes with partial
(map-side) aggregation, so a hot feature or a long sample never lands whole
in one task.  Totals that a ratio needs are taken as one scalar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparselearn.functions.logistic import is_finite
from sparselearn.session import partitions_for


def dataset_profile(entries: DataFrame) -> DataFrame:
    """Per dataset: samples, positives, entries, features, id and value range.

    ``entries`` is long form with a ``dataset`` column and a null-feature
    row for each label-only sample.  Value ranges use finite values only.
    """
    finite = F.when(is_finite(F.col("value")) & F.col("feature_id").isNotNull(), F.col("value"))
    per_sample = entries.groupBy("dataset", "sample_id").agg(
        F.max("label").alias("label")
    )
    samples = per_sample.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    stored = entries.groupBy("dataset").agg(
        F.count("feature_id").alias("entries"),
        F.count_distinct("feature_id").alias("features"),
        F.min("feature_id").alias("min_feature_id"),
        F.max("feature_id").alias("max_feature_id"),
        F.min(finite).alias("min_value"),
        F.max(finite).alias("max_value"),
    )
    return samples.join(stored, "dataset").select(
        "dataset",
        "samples",
        "positives",
        "entries",
        "features",
        F.col("min_feature_id").cast("bigint"),
        F.col("max_feature_id").cast("bigint"),
        "min_value",
        "max_value",
    )


def feature_frequency(entries: DataFrame) -> DataFrame:
    """Per feature: stored entries, samples holding it and positive samples.

    Pre-aggregated per ``(feature_id, sample_id)`` so that the distinct
    counts are plain counts of the second aggregate.
    """
    per_pair = (
        entries.where(F.col("feature_id").isNotNull())
        .groupBy("feature_id", "sample_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max("label").alias("label"))
    )
    return per_pair.groupBy("feature_id").agg(
        F.sum("rows").alias("entries"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("label") == 1).alias("positive_samples"),
    )


def feature_entry_counts(entries: DataFrame) -> DataFrame:
    """``(feature_id, entries)`` for every non-null feature."""
    return (
        entries.where(F.col("feature_id").isNotNull())
        .groupBy("feature_id")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def hot_features(entries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent features and their share of all rows.

    One scan: rows are counted per feature with label-only rows in their own
    null group, so the denominator is the sum of that small table.  The
    top-k is a bounded per-partition heap (``TakeOrderedAndProject``).
    """
    counts = (
        entries.groupBy("feature_id")
        .agg(F.count(F.lit(1)).alias("entries"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total = counts.agg(F.sum("entries")).first()[0] or 0
    top = (
        counts.where(F.col("feature_id").isNotNull())
        .orderBy(F.col("entries").desc(), F.col("feature_id").asc())
        .limit(k)
    )
    return top.select(
        # A window without partitions is fine here: it orders the k rows left.
        F.row_number().over(
            Window.orderBy(F.col("entries").desc(), F.col("feature_id").asc())
        ).cast("int").alias("rank"),
        "feature_id",
        "entries",
        (F.col("entries") / F.lit(float(max(total, 1)))).alias("share"),
    )


def sample_nnz_histogram(entries: DataFrame) -> DataFrame:
    """How many samples store each number of entries (0 for label-only)."""
    nnz = entries.groupBy("sample_id").agg(F.count("feature_id").alias("nnz"))
    return nnz.groupBy("nnz").agg(F.count(F.lit(1)).alias("samples"))


def label_audit(samples: DataFrame) -> DataFrame:
    """Samples per dataset and raw label (null its own group), and trainability."""
    return samples.groupBy("dataset", "label").agg(
        F.count(F.lit(1)).alias("samples")
    ).withColumn(
        "trainable", F.coalesce(F.col("label").isin(-1, 0, 1), F.lit(False))
    )


def repeated_feature_entries(entries: DataFrame) -> DataFrame:
    """``(sample_id, feature_id)`` pairs stored more than once.

    Hardly any pair repeats, so rows are shuffled before they are grouped: summing
    them up where they are read would only fill the memory.
    """
    return (
        entries.where(F.col("feature_id").isNotNull())
        .repartition(partitions_for(entries), "sample_id", "feature_id")
        .groupBy("sample_id", "feature_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("value").alias("distinct_values"),
            F.sum("value").alias("value_sum"),
        )
        .where(F.col("rows") >= 2)
    )


def feature_value_stats(entries: DataFrame) -> DataFrame:
    """Per feature: entries, stored zeros, min, max, sum and mean value."""
    return (
        entries.where(F.col("feature_id").isNotNull())
        .groupBy("feature_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("value") == 0).alias("zeros"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.sum("value").alias("sum_value"),
        )
        .withColumn("mean_value", F.col("sum_value") / F.col("entries"))
    )


def out_of_range_ids(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: entries, and entries and features at or past its feature count.

    Entries are first reduced to ``(dataset, feature_id, entries)`` so that
    fanning out to the runs of each dataset joins features, not rows.
    """
    per_feature = (
        entries.where(F.col("feature_id").isNotNull())
        .groupBy("dataset", "feature_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = per_feature.join(
        runs.select("run_id", "dataset", "num_features"), "dataset"
    )
    beyond = (F.col("feature_id") >= F.col("num_features")) | (F.col("feature_id") < 0)
    stats = joined.groupBy("run_id").agg(
        F.sum("n").alias("entries"),
        F.sum(F.when(beyond, F.col("n")).otherwise(F.lit(0))).alias("beyond_entries"),
        F.count_if(beyond).alias("beyond_features"),
    )
    return runs.select("run_id").join(stats, "run_id", "left").select(
        "run_id",
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("entries", "beyond_entries", "beyond_features")
        ],
    )


def model_coverage(
    entries: DataFrame, models: DataFrame, keys: Sequence[str] = ("run_id",)
) -> DataFrame:
    """How much of the data each model has no weight for.

    ``models`` is ``(keys..., feature_id)``.  Data is reduced to per-feature
    counts, joined to each model, and the unseen parts follow from totals:
    no row is ever paired with a model it is not scored by.
    """
    keys = list(keys)
    per_feature = feature_entry_counts(entries)
    totals = per_feature.agg(
        F.coalesce(F.sum("entries"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("features"),
    ).first()
    model_feats = models.select(*keys, "feature_id").distinct()
    seen = model_feats.join(per_feature, "feature_id").groupBy(*keys).agg(
        F.sum("entries").alias("seen_rows"),
        F.count(F.lit(1)).alias("seen_features"),
    )
    sizes = model_feats.groupBy(*keys).agg(F.count(F.lit(1)).alias("model_features"))
    rows = F.lit(int(totals["rows"]))
    feats = F.lit(int(totals["features"]))
    seen_rows = F.coalesce("seen_rows", F.lit(0))
    seen_feats = F.coalesce("seen_features", F.lit(0))
    return sizes.join(seen, keys, "left").select(
        *keys,
        rows.cast("bigint").alias("rows"),
        (rows - seen_rows).cast("bigint").alias("unseen_rows"),
        (feats - seen_feats).cast("bigint").alias("unseen_features"),
        (F.col("model_features") - seen_feats).cast("bigint").alias("model_only_features"),
    )
