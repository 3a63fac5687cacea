"""Sample-level operators: labels, id bases, array and long forms, checks.

Array form: ``samples(sample_id, label, features array<struct<feature_id,
value>>)``.  Long form: ``entries(sample_id, label, feature_id, value)``,
where a sample without features keeps one row with a null ``feature_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparselearn.functions.logistic import is_finite, training_class

# Why training turns a staged sample away, in the order the checks apply.
NULL_LABEL = "null_label"
BAD_LABEL = "bad_label"
NON_FINITE_VALUE = "non_finite_value"


def normalize_labels(samples: DataFrame, column: str = "label") -> DataFrame:
    """Map label -1 to 0 and leave every other label, null included, alone."""
    return samples.withColumn(
        column,
        F.when(F.col(column) == -1, F.lit(0)).otherwise(F.col(column)),
    )


def rebase_feature_ids(samples: DataFrame, column: str = "features") -> DataFrame:
    """One-based text ids to zero-based model ids (id 0 becomes -1)."""
    return samples.withColumn(
        column,
        F.transform(
            F.col(column),
            lambda f: F.struct(
                (f["feature_id"] - 1).alias("feature_id"),
                f["value"].alias("value"),
            ),
        ),
    )


def explode_features(samples: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per stored entry; a sample without features keeps one row.

    ``inline_outer`` yields a row of nulls for an empty or null array, so
    label-only samples still count in every per-sample result.
    """
    keep = keep if keep is not None else ["sample_id", "label"]
    return samples.select(*keep, F.inline_outer("features"))


def pack_entries(entries: DataFrame) -> DataFrame:
    """Gather long-form entries back into one array per sample.

    Rows with a null feature add no element, so a label-only sample gets an
    empty array.  Elements are sorted by feature id then value, which makes
    the result independent of shuffle order.
    """
    element = F.when(
        F.col("feature_id").isNotNull(),
        F.struct("feature_id", "value"),
    )
    return entries.groupBy("sample_id").agg(
        F.max("label").alias("label"),
        F.array_sort(F.collect_list(element)).alias("features"),
    )


def bad_value_count(features: F.Column) -> F.Column:
    """Entries of an array whose value is NaN or infinite."""
    return F.coalesce(
        F.size(F.filter(features, lambda f: ~is_finite(f["value"]))), F.lit(0)
    )


def sample_reason(label: F.Column, features: F.Column) -> F.Column:
    """First reason training rejects a staged sample, else null."""
    return (
        F.when(label.isNull(), F.lit(NULL_LABEL))
        .when(~label.isin(-1, 0, 1), F.lit(BAD_LABEL))
        .when(bad_value_count(features) > 0, F.lit(NON_FINITE_VALUE))
    )


def validate_samples(samples: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(sample_id, keep..., valid, reason)`` for every staged sample."""
    reason = sample_reason(F.col("label"), F.col("features"))
    return samples.select(
        "sample_id", *keep, reason.isNull().alias("valid"), reason.alias("reason")
    )


def invalid_value_samples(samples: DataFrame) -> DataFrame:
    """Samples holding NaN or infinite values, with how many of each."""
    return (
        samples.select(
            "sample_id",
            "dataset",
            bad_value_count(F.col("features")).cast("bigint").alias("bad_entries"),
            F.coalesce(F.size("features"), F.lit(0)).cast("bigint").alias("entries"),
        )
        .where(F.col("bad_entries") > 0)
    )


def trainable_samples(samples: DataFrame) -> DataFrame:
    """Samples training accepts, with the label mapped to class 0 or 1.

    Null or out-of-range labels and NaN or infinite values are dropped; see
    :func:`validate_samples` for the count of what is turned away.
    """
    return samples.where(
        sample_reason(F.col("label"), F.col("features")).isNull()
    ).withColumn("label", training_class(F.col("label")))


def sample_entries(samples: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Trainable array-form samples in long form, ready for training."""
    keys = keys or []
    return explode_features(
        trainable_samples(samples), [*keys, "sample_id", "label"]
    )
