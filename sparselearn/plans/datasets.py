"""The four training datasets, each in long form.

* ``ad_impressions``: ``feature_entries``, already one row per entry.
* ``spam_urls`` and ``news_quality``: ``sparse_samples`` in array form.
* ``tutor_steps``: landed text in ``svm_lines``.

Long form is ``(sample_id, label, feature_id, value)`` with a null-feature
row for a label-only sample; builders that mix datasets add ``dataset``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparselearn.operators.samples import explode_features, sample_entries
from sparselearn.session import read_table
from sparselearn.sources.text import dedupe_landed_lines, read_sparse

AD = "ad_impressions"
SPAM = "spam_urls"
NEWS = "news_quality"
TUTOR = "tutor_steps"
STAGED = (SPAM, NEWS)
ENTRY_COLUMNS = ["sample_id", "label", "feature_id", "value"]


def impression_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ad_impressions`` entries; every row counts, repeats included."""
    return read_table(spark, data_dir, "feature_entries").select(*ENTRY_COLUMNS)


def staged_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sparse_samples")


def staged_training_entries(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Trainable staged samples in long form with ``dataset``; class labels."""
    samples = staged_samples(spark, data_dir)
    if split is not None:
        samples = samples.where(F.col("split") == split)
    return trainable_entries(samples)


def trainable_entries(samples: DataFrame) -> DataFrame:
    """The samples that training accepts, in long form with ``dataset``."""
    return sample_entries(samples, ["dataset"]).select("dataset", *ENTRY_COLUMNS)


def staged_raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged sample in long form, labels as stored, nothing rejected."""
    return explode_features(
        staged_samples(spark, data_dir), ["dataset", "sample_id", "label"]
    )


def text_samples(
    spark: SparkSession, data_dir: str, any_integer_label: bool = True
) -> DataFrame:
    """Landed text as normalised samples, one per ``line_id``."""
    lines = dedupe_landed_lines(read_table(spark, data_dir, "svm_lines"))
    return read_sparse(lines, any_integer_label)


def training_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ad_impressions`` plus the trainable staged samples, with ``dataset``."""
    ads = impression_entries(spark, data_dir).withColumn("dataset", F.lit(AD))
    staged = staged_training_entries(spark, data_dir)
    return ads.select("dataset", *ENTRY_COLUMNS).unionByName(staged)
