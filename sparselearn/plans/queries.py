"""Ready-made jobs over a folder of tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame.  Jobs that also write
(loss files, quarantine tables, checkpoints) write under a fresh folder from
:func:`sparselearn.session.output_dir` and return what they wrote.

Tables: ``svm_lines`` (landed text), ``sparse_samples`` (staged samples),
``feature_entries`` (long-form entries), ``model_weights`` (checkpoints),
``train_runs`` (run catalogue) and ``loss_log`` (logged losses).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparselearn.functions.logistic import (
    DECAY,
    INIT_WEIGHT,
    L2,
    is_finite,
    log_loss,
    sigmoid,
    training_class,
)
from sparselearn.operators import checkpoints as ck
from sparselearn.operators import evaluation as ev
from sparselearn.operators import model as mdl
from sparselearn.operators import profile as prof
from sparselearn.operators import runs as rn
from sparselearn.operators import samples as smp
from sparselearn.operators import shards as sh
from sparselearn.operators import sketches as sk
from sparselearn.plans import datasets as ds
from sparselearn.plans import learners as lrn
from sparselearn.session import output_dir, read_table
from sparselearn.sources import text as txt

SHARDS = 8
GRADIENT_STEP = 1e-5


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_runs")


def _checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_weights")


def _ad_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the newest finished ``ad_impressions`` run's last checkpoint."""
    return ck.newest_finished_model(
        _runs(spark, data_dir), _checkpoints(spark, data_dir), ds.AD
    )


def _ad_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.score(ds.impression_entries(spark, data_dir), _ad_model(spark, data_dir))


def _with_initial_weight(entries: DataFrame) -> DataFrame:
    """Attach the initial model: 0.001 for every observed feature.

    Every non-null feature is in the initial model, so this is exactly the
    join with :func:`init_weights` without the join.
    """
    return entries.withColumn(
        "weight", F.when(F.col("feature_id").isNotNull(), F.lit(INIT_WEIGHT))
    )


# ---------------------------------------------------------------- text sources


def parse_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines as samples, label as written and ids one-based.

    Malformed lines are written, with their id and text, to a report table.
    """
    lines = txt.dedupe_landed_lines(read_table(spark, data_dir, "svm_lines"))
    parsed = txt.parse_lines(lines)
    report = output_dir(spark, "parse_samples")
    parsed.where(
        F.col("reason").isNotNull() & (F.col("reason") != "label_range")
    ).select("line_id", "line", "reason").write.parquet(os.path.join(report, "malformed"))
    return txt.parse_samples(lines)


def read_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines as normalised samples; malformed lines are reported."""
    lines = txt.dedupe_landed_lines(read_table(spark, data_dir, "svm_lines"))
    report = output_dir(spark, "read_sparse")
    txt.quarantine_lines(lines).where(F.col("reason") != "label_range").write.parquet(
        os.path.join(report, "malformed")
    )
    return txt.read_sparse(lines)


def rebase_feature_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed lines with zero-based feature ids."""
    lines = txt.dedupe_landed_lines(read_table(spark, data_dir, "svm_lines"))
    return smp.rebase_feature_ids(txt.parse_samples(lines)).select(
        "sample_id", "features"
    )


def validate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line: valid, or the first reason it is not."""
    lines = txt.dedupe_landed_lines(read_table(spark, data_dir, "svm_lines"))
    return txt.validate_lines(lines)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table of lines that cannot be training input."""
    lines = txt.dedupe_landed_lines(read_table(spark, data_dir, "svm_lines"))
    path = os.path.join(output_dir(spark, "quarantine_bad_lines"), "quarantine")
    txt.quarantine_lines(lines).write.parquet(path)
    return spark.read.parquet(path)


def dedupe_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed line id."""
    lines = read_table(spark, data_dir, "svm_lines")
    return txt.dedupe_landed_lines(lines).select(
        "line_id", "file_path", "line_no", "line", "landed_at"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact line texts held by more than one line id.

    Lines can be thousands of entries long, so the first shuffle carries only
    a 64-bit hash of the text and the line id; full texts move only for the
    few hashes held by two or more ids, and are then grouped exactly.
    """
    lines = read_table(spark, data_dir, "svm_lines").select(
        "line_id", "line", F.xxhash64("line").alias("text_hash")
    )
    candidates = (
        lines.select("text_hash", "line_id")
        .distinct()
        .groupBy("text_hash")
        .agg(F.count(F.lit(1)).alias("ids"))
        .where(F.col("ids") >= 2)
        .select("text_hash")
    )
    repeated = lines.join(candidates, "text_hash", "left_semi").select("line_id", "line").distinct()
    return (
        repeated.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_id").alias("first_line_id"),
        )
        .where(F.col("copies") >= 2)
    )


def landing_file_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, redeliveries, landing times and late lines of each landed file."""
    lines = read_table(spark, data_dir, "svm_lines")
    per_line = lines.groupBy("file_path", "line_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("landed_at"),
        F.max("line_no").alias("line_no"),
    )
    per_file = per_line.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max("line_no").alias("max_line_no"),
    )
    late = (
        per_line.join(per_file.select("file_path", "first_landed"), "file_path")
        .where(F.col("landed_at") > F.col("first_landed") + F.expr("INTERVAL 24 HOURS"))
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("late_lines"))
    )
    return per_file.join(late, "file_path", "left").select(
        "file_path",
        "lines",
        F.col("redelivered").cast("bigint"),
        "first_landed",
        "last_landed",
        F.coalesce("late_lines", F.lit(0)).cast("bigint").alias("late_lines"),
        "max_line_no",
    )


def stage_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed text once as a samples table, with a quarantine."""
    root = output_dir(spark, "stage_dataset")
    samples_path = os.path.join(root, "samples")
    counts = txt.stage_dataset(
        read_table(spark, data_dir, "svm_lines"),
        samples_path,
        os.path.join(root, "quarantine"),
    )
    spark.createDataFrame([counts], "valid bigint, malformed bigint").write.parquet(
        os.path.join(root, "counts")
    )
    return spark.read.parquet(samples_path)


def render_svm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged samples back to training text; one text folder per dataset."""
    samples = ds.staged_samples(spark, data_dir).where(
        F.col("label").isNotNull() & (smp.bad_value_count(F.col("features")) == 0)
    )
    rendered = txt.render_samples(samples, ["dataset"])
    root = os.path.join(output_dir(spark, "render_svm_lines"), "text")
    rendered.select("dataset", "line").write.partitionBy("dataset").text(root)
    return rendered.select("sample_id", "line")


def write_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's cleaned loss history as text, one file per run."""
    clean = rn.clean_loss_log(read_table(spark, data_dir, "loss_log"))
    lines = txt.loss_lines(clean, ["run_id"])
    runs = _runs(spark, data_dir).select("run_id", "loss_file")
    write_run_loss_files(
        clean, runs, output_dir(spark, "write_loss_history")
    )
    return lines


def write_run_loss_files(history: DataFrame, runs: DataFrame, root: str) -> None:
    """Write each run's history at its ``loss_file`` under ``root``.

    The run catalogue is small metadata, so it is listed on the driver and
    each run's history, a handful of rows, is written by its own small job.
    """
    targets = runs.join(history.select("run_id").distinct(), "run_id").collect()
    for row in targets:
        path = os.path.join(root, row["loss_file"].lstrip("/"))
        txt.write_loss_history(history.where(F.col("run_id") == row["run_id"]), path)


# ------------------------------------------------------------ sample operators


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged labels with -1 read as 0."""
    return smp.normalize_labels(ds.staged_samples(spark, data_dir)).select(
        "sample_id", "dataset", "label"
    )


def explode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged samples, one row per stored entry."""
    return smp.explode_features(ds.staged_samples(spark, data_dir))


def pack_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form entries gathered into one array per sample."""
    return smp.pack_entries(ds.impression_entries(spark, data_dir))


def validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged sample: accepted by training, or the first reason not."""
    return smp.validate_samples(ds.staged_samples(spark, data_dir))


def invalid_value_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged samples with NaN or infinite values."""
    return smp.invalid_value_samples(ds.staged_samples(spark, data_dir))


def label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged samples per dataset and raw label."""
    return prof.label_audit(ds.staged_samples(spark, data_dir))


# ------------------------------------------------------------------- profiles


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples, positives, entries, features and ranges of all four datasets."""
    text = smp.explode_features(
        ds.text_samples(spark, data_dir), ["sample_id", "label"]
    ).withColumn("dataset", F.lit(ds.TUTOR))
    staged = ds.staged_raw_entries(spark, data_dir).withColumn(
        "label", F.when(F.col("label") == -1, F.lit(0)).otherwise(F.col("label"))
    )
    ads = ds.impression_entries(spark, data_dir).withColumn("dataset", F.lit(ds.AD))
    cols = ["dataset", *ds.ENTRY_COLUMNS]
    every = text.select(*cols).unionByName(staged.select(*cols)).unionByName(
        ads.select(*cols)
    )
    return prof.dataset_profile(every)


def feature_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.feature_frequency(ds.impression_entries(spark, data_dir))


def hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.hot_features(ds.impression_entries(spark, data_dir), 20)


def sample_nnz_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.sample_nnz_histogram(ds.impression_entries(spark, data_dir))


def repeated_feature_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.repeated_feature_entries(ds.impression_entries(spark, data_dir))


def feature_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.feature_value_stats(ds.impression_entries(spark, data_dir))


def out_of_range_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, entries whose feature id is outside its declared count."""
    ads = ds.impression_entries(spark, data_dir).withColumn("dataset", F.lit(ds.AD))
    staged = ds.staged_raw_entries(spark, data_dir)
    entries = ads.select("dataset", "feature_id").unionByName(
        staged.select("dataset", "feature_id")
    )
    runs = _runs(spark, data_dir).where(F.col("dataset").isin(ds.AD, *ds.STAGED))
    return prof.out_of_range_ids(entries, runs)


def unseen_feature_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``ad_impressions`` run: data its newest checkpoint has no weight for."""
    runs = _runs(spark, data_dir).where(F.col("dataset") == ds.AD)
    models = ck.latest_weights(_checkpoints(spark, data_dir), runs.select("run_id"))
    return prof.model_coverage(ds.impression_entries(spark, data_dir), models)


# -------------------------------------------------------------------- sketches


def approx_distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    ads = ds.impression_entries(spark, data_dir).withColumn("dataset", F.lit(ds.AD))
    staged = ds.staged_raw_entries(spark, data_dir)
    both = ads.select("dataset", "feature_id").unionByName(
        staged.select("dataset", "feature_id")
    )
    return sk.approx_distinct_features(both)


def approx_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.heavy_hitters(ds.impression_entries(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.value_quantiles(ds.impression_entries(spark, data_dir))


def sampled_loss_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return sk.sampled_loss_estimate(ds.impression_entries(spark, data_dir))


# ------------------------------------------------------------ model operators


def init_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.init_weights(ds.impression_entries(spark, data_dir))


def attach_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with their weight in the newest finished model; empty without one."""
    runs = _runs(spark, data_dir).where(F.col("dataset") == ds.AD)
    chosen = ck.newest_finished_runs(runs)
    model = ck.latest_weights(_checkpoints(spark, data_dir), chosen.select("run_id"))
    entries = ds.impression_entries(spark, data_dir).withColumn("dataset", F.lit(ds.AD))
    present = entries.join(F.broadcast(chosen.select("dataset")), "dataset", "left_semi")
    return mdl.attach_weights(present, model).select(*ds.ENTRY_COLUMNS, "weight")


def margins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ad_scores(spark, data_dir).select("sample_id", "label", "margin")


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ad_scores(spark, data_dir).select("sample_id", "label", "probability")


def sample_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ad_scores(spark, data_dir).select(
        "sample_id", "label", "probability", "loss"
    )


def clamped_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples the chosen model gets confidently wrong (loss at the clamp)."""
    scored = _ad_scores(spark, data_dir)
    q = F.when(F.col("label") == 1, F.col("probability")).otherwise(
        F.lit(1.0) - F.col("probability")
    )
    return scored.where(~F.isnan(q) & (q < F.lit(1e-15))).select(
        "sample_id", "label", "margin"
    )


def total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.total_loss(_ad_scores(spark, data_dir))


def entry_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual, gradient and update of each entry under the initial model."""
    weighted = _with_initial_weight(ds.impression_entries(spark, data_dir))
    return mdl.entry_gradients(weighted, GRADIENT_STEP).select(
        "sample_id", "feature_id", "value", "residual", "gradient", "delta"
    )


def _initial_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    weighted = _with_initial_weight(ds.impression_entries(spark, data_dir))
    return mdl.sum_updates(mdl.entry_gradients(weighted, GRADIENT_STEP))


def sum_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _initial_updates(spark, data_dir)


def apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial weights plus the dataset's initial-model updates."""
    weights = mdl.init_weights(ds.impression_entries(spark, data_dir))
    return mdl.apply_updates(weights, _initial_updates(spark, data_dir))


def initial_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of the initial model on each dataset: the first loss of any run."""
    entries = ds.training_entries(spark, data_dir)
    stored = F.when(F.col("feature_id").isNotNull(), F.col("value"))
    per_sample = entries.groupBy("dataset", "sample_id").agg(
        F.max("label").alias("label"),
        F.coalesce(F.sum(stored), F.lit(0.0)).alias("value_sum"),
    )
    p = sigmoid(F.lit(INIT_WEIGHT) * F.col("value_sum"))
    return per_sample.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(log_loss(F.col("label"), p)).alias("loss"),
    )


# ---------------------------------------------------------------- checkpoints


def latest_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.latest_checkpoint(_runs(spark, data_dir), _checkpoints(spark, data_dir))


def dedupe_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checkpoint table with retried writes removed."""
    path = os.path.join(output_dir(spark, "dedupe_checkpoints"), "model_weights")
    ck.dedupe_checkpoints(_checkpoints(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def merge_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every checkpoint into the current-model table and write it."""
    path = os.path.join(output_dir(spark, "merge_checkpoints"), "current")
    merged = ck.upsert_current_model(None, _checkpoints(spark, data_dir))
    merged.withColumn("iteration", F.col("iteration").cast("int")).write.parquet(path)
    return spark.read.parquet(path)


def top_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.top_weights(_checkpoints(spark, data_dir), 10)


def weight_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ck.weight_drift(_checkpoints(spark, data_dir))


# ----------------------------------------------------------------- loss logs


def clean_loss_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.clean_loss_log(read_table(spark, data_dir, "loss_log"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.run_summary(
        _runs(spark, data_dir),
        read_table(spark, data_dir, "loss_log"),
        _checkpoints(spark, data_dir),
    )


def checkpoint_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of every stored ``ad_impressions`` checkpoint over the whole data."""
    runs = _runs(spark, data_dir).where(F.col("dataset") == ds.AD).select("run_id")
    weights = _checkpoints(spark, data_dir).join(runs, "run_id", "left_semi")
    return ck.checkpoint_losses(ds.impression_entries(spark, data_dir), weights)


def checkpoint_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_loss_table(spark, data_dir)


def loss_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged losses against losses recomputed from the same checkpoint."""
    logged = rn.clean_loss_log(read_table(spark, data_dir, "loss_log")).select(
        "run_id", "iteration", F.col("loss").alias("logged_loss")
    )
    recomputed = checkpoint_loss_table(spark, data_dir).withColumnRenamed(
        "loss", "recomputed_loss"
    )
    return logged.join(recomputed, ["run_id", "iteration"]).select(
        "run_id",
        "iteration",
        "logged_loss",
        "recomputed_loss",
        rn.relative_difference(F.col("logged_loss"), F.col("recomputed_loss")).alias(
            "rel_diff"
        ),
    )


# ------------------------------------------------------------ staged scoring


def staged_models(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(dataset, run_id)`` of each dataset's newest finished run, and its
    last checkpoint's weights ``(dataset, feature_id, weight)``."""
    runs = _runs(spark, data_dir).where(F.col("dataset").isin(*ds.STAGED))
    chosen = ck.newest_finished_runs(runs)
    weights = ck.latest_weights(_checkpoints(spark, data_dir), chosen).select(
        "dataset", "feature_id", "weight"
    )
    return chosen, weights


def score_staged(
    samples: DataFrame,
    chosen: DataFrame,
    weights: DataFrame,
    keys: Sequence[str] = (),
    strategy: str = "auto",
) -> DataFrame:
    """Score staged samples with their dataset's model.

    Returns ``(keys..., dataset, run_id, sample_id, label, probability)``; the
    probability is null when a value is not finite or a used weight is NaN.
    Only datasets with a model are scored.
    """
    scoped = samples.join(F.broadcast(chosen), "dataset")
    long = smp.explode_features(scoped, [*keys, "dataset", "run_id", "sample_id", "label"])
    joined = mdl.join_by_feature(long, weights, ["dataset"], strategy)
    bad_value = F.col("feature_id").isNotNull() & ~is_finite(F.col("value"))
    per_sample = joined.groupBy(*keys, "dataset", "run_id", "sample_id").agg(
        F.max("label").alias("label"),
        F.coalesce(F.sum(F.col("value") * F.col("weight")), F.lit(0.0)).alias("margin"),
        F.max(bad_value | F.isnan(F.coalesce("weight", F.lit(0.0)))).alias("invalid"),
    )
    return per_sample.select(
        *keys,
        "dataset",
        "run_id",
        "sample_id",
        "label",
        F.when(~F.col("invalid"), sigmoid(F.col("margin"))).alias("probability"),
    )


def _holdout_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    chosen, weights = staged_models(spark, data_dir)
    holdout = ds.staged_samples(spark, data_dir).where(F.col("split") == "holdout")
    return chosen, score_staged(holdout, chosen, weights)


def _eligible(scored: DataFrame) -> DataFrame:
    return scored.where(
        F.col("probability").isNotNull() & F.col("label").isin(-1, 0, 1)
    ).withColumn("label", training_class(F.col("label")))


def score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _holdout_scores(spark, data_dir)
    return scored.select("sample_id", "run_id", "probability")


def holdout_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen, scored = _holdout_scores(spark, data_dir)
    losses = _eligible(scored).groupBy("dataset").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(log_loss(F.col("label"), F.col("probability"))).alias("loss"),
    )
    return chosen.join(losses, "dataset", "left").select(
        "dataset",
        "run_id",
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
        F.coalesce("loss", F.lit(0.0)).alias("loss"),
        (F.col("loss") / F.col("samples")).alias("mean_loss"),
    )


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen, scored = _holdout_scores(spark, data_dir)
    auc = ev.exact_auc(_eligible(scored), ["dataset"])
    return chosen.join(auc, "dataset", "left").select(
        "dataset",
        "run_id",
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        "auc",
    )


def approx_holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    chosen, scored = _holdout_scores(spark, data_dir)
    auc = ev.approx_auc(_eligible(scored), ["dataset"])
    return chosen.join(auc, "dataset", "left").select("dataset", "run_id", "auc_estimate")


def score_text_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed text samples scored by the newest finished text-trained model."""
    chosen = ck.newest_finished_runs(_runs(spark, data_dir).where(F.col("dataset") == ds.TUTOR))
    model = ck.latest_weights(_checkpoints(spark, data_dir), chosen).select(
        "feature_id", "weight"
    )
    samples = ds.text_samples(spark, data_dir).withColumn("dataset", F.lit(ds.TUTOR))
    scoped = samples.join(F.broadcast(chosen.select("dataset")), "dataset", "left_semi")
    entries = smp.explode_features(scoped)
    scored = mdl.predict(mdl.margins(mdl.attach_weights(entries, model)))
    return scored.select("sample_id", "label", "probability")


# -------------------------------------------------------------------- shards


def _sharded(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.assign_shards(ds.impression_entries(spark, data_dir), SHARDS)


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.sample_shards(ds.impression_entries(spark, data_dir), SHARDS)


def shard_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.shard_vocabulary(_sharded(spark, data_dir))


def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.feature_index(_sharded(spark, data_dir))


def shard_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.shard_partials(_sharded(spark, data_dir))


def shard_partial_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.shard_partial_deltas(_sharded(spark, data_dir), GRADIENT_STEP)


def route_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    sharded = _sharded(spark, data_dir)
    return sh.route_updates(_initial_updates(spark, data_dir), sh.feature_index(sharded))


def shard_update_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse update vectors of each shard: the routed initial-model updates.

    Each shard gets rows ``(shard_id, first_feature_id, deltas)`` with ``deltas`` the sorted
    ``(feature_id, delta)`` pairs of exactly the features it uses: what a
    shard holding its own copy of the weights would add to them.  A vector
    covers one range of feature ids.
    """
    sharded = _sharded(spark, data_dir)
    routed = sh.route_updates(_initial_updates(spark, data_dir), sh.feature_index(sharded))
    return sh.routed_vectors(routed)


def shard_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sh.shard_balance(_sharded(spark, data_dir))


# ------------------------------------------------------------------ training


# ------------------------------------------------------------ learned models


def _staged_split(spark: SparkSession, data_dir: str, dataset: str, split: str) -> DataFrame:
    return ds.staged_samples(spark, data_dir).where(
        (F.col("dataset") == dataset) & (F.col("split") == split)
    )


def fit_spam_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ranking model for ``spam_urls`` from its training split alone.

    Weights per feature plus one null-feature row with the intercept.
    """
    train_split = _staged_split(spark, data_dir, ds.SPAM, "train").where(F.col("label").isin(-1, 1))
    result = lrn.fit_logistic(train_split, iterations=30, rate=2.0)
    path = os.path.join(output_dir(spark, "fit_spam_classifier"), "weights")
    result.weights.write.parquet(path)
    return spark.read.parquet(path)


def predict_news_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated probabilities for the ``news_quality`` holdout samples.

    The model (with intercept) is fitted on the training split only; the
    holdout samples scored are those with label 0 or 1 and finite values.
    """
    train_split = _staged_split(spark, data_dir, ds.NEWS, "train").where(F.col("label").isin(0, 1))
    result = lrn.fit_logistic(train_split, iterations=30, rate=1.0)
    holdout = _staged_split(spark, data_dir, ds.NEWS, "holdout").where(
        F.col("label").isin(0, 1)
    )
    scored = lrn.score_with_intercept(holdout, result.weights)
    return scored.select("sample_id", sigmoid(F.col("margin")).alias("probability"))
