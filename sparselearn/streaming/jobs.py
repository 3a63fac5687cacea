"""Structured Streaming jobs: ingest, score and monitor arriving samples.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint folder and writes each micro-batch with ``foreachBatch`` into a
``batch_id=<n>`` partition that a re-run of the same batch overwrites.  A
restart therefore neither loses nor repeats rows: the checkpoint says which
files are done, and a batch cut short is simply written again.

Aggregates over time windows are kept as per-batch partial sums and added
up on read, so the result does not depend on batch boundaries and no
window state has to be held in memory.  Lateness follows the monitoring
rule: a row counts only if it arrived at most two hours after the end of
its window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparselearn.functions.logistic import log_loss, training_class
from sparselearn.functions.text import LABEL_RANGE
from sparselearn.operators import checkpoints as ck
from sparselearn.operators.samples import normalize_labels, rebase_feature_ids, sample_entries
from sparselearn.plans import datasets as ds
from sparselearn.plans.queries import score_staged
from sparselearn.plans.serving import holdout_checkpoint_losses
from sparselearn.plans.training import train
from sparselearn.session import output_dir, path_status, read_table
from sparselearn.sources.text import parse_lines

ALLOWED_LATENESS = "INTERVAL 2 HOURS"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# ------------------------------------------------------------------ plumbing


def table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of table ``name`` found in ``folder``.

    Matches ``<name>.parquet`` files and ``<name>/`` part folders alike; new
    files dropped into the folder are picked up by later batches.
    """
    schema = read_table(spark, folder, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = os.path.join(folder, f"{name}.parquet")
    if path_status(spark, table) == "folder":
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written so far; an empty table before the first batch."""
    if path_status(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started in here keep their state in RocksDB, not on the heap.

    A stream copies the session's settings when it starts, and one that
    restarts keeps the store its checkpoint was begun with.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# ------------------------------------------------------------------- ingest


def ingest_lines(
    lines: DataFrame,
    samples_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Continuously parse landing lines into the samples table.

    Redelivered line ids are dropped by streaming deduplication, whose state
    lives in the checkpoint and, while the stream runs, on the executors' disks.  Valid lines become samples (label -1 read as 0, zero-based
    ids); malformed lines go to quarantine with their id, origin and reason.
    """
    unique = lines.dropDuplicates(["line_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch).persist()
        ok = F.col("reason").isNull() | (F.col("reason") == LABEL_RANGE)
        samples = rebase_feature_ids(
            normalize_labels(
                parsed.where(ok).select(
                    F.col("line_id").alias("sample_id"), "label", "features"
                )
            )
        )
        _write_batch(samples, samples_path, batch_id)
        bad = parsed.where(~ok).select("line_id", "file_path", "line_no", "line", "reason")
        _write_batch(bad, quarantine_path, batch_id)
        parsed.unpersist()

    writer = unique.writeStream.foreachBatch(write).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _state_on_disk(lines.sparkSession):
        return writer.start()


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``svm_lines`` as a stream; return the samples table it built."""
    root = output_dir(spark, "stream_ingest_lines")
    samples = os.path.join(root, "samples")
    query = ingest_lines(
        table_stream(spark, data_dir, "svm_lines"),
        samples,
        os.path.join(root, "quarantine"),
        os.path.join(root, "_checkpoint"),
    )
    run_to_completion(query)
    return _read_batches(
        spark,
        samples,
        "sample_id bigint, label int, features array<struct<feature_id:bigint,value:double>>",
    )


# ------------------------------------------------------------------ scoring


def _fixed_models(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Each staged dataset's newest finished model, written once for the stream."""
    runs = read_table(spark, data_dir, "train_runs").where(
        F.col("dataset").isin(*ds.STAGED)
    )
    chosen = ck.newest_finished_runs(runs)
    weights = ck.latest_weights(read_table(spark, data_dir, "model_weights"), chosen)
    chosen_path = os.path.join(root, "models", "runs")
    weights_path = os.path.join(root, "models", "weights")
    chosen.write.parquet(chosen_path)
    weights.select("dataset", "feature_id", "weight").write.parquet(weights_path)
    return spark.read.parquet(chosen_path), spark.read.parquet(weights_path)


def score_stream(
    samples: DataFrame,
    chosen: DataFrame,
    weights: DataFrame,
    scores_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Score arriving staged samples with a fixed model per dataset."""

    def write(batch: DataFrame, batch_id: int) -> None:
        scored = score_staged(batch, chosen, weights)
        _write_batch(
            scored.select("sample_id", "run_id", "probability"), scores_path, batch_id
        )

    return (
        samples.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def stream_score_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_dir(spark, "stream_score_samples")
    chosen, weights = _fixed_models(spark, data_dir, root)
    scores = os.path.join(root, "scores")
    run_to_completion(
        score_stream(
            table_stream(spark, data_dir, "sparse_samples"),
            chosen,
            weights,
            scores,
            os.path.join(root, "_checkpoint"),
        )
    )
    return _read_batches(spark, scores, "sample_id bigint, run_id bigint, probability double")


# ---------------------------------------------------------------- monitoring


def on_time(event_time: F.Column, ingested_at: F.Column, window_end: F.Column) -> F.Column:
    """True when a row arrived no later than two hours after its window ends."""
    return ingested_at <= window_end + F.expr(ALLOWED_LATENESS)


def hour_start(ts: F.Column) -> F.Column:
    """Start of the UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_day_end(ts: F.Column) -> F.Column:
    return F.timestamp_seconds((F.floor(F.unix_seconds(ts) / 86400) + 1) * 86400)


def window_loss_partials(batch: DataFrame, chosen: DataFrame, weights: DataFrame) -> DataFrame:
    """Per dataset and event hour: counted samples and summed loss of one batch."""
    start = hour_start(F.col("event_time"))
    timely = batch.withColumn("window_start", start).where(
        on_time(F.col("event_time"), F.col("ingested_at"), start + F.expr("INTERVAL 1 HOUR"))
    )
    scored = score_staged(timely, chosen, weights, ["window_start"])
    counted = scored.where(
        F.col("probability").isNotNull() & F.col("label").isin(-1, 0, 1)
    ).withColumn("label", training_class(F.col("label")))
    return counted.groupBy("dataset", "window_start").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(log_loss(F.col("label"), F.col("probability"))).alias("loss"),
    )


def stream_window_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly loss of each dataset's deployed model, late rows dropped."""
    root = output_dir(spark, "stream_window_loss")
    chosen, weights = _fixed_models(spark, data_dir, root)
    partials = os.path.join(root, "partials")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(window_loss_partials(batch, chosen, weights), partials, batch_id)

    run_to_completion(
        table_stream(spark, data_dir, "sparse_samples")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    parts = _read_batches(
        spark, partials, "dataset string, window_start timestamp, samples bigint, loss double"
    )
    return parts.groupBy("dataset", "window_start").agg(
        F.sum("samples").cast("bigint").alias("samples"), F.sum("loss").alias("loss")
    )


def label_rate_partials(batch: DataFrame) -> DataFrame:
    """Per dataset and UTC day: counted samples and positives of one batch."""
    day = utc_day(F.col("event_time"))
    day_end = utc_day_end(F.col("event_time"))
    counted = batch.where(
        on_time(F.col("event_time"), F.col("ingested_at"), day_end)
        & F.col("label").isin(-1, 0, 1)
    )
    return counted.groupBy("dataset", day.alias("day")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )


def stream_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily positive rate of each staged dataset from the arriving stream."""
    root = output_dir(spark, "stream_label_rate")
    partials = os.path.join(root, "partials")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(label_rate_partials(batch), partials, batch_id)

    run_to_completion(
        table_stream(spark, data_dir, "sparse_samples")
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", os.path.join(root, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    parts = _read_batches(spark, partials, "dataset string, day date, samples bigint, positives bigint")
    totals = parts.groupBy("dataset", "day").agg(
        F.sum("samples").cast("bigint").alias("samples"),
        F.sum("positives").cast("bigint").alias("positives"),
    )
    return totals.withColumn("rate", F.col("positives") / F.col("samples"))


def late_samples(samples: DataFrame) -> DataFrame:
    """Samples that arrived more than two hours after their hour window ended.

    Stateless, so it runs unchanged on a batch or a streaming DataFrame.
    """
    window_end = hour_start(F.col("event_time")) + F.expr("INTERVAL 1 HOUR")
    late = ~on_time(F.col("event_time"), F.col("ingested_at"), window_end)
    delay = F.floor(
        F.unix_micros(F.col("ingested_at")) / 1_000_000
        - F.unix_micros(F.col("event_time")) / 1_000_000
    )
    return samples.where(late).select(
        "sample_id",
        "dataset",
        "event_time",
        "ingested_at",
        delay.cast("bigint").alias("delay_seconds"),
    )


def stream_late_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged samples left out of hourly monitoring for arriving too late."""
    return late_samples(ds.staged_samples(spark, data_dir))


# ------------------------------------------------------- incremental training


def incremental_training(
    samples: DataFrame,
    models_path: str,
    losses_path: str,
    checkpoint_path: str,
    iterations: int = 3,
    rate: float = 1.0,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Continue gradient descent per staged dataset as training samples arrive.

    Each micro-batch trains ``iterations`` full-batch steps over its own
    trainable samples (step ``rate / samples``, no decay), starting from the
    model left by the previous batch; features new to the model start at
    0.001 and datasets absent from the batch keep their weights.  Model
    version ``n`` is written to ``models_path/batch_id=n`` and the batch's
    loss curve to ``losses_path``.  A restart resumes from the last version
    written, so replaying a batch gives the same model.
    """
    spark = samples.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        entries = sample_entries(batch.where(F.col("split") == "train"), ["dataset"])
        sizes = entries.groupBy("dataset").agg(F.count_distinct("sample_id").alias("n"))
        schedule = sizes.select(
            "dataset",
            F.lit(iterations).alias("num_iterations"),
            (F.lit(rate) / F.col("n")).alias("step_size"),
        )
        previous = None
        if batch_id > 0:
            previous = spark.read.parquet(os.path.join(models_path, f"batch_id={batch_id - 1}"))
        result = train(
            entries, keys=["dataset"], schedule=schedule, initial_weights=previous, decay=1.0
        )
        # The trainer carries the weights of datasets absent from the batch.
        result.weights.write.mode("overwrite").parquet(
            os.path.join(models_path, f"batch_id={batch_id}")
        )
        _write_batch(result.history, losses_path, batch_id)

    return (
        samples.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def latest_model(spark: SparkSession, models_path: str) -> DataFrame:
    """The newest model version written by :func:`incremental_training`."""
    versions = spark.read.parquet(models_path)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == newest).drop("batch_id")


def stream_incremental_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one model per staged dataset current as training samples arrive.

    Returns the latest model ``(dataset, feature_id, weight)``.
    """
    root = output_dir(spark, "stream_incremental_training")
    models = os.path.join(root, "models")
    run_to_completion(
        incremental_training(
            table_stream(spark, data_dir, "sparse_samples"),
            models,
            os.path.join(root, "losses"),
            os.path.join(root, "_checkpoint"),
        )
    )
    if path_status(spark, models) is None:
        return spark.createDataFrame([], "dataset string, feature_id bigint, weight double")
    return latest_model(spark, models)


__all__ = [
    "incremental_training",
    "latest_model",
    "ingest_lines",
    "late_samples",
    "score_stream",
    "stream_incremental_training",
    "stream_ingest_lines",
    "stream_label_rate",
    "stream_late_samples",
    "stream_score_samples",
    "stream_window_loss",
    "table_stream",
]


# -------------------------------------------------------------- checkpoints


def score_checkpoints(
    weights: DataFrame, runs: DataFrame, samples: DataFrame, root: str, checkpoint_path: str
) -> StreamingQuery:
    """Score each checkpoint of ``weights``, a stream, as its rows arrive.

    Nothing in the stream says when a checkpoint is complete, and its rows may be
    spread over batches.  So rows are kept under ``root``, and a batch scores every
    checkpoint it adds to, with all rows that have arrived.  The newest score of a
    checkpoint counts, and that of its last batch is the one for all its rows.
    """
    rows_path, scores_path = os.path.join(root, "weights"), os.path.join(root, "scores")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.join(F.broadcast(runs.select("run_id", "dataset")), "run_id")
        _write_batch(known.select("dataset", "run_id", "iteration", "feature_id", "weight"), rows_path, batch_id)
        # A batch that is run again must not see what later ones left.
        arrived = spark.read.parquet(rows_path).where(F.col("batch_id") <= batch_id)
        touched = arrived.where(F.col("batch_id") == batch_id).select("run_id", "iteration").distinct()
        whole = arrived.join(F.broadcast(touched), ["run_id", "iteration"], "left_semi")
        _write_batch(holdout_checkpoint_losses(samples, whole), scores_path, batch_id)

    return (
        weights.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def checkpoint_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores so far: ``(run_id, iteration, samples, loss, improved)``.

    ``improved`` tells whether the loss is below all earlier ones of the run.
    """
    path = os.path.join(root, "scores")
    if path_status(spark, path) is None:
        return spark.createDataFrame([], "run_id bigint, iteration int, samples bigint, loss double, improved boolean")
    newest = (
        spark.read.parquet(path)
        .groupBy("run_id", "iteration")
        .agg(F.max_by(F.struct("samples", "loss"), "batch_id").alias("score"))
        .select("run_id", "iteration", "score.*")
    )
    number = F.when(~F.isnan("loss"), F.col("loss"))
    earlier = Window.partitionBy("run_id").orderBy("iteration").rowsBetween(Window.unboundedPreceding, -1)
    best = F.coalesce(F.min(number).over(earlier), F.lit(float("inf")))
    return newest.withColumn("improved", F.coalesce(number < best, F.lit(False)))


def stream_checkpoint_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout loss of every checkpoint of the staged datasets' runs, as it is written."""
    runs = read_table(spark, data_dir, "train_runs").where(F.col("dataset").isin(*ds.STAGED))
    root = output_dir(spark, "stream_checkpoint_scores")
    weights = table_stream(spark, data_dir, "model_weights")
    samples = ds.staged_samples(spark, data_dir)
    run_to_completion(score_checkpoints(weights, runs, samples, root, os.path.join(root, "_checkpoint")))
    return checkpoint_scores(spark, root)
