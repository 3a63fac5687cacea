"""Stream ingestion survives restarts without losing or repeating lines."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from sparselearn.plans import queries
from sparselearn.sources.text import read_sparse
from sparselearn.streaming import jobs


def test_ingest_restart_neither_loses_nor_repeats(spark, data_root, scratch):
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "svm_lines.parquet"))
    landing = os.path.join(scratch, "landing", "svm_lines.parquet")
    ordered = lines.withColumn("part", F.ntile(3).over(Window.orderBy("landed_at", "line_id")))
    for part in (1, 2):
        ordered.where(F.col("part") == part).drop("part").write.mode("append").parquet(landing)
    samples = os.path.join(scratch, "samples")
    quarantine = os.path.join(scratch, "quarantine")
    checkpoint = os.path.join(scratch, "checkpoint")
    stream = jobs.table_stream(spark, os.path.join(scratch, "landing"), "svm_lines")
    jobs.run_to_completion(jobs.ingest_lines(stream, samples, quarantine, checkpoint))
    with open(os.path.join(checkpoint, "offsets", "0")) as f:
        assert jobs.ROCKSDB in f.read()
    # More files land, including a redelivery of rows already ingested.
    ordered.where(F.col("part") == 3).drop("part").write.mode("append").parquet(landing)
    ordered.where(F.col("part") == 1).drop("part").limit(20).write.mode("append").parquet(landing)
    stream = jobs.table_stream(spark, os.path.join(scratch, "landing"), "svm_lines")
    jobs.run_to_completion(jobs.ingest_lines(stream, samples, quarantine, checkpoint))
    got = spark.read.parquet(samples).drop("batch_id")
    want = read_sparse(lines.dropDuplicates(["line_id"]))
    assert got.count() == got.select("sample_id").distinct().count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    bad = spark.read.parquet(quarantine)
    assert bad.count() == bad.select("line_id").distinct().count()


def test_late_samples_is_stateless_filter(spark):
    rows = [
        (1, "a", "2026-03-01 10:10:00", "2026-03-01 13:00:00"),
        (2, "a", "2026-03-01 10:10:00", "2026-03-01 13:00:01"),
        (3, "b", "2026-03-01 10:59:59", "2026-03-01 10:59:59"),
    ]
    df = spark.createDataFrame(rows, "sample_id bigint, dataset string, e string, i string").select(
        "sample_id", "dataset", F.to_timestamp("e").alias("event_time"), F.to_timestamp("i").alias("ingested_at")
    )
    got = {r.sample_id: r.delay_seconds for r in jobs.late_samples(df).collect()}
    assert got == {2: 2 * 3600 + 50 * 60 + 1}


def test_checkpoint_scores_do_not_depend_on_batches_or_restarts(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    weights, runs, samples = (spark.read.parquet(os.path.join(data, f"{t}.parquet")) for t in ("model_weights", "train_runs", "sparse_samples"))
    runs = runs.where("dataset in ('spam_urls', 'news_quality')")
    landing = os.path.join(scratch, "landing")
    # Every checkpoint is split over three deliveries, the last one with repeats.
    part = F.pmod(F.xxhash64("feature_id", "iteration"), F.lit(3))
    root = os.path.join(scratch, "scores")

    def deliver(*parts):
        for p in parts:
            weights.where(part == p).coalesce(1).write.mode("append").parquet(os.path.join(landing, "model_weights.parquet"))
        stream = jobs.table_stream(spark, landing, "model_weights", files_per_batch=1)
        jobs.run_to_completion(jobs.score_checkpoints(stream, runs, samples, root, os.path.join(root, "_checkpoint")))
        return {(r.run_id, r.iteration): (r.samples, r.loss, r.improved) for r in jobs.checkpoint_scores(spark, root).collect()}

    deliver(0, 1)
    in_parts = deliver(2, 0)
    at_once = {(r.run_id, r.iteration): (r.samples, r.loss, r.improved) for r in jobs.stream_checkpoint_scores(spark, data).collect()}
    assert in_parts.keys() == at_once.keys() and in_parts
    for key, (count, loss, improved) in at_once.items():
        assert in_parts[key][::2] == (count, improved) and (in_parts[key][1] == loss or abs(in_parts[key][1] - loss) < 1e-6 or loss != loss)


def test_scores_survive_a_restart(spark, data_root, scratch):
    data = os.path.join(data_root, "sf0.001")
    samples = spark.read.parquet(os.path.join(data, "sparse_samples.parquet"))
    chosen, weights = queries.staged_models(spark, data)
    landing = os.path.join(scratch, "landing")
    scores = os.path.join(scratch, "scores")
    for p in (0, 1):
        samples.where(F.col("sample_id") % 2 == p).write.mode("append").parquet(os.path.join(landing, "sparse_samples.parquet"))
        stream = jobs.table_stream(spark, landing, "sparse_samples")
        jobs.run_to_completion(jobs.score_stream(stream, chosen, weights, scores, os.path.join(scratch, "checkpoint")))
    found = spark.read.parquet(scores).select("sample_id", "run_id", "probability")
    want = queries.score_staged(samples, chosen, weights).select("sample_id", "run_id", "probability")
    assert found.count() == want.count() == found.select("sample_id").distinct().count()
    known = found.withColumnRenamed("probability", "p").join(want, ["sample_id", "run_id"])
    assert known.where("abs(p - probability) > 1e-9 or (p is null) <> (probability is null)").count() == 0
