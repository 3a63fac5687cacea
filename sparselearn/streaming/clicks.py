"""Labels for clicks as soon as their outcome is known.

A click is positive if the same user makes a purchase within a day after it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparselearn.operators.timelines import followed_within, microseconds
from sparselearn.session import output_dir, path_status
from sparselearn.streaming.jobs import run_to_completion, table_stream

DAY = 86_400_000_000
CLICK = ["event_id", "user_id", "at"]
CLICKS_SCHEMA = "event_id bigint, user_id bigint, at bigint, label int"


def judge_clicks(events: DataFrame, undecided: DataFrame | None = None) -> DataFrame:
    """Clicks of ``events`` and earlier ``undecided`` ones, with their labels.

    Returns ``(event_id, user_id, at, label)``.  The label is null for a click that
    has no purchase yet and lies at most a day before the latest event.
    """
    counted = events.select("event_id", "user_id", "event_type", microseconds(F.col("ts")).alias("at")).where(
        F.col("event_type").isNotNull() & F.col("user_id").isNotNull() & F.col("at").isNotNull()
    )
    latest = counted.agg(F.max("at")).first()[0]
    clicks = counted.where(F.col("event_type") == "click").select(*CLICK)
    if undecided is not None:
        clicks = clicks.unionByName(undecided.select(*CLICK))
    purchases = counted.where(F.col("event_type") == "purchase").select("user_id", "at")
    judged = followed_within(clicks.distinct(), purchases, ["user_id"], "at", DAY)
    over = F.col("at") < F.lit(latest).cast("bigint") - DAY
    return judged.select(*CLICK, F.when(F.col("followed"), F.lit(1)).when(over, F.lit(0)).alias("label"))


def label_clicks(events: DataFrame, clicks_path: str, checkpoint_path: str) -> StreamingQuery:
    """Label the clicks of ``events``, a stream in order of time.

    Each batch writes the clicks that it decides and those it leaves open to its own
    folder of ``clicks_path``, and the next one takes up the open ones from there.  A
    batch that is run again reads and writes the same folders, so no click is lost
    or repeated.
    """

    def folder(batch_id: int) -> str:
        return os.path.join(clicks_path, f"batch_id={batch_id}")

    def write(batch: DataFrame, batch_id: int) -> None:
        undecided = None
        if batch_id > 0:
            before = batch.sparkSession.read.schema(CLICKS_SCHEMA).parquet(folder(batch_id - 1))
            undecided = before.where(F.col("label").isNull())
        judge_clicks(batch, undecided).write.mode("overwrite").parquet(folder(batch_id))

    return (
        events.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def click_labels(spark: SparkSession, clicks_path: str) -> DataFrame:
    """Labels known so far: ``(event_id, user_id, label)``."""
    if path_status(spark, clicks_path) is None:
        return spark.createDataFrame([], "event_id bigint, user_id bigint, label int")
    clicks = spark.read.schema(CLICKS_SCHEMA).parquet(clicks_path)
    return clicks.where(F.col("label").isNotNull()).select("event_id", "user_id", "label")


def stream_click_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks of ``events`` with their outcome: a purchase within a day, or none."""
    root = output_dir(spark, "stream_click_labels")
    clicks = os.path.join(root, "clicks")
    run_to_completion(label_clicks(table_stream(spark, data_dir, "events"), clicks, os.path.join(root, "_checkpoint")))
    return click_labels(spark, clicks)
