"""Histories, training text from tables, calibration and click labels on small made-up rows."""

import os
import random

from pyspark.sql import functions as F

from sparselearn.operators.timelines import followed_within, sums_before
from sparselearn.plans import diagnosis, features
from sparselearn.streaming import clicks
from sparselearn.streaming.jobs import run_to_completion, table_stream


def test_sums_and_answers_of_a_key_that_fills_most_partitions(spark):
    r = random.Random(3)
    # Key "b" has most rows; "a" and "c" lie on both sides of it.
    rows = [("b", t, r.randint(0, 9)) for t in range(-500, 3000, 2)] + [(k, t, 1) for k in ("a", "c", "d") for t in range(7)]
    table = spark.createDataFrame(rows, "key string, at bigint, n bigint").repartition(5)
    found = {(x.key, x.at): x.n_before for x in sums_before(table, ["key"], "at", ["n"]).collect()}
    assert found == {(k, t): sum(n for o, u, n in rows if o == k and u < t) for k, t, _ in rows}
    assert sums_before(table.where("false"), ["key"], "at", ["n"]).count() == 0

    answers = [(k, t) for k, t, n in rows if n == 9] * 2
    asked = followed_within(table, spark.createDataFrame(answers, "key string, at bigint"), ["key"], "at", 10)
    found = {(x.key, x.at): x.followed for x in asked.collect()}
    times = set(answers)
    assert found == {(k, t): any((k, t + d) in times for d in range(1, 11)) for k, t, _ in rows}


def test_later_samples_change_no_history(spark):
    rows = [(s, s % 2, f, 0.0, 10 * (s // 3)) for s in range(60) for f in (0, 0, s % 4 + 1)] + [(99, 1, None, None, 5)]
    entries = spark.createDataFrame(rows, "sample_id bigint, label int, feature_id bigint, value double, t bigint")
    entries = entries.withColumn("event_time", F.timestamp_seconds("t"))
    whole = {tuple(r) for r in features.feature_history(entries).collect()}
    early = {tuple(r) for r in features.feature_history(entries.where("t < 100")).collect()}
    assert early == {r for r in whole if r[0] < 30} and len(whole) == 120
    assert (0, 0, 0, 0) in whole and (59, 0, 57, 28) in whole


def test_training_text_reads_back(spark, scratch):
    rows = [(1, 1, "past_orders", 0.0), (1, 1, "type=A B:1", 2.5), (2, 0, "past_orders", 3.0), (2, 0, "brand=x", 1.0)]
    features.write_training_text(spark.createDataFrame(rows, "sample_id bigint, label int, feature string, value double"), scratch)
    names = {r.feature_id: r.feature for r in spark.read.parquet(os.path.join(scratch, "names")).collect()}
    assert sorted(names) == [1, 2, 3]
    lines = [r.value.split(" ") for r in spark.read.text(os.path.join(scratch, "text")).collect()]
    found = {(int(label), names[int(e.split(":")[0])], float(e.split(":")[1])) for label, *own in lines for e in own}
    assert len(lines) == 2 and found == {r[1:] for r in rows}


def test_steps_rise_and_leave_no_better_fit():
    r = random.Random(5)
    for _ in range(50):
        scores = [(i / 10, n := r.randint(1, 4), r.randint(0, n)) for i in range(8)]
        steps = diagnosis.rising_steps(scores)
        shares = [p / n for _, _, n, p in steps]
        assert shares == sorted(set(shares)) and sum(s[2] for s in steps) == sum(n for _, n, _ in scores)
        for i, (score, _, _) in enumerate(scores):
            # The best rising fit, stated directly.
            def share(j, k):
                return sum(p for _, _, p in scores[j : k + 1]) / sum(n for _, n, _ in scores[j : k + 1])

            best = max(min(share(j, k) for k in range(i, len(scores))) for j in range(i + 1))
            assert abs(next(p / n for low, high, n, p in steps if low <= score <= high) - best) < 1e-12


def test_click_labels_do_not_depend_on_batches_or_restarts(spark, data_root, scratch):
    events = spark.read.parquet(os.path.join(data_root, "odd", "events.parquet"))
    landing, found = os.path.join(scratch, "landing"), os.path.join(scratch, "clicks")
    cuts = [None, "2024-01-05", "2024-01-12 07:00:00", "2024-01-20", None]
    for start, end in zip(cuts, cuts[1:]):
        part = events.where((F.lit(start is None) | (F.col("ts") >= F.lit(start))) & (F.lit(end is None) | (F.col("ts") < F.lit(end))))
        part.coalesce(1).write.mode("append").parquet(os.path.join(landing, "events.parquet"))
        stream = table_stream(spark, landing, "events")
        run_to_completion(clicks.label_clicks(stream, found, os.path.join(scratch, "checkpoint")))
    in_parts = sorted(map(tuple, clicks.click_labels(spark, found).collect()))
    at_once = clicks.judge_clicks(events).where("label is not null").select("event_id", "user_id", "label")
    assert in_parts == sorted(map(tuple, at_once.collect())) and {label for *_, label in in_parts} == {0, 1}
