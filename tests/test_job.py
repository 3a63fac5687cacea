"""The command-line job, and streams by URI."""

import os

import pytest

from sparselearn.__main__ import main
from sparselearn.streaming.jobs import table_stream


def test_job_reports_malformed_lines(spark, scratch):
    data, losses = os.path.join(scratch, "data"), os.path.join(scratch, "loss")
    with open(data, "w") as f:
        f.write("1 1:2 3:1\n0 2:1\ny 1:1\n1 1:\n0\n")
    with pytest.warns(UserWarning, match="2 malformed"):
        assert main([data, "9", "3", "0.01", losses]) == 0
    rejected = spark.read.parquet(losses + ".rejected").collect()
    assert {(r.line, r.reason) for r in rejected} == {("y 1:1", "bad_label"), ("1 1:", "bad_token")}
    values = [float(r.value) for r in spark.read.text(losses).collect()]
    assert len(values) == 3 and values == sorted(values, reverse=True)
    assert spark.read.parquet(losses + ".weights").count() == 3


@pytest.mark.parametrize("folder", [True, False])
def test_streams_read_tables_by_uri(spark, scratch, folder):
    table = spark.range(20).coalesce(1)
    table.write.parquet(os.path.join(scratch, "parts" if not folder else "numbers.parquet"))
    if not folder:
        (part,) = [n for n in os.listdir(os.path.join(scratch, "parts")) if n.endswith(".parquet")]
        os.link(os.path.join(scratch, "parts", part), os.path.join(scratch, "numbers.parquet"))
    for i, root in enumerate((scratch, f"file:{scratch}")):
        out = os.path.join(scratch, f"out{i}")
        stream = table_stream(spark, root, "numbers").writeStream.trigger(availableNow=True)
        stream.option("checkpointLocation", f"{out}-state").format("parquet").start(out).awaitTermination()
        assert spark.read.parquet(out).count() == 20
