"""Training text: tokenising, validation reasons, parsing, rendering, loss files."""

import os

from pyspark.sql import functions as F

from sparselearn.functions.text import format_loss
from sparselearn.sources import text as txt

# Lines made up for the test: valid edge cases and every kind of malformed line.
LINES = [
    (1, "+1 1:1 3:0.5", None),
    (2, "-1 2:2 3:1", None),
    (3, "0 4:1 1:0.5", None),
    (4, "1 3:1 3:1", None),
    (5, "1", None),
    (6, "1\t2:1  3:2\r", None),
    (7, "1 0:1 5:3e-05 6:1:7", None),
    (8, "1 7:0 8:.5 9:1. 10:+2 11:-1E+2 ", None),
    (9, "", "blank"),
    (10, "  \t\r", "blank"),
    (11, "1.0 1:1", "bad_label"),
    (12, "x 1:1", "bad_label"),
    (13, "\ufeff1 1:1", "bad_label"),
    (14, "1 3", "bad_token"),
    (15, "1 a:1", "bad_token"),
    (16, "1 1:", "bad_token"),
    (17, "1 1:1d", "bad_token"),
    (18, "1 1:nan", "bad_token"),
    (19, "1 1:1e400", "bad_token"),
    (20, "2 1:1", "label_range"),
    (21, "y", "bad_label"),
    (22, "2 1:x", "bad_token"),
]


def _lines(spark):
    rows = [(i, line, f"/landing/f{i % 2}.svm", i) for i, line, _ in LINES]
    return spark.createDataFrame(rows, "line_id bigint, line string, file_path string, line_no bigint")


def test_reasons_follow_the_order_of_checks(spark):
    got = {r.line_id: r.reason for r in txt.validate_lines(_lines(spark)).collect()}
    assert got == {i: reason for i, _, reason in LINES}


def test_parse_keeps_order_repeats_zeros_and_raw_labels(spark):
    got = {r.sample_id: r for r in txt.parse_samples(_lines(spark)).collect()}
    assert set(got) == {i for i, _, reason in LINES if reason in (None, "label_range")}
    assert got[1].label == 1 and [(f.feature_id, f.value) for f in got[1].features] == [(1, 1.0), (3, 0.5)]
    assert got[2].label == -1
    assert [(f.feature_id, f.value) for f in got[3].features] == [(4, 1.0), (1, 0.5)]
    assert [(f.feature_id, f.value) for f in got[4].features] == [(3, 1.0), (3, 1.0)]
    assert got[5].features == []
    assert [(f.feature_id, f.value) for f in got[6].features] == [(2, 1.0), (3, 2.0)]
    assert [(f.feature_id, f.value) for f in got[7].features] == [(0, 1.0), (5, 3e-05), (6, 1.0)]
    assert [(f.feature_id, f.value) for f in got[8].features] == [
        (7, 0.0), (8, 0.5), (9, 1.0), (10, 2.0), (11, -100.0)
    ]
    assert got[20].label == 2


def test_read_sparse_normalises_labels_and_ids(spark):
    got = {r.sample_id: r for r in txt.read_sparse(_lines(spark)).collect()}
    assert got[2].label == 0
    assert [(f.feature_id, f.value) for f in got[1].features] == [(0, 1.0), (2, 0.5)]
    assert got[7].features[0].feature_id == -1
    assert got[20].label == 2
    trainer = {r.sample_id for r in txt.read_sparse(_lines(spark), any_integer_label=False).collect()}
    assert 20 not in trainer and 1 in trainer


def test_render_then_parse_round_trips(spark):
    samples = spark.createDataFrame(
        [
            (1, -1, [(0, 1.0), (4, 1e-5), (4, 0.1), (2, -0.0)]),
            (2, 1, []),
            (3, 0, None),
            (4, 1, [(-1, 123456789.125), (9, 1e20), (3, 2.5e-300)]),
        ],
        "sample_id bigint, label int, features array<struct<feature_id:bigint,value:double>>",
    )
    lines = txt.render_samples(samples).withColumnRenamed("sample_id", "line_id").withColumnRenamed(
        "line", "line"
    )
    back = {r.sample_id: r for r in txt.parse_samples(lines).collect()}
    for r in samples.collect():
        got = back[r.sample_id]
        assert got.label == r.label
        want = [(f.feature_id + 1, f.value) for f in (r.features or [])]
        assert [(f.feature_id, f.value) for f in got.features] == want
    text = {r.sample_id: r.line for r in txt.render_samples(samples).collect()}
    assert text[2] == "1" and text[3] == "0"
    assert "\t" not in "".join(text.values()) and not any(t.endswith(" ") for t in text.values())


def test_format_loss_matches_c_style_g(spark):
    values = [75.0184953238, 58325.213597, 1e-7, 100.0, 1.23456789012345e14, 0.1]
    df = spark.createDataFrame([(v,) for v in values] + [(float("nan"),)], "loss double")
    got = [r.t for r in df.select(format_loss(F.col("loss")).alias("t")).collect()]
    assert got == ["%.12g" % v for v in values] + ["nan"]


def test_loss_history_and_scan_round_trip(spark, scratch):
    history = spark.createDataFrame(
        [(2, 0.9, 3.25), (0, 1.0, 5.5), (1, 0.95, 4.0)], "iteration int, step_size double, loss double"
    )
    path = os.path.join(scratch, "loss")
    txt.write_loss_history(history, path)
    txt.write_loss_history(history.where("iteration < 2"), path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert fh.read() == "5.5\n4\n"
    lines = [r.value for r in txt.scan_lines(spark, path).collect()]
    assert sorted(lines) == ["4", "5.5"]


def test_scan_strips_line_ends(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.svm"), "w", newline="") as fh:
        fh.write("0 2:1\r\n\ufeff1 1:1\n\n1 3:1 \r\n")
    with open(os.path.join(folder, "b.svm"), "w", newline="") as fh:
        # A byte-order mark at the very start of a file is dropped by the
        # Hadoop line reader; anywhere else it stays part of the line.
        fh.write("\ufeff0 5:1\n")
    got = sorted(r.value for r in txt.scan_lines(spark, folder, min_partitions=3).collect())
    assert got == ["", "0 2:1", "0 5:1", "1 3:1 ", "\ufeff1 1:1"]
    samples = {r.label for r in txt.read_sparse_text(spark, folder).collect()}
    assert samples == {0, 1}


def test_stage_dataset_writes_samples_and_quarantine(spark, scratch):
    lines = _lines(spark)
    doubled = lines.unionByName(lines)
    samples_path = os.path.join(scratch, "samples")
    quarantine_path = os.path.join(scratch, "quarantine")
    counts = txt.stage_dataset(doubled, samples_path, quarantine_path)
    bad = sum(1 for _, _, r in LINES if r not in (None, "label_range"))
    assert counts == {"valid": len(LINES) - bad, "malformed": bad}
    assert spark.read.parquet(samples_path).count() == len(LINES) - bad
    assert spark.read.parquet(quarantine_path).count() == bad
    txt.stage_dataset(lines.where("line_id < 5"), samples_path, quarantine_path)
    assert spark.read.parquet(samples_path).count() == 4


def test_stage_text_reads_gzip(spark, scratch):
    import gzip

    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with gzip.open(os.path.join(src, "part-0.svm.gz"), "wt") as fh:
        fh.write("+1 1:1 3:0.5\n-1 2:2\n1.0 1:1\n\n1\n")
    samples = os.path.join(scratch, "samples")
    counts = txt.stage_text(spark, src, samples, os.path.join(scratch, "bad"), num_partitions=2)
    assert counts == {"valid": 3, "malformed": 2}
    got = sorted((r.label, [(f.feature_id, f.value) for f in r.features]) for r in spark.read.parquet(samples).collect())
    assert got == [(0, [(1, 2.0)]), (1, []), (1, [(0, 1.0), (2, 0.5)])]
    bad = spark.read.parquet(os.path.join(scratch, "bad")).collect()
    assert sorted(r.reason for r in bad) == ["bad_label", "blank"]
    assert all(r.file_path.endswith("part-0.svm.gz") for r in bad)


def test_integers_too_large_for_a_label_are_out_of_range(spark):
    rows = [(1, "99999999999 1:1"), (2, "99999999999 1"), (3, "9e3 1:1")]
    lines = spark.createDataFrame(rows, "line_id bigint, line string")
    assert {r.line_id: r.reason for r in txt.validate_lines(lines).collect()} == {1: "label_range", 2: "bad_token", 3: "bad_label"}
    assert txt.parse_samples(lines).count() == 0
