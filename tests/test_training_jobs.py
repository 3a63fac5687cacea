"""Training jobs over the tables against a plain-Python trainer."""

import math
import os
import re

import pyarrow.parquet as pq
import pytest

import brute
from sparselearn.operators.samples import validate_samples
from sparselearn.plans import queries

NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
ENTRY = re.compile(rf"[+-]?[0-9]+:{NUMBER}(:.*)?")


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def parse_line(line):
    """The text rules, written independently: (label, [(id, value)]) or None."""
    toks = re.findall(r"[^ \t\r\n]+", line)
    if not toks or not re.fullmatch(r"[+-]?[0-9]+", toks[0]):
        return None
    label = int(toks[0])
    entries = []
    for tok in toks[1:]:
        if not ENTRY.fullmatch(tok):
            return None
        fid, val = tok.split(":")[:2]
        value = float(val)
        if not math.isfinite(value):
            return None
        entries.append((int(fid) - 1, value))
    return label, entries


def text_rows(data_dir):
    seen = {}
    for r in _table(data_dir, "svm_lines"):
        seen[r["line_id"]] = r["line"]
    rows = []
    for line_id, line in seen.items():
        parsed = parse_line(line)
        if parsed is None or parsed[0] not in (-1, 0, 1):
            continue
        label = 0 if parsed[0] == -1 else parsed[0]
        if not parsed[1]:
            rows.append((line_id, label, None, None))
        rows += [(line_id, label, f, v) for f, v in parsed[1]]
    return rows


def impression_rows(data_dir):
    return [(r["sample_id"], r["label"], r["feature_id"], r["value"]) for r in _table(data_dir, "feature_entries")]


def staged_rows(data_dir, dataset, split=None):
    rows = []
    for r in _table(data_dir, "sparse_samples"):
        if r["dataset"] != dataset or (split and r["split"] != split):
            continue
        feats = r["features"] or []
        if r["label"] not in (-1, 0, 1) or any(not math.isfinite(f["value"]) for f in feats):
            continue
        label = 1 if r["label"] == 1 else 0
        if not feats:
            rows.append((r["sample_id"], label, None, None))
        rows += [(r["sample_id"], label, f["feature_id"], f["value"]) for f in feats]
    return rows


def _close(got, want):
    for a, b in zip(got, want):
        if math.isfinite(b):
            assert a == pytest.approx(b, rel=1e-9, abs=1e-9)
        else:
            assert not math.isfinite(a)
    assert len(got) == len(want)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _auc(pairs):
    pos = sorted(p for p, y in pairs if y == 1)
    neg = [p for p, y in pairs if y == 0]
    import bisect

    wins = 0.0
    for n in neg:
        lo = bisect.bisect_right(pos, n)
        hi = bisect.bisect_left(pos, n)
        wins += (len(pos) - lo) + 0.5 * (lo - hi)
    return wins / (len(pos) * len(neg))


def test_learned_models_meet_quality_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    weights = {r.feature_id: r.weight for r in queries.fit_spam_classifier(spark, data_dir).collect()}
    bias = weights.pop(None, 0.0)
    pairs = []
    for r in _table(data_dir, "sparse_samples"):
        feats = r["features"] or []
        if r["dataset"] != "spam_urls" or r["split"] != "holdout" or r["label"] not in (-1, 1):
            continue
        if any(not math.isfinite(f["value"]) for f in feats):
            continue
        score = bias + sum(f["value"] * weights.get(f["feature_id"], 0.0) for f in feats)
        pairs.append((score, 1 if r["label"] == 1 else 0))
    assert _auc(pairs) >= 0.85
    probs = {r.sample_id: r.probability for r in queries.predict_news_quality(spark, data_dir).collect()}
    labels = {
        r["sample_id"]: r["label"]
        for r in _table(data_dir, "sparse_samples")
        if r["dataset"] == "news_quality" and r["split"] == "holdout" and r["label"] in (0, 1)
        and all(math.isfinite(f["value"]) for f in (r["features"] or []))
    }
    assert set(probs) == set(labels)
    pairs = [(probs[s], labels[s]) for s in labels]
    assert _auc(pairs) >= 0.85
    assert abs(sum(probs.values()) / len(probs) - sum(labels.values()) / len(labels)) <= 0.05
    ce = [-math.log(max(p if y == 1 else 1 - p, 1e-15)) for p, y in pairs]
    assert sum(ce) / len(ce) < 0.5
