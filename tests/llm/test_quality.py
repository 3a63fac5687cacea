"""The quality classifier on documents it hasn't seen, and the quality rules."""

import random

from pyspark.sql import functions as F

from sparselearn.llm.quality_classifier import fit_quality_model
from sparselearn.llm.quality_rules import RULES, Text, judge, order_rules
from tests.llm.rows import documents


def test_classifier_tells_unseen_documents_apart(spark):
    # Made-up prose, and the same with symbols or with doubled words.
    r = random.Random(1)
    words = ["".join(r.choice(["ba", "ke", "li", "mo"]) for _ in range(r.randint(1, 4))) for _ in range(300)]
    rows = []
    for i in range(600):
        chosen = [r.choice(words) for _ in range(r.randint(5, 60))]
        good = i % 3 > 0
        if not good:
            chosen = [w + "###" for w in chosen] if i % 2 else [w for w in chosen for _ in range(5)]
        rows.append((i, " ".join(chosen), int(good)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(1, 0), (1, 1), (2, None), (None, 1), (3, 7)], "doc_id long, quality int")
    labels = table.where("doc_id < 400").select("doc_id", "quality")
    model = fit_quality_model(table, labels.union(odd))
    seen = table.where("doc_id >= 400").select("quality", (model.score(F.col("text")) >= 0.5).alias("good")).collect()
    assert sum(r.good == bool(r.quality) for r in seen) >= 0.95 * len(seen)
    scores = documents(spark).select(model.score(F.col("text")).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scores)
    untaught = fit_quality_model(table, labels.where("false"))
    assert {r[0] for r in table.select(untaught.score(F.col("text"))).collect()} == {0.5}


def plain_repeats(words):
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)})


def test_counts_and_verdicts(spark):
    docs = documents(spark, count=30).where("length(text) < 3000 or text is null")
    for r in docs.select("text", judge(F.col("text")).alias("v")).select("text", "v.*").collect():
        text = r.text or ""
        words = text.encode().split()
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        assert r.n_words == len(words) and r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.n_repeat_words == plain_repeats(words)
        assert r.base_failed == (len(words) < 20 or 100 * r.n_repeat_words > 30 * len(words))
        assert r.kept == (not r.base_failed and not any(rule.rejects(Text(text)) for rule in RULES))


def test_order_of_rules_has_each_rule_once(spark):
    docs = documents(spark)
    assert {r.name for r in order_rules(docs, fraction=1.0)} == {r.name for r in RULES}
    assert order_rules(docs.where("false")) == RULES
