"""Language scores: counts by plain rules, gradients by differences, and held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparselearn.llm import language_scores as ls
from sparselearn.llm import recurrent_lm as lm
from tests.llm.rows import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*WORD.findall(lower), ""]


@pytest.mark.parametrize("known", [8, ls.KNOWN_WORDS])
def test_base_scores_equal_plain_counts(spark, monkeypatch, known):
    # With few known words, most of them meet their counts in the join.
    monkeypatch.setattr(ls, "KNOWN_WORDS", known)
    docs = documents(spark).unionByName(
        spark.createDataFrame([(901, "Ä" * 5000 + " New\x1cword"), (902, "Ä" * 5000)], "doc_id long, text string"), allowMissingColumns=True
    )
    learned = F.col("doc_id") % 3 != 1
    found = ls.score_texts(docs.withColumn("score", F.lit("kept")), learned).collect()
    rows = [(r.doc_id, plain_words(r.text)) for r in docs.collect()]
    counts = Counter(w for i, words in rows if i is not None and i % 3 != 1 for w in words)
    total, kinds = sum(counts.values()), len(counts)
    wanted = [
        (i, len(words), sum(counts[w] > 0 for w in words), total, sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words))
        for i, words in rows
    ]

    def order(row):
        return -1 if row[0] is None else row[0], *row[1:3], round(row[4], 6)

    assert len(found) == len(wanted)
    for row, other in zip(sorted(found, key=order), sorted(wanted, key=order)):
        assert tuple(row[:4]) == other[:4] and row[4] == pytest.approx(other[4], rel=1e-9)
        assert math.isfinite(row.score) and row.score < 0


def test_empty_tables(spark):
    docs = documents(spark)
    assert ls.score_texts(docs.where("false"), F.lit(True)).count() == 0
    unlearned = ls.score_texts(docs, F.lit(False)).collect()
    assert {(r.n_known, r.train_tokens) for r in unlearned} == {(0, 0)}


def random_documents(count, seed=1):
    """Documents made up of two kinds of tokens that never meet; token 0 ends them."""
    r = np.random.default_rng(seed)
    kinds = [np.r_[1:30, lm.OTHER], np.r_[100:130, lm.OTHER]]
    return [np.append(r.choice(kinds[i % 2], r.integers(0, 150)), 0) for i in range(count)]


def untrained():
    return lm.LanguageModel.from_shares(np.full(200, 1 / 250), 0.2)


def test_document_scores_do_not_depend_on_neighbours_or_windows(monkeypatch):
    docs = random_documents(40)
    model = untrained()
    model.learn(docs, model.no_squares())
    together = model.log_probabilities(docs)
    monkeypatch.setattr(lm, "LONG_WINDOW", 7)
    alone = [model.log_probabilities([d])[0] for d in docs]
    assert together == pytest.approx(alone, rel=1e-4)


def test_probabilities_add_up_to_one():
    model = untrained()
    model.learn(random_documents(40), model.no_squares())
    # A document of one token: the chances of all first tokens.
    state = model._states(np.array([0]), [1], np.zeros((1, lm.STATE), np.float32))
    chances = [math.exp(model._outputs(state, np.array([t]))[0][0]) for t in range(lm.VOCABULARY + 1)]
    assert sum(chances) == pytest.approx(1, abs=1e-4)


def test_gradients_equal_differences(monkeypatch):
    docs = random_documents(6, seed=3)
    docs = [d[-20:] for d in docs]
    model = untrained()
    r = np.random.default_rng(0)
    model.weights = {n: (w + r.normal(0, 0.1, w.shape)).astype(np.float32) for n, w in model.weights.items()}
    (_, windows), = lm._side_by_side(docs, lm.WINDOW)
    (inputs, targets, active), = windows
    gradients, kept = {}, []
    states = model._states(inputs, active, np.zeros((len(docs), lm.STATE), np.float32), kept)
    _, errors = model._outputs(states, targets, gradients)
    model._inputs_back(kept, errors, inputs, gradients)
    for name, gradient in gradients.items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        losses = []
        for change in (0.01, -0.02):
            model.weights[name][at] += change
            losses.append(-model.log_probabilities(docs).sum())
        model.weights[name][at] += 0.01
        assert (losses[0] - losses[1]) / 0.02 == pytest.approx(gradient[at], rel=0.02), name


def test_held_out_texts_get_likelier_by_learning(spark):
    # Two made-up languages: the words of one tell which words follow.
    r = random.Random(5)
    languages = [[f"{a}{b}" for a in "bdfgk" for b in c] for c in ("aeiou", "äëïöü")]
    rows = [(i, " ".join(r.choices(languages[i % 2], k=60))) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    held_out = ls.score_texts(docs, F.col("doc_id") % 10 > 1).where("doc_id % 10 <= 1")
    gain = held_out.agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0]
    # Knowing the language is worth log10(2) = 0.30 for each word but the first.
    assert gain > 0.2


def test_numbers_of_words_need_no_count_of_the_others():
    long = b"x" * 40
    known, text = [b"a", ls.word_key(long)], b"A b " + long + b" " + long + b"y b"
    for words in (known, known[:1]):
        read = ls.Reader(words)
        numbers, others = read(text)
        assert numbers.tolist() == read.numbers(text).tolist() == [0, -1, len(words) - 1 or -1, -1, -1, -1]
        assert others[b"b"] == 2 and others[ls.word_key(long)] == 2 - len(words) and sum(others.values()) == 6 - len(words)
