"""Quality classifier on learned vectors of words and character n-grams.

Every word and every character n-gram of a word has a vector, found by hash in
a table of fixed size.  Word pairs are told apart only by whether a word follows
itself; those pairs share one vector.  A document is the mean of its vectors, and a softmax
over two outputs gives the probability of good quality.  Stochastic gradient
descent in numpy learns the vectors and the outputs together, on a bounded
sample of labelled documents.

After training, a vector matters only by the difference it makes between the
outputs, so scoring needs one number per table slot, and one per distinct word.
A null text counts as empty; an empty text is scored by what every document has
in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselearn.llm.pieces import Remembered

#: Slots of the vector table.
SLOTS = 1 << 18
#: Slots of their own: of every document, and of each word that follows itself.
COMMON, DOUBLED = SLOTS - 1, SLOTS - 2
NGRAM_LENGTHS = (3, 4, 5)
#: Labelled documents to learn from; the bound on what the driver holds.
MAX_LABELLED = 4000


def word_slots(word: str) -> list[int]:
    """Table slots of a word and of its character n-grams, ends marked."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in NGRAM_LENGTHS for i in range(len(marked) - n + 1)]
    return [xxhash.xxh32_intdigest(g) % DOUBLED for g in (f" {word}", *grams)]


def doubled_words(words: list[str]) -> int:
    return sum(map(eq, words, words[1:]))


def document_slots(text: Column) -> Column:
    """Distinct slots of each document with their numbers of uses."""

    @F.arrow_udf("struct<slots:array<int>,counts:array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        slots = Remembered(word_slots)
        rows = []
        for text in texts.to_pylist():
            words = (text or "").split()
            used = [COMMON] + [DOUBLED] * doubled_words(words)
            for word in words:
                used += slots[word]
            found, counts = np.unique(np.array(used, np.int32), return_counts=True)
            rows.append({"slots": found, "counts": counts.astype(np.int32)})
        kind = pa.struct([("slots", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
        return pa.array(rows, kind)

    return count(text)


@dataclass(frozen=True)
class QualityModel:
    """What each table slot adds to the log-odds of good quality."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability of good quality of each text, ``double``."""
        weights = self.weights

        def word(w: str) -> complex:
            slots = word_slots(w)
            return complex(weights[slots].sum(dtype=np.float64), len(slots))

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # A complex number adds up weight and number of slots together.
            known = Remembered(word)
            common, doubled = complex(weights[COMMON], 1), complex(weights[DOUBLED], 1)
            for texts in batches:
                odds = []
                for text in texts.to_pylist():
                    words = (text or "").split()
                    total = sum(map(known.__getitem__, words), common + doubled * doubled_words(words))
                    odds.append(total.real / total.imag)
                yield pa.array(1 / (1 + np.exp(-np.array(odds, np.float64))))

        return score(text)


def train(
    documents: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    dimensions: int = 12,
    epochs: int = 8,
    rate: float = 0.5,
    seed: int = 7,
) -> QualityModel:
    """Learn from documents given as (slots, counts), labelled 0 or 1."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (SLOTS, dimensions)).astype(np.float32)
    outputs = np.zeros((2, dimensions), np.float32)
    steps, step = epochs * len(documents), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            slots, counts = documents[i]
            share = (counts / counts.sum()).astype(np.float32)
            used = vectors.take(slots, axis=0)
            mean = share @ used
            logits = outputs @ mean
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= rate * (1 - step / steps)
            back = error @ outputs
            outputs -= np.outer(error, mean)
            vectors[slots] = used - np.outer(share, back)
            step += 1
    return QualityModel(vectors @ (outputs[1] - outputs[0]))


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> QualityModel:
    """Fit on ``documents`` (doc_id, text) labelled by ``labels`` (doc_id, quality).

    Uses at most ``max_labelled`` labelled documents, chosen by a hash of the
    id.  Ids with no label, with contradicting labels or with a label other
    than 0 and 1 are left out; of several texts with one id the smallest
    counts.  Without any labelled document every score is 0.5.
    """
    agreed = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
        .where("quality = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
        .select("doc_id", "quality")
    )
    texts = (
        documents.select("doc_id", "text")
        .join(F.broadcast(agreed), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
    )
    rows = texts.select("doc_id", "quality", document_slots("text").alias("found")).toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    if not len(rows):
        return train([], np.zeros(0, np.int64))
    found = rows["found"].chunk(0)
    ends = found.field("slots").offsets.to_numpy()
    slots, counts = (found.field(c).values.to_numpy() for c in ("slots", "counts"))
    samples = [(slots[a:b], counts[a:b]) for a, b in zip(ends, ends[1:])]
    return train(samples, rows["quality"].to_numpy().astype(np.int64))
