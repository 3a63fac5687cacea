"""How likely a corpus makes each of its texts, by word counts and by a learned model.

Counting words is a grouped sum over the whole corpus.  The model in
:mod:`sparselearn.llm.recurrent_lm` learns from every text that may be learned from:
in each round all tasks start from one model, go through their own texts, and their
results are averaged.  The rounds use disjoint texts and grow.

Words that make up a noticeable share of the corpus are few, and every task knows their
counts.  The others meet their counts in a join, one row per text and word, and since
each of them is rare, none makes that join uneven.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselearn.llm.recurrent_lm import OTHER, VOCABULARY, LanguageModel
from sparselearn.llm.tables import stored

#: The token behind the last word of a text; no word is empty.
END = b""
#: Words with more than this share of all tokens are known to every task, so there
#: are at most this many of them.
KNOWN_WORDS = 1 << 20
#: Longer words go by their digest.
LONGEST_WORD = 32
#: Added to every count.
EXTRA = 0.1
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 300_000
#: All texts are dealt into this many parts, and each round takes some of them.
PARTS = 8
ROUNDS = ((0,), (1, 2), (3, 4, 5, 6, 7))
#: Numbers of a model that are averaged together, and groups of tasks averaged first.
BLOCK, LANES = 1 << 14, 256


def words(text: bytes) -> list[bytes]:
    """Words of a text in lower case (A to Z only), then the end."""
    found = text.lower().split()
    found.append(END)
    return found


def word_key(word: bytes) -> bytes:
    """The word, or for a long one a space and its digest."""
    return word if len(word) <= LONGEST_WORD else b" " + hashlib.sha256(word).digest()


def word_counts(texts: DataFrame) -> DataFrame:
    """Number of each word in ``texts`` (text, learned): in all, and in learned texts."""
    schema = pa.schema([("word", pa.binary()), ("uses", pa.int64()), ("learned", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {True: Counter(), False: Counter()}

        def counted() -> Iterator[pa.RecordBatch]:
            for learned, found in counts.items():
                keys, uses = pa.array(map(word_key, found), pa.binary()), pa.array(found.values(), pa.int64())
                yield pa.RecordBatch.from_arrays([keys, uses, uses if learned else pa.array([0] * len(found), pa.int64())], schema=schema)
                found.clear()

        for batch in batches:
            for text, learned in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["learned"].to_pylist()):
                counts[learned].update(words(text or b""))
                if len(counts[learned]) > COUNTED:
                    yield from counted()
        yield from counted()

    rows = texts.select("text", "learned").mapInArrow(count, "word binary, uses bigint, learned bigint")
    return rows.groupBy("word").agg(F.sum("uses").alias("uses"), F.sum("learned").alias("learned"))


@dataclass(frozen=True)
class Shares:
    """Smoothed shares of words among ``tokens`` tokens of ``kinds`` kinds."""

    tokens: int
    kinds: int

    @property
    def total(self) -> float:
        return self.tokens + EXTRA * (self.kinds + 1)

    def log10(self, count: Column) -> Column:
        return F.log10(count + EXTRA) - log10(self.total)


class Reader:
    """Turns texts into the numbers of the words known to every task."""

    def __init__(self, known: list[bytes]):
        self._numbers = {word: i for i, word in enumerate(known)}
        self._digests = any(len(word) > LONGEST_WORD for word in known)

    def numbers(self, text: bytes) -> np.ndarray:
        """Number of each word, -1 for one that isn't known."""
        found = words(text)
        if self._digests:
            found = map(word_key, found)
        return np.fromiter(map(self._numbers.get, found, repeat(-1)), np.int32)

    def __call__(self, text: bytes) -> tuple[np.ndarray, Counter]:
        """Number of each word, -1 for one that isn't known, and all of these."""
        found = words(text)
        numbers = np.fromiter(map(self._numbers.get, found, repeat(-1)), np.int32, len(found))
        unknown = np.flatnonzero(numbers < 0).tolist()
        keys = [word_key(found[i]) for i in unknown]
        if self._digests:
            numbers[unknown] = [self._numbers.get(key, -1) for key in keys]
            keys = [key for key in keys if key not in self._numbers]
        others = Counter(keys)
        return numbers, others


def model_tokens(numbers: np.ndarray) -> np.ndarray:
    """The model's tokens: the first known words are its vocabulary."""
    return np.where((numbers < 0) | (numbers >= VOCABULARY), OTHER, numbers)


def _mean(rows: pa.Table) -> pa.Table:
    """Mean of the arrays in ``values``, weighted by ``tokens``."""
    tokens, total = 0, 0.0
    for row in (row for batch in rows.to_batches(max_chunksize=100) for row in batch.to_pylist()):
        tokens += row["tokens"]
        total = total + row["tokens"] * np.frombuffer(row["values"], np.float32).astype(np.float64)
    mean = (total / tokens).astype(np.float32).tobytes()
    return pa.table({"block": rows["block"][:1], "tokens": pa.array([tokens], pa.int64()), "values": [mean]})


def learn(texts: DataFrame, known: list[bytes], start: LanguageModel) -> LanguageModel:
    """Let ``start`` learn from all ``texts`` (text), each of them once."""
    spark = texts.sparkSession
    schema = "block int, lane int, tokens bigint, values binary"
    words_known = spark.sparkContext.broadcast(known)
    state = start.packed(start.no_squares())
    part = F.pmod(F.xxhash64("text"), F.lit(PARTS))
    for parts in ROUNDS:
        sent = spark.sparkContext.broadcast(state)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read = Reader(words_known.value[:VOCABULARY])
            model, squares = start.unpacked(sent.value)
            tokens = 0
            for batch in batches:
                documents = [model_tokens(read.numbers(t or b"")) for t in batch["text"].cast(pa.binary()).to_pylist()]
                model.learn(documents, squares)
                tokens += sum(map(len, documents))
            if tokens:
                values = model.packed(squares)
                blocks = [values[i : i + BLOCK].tobytes() for i in range(0, len(values), BLOCK)]
                lane = hash(values[:BLOCK].tobytes()) % LANES
                columns = range(len(blocks)), [lane] * len(blocks), [tokens] * len(blocks), blocks
                kinds = pa.int32(), pa.int32(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["block", "lane", "tokens", "values"])

        learned = texts.select("text").where(part.isin(*parts)).mapInArrow(train, schema)
        result = "block int, tokens bigint, values binary"
        means = learned.groupBy("block", "lane").applyInArrow(_mean, result).groupBy("block").applyInArrow(_mean, result)
        rows = sorted(means.collect(), key=lambda row: row.block)
        if rows:
            state = np.concatenate([np.frombuffer(row["values"], np.float32) for row in rows])
        sent.unpersist()
    return start.unpacked(state)[0]


def score_texts(documents: DataFrame, learned: Column) -> DataFrame:
    """Log-probability of each text of ``documents`` (doc_id, text).

    Learns from the rows where ``learned`` is true.  Returns per row ``doc_id``;
    ``n_tokens``, its words and one end; ``n_known``, those found in learned texts;
    ``train_tokens``, the tokens of all learned texts; and two base-10 logarithms,
    ``base_score`` by the words' shares alone and ``score`` by the model.

    A null text counts as empty, and repeated rows all count and are all scored.
    Other columns are left out.  Without learned texts every word is unknown.
    """
    texts = documents.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("learned"))
    counts = stored(word_counts(texts), "word_counts")
    sums = counts.agg(F.sum("uses"), F.sum("learned"), F.count_if(F.col("learned") > 0)).first()
    uses, every = sums[0] or 0, Shares(sums[1] or 0, sums[2])
    common = F.col("uses") * KNOWN_WORDS > uses
    known = sorted(((r.learned, r.word) for r in counts.where(common).collect()), reverse=True)
    vocabulary = np.array([count for count, _ in known[:VOCABULARY]], np.float64)
    rest = Shares(every.tokens - int(vocabulary.sum()), every.kinds - int((vocabulary > 0).sum()))
    shares = (vocabulary + EXTRA) / every.total
    start = LanguageModel.from_shares(shares, rest.total / every.total)
    known_words = [bytes(word) for _, word in known]
    model = learn(texts.where("learned"), known_words, start)
    found = _scored(texts, known_words, np.array([c for c, _ in known], np.float64), every, rest, model)
    # Ids may repeat, so rows get numbers of their own, fixed by writing them.
    scored = stored(found.select(F.monotonically_increasing_id().alias("row"), "*"), "scored_texts")
    figures = "n_known", "base_score", "score"
    rare = (
        scored.select("row", F.explode("others").alias("word", "n"))
        .join(counts.where(~common).select("word", "learned"), "word", "left")
        .select(
            "row",
            F.when(F.col("learned") > 0, F.col("n")).otherwise(0).alias("n_known"),
            (F.col("n") * every.log10(F.coalesce("learned", F.lit(0)))).alias("base_score"),
            (F.col("n") * rest.log10(F.coalesce("learned", F.lit(0)))).alias("score"),
        )
    )
    both = scored.select("row", "doc_id", "n_tokens", *figures).unionByName(rare, allowMissingColumns=True)
    return both.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(every.tokens).cast("bigint").alias("train_tokens"),
        F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score"),
    ).drop("row")


def _scored(texts: DataFrame, known: list[bytes], counts: np.ndarray, every: Shares, rest: Shares, model: LanguageModel) -> DataFrame:
    """Sums over each text's known words, and the number of each other word.

    ``score`` holds what the model gives to all tokens; those outside its vocabulary
    still lack their share among themselves unless they are known.
    """
    logs = np.log10(counts + EXTRA)
    # The last place is for words that aren't known: they add nothing here.
    base = np.append(logs - log10(every.total), 0)
    within = np.append(logs - log10(rest.total), 0)
    within[: min(VOCABULARY, len(known))] = 0
    seen = np.append(counts > 0, False)
    sent = texts.sparkSession.sparkContext.broadcast((known, base, within, seen, model))
    schema = pa.schema(
        [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64()), ("others", pa.map_(pa.binary(), pa.int64()))]
    )

    @F.arrow_udf("struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double,others:map<binary,bigint>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, base, within, seen, model = sent.value
        read = Reader(known)
        for batch in batches:
            rows, documents = [], []
            for text in batch.cast(pa.binary()).to_pylist():
                numbers, others = read(text or b"")
                documents.append(model_tokens(numbers))
                rows.append((len(numbers), int(seen[numbers].sum()), base[numbers].sum(), within[numbers].sum(), list(others.items())))
            columns = list(zip(*rows)) if rows else [()] * 5
            columns[3] = np.array(columns[3], np.float64) + model.log_probabilities(documents) / np.log(10)
            yield pa.StructArray.from_arrays(list(map(pa.array, columns, schema.types)), fields=list(schema))

    return texts.select("doc_id", score("text").alias("found")).select("doc_id", "found.*")
