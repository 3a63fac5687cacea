"""Removal of lines that many documents share.

An index keeps, for every line seen, in how many documents it was and which
document shall keep it.  It consists of runs, tables sorted by line hash.
Documents come in batches, newest first.  A batch leaves out the lines that the
runs have settled already (an anti join), and adds a run with its own.  When a
level has enough runs, they merge into one run of the next level, so the number
of runs grows with the logarithm of the number of batches.

Lines are compared by a key: the line without ASCII white space at its ends, A-Z
as a-z.  Keys are held as 128-bit hashes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselearn.llm.tables import stored

SPACES = b" \t\n\r\x0b\x0c"
HASH = ["high", "low"]


def line_key(line: bytes) -> bytes:
    return line.strip(SPACES).lower()


def _long_enough(key: bytes, min_chars: int) -> bool:
    return len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)


def line_hashes(text: Column, min_chars: int) -> Column:
    """Distinct hashes of a text's long lines, ``array<struct<high,low>>``."""

    @F.arrow_udf("array<struct<high:bigint,low:bigint>>")
    def hashes(texts: pa.Array) -> pa.Array:
        found, ends = [], [0]
        for text in texts.to_pylist():
            keys = {line_key(line) for line in (text or "").encode().split(b"\n")}
            found += [xxhash.xxh3_128_digest(k) for k in keys if _long_enough(k, min_chars)]
            ends.append(len(found))
        pairs = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
        halves = pa.StructArray.from_arrays([pa.array(pairs[:, i]) for i in (0, 1)], HASH)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), halves)

    return hashes(text)


class LineIndex:
    """Lines seen so far, with their number of documents and their keeper.

    ``min_documents`` documents make a line settled: later batches no longer
    count it.  That is right as long as no later batch has a document that
    comes before the line's keeper, so batches come in descending order of id.
    """

    def __init__(self, min_documents: int = 5, runs_per_level: int = 3):
        self.min_documents = min_documents
        self.runs_per_level = runs_per_level
        self.levels: list[list[DataFrame]] = []

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.union, runs)
        if len(runs) == 1:
            return rows
        return rows.groupBy(*HASH).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (high, low, doc_id) rows, one per line and document."""
        own = lines.groupBy(*HASH).agg(
            F.count("doc_id").cast("bigint").alias("documents"), F.max("doc_id").alias("keeper")
        )
        if runs := self._runs():
            own = own.join(self.settled(runs), HASH, "left_anti")
        self._put(own, 0)

    def _put(self, rows: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(stored(rows.sortWithinPartitions(*HASH), "lines"))
        if len(self.levels[level]) == self.runs_per_level:
            full, self.levels[level] = self.levels[level], []
            self._put(self._merged(full), level + 1)

    def settled(self, runs: list[DataFrame] | None = None) -> DataFrame:
        """Lines found in enough documents, with the document that keeps them."""
        merged = self._merged(runs or self._runs())
        return merged.where(F.col("documents") >= self.min_documents).select(*HASH, "keeper")


def _without(text: Column, dropped: Column) -> Column:
    """The text without the lines of the given hashes, and the line counts."""

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def strip(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        kept, totals, drops = [], [], []
        halves = [hashes.values.field(h).to_numpy() for h in HASH]
        digests = np.column_stack(halves).astype("<i8").view("V16").ravel().tolist()
        ends = hashes.offsets.to_pylist()
        for text, start, end in zip(texts.to_pylist(), ends, ends[1:]):
            text, gone = text or "", digests[start:end]
            lines = text.split("\n")
            total = len(lines)
            if gone:
                known = set(gone)
                lines = [
                    line
                    for line in lines
                    if xxhash.xxh3_128_digest(line_key(line.encode())) not in known
                ]
                text = "\n".join(lines)
            kept.append(text)
            totals.append(total)
            drops.append(total - len(lines))
        columns = [pa.array(kept, pa.string()), pa.array(totals, pa.int64()), pa.array(drops, pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])

    return strip(text, dropped)


def drop_common_lines(
    documents: DataFrame, min_documents: int = 5, min_chars: int = 40, batches: int = 4
) -> DataFrame:
    """Remove lines that at least ``min_documents`` documents hold.

    Takes columns ``doc_id`` and ``text`` and replaces ``text``; adds the
    columns ``n_lines`` (before) and ``n_dropped``, replacing columns of these
    names.  A line stays in the document with the largest id that holds it,
    each time it is there.  Lines whose key is shorter than ``min_chars`` stay.

    A null text becomes one empty line.  Rows with one id count as one
    document.  Rows without an id count as one document with the smallest id.
    """
    smallest = -(1 << 63)
    known = documents.withColumn("__id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(smallest)))
    cuts = known.agg(F.percentile_approx("__id", [i / batches for i in range(1, batches)])).first()[0]
    batch = sum((F.col("doc_id") <= F.lit(cut)).cast("int") for cut in cuts or [0])
    lines = known.select(F.col("__id").alias("doc_id"), F.inline(line_hashes(F.col("text"), min_chars)))
    lines = stored(lines.withColumn("batch", batch), "lines")
    index = LineIndex(min_documents)
    for i in range(batches):
        index.add(lines.where(F.col("batch") == i).select(*HASH, "doc_id").distinct())
    dropped = (
        lines.join(index.settled(), HASH)
        .where("doc_id <> keeper")
        .groupBy(F.col("doc_id").alias("__id"))
        .agg(F.collect_set(F.struct(*HASH)).alias("__dropped"))
    )
    done = known.join(dropped, "__id", "left").withColumn("__kept", _without(F.col("text"), F.col("__dropped")))
    new = ["text", "n_lines", "n_dropped"]
    kept = [F.col("__kept.text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c not in new[1:]]
    return done.select(*kept, *(F.col(f"__kept.{c}") for c in new[1:]))
