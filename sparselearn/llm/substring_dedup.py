"""Removal of passages that an earlier document, or an earlier place, holds.

A passage counts as repeated from ``window`` words on.  The corpus is divided
into shards such that equal windows always meet: a window belongs to its anchor,
the six words in it with the smallest hash.  Consecutive windows of one anchor
travel together as a segment.  Segments whose anchor is unique repeat nothing and
are left out; of equal segments only the first is searched, and the others go.

Each shard builds a compressed full-text index of its segments and streams the
segments through it.  Backward search gives, for each window, where it is found
first.

A passage that many documents hold between different words has a different
segment in each.  The windows of such crowded anchors are compared by hash
instead, so that copies are aggregated before they move and no task holds them all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselearn.llm.fm_index import FmIndex
from sparselearn.llm.tables import stored

#: Columns that tell texts apart, and those that order places in the corpus.
KEY = ["doc", "digest"]
PLACE = [*KEY, "start"]
ANCHOR_WORDS = 6
#: Words indexed at a time; bounds a task's memory at about 200 bytes a word.
INDEX_WORDS = 1_000_000
#: Different segments of one anchor that a shard may hold.  An anchor with more is
#: crowded.
SHARD_SEGMENTS = 10_000
#: An odd base for hashing word sequences modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C17
INVERSE = pow(BASE, -1, 1 << 64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sequence:
    """Hashes of any run of words of one text."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        powers = np.full(n + 1, BASE, np.uint64)
        self.back = np.full(n + 1, INVERSE, np.uint64)
        powers[0] = self.back[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.back, out=self.back)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.back[start])


def find_segments(words: list[bytes], window: int) -> list[np.ndarray]:
    """Anchor hash, content hash, start and number of windows of each segment."""
    count = len(words) - window + 1
    if count < 1:
        return [np.zeros(0, t) for t in (np.int64, np.int64, np.int32, np.int32)]
    sequence = Sequence(words)
    places = np.arange(len(words) - ANCHOR_WORDS + 1)
    anchors = sequence.hash(places, places + ANCHOR_WORDS)
    choices = np.lib.stride_tricks.sliding_window_view(anchors, window - ANCHOR_WORDS + 1)
    chosen = choices.argmin(axis=1) + np.arange(count)
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    windows = np.diff(starts, append=count)
    contents = sequence.hash(starts, starts + windows + window - 1)
    return [anchors[chosen[starts]].view(np.int64), contents.view(np.int64), starts.astype(np.int32), windows.astype(np.int32)]


def segments(text: Column, window: int) -> Column:
    """Segments of a text column; null counts as empty."""
    names = ["anchor", "content", "start", "windows"]

    @F.arrow_udf("array<struct<anchor:bigint,content:bigint,start:int,windows:int>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [find_segments((t or "").encode().split(), window) for t in texts.to_pylist()]
        ends = np.cumsum([0, *(len(f[0]) for f in found)], dtype=np.int32)
        columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
        return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names))

    return find(text)


def _with_shared_anchors(found: DataFrame) -> DataFrame:
    """Segments whose anchor has more than one use.

    Adds ``others``, the number of different segments of the anchor, and
    ``is_first``, whether no equal segment has an earlier place.

    Counts are aggregated before they move, and every join is between two written
    tables.  So Spark can split the partition of an anchor or segment that a large
    part of the corpus holds.
    """
    uses = found.groupBy("anchor").agg(F.count("*").alias("uses"))
    shared = stored(uses.where("uses > 1").select("anchor"), "anchors")
    found = stored(found.join(shared, "anchor", "left_semi"), "segments")
    contents = stored(found.groupBy("anchor", "content").agg(F.min(F.struct(*PLACE)).alias("first")), "contents")
    others = stored(contents.groupBy("anchor").agg(F.count("*").alias("others")), "anchors")
    contents = stored(contents.join(others, "anchor"), "contents")
    found = found.join(contents, ["anchor", "content"]).withColumn("is_first", F.col("first") == F.struct(*PLACE))
    return stored(found.drop("content", "first"), "segments")


def _segment_words(text: Column, wanted: Column, window: int) -> Column:
    """The words of the wanted segments; those of one anchor share a shard."""
    kind = pa.struct([("shard", pa.int64()), ("start", pa.int32()), ("windows", pa.int32()), ("words", pa.binary())])

    @F.arrow_udf("array<struct<shard:bigint,start:int,windows:int,words:binary>>")
    def cut(texts: pa.Array, segments: pa.Array) -> pa.Array:
        rows = []
        for text, asked in zip(texts.to_pylist(), segments.to_pylist()):
            words, row = (text or "").encode().split(), []
            for s in asked:
                start, windows = s["start"], s["windows"]
                row.append((s["anchor"], start, windows, b" ".join(words[start : start + windows + window - 1])))
            rows.append([dict(zip(kind.names, r)) for r in row])
        return pa.array(rows, pa.list_(kind))

    return cut(text, wanted)


def _window_hashes(text: Column, wanted: Column, window: int) -> Column:
    """Anchor, content hash and start of each window of the wanted segments."""
    kind = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("start", pa.int32())])

    @F.arrow_udf("array<struct<anchor:bigint,content:bigint,start:int>>")
    def find(texts: pa.Array, segments: pa.Array) -> pa.Array:
        rows = []
        for text, asked in zip(texts.to_pylist(), segments.to_pylist()):
            sequence = Sequence((text or "").encode().split())
            anchors = np.repeat([s["anchor"] for s in asked], [s["windows"] for s in asked])
            starts = np.concatenate([np.arange(s["start"], s["start"] + s["windows"]) for s in asked])
            contents = sequence.hash(starts, starts + window).view(np.int64)
            rows.append([dict(zip(kind.names, r)) for r in zip(anchors.tolist(), contents.tolist(), starts.tolist())])
        return pa.array(rows, pa.list_(kind))

    return find(text, wanted)


def _with_segments(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Each text that has segments in ``found``, once, with these as ``asked``."""
    asked = F.collect_set(F.struct("anchor", "start", "windows")).alias("asked")
    return texts.join(found.groupBy(*KEY).agg(asked), KEY).dropDuplicates(KEY)


def _later_copies(texts: DataFrame, crowded: DataFrame, window: int) -> DataFrame:
    """Windows of the segments in ``crowded`` that are found earlier, as bits.

    The earliest place of each window is aggregated before it moves, and the join
    is between two written tables, as in ``_with_shared_anchors``.
    """
    hashes = _window_hashes(F.col("text"), F.col("asked"), window)
    windows = stored(_with_segments(texts, crowded).select(*KEY, F.inline(hashes)), "windows")
    firsts = windows.groupBy("anchor", "content").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("uses"))
    firsts = stored(firsts.where("uses > 1").drop("uses"), "windows")
    later = windows.join(firsts, ["anchor", "content"]).where(F.col("first") < F.struct(*PLACE))
    return stored(later.select(*KEY, "start", F.lit(1).cast("bigint").alias("repeated")), "repeated")


def _repeated_windows(rows: list[dict], window: int) -> pa.RecordBatch:
    """For each segment, which of its windows are found earlier, as bits."""
    rows.sort(key=lambda r: (r["doc"], r["digest"], r["start"]))
    numbers: dict[bytes, int] = {}
    text, starts, begins = [], [], []
    for row in rows:
        begins.append(len(text))
        starts += range(len(text), len(text) + row["windows"])
        text += [numbers.setdefault(w, len(numbers) + 1) for w in row["words"].split()]
        text.append(0)
    text, starts = np.array(text, np.int64), np.array(starts, np.int64)
    own = np.repeat(np.arange(len(rows)), [r["windows"] for r in rows])
    earlier = FmIndex(text).earliest(text, starts, window) < starts
    masks = np.zeros(len(rows), np.int64)
    np.bitwise_or.at(masks, own[earlier], 1 << (starts - np.array(begins)[own])[earlier])
    columns = {c: np.array([r[c] for r in rows]) for c in ("doc", "digest", "start")}
    return pa.RecordBatch.from_pydict(columns | {"start": columns["start"].astype(np.int32), "repeated": masks})


def _search_shards(pieces: DataFrame, window: int) -> DataFrame:
    """Search each shard's segments in the index of the shard.

    A task indexes several whole shards at a time.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, words, shard = [], 0, None
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["shard"] != shard and words >= INDEX_WORDS:
                yield _repeated_windows(held, window)
                held, words = [], 0
            shard = row["shard"]
            held.append(row)
            words += row["windows"] + window
        if held:
            yield _repeated_windows(held, window)

    return (
        pieces.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search, "doc bigint, digest bigint, start int, repeated bigint")
    )


def _cut(text: bytes, gone: np.ndarray) -> bytes:
    """The text without its words in ``gone``; the space around each run stays."""
    words = np.array([m.span() for m in re.finditer(rb"\S+", text)])
    edges = np.diff(gone, prepend=False, append=False).nonzero()[0]
    firsts, ends = edges[::2], edges[1::2]
    kept = zip([0, *words[ends - 1, 1]], [*words[firsts, 0], len(text)])
    return b"".join(text[a:b] for a, b in kept)


def _without(text: Column, found: Column, window: int) -> Column:
    """The text without the words that repeated windows cover, and the word counts."""
    kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])

    @F.arrow_udf("struct<text:string,n_words:bigint,n_removed:bigint>")
    def strip(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        starts, masks = (repeated.values.field(c).to_numpy() for c in ("start", "repeated"))
        ends, rows = repeated.offsets.to_pylist(), []
        for text, a, b in zip(texts.to_pylist(), ends, ends[1:]):
            held = (text or "").encode()
            total = len(held.split())
            covers = np.zeros(total + 1, np.int64)
            for bit in range(int(masks[a:b].max(initial=0)).bit_length()):
                at = starts[a:b][(masks[a:b] >> bit & 1) > 0] + bit
                np.add.at(covers, at, 1)
                np.add.at(covers, at + window, -1)
            gone = np.cumsum(covers[:-1]) > 0
            if a < b:
                text = _cut(held, gone).decode()
            rows.append(dict(zip(kind.names, (text, total, int(gone.sum())))))
        return pa.array(rows, kind)

    return strip(text, found)


def drop_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove words covered by a window of ``window`` words that is found earlier.

    Takes columns ``doc_id`` and ``text`` and cuts the words out of ``text``, each
    run from its first to its last word; all else stays as it is, line breaks and
    indentation included.  Adds ``n_words`` (before) and ``n_removed``, replacing
    columns of these names.  Earlier is in a document with a smaller id, or at a
    smaller place in the same document.  Windows are judged on the input.

    Words are runs of characters other than ASCII white space; a null text has
    none.  Rows without an id come first.  Different texts with one id are
    documents of their own, in order of a hash; rows that repeat whole are one
    document and stay alike.  ``window`` may be 7 to 32.
    """
    if not ANCHOR_WORDS < window <= 32:
        raise ValueError(f"window must be {ANCHOR_WORDS + 1} to 32")
    known = documents.withColumns(
        {
            "__doc": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))),
            "__digest": F.xxhash64("text"),
        }
    )
    texts = known.select(F.col("__doc").alias("doc"), F.col("__digest").alias("digest"), "text")

    found = stored(texts.select(*KEY, F.inline(segments(F.col("text"), window))), "segments")
    found = _with_shared_anchors(found)

    firsts, is_crowded = found.where("is_first"), F.col("others") > SHARD_SEGMENTS
    pieces = _with_segments(texts, firsts.where(~is_crowded))
    pieces = pieces.select(*KEY, F.inline(_segment_words(F.col("text"), F.col("asked"), window)))
    repeated = stored(_search_shards(pieces, window).where("repeated <> 0"), "repeated")
    crowded = firsts.where(is_crowded)
    if not crowded.isEmpty():
        repeated = repeated.union(_later_copies(texts, crowded, window))

    later = found.where("not is_first").select(*KEY, "start", F.expr("shiftleft(1L, windows) - 1").alias("repeated"))
    repeated = repeated.union(later).groupBy(F.col("doc").alias("__doc"), F.col("digest").alias("__digest"))
    repeated = repeated.agg(F.collect_list(F.struct("start", "repeated")).alias("__repeated"))
    done = known.join(repeated, ["__doc", "__digest"], "left")
    done = done.withColumn("__kept", _without(F.col("text"), F.col("__repeated"), window))
    new = ["text", "n_words", "n_removed"]
    kept = [F.col("__kept.text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c not in new[1:]]
    return done.select(*kept, *(F.col(f"__kept.{c}") for c in new[1:]))
