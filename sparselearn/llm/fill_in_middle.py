"""Fill-in-the-middle training texts: cut in three, with the middle at the end.

A document is cut between tokens (a word with the white space before it) into a
prefix, a middle and a suffix.  Where to cut, and in which order the parts follow,
depends only on a hash of the document's id, so every run gives the same texts.

Finding the n-th token takes a count of all tokens before it.  Texts are cut into
chunks where a rolling hash of the last bytes says so, so a passage that many
documents share gives the same chunks in each.  What a chunk adds to the count
(its words, and whether its ends lie inside a word) is remembered by the chunk's
own bytes, and the counts of neighbours are combined.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselearn.llm.pieces import Remembered

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 42
#: Share of documents that are rearranged, and of these the share with the suffix first.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 50, 80

#: Bytes that decide whether a chunk ends behind them, fixed by the width of the hash.
WINDOW = 32
#: Average and largest length of a chunk, and bytes hashed at a time.
CHUNK_BYTES, LONGEST_CHUNK, BLOCK = 256, 4096, 1 << 20
#: A random number for each byte value.
GEAR = np.frombuffer(hashlib.shake_256(b"rolling hash").digest(1024), "<u4")

SPACE = frozenset(b" \t\n\v\f\r")
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end, the last one at its end.

    A chunk ends behind a byte if the hash of the last ``WINDOW`` bytes is small
    enough, or if it has grown to the largest length.
    """
    ends = [0]
    for start in range(0, len(data), BLOCK):
        first = max(0, start - WINDOW + 1)
        rolling = GEAR[np.frombuffer(data, np.uint8, min(len(data), start + BLOCK) - first, first)]
        width = 1
        while width < WINDOW:
            longer = rolling.copy()
            longer[width:] += rolling[:-width] << np.uint32(width)
            rolling, width = longer, 2 * width
        found = np.flatnonzero(rolling < (1 << 32) // CHUNK_BYTES) + first + 1
        ends += found[found >= max(WINDOW, start + 1)].tolist()
    if ends[-1] < len(data):
        ends.append(len(data))
    return [e for a, b in pairwise(ends) for e in (*range(a + LONGEST_CHUNK, b, LONGEST_CHUNK), b)]


def summary(chunk: bytes) -> tuple[bool, bool, int]:
    """Whether a chunk starts and ends inside a word, and its number of words."""
    return chunk[0] not in SPACE, chunk[-1] not in SPACE, len(chunk.split())


class TokenCuts:
    """Counts tokens and finds where they end, with remembered chunks."""

    def __init__(self):
        self._summaries = Remembered(summary)

    def __call__(self, data: bytes, first: int, second: int) -> tuple[int, int, int]:
        """Number of tokens n, and the bytes before two cuts.

        The cuts lie behind ``first % (n + 1)`` and ``second % (n + 1)`` tokens, the
        smaller first.
        """
        ends = chunk_ends(data)
        words, inside, started = 0, False, []
        start = 0
        for end in ends:
            begins_inside, ends_inside, count = self._summaries[data[start:end]]
            words += count - (inside and begins_inside)
            inside, start = ends_inside, end
            started.append(words)
        tokens = words + (bool(data) and not inside)

        def token_end(number: int) -> int:
            if number == tokens:
                return len(data)
            if not number:
                return 0
            at = bisect_left(started, number)
            start, before = (ends[at - 1], started[at - 1]) if at else (0, 0)
            found = WORD.finditer(data, start)
            if start and data[start - 1] not in SPACE and data[start] not in SPACE:
                next(found)  # the rest of a word that is counted already
            for _ in range(number - before):
                match = next(found)
            return match.end()

        cuts = sorted((first % (tokens + 1), second % (tokens + 1)))
        return tokens, *map(token_end, cuts)


def token_cuts(text: Column, first: Column, second: Column) -> Column:
    """Number of tokens of a text, and the characters before each of two cuts.

    A token is a word with the white space before it, or white space at the end.
    See :class:`TokenCuts` for where the cuts lie.  A null text counts as empty.
    """

    @F.arrow_udf("struct<n:bigint,first:int,second:int>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        find = TokenCuts()
        for texts, *numbers in batches:
            rows = []
            for data, a, b in zip(texts.cast(pa.binary()).to_pylist(), *(n.to_pylist() for n in numbers)):
                data = data or b""
                n, start, stop = find(data, a, b)
                before = len(data[:start].decode())
                rows.append((n, before, before + len(data[start:stop].decode())))
            columns = zip(*rows) if rows else ([], [], [])
            kinds = pa.int64(), pa.int32(), pa.int32()
            yield pa.StructArray.from_arrays(list(map(pa.array, columns, kinds)), ["n", "first", "second"])

    return cut(text, first, second)


def move_middles(documents: DataFrame) -> DataFrame:
    """Rearrange the texts of ``documents`` (doc_id, text) for filling in the middle.

    Returns one row per document: ``doc_id``; ``n``, its number of tokens; ``form``;
    the length of its prefix and of its middle; and ``output``, the training text.
    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and
    ``plain``, the text as it is, with null lengths.

    Empty texts stay plain, and so do texts that hold one of the markers, so that
    ``restored`` always gives the text back.  A null text counts as empty, and a null
    id as an empty one.  Repeated rows are treated alike; other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring(digest, i, 8), 16, 10).cast("bigint") for i in (1, 9, 17, 25)]
    text = F.col("text")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        "text",
        token_cuts(text, *numbers[:2]).alias("cut"),
        F.when((text == "") | marked | (numbers[2] % 100 >= REARRANGED_PERCENT), "plain")
        .when(numbers[3] % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
        .alias("form"),
    )
    one = F.lit(1)
    prefix = F.concat(F.lit(PREFIX), F.substr(text, one, F.col("cut.first")))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, F.col("cut.first") + one, F.col("cut.second") - F.col("cut.first")))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, F.col("cut.second") + one))
    moved = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "cut.n",
        "form",
        F.when(moved, F.col("cut.first")).cast("bigint").alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).cast("bigint").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
        .alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that a training text was made of."""

    def between(start: str, end: str) -> Column:
        behind = F.split_part(output, F.lit(start), F.lit(2))
        return F.split_part(behind, F.lit(end), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )
