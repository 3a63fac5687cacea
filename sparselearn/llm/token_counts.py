"""Token counts of a SentencePiece BPE model, without producing the tokens.

A text starts as one symbol per character.  A heap holds the adjacent pairs
that form a piece of the vocabulary; the best-ranked pair merges first, the
leftmost of equals, until none is left.  Every merge takes one symbol away, so
the count is the number of initial symbols minus the number of merges.
A character outside the vocabulary counts as its UTF-8 bytes.

A null text counts as empty and has no tokens.
"""

from __future__ import annotations

import heapq
import re
import threading
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparselearn.llm.pieces import Remembered

#: What the library writes for a space.
SPACE = "▁"


def merged_count(text: str, rank: dict[str, int]) -> int:
    """Tokens left in ``text`` after all merges; ``rank``: smaller merges first."""
    n = len(text)
    end = list(range(1, n + 1))  # of the symbol that starts here; 0: merged away
    before = list(range(-1, n - 1))
    pairs = [
        (rank[text[i : i + 2]], i, i + 2) for i in range(n - 1) if text[i : i + 2] in rank
    ]
    heapq.heapify(pairs)
    merges = 0
    while pairs:
        _, left, stop = heapq.heappop(pairs)
        middle = end[left]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two symbols has merged since
        merges += 1
        end[left], end[middle] = stop, 0
        if stop < n:
            before[stop] = left
            if (r := rank.get(text[left : end[stop]])) is not None:
                heapq.heappush(pairs, (r, left, end[stop]))
        if (previous := before[left]) >= 0:
            if (r := rank.get(text[previous:stop])) is not None:
                heapq.heappush(pairs, (r, previous, stop))
    lone = (text[i] for i in range(n) if end[i] == i + 1 and text[i] not in rank)
    return n - merges + sum(len(c.encode()) - 1 for c in lone)


class TokenCounter:
    """Counts the tokens that one SentencePiece BPE model gives a text."""

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        plain = [
            i
            for i in ids
            if not (
                library.is_unknown(i)
                or library.is_control(i)
                or library.is_byte(i)
                or library.is_unused(i)
            )
        ]
        if not any(map(library.is_byte, ids)):
            raise ValueError("the model has no pieces for single bytes")
        plain.sort(key=lambda i: (-library.get_score(i), i))
        self.rank = {library.id_to_piece(i): r for r, i in enumerate(plain)}
        self._apart = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.rank)
        self._chunks = Remembered(lambda chunk: merged_count(chunk, self.rank))
        self._words = Remembered(self._word)

    def _word(self, word: str) -> int:
        if not word:
            raise ValueError
        return merged_count(SPACE + word, self.rank)

    def count(self, text: str) -> int:
        plain = self.library.normalize(text)
        if not self._apart:
            return merged_count(plain, self.rank)
        first, *words = plain.split(SPACE)
        try:
            return (self._chunks[first] if first else 0) + sum(
                map(self._words.__getitem__, words)
            )
        except ValueError:  # several spaces in a row may form one piece
            chunks = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", plain)
            return sum(map(self._chunks.__getitem__, chunks))


_loading = threading.Lock()


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_counter(model: bytes) -> TokenCounter:
    """The counter of a model, made once per Python process."""
    with _loading:
        return _loaded(model)


def count_tokens(text: Column, model: bytes) -> Column:
    """Number of tokens of a text column, ``bigint``."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = token_counter(model)
        return pa.array([counter.count(t or "") for t in texts.to_pylist()], pa.int64())

    return count(text)
