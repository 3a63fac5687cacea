"""Texts cut at single spaces, with one remembered result per distinct piece.

Subword tokenizers never join a character before a space to the space, so a
text can be cut there and every piece handled alone.  Most pieces of a corpus
are words seen before; a dictionary answers those.
"""

from __future__ import annotations

import re
import weakref
from collections.abc import Callable, Hashable
from sys import getsizeof

#: Bytes that all dictionaries of a Python worker may take together.  Workers
#: serve many queries in turn, so the bound is on the process, not on one of them.
REMEMBERED_BYTES = 160 << 20
#: What a dictionary takes for an entry beside the key and the value.
ENTRY_BYTES = 110

#: White space and the text behind it.  The separators U+001C to U+001F are
#: white space to Python but not to Unicode, so they count as text.
CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")


class SpaceBeforeSpace(Exception):
    """The piece can't be cut from the space that follows it."""


class Memory:
    """The bytes that a group of dictionaries takes, kept below a limit."""

    def __init__(self, limit: int):
        self.limit = limit
        self.used = 0
        self._dictionaries: list[weakref.ref] = []

    def add(self, dictionary: Remembered) -> None:
        self._dictionaries = [d for d in self._dictionaries if d() is not None]
        self._dictionaries.append(weakref.ref(dictionary))

    def take(self, size: int) -> None:
        """Count ``size`` bytes more; all dictionaries start afresh if that's too many."""
        if self.used + size > self.limit:
            for found in self._dictionaries:
                if (dictionary := found()) is not None:
                    dictionary.forget()
        self.used += size


#: Shared by every dictionary of the process.
MEMORY = Memory(REMEMBERED_BYTES)


class Remembered(dict):
    """``function(piece)`` for each piece asked for, computed once while it's kept.

    Pieces that would take over a hundredth of the memory are computed each time.
    """

    def __init__(self, function: Callable[[Hashable], object], memory: Memory = MEMORY):
        super().__init__()
        self.function = function
        self.memory = memory
        self.bytes = 0
        memory.add(self)

    def forget(self) -> None:
        """Drop all entries and give their bytes back."""
        self.clear()
        self.memory.used -= self.bytes
        self.bytes = 0

    def __del__(self):
        self.memory.used -= self.bytes

    def __missing__(self, piece: Hashable):
        value = self.function(piece)
        size = getsizeof(piece) + getsizeof(value) + ENTRY_BYTES
        if size * 100 <= self.memory.limit:
            self.memory.take(size)
            self.bytes += size
            self[piece] = value
        return value


class PieceEncoder:
    """Applies ``function``, text to bytes, to a text piece by piece.

    The result equals ``function(text)`` for every function that treats a
    text as a sequence of tokens none of which holds white space behind a
    character that is not white space.
    """

    def __init__(self, function: Callable[[str], bytes], memory: Memory = MEMORY):
        self._function = function
        self._chunks = Remembered(function, memory)
        self._spaced = Remembered(self._behind_space, memory)

    def _behind_space(self, piece: str) -> bytes:
        if not piece or piece[-1].isspace():
            raise SpaceBeforeSpace
        return self._function(" " + piece)

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        pieces = text.split(" ")
        if len(pieces) > 1 and not (pieces[0] and pieces[0][-1].isspace()):
            try:
                middle = b"".join(map(self._spaced.__getitem__, pieces[1:-1]))
                first = self._chunks[pieces[0]] if pieces[0] else b""
                return first + middle + self._chunks[" " + pieces[-1]]
            except SpaceBeforeSpace:
                pass
        return b"".join(map(self._chunks.__getitem__, CHUNK.findall(text)))
