"""A compressed full-text index of a sequence of numbers.

The sequence's suffixes are sorted, and the number before each suffix, in that
order, is kept in a wavelet matrix: one string of bits per binary digit.
Counting bits extends a match by the number before it, so a pattern is found
from its end to its start in as many steps as it is long.  All searches of a
batch take their steps together, in numpy.
"""

from __future__ import annotations

import numpy as np


class Bits:
    """A string of bits that counts its ones up to any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        counts = np.bitwise_count(self.words)
        self.before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = len(bits) - int(counts.sum(dtype=np.int64))

    def ones(self, position: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = position >> 6, (position & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class FmIndex:
    """Finds repeated patterns in ``text``, numbers from 0 up.

    Suffixes are sorted by their first 32 numbers, so patterns may have up to 32.
    The number 0 ends a part of the text; no pattern holds it.
    """

    def __init__(self, text: np.ndarray):
        rank = text.astype(np.int64)
        for width in (1, 2, 4, 8, 16):
            after = np.zeros_like(rank)
            after[:-width] = rank[width:] + 1
            rank = np.unique(rank * (int(after.max(initial=0)) + 1) + after, return_inverse=True)[1]
        self.suffixes = np.argsort(rank, kind="stable")
        last = text[self.suffixes - 1].astype(np.int64)
        size = int(text.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=size))])
        self.levels = []
        for shift in range(max(1, (size - 1).bit_length()) - 1, -1, -1):
            ones = (last >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones)))
            last = np.concatenate([last[~ones], last[ones]])
        numbers = np.arange(size)
        self.shift = self.first[:-1] - self._descend(numbers, np.zeros(size, np.int64))

    def _descend(self, number: np.ndarray, position: np.ndarray) -> np.ndarray:
        for shift, bits in self.levels:
            ones = bits.ones(position)
            position = np.where(number >> shift & 1, bits.zeros + ones, position - ones)
        return position

    def extend(self, number: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Bound of the suffixes that start with ``number`` and then the match."""
        return self.shift[number] + self._descend(number, position)

    def earliest(self, text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Where the ``length`` numbers at each start of ``text`` are found first.

        ``text`` is the indexed text.  A search ends as soon as its match is
        the only one, which is the start itself.
        """
        found = starts.copy()
        number = text[starts + length - 1]
        low, high, open_ = self.first[number], self.first[number + 1], np.arange(len(starts))
        for back in range(length - 2, -1, -1):
            more = high - low > 1
            low, high, open_ = low[more], high[more], open_[more]
            if not len(open_):
                return found
            number = text[starts[open_] + back]
            low, high = self.extend(number, low), self.extend(number, high)
        # Matches of one length are the same suffixes or none in common.
        ranges, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(ranges), np.int64)
        ends[which] = high
        cuts = np.column_stack([ranges, ends]).ravel()
        smallest = np.minimum.reduceat(np.append(self.suffixes, len(text)), cuts)[::2]
        found[open_] = smallest[which]
        return found
