"""Quality rules as a cascade that stops at the first rule to reject.

Whether a text is kept does not depend on the order of the rules, but the cost
does.  So each rule is first timed on a sample, together with the share of
texts that it rejects, and the rules then run in order of rejections per cost.

Words are runs of characters other than ASCII white space.  A null text counts
as empty.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOL = re.compile(r"[#*$%&|<>]")
#: Words in a window that counts as repeated when found twice.
WINDOW = 8


class Text:
    """A text and what the rules ask of it, each worked out when first asked."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode())

    @cached_property
    def symbols(self) -> int:
        return len(SYMBOL.findall(self.text))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.text.encode().split(b"\n") if line.strip()]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words in a window of eight that the text holds twice or more."""
        if len(self.words) <= WINDOW:
            return 0
        numbers: dict[bytes, int] = {}
        rank = np.array([numbers.setdefault(w, len(numbers)) for w in self.words])
        for width in (1, 2, 4):  # windows of twice the width, equal if both halves are
            pairs = rank[:-width] * len(self.words) + rank[width:]
            _, rank, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(counts[rank] > 1)
        edges = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + WINDOW, -1)
        return int((np.cumsum(edges) > 0).sum())


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Text], bool]


def _word_length(t: Text) -> bool:
    return not 2 * len(t.words) <= t.word_chars <= 14 * len(t.words)


def _symbols(t: Text) -> bool:
    return 10 * t.symbols > len(t.words)


def _duplicate_lines(t: Text) -> bool:
    return t.duplicate_lines > 2 and 2 * t.duplicate_lines > len(t.lines)


def _capitals(t: Text) -> bool:
    upper = sum(map(str.isupper, t.text))
    return 2 * upper > t.word_chars


def _no_letters(t: Text) -> bool:
    bare = sum(not re.search(rb"[A-Za-z\x80-\xff]", w) for w in t.words)
    return 10 * bare > 3 * len(t.words)


def _one_word(t: Text) -> bool:
    most = max(Counter(t.words).values(), default=0)
    return 10 * most > 3 * len(t.words)


def _doubled_words(t: Text) -> bool:
    return 3 * sum(map(eq, t.words, t.words[1:])) > len(t.words)


RULES = (
    Rule("word_length", _word_length),
    Rule("symbols", _symbols),
    Rule("duplicate_lines", _duplicate_lines),
    Rule("capitals", _capitals),
    Rule("no_letters", _no_letters),
    Rule("one_word", _one_word),
    Rule("doubled_words", _doubled_words),
)


def order_rules(
    documents: DataFrame,
    text: str = "text",
    rules: tuple[Rule, ...] = RULES,
    fraction: float = 0.02,
    sample_rows: int = 1000,
) -> tuple[Rule, ...]:
    """The rules by rejections per cost on a sample, best first.

    The sample has at most ``sample_rows`` texts.  It decides the order alone,
    never which texts are kept.
    """

    @F.arrow_udf("array<struct<rejected:int,nanoseconds:bigint>>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            row = []
            for rule in rules:
                fresh, began = Text(text or ""), time.perf_counter_ns()
                rejected = rule.rejects(fresh)
                row.append({"rejected": int(rejected), "nanoseconds": time.perf_counter_ns() - began})
            rows.append(row)
        kind = pa.struct([("rejected", pa.int32()), ("nanoseconds", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    sample = documents.select(F.col(f"`{text}`").alias("text")).sample(fraction, 1).limit(sample_rows)
    measured = (
        sample.select(F.posexplode(measure("text")).alias("rule", "seen"))
        .groupBy("rule")
        .agg(F.sum("seen.rejected"), F.sum("seen.nanoseconds"))
        .collect()
    )
    gain = {r[0]: r[1] / max(r[2], 1) for r in measured}
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: (-gain.get(i, 0), i)))


def too_short_or_repetitive(t: Text) -> bool:
    """Under 20 words, or over 30% of the words in repeated windows."""
    return len(t.words) < 20 or 100 * t.repeated_words > 30 * len(t.words)


VERDICT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
    ]
)


def judge(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Counts of each text, and whether it passes the base test and all rules.

    Rules run in the given order and end at the first rejection; texts that
    fail the base test reach none of them.
    """

    @F.arrow_udf(
        "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean>"
    )
    def verdict(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            t = Text(text or "")
            failed = too_short_or_repetitive(t)
            kept = not failed and not any(rule.rejects(t) for rule in rules)
            counts = (len(t.words), t.word_chars, t.symbols, t.duplicate_lines, t.repeated_words)
            rows.append(dict(zip(VERDICT.names, (*counts, failed, kept))))
        return pa.array(rows, VERDICT)

    return verdict(text)
