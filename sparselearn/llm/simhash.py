"""Near-duplicate texts by SimHash, found with a general pigeonhole search.

A text's fingerprint has 64 bits, each the majority vote of the hashes of its
word shingles.  Texts link if their fingerprints differ in few bits.

To find all links without comparing all pairs, the bits are dealt into parts.
If two fingerprints differ in at most ``T`` bits, then for any thresholds
``t_1 .. t_m`` with ``sum(t_i + 1) = T + 1`` there is a part ``i`` in which they
differ in at most ``t_i`` bits.  Bits that agree more often than chance share a
part, so that the other parts tell texts apart better.  Dynamic programming then
picks the thresholds with the fewest expected candidates.  Each fingerprint is
looked up in every part with all keys within the threshold, and candidates are
verified on all bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparselearn.llm.components import connected_components
from sparselearn.llm.tables import stored

BITS = 64
#: Fingerprints on which candidates are estimated.  They decide the speed only.
ESTIMATE_ROWS = 4096
#: Fingerprints compared with all others at a time, which bounds the driver's memory.
ESTIMATE_BLOCK = 256
#: Shingles hashed at a time, which bounds the memory a long text takes.
BLOCK = 1 << 16


def text_fingerprint(text: str, shingle_words: int = 4) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles.

    A-Z count as a-z.  A text with fewer words is one shingle; a text without
    words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, BLOCK):
        part = words[start : min(start + BLOCK, count) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(min(shingle_words, len(words))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash fingerprint of a text column, ``bigint``; null counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t or "", shingle_words) for t in texts.to_pylist()], pa.int64())

    return of(text)


@dataclass(frozen=True)
class Part:
    """Bits looked up together, and how many of them may differ."""

    bits: tuple[int, ...]
    threshold: int

    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def changes(self) -> list[int]:
        """What to XOR to a key to get all keys within the threshold."""
        return [
            sum(1 << b for b in flipped)
            for n in range(self.threshold + 1)
            for flipped in combinations(self.bits, n)
        ]


def group_correlated(agreement: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits into ``parts`` groups of equal size, correlated ones together."""
    free, groups = set(range(BITS)), []
    strength = agreement.copy()
    np.fill_diagonal(strength, 0)
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [max(free, key=lambda b: (strength[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (strength[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of least cost with ``sum(t_i + 1) = total``.

    ``costs[i][t + 1]`` is the cost of threshold ``t`` in part ``i``; ``t = -1``
    leaves the part out.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        found: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for share, more in enumerate(part[: total - spent + 1]):
                if cost + more < found.get(spent + share, (np.inf,))[0]:
                    found[spent + share] = (cost + more, [*chosen, share - 1])
        best = found
    return best[total]


def distance_counts(bits: np.ndarray) -> np.ndarray:
    """How many ordered pairs of different rows of ``bits`` differ in 0, 1, 2 ... bits."""
    bits = bits.astype(np.float32)
    ones = bits.sum(axis=1)
    seen = np.zeros(BITS + 1)
    for start in range(0, len(bits), ESTIMATE_BLOCK):
        block = slice(start, start + ESTIMATE_BLOCK)
        apart = ones[block, None] + ones - 2 * bits[block] @ bits.T
        seen += np.bincount(apart.astype(np.int64).ravel(), minlength=BITS + 1)
    seen[0] -= len(bits)  # rows with themselves
    return seen


def plan_search(sample: np.ndarray, rows: int, max_bits: int) -> list[Part]:
    """Parts and thresholds for finding all of ``rows`` within ``max_bits``."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    centred = bits - bits.mean(axis=0)
    spread = np.maximum(centred.std(axis=0), 1e-9)
    agreement = np.abs(centred.T @ centred / len(bits) / np.outer(spread, spread))
    plans = []
    for m in range(2, max_bits + 2):
        groups, costs = group_correlated(agreement, m), []
        for group in groups:
            seen = distance_counts(bits[:, group])
            # One pair more than seen in each class, spread as if bits were fair.
            chance = [comb(len(group), d) / 2 ** len(group) for d in range(BITS + 1)]
            near = np.cumsum((seen + np.array(chance)) / (seen.sum() + 1))
            cost = [0.0]
            for t in range(max_bits + 1):
                keys = sum(comb(len(group), d) for d in range(t + 1))
                cost.append(rows * (keys + 1.0) + rows * float(rows) * near[t] / 8)
            costs.append(cost)
        plans.append((*allocate(costs, max_bits + 1), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])
    return [Part(g, t) for g, t in zip(groups, thresholds) if t >= 0]


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs ``a < b`` of the distinct ``fingerprint`` values that link."""
    rows = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(ESTIMATE_ROWS).toArrow()
    if rows < 2:
        return fingerprints.selectExpr("fingerprint a", "fingerprint b").where("false")
    parts = plan_search(sample["fingerprint"].to_numpy().view("<u8"), rows, max_bits)

    def signed(x: int) -> int:
        return x - (1 << BITS) if x >> BITS - 1 else x

    def keys(changes: list[list[int]], name: str) -> DataFrame:
        lookups = F.array(
            *(
                F.struct(
                    F.lit(i).alias("part"),
                    F.col("fingerprint").bitwiseAND(signed(p.mask())).alias("base"),
                    F.array(*(F.lit(signed(c)).cast("bigint") for c in own)).alias("changes"),
                )
                for i, (p, own) in enumerate(zip(parts, changes))
            )
        )
        return (
            fingerprints.select(F.col("fingerprint").alias(name), F.inline(lookups))
            .select(name, "part", "base", F.explode("changes").alias("change"))
            .select(name, "part", F.col("base").bitwiseXOR(F.col("change")).alias("key"))
        )

    near = keys([p.changes() for p in parts], "a").join(keys([[0] for _ in parts], "b"), ["part", "key"])
    return near.where(f"a < b and bit_count(a ^ b) <= {max_bits}").select("a", "b").distinct()


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Fingerprint and group of near-duplicates of each row of ``documents``.

    Takes columns ``doc_id`` and ``text``.  Returns ``doc_id``, ``fingerprint``
    (``bigint``) and ``component_id``, the smallest id reachable over links.
    Rows with equal fingerprints always link, so the search runs over distinct
    fingerprints.  A row without an id gets its group's id, null if no row of
    the group has one.
    """
    rows = stored(
        documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprints")
    links = fingerprint_links(distinct.select("fingerprint"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left")
    firsts = (
        labelled.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    )
    labelled = labelled.join(firsts, "component", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return rows.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")
