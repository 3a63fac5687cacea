"""Packing token pieces into as few training sequences as possible.

Only the lengths matter, and there are at most as many different lengths as a
sequence has tokens.  So the packing is planned on the number of pieces of each
length, a small table however large the corpus, and Spark then gives every
piece its place by its rank among the pieces of its length.

The plan first fixes the sets of pieces that provably fill a sequence at least
as well as any other set holding the same largest piece (the dominance
reduction of Martello and Toth).  Best fit, largest first, packs the rest.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparselearn.llm.tables import stored

#: Lengths of the pieces in a sequence, and how many sequences look like that.
Pattern = tuple[tuple[int, ...], int]

PIECES = "array<struct<piece:int,start:bigint,length:int,ids_crc32:bigint>>"


def _best_sum(counts: Counter, room: int) -> int:
    """The largest total of any pieces that is at most ``room``."""
    sums = 1  # bit s is set if a total of s can be made
    for size, n in counts.items():
        left, step = min(n, room // size), 1
        while left > 0:
            take = min(step, left)
            sums |= sums << size * take
            left, step = left - take, 2 * step
        sums &= (1 << room + 1) - 1
    return sums.bit_length() - 1


def _dominating(counts: Counter, room: int) -> tuple[int, ...] | None:
    """Pieces to put beside a given one such that no other choice is better.

    A choice is at least as good as another if the other's pieces can be
    divided among it, each share fitting into the place of one piece.
    """
    fitting = Counter({s: n for s, n in counts.items() if s <= room and n > 0})
    if not fitting:
        return ()
    largest = max(fitting)
    if largest == room or _best_sum(fitting, room) == largest:
        return (largest,)
    smallest = [s for s in sorted(fitting) for _ in range(min(fitting[s], 3))][:3]
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    # At most two fit.  The largest, with the best second beside it, dominates
    # if no pair has a larger second.
    fitting[largest] -= 1
    second = max((s for s, n in fitting.items() if n and s <= room - largest), default=0)
    fitting[largest] += 1
    for size in fitting:
        partner = min((s for s, n in fitting.items() if s > size or s == size and n > 1), default=room)
        if size + partner <= room and size > second:
            return None
    return (largest, second) if second else None


def fix_dominating(counts: Counter, capacity: int) -> tuple[list[Pattern], Counter]:
    """Sequences that some best packing contains, and the pieces left over."""
    left, fixed = +counts, []
    for size in sorted(counts, reverse=True):
        while left[size]:
            left[size] -= 1
            beside = _dominating(left, capacity - size)
            left[size] += 1
            if beside is None:
                break
            pieces = (size, *beside)
            times = min(left[s] // n for s, n in Counter(pieces).items())
            fixed.append((pieces, times))
            for s in pieces:
                left[s] -= times
    return fixed, +left


def best_fit(counts: Counter, capacity: int) -> list[Pattern]:
    """Put each piece, largest first, where it leaves the least room."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r, found in by_room.items() if found and r >= size), default=None)
            pieces, times = by_room[room].pop() if room is not None else ((), left)
            room = capacity if room is None else room
            each = min(room // size, left)
            filled = min(times, left // each)
            if pieces and times > filled:
                by_room[room].append((pieces, times - filled))
            by_room[room - each * size].append((pieces + (size,) * each, filled))
            left -= each * filled
    return [p for found in by_room.values() for p in found]


def plan_packing(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns of sequences that hold ``counts[length]`` pieces of each length."""
    fixed, rest = fix_dominating(Counter(counts), capacity)
    return fixed + best_fit(rest, capacity)


def cut_tokens(ids: Column, capacity: int, end_id: int) -> Column:
    """Close each document with ``end_id`` and cut what is longer than a sequence.

    All pieces but the first are full.  ``ids_crc32`` is the checksum of the
    piece's ids as little-endian unsigned 32-bit integers.
    """

    @F.arrow_udf(PIECES)
    def cut(rows: pa.Array) -> pa.Array:
        out = []
        values = rows.values.to_numpy(zero_copy_only=False)
        for start, stop in zip(rows.offsets.to_numpy(), rows.offsets.to_numpy()[1:]):
            data = np.append(values[start:stop], end_id).astype("<u4")
            cuts = [0, *range((len(data) - 1) % capacity + 1, len(data) + 1, capacity)]
            out.append(
                [
                    {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(data[a:b])}
                    for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
                ]
            )
        return pa.array(out, pa.list_(pa.struct(
            [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())]
        )))

    return cut(ids)


def _places(patterns: list[Pattern]) -> list[np.ndarray]:
    """Length, first rank, first sequence and offset of every run of places."""
    rows, taken, sequence = [], Counter(), 0
    for pieces, times in patterns:
        offset = 0
        for size in pieces:
            rows.append((size, taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    return list(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Give every row of ``pieces`` a sequence and its place there.

    Adds ``sequence_id`` and ``offset``, replacing columns of these names.
    Rows whose length is null, below 1 or above ``capacity`` get nulls.
    """
    rows = pieces.drop("sequence_id", "offset").withColumn("__row", F.monotonically_increasing_id())
    rows = stored(rows, "pieces")
    size = F.col(f"`{length}`").cast("int")
    rows = rows.withColumn("__size", F.when(size.between(1, capacity), size))
    # Pieces of one length are numbered block by block, a block being what one
    # task wrote, so that a frequent length is never one task's work.
    rows = rows.withColumn("__block", F.shiftright("__row", 33))
    blocks = rows.groupBy("__size", "__block").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy("__size").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    totals = rows.where("__size is not null").groupBy("__size").count().collect()
    sizes, ranks, sequences, offsets = _places(plan_packing({r[0]: r[1] for r in totals}, capacity))

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        known = length.is_valid().to_numpy(zero_copy_only=False)
        wanted = length.fill_null(0).to_numpy().astype(np.int64)
        rank = rank.fill_null(0).to_numpy()
        top = max(int(ranks.max(initial=0)), int(rank.max(initial=0))) + 1
        at = np.searchsorted(sizes * top + ranks, wanted * top + rank, "right") - 1
        found = (sequences[at] + rank - ranks[at], offsets[at]) if len(sizes) else (rank, rank)
        return pa.StructArray.from_arrays(
            [pa.array(x, pa.int64(), mask=~known) for x in found], ["sequence_id", "offset"]
        )

    within = Window.partitionBy("__size", "__block").orderBy("__row")
    ranked = (
        rows.withColumn("__rank", F.row_number().over(within) - 1)
        .join(blocks.where("__size is not null"), ["__size", "__block"], "left")
        .withColumn("__place", place("__size", F.col("__before") + F.col("__rank")))
    )
    kept = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    return ranked.select(*kept, "__place.sequence_id", "__place.offset")
