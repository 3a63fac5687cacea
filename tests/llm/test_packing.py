"""The packing plan against all packings of small sets, and places of pieces."""

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sparselearn.llm.packing import cut_tokens, fix_dominating, pack, plan_packing


def fewest(items, capacity):
    items, best = sorted(items, reverse=True), len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[i]}:
            k = rooms.index(room)
            place(i + 1, rooms[:k] + (room - items[i],) + rooms[k + 1 :])
        place(i + 1, (*rooms, capacity - items[i]))

    place(0, ())
    return best


def test_fixed_sets_belong_to_a_best_packing():
    r = random.Random(3)
    for _ in range(600):
        capacity = r.randint(5, 30)
        items = [r.randint(max(1, capacity // r.choice([3, 5, 9])), capacity) for _ in range(r.randint(1, 8))]
        fixed, rest = fix_dominating(Counter(items), capacity)
        assert sum(n for _, n in fixed) + fewest(list(rest.elements()), capacity) == fewest(items, capacity)
        used = Counter()
        for pieces, times in plan_packing(Counter(items), capacity):
            assert sum(pieces) <= capacity
            used.update({s: n * times for s, n in Counter(pieces).items()})
        assert used == Counter(items)


def test_pieces_get_gapless_places(spark):
    rows = [(i, None if i == 5 else [3] * (i * 7 % 95)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, ids array<int>").repartition(4)
    pieces = docs.select("doc_id", F.lit("own").alias("sequence_id"), F.inline(cut_tokens(F.col("ids"), 32, 2)))
    placed = pack(pieces, 32).toPandas().sort_values(["sequence_id", "offset"])
    before = (placed.offset + placed.length).groupby(placed.sequence_id).shift(fill_value=0)
    assert (before == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 32
    for doc_id, ids in rows:
        whole = np.array([*(ids or []), 2], "<u4")
        own = placed[placed.doc_id == doc_id].sort_values("piece")
        assert own.length.sum() == len(whole) and (own.length.iloc[1:] == 32).all()
        for _, p in own.iterrows():
            assert p.ids_crc32 == zlib.crc32(whole[p.start : p.start + p.length].tobytes())
    assert pack(pieces.where("false"), 32).count() == 0


def test_lengths_that_fit_nowhere_get_no_place(spark):
    rows = spark.createDataFrame([(0,), (33,), (None,), (32,)], "length int")
    assert {r.length: r.sequence_id is None for r in pack(rows, 32).collect()} == {0: True, 33: True, None: True, 32: False}
