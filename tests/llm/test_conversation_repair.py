"""Repairs against a search through all edits of short conversations."""

import hashlib
import itertools
import random
import re

from sparselearn.llm import conversation_repair as cr
from sparselearn.llm.queries import repair_report

SOUND = re.compile(r"(s?(ua)+)?")
SPACE = " \t\n\v\f\r"


def all_edits(turns):
    """(cost, letters, role initials) of every way to edit ``turns``."""
    insert = [(3 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]
    choices = []
    for initial, fault in turns:
        edits = [(4, "D", "")]
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault == "truncated" else 0
            edits += [(extra, "K", initial), (extra + 3, "R", "u"), (extra + 3, "R", "a")]
        choices += [insert, edits]
    for path in itertools.product(*choices, insert):
        yield sum(p[0] for p in path), "".join(p[1] for p in path), "".join(p[2] for p in path)


def test_edits_are_the_cheapest_and_first_of_all():
    faults = None, None, None, "blank", "duplicate", "truncated"
    r = random.Random(2)
    short = [[(i, f)] for i in "suat" for f in faults]
    short += [[(r.choice("ssuuaat"), r.choice(faults)) for _ in range(n)] for n in (0, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3, 3)]
    for turns in short:
        sound = (edit[:2] for edit in all_edits(turns) if SOUND.fullmatch(edit[2]))
        assert cr.cheapest_edits(turns) == min(sound), turns


def test_long_conversations_are_decided_in_blocks(monkeypatch):
    r = random.Random(6)
    turns = [(r.choice("suaua"), r.choice([None, None, "blank", "truncated"])) for _ in range(1000)]
    in_blocks = cr.cheapest_edits(turns)
    monkeypatch.setattr(cr, "BLOCK", 1100)
    monkeypatch.setattr(cr, "COST_SHIFT", 1100 * cr.FIELD_BITS + cr.RANK_BITS)
    assert in_blocks == cr.cheapest_edits(turns)


def expected(rows):
    """The report of one conversation, by plain rules; ``rows``: (turn, role, text)."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.md5(f"{len(row[1])}:{row[1]}{row[2]}".encode()).hexdigest()))
    seen, turns = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role[:1], fault))
    cost, audit = cr.cheapest_edits(turns)
    numbers = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    counts = [sum(f == name for _, f in turns) for name in ("blank", "duplicate", "truncated")]
    repaired = "\n".join(f"{role}:{text}" for role, text in cr.edited((row[1:] for row in rows), audit))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *counts, illegal, cost, audit, hashlib.sha256(repaired.encode()).hexdigest()


def test_report_on_odd_conversations(spark):
    # Turns made up for the test, with nulls, gaps, repeated rows and one long text.
    r = random.Random(8)
    texts = ["Yes.", "No!", "so it", "", None, " \n", "A?\n", "a. ", "x " * 50000 + "."]
    roles = ["user", "assistant", "system", "tool", None, ""]
    rows = [
        (c if c else None, r.choice([None, *range(9)]), r.choices(roles, [5, 5, 2, 1, 1, 1])[0], r.choice(texts), "extra")
        for c in range(40)
        for _ in range(r.randint(1, 12))
    ]
    rows += [rows[3], rows[3]] + [(77, t, "user" if t % 2 else "assistant", f"{t}.", None) for t in range(700)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in {row[0] for row in rows} | {500}], "conv_id long")
    found = {row.conv_id: tuple(row[1:]) for row in repair_report(turns, ids).collect()}
    assert found.pop(500) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    own = {c: expected([row[1:4] for row in rows if row[0] == c]) for c in found}
    assert found == own
    assert repair_report(turns.where("false"), ids.where("false")).count() == 0


def test_repaired_turns_are_sound(spark):
    rows = [(1, t, role, text) for t, (role, text) in enumerate([("assistant", "Hi."), ("user", "Well"), ("user", "So?"), ("user", "So?")])]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    repaired = cr.repair(turns, cr.repair_plans(turns)).collect()
    assert SOUND.fullmatch("".join(row.role[0] for row in repaired)) and [row.turn for row in repaired] == list(range(len(repaired)))
