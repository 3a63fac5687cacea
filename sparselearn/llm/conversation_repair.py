"""Conversations with faults, and the cheapest edits that mend them.

A sound conversation may open with a system turn, and then user and assistant take
turns, the assistant last.  Turns can be kept, deleted or given another role, and
empty turns can be inserted.  Every way to mend a conversation is a path through a
graph: a node is the number of turns dealt with and the last role so far, an edge is
what happens to the next turn.

Each edge has one integer as its weight.  Its high digits are the edit's cost.  Below
them every turn has a field of two digits of its own for the letters of its edits, and
unused digits are zero.  So the smallest sum belongs to the cheapest path, and among
equally cheap ones to that whose letters come first in the alphabet, and an ordinary
search for the smallest integer decides both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparselearn.llm.arrow_rows import batches_of, rows_of

KEEP_COST, DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 0, 4, 3, 3, 3
#: Digits of the letters in the order of the alphabet; zero ends a field.
LETTERS = "\0DIKR"
DIGIT_BITS = 3
FIELD_BITS = 2 * DIGIT_BITS
#: Turns whose letters one integer holds.  Then the paths so far are numbered in the
#: order of their letters, and the number takes the place of the letters.
BLOCK = 128
RANK_BITS = 2
COST_SHIFT = BLOCK * FIELD_BITS + RANK_BITS

#: The role that may follow each last role: (last, initial of the next) -> new last.
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
FOLLOWS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER,
    (USER, "a"): ASSISTANT,
}
NAMES = {USER: "user", ASSISTANT: "assistant"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
#: What ``repair_plans`` returns.
REPORT = pa.schema(
    [
        ("conv_id", pa.int64()),
        *((name, pa.int64()) for name in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")),
        ("audit", pa.string()),
    ]
)
REPORT_TYPE = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _field(letters: str) -> int:
    """Letters as the digits of a field, left-aligned."""
    first, second = (LETTERS.index(c) for c in letters.ljust(2, "\0"))
    return first << DIGIT_BITS | second


def inserted_role(last: str) -> str:
    """The role of an empty turn that is inserted behind ``last``."""
    return ASSISTANT if last == USER else USER


@lru_cache(maxsize=4096)
def edges(last: str, initial: str, fault: str | None) -> list[tuple[str, int, int]]:
    """What can happen to a turn behind ``last``: (new last, cost, field of letters)."""
    found = [(last, DELETE_COST, _field("D"))]
    if fault in (BLANK, DUPLICATE):
        return found
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for before, inserts, cost in ((last, "", extra), (inserted_role(last), "I", extra + INSERT_COST)):
        if (before, initial) in FOLLOWS:
            found.append((FOLLOWS[before, initial], cost + KEEP_COST, _field(inserts + "K")))
        found.append((inserted_role(before), cost + REROLE_COST, _field(inserts + "R")))
    return found


#: What must be inserted behind the last turn, by its role.
ENDINGS = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}


def _letters(digits: int) -> str:
    """All letters of an integer's fields, without the padding."""
    octal = f"{digits:0{BLOCK * 2}o}"
    return octal.translate({ord(str(i)): "" if c == "\0" else c for i, c in enumerate(LETTERS)})


def cheapest_edits(turns: Iterable[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of ``turns`` (initial of the role, fault).

    Inserting more than one turn before another is never cheapest: two inserted
    turns lead back to a role from which the same turns may follow.
    """
    mask = (1 << BLOCK * FIELD_BITS) - 1
    paths = {START: 0}
    done: list[list[tuple[int, int]]] = []  # for each block: letters and the rank before
    shift = BLOCK * FIELD_BITS

    def step(options: Iterable[tuple[str, str, int, int]]) -> None:
        nonlocal paths, shift
        if not shift:
            ranked = sorted(paths, key=lambda last: paths[last] & ((1 << COST_SHIFT) - 1))
            done.append([(paths[r] & mask, paths[r] >> BLOCK * FIELD_BITS & (1 << RANK_BITS) - 1) for r in ranked])
            paths = {
                last: paths[last] >> COST_SHIFT << COST_SHIFT | rank << BLOCK * FIELD_BITS
                for rank, last in enumerate(ranked)
            }
            shift = BLOCK * FIELD_BITS
        shift -= FIELD_BITS
        best: dict[str, int] = {}
        for last, new, cost, field in options:
            weight = paths[last] + (cost << COST_SHIFT) + (field << shift)
            if new not in best or weight < best[new]:
                best[new] = weight
        paths = best

    for initial, fault in turns:
        step((last, *edge) for last in paths for edge in edges(last, initial, fault))
    step((last, START, len(ENDINGS[last]) * INSERT_COST, _field(ENDINGS[last])) for last in paths)
    total = paths[START]
    parts, rank = [_letters(total & mask)], total >> BLOCK * FIELD_BITS & (1 << RANK_BITS) - 1
    for block in reversed(done):
        letters, rank = block[rank]
        parts.append(_letters(letters))
    return total >> COST_SHIFT, "".join(reversed(parts))


def _ordered(turns: DataFrame) -> DataFrame:
    """``turns`` with a digest of role and text, nulls as one space."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"))


def _fault(text: Column) -> Column:
    """``blank``, ``truncated`` or null."""
    return F.when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)


def repair_plans(turns: DataFrame) -> DataFrame:
    """Faults of each conversation, and the cheapest edits that mend it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn; other columns
    are ignored.  Returns per conversation the missing turn numbers (``gaps``), its
    ``blank``, ``duplicate`` and ``truncated`` turns (the first of these that holds),
    the ``illegal`` pairs of neighbouring roles, and ``cost`` and ``audit`` of the edits:
    K keep, R give another role, D delete, I insert.  Blank and duplicate turns are
    always deleted.

    Turns are in order of ``turn`` (nulls first), then of role and a digest of the
    text.  Null roles and texts count as one space.  A turn whose role is neither
    system, user nor assistant by its initial can't be kept.  Rows without ``conv_id`` form one
    conversation.  Texts stay behind: what is gathered by conversation are a letter or
    two per turn, so a very long conversation fits in a task.
    """
    order = "turn", "role", "digest"
    slim = _ordered(turns).select("conv_id", *order, _fault(F.col("text")).alias("fault"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("turn")) > 1
    fault = F.when(earlier & ~F.col("fault").eqNullSafe(BLANK), DUPLICATE).otherwise(F.col("fault"))
    marked = slim.select("conv_id", *order, fault.alias("fault"))

    def plan(conversation: int | None, rows: Iterable[dict]) -> tuple:
        counts = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0, None: 0}
        first = last = None
        distinct = illegal = 0
        before = None

        def steps() -> Iterator[tuple[str, str | None]]:
            nonlocal first, last, distinct, illegal, before
            for row in rows:
                turn, initial, fault = row["turn"], row["role"][:1], row["fault"]
                counts[fault] += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                yield initial, fault

        cost, audit = cheapest_edits(steps())
        gaps = 0 if first is None else last - first + 1 - distinct
        return conversation, gaps, counts[BLANK], counts[DUPLICATE], counts[TRUNCATED], illegal, cost, audit

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows_of(batches), itemgetter("conv_id"))
        yield from batches_of((plan(c, rows) for c, rows in groups), REPORT)

    return marked.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(plans, REPORT_TYPE)


def edited(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits of ``audit``."""
    letters, last = iter(audit), START
    for role, text in turns:
        while (letter := next(letters)) == "I":
            last = inserted_role(last)
            yield NAMES[last], ""
        if letter == "D":
            continue
        if letter == "R":
            role = NAMES[inserted_role(last)]
        last = role[:1]
        yield role, text
    for _ in letters:
        last = inserted_role(last)
        yield NAMES[last], ""


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits that ``repair_plans`` chose.

    Returns ``conv_id``, ``turn`` (from 0, without gaps), ``role`` and ``text``.  The
    turns of a conversation come together and in order.  Texts stream through a task
    one at a time; only the letters of one conversation are held.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output() -> Iterator[tuple]:
            for conversation, rows in groupby(rows_of(batches), itemgetter("conv_id")):
                audit = next(rows)["audit"]
                kept = edited(((row["role"], row["text"]) for row in rows), audit)
                yield from ((conversation, i, *turn) for i, turn in enumerate(kept))

        yield from batches_of(output(), schema)

    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    both = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    # A conversation's audit sorts before its turns.
    first = F.col("audit").isNull()
    return (
        both.repartition("conv_id")
        .sortWithinPartitions("conv_id", first, "turn", "role", "digest")
        .select("conv_id", "role", "text", "audit")
        .mapInArrow(apply, "conv_id bigint, turn bigint, role string, text string")
    )


def turns_sha256(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the rows of ``repair``."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output() -> Iterator[tuple]:
            for conversation, rows in groupby(rows_of(batches), itemgetter("conv_id")):
                found = hashlib.sha256()
                for row in rows:
                    found.update(f"{chr(10) if row['turn'] else ''}{row['role']}:{row['text']}".encode())
                yield conversation, found.hexdigest()

        yield from batches_of(output(), schema)

    return repaired.mapInArrow(digest, "conv_id bigint, repaired_sha256 string")
