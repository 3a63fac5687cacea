"""Conversations as training text, and training text back to conversations.

Texts may hold the strings that mark turns.  Such a string gets a backslash
behind its ``<``, and one that has backslashes there already gets one more, so
taking one away restores every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from sparselearn.llm.arrow_rows import batches_of, rows_of
from sparselearn.llm.chat_template import compile_template

OPEN, CLOSE = "<turn>", "</turn>\n"
TEMPLATE = (
    "{% for message in messages %}<turn>{{ message.role | line }}\n"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.text | guard }}{% endgeneration %}"
    "{% else %}{{ message.text | guard }}{% endif %}</turn>\n"
    "{% endfor %}"
)
PIECES = "conv_id bigint, piece bigint, text string, learned boolean"


def guard(text: str | None) -> str:
    """``text`` without any string that marks a turn."""
    return re.sub(r"<(\\*/?turn>)", r"<\\\1", text or "")


def unguard(text: str) -> str:
    """The text that ``guard`` was given."""
    return re.sub(r"<\\(\\*/?turn>)", r"<\1", text)


def line(text: str | None) -> str:
    """``text`` on one line and without marks of turns."""
    return guard((text or "").replace("\\", "\\\\").replace("\n", "\\n"))


def unline(text: str) -> str:
    """The text that ``line`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unguard(text))


FILTERS = {"guard": guard, "line": line}


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render each conversation by a template that gets its ``messages``.

    Takes columns ``conv_id``, ``turn``, ``role`` and ``text``, one row per turn.
    Returns the output in pieces: ``conv_id``, ``piece`` (from 0), ``text`` and
    ``learned``, whether the piece is between generation marks.  The pieces of a
    conversation joined in order are its training text.

    Turns are in order of ``turn``, then role and text, nulls first; repeated rows
    all count.  Null roles and texts count as empty.  Rows without ``conv_id`` form
    one conversation.  A conversation streams through one task, one turn at a time,
    so its length isn't bound by memory; a template may loop over its messages once.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, FILTERS)
        schema = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("text", pa.string()), ("learned", pa.bool_())])
        output = (
            (conversation, number, text, learned)
            for conversation, messages in groupby(rows_of(batches), itemgetter("conv_id"))
            for number, (text, learned) in enumerate(run(messages=messages))
        )
        yield from batches_of(output, schema)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(render, PIECES)


def parse_turns(pieces: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation, given in pieces."""
    held = ""
    for piece in pieces:
        held += piece
        while CLOSE in held:
            turn, _, held = held.partition(CLOSE)
            role, _, text = turn.removeprefix(OPEN).partition("\n")
            yield unline(role), unguard(text)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Read formatted conversations back and sum up what they hold.

    Takes the output of ``format_conversations`` with its own template.  Returns
    per conversation the number of turns, a SHA-256 of all roles and texts (each
    followed by a line feed), the length and SHA-256 of what is to be learned,
    and the length of the formatted text.
    """
    schema = pa.schema(
        [
            ("conv_id", pa.int64()),
            ("n_turns", pa.int64()),
            ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()),
            ("loss_sha256", pa.string()),
            ("formatted_chars", pa.int64()),
        ]
    )

    def digest(conversation: int | None, rows: Iterable[dict]) -> tuple:
        turns, learned, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]

        def texts() -> Iterator[str]:
            for row in rows:
                counts[2] += len(row["text"])
                if row["learned"]:
                    text = unguard(row["text"])
                    learned.update(text.encode())
                    counts[1] += len(text)
                yield row["text"]

        for role, text in parse_turns(texts()):
            turns.update(f"{role}\n{text}\n".encode())
            counts[0] += 1
        return conversation, counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(rows_of(batches), itemgetter("conv_id"))
        yield from batches_of((digest(c, rows) for c, rows in groups), schema)

    kinds = {pa.int64(): "bigint", pa.string(): "string"}
    return (
        pieces.repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(read, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))
    )
