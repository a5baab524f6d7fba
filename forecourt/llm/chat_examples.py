"""Conversations as training examples, one for every assistant reply.

An example is the conversation up to and including one reply, written in one
string; only the reply is trainable. Turns are marked by control strings. Where a
text itself holds a control string, a backslash is put behind its first character,
and removed again on reading, so any text survives the round trip.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

REPLY_ROLE = "assistant"
# Control strings before and after the text of a turn, by role.
MARKS = {
    "user": ("[INST] ", " [/INST]"),
    "assistant": ("", "</s>"),
    "system": ("<<SYS>>", "<</SYS>>"),
}
# A turn of any other role names it before the text.
ROLE_MARKS = ("<<ROLE>>", "<</ROLE>>", "<</TURN>>")
CONTROL = re.compile(r"([<\[])(\\*)(/s>|s>|/?INST\]|</?(?:SYS|ROLE|TURN)>>)")
TURN = re.compile(r"\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>>(?P<system>.*?)<</SYS>>"
                  r"|<<ROLE>>(?P<role>.*?)<</ROLE>>(?P<other>.*?)<</TURN>>|(?P<assistant>.*?)</s>", re.DOTALL)

EXAMPLE_SCHEMA = "conv_id long, example int, final boolean, text string, loss_start int, loss_end int"
# Examples are handed on once their texts reach this many characters.
BATCH_CHARS = 1 << 22


def escape(text: str) -> str:
    """``text`` without control strings; those that it held get a backslash more."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def format_turn(role: str | None, text: str | None) -> tuple[str, str, str]:
    """One turn as its opening marks, escaped text and closing mark; nulls count as empty."""
    role, text = role or "", escape(text or "")
    if role in MARKS:
        before, after = MARKS[role]
        return before, text, after
    return f"{ROLE_MARKS[0]}{escape(role)}{ROLE_MARKS[1]}", text, ROLE_MARKS[2]


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    for found in TURN.finditer(formatted):
        kind = found.lastgroup
        role = unescape(found["role"]) if kind == "other" else kind
        yield role, unescape(found[kind])


def expand(turns: Iterator[tuple[str | None, str | None]]) -> Iterator[tuple[int, bool, str, int, int]]:
    """The examples of one conversation: number, whether it is the final one, text, trainable range.

    What follows the last reply makes a final example with nothing to train on,
    so no turn is lost. The text so far is all that is kept between examples.
    """
    so_far, number, held = "", 0, None
    parts: list[str] = []
    for role, text in turns:
        before, body, after = format_turn(role, text)
        parts += [before, body, after]
        if role == REPLY_ROLE:
            if held:
                yield number, False, *held
                number += 1
            so_far = "".join([so_far, *parts])
            end = len(so_far) - len(after)
            held, parts = (so_far, end - len(body), end), []
    if held:
        yield number, not parts, *held
        number += 1
    if parts:
        so_far = "".join([so_far, *parts])
        yield number, True, so_far, len(so_far), len(so_far)


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Expand ``conversations`` (conv_id, turn, role, text) into one example per assistant reply.

    Returns conv_id, example (from 0), final (the last one, which holds the whole
    conversation), text, and the trainable code points [loss_start, loss_end) of it.
    Turns are put in order by ``turn``, nulls first, then by role and text; repeated
    rows stay turns of their own. Null roles and texts count as empty ones, a null
    conv_id is a conversation of its own, and other columns are ignored. The turns
    are shuffled before they are expanded; a task reads one conversation at a time,
    in order, and keeps no more of it than its text. Examples of a conversation
    follow each other in that order in one partition.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held, size = [], 0
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            for example in expand(turn[1:] for turn in turns):
                held.append((conv_id, *example))
                size += len(example[2])
                if size >= BATCH_CHARS:
                    yield _batch(held, EXAMPLE_SCHEMA)
                    held, size = [], 0
        yield _batch(held, EXAMPLE_SCHEMA)

    ordered = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(work, EXAMPLE_SCHEMA)


TYPES = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "string": pa.string()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, TYPES[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [n for n, _ in fields])


READ_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
               "formatted_chars long")


def read_back(examples: DataFrame) -> DataFrame:
    """Read each conversation back from its examples, as ``reply_examples`` yields them.

    Returns its number of turns and a digest of their roles and texts, the length and
    digest of all trainable text, and the characters of all its examples together.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, n_trained, n_formatted, out = hashlib.sha256(), 0, 0, []
        for batch in batches:
            for row in batch.to_pylist():
                reply = unescape(row["text"][row["loss_start"]:row["loss_end"]])
                trained.update(reply.encode())
                n_trained += len(reply)
                n_formatted += len(row["text"])
                if row["final"]:
                    turns, n = hashlib.sha256(), 0
                    for role, text in read_turns(row["text"]):
                        turns.update(f"{role}\n{text}\n".encode())
                        n += 1
                    out.append((row["conv_id"], n, turns.hexdigest(), n_trained, trained.hexdigest(), n_formatted))
                    trained, n_trained, n_formatted = hashlib.sha256(), 0, 0
            yield _batch(out, READ_SCHEMA)
            out = []

    return examples.mapInArrow(work, READ_SCHEMA)
