"""Repair the turns of conversations with as little change as possible.

A sound conversation has roles that start with ``s?(ua)+``: one optional system turn,
then user and assistant in turn.  Each turn is kept, given another role or deleted,
and empty turns may be inserted.  Among the cheapest ways to a sound (or empty)
conversation, the one whose edits' initials come first in ASCII order is taken.

Cost and edits are one whole number.  Its high digits are the cost; its low digits, a
fixed number of octal ones, are the initials in order, filled up with zeros at the end.
The smaller number is then the better repair, so a plain shortest path over (turn, last
role) with integer minima decides everything.  The path is followed from the last turn
to the first: a new first edit moves the others one digit down.

Every conversation passes its task twice in a row: an outline decides the edits, then
the texts stream by and are edited.  A task therefore never holds the texts of a long
conversation, only one short entry per turn and numbers of a few bits per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
#: Costs of the edits, and of a turn that stays although its text breaks off.
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Initials of the edits in ASCII order; their places are their digits.
EDITS = " DIKR"
ROLES = {"u": "user", "a": "assistant"}
#: After each last role ("" before the first turn), the roles that may follow.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Rows handed on together.
ROWS = 1024


class Turn(NamedTuple):
    """What the repair needs to know about a turn."""

    initial: str
    must_go: bool
    truncated: bool


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The lowest cost of a repair, and the initials of its edits."""
    # At most one turn is inserted between two others, and two at an end.
    bits = 3 * (2 * len(turns) + 4)
    low = (1 << bits) - 1

    def first(edit: str, cost: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        return ((rest >> bits) + cost << bits) | EDITS.index(edit) << bits - 3 | (rest & low) >> 3

    def least(*ways: int | None) -> int | None:
        return min((w for w in ways if w is not None), default=None)

    def inserted(rest: dict[str, int | None]) -> dict[str, int | None]:
        for _ in range(2):
            rest = {last: least(rest[last], first("I", INSERT_COST, rest[NEXT[last][-1]])) for last in NEXT}
        return rest

    rest = inserted({"": 0, "s": None, "u": None, "a": 0})
    for turn in reversed(turns):
        ways = {}
        for last, allowed in NEXT.items():
            stay = []
            if not turn.must_go:
                stay.append(first("R", RENAME_COST + turn.truncated, rest[allowed[-1]]))
                if turn.initial and turn.initial in allowed:
                    stay.append(first("K", int(turn.truncated), rest[turn.initial]))
            ways[last] = least(first("D", DELETE_COST, rest[last]), *stay)
        rest = inserted(ways)
    best = rest[""]
    digits = f"{best & low:0{bits // 3}o}".rstrip("0")
    return best >> bits, "".join(EDITS[int(d)] for d in digits)


def edited(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """``(edit, role, text)`` of the turns that the edits leave."""
    expected = "u"
    for edit in edits:
        role, text = (ROLES[expected], "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        role = ROLES[expected] if edit == "R" else role
        yield edit, role, text
        expected = "a" if role[:1] == "u" else "u"


class Outline:
    """The faults of a conversation and its repair, from one pass over its turns."""

    def __init__(self, rows: Iterator[tuple]):
        turns, before, lowest, highest, numbers = [], None, None, None, 0
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        for _, _, number, role, _, blank, repeated, open_end in rows:
            if number is not None and number != highest:
                lowest, highest, numbers = number if lowest is None else lowest, number, numbers + 1
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            before = role[:1]
            open_end = open_end and not blank and not repeated
            self.blank += blank
            self.duplicate += repeated and not blank
            self.truncated += open_end
            turns.append(Turn(before, blank or repeated, open_end))
        self.gaps = highest - lowest + 1 - numbers if numbers else 0
        self.cost, self.edits = cheapest_edits(turns)


def _prepared(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation in one partition, in order: a mark, its outline, its texts."""
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"), F.lit(False).alias("named"),
    )
    if conversations is not None:
        only = [F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(True).alias("named")]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *only))
    dealt = rows.repartition(int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")), "conv_id")
    same = Window.partitionBy("conv_id", "named", "role", "text").orderBy("turn")
    shown = F.rtrim("text", F.lit(SPACES))
    marked = dealt.select(
        "*",
        (shown == "").alias("blank"),
        (F.row_number().over(same) > 1).alias("repeated"),
        (~F.right(shown, F.lit(1)).isin(".", "!", "?")).alias("open_end"),
    )
    passes = F.when(F.col("named"), F.array(F.lit(0))).otherwise(F.array(F.lit(1), F.lit(2)))
    ordered = marked.withColumn("pass", F.explode(passes)).sortWithinPartitions("conv_id", "pass", "turn", "role", "text", "repeated")
    text = F.when(F.col("pass") == 2, F.col("text")).alias("text")
    return ordered.select("conv_id", "pass", "turn", "role", text, "blank", "repeated", "open_end")


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Outline | None, Iterator[tuple[str, str, str]]]]:
    """``(conv_id, outline, repaired turns)``; the turns must be read before the next conversation."""
    rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns], strict=True))
    for conv_id, conversation in groupby(rows, itemgetter(0)):
        outline = None
        for which, part in groupby(conversation, itemgetter(1)):
            if which == 1:
                outline = Outline(part)
            elif which == 2:
                yield conv_id, outline, edited(outline.edits, ((row[3], row[4]) for row in part))
        if outline is None:
            yield conv_id, None, iter(())


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, edit``: the conversations after their repair.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are taken by number, null first,
    and those of equal number by role and text; repaired ones are numbered from 0.
    ``edit`` is K (kept), R (other role) or I (inserted, with an empty text).  Blank
    turns and later copies of a turn are always deleted.  A null role or text counts
    as one space, so such a turn needs another role or is blank.  Turns without a
    ``conv_id`` form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, i, role, text, edit) for conv_id, _, kept in _repairs(batches) for i, (edit, role, text) in enumerate(kept))
        return _batches(rows, schema)

    return _prepared(turns, None).mapInArrow(repair, "conv_id long, turn long, role string, text string, edit string")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and edits of its repair, and a checksum.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault (no visible character; role and text as before; no
    closing mark at the end); ``illegal`` counts neighbors whose roles may not follow
    each other.  ``audit`` has the edits' initials, with D for deleted turns.
    ``repaired_sha256`` is taken over the repaired ``role:text``, joined by line breaks.

    ``conversations`` may name (by ``conv_id``) conversations that must have a row even if
    they have no turn.  Otherwise see ``repaired_turns``.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in counts], ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(conv_id: int | None, outline: Outline | None, kept: Iterator[tuple[str, str, str]]) -> tuple:
        digest = hashlib.sha256()
        for i, (_, role, text) in enumerate(kept):
            digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        values = [getattr(outline, c) for c in counts] if outline else [0] * len(counts)
        return conv_id, *values, outline.edits if outline else "", digest.hexdigest()

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((report(*repair) for repair in _repairs(batches)), schema)

    columns = ["conv_id long", *[f"{c} long" for c in counts], "audit string", "repaired_sha256 string"]
    return _prepared(turns, conversations).mapInArrow(reports, ", ".join(columns))
