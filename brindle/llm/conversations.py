"""Repairing the turns of conversations at the least cost.

A whole conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant.  Turns that break this order are
deleted, given another role or completed by an empty turn, whichever is cheapest
over the whole conversation.

Each conversation's turns reach one task twice, sorted: first last to first and
without their texts, to find the cheapest way on from every turn, then first to last
to follow it.  Between the two only one byte per turn is kept, and that goes to
disk for very long conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAULTS = ["", "blank", "duplicate", "truncated"]
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, CHANGE_COST, TRUNCATED_COST = 4, 3, 3

# What has been written so far: nothing, a system turn, or up to a user's or an
# assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_INITIALS = "sua"
_ROLES = {USER: "user", ASSISTANT: "assistant"}
# The turn that a new or renamed one becomes.
_NEXT = (USER, USER, ASSISTANT, USER)
_AFTER_KEEP = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
_AT_END = (0, 2 * CHANGE_COST, CHANGE_COST, 0)
# Bytes of choices that stay in memory per conversation.
_IN_MEMORY = 1 << 20
WHITE = " \t\n\x0b\f\r"


@cache
def _step(initial: str, fault: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, int]:
    """The costs from a turn on, by what was written before it, given those after it.

    Returns them relative to the least one, that least cost, and the first edit for
    each state in two bits.  Of equally cheap edits the first in the alphabet wins."""
    options = []
    for state in range(4):
        extra = TRUNCATED_COST if FAULTS[fault] == "truncated" else 0
        found = {DELETE: DELETE_COST + after[state]}
        if FAULTS[fault] not in ("blank", "duplicate"):
            found[REROLE] = CHANGE_COST + extra + after[_NEXT[state]]
            if (initial, state) in _AFTER_KEEP:
                found[KEEP] = extra + after[_AFTER_KEEP[initial, state]]
        options.append(found)
    costs = [min(found.values()) for found in options]
    for _ in range(3):
        costs = [min(cost, CHANGE_COST + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    choices = 0
    for state, found in enumerate(options):
        found[INSERT] = CHANGE_COST + costs[_NEXT[state]]
        edit = min(e for e, cost in found.items() if cost == costs[state])
        choices |= "DIKR".index(edit) << 2 * state
    least = min(costs)
    return tuple(c - least for c in costs), least, choices


class _Conversation:
    """The state that is carried from turn to turn."""

    def __init__(self, name):
        self.name, self.costs, self.spent = name, _AT_END, 0
        self.choices = SpooledTemporaryFile(_IN_MEMORY)
        self.left, self.block, self.state = 0, b"", START
        self.faults, self.illegal, self.later = [0] * 4, 0, None
        self.turns, self.highest, self.lowest = 0, None, None

    def look_back(self, initial: str, fault: int, turn: int | None) -> None:
        """Take in the turn before those seen so far."""
        self.costs, least, choices = _step(initial, fault, self.costs)
        self.spent += least
        self.choices.write(bytes([choices]))
        self.left += 1
        self.faults[fault] += 1
        if self.later is not None and initial + self.later not in ("su", "ua", "au"):
            self.illegal += 1
        self.later = initial
        if turn is not None and turn != self.lowest:
            self.turns, self.lowest = self.turns + 1, turn
            self.highest = turn if self.highest is None else self.highest

    @property
    def cost(self) -> int:
        return self.spent + self.costs[START]

    @property
    def gaps(self) -> int:
        return self.highest - self.lowest + 1 - self.turns if self.turns else 0

    def _choice(self) -> int:
        """The choices at the next turn, which were written last."""
        if not self.block:
            start = max(0, self.left - _IN_MEMORY)
            self.choices.seek(start)
            self.block = bytearray(self.choices.read(self.left - start))
        self.left -= 1
        return self.block.pop()

    def go_on(self, role: str | None, text: str | None) -> Iterator[tuple[str, str | None, str | None]]:
        """Edits up to and including the next turn: each with the role and text it leaves."""
        choices = self._choice()
        while True:
            edit = "DIKR"[choices >> 2 * self.state & 3]
            if edit == DELETE:
                yield edit, None, None
                return
            if edit == KEEP:
                self.state = _AFTER_KEEP[role[0], self.state]
                yield edit, role, text
                return
            self.state = _NEXT[self.state]
            yield edit, _ROLES[self.state], text if edit == REROLE else ""
            if edit == REROLE:
                return

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """Edits behind the last turn."""
        self.choices.close()
        while self.state in (SYSTEM, USER):
            self.state = _NEXT[self.state]
            yield INSERT, _ROLES[self.state], ""


def _sorted_twice(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn twice: last to first without its text, then first to last."""
    rows = df.select(
        F.col(f"`{conversation}`").cast("long").alias("name"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.col(f"`{role}`").alias("role"), F.col(f"`{text}`").alias("text")).repartition("name")
    # Both windows and the last sort keep the partitions by conversation.
    in_order = Window.partitionBy("name").orderBy("turn", "role", "text", F.col("fault") == 2)
    alike = Window.partitionBy("name", "role", "text").orderBy("turn")
    ends = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE))
    fault = (F.when(ends == "", 1).when(F.row_number().over(alike) > 1, 2)
             .when(~F.substring(ends, -1, 1).isin(".", "!", "?"), 3).otherwise(0))
    ranked = rows.withColumn("fault", fault).withColumn("place", F.row_number().over(in_order).cast("long"))
    first_pass = F.struct(F.lit(False).alias("forward"), (-F.col("place")).alias("at"), F.lit(None).cast("string").alias("text"))
    second_pass = F.struct(F.lit(True).alias("forward"), F.col("place").alias("at"), "text")
    return (ranked.select("name", "turn", "role", "fault", F.explode(F.array(first_pass, second_pass)).alias("pass"))
            .select("name", "pass.forward", "pass.at", "turn", "role", "fault", "pass.text")
            .sortWithinPartitions("name", "forward", "at"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, Iterator | None]]:
    """Each conversation with its edits turn by turn, then once more with None."""
    now, forward = None, False
    for batch in batches:
        for name, onward, _, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now is None or (forward and not onward) or name != now.name:
                if now is not None:
                    yield now, now.finish()
                    yield now, None
                now = _Conversation(name)
            forward = onward
            if onward:
                yield now, now.go_on(role, text)
            else:
                initial = (role or " ")[0]
                now.look_back(initial if initial in _INITIALS else " ", fault, turn)
    if now is not None:
        yield now, now.finish()
        yield now, None


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repaired_turns(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns of the repaired conversations.

    Returns ``conversation``, ``place`` (from 0), ``edit`` (``K`` kept, ``R`` given another
    role, ``I`` inserted), ``role`` and ``text``.  ``repair_report`` says what counts as a
    fault and what edits cost.  Conversations left without a turn have no rows."""
    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def turns() -> Iterator[tuple]:
            place = 0
            for now, edits in _conversations(batches):
                for edit, new_role, new_text in edits or ():
                    if edit != DELETE:
                        yield now.name, place, edit, new_role, new_text
                        place += 1
                if edits is None:
                    place = 0

        return _in_batches(turns(), pa.schema([
            ("conversation", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]))

    return _sorted_twice(df, conversation, turn, role, text).mapInArrow(
        edited, "conversation long, place long, edit string, role string, text string")


def repair_report(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    A turn's first fault counts: ``blank`` (nothing but white space), ``duplicate`` (role
    and text came before) or ``truncated`` (doesn't end with ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbours whose roles don't follow each other, ``gaps`` the
    numbers missing between the lowest and highest turn.

    Keeping a turn is free.  Deleting it costs 4, which blank and repeated ones must be;
    another role costs 3, and so does an inserted empty turn.  A truncated turn that stays
    costs 3 more.  ``edits`` has a letter for each (``D``, ``I``, ``K``, ``R``), and of equally
    cheap repairs the first in the alphabet.  ``sha256`` is the digest of the repaired
    conversation, written as lines of ``role:text``.

    The conversation's name is an integer; rows where it is NULL form one of their own.
    Turns stand in order of their number, those without one first, equal ones by role
    and text.  A NULL role is an unknown one, a NULL text blank.  An empty table gives
    no rows."""
    schema = pa.schema([("conversation", pa.int64())] + [
        (c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [
        ("edits", pa.string()), ("sha256", pa.string())])

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            letters, digest, between = bytearray(), hashlib.sha256(), b""
            for now, edits in _conversations(batches):
                for edit, new_role, new_text in edits or ():
                    letters += edit.encode()
                    if edit != DELETE:
                        digest.update(between + f"{new_role}:{new_text}".encode())
                        between = b"\n"
                if edits is None:
                    yield now.name, now.gaps, *now.faults[1:], now.illegal, now.cost, letters.decode(), digest.hexdigest()
                    letters, digest, between = bytearray(), hashlib.sha256(), b""

        return _in_batches(reports(), schema, 256)

    return _sorted_twice(df, conversation, turn, role, text).mapInArrow(
        reported, ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema))
