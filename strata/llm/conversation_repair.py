"""Repair of damaged conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word.  Every turn is kept (free), given
the role that is due (3) or deleted (4); a missing turn is inserted empty (3).
Blank and repeated turns have to go, and a cut-off turn that stays costs 3 more.

Turns are dealt by conversation and sorted, then pass through each task as a
stream.  All that the choice of edits needs from earlier turns is the cheapest
way to each of four states, so it is carried from batch to batch.  How a state
was reached is noted in two bytes a turn.  These notes and the texts of a
conversation wait for its end in memory, and on disk once they are large.
"""

from __future__ import annotations

import hashlib
import os
import pickle
from collections.abc import Iterator
from functools import lru_cache
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EMPTY, SYSTEM, USER, ASSISTANT = range(4)  # what the repaired conversation ends with
TURN_DUE = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
FOLLOWS = {
    ("s", EMPTY): SYSTEM,
    ("u", EMPTY): USER,
    ("u", SYSTEM): USER,
    ("u", ASSISTANT): USER,
    ("a", USER): ASSISTANT,
}
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

GAPS = " \t\n\v\f\r"
IN_MEMORY = 8 << 20  # bytes of one conversation's texts, or notes, held in memory
BATCH_ROWS = 10_000
BATCH_CHARS = 16 << 20

REPORT = {
    "gaps": "long",
    "blank": "long",
    "duplicate": "long",
    "truncated": "long",
    "illegal": "long",
    "cost": "long",
    "audit": "string",
    "repaired_sha256": "string",
}

# Per state: its cost above the cheapest state's and its place in the order of edit
# strings, or None where it can't be reached.
Front = tuple[tuple[int, int] | None, ...]
START: Front = ((0, 0), None, None, None)


def _edits(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of every edit of a turn."""
    yield "D", DELETE, state
    if fault in ("blank", "duplicate"):
        return
    more = CUT_OFF if fault else 0
    if (initial, state) in FOLLOWS:
        yield "K", more, FOLLOWS[initial, state]
    yield "R", REROLE + more, TURN_DUE[state]


@lru_cache(maxsize=None)
def advance(front: Front, initial: str, fault: str | None) -> tuple[Front, int, tuple]:
    """The front after one more turn, the cost all its states share, and how each was reached.

    Among equal costs the least edit string wins.  Edit strings of different
    states end with the same turn, so none begins with another, and their order
    never changes by what follows: comparing places and new letters is enough.
    There are few different fronts, hence the cache.
    """
    best: dict[int, tuple[int, int, str, int]] = {}
    for origin, entry in enumerate(front):
        if entry is None:
            continue
        cost, place = entry
        state = origin
        for inserted in range(3):
            for letter, price, end in _edits(state, initial, fault):
                way = (cost + INSERT * inserted + price, place, "I" * inserted + letter, origin)
                best[end] = min(best.get(end, way), way)
            state = TURN_DUE[state]
    least = min(way[0] for way in best.values())
    order = sorted(best, key=lambda end: best[end][1:3])
    after = tuple(
        (best[end][0] - least, order.index(end)) if end in best else None for end in range(4)
    )
    back = tuple((best[end][3], best[end][2]) if end in best else None for end in range(4))
    return after, least, back


def finish(front: Front) -> tuple[int, str, int]:
    """Cost, inserted turns and last state of the cheapest sound ending."""
    needed = {EMPTY: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
    cost, _, letters, state = min(
        (entry[0] + INSERT * len(needed[state]), entry[1], needed[state], state)
        for state, entry in enumerate(front)
        if entry is not None
    )
    return cost, letters, state


def _spool() -> SpooledTemporaryFile:
    """A file of this task alone, in memory while small, else where Spark itself spills."""
    local = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return SpooledTemporaryFile(IN_MEMORY, dir=local if os.path.isdir(local) else None)


class Conversation:
    """One conversation on its way through a task."""

    def __init__(self, steps: dict[tuple, int]) -> None:
        self.steps = steps  # number of every way back met so far in this task
        self.front = START
        self.notes, self.turns = _spool(), _spool()
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.cost = self.illegal = self.distinct = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        """Take the next turn."""
        words = text.rstrip(GAPS)
        fault = None
        if not words:
            fault = "blank"
        elif repeated:
            fault = "duplicate"
        elif words[-1] not in ".!?":
            fault = "truncated"
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.before is not None and self.before + initial not in SOUND_PAIRS:
            self.illegal += 1
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        self.front, cost, back = advance(self.front, initial, fault)
        self.cost += cost
        self.notes.write(self.steps.setdefault(back, len(self.steps)).to_bytes(2, "little"))
        pickle.dump((turn, role, text), self.turns)

    def _edit_string(self, state: int) -> bytearray:
        """The edits that led to ``state``, read back from the last turn to the first."""
        ways = list(self.steps)
        letters = bytearray()
        end = self.notes.tell()
        while end:
            start = max(0, end - IN_MEMORY)
            self.notes.seek(start)
            for step in np.frombuffer(self.notes.read(end - start), "<u2")[::-1].tolist():
                state, edit = ways[step][state]
                letters += edit[::-1].encode()
            end = start
        letters.reverse()
        return letters

    def close(self) -> Iterator[dict]:
        """The repaired turns, then the report."""
        cost, ending, state = finish(self.front)
        edits = self._edit_string(state) + ending.encode()
        self.turns.seek(0)
        digest = hashlib.sha256()
        position, state = 0, EMPTY
        for edit in map(chr, edits):
            turn, role, text = (None, "", "") if edit == "I" else pickle.load(self.turns)
            if edit == "D":
                continue
            if edit == "K":
                state = FOLLOWS[role[:1], state]
            else:
                state = TURN_DUE[state]
                role = ROLES[state]
            digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield {"position": position, "edit": edit, "turn": turn, "role": role, "text": text}
            position += 1
        self.notes.close()
        self.turns.close()
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        yield {
            "report": self.faults
            | {
                "gaps": gaps,
                "illegal": self.illegal,
                "cost": self.cost + cost,
                "audit": edits.decode(),
                "repaired_sha256": digest.hexdigest(),
            }
        }


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of one partition, which come one after the other."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    report = pa.struct([(name, kinds[kind]) for name, kind in REPORT.items()])
    columns = {"position": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.string()}
    columns |= {"text": pa.string(), "report": report}
    steps: dict[tuple, int] = {}
    key = conversation = None
    rows: list[dict] = []
    chars = 0

    def flush() -> pa.RecordBatch:
        nonlocal chars
        schema = pa.schema([("key", key_type), *columns.items()])
        batch = pa.RecordBatch.from_pylist(rows, schema)
        rows.clear()
        chars = 0
        return batch

    def take(done: Conversation) -> Iterator[pa.RecordBatch]:
        nonlocal chars
        for row in done.close():
            rows.append(row | {"key": key})
            chars += len(row.get("text", ""))
            if len(rows) >= BATCH_ROWS or chars >= BATCH_CHARS:
                yield flush()

    for batch in batches:
        key_type = batch.schema.field("key").type
        for owner, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if conversation is None or owner != key:
                if conversation is not None:
                    yield from take(conversation)
                key, conversation = owner, Conversation(steps)
            conversation.add(*turn)
    if conversation is not None:
        yield from take(conversation)
        yield flush()


def repair_conversations(
    df: DataFrame, conversation: str, turn: str, role: str, text: str
) -> DataFrame:
    """Repair every conversation of ``df``, whose rows are single turns.

    Turns are taken by ``turn`` (a whole number, NULLs first), ties by role and
    text.  A turn is blank if its text has no character but white space,
    repeated if role and text stood in an earlier turn, and cut off if its last
    character is none of ``.!?``; only the first of these faults counts.

    Returns one row per turn of the repaired conversations: ``conversation``
    under its own name, ``position`` (from 0), ``edit`` (K kept, R given another
    role, I inserted), ``turn`` (NULL for an inserted one), ``role`` and
    ``text``.  One more row of each conversation has only a ``report``: missing
    turn numbers (``gaps``), turns with each fault, neighbours whose roles can't
    follow each other (``illegal``), ``cost``, all edits in order including D for
    deleted turns (``audit``; of equally cheap ones the least in ASCII order), and
    the SHA-256 of the repaired ``role:text`` lines.

    A NULL role or text counts as empty.  Rows without a conversation id form
    one conversation.  An empty table gives no rows; other columns are ignored.
    """
    turns = df.select(
        F.col(conversation).alias("key"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"),
    ).repartition("key")
    # Finds repeated turns on disk if need be; the rows stay where the line above put them.
    same = Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    marked = turns.withColumn("repeated", F.row_number().over(same) > 1)
    in_order = marked.sortWithinPartitions(
        F.col("key"), F.col("turn").asc_nulls_first(), "role", "text"
    )
    kind = df.schema[conversation].dataType.simpleString()
    report = ", ".join(f"{name}: {kind_}" for name, kind_ in REPORT.items())
    repaired = in_order.mapInArrow(
        _repair,
        f"key {kind}, position long, edit string, turn long, role string, text string, "
        f"report struct<{report}>",
    )
    return repaired.withColumnRenamed("key", conversation)
