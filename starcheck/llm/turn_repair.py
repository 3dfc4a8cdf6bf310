"""Repair the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take turns,
and the assistant has the last word.  Turns are kept, given another role or deleted, and
empty turns are inserted.  Blank and repeated turns must go, and a truncated turn that
stays costs extra.

Turns arrive sorted by conversation and turn, and one pass carries the state of a dynamic
programme along, whatever batch they come in.  For each role that the conversation may
have reached, it knows the cheapest edits so far.  These soon agree on all but the last
turns, so edits are passed on long before a giant conversation ends.  Where they don't
agree for long, turns and backpointers (four bytes a turn) wait in compressed blocks.

Null roles and texts count as one space.  Turns without a number come first; turns of
equal number follow the order of role and text.  Roles go by their first letter.  Turns
without a conversation form one of their own.  An empty table gives an empty result;
further columns are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
COSTS = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}
# Turns after which agreement is looked for, and turns in a compressed block.
LOOK, BLOCK = 256, 4096

# The digest of a conversation without turns.
EMPTY_DIGEST = hashlib.sha256().hexdigest()

# What the output so far ends with: nothing yet, a system, a user or an assistant turn.
NONE, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
EDITS = ("D", "K", "R", "IK", "IR")
CLOSING = {NONE: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}

REPAIRED = "conv_id long, place long, edit string, role string, text string, turn long, fault string, illegal boolean"
SUMMARY = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    audit string, repaired_sha256 string"""


def filler(state: int) -> str:
    """The role of a turn inserted after this state."""
    return "assistant" if state == USER else "user"


@cache
def moves(initial: str, fault: str | None) -> list[tuple[int, int, str, int]]:
    """All edits of a turn: state before, state after, edit and cost."""
    found = [(state, state, "D", DELETE) for state in range(4)]
    if fault in ("blank", "duplicate"):
        return found
    extra = TRUNCATED if fault == "truncated" else 0
    options = [(x, "R", RELABEL + extra) for x in "ua" if x != initial] + [(initial, "K", extra)]
    for state in range(4):
        between = NEXT[state, filler(state)[0]]
        for x, edit, cost in options:
            if (state, x) in NEXT:
                found.append((state, NEXT[state, x], edit, cost))
            elif (between, x) in NEXT:
                found.append((state, NEXT[between, x], "I" + edit, cost + INSERT))
    return found


class Waiting:
    """Turns of a conversation whose edits are not settled, with their backpointers."""

    def __init__(self):
        self.packed, self.turns, self.back = [], [], []

    def __len__(self) -> int:
        return BLOCK * len(self.packed) + len(self.turns)

    def add(self, turn: tuple, back: bytes) -> None:
        self.turns.append(turn)
        self.back.append(back)
        if len(self.turns) == BLOCK:
            self.packed.append((zlib.compress(pickle.dumps(self.turns), 1), zlib.compress(b"".join(self.back), 1)))
            self.turns, self.back = [], []

    def backwards(self) -> Iterator[bytes]:
        """Backpointers of each turn, the last turn first."""
        yield from reversed(self.back)
        for _, block in reversed(self.packed):
            block = zlib.decompress(block)
            yield from (block[at : at + 4] for at in range(len(block) - 4, -1, -4))

    def take(self) -> Iterator[tuple]:
        """All turns, the first one first."""
        for block, _ in self.packed:
            yield from pickle.loads(zlib.decompress(block))
        yield from self.turns


class Repair:
    """The cheapest edits of one conversation, turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.place = conv_id, 0
        self.cost, self.rank = {NONE: 0}, {NONE: 0}
        self.start, self.waiting, self.look = NONE, Waiting(), LOOK
        self.before: tuple | None = None

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple]:
        """Take the next turn; gives the edits that are settled by it."""
        end = text.rstrip(SPACE)
        fault = "blank" if not end else "duplicate" if repeated else None if end[-1] in ".!?" else "truncated"
        illegal = self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        best: dict[int, tuple] = {}
        for state, after, edit, cost in moves(role[:1], fault):
            if state in self.cost:
                # Of equally cheap edits the first in ASCII order wins; ``rank`` orders those up to here.
                option = (self.cost[state] + cost, self.rank[state], edit, state)
                if after not in best or option < best[after]:
                    best[after] = option
        order = sorted(best, key=lambda state: best[state][1:3])
        self.cost, self.rank = {s: best[s][0] for s in best}, {s: k for k, s in enumerate(order)}
        back = bytes(best[s][3] | EDITS.index(best[s][2]) << 2 if s in best else 255 for s in range(4))
        self.waiting.add((turn, role, text, fault, illegal), back)
        if len(self.waiting) >= self.look:
            yield from self.settle()
            self.look = max(LOOK, 2 * len(self.waiting))

    def settle(self) -> Iterator[tuple]:
        """Edits up to the last turn after which all cheapest paths are in one state."""
        states, left = set(self.cost), len(self.waiting)
        for back in self.waiting.backwards():
            if len(states) == 1:
                break
            states = {back[s] & 3 for s in states}
            left -= 1
        if left and len(states) == 1:
            yield from self.edits(states.pop(), left)

    def edits(self, state: int, n: int) -> Iterator[tuple]:
        """The edits of the first n waiting turns that end in ``state``; the others go on waiting."""
        codes, last, waiting, skip = bytearray(), state, self.waiting, len(self.waiting) - n
        for k, back in enumerate(waiting.backwards()):
            if k >= skip:
                codes.append(back[state])
                state = back[state] & 3
        rest = list(islice(waiting.backwards(), skip))[::-1]
        self.waiting, state = Waiting(), self.start
        for k, item in enumerate(waiting.take()):
            if k >= n:
                self.waiting.add(item, rest[k - n])
                continue
            turn, role, text, fault, illegal = item
            edit = EDITS[codes[n - 1 - k] >> 2]
            if edit[0] == "I":
                yield self.row("I", filler(state), "")
                state = NEXT[state, filler(state)[0]]
            if edit[-1] == "R":
                role = filler(state)
            if edit != "D":
                state = NEXT[state, role[0]]
            yield self.row(edit[-1], role, text, turn, fault, illegal)
        self.start = last

    def row(self, edit: str, role: str, text: str, turn: int | None = None, fault: str | None = None, illegal: bool = False) -> tuple:
        self.place += 1
        return self.conv_id, self.place, edit, role, text, turn, fault, illegal

    def close(self) -> Iterator[tuple]:
        """The remaining edits, at the end of the conversation."""
        ends = [(self.cost[s] + INSERT * len(CLOSING[s]), self.rank[s], s) for s in self.cost]
        state = min(ends)[2]
        yield from self.edits(state, len(self.waiting))
        for _ in CLOSING[state]:
            yield self.row("I", filler(state), "")
            state = NEXT[state, filler(state)[0]]


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(x) for x in row if isinstance(x, str))
        if len(held) == BLOCK or size > 1 << 24:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types, strict=True)], schema=schema)


def _schema(ddl: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    return pa.schema([(name, types[kind]) for name, kind in (field.split() for field in ddl.split(","))])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def repaired(conversations: DataFrame) -> DataFrame:
    """The edits of all conversations, for turns of conv_id, turn, role and text.

    Returns a row for each edit, with its ``place`` in the conversation: K (kept), R (new
    role), D (deleted) or I (inserted), the role and text after it, and for given turns
    their number, their first fault (blank, duplicate or truncated) and whether their role
    may not follow the one before.  Rows stand in order within each partition.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits() -> Iterator[tuple]:
            own = None
            for conv_id, turn, role, text, repeated in _rows(batches):
                if own is None or own.conv_id != conv_id:
                    if own:
                        yield from own.close()
                    own = Repair(conv_id)
                yield from own.add(turn, role, text, repeated)
            if own:
                yield from own.close()

        yield from _batches(edits(), _schema(REPAIRED))

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")),
    )
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = turns.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    # Of equal turns the first one stays.
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated").mapInArrow(read, REPAIRED)


class Summary:
    """Figures of one conversation's edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.first, self.last, self.distinct = conv_id, None, None, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.cost, self.audit, self.digest, self.separator = 0, 0, [], hashlib.sha256(), ""

    def add(self, edit: str, role: str, text: str, turn: int | None, fault: str | None, illegal: bool) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if fault:
            self.faults[fault] += 1
        self.illegal += illegal
        self.cost += COSTS[edit]
        self.audit.append(edit)
        if edit != "D":
            self.cost += TRUNCATED if fault == "truncated" else 0
            self.digest.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def summaries(edits: DataFrame) -> DataFrame:
    """One row for each conversation in a result of ``repaired``, which must be passed on as it is.

    Counts gaps between turn numbers, faults and illegal successions, and gives the cost,
    the edits as a string and a digest of the repaired turns, ``role:text`` line by line.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations() -> Iterator[tuple]:
            own = None
            for conv_id, place, *edit in _rows(batches):
                if place == 1:
                    if own:
                        yield own.row()
                    own = Summary(conv_id)
                own.add(*edit)
            if own:
                yield own.row()

        yield from _batches(conversations(), _schema(SUMMARY))

    return edits.mapInArrow(read, SUMMARY)
