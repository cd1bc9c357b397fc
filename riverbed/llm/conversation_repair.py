"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is a system message, if there was one, and then pairs of a user's and
an assistant's message. A Viterbi search finds the cheapest edits: keep a message (0), change
its role to user or assistant (2), delete it (3, a must for blank and repeated ones), or
insert an empty message (2). A message kept although it is cut off costs 1 more. Of equally
cheap edits, those win whose letters (D, I, K, R) come first in the alphabet.

The turns of a conversation pass through the search in order and are not collected. The ways
still open end in different states and form a tree. As soon as all of them share their first
edit, it is decided and leaves the tree, so only the stretch that is still open is held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.batches import by_bytes

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The state after one more user's or assistant's message.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: The edits that close a conversation from each state.
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: What it can cost at most to go on from the first state instead of the second, whatever follows.
DETOUR = {START: (0, 0, 2, 0), SYSTEM: (4, 0, 2, 4), USER: (5, 2, 0, 2), ASSISTANT: (3, 0, 2, 0)}
#: Characters that make up blank texts.
BLANKS = " \t\n\v\f\r"
#: Rows that leave a task at once.
BATCH_ROWS = 2000


class Turn(NamedTuple):
    """A message as found; ``fault`` is blank, duplicate, truncated or None."""

    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One edit (K, R, D or I), the message that it treats, and the role it leaves (None: deleted)."""

    letter: str
    found: Turn | None
    role: str | None


class Way:
    """A node of the tree of open ways: the edits that one message adds to those of its parent."""

    __slots__ = ("parent", "children", "edits", "state", "found")

    def __init__(self, parent: Way | None, edits: str, state: int, found: Turn | None):
        self.parent, self.edits, self.state, self.found = parent, edits, state, found
        self.children: list[Way] = []


@lru_cache(maxsize=4096)
def moves(initial: str, fault: str | None) -> tuple[tuple[int, int, int, str], ...]:
    """(state before, state after, cost, edits) for a message, the best edits of each pair of states.

    An insertion before a deletion is left out: the deletion may as well come first.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        options = [(before, DELETE, "D")]
        if fault not in ("blank", "duplicate"):
            more = CUT_OFF if fault == "truncated" else 0
            state, cost, inserted = before, more, ""
            for _ in range(3):
                options.append((NEXT[state], cost + REROLE, inserted + "R"))
                if initial == ("a" if NEXT[state] == ASSISTANT else "u"):
                    options.append((NEXT[state], cost, inserted + "K"))
                if initial == "s" and state == START:
                    options.append((SYSTEM, cost, inserted + "K"))
                state, cost, inserted = NEXT[state], cost + INSERT, inserted + "I"
        for after, cost, edits in options:
            best[before, after] = min(best.get((before, after), (cost, edits)), (cost, edits))
    return tuple((before, after, cost, edits) for (before, after), (cost, edits) in best.items())


def expanded(way: Way) -> Iterator[Edit]:
    """The edits of one node, with the roles that they leave."""
    state = way.state
    for letter in way.edits:
        if letter == "D":
            yield Edit("D", way.found, None)
        elif letter == "K":
            state = SYSTEM if way.found.role[:1] == "s" else NEXT[state]
            yield Edit("K", way.found, way.found.role)
        else:
            state = NEXT[state]
            yield Edit(letter, way.found if letter == "R" else None, ROLES[state])


def forget(way: Way) -> None:
    """Take a way that ends here out of the tree, with all that only it needed."""
    while way.parent is not None and not way.children:
        way.parent.children.remove(way)
        way = way.parent


def cheapest_edits(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The edits that repair a conversation, each given out as soon as it is certain.

    Of two ways over the same messages, neither one's letters start the other's, because both end
    with a message's own letter. Their order thus never changes, and a rank per open way compares
    whole tied ways in one step.
    """
    root = Way(None, "", START, None)
    open_ways = {START: (0, 0, root)}                        # state: cost, rank, end of the way
    for found in turns:
        best: dict[int, tuple[int, int, str, int]] = {}
        for before, after, cost, edits in moves(found.role[:1], found.fault):
            if before in open_ways:
                so_far, rank, _ = open_ways[before]
                choice = (so_far + cost, rank, edits, before)
                if after not in best or choice < best[after]:
                    best[after] = choice
        costs = {state: choice[0] for state, choice in best.items()}
        kept = sorted((choice[1:3], state) for state, choice in best.items()
                      if all(costs[state] <= cost + DETOUR[other][state] for other, cost in costs.items()))
        following = {}
        for rank, (_, state) in enumerate(kept):
            cost, _, edits, before = best[state]
            parent = open_ways[before][2]
            way = Way(parent, edits, before, found)
            parent.children.append(way)
            following[state] = (cost, rank, way)
        for _, _, way in open_ways.values():
            forget(way)
        open_ways = following
        while len(root.children) == 1:
            root = root.children[0]
            root.parent = None
            yield from expanded(root)
            root.found = None
    _, _, closing, state = min((cost + INSERT * len(CLOSING[state]), rank, CLOSING[state], state)
                               for state, (cost, rank, _) in open_ways.items())
    way, rest = open_ways[state][2], [Way(None, closing, state, None)]
    while way is not root:
        rest.append(way)
        way = way.parent
    for way in reversed(rest):
        yield from expanded(way)


def in_order(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """All messages by conversation and turn, with their faults; a row without a role only names its conversation.

    One shuffle: repeats are found within the conversations' own partitions.
    """
    text = F.coalesce("text", F.lit(" "))
    turns = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"))
    if ids is not None:
        named = ids.select("conv_id").distinct()
        turns = turns.unionByName(named, allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (F.when(end == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (turns.repartition("conv_id").withColumn("copy", F.row_number().over(same))
            .select("conv_id", "turn", "role", "text", fault.alias("fault"), "copy")
            .sortWithinPartitions("conv_id", "turn", "role", "text", "copy").drop("copy"))


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """(id, its messages one by one) for each conversation in a sorted partition."""
    rows = (row for batch in batches for part in by_bytes([batch], "text")
            for row in zip(*(column.to_pylist() for column in part.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Turn(*row[1:]) if row[4] != "duplicate" else Turn(row[1], row[2], "", row[4])
                        for row in own if row[2] is not None)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a bounded number of rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def repair(rows: DataFrame) -> DataFrame:
    """Every edit of every conversation: conv_id, step, letter, turn, fault, role, text.

    ``rows`` has conv_id, turn, role and text; further columns are ignored. The rows whose letter is not
    D are the repaired conversation in the order of ``step`` (from 1). Inserted messages have an empty
    text and no turn, deleted ones neither role nor text. A NULL role or text counts as one space,
    so such a text is blank. A role counts by its first letter (s, u or a); others have to change.
    Turns that are NULL come first, and messages of one turn are ordered by role and text. Rows with
    a NULL conv_id form one conversation. An empty table gives no rows.
    """
    kind = rows.schema["conv_id"].dataType
    ordered = in_order(rows, None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), ("step", pa.int64()), ("letter", pa.string()),
                            ("turn", pa.int64()), ("fault", pa.string()), ("role", pa.string()), ("text", pa.string())])

        def edited() -> Iterator[tuple]:
            for conv_id, turns in conversations(chain_first(first, batches)):
                for step, edit in enumerate(cheapest_edits(turns), 1):
                    turn, _, text, fault = edit.found or (None, None, "", None)
                    yield conv_id, step, edit.letter, turn, fault, edit.role, text if edit.role else None
        yield from in_batches(edited(), schema)

    return ordered.mapInArrow(run, f"conv_id {kind.simpleString()}, step long, letter string, turn long, fault string, "
                                   "role string, text string")


def chain_first(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


class Report:
    """What one conversation's messages and edits add up to, taken in one by one."""

    def __init__(self) -> None:
        self.turns, self.first, self.last = 0, None, None
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal, self.role = 0, None
        self.cost, self.letters = 0, bytearray()
        self.digest, self.empty = hashlib.sha256(), True

    def watch(self, turns: Iterable[Turn]) -> Iterator[Turn]:
        """Count what is wrong with the messages on their way to the search."""
        for found in turns:
            if found.turn is not None and found.turn != self.last:
                self.first = found.turn if self.first is None else self.first
                self.last, self.turns = found.turn, self.turns + 1
            if found.fault:
                self.faults[found.fault] += 1
            if self.role is not None and self.role + found.role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = found.role[:1]
            yield found

    def add(self, edit: Edit) -> None:
        self.letters += edit.letter.encode()
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit.letter]
        if edit.role is not None:
            if edit.found and edit.found.fault == "truncated":
                self.cost += CUT_OFF
            text = edit.found.text if edit.found else ""
            self.digest.update(f"{'' if self.empty else chr(10)}{edit.role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.letters.decode(), self.digest.hexdigest()


def repair_report(rows: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, a digest of the result.

    Columns: conv_id; gaps (turn numbers that are missing between the first and the last); blank, duplicate,
    truncated (messages by their first fault); illegal (neighbours whose roles can't follow each other); cost;
    audit (the edits' letters); repaired_sha256 (of the repaired ``role:text`` lines). ``ids`` may name
    further conversations, in a column conv_id. Those without messages have zeros and an empty audit.
    Input is treated as in ``repair``. The digest of one conversation can't be computed in parts, so
    a very long one streams through one task, where it is neither collected nor kept.
    """
    kind = rows.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type),
                            *((name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                            ("audit", pa.string()), ("repaired_sha256", pa.string())])

        def reported() -> Iterator[tuple]:
            for conv_id, turns in conversations(chain_first(first, batches)):
                report = Report()
                for edit in cheapest_edits(report.watch(turns)):
                    report.add(edit)
                yield conv_id, *report.row()
        yield from in_batches(reported(), schema)

    return in_order(rows, ids).mapInArrow(
        run, f"conv_id {kind.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, "
             "cost long, audit string, repaired_sha256 string")
