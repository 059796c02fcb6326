"""Repair the turn structure of conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Each turn may be kept, given the other role, or deleted, and empty
turns may be inserted.  Viterbi's algorithm finds the cheapest edits: for each point in
the required order of roles it keeps one survivor, the cheapest way to get there.  The
survivors' edits form a tree of back pointers.  Once all survivors share an edit, it
can't change any more and is handed out, so that memory holds only the turns on which
the survivors differ, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.shared import schema_with

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs, and what a truncated turn costs that isn't deleted.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: Where a conversation may stand, and where each role then leads.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
#: The most that it costs to go on from the first place as if from the second.
BRIDGES = {places: sum(COSTS[e] for e in edits) for places, edits in {
    (START, SYSTEM): "", (START, USER): "I", (START, ASSISTANT): "", (SYSTEM, START): "IID", (SYSTEM, USER): "I", (SYSTEM, ASSISTANT): "II",
    (USER, START): "ID", (USER, SYSTEM): "I", (USER, ASSISTANT): "I", (ASSISTANT, START): "D", (ASSISTANT, SYSTEM): "", (ASSISTANT, USER): "I",
}.items()}


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """An edit and what it leaves; ``was`` is the turn before it, None for inserted ones."""

    edit: str
    role: str
    text: str
    was: Turn | None


class _Node:
    """Edits up to and including one turn; ``after`` counts on which nodes it is kept."""

    __slots__ = ("before", "edits", "turn", "after")

    def __init__(self, before: _Node | None, edits: tuple[tuple[str, str], ...], turn: Turn | None):
        self.before, self.edits, self.turn, self.after = before, edits, turn, []
        if before:
            before.after.append(self)

    def release(self) -> None:
        """Forget this node, and those before it that nothing else needs."""
        node = self
        while node.before and not node.after:
            node.before.after.remove(node)
            node = node.before

    def made(self) -> Iterator[Edit]:
        for edit, role in self.edits:
            if edit == INSERT:
                yield Edit(edit, role, "", None)
            else:
                yield Edit(edit, role or self.turn.role, self.turn.text, self.turn)


def _insertions(place: int) -> Iterator[tuple[int, tuple[tuple[str, str], ...]]]:
    """Where up to two inserted turns lead, with the edits."""
    edits: tuple[tuple[str, str], ...] = ()
    yield place, edits
    for _ in range(2):
        role = "u" if "u" in NEXT[place] else "a"
        place, edits = NEXT[place][role], (*edits, (INSERT, ROLES[role]))
        yield place, edits


def _choices(place: int, initial: str, fault: str | None) -> list[tuple[int, int, str, tuple[tuple[str, str], ...]]]:
    """All ways past one turn: where they lead, their cost, letters and edits."""
    found = []
    for at, edits in _insertions(place):
        cost = COSTS[INSERT] * len(edits)
        ways = [(at, COSTS[DELETE], (DELETE, ""))]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            ways += [(to, COSTS[KEEP] + extra, (KEEP, "")) for role, to in NEXT[at].items() if role == initial]
            ways += [(to, COSTS[REROLE] + extra, (REROLE, ROLES[role])) for role, to in NEXT[at].items() if role in ROLES and role != initial]
        found += [(to, cost + more, "".join(e for e, _ in edits) + last[0], (*edits, last)) for to, more, last in ways]
    return found


def cheapest_edits(turns: Iterator[Turn]) -> Iterator[tuple[Edit, int]]:
    """The cheapest edits for one conversation in order, each with its cost.

    Of equally cheap ones, those come whose letters are first in ASCII order.  Survivors
    have passed the same turns, so none's letters begin another's.  Their order
    therefore stays as it is when letters are added, and is kept as a rank: comparing
    ranks and new letters compares all letters since the survivors parted.
    """
    root = _Node(None, (), None)
    survivors = {START: (0, 0, root)}  # by place: cost, rank, last node
    choices: dict = {}

    def cost_of(node: _Node) -> Iterator[tuple[Edit, int]]:
        for edit in node.made():
            truncated = edit.edit != DELETE and edit.was is not None and edit.was.fault == TRUNCATED
            yield edit, COSTS[edit.edit] + TRUNCATED_COST * truncated

    for turn in turns:
        best: dict[int, tuple] = {}
        for place, (cost, rank, node) in survivors.items():
            key = place, turn.role[:1], turn.fault
            if key not in choices:
                choices[key] = _choices(*key)
            for to, more, letters, edits in choices[key]:
                way = cost + more, rank, letters, edits, node
                if to not in best or way[:3] < best[to][:3]:
                    best[to] = way
        useful = {to: way for to, way in best.items()
                  if all(way[0] <= other[0] + BRIDGES[at, to] for at, other in best.items() if at != to)}
        ranks = {way[1:3]: n for n, way in enumerate(sorted(useful.values(), key=lambda way: way[1:3]))}
        old = [node for _, _, node in survivors.values()]
        survivors = {to: (way[0], ranks[way[1:3]], _Node(way[4], way[3], turn)) for to, way in useful.items()}
        for node in old:
            node.release()
        while len(root.after) == 1:  # all survivors share this edit
            root = root.after[0]
            root.before = None
            yield from cost_of(root)
    ends = [(cost + COSTS[INSERT] * len(edits), rank, "".join(e for e, _ in edits), edits, node)
            for place, (cost, rank, node) in survivors.items() for at, edits in _insertions(place) if at in COMPLETE]
    *_, edits, node = min(ends, key=lambda end: end[:3])
    path = [_Node(None, edits, None)]
    while node is not root:
        path.append(node)
        node = node.before
    for node in reversed(path):
        yield from cost_of(node)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Conversations of sorted rows, each with its turns, which have to be read first."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    row = next(rows, None)

    def turns(conversation) -> Iterator[Turn]:
        nonlocal row
        while row is not None and row[0] == conversation:
            yield Turn(*row[1:])
            row = next(rows, None)

    while row is not None:
        yield row[0], turns(row[0])


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most a thousand rows or about a million characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 1000 or size > 1_000_000:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conversation, turns in _conversations(batches):
        for n, (e, cost) in enumerate(cheapest_edits(turns)):
            was = e.was or Turn(None, None, None, None)
            yield conversation, n, e.edit, cost, e.role, e.text, was.turn, was.role, was.fault


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conversation, turns in _conversations(batches):
        count = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        lowest = last = None
        distinct = illegal = total = 0
        before, letters, digest, joint = None, [], hashlib.sha256(), b""
        for e, cost in cheapest_edits(turns):
            letters.append(e.edit)
            total += cost
            if e.was:
                if e.was.fault:
                    count[e.was.fault] += 1
                if e.was.turn is not None and e.was.turn != last:
                    lowest, last, distinct = e.was.turn if lowest is None else lowest, e.was.turn, distinct + 1
                illegal += before is not None and before + e.was.role[:1] not in ("su", "ua", "au")
                before = e.was.role[:1]
            if e.edit != DELETE:
                digest.update(joint + f"{e.role}:{e.text}".encode())
                joint = b"\n"
        gaps = last - lowest + 1 - distinct if distinct else 0
        yield conversation, gaps, *count.values(), illegal, total, "".join(letters), digest.hexdigest()


def fault_of(text: Column, earlier: Column) -> Column:
    """The first fault of a turn, given how many equal ones come earlier; null if none."""
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return (F.when(last == "", BLANK).when(earlier > 0, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED))


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns with their faults; each conversation in one partition, in order."""
    space = F.lit(" ")
    plain = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # One shuffle serves both sorts: a conversation's equal turns lie in its partition.
    return (plain.repartition("conv_id").withColumn("fault", fault_of(F.col("text"), F.row_number().over(equal) - 1))
            .sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").isNotNull()))


def _mapped(turns: DataFrame, rows, columns: str) -> DataFrame:
    schema = schema_with(turns.select("conv_id"), columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(rows(batches), to_arrow_schema(schema))

    return _in_order(turns).mapInArrow(run, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair conversations (conv_id, turn, role, text), one row each.

    Returns conv_id, place (from 0), edit (K keep, R give another role, D delete, I
    insert), cost, role and text after the edit, and the turn, old_role and fault
    (blank, duplicate, truncated or null) before it; the repaired conversation is all
    rows but the deleted ones.  A null role or text counts as one space.  Turns come
    in order of ``turn``, null first, equal ones by role and text.  Equal rows are
    duplicates after the first.  Further columns are left out.
    """
    return _mapped(turns, _edit_rows, "place long, edit string, cost long, role string, text string, turn long, old_role string, fault string")


def describe_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turn numbers, turns by first fault, pairs of
    neighbours that mustn't follow each other (illegal), the edits' cost, their letters
    (audit) and the SHA-256 of the repaired turns (``role:text``, joined by newlines).
    Rows are taken as in ``repair_conversations``."""
    return _mapped(turns, _reports, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                                    "repaired_sha256 string")
