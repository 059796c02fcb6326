"""Conversation repair against trying all edits. All conversations here are made up."""

import hashlib
import itertools
import re

import pytest

from quarry.llm import conversation_repair as repair

LEGAL = re.compile("(s?(ua)+)?").fullmatch
SCHEMA = "conv_id long, turn long, role string, text string, text_ string"


def all_edits(turns, most_insertions=2):
    """(cost, letters, repaired turns) of every way to repair a few turns."""
    def ways(left, inserted):
        if left:
            turn, rest = left[0], left[1:]
            for cost, letters, made in ways(rest, inserted):
                yield cost + 2, "D" + letters, made
                if turn.fault not in ("blank", "duplicate"):
                    more = 5 * (turn.fault == "truncated")
                    yield cost + more, "K" + letters, [(turn.role, turn.text), *made]
                    for role in ("user", "assistant"):
                        yield cost + 1 + more, "R" + letters, [(role, turn.text), *made]
        else:
            yield 0, "", []
        if inserted < most_insertions:
            for cost, letters, made in ways(left, inserted + 1):
                for role in ("user", "assistant"):
                    yield cost + 5, "I" + letters, [(role, ""), *made]
    return ((c, e, m) for c, e, m in ways(turns, 0) if LEGAL("".join(r[:1] or "?" for r, _ in m)))


@pytest.mark.parametrize("insert_cost", [5, 1])
def test_cheapest_edits(monkeypatch, insert_cost):
    """All short conversations of sound, foreign and faulty turns; insertions pay off only when they are cheap."""
    monkeypatch.setitem(repair.COSTS, "I", insert_cost)
    kinds = [("user", None), ("assistant", None), ("system", None), ("tool", None), ("user", "blank"), ("assistant", "truncated")]
    short = [kind for n in range(4) for kind in itertools.product(kinds, repeat=n)]
    for kind in [*short, *(itertools.product(kinds[::3] + kinds[1:2], repeat=5) if insert_cost == 5 else ())]:
        turns = [repair.Turn(i, role, f"t{i}", fault) for i, (role, fault) in enumerate(kind)]
        found = list(repair.cheapest_edits(iter(turns)))
        made = [(e.role, e.text) for e, _ in found if e.edit != "D"]
        got = sum(c for _, c in found), "".join(e.edit for e, _ in found), made
        best = min((c - (5 - insert_cost) * e.count("I"), e, m) for c, e, m in all_edits(turns, 2 if len(turns) < 4 else 0))
        assert got == best, kind


def test_edits_come_before_the_conversation_ends():
    """Memory holds only the turns on which the survivors differ."""
    read = 0

    def turns():
        nonlocal read
        for read in range(100_000):
            yield repair.Turn(read, ("user", "assistant")[read % 2] if read % 97 else "tool", "text", None)

    ahead = max(read - n for n, _ in enumerate(repair.cheapest_edits(turns())))
    assert ahead < 100


def test_reports(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"), (2, 0, "user", "Hello."), (2, 0, "user", "Hello."), (2, 5, "assistant", "cut o"), (2, 6, "assistant", "Yes."),
        (3, None, None, None), (3, 1, "", "."), (None, 0, "user", "A?"), (None, 1, "user", "\tB. \n"), (4, 9, "system", "Only this."),
    ]
    table = spark.createDataFrame([(*r, "further column") for r in rows], SCHEMA).repartition(3)
    sha = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    found = {r[0]: tuple(r[1:]) for r in repair.describe_repairs(table).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.", "assistant:Hi!")),
        2: (4, 0, 1, 1, 2, 4, "KDDK", sha("user:Hello.", "assistant:Yes.")),
        3: (0, 1, 0, 0, 1, 4, "DD", sha()),
        None: (0, 0, 0, 0, 1, 1, "KR", sha("user:A?", "assistant:\tB. \n")),
        4: (0, 0, 0, 0, 0, 2, "D", sha()),
    }
    edits = repair.repair_conversations(table).where("conv_id = 2").orderBy("place").collect()
    assert [(r.edit, r.role, r.turn, r.fault) for r in edits] == [
        ("K", "user", 0, None), ("D", "user", 0, "duplicate"), ("D", "assistant", 5, "truncated"), ("K", "assistant", 6, None)]
    assert repair.describe_repairs(table.where("false")).count() == 0


def test_long_conversations(spark):
    """One conversation with all the rows, one very long text and many Arrow batches."""
    table = spark.range(60_000).selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(if(id = 7, repeat('word ', 2000000), string(id)), '.') as text")
    found = repair.describe_repairs(table).collect()
    assert [(r.gaps, r.cost, r.audit) for r in found] == [(0, 0, "K" * 60_000)]
