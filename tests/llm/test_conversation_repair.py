"""Repair of made-up conversations against a search of all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest

from riverbed.llm import conversation_repair
from riverbed.llm.conversation_repair import Turn, cheapest_edits

GO_ON = {"": "us", "s": "u", "u": "a", "a": "u"}


def slow_repair(turns):
    """(cost, letters) of the best edits, found from the end with every insertion allowed anywhere."""
    @cache
    def best(at, last, inserted):
        found = []
        if at == len(turns) and last in ("", "a"):
            found.append((0, ""))
        steps = []
        if inserted < 3:
            steps += [(2, "I", at, role, inserted + 1) for role in GO_ON[last] if role != "s"]
        if at < len(turns):
            initial, fault = turns[at].role[:1], turns[at].fault
            steps.append((3, "D", at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                steps += [(2 + more, "R", at + 1, role, 0) for role in GO_ON[last] if role != "s"]
                if initial and initial in GO_ON[last]:
                    steps.append((0 + more, "K", at + 1, initial, 0))
        for cost, letter, then, role, count in steps:
            rest = best(then, role, count)
            if rest:
                found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=None)
    return best(0, "", 0)


def test_edits_equal_a_search_of_all_edits():
    draw = random.Random(1)
    for size in [*range(9)] * 60 + [60] * 20:
        roles = draw.choice([["user", "assistant"], ["system", "user", "assistant", "tool", ""], ["tool"], ["system", "user"]])
        faults = draw.choice([[None], [None, None, "truncated", "blank"], ["duplicate", None, "truncated"], ["duplicate"]])
        turns = [Turn(i, draw.choice(roles), f"{i}", draw.choice(faults)) for i in range(size)]
        edits = list(cheapest_edits(turns))
        letters = "".join(e.letter for e in edits)
        cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e.letter] + (e.letter in "KR" and e.found.fault == "truncated")
                   for e in edits)
        assert (cost, letters) == slow_repair(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(e.role[0] for e in edits if e.role))
        assert [e.found for e in edits if e.found] == turns


def test_edits_are_given_out_while_a_long_conversation_goes_on():
    taken = 0

    def endless():
        nonlocal taken
        for taken in range(10 ** 5):
            fault = "truncated" if taken % 7 == 0 else "duplicate" if taken % 11 == 0 else None
            yield Turn(taken, ("user", "assistant", "user", "tool", "system")[taken % 5], "text", fault)
    edits, behind = cheapest_edits(endless()), 0
    for edit in edits:
        if edit.found:
            behind = max(behind, taken - edit.found.turn)
    assert behind < 30


ROWS = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, fault STRING, copy STRING"


def expected(rows):
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    seen, turns = set(), []
    for turn, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        fault = ("blank" if not end else "duplicate" if (role, text) in seen
                 else None if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
        turns.append(Turn(turn, role, text, fault))
    cost, letters = slow_repair(turns)
    numbers = [t.turn for t in turns if t.turn is not None]
    lines, at, last = [], 0, ""
    for letter in letters:
        found = None if letter == "I" else turns[at]
        at += found is not None
        if letter != "D":
            role = found.role if letter == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{found.text if found else ''}")
            last = role[0]
    pairs = [a.role[:1] + b.role[:1] for a, b in zip(turns, turns[1:])]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(sum(t.fault == f for t in turns) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


def test_reports_and_repaired_messages(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "BATCH_ROWS", 3)
    draw = random.Random(4)
    texts = ["Yes.", "No!\n", "and then", "", None, " \t", "long " * 30000, "Why?\x0b", "ß 😀."]
    talks = {i: [(draw.choice([None, *range(9)]), draw.choice(["system", "user", "assistant", None, "tool"]), draw.choice(texts))
                 for _ in range(draw.randrange(1, 9))] for i in range(40)}
    talks[None] = [(1, "user", "Made up for this test."), (1, "user", "Made up for this test.")]
    rows = spark.createDataFrame([(i, *row, "own", "own") for i, own in talks.items() for row in own], ROWS).repartition(5)
    ids = spark.createDataFrame([(i,) for i in [*talks, 99, 99]], "conv_id BIGINT")
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.repair_report(rows, ids).collect()}
    assert set(got) == {*talks, 99} and got[99] == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    steps = conversation_repair.repair(rows).orderBy("conv_id", "step").collect()
    for i, own in talks.items():
        report, lines = expected(own)
        assert got[i] == report
        assert [f"{r['role']}:{r['text']}" for r in steps if r["conv_id"] == i and r["letter"] != "D"] == lines
    assert conversation_repair.repair(rows.limit(0)).count() == 0
    assert conversation_repair.repair_report(rows.limit(0)).count() == 0


def test_conversations_are_shuffled_once(spark):
    rows = spark.createDataFrame([], ROWS)
    plan = conversation_repair.repair_report(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("role", ["system", "user", "assistant"])
def test_a_single_message(role):
    letters = "".join(e.letter for e in cheapest_edits([Turn(0, role, "Hello.", None)]))
    assert letters == {"system": "D", "user": "KI", "assistant": "IK"}[role]
