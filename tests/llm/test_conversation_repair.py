"""Conversation repair against a search through all edit sequences, on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tripgrid.llm import conversation_repair
from tripgrid.llm.conversation_repair import Turn

_NAMES = {"u": "user", "a": "assistant"}


def _search(turns: list[Turn]) -> tuple[int, str, list[tuple[str, str]]]:
    """The first repair found when trying edits in order of (cost, initials)."""
    waiting, tried = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, at, roles, repaired = heapq.heappop(waiting)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, repaired
        # What may follow depends on the last role, and on whether it is the first one.
        state = (at, roles[-1:], roles == "s")
        if state in tried or not re.fullmatch("s?(ua)*u?", roles):
            continue
        tried.add(state)
        following = [(2, "I", at, r, name, "") for r, name in _NAMES.items()]
        if at < len(turns):
            _, role, text, fault = turns[at]
            following.append((3, "D", at + 1, "", None, None))
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                following += [(2 + extra, "R", at + 1, r, name, text) for r, name in _NAMES.items()]
                following += [(extra, "K", at + 1, role[0], role, text)] if role else []
        for more, initial, place, r, role, text in following:
            heapq.heappush(waiting, (cost + more, audit + initial, place, roles + r, repaired + [(role, text)] * (role is not None)))


def test_repairs_are_the_cheapest():
    chance = random.Random(3)
    for _ in range(1500):
        turns = [
            Turn(i, chance.choice(["system", "user", "assistant", "user", "assistant", " ", ""]), str(i), chance.choice([None] * 5 + ["blank", "duplicate", "truncated"]))
            for i in range(chance.randrange(8))
        ]
        edits = list(conversation_repair.repair(turns))
        left = [(e.role, e.text) for e in edits if e.initial != "D"]
        assert (sum(e.cost for e in edits), "".join(e.initial for e in edits), left) == _search(turns), turns


def test_edits_leave_the_parser_early():
    read = []

    def endless():
        for i in range(10**9):
            read.append(i)
            yield Turn(i, ("user", "assistant")[i % 2] if i % 97 else "system", str(i), None)

    edits = conversation_repair.repair(endless())
    for n in range(5000):
        next(edits)
        assert len(read) < n + 50


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 5, "user", "no end"), (1, 6, "assistant", "Good!"),
        (2, None, "user", " \n"), (2, None, None, "x."),
        (None, 3, "system", "Be kind."), (None, 4, "user", "So."), (None, 5, "assistant", "So be it."),
        (3, 2, "assistant", None),
    ]
    return spark.createDataFrame([(*r, True) for r in rows], "conv_id bigint, turn bigint, role string, text string, real boolean").repartition(3)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_and_repaired_turns(turns, spark):
    named = spark.createDataFrame([(1,), (9,), (9,)], "conv_id bigint")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_report(turns, named).collect()}
    assert got == {
        1: (3, 0, 1, 1, 1, 4, "KKDKK", _sha("user:Hello.\nassistant:Yes?\nuser:no end\nassistant:Good!")),
        2: (0, 1, 0, 0, 1, 6, "DD", _sha("")),
        None: (0, 0, 0, 0, 0, 0, "KKK", _sha("system:Be kind.\nuser:So.\nassistant:So be it.")),
        3: (0, 1, 0, 0, 0, 3, "D", _sha("")),
        9: (0, 0, 0, 0, 0, 0, "", _sha("")),
    }
    left = conversation_repair.repaired_turns(turns).where("conv_id = 1").orderBy("place").collect()
    assert [(r.place, r.edit, r.role) for r in left] == [(0, "K", "user"), (1, "K", "assistant"), (2, "K", "user"), (3, "K", "assistant")]


def test_an_empty_table(turns):
    assert conversation_repair.repair_report(turns.limit(0)).count() == conversation_repair.repaired_turns(turns.limit(0)).count() == 0
