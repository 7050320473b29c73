"""Cheapest repair of conversations whose turns are missing, repeated, empty or out of turn.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing at all.  The repair is a generalised LR parse over
that grammar: instead of failing on a turn that does not fit, the parser goes on
with every edit that makes it fit, so its stack becomes a graph.  Stacks with
equal tops have the same future and are merged, keeping the one with the least
(cost, audit), where the audit is the text of the edits' initials:

* ``K`` keeps a turn, at no cost;
* ``R`` gives it the role user or assistant;
* ``D`` deletes it, which blank and duplicate turns require;
* ``I`` inserts an empty user or assistant turn.

A truncated turn that is not deleted costs extra.  A conversation is read as a
stream: edits on which all remaining stacks agree are final and leave the parser
at once, so memory does not grow with the texts, only by a digest per different
turn, by which duplicates are known.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.frames import as_batch, on_batches, row_tuples

_SPACES = " \t\n\x0b\x0c\r"
_ENDS = ".!?"
_ROWS = 2_000

# The top of the stack after reading a role's initial on another top.  An
# assistant turn completes a pair, which joins the pairs below it.
_NEXT = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("system", "u"): "user",
    ("pairs", "u"): "user",
    ("user", "a"): "pairs",
}
_SOUND = ("start", "pairs")
_ROLES = {"u": "user", "a": "assistant"}
_FOLLOWS = {"su", "ua", "au"}

_REROLE, _DELETE, _INSERT, _TRUNCATED = 2, 3, 2, 1
# From any top, two insertions, one deletion and one more insertion lead to whatever another top can still
# become; a stack that costs more than that above the cheapest can't win any more.
_HOPELESS = 3 * _INSERT + _DELETE + _TRUNCATED


class Turn(NamedTuple):
    """A turn with its first fault: 'blank', 'duplicate', 'truncated' or none."""

    number: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    """One step of a repair; ``role`` and ``text`` are those of the repaired turn, None for a deleted one."""

    initial: str
    cost: int
    role: str | None
    text: str | None


class _Stack(NamedTuple):
    """What led to a top: its cost, and the edits that are not final yet with their initials."""

    cost: int
    audit: str
    edits: tuple[Edit, ...]

    def then(self, edit: Edit) -> _Stack:
        return _Stack(self.cost + edit.cost, self.audit + edit.initial, (*self.edits, edit))


def _add(tops: dict[str, _Stack], top: str, stack: _Stack) -> bool:
    """Put a stack under its top unless a better one is there."""
    better = top not in tops or stack[:2] < tops[top][:2]
    if better:
        tops[top] = stack
    return better


def _insert(tops: dict[str, _Stack]) -> dict[str, _Stack]:
    """The tops with those that inserted turns lead to."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        for initial, role in _ROLES.items():
            following = _NEXT.get((top, initial))
            if following and _add(tops, following, tops[top].then(Edit("I", _INSERT, role, ""))):
                waiting.append(following)
    return tops


def _read(tops: dict[str, _Stack], turn: Turn) -> dict[str, _Stack]:
    """The tops after one more turn."""
    after: dict[str, _Stack] = {}
    extra = _TRUNCATED if turn.fault == "truncated" else 0
    for top, stack in tops.items():
        _add(after, top, stack.then(Edit("D", _DELETE, None, None)))
        if turn.fault in (None, "truncated"):
            if kept := _NEXT.get((top, turn.role[:1])):
                _add(after, kept, stack.then(Edit("K", extra, turn.role, turn.text)))
            for initial, role in _ROLES.items():
                if given := _NEXT.get((top, initial)):
                    _add(after, given, stack.then(Edit("R", _REROLE + extra, role, turn.text)))
    return _insert(after)


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits that make a conversation sound, in order; of equally cheap ones those with the least initials."""
    tops = _insert({"start": _Stack(0, "", ())})
    for turn in turns:
        tops = _read(tops, turn)
        limit = min(stack.cost for stack in tops.values()) + _HOPELESS
        tops = {top: stack for top, stack in tops.items() if stack.cost <= limit}
        if final := len(os.path.commonprefix([stack.audit for stack in tops.values()])):
            yield from next(iter(tops.values())).edits[:final]
            tops = {top: _Stack(cost, audit[final:], edits[final:]) for top, (cost, audit, edits) in tops.items()}
    yield from min((tops[top] for top in _SOUND if top in tops), key=lambda stack: stack[:2]).edits


def _with_faults(rows: Iterable[tuple[int | None, str | None, str | None]]) -> Iterator[Turn]:
    seen = set()
    for number, role, text in rows:
        role, text = role or "", text or ""
        said, digest = text.rstrip(_SPACES), hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not said:
            fault = "blank"
        elif digest in seen:
            fault = "duplicate"
        else:
            fault = None if said[-1] in _ENDS else "truncated"
        seen.add(digest)
        yield Turn(number, role, text, fault)


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = pa.schema(
    [("conv_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _repaired_turns(conv_id: int | None, rows: Iterable[tuple]) -> Iterator[tuple]:
    kept = (edit for edit in repair(_with_faults(rows)) if edit.initial != "D")
    for place, edit in enumerate(kept):
        yield conv_id, place, edit.initial, edit.role, edit.text


def _counted(turns: Iterable[Turn], count: dict[str, int]) -> Iterator[Turn]:
    """The turns again; adds up on the way what is wrong with them."""
    before = None
    for turn in turns:
        if turn.fault:
            count[turn.fault] += 1
        if before:
            count["illegal"] += before.role[:1] + turn.role[:1] not in _FOLLOWS
            if None not in (before.number, turn.number):
                count["gaps"] += max(turn.number - before.number - 1, 0)
        before = turn
        yield turn


def _report(conv_id: int | None, rows: Iterable[tuple]) -> Iterator[tuple]:
    count, audit, digest, joint = dict.fromkeys(_COUNTS, 0), [], hashlib.sha256(), ""
    for edit in repair(_counted(_with_faults(rows), count)):
        audit.append(edit.initial)
        count["cost"] += edit.cost
        if edit.initial != "D":
            digest.update(f"{joint}{edit.role}:{edit.text}".encode())
            joint = "\n"
    yield conv_id, *count.values(), "".join(audit), digest.hexdigest()


def _by_conversation(
    turns: DataFrame, each: Callable[[int | None, Iterable[tuple]], Iterator[tuple]], schema: pa.Schema, ids: DataFrame | None = None
) -> DataFrame:
    """Run ``each`` over every conversation's (turn, role, text), a stream in order of the turns.

    ``ids`` names conversations that count even without a turn.
    """
    conv_id = F.col("conv_id").cast("bigint").alias("conv_id")
    rows = turns.select(conv_id, F.lit(True).alias("real"), F.col("turn").cast("bigint"), *(F.col(c).cast("string") for c in ("role", "text")))
    if ids is not None:
        named = ids.select(conv_id).distinct()
        rows = rows.unionByName(named.withColumn("real", F.lit(False)), allowMissingColumns=True)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in row_tuples(batch))
        results = (out for conv_id, own in groupby(every, key=itemgetter(0)) for out in each(conv_id, (row[2:] for row in own if row[1])))
        while some := list(islice(results, _ROWS)):
            yield as_batch(schema, some)

    return on_batches(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"), step, schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of all conversations after the cheapest repair, places from 0.

    ``turns`` has conv_id, turn, role and text; other columns are not looked at.
    Turns are read by number, null first, and those of one number by role and
    text.  A null role or text counts as empty, and an empty role fits nowhere.
    A null conv_id is a conversation like any other.  Conversations whose turns
    all go have no rows, so an empty table gives an empty one.
    """
    return _by_conversation(turns, _repaired_turns, _REPAIRED)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: what was wrong with it, and its cheapest repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns with that first fault, and ``illegal`` neighbours whose
    roles can't follow each other.  ``cost`` and ``audit`` are the repair's, and
    ``repaired_sha256`` is of its ``role:text`` joined by newlines.  Turns are
    read as in :func:`repaired_turns`.  Conversations named by the conv_id of
    ``conversations`` that have no turns get zeros and an empty repair.
    """
    return _by_conversation(turns, _report, _REPORT, conversations)
