"""Corrected trip tables and rankings against a plain replay of the changes."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime

import pytest

from tests import plain_trips
from tripgrid import settings as S
from tripgrid.plans import corrections
from tripgrid.plans import on_tables as OT
from tripgrid.sources.tables import read_rides, read_trip_changes
from tripgrid.streaming import corrected
from tripgrid.streaming.incremental import run_to_end


def _corrected(trips: list, changes: list) -> list[tuple]:
    """The trips after the changes, one key at a time."""
    last = {}
    for c in changes:
        if c.key is not None and (c.action or "").lower() in ("put", "withdraw"):
            place = (c.arrived_at or datetime.min, c.change_id)
            if c.key not in last or place > last[c.key][0]:
                last[c.key] = (place, c)
    put = [tuple(c[name] for name in S.TRIP_COLUMNS) for _, c in last.values() if c.action.lower() == "put"]
    return [tuple(t) for t in trips if t.key not in last] + put


def _named(rows: list[tuple]) -> list[dict]:
    return [dict(zip(S.TRIP_COLUMNS, row, strict=True)) for row in rows]


def _bag(rows) -> Counter:
    return Counter(repr(tuple(r)) for r in rows)


def test_corrected_table(spark, small):
    trips, changes = read_rides(spark, small), read_trip_changes(spark, small)
    table = OT.trip_corrections_job(spark, small)
    assert _bag(table.collect()) == _bag(_corrected(trips.collect(), changes.collect()))
    assert _bag(corrections.apply_changes(table, changes).collect()) == _bag(table.collect())


def test_corrected_rankings_of_whole_tables(spark, small):
    expected = plain_trips.rankings(_named(_corrected(read_rides(spark, small).collect(), read_trip_changes(spark, small).collect())))
    assert {tuple(r) for r in OT.stream_corrected_rankings(spark, small).collect()} == expected


# Made up: few places and fares, so that counts tie, fall to nothing and rise again.
_CHANCE = random.Random(11)
PLACES = [(-73.9 - i / 1000, 40.7 + i / 1000) for i in range(7)]


def _trip(key: str) -> tuple:
    (a, b), (c, d) = _CHANCE.choices(PLACES, weights=[9, 8, 7, 5, 3, 2, 1], k=2)
    return key, float(_CHANCE.choice([5, 10, 20, 30, 2001])), f"2013-0{_CHANCE.randint(1, 9)}-01 2{_CHANCE.randint(0, 3)}:00:00", a, b, c, d, 1


@pytest.mark.parametrize("reserve", [2, 6, 500])
def test_every_batch_equals_a_recount(spark, scratch, monkeypatch, reserve):
    monkeypatch.setattr(corrected, "RESERVE", reserve)
    trips = [_trip(f"t{i % 70}") for i in range(90)]
    changes = []
    for number in range(120):
        key = _CHANCE.choice([f"t{_CHANCE.randrange(90)}"] * 20 + [None])
        action = _CHANCE.choice(["put", "withdraw", "Withdraw", "withdraw", " put", None])
        arrived = _CHANCE.choice([None, *(datetime(2015, 7, 1, 0, m) for m in range(20))])
        changes.append((number, arrived, action, *((key, *_trip("")[1:]) if (action or "").lower() == "put" else (key, *[None] * 7))))
    table, out, seen = spark.createDataFrame(trips, S.TRIP_SCHEMA), f"{scratch}/out", []
    # The third delivery repeats the first one.
    for batch in (changes[:50], changes[50:90], changes[:50], changes[90:]):
        spark.createDataFrame(batch, S.CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/changes")
        seen += batch
        stream = corrected.read_change_stream(spark, f"{scratch}/changes", max_files_per_trigger=1)
        run_to_end(corrected.start_corrected_rankings(table, stream, out, f"{out}/_checkpoint", k=2))
        after = _corrected(table.collect(), spark.createDataFrame(seen, S.CHANGE_SCHEMA).collect())
        assert {tuple(r) for r in corrected.read_corrected_rankings(spark, out).collect()} == plain_trips.rankings(_named(after), k=2)
    invalid = [c for c in seen if c[3] is None or (c[2] or "").lower() not in ("put", "withdraw")]
    assert _bag(spark.read.schema(S.CHANGE_SCHEMA).parquet(f"{out}/quarantine").select(*S.CHANGE_SCHEMA.names).collect()) == _bag(invalid)
