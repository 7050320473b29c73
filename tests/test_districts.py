"""Nightlife districts against a comparison of all pairs of dropoffs."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from tests import plain_trips
from tripgrid import settings as S
from tripgrid.plans import districts
from tripgrid.plans import on_tables as OT
from tripgrid.sources.tables import read_rides

UNIT = 10**6


def _districts(points: list[tuple[int, int]], least: int = 5, share: int = 1000) -> Counter:
    def close(a, b):
        return abs(a[0] - b[0]) <= 500 and abs(a[1] - b[1]) <= 500

    counts = Counter(points)
    busy = {p for p in counts if (near := sum(n for q, n in counts.items() if close(p, q))) >= least and near * share >= len(points)}
    found = Counter()
    while busy:
        group, new = set(), {busy.pop()}
        while new:
            group |= new
            new = {q for q in busy if any(close(p, q) for p in new)}
            busy -= new
        xs, ys = zip(*group, strict=True)
        found[sum(counts[p] for p in group), min(xs) / UNIT, max(xs) / UNIT, min(ys) / UNIT, max(ys) / UNIT] += 1
    return found


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_districts_of_whole_tables(spark, medium):
    points = []
    for trip in read_rides(spark, medium).collect():
        if any(analysis == "nightlife" for analysis, *_ in plain_trips.keyed(trip)):
            points.append(tuple(int(Decimal(plain_trips.snap(trip[c], 6)) * UNIT) for c in S.ENDS["dropoff"]))
    expected = _districts(points)
    assert expected and _bag(OT.nightlife_districts_job(spark, medium)) == expected


@pytest.mark.parametrize("move", [0, 137, -499])
def test_grid_lines_split_nothing(spark, move):
    chance = random.Random(1)
    # Made up: a long chain at the very limit, a broken one, and loose crowds across cell borders.
    chain = [(i * 500, i * 250) for i in range(40) for _ in range(3)] + [(i * 501, -9000) for i in range(9) for _ in range(6)]
    crowds = [(chance.gauss(-40_000, 600), chance.gauss(cy, 600)) for cy in (0, 2500, 9000) for _ in range(60)]
    points = [(int(x) + move, int(y) - move) for x, y in chain + crowds]
    rows = [(Decimal(x) / UNIT, Decimal(y) / UNIT) for x, y in points]
    table = spark.createDataFrame(rows, "lon decimal(18,6), lat decimal(18,6)")
    assert _bag(districts.dense_groups(table)) == _districts(points)
    assert _bag(districts.dense_groups(table, share=10)) == _districts(points, share=10)
    assert districts.dense_groups(table.limit(0)).count() == 0
