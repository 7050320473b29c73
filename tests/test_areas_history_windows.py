"""Area flows, route histories and sliding windows against plain versions."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

import pytest

from tests import plain_trips
from tripgrid import settings as S
from tripgrid.plans import analyses, areas, history
from tripgrid.plans import on_tables as OT
from tripgrid.sources.tables import read_areas, read_rides


def _holds(boundary, lon: float, lat: float) -> bool:
    points = [tuple(p) if p is not None else (None, None) for p in boundary or []]
    if len(points) < 3 or any(v is None or not math.isfinite(v) for p in points for v in p):
        return False
    odd = False
    for (x1, y1), (x2, y2) in zip(points, points[1:] + points[:1], strict=True):
        odd ^= min(y1, y2) <= lat < max(y1, y2) and x1 + (lat - y1) * (x2 - x1) / (y2 - y1) > lon
    return odd


def test_flows_of_whole_tables(spark, small):
    shapes = sorted((a.area_id, a.boundary) for a in read_areas(spark, small).collect())
    fares = defaultdict(list)
    for trip in read_rides(spark, small).collect():
        for analysis, month, _, _, _ in plain_trips.keyed(trip):
            if analysis == "routes":
                ends = [next((i for i, b in shapes if _holds(b, *(trip[c] for c in S.ENDS[e]))), None) for e in ("pickup", "dropoff")]
                fares[month, *ends].append(trip.fare_amount if plain_trips.fare_fits(trip, S.Rules()) else None)
    expected = {}
    for key, all_fares in fares.items():
        valid = [f for f in all_fares if f is not None]
        expected[key] = (len(all_fares), pytest.approx(median(valid)) if valid else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in OT.area_flows_job(spark, small).collect()}
    assert got == expected and len({a for key in got for a in key[1:]}) > 5


def test_areas_in_blocks_and_points_on_their_edges(spark, monkeypatch):
    # Made up: a square, one like it with a higher id, a bow tie, and boundaries that hold nothing.
    square = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]
    shapes = [(7, square), (3, [*square[::-1], square[-1]]), (9, [(0.0, 2.0), (2.0, 4.0), (2.0, 2.0), (0.0, 4.0)]), (1, None), (2, square[:2]), (0, [*square, (0.5, None)])]
    table = spark.createDataFrame([(i, str(i), b) for i, b in shapes], "area_id bigint, name string, boundary array<struct<lon: double, lat: double>>")
    points = [(x / 4, y / 4) for x in range(-1, 10) for y in range(-1, 18)]
    columns = [c for end in S.ENDS.values() for c in end]
    trips = spark.createDataFrame([(*a, *b) for a, b in zip(points, points[::-1], strict=True)], ", ".join(f"{c} double" for c in columns))
    for corners in (1, 200_000):
        monkeypatch.setattr(areas, "BLOCK_CORNERS", corners)
        for row in areas.with_areas(trips, table).collect():
            for found, (lon, lat) in ((row.from_area, row[:2]), (row.to_area, row[2:4])):
                assert found == min((i for i, b in shapes if _holds(b, lon, lat)), default=None), (lon, lat)
    assert areas.with_areas(trips, table.limit(0)).filter("from_area is not null").count() == 0


def test_route_history(spark, small, scratch):
    rides = read_rides(spark, small)
    counts, fares = Counter(), {}
    for trip in rides.collect():
        year = (trip.pickup_datetime or "")[:4]
        if year.isdigit():
            for analysis, month, _, route, fare in plain_trips.keyed(trip, S.Rules(year=year)):
                key = (route, int(year), month)
                counts[key] += analysis == "routes"
                if analysis == "expensive_routes":
                    fares[key] = max(fare, fares.get(key, fare))
    expected = {(*key, n, fares.get(key)) for key, n in counts.items() if n}
    assert {tuple(r) for r in history.route_history(rides).collect()} == expected
    best = [r.route for r in OT.top_routes(spark, small).collect()]
    assert {tuple(r) for r in OT.route_history_job(spark, small).collect()} == {r for r in expected if r[0] in best}
    history.write_history(history.route_history(rides), scratch)
    plan = history.look_up(spark, scratch, best)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(route" in plan or "PushedFilters: [Or" in plan


def test_every_window_of_a_year(spark, small):
    extra = [("x", 1.0, f"2013-{day} 10:00:00", -73.5, 40.5, -73.6, 40.6, 1) for day in ("01-01", "12-31", "12-25", "02-29", "04-31", "06-1x")]
    rides = read_rides(spark, small).unionByName(spark.createDataFrame(extra, S.TRIP_SCHEMA))
    daily = defaultdict(Counter)
    for trip in rides.collect():
        for analysis, _, kind, cell, _ in plain_trips.keyed(trip):
            text = trip.pickup_datetime[:10]
            if analysis == "locations" and text[8:].isdigit():
                try:
                    daily[date(2013, int(text[5:7]), int(text[8:])), kind][cell] += 1
                except ValueError:
                    pass
    expected = set()
    for first in (date(2013, 1, 1) + timedelta(n) for n in range(359)):
        for kind in (S.PICKUP, S.DROPOFF):
            total = sum((daily[first + timedelta(n), kind] for n in range(7)), Counter())
            best = sorted(total.items(), key=lambda item: (-item[1], item[0].encode()))[:5]
            expected |= {(first, kind, rank, cell, n) for rank, (cell, n) in enumerate(best, 1)}
    assert {tuple(r) for r in analyses.top_locations_by_window(rides).collect()} == expected
