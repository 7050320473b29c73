"""Anonymous routes, shared rides and fare predictions against plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import median

import pytest

from tests import plain_trips
from tripgrid import settings as S
from tripgrid.plans import anonymous, fares, shared_rides
from tripgrid.plans import on_tables as OT
from tripgrid.sources.tables import read_rides


def _route_trips(trips, years=(2013,)):
    return [t for t in trips for y in years if any(a == "routes" for a, *_ in plain_trips.keyed(t, S.Rules(year=y)))]


def _coarsened(trips, least: int = 10) -> Counter:
    left, out = _route_trips(trips), Counter()
    for places in (5, 4, 3, 2, 1):
        groups = defaultdict(list)
        for trip in left:
            groups[plain_trips.route(trip, places)].append(trip)
        left = []
        for route, own in groups.items():
            if len({t["key"] for t in own}) >= least:
                out[places, route, len(own)] += 1
            else:
                left += own
    return out + Counter({(0, None, len(left)): 1} if left else {})


def _clock(text: str) -> float | None:
    digits = [text[a:b] for a, b in ((0, 4), (5, 7), (8, 10), (11, 13), (14, 16), (17, 19))]
    try:
        return (datetime(*map(int, digits)) - datetime(1970, 1, 1)).total_seconds() if all(d.isascii() and d.isdigit() for d in digits) else None
    except ValueError:
        return None


def _partners(trips) -> dict[str, int]:
    rows = set()
    for t in _route_trips(trips, range(2009, 2016)):
        if (at := _clock(t["pickup_datetime"])) is not None:
            rows.add((at, t["key"], *(Decimal(plain_trips.snap(t[c], 6)) for c in plain_trips.ENDS)))
    ordered, found = sorted(rows), defaultdict(set)
    for i, one in enumerate(ordered):
        for other in ordered[i + 1 :]:
            if other[0] - one[0] > 600:
                break
            if one[1] != other[1] and all(abs(a - b) <= Decimal("0.002") for a, b in zip(one[2:], other[2:], strict=True)):
                found[one[1]].add(other[1])
                found[other[1]].add(one[1])
    return {key: len(keys) for key, keys in found.items()}


def _bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _trip(key, clock, *ends, fare=10.0):
    return (key, fare, clock, *map(float, ends), 1)


def test_whole_tables(spark, medium):
    trips = read_rides(spark, medium).collect()
    assert _bag(OT.anonymous_routes_job(spark, medium)) == _coarsened(trips)
    expected = _partners(trips)
    assert expected and _bag(OT.shared_rides_job(spark, medium)) == Counter(expected.items())


def test_repeated_and_far_away_trips(spark):
    chance = random.Random(3)
    # Made up: crowds at the very limits of time and place, keys with several trips, and failed fixes far off the map.
    rows = []
    for i in range(400):
        far = chance.choice([0, 0, 0, 2e12, 1e15, -3e40])
        place = [far + base + chance.choice([0, 0.001, 0.002, 0.002001, 0.004, 0.008]) for base in (-73.984, 40.752, -73.872, 40.768)]
        clock = f"2013-12-31 23:{chance.choice([10, 20, 30, 39]):02d}:{chance.choice(['00', '01', '60'])} UTC"
        rows.append(_trip(f"trip {i % 300}", clock, *place))
    rows += rows[:50] * 3 + [_trip("KEY", "2013-12-31 23:10:00", 1, 1, 1, 1), _trip("trip 0", "2013-13-01 23:10:00", 1, 1, 1, 1)]
    table = spark.createDataFrame(rows, S.TRIP_SCHEMA)
    trips = table.collect()
    assert _bag(shared_rides.possible_partners(table)) == Counter(_partners(trips).items())
    assert _bag(anonymous.anonymous_routes(table)) == _coarsened(trips)
    assert _bag(anonymous.anonymous_routes(table, least=3)) == _coarsened(trips, 3)
    for job in (shared_rides.possible_partners, anonymous.anonymous_routes):
        assert job(table.limit(0)).count() == 0


def test_both_sides_of_the_partner_search_are_shuffled_once(spark, medium):
    known = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = shared_rides.possible_partners(read_rides(spark, medium))
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", known)
    assert plan.count("ReusedExchange") == 1 and "ExistingRDD" not in plan


def test_predictions_beat_the_median(spark, medium):
    own, known = defaultdict(list), []
    for trip in read_rides(spark, medium).collect():
        for year in range(2009, 2016):
            rules = S.Rules(year=year)
            if any(analysis == "locations" for analysis, *_ in plain_trips.keyed(trip, rules)):
                if year == 2015:
                    own[trip.key].append(trip.fare_amount if plain_trips.fare_fits(trip, rules) else None)
                elif plain_trips.fare_fits(trip, rules):
                    known.append(trip.fare_amount)
    predicted = OT.fare_prediction_job(spark, medium).collect()
    assert Counter(p.key for p in predicted) == Counter({key: len(f) for key, f in own.items()})
    assert all(0 < p.predicted_fare < float("inf") for p in predicted)
    pairs = [(own[p.key][0], p.predicted_fare) for p in predicted if len(own[p.key]) == 1 and own[p.key][0] is not None]
    usual = median(known)
    assert len(pairs) > 1000 and sum(abs(a - b) for a, b in pairs) < 0.6 * sum(abs(a - usual) for a, _ in pairs)


def test_nothing_to_learn_from(spark, scratch):
    with pytest.raises(ValueError, match="no trip"):
        fares.learn_fares(spark.createDataFrame([], S.TRIP_SCHEMA), f"{scratch}/model")
