"""Hand-built trip lines with one odd case per line, run through every analysis.

All rows are made up for the test.
"""

from __future__ import annotations

import pytest

from tripgrid.plans import analyses as AN
from tripgrid.sources.trip_lines import parse_trip_lines, quarantined_trip_lines, trips_from_lines

CSV = """key,fare_amount,pickup_datetime,pickup_longitude,pickup_latitude,dropoff_longitude,dropoff_latitude,passenger_count
e01,10.0,2013-01-15 12:00:00 UTC,-73.98,40.75,-73.99,40.76,1
e02,25.5,2013-02-15 20:00:00 UTC,-73.980004,40.75,-73.99,40.76,1
e03,2000.0,2013-02-16 02:59:59 UTC,-73.980005,40.75,-73.99005,40.76
e04,2000.01,2013-03-01 03:00:00 UTC,-73.98,40.75,-73.99,40.76,1
e05,0,2013-03-01 19:59:59 UTC,-73.98,40.75,-73.99,40.76,1,extra
e06,abc,2013-03-02 23:00:00 UTC,-73.98,40.75,-73.99,40.76,1
e07,8.0,2012-12-31 23:59:59 UTC,-73.98,40.75,-73.99,40.76,1
e08,8.0,2013-04-01 00:00:00 UTC,0,0,-73.99,40.76,1
e09,8.0,2013-04-01 21:00:00 UTC,x,,-73.99,40.76,1
e10,9.0,2013-05-01 22:00:00 UTC,40.75,-73.98,40.76,-73.99,1
e11,7.0,2013-06-01 01:00:00 UTC,-75.0,39.0,-72.0,42.0,1
e12,7.0,2013-06-01 01:00:00 UTC,-73.98,40.75,,,1
e13,7.0,2013-06-01 01:00:00 UTC,-73.98,40.75
e14,6.0,2013-07-04,-73.98,40.75,-73.99,40.76,1
e15,6.0,2013-08-01 21:00:00 UTC,-73.98,40.75,-0.0,40.76,1
KEY,5.0,2013-09-01 21:00:00 UTC,-73.98,40.75,-73.99,40.76,1
"""


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    offset = 0
    for text in CSV.splitlines():
        rows.append(("edge.csv", offset, text))
        offset += len(text.encode()) + 1
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, line string")


@pytest.fixture(scope="module")
def trips(lines):
    return trips_from_lines(lines).cache()


def test_headers_and_short_lines(lines):
    parsed = {r.key for r in parse_trip_lines(lines).collect()}
    assert "key" not in parsed and "KEY" not in parsed
    assert "e13" not in parsed and "e03" in parsed and "e05" in parsed
    assert [r.line.split(",")[0] for r in quarantined_trip_lines(lines).collect()] == ["e13"]


def test_unreadable_numbers_become_null(lines):
    by_key = {r.key: r for r in parse_trip_lines(lines).collect()}
    assert by_key["e06"].fare_amount is None
    assert by_key["e09"].pickup_longitude is None and by_key["e09"].pickup_latitude is None
    assert by_key["e03"].passenger_count is None
    assert by_key["e05"].passenger_count == 1


def test_popular_routes(trips):
    got = [(r.route, r.trip_count) for r in AN.top_routes(trips).collect()]
    assert got == [
        ("-73.98000,40.75000,-73.99000,40.76000", 6),
        ("-73.98001,40.75000,-73.99005,40.76000", 1),
        ("-75.00000,39.00000,-72.00000,42.00000", 1),
        ("40.75000,-73.98000,40.76000,-73.99000", 1),
    ]


def test_expensive_routes(trips):
    got = [(r.route, r.max_fare) for r in AN.top_expensive_routes(trips).collect()]
    assert got == [
        ("-73.98001,40.75000,-73.99005,40.76000", 2000.0),
        ("-73.98000,40.75000,-73.99000,40.76000", 25.5),
        ("40.75000,-73.98000,40.76000,-73.99000", 9.0),
        ("-75.00000,39.00000,-72.00000,42.00000", 7.0),
    ]


def test_popular_locations(trips):
    got = [(r.location_type, r.rank, r.location, r.trip_count) for r in AN.top_locations(trips).orderBy("location_type", "rank").collect()]
    assert got == [
        ("DROPOFF", 1, "-73.9900,40.7600", 6),
        ("DROPOFF", 2, "-72.0000,42.0000", 1),
        ("DROPOFF", 3, "-73.9901,40.7600", 1),
        ("PICKUP", 1, "-73.9800,40.7500", 7),
        ("PICKUP", 2, "-75.0000,39.0000", 1),
    ]


def test_nightlife_spots(trips):
    got = [(r.location, r.trip_count) for r in AN.top_nightlife_spots(trips).collect()]
    assert got == [("-73.9900,40.7600", 4), ("-72.0000,42.0000", 1), ("-73.9901,40.7600", 1)]


def test_cut_inside_a_tie_and_zero_k(trips):
    assert [r.rank for r in AN.top_routes(trips, k=2).collect()] == [1, 2]
    assert AN.top_routes(trips, k=0).count() == 0
    with pytest.raises(ValueError):
        AN.top_routes(trips, k=-1)


def test_empty_input_gives_no_rows(spark, lines):
    empty = trips_from_lines(lines.limit(0))
    assert AN.top_routes(empty).count() == 0
    assert AN.top_locations(empty).count() == 0
    assert AN.monthly_route_counts(empty).count() == 0


def test_route_that_wins_the_year_without_leading_a_month(spark):
    # Made-up trips: route A leads January and February, route C leads March,
    # and route B is second every month but has the most trips overall.
    a = ("k", 1.0, "2013-{m}-01 10:00:00 UTC", -73.9, 40.7, -73.8, 40.6, 1)
    b = ("k", 1.0, "2013-{m}-01 10:00:00 UTC", -73.5, 40.5, -73.4, 40.4, 1)
    c = ("k", 1.0, "2013-{m}-01 10:00:00 UTC", -73.6, 40.6, -73.7, 40.7, 1)
    rows = []
    for m, na, nb, nc in (("01", 3, 2, 0), ("02", 3, 2, 0), ("03", 0, 3, 4)):
        for route, n in ((a, na), (b, nb), (c, nc)):
            rows += [tuple(v.format(m=m) if isinstance(v, str) else v for v in route)] * n
    trips = spark.createDataFrame(rows, "key string, fare_amount double, pickup_datetime string, pickup_longitude double, "
                                  "pickup_latitude double, dropoff_longitude double, dropoff_latitude double, passenger_count int")
    monthly_leaders = {r.route for r in AN.monthly_top_routes(trips, k=1).collect()}
    winner = AN.top_routes(trips, k=1).collect()[0]
    assert winner.route == "-73.50000,40.50000,-73.40000,40.40000" and winner.trip_count == 7
    assert winner.route not in monthly_leaders


def test_rows_the_analyses_treat_as_unreadable(spark):
    # Made-up lines: NaN and infinite coordinates and fares, a tiny negative
    # coordinate, months 00 and 13, a line of commas, and a very long key.
    lines = [
        "n1,5.0,2013-05-01 10:00:00 UTC,NaN,40.75,-73.99,40.76,1",
        "n2,NaN,2013-05-01 10:00:00 UTC,-73.98,40.75,-73.99,40.76,1",
        "n3,5.0,2013-05-01 10:00:00 UTC,-73.98,40.75,1e400,40.76,1",
        "n4,5.0,2013-05-01 10:00:00 UTC,-0.000001,40.75,-73.99,40.76,1",
        "n5,5.0,2013-00-01 10:00:00 UTC,-73.98,40.75,-73.99,40.76,1",
        "n6,5.0,2013-13-01 10:00:00 UTC,-73.98,40.75,-73.99,40.76,1",
        ",,,,,,,,",
        "k" * 500 + ",5.0,2013-05-01 21:00:00 UTC,-73.98,40.75,-73.99,40.76,1",
    ]
    df = spark.createDataFrame([("odd.csv", i, ln) for i, ln in enumerate(lines)], "file_name string, byte_offset bigint, line string")
    trips = trips_from_lines(df)
    routes = {(r.route, r.trip_count) for r in AN.route_totals(trips).collect()}
    assert routes == {
        ("0.00000,40.75000,-73.99000,40.76000", 1),
        ("-73.98000,40.75000,-73.99000,40.76000", 2),
    }
    fares = {r.route: r.max_fare for r in AN.route_max_fares(trips).collect()}
    assert fares == {"0.00000,40.75000,-73.99000,40.76000": 5.0, "-73.98000,40.75000,-73.99000,40.76000": 5.0}
    assert [r.byte_offset for r in quarantined_trip_lines(df).collect()] == [6]
    assert AN.nightlife_totals(trips).collect()[0].trip_count == 1


def test_ranking_through_the_monthly_table_equals_direct_ranking(spark, small):
    from tripgrid.operators.ranking import top_k
    from tripgrid.sources.tables import read_rides

    rides = read_rides(spark, small)
    via_counts = top_k(AN.roll_up_counts(AN.monthly_route_counts(rides), ["route"]), "trip_count", "route", 5)
    assert via_counts.collect() == AN.top_routes(rides).collect()
    via_fares = top_k(AN.roll_up_max(AN.monthly_route_max_fares(rides), ["route"]), "max_fare", "route", 5)
    assert via_fares.collect() == AN.top_expensive_routes(rides).collect()
