"""Scalar helpers on made-up values, including the odd ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripgrid.operators.validation import trip_reject_counts
from tripgrid.plans import analyses as AN
from tripgrid.functions import calendar, grid, numbers, text


def test_calendar_slices(spark):
    rows = [("2013/04/09 17:05:33 UTC",), ("2013-06-15T01:02:03Z",), ("2013-07-04",), (" 2013-01-01 00:00:00",),
            ("2013-13-01 10:00:00 UTC",), (None,), ("unknown",)]
    df = spark.createDataFrame(rows, "t string")
    got = [(r.y, r.m, r.h) for r in df.select(
        calendar.year_of("t").alias("y"), calendar.month_of("t").alias("m"), calendar.hour_of("t").alias("h")).collect()]
    assert got == [(2013, 4, 17), (2013, 6, 1), (2013, 7, None), (None, None, None), (2013, 13, 10), (None, None, None),
                   (None, None, None)]


def test_night_window_wraps_midnight(spark):
    df = spark.createDataFrame([(f"2013-01-01 {h:02d}:00:00",) for h in range(24)], "t string")
    kept = [int(r.t[11:13]) for r in df.filter(calendar.hour_in_window("t", 20, 2)).collect()]
    assert sorted(kept) == [0, 1, 2, 20, 21, 22, 23]


def test_lenient_numbers(spark):
    values = [" 12.5 ", "abc", "NaN", "-", "$12.50", "40.7.1", "−73.9", "1e3", ".5", "5.", "1e400", "", "+7", "\r3\r", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(numbers.lenient_double("s").alias("d")).collect()]
    assert got == [12.5, None, None, None, None, None, None, 1000.0, 0.5, 5.0, None, None, 7.0, 3.0, None]
    ints = [r.i for r in df.select(numbers.lenient_int("s").alias("i")).collect()]
    assert ints[12] == 7 and ints[13] == 3 and ints[0] is None


def test_snapping_rounds_half_away_from_zero_on_the_text(spark):
    vals = [(-73.980005,), (40.75005,), (-0.000004,), (-3356.666,), (float("nan"),), (73.9999950,)]
    df = spark.createDataFrame(vals, "x double")
    got = [(r.a, r.b) for r in df.select(
        grid.coordinate_text("x", 5).alias("a"), grid.coordinate_text("x", 4).alias("b")).collect()]
    assert got == [("-73.98001", "-73.9800"), ("40.75005", "40.7501"), ("0.00000", "0.0000"),
                   ("-3356.66600", "-3356.6660"), (None, None), ("74.00000", "74.0000")]


def test_header_keys_ignore_ascii_case_only(spark):
    keys = ["key", "KEY", "Key", " key", "keys", "Key", None]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    assert [r.k for r in df.filter(text.not_header_key("k")).collect()] == [" key", "keys", "Key", None]


def test_finite_check(spark):
    df = spark.createDataFrame([(1.0,), (math.inf,), (-math.inf,), (math.nan,), (None,)], "x double")
    assert [r.f for r in df.select(numbers.is_finite("x").alias("f")).collect()] == [True, False, False, False, None]


def test_whitespace_tokens(spark):
    # A no-break space is not ASCII white space, so it stays inside its word.
    df = spark.createDataFrame([("a\tb  c\u00a0d\ne",)], "t string")
    tokens = df.select(F.explode(text.ascii_tokens("t")).alias("w")).collect()
    assert [r.w for r in tokens] == ["a", "b", "c\u00a0d", "e"]


def test_require_fields_checks_only_the_named_fields(spark):
    # Made-up rows: an unreadable fare, a missing coordinate and a NaN coordinate.
    from tripgrid.operators.filters import require_fields

    df = spark.createDataFrame(
        [("a", None, -73.9), ("b", 5.0, None), ("c", 5.0, float("nan")), ("d", 5.0, -73.9)],
        "key string, fare_amount double, pickup_longitude double",
    )
    assert [r.key for r in require_fields(df, ["pickup_longitude"]).collect()] == ["a", "d"]
    assert [r.key for r in require_fields(df, ["key", "fare_amount"]).collect()] == ["b", "c", "d"]


def test_fare_text_is_the_shortest_plain_decimal(spark):
    from tripgrid.sources.sinks import double_text

    values = [2000.0, 25.5, 0.01, 1051.74, 0.0001, 0.0004724114654053989, 12345678.5, 1e7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(double_text("x").alias("t")).collect()]
    assert got == ["2000.0", "25.5", "0.01", "1051.74", "0.0001", "0.0004724114654053989", "12345678.5", "10000000.0"]


def test_coordinates_of_any_size_are_snapped(spark):
    from tripgrid.operators import projections as P

    # Made-up trips with coordinates far outside any map.
    for x, label in ((1e13, "1" + "0" * 13), (-1e15, "-1" + "0" * 15), (1e300, "1" + "0" * 300)):
        rides = spark.createDataFrame(
            [("a", 5.0, "2013-06-01 10:00:00 UTC", x, 40.5, -73.9, 40.6)] * 2,
            "key string, fare_amount double, pickup_datetime string, pickup_longitude double, pickup_latitude double, "
            "dropoff_longitude double, dropoff_latitude double",
        )
        route = f"{label}.00000,40.50000,-73.90000,40.60000"
        assert [r.route for r in P.route_trips(rides).collect()] == [route] * 2
        assert P.snap_trip_coordinates(rides).first().pickup_cell == f"{label}.0000,40.5000"
        assert [tuple(r) for r in AN.top_routes(rides).collect()] == [(1, route, 2)]
        assert {r.reason for r in trip_reject_counts(rides).filter("analysis = 'routes'").collect()} == {"kept"}


def test_fares_of_any_size_print_in_plain_digits(spark):
    from tripgrid.sources.sinks import double_text

    values = [1e-300, 1e-5, 0.1, 25.5, 2000.0, 1e20, 1.5e300]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", double_text("x").alias("t")).collect():
        assert float(r.t) == r.x and set(r.t) <= set("0123456789.")
