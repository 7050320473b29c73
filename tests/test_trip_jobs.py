"""The publishing jobs against the analyses in plain Python, on whole tables and on made-up odd rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from tests import plain_trips
from tripgrid import settings as S
from tripgrid.plans import on_tables as OT
from tripgrid.plans import publish as PB
from tripgrid.plans import saved as SV
from tripgrid.sources.saved_lines import parse_monthly_lines, parse_totals_lines
from tripgrid.sources.tables import read_monthly_lines, read_ride_lines, read_rides
from tripgrid.sources.trip_lines import read_trip_files, trips_from_lines

HUGE = 1.5e300
# Made up: coordinates beyond any grid, on rounding ties and at zero, and clocks around New Year.
ODD = [
    ("a", 10.0, "2013-05-01 21:00:00 UTC", HUGE, -HUGE, -73.5, 40.000005, 1),
    ("b", 2000.0, "2013-05-01 21:00:00 UTC", HUGE, -HUGE, -73.5, 40.000005, 1),
    ("c", 2000.01, "2013-05-01T02:59:59", -73.123455, 40.5, 12345678901234.568, 3.0, None),
    ("d", None, "2013-12-31 17:00:00 UTC", -73.95, 40.7, -74.03, 40.88, 1),
    ("e", 5.0, "2014-01-01 03:10:00 UTC", None, 0.0, -73.95, 40.75, 1),
    ("f", 5.0, "2013-01-01 04:59:59 UTC", 1.0, 1.0, -73.95, 40.75, 1),
    ("KEY", 5.0, "2013-01-01 22:00:00 UTC", -73.95, 40.75, -73.95, 40.75, 1),
    ("g", 5.0, "2013-02-30 23:00:00 UTC", -73.95, 40.75, -73.95, 40.75, 1),
]


@pytest.fixture(scope="module")
def rides(spark, small):
    return read_rides(spark, small).unionByName(spark.createDataFrame(ODD, S.TRIP_SCHEMA)).cache()


def _set(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_publishing_equals_the_plain_analyses(spark, rides, scratch):
    trips = rides.collect()
    inner = S.Rules(2012, S.Box(-74.03, -73.90, 40.68, 40.88), 0.0, 500.0, 17, 19)
    for n, (rules, k) in enumerate([(S.Rules(), 5), (inner, 10), (S.Rules(first_hour=23, last_hour=1), 1)]):
        ranked = PB.publish(spark, rides, f"{scratch}/{n}", rules=rules, k=k)
        assert _set(ranked) == plain_trips.rankings(trips, rules, k)
        monthly = PB.read_published_monthly(spark, f"{scratch}/{n}")
        assert _set(monthly) == {(*key, *value) for key, value in plain_trips.monthly(trips, rules).items()}


def test_own_settings_and_the_refreshed_analysis(spark, small):
    lines = trips_from_lines(read_ride_lines(spark, small)).collect()
    rules = S.Rules(2012, S.Box(-74.03, -73.90, 40.68, 40.88), 0.0, 500.0, 17, 19)
    assert _set(OT.own_settings_job(spark, small)) == plain_trips.rankings(lines, rules, 10)
    fresh = {r for r in plain_trips.rankings(read_rides(spark, small).collect()) if r[0] == "nightlife"}
    assert _set(OT.refresh_one_analysis_job(spark, small)) == {r for r in plain_trips.rankings(lines) if r[0] != "nightlife"} | fresh


def test_nightlife_by_local_time(spark, rides, scratch):
    from tripgrid.operators.projections import trips_in_zone

    zone, local = ZoneInfo("America/New_York"), []
    for trip in rides.collect():
        clock = trip.pickup_datetime or ""
        parts = [clock[a:b] for a, b in ((0, 4), (5, 7), (8, 10), (11, 13), (14, 16), (17, 19))]
        if all(p.isascii() and p.isdigit() for p in parts) and len(clock) >= 19:
            try:
                there = datetime(*map(int, parts), tzinfo=UTC).astimezone(zone)
            except ValueError:
                continue
            local.append({**trip.asDict(), "pickup_datetime": f"{there:%Y-%m-%d %H:%M:%S}"})
    moved = trips_in_zone(rides, "America/New_York", 2013)
    assert {r.key for r in moved.collect()} & {"e", "f", "g"} == {"e"}
    ranked = PB.publish(spark, moved, scratch, analyses=("nightlife",), k=50)
    assert _set(ranked) == {r for r in plain_trips.rankings(local, k=50) if r[0] == "nightlife"}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert Counter(moved.collect()) == Counter(trips_in_zone(rides, "America/New_York", 2013).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _saved(spark, small) -> dict[tuple, tuple]:
    """(count, fare) per (analysis, month, type, label) of the saved lines."""
    folders, out = {f: a for a, f in S.MONTHLY_FOLDERS.items()}, {}
    for r in parse_monthly_lines(read_monthly_lines(spark, small)).collect():
        if r.folder in folders:
            key = (folders[r.folder], r.month, r.location_type, r.label)
            count, fare = out.get(key, (None, None))
            out[key] = (count, max(r.max_fare, fare or r.max_fare)) if r.max_fare is not None else ((count or 0) + r.trip_count, fare)
    return out


def test_comparison_lists_every_difference(spark, small):
    saved, computed = _saved(spark, small), plain_trips.monthly(read_rides(spark, small).collect())
    none = (None, None)
    expected = {
        (*key, saved.get(key, none)[0], computed.get(key, none)[0], saved.get(key, none)[1], computed.get(key, none)[1])
        for key in saved.keys() | computed.keys()
        if saved.get(key, none) != computed.get(key, none)
    }
    assert _set(OT.compare_saved_months_job(spark, small)) == expected


def test_equal_tables_give_no_difference(spark, rides, scratch):
    PB.publish(spark, rides, scratch, monthly_format="text")
    lines = None
    for analysis, folder in S.MONTHLY_FOLDERS.items():
        own = spark.read.text(f"{scratch}/{analysis}/monthly_text").select(
            F.lit(f"{folder}/run/part").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"), F.col("value").alias("line")
        )
        lines = own if lines is None else lines.unionByName(own)
    computed = PB.monthly_tables(PB.analysis_rows(rides))
    assert SV.compare_saved_months(lines, computed).count() == 0
    assert {r.label for r in SV.compare_saved_months(lines.filter("line not like '01%'"), computed).collect()} == {
        r.label for r in computed.filter("month = 1").collect()
    }


def test_rolled_up_months_read_back_as_the_same_totals(spark, small):
    rolled = OT.roll_up_saved_months_job(spark, small)
    totals = defaultdict(lambda: (None, None))
    for (analysis, _, kind, label), (count, fare) in _saved(spark, small).items():
        key = (S.TOTALS_FOLDERS[analysis], kind, label)
        before = totals[key]
        totals[key] = ((before[0] or 0) + count, None) if count is not None else (None, max(fare, before[1] if before[1] is not None else fare))
    back = parse_totals_lines(rolled.select(F.concat("folder", F.lit("/x")).alias("file_name"), F.lit(0).cast("bigint").alias("line_no"), "line"))
    small_enough = {(*key, *value) for key, value in totals.items() if key[2] and (value[0] or 0) < 2**31}
    assert _set(back.select("folder", "location_type", "label", "trip_count", "max_fare").filter("label <> ''")) == small_enough
    assert rolled.count() == len(totals)


FILES = {
    "plain.csv": b"key,fare\na,1\r\n\n \xc3\xa9\xe2\x82\xac,2\nlast\n",
    "marked.csv": b"\xef\xbb\xbfkey\nb\n",
    "marked open.csv": b"\xef\xbb\xbfk\xc3\xa9y\nb",
    "open=1.csv": b"\n\nno newline at the end",
    "one.csv": b"x" * 70 + b"\n",
    "empty.csv": b"",
}


@pytest.mark.parametrize("split", [1, 7, 16, 1 << 20])
def test_offsets_do_not_depend_on_the_splits(spark, scratch, split):
    expected = set()
    for name, data in FILES.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
        lines, at = data.split(b"\n"), 0
        for line in lines[:-1] if lines[-1] == b"" else lines:
            expected.add((name, at, line.decode()))
            at += len(line) + 1
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", 1)
        found = read_trip_files(spark, scratch)
        name = F.url_decode(F.element_at(F.split("file_name", "/"), -1))
        assert _set(found.select(name, "byte_offset", "line")) == expected
    finally:
        for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
            spark.conf.unset(key)
