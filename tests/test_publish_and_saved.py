"""Publishing, rerun, text round trips, saved-output parsing and idempotent merges."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tests.conftest import bag
from tripgrid.plans import analyses as AN
from tripgrid.plans import publish as PB
from tripgrid.plans import saved as SV
from tripgrid.plans import versioned
from tripgrid.sources import files
from tripgrid.sources.saved_lines import parse_monthly_lines, parse_totals_lines, read_saved_text
from tripgrid.sources.tables import read_ride_lines, read_rides
from tripgrid.sources.trip_lines import trips_from_lines


def _local(path: str) -> str:
    return path.split(":", 1)[-1] if path.startswith("file:") else path


def test_publish_writes_monthly_and_ranking_and_rerun_replaces(spark, small, scratch):
    lines = read_ride_lines(spark, small)
    out = f"{scratch}/pub"
    first = PB.publish(spark, lines, out, analyses=("routes", "locations"), monthly_format="text")
    months = sorted((os.path.basename(p) for p in glob.glob(f"{_local(out)}/routes/monthly/month=*")), key=lambda s: int(s.split("=")[1]))
    assert months == [f"month={m}" for m in range(1, 13)]
    ranking = open(glob.glob(f"{_local(out)}/locations/ranking/part-*")[0]).read().splitlines()
    assert [ln.split(":")[0] for ln in ranking] == ["DROPOFF"] * 5 + ["PICKUP"] * 5
    # Another analysis leaves them alone; publishing one again leaves none of its old text.
    PB.publish(spark, lines, out, analyses=("nightlife",))
    assert {r.analysis for r in PB.read_published_monthly(spark, out).select("analysis").distinct().collect()} == {"routes", "locations", "nightlife"}
    PB.publish(spark, lines, out, analyses=("routes",))
    assert not glob.glob(f"{_local(out)}/routes/monthly_text/**/part-*", recursive=True) or not spark.read.text(f"{out}/routes/monthly_text").count()
    assert glob.glob(f"{_local(out)}/locations/monthly_text/month=*/part-*")
    assert first.count() == 15


def test_monthly_text_round_trip(spark, small, scratch):
    lines = read_ride_lines(spark, small)
    out = f"{scratch}/pub"
    PB.publish(spark, lines, out, analyses=("routes",), monthly_format="text")
    text = read_saved_text(spark, f"{out}/routes/monthly_text/*/*.txt")
    parsed = text.select(F.split("line", "\t").alias("p")).select(
        F.split(F.get("p", 0), "__").alias("k"), F.get("p", 1).cast("bigint").alias("trip_count")
    ).select(F.get("k", 0).cast("int").alias("month"), F.get("k", 1).alias("route"), "trip_count")
    expected = AN.monthly_route_counts(trips_from_lines(lines))
    assert bag(parsed.collect()) == bag(expected.collect())


def test_all_analyses_equal_single_jobs(spark, small, scratch):
    lines = read_ride_lines(spark, small)
    together = PB.publish(spark, lines, f"{scratch}/all")
    for a in PB.ANALYSES:
        alone = PB.publish(spark, lines, f"{scratch}/{a}", analyses=(a,))
        assert bag(together.filter(F.col("analysis") == a).collect()) == bag(alone.collect())


def test_unfinished_monthly_write_is_not_read(spark, small, scratch):
    import pytest

    os.makedirs(_local(f"{scratch}/pub/routes/monthly/_temporary"), exist_ok=True)
    with pytest.raises(FileNotFoundError):
        PB.read_published_monthly(spark, f"{scratch}/pub")


def test_saved_lines_parse_rules(spark):
    # Made-up saved lines, one odd case each.
    rows = [
        ("routes_by_month/run_001/part-r-00000", 0, "06__-73.98000,40.75000,-73.99000,40.76000\t6"),
        ("routes_by_month/run_001/part-r-00000", 1, "  07__a,b \t 3 extra \r"),
        ("routes_by_month/run_001/part-r-00000", 2, ""),
        ("routes_by_month/run_001/part-r-00000", 3, "   "),
        ("routes_by_month/run_001/part-r-00000", 4, "13__x\t1"),
        ("routes_by_month/run_001/part-r-00000", 5, "06__x\tabc"),
        ("routes_by_month/run_001/part-r-00000", 6, "06__x\t3000000000"),
        ("routes_by_month/run_001/part-r-00000", 7, "06_x\t1"),
        ("routes_by_month/run_001/part-r-00000", 8, "06__\t1"),
        ("routes_by_month/run_001/part-r-00000", 9, "06__x 1"),
        ("routes_by_month/run_001/part-r-00000", 10, "06__x\t-2"),
        ("route_fares_by_month/run_001/part-r-00000", 0, "06__x\t1.5e3"),
        ("route_fares_by_month/run_001/part-r-00000", 1, "06__x\tNaN"),
        ("locations_by_month/run_001/part-r-00000", 0, "06__Pickup__-73.9800,40.7500\t2"),
        ("locations_by_month/run_001/part-r-00000", 1, "06__PICKUP\t2"),
        ("locations_by_month/run_001/part-r-00000", 2, "06__DROPOFF__c__extra\t4"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r.file_name.split("/")[0], r.line_no): (r.month, r.location_type, r.label, r.trip_count, r.max_fare)
           for r in parse_monthly_lines(df).collect()}
    assert got == {
        ("routes_by_month", 0): (6, None, "-73.98000,40.75000,-73.99000,40.76000", 6, None),
        ("routes_by_month", 1): (7, None, "a,b", 3, None),
        ("routes_by_month", 9): (6, None, "x", 1, None),
        ("routes_by_month", 10): (6, None, "x", -2, None),
        ("route_fares_by_month", 0): (6, None, "x", None, 1500.0),
        ("locations_by_month", 0): (6, "Pickup", "-73.9800,40.7500", 2, None),
        ("locations_by_month", 2): (6, "DROPOFF", "c", 4, None),
    }


def test_totals_lines_parse_rules(spark):
    # Made-up saved totals lines.
    rows = [
        ("routes_totals/run_001/part-r-00000", 0, "a,b\t5"),
        ("routes_totals/run_001/part-r-00000", 1, "a,b__c\t5"),
        ("locations_totals/run_001/part-r-00000", 0, "PICKUP__c1\t7"),
        ("locations_totals/run_001/part-r-00000", 1, "PICKUP\t7"),
        ("route_fares_totals/run_001/part-r-00000", 0, "a,b\t12.5"),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = sorted((r.folder, r.location_type, r.label, r.trip_count, r.max_fare) for r in parse_totals_lines(df).collect())
    assert got == [
        ("locations_totals", "PICKUP", "c1", 7, None),
        ("route_fares_totals", None, "a,b", None, 12.5),
        ("routes_totals", None, "a,b", 5, None),
        ("routes_totals", None, "a,b__c", 5, None),
    ]


def test_merge_is_idempotent_per_batch(spark, small, scratch):
    from tripgrid.sources.tables import read_monthly_lines

    table = f"{scratch}/table"
    saved = SV.saved_route_counts(read_monthly_lines(spark, small))
    versioned.create(spark, table, saved)
    batch = AN.monthly_route_counts(read_rides(spark, small))
    once = versioned.upsert(spark, table, batch, "b1", SV.merge_route_counts)
    total_once = once.agg(F.sum("trip_count")).first()[0]
    again = versioned.upsert(spark, table, batch, "b1", SV.merge_route_counts)
    assert again.agg(F.sum("trip_count")).first()[0] == total_once
    expected = saved.agg(F.sum("trip_count")).first()[0] + batch.agg(F.sum("trip_count")).first()[0]
    assert total_once == expected
    twice = versioned.upsert(spark, table, batch, "b2", SV.merge_route_counts)
    assert twice.agg(F.sum("trip_count")).first()[0] == total_once + batch.agg(F.sum("trip_count")).first()[0]
    assert versioned.latest_version(spark, table) == 2


def test_failed_stage_stops_the_run(spark, small, scratch):
    import pytest

    lines = read_ride_lines(spark, small)
    with pytest.raises(ValueError):
        PB.publish(spark, lines, f"{scratch}/bad", analyses=("routes", "no_such_analysis"))
    assert not os.path.exists(_local(f"{scratch}/bad"))


def test_read_monthly_from_text_and_parquet_agree(spark, small, scratch):
    from tripgrid.sources.saved_lines import read_monthly

    lines = read_ride_lines(spark, small)
    out = f"{scratch}/pub"
    PB.publish(spark, lines, out, monthly_format="text")
    for a in PB.ANALYSES:
        text = read_monthly(spark, f"{out}/{a}/monthly_text", a, fmt="text")
        table = PB.analysis_view(PB.read_published_monthly(spark, out), a)
        assert bag(text.collect()) == bag(table.collect())


def test_read_totals_from_text(spark, scratch):
    from tripgrid.sources.saved_lines import read_totals

    folder = _local(f"{scratch}/totals")
    os.makedirs(folder)
    # Made-up totals lines of the locations analysis, one malformed.
    with open(f"{folder}/part-r-00000", "w") as fh:
        fh.write("PICKUP__-73.9800,40.7500\t7\nDROPOFF__-73.9900,40.7600\t6\nbroken\n")
    got = sorted(tuple(r) for r in read_totals(spark, folder, "locations").collect())
    assert got == [("DROPOFF", "-73.9900,40.7600", 6), ("PICKUP", "-73.9800,40.7500", 7)]


def test_file_count_follows_the_data_not_the_tasks(spark, small, scratch):
    lines = read_ride_lines(spark, small).repartition(40)
    PB.publish(spark, lines, f"{scratch}/pub", analyses=("routes",))
    for m in range(1, 13):
        assert len(glob.glob(f"{_local(scratch)}/pub/routes/monthly/month={m}/part-*")) == 1


def test_monthly_text_files_list_keys_in_order(spark, small, scratch):
    out = f"{scratch}/pub"
    PB.publish(spark, read_ride_lines(spark, small), out, analyses=("locations",), monthly_format="text")
    for path in glob.glob(f"{_local(out)}/locations/monthly_text/month=*/part-*"):
        keys = [ln.split("\t")[0] for ln in open(path).read().splitlines()]
        assert keys == sorted(keys)


def test_merge_rewrites_only_the_months_of_the_batch(spark, scratch):
    # Made-up monthly counts: the table holds months 1 and 2, the batch touches 2 and adds 3.
    table = f"{scratch}/table"
    saved = spark.createDataFrame([(1, "a", 5), (2, "a", 1), (2, "b", 2)], "month int, route string, trip_count bigint")
    versioned.create(spark, table, saved)
    batch = spark.createDataFrame([(2, "a", 3), (3, "c", 4)], "month int, route string, trip_count bigint")
    merged = versioned.upsert(spark, table, batch, "b1", SV.merge_route_counts)
    assert sorted(tuple(r) for r in merged.select("month", "route", "trip_count").collect()) == [
        (1, "a", 5), (2, "a", 4), (2, "b", 2), (3, "c", 4)]
    assert versioned.manifest(spark, table, 1) == {1: 0, 2: 1, 3: 1}
    assert not os.path.exists(_local(f"{table}/snapshots/version=1/month=1"))


def test_no_stale_ranking_after_a_failed_first_stage(spark, small, scratch):
    import pytest

    out = f"{scratch}/pub"
    PB.publish(spark, read_ride_lines(spark, small), out, analyses=("routes",))
    broken = spark.createDataFrame([(1,)], "x int").select(F.raise_error(F.lit("no more lines")).cast("string").alias("line"))
    broken = broken.select(F.lit("f").alias("file_name"), F.lit(0).cast("bigint").alias("byte_offset"), "line")
    with pytest.raises(Exception, match="no more lines"):
        PB.publish(spark, broken, out, analyses=("routes",))
    assert spark.read.text(f"{out}/routes/ranking").count() == 0


def test_publish_after_a_stop_equals_one_run(spark, small, scratch):
    lines = read_ride_lines(spark, small)
    got = PB.publish_after_a_stop(spark, lines, f"{scratch}/pub")
    assert bag(got.collect()) == bag(AN.monthly_route_counts(trips_from_lines(lines)).collect())


def test_second_publish_starts_on_a_partly_written_table(spark, small, scratch, monkeypatch):
    lines = read_ride_lines(spark, small).where("line not like '%2013-12-%'")
    expected, found, publish = AN.monthly_route_counts(trips_from_lines(lines)), [], PB.publish_monthly
    path = f"{scratch}/pub/routes/monthly"
    monkeypatch.setattr(PB, "publish_monthly", lambda *args: found.extend(files.child_names(spark, path)) or publish(*args))
    got = PB.publish_after_a_stop(spark, lines, f"{scratch}/pub")
    months = sorted(r.month for r in expected.select("month").distinct().collect())
    assert len(months) > 1 and {name for name in found if not name.startswith(".")} == {f"month={m}" for m in months[:-1]}
    assert bag(got.collect()) == bag(expected.collect())


def test_command_line_ranks_again_what_it_published(spark, small, scratch, monkeypatch):
    import tripgrid.__main__ as cli

    monkeypatch.setattr(cli, "_session", lambda ui: spark)
    base = f"{scratch}/a folder"
    read_ride_lines(spark, small).select("line").write.text(f"{base}/csv")
    cli.main(["publish", "--input", f"{base}/csv", "--output", f"{base}/out", "--text"])
    for name in PB.ANALYSES:
        cli.main(["rerank", "--saved", f"{base}/out", "--analysis", name, "--output", f"{base}/again/{name}"])
        first, again = (spark.read.text(p).collect() for p in (f"{base}/out/{name}/ranking", f"{base}/again/{name}"))
        assert len(first) >= 5 and first == again
    assert read_saved_text(spark, f"{base}/csv", root=base).filter("file_name = ''").count() == 0


def test_merge_with_empty_sides(spark, scratch):
    empty = spark.createDataFrame([], "month int, route string, trip_count bigint")
    rows = spark.createDataFrame([(2, "a", 3)], empty.schema)
    for i, (saved, batch, expected) in enumerate([(empty, rows, [(2, "a", 3)]), (rows, empty, [(2, "a", 3)]), (empty, empty, [])]):
        versioned.create(spark, f"{scratch}/{i}", saved)
        merged = versioned.upsert(spark, f"{scratch}/{i}", batch, "b", SV.merge_route_counts)
        assert [tuple(r) for r in merged.select("month", "route", "trip_count").collect()] == expected


def test_empty_input_publishes_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], "file_name string, byte_offset bigint, line string")
    ranked = PB.publish(spark, empty, f"{scratch}/pub")
    assert ranked.count() == 0
    assert PB.read_published_monthly(spark, f"{scratch}/pub").count() == 0


def test_every_line_is_a_trip_a_quarantined_line_or_a_header(spark, medium):
    from tripgrid.sources.trip_lines import classify_trip_lines, parse_trip_lines, quarantined_trip_lines

    lines = read_ride_lines(spark, medium)
    kinds = {r.line_kind: r["count"] for r in classify_trip_lines(lines).groupBy("line_kind").count().collect()}
    assert parse_trip_lines(lines).count() == kinds["trip"]
    assert quarantined_trip_lines(lines).count() == kinds.get("short", 0)
    assert sum(kinds.values()) == lines.count()
    assert kinds.get("header", 0) > 0 and kinds.get("short", 0) > 0
