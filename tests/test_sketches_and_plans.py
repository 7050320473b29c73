"""Approximation bounds against exact answers, and the shape of the physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tripgrid.plans import analyses as AN
from tripgrid.plans import approximate as AP
from tripgrid.operators import projections as P
from tripgrid.operators.ranking import top_k_per_group
from tripgrid.sources.tables import read_rides


def _check_top(approx, exact_totals, label, n_rows, k=5, group=None):
    tol_count, tol_rank = 0.001 * n_rows, 0.002 * n_rows
    truth = {(r[group] if group else None, r[label]): r.trip_count for r in exact_totals.collect()}
    groups = {g for g, _ in truth}
    rows = approx.collect()
    for g in groups:
        mine = [r for r in rows if (r[group] if group else None) == g]
        counts = sorted((v for (gg, _), v in truth.items() if gg == g), reverse=True)
        kth = counts[min(k, len(counts)) - 1]
        assert len(mine) == min(k, len(counts))
        assert len({r[label] for r in mine}) == len(mine)
        for r in mine:
            assert abs(r.trip_count - truth[(g, r[label])]) <= tol_count
            assert truth[(g, r[label])] >= kth - tol_rank
        chosen = {r[label] for r in mine}
        for (gg, lab), v in truth.items():
            if gg == g and v > kth + tol_rank:
                assert lab in chosen


def test_approx_top_routes_within_bounds(spark, medium):
    rides = read_rides(spark, medium)
    n = P.route_keys(rides).count()
    _check_top(AP.approx_top_routes(rides), AN.route_totals(rides), "route", n)


def test_approx_top_locations_within_bounds(spark, medium):
    rides = read_rides(spark, medium)
    n = P.endpoint_keys(rides).filter("location_type = 'PICKUP'").count()
    _check_top(AP.approx_top_locations(rides), AN.location_totals(rides), "location", n, group="location_type")


def test_approx_top_nightlife_within_bounds(spark, medium):
    rides = read_rides(spark, medium)
    n = P.nightlife_keys(rides).count()
    _check_top(AP.approx_top_nightlife_spots(rides), AN.nightlife_totals(rides), "location", n)


def test_approx_top_routes_when_all_are_rare(spark):
    # Made-up trips: 40,000 routes with one trip each, so no route is frequent.
    point = ("cast(-73.9 - (id % 200) * 0.001 as double) {0}_longitude", "cast(40.7 + (id div 200) * 0.001 as double) {0}_latitude")
    rides = spark.range(0, 40000, numPartitions=40).selectExpr(
        "cast(id as string) key", "10D fare_amount", "'2013-05-01 10:00:00 UTC' pickup_datetime", *(c.format(end) for end in ("pickup", "dropoff") for c in point)
    )
    got = AP.approx_top_routes(rides).collect()
    assert len({r.route for r in got}) == 5 and all(r.trip_count <= 40 for r in got)


def test_large_k_per_group_is_exact_and_splits_groups(spark):
    rows = spark.range(0, 30000).selectExpr("id % 2 g", "concat('k', id) label", "id % 977 n")
    got = top_k_per_group(rows, ["g"], "n", "label", 5000)
    expected = {g: sorted(((-n, k) for g2, k, n in rows.collect() if g2 == g))[:5000] for g in (0, 1)}
    assert {(r.g, r["rank"], r.label) for r in got.collect()} == {(g, i + 1, k) for g in expected for i, (_, k) in enumerate(expected[g])}
    assert _plan(got).count("Window ") >= 2


def test_approx_distinct_within_five_percent(spark, medium):
    rides = read_rides(spark, medium)
    est = {r.month: r.distinct_routes for r in AP.approx_distinct_routes_per_month(rides).collect()}
    exact = {r.month: r.n for r in P.route_trips(rides).groupBy("month").agg(F.countDistinct("route").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [AN.top_routes, AN.top_expensive_routes, AN.top_nightlife_spots])
def test_global_top_k_is_take_ordered(spark, small, query):
    plan = _plan(query(read_rides(spark, small)))
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_grouped_top_k_limits_before_the_shuffle(spark, small):
    df = AN.top_locations(read_rides(spark, small))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_endpoints_scan_trips_once(spark, small):
    plan = _plan(AN.location_totals(read_rides(spark, small)))
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


def test_year_filter_reaches_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = AN.monthly_route_counts(read_rides(spark, small))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(pickup_datetime,2013)" in text
    schema = text.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "fare_amount" not in schema and "passenger_count" not in schema


def test_results_do_not_depend_on_partitioning(spark, small):
    rides = read_rides(spark, small)
    base = sorted(AN.monthly_location_counts(rides).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        assert sorted(AN.monthly_location_counts(rides.repartition(7)).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_results_do_not_depend_on_session_time_zone(spark, small):
    rides = read_rides(spark, small)
    base = sorted(AN.top_nightlife_spots(rides).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(AN.top_nightlife_spots(rides).collect()) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_pickup_and_dropoff_totals_are_equal(spark, small):
    totals = AN.location_totals(read_rides(spark, small)).groupBy("location_type").agg(F.sum("trip_count").alias("n"))
    assert len({r.n for r in totals.collect()}) == 1


@pytest.mark.parametrize("name", ["monthly_route_counts", "top_locations", "yearly_top_routes", "trip_reject_counts",
                                  "ranking_lines", "merge_source"])
def test_no_broadcast_or_single_partition_shuffle(spark, small, name):
    from tripgrid.operators.validation import trip_reject_counts
    from tripgrid.plans import publish as PB
    from tripgrid.plans import saved as SV
    from tripgrid.sources.tables import read_monthly_lines

    rides = read_rides(spark, small)
    build = {
        "monthly_route_counts": lambda: AN.monthly_route_counts(rides),
        "top_locations": lambda: AN.top_locations(rides),
        "yearly_top_routes": lambda: AN.yearly_top_routes(rides),
        "trip_reject_counts": lambda: trip_reject_counts(rides),
        "ranking_lines": lambda: PB.rank_totals(PB.direct_totals(PB.analysis_rows(rides))),
        "merge_source": lambda: SV.merge_route_counts(SV.saved_route_counts(read_monthly_lines(spark, small)),
                                                      AN.monthly_route_counts(rides)),
    }[name]
    plan = _plan(build())
    assert "BroadcastExchange" not in plan and "SinglePartition" not in plan
    assert "BatchEvalPython" not in plan
