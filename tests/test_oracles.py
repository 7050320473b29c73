"""Every query with a SQL statement of its result agrees with DuckDB on real tables."""

from __future__ import annotations

import os

import pytest

from tests.conftest import assert_same, duck
from tripgrid.operators import aggregates_sql, filters_sql, projections_sql, validation_sql
from tripgrid.plans import analyses_sql, on_tables, publish_sql, saved_sql
from tripgrid.sources import saved_lines_sql, trip_lines_sql

CASES = {
    "drop_header_rows": (on_tables.drop_header_rows, filters_sql.DROP_HEADER_ROWS_SQL),
    "trips_in_year": (on_tables.trips_in_year, filters_sql.TRIPS_IN_YEAR_SQL),
    "nonzero_coordinates": (on_tables.nonzero_coordinates, filters_sql.NONZERO_COORDINATES_SQL),
    "within_box": (on_tables.within_box, filters_sql.WITHIN_BOX_SQL),
    "fare_in_range": (on_tables.fare_in_range, filters_sql.FARE_IN_RANGE_SQL),
    "night_hour_trips": (on_tables.night_hour_trips, filters_sql.NIGHT_HOUR_TRIPS_SQL),
    "trip_calendar": (on_tables.trip_calendar, projections_sql.TRIP_CALENDAR_SQL),
    "snap_trip_coordinates": (on_tables.snap_trip_coordinates, projections_sql.SNAP_TRIP_COORDINATES_SQL),
    "route_trips": (on_tables.route_trips, projections_sql.ROUTE_TRIPS_SQL),
    "expensive_route_trips": (on_tables.expensive_route_trips, projections_sql.EXPENSIVE_ROUTE_TRIPS_SQL),
    "location_endpoints": (on_tables.location_endpoints, projections_sql.LOCATION_ENDPOINTS_SQL),
    "nightlife_dropoffs": (on_tables.nightlife_dropoffs, projections_sql.NIGHTLIFE_DROPOFFS_SQL),
    "monthly_route_counts": (on_tables.monthly_route_counts, analyses_sql.MONTHLY_ROUTE_COUNTS_SQL),
    "monthly_route_max_fares": (on_tables.monthly_route_max_fares, analyses_sql.MONTHLY_ROUTE_MAX_FARES_SQL),
    "monthly_location_counts": (on_tables.monthly_location_counts, analyses_sql.MONTHLY_LOCATION_COUNTS_SQL),
    "monthly_nightlife_counts": (on_tables.monthly_nightlife_counts, analyses_sql.MONTHLY_NIGHTLIFE_COUNTS_SQL),
    "route_totals": (on_tables.route_totals, analyses_sql.ROUTE_TOTALS_SQL),
    "route_max_fares": (on_tables.route_max_fares, analyses_sql.ROUTE_MAX_FARES_SQL),
    "location_totals": (on_tables.location_totals, analyses_sql.LOCATION_TOTALS_SQL),
    "nightlife_totals": (on_tables.nightlife_totals, analyses_sql.NIGHTLIFE_TOTALS_SQL),
    "top_routes": (on_tables.top_routes, analyses_sql.TOP_ROUTES_SQL),
    "top_expensive_routes": (on_tables.top_expensive_routes, analyses_sql.TOP_EXPENSIVE_ROUTES_SQL),
    "top_locations": (on_tables.top_locations, analyses_sql.TOP_LOCATIONS_SQL),
    "top_nightlife_spots": (on_tables.top_nightlife_spots, analyses_sql.TOP_NIGHTLIFE_SPOTS_SQL),
    "monthly_top_routes": (on_tables.monthly_top_routes, analyses_sql.MONTHLY_TOP_ROUTES_SQL),
    "monthly_top_locations": (on_tables.monthly_top_locations, analyses_sql.MONTHLY_TOP_LOCATIONS_SQL),
    "monthly_top_expensive_routes": (on_tables.monthly_top_expensive_routes, analyses_sql.MONTHLY_TOP_EXPENSIVE_ROUTES_SQL),
    "monthly_top_nightlife_spots": (on_tables.monthly_top_nightlife_spots, analyses_sql.MONTHLY_TOP_NIGHTLIFE_SPOTS_SQL),
    "yearly_top_routes": (on_tables.yearly_top_routes, analyses_sql.YEARLY_TOP_ROUTES_SQL),
    "yearly_top_nightlife_spots": (on_tables.yearly_top_nightlife_spots, analyses_sql.YEARLY_TOP_NIGHTLIFE_SPOTS_SQL),
    "yearly_top_expensive_routes": (on_tables.yearly_top_expensive_routes, analyses_sql.YEARLY_TOP_EXPENSIVE_ROUTES_SQL),
    "yearly_top_locations": (on_tables.yearly_top_locations, analyses_sql.YEARLY_TOP_LOCATIONS_SQL),
    "monthly_breakdown": (on_tables.monthly_breakdown, analyses_sql.MONTHLY_BREAKDOWN_SQL),
    "monthly_route_lines": (on_tables.monthly_route_lines, analyses_sql.MONTHLY_ROUTE_LINES_SQL),
    "ranking_lines": (on_tables.ranking_lines, publish_sql.RANKING_LINES_SQL),
    "trip_reject_counts": (on_tables.trip_reject_counts, validation_sql.TRIP_REJECT_COUNTS_SQL),
    "parse_trip_lines": (on_tables.parse_trip_lines, trip_lines_sql.PARSE_TRIP_LINES_SQL),
    "parse_monthly_lines": (on_tables.parse_monthly_lines, saved_lines_sql.PARSE_MONTHLY_LINES_SQL),
    "parse_totals_lines": (on_tables.parse_totals_lines, saved_lines_sql.PARSE_TOTALS_LINES_SQL),
    "rerank_saved_routes": (on_tables.rerank_saved_routes, saved_sql.RERANK_SAVED_ROUTES_SQL),
    "rerank_saved_fares": (on_tables.rerank_saved_fares, saved_sql.RERANK_SAVED_FARES_SQL),
    "rerank_saved_locations": (on_tables.rerank_saved_locations, saved_sql.RERANK_SAVED_LOCATIONS_SQL),
    "rerank_saved_nightlife": (on_tables.rerank_saved_nightlife, saved_sql.RERANK_SAVED_NIGHTLIFE_SQL),
    "rank_saved_totals": (on_tables.rank_saved_totals, saved_sql.RANK_SAVED_TOTALS_SQL),
    "merge_monthly_route_counts": (on_tables.merge_monthly_route_counts, saved_sql.MERGE_MONTHLY_ROUTE_COUNTS_SQL),
    "merge_monthly_route_max_fares": (on_tables.merge_monthly_route_max_fares, saved_sql.MERGE_MONTHLY_ROUTE_MAX_FARES_SQL),
    "popular_routes_job": (on_tables.popular_routes_job, publish_sql.POPULAR_ROUTES_JOB_SQL),
    "expensive_routes_job": (on_tables.expensive_routes_job, publish_sql.EXPENSIVE_ROUTES_JOB_SQL),
    "popular_locations_job": (on_tables.popular_locations_job, publish_sql.POPULAR_LOCATIONS_JOB_SQL),
    "nightlife_spots_job": (on_tables.nightlife_spots_job, publish_sql.NIGHTLIFE_SPOTS_JOB_SQL),
    "all_analyses_job": (on_tables.all_analyses_job, publish_sql.ALL_ANALYSES_JOB_SQL),
    "trip_csv_ingest": (on_tables.trip_csv_ingest, trip_lines_sql.PARSE_TRIP_LINES_SQL),
    "word_counts": (on_tables.word_counts, aggregates_sql.WORD_COUNTS_SQL),
    "stream_trip_ingest": (on_tables.stream_trip_ingest, trip_lines_sql.PARSE_TRIP_LINES_SQL),
    "stream_monthly_route_counts": (on_tables.stream_monthly_route_counts, analyses_sql.MONTHLY_ROUTE_COUNTS_SQL),
    "stream_monthly_route_max_fares": (on_tables.stream_monthly_route_max_fares, analyses_sql.MONTHLY_ROUTE_MAX_FARES_SQL),
    "stream_monthly_location_counts": (on_tables.stream_monthly_location_counts, analyses_sql.MONTHLY_LOCATION_COUNTS_SQL),
    "stream_monthly_nightlife_counts": (on_tables.stream_monthly_nightlife_counts, analyses_sql.MONTHLY_NIGHTLIFE_COUNTS_SQL),
    "stream_top_routes": (on_tables.stream_top_routes, analyses_sql.TOP_ROUTES_SQL),
    "stream_top_expensive_routes": (on_tables.stream_top_expensive_routes, analyses_sql.TOP_EXPENSIVE_ROUTES_SQL),
    "stream_top_locations": (on_tables.stream_top_locations, analyses_sql.TOP_LOCATIONS_SQL),
    "stream_top_nightlife_spots": (on_tables.stream_top_nightlife_spots, analyses_sql.TOP_NIGHTLIFE_SPOTS_SQL),
}


@pytest.fixture(scope="module")
def odd(data_root) -> str:
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_small_tables(spark, small, name):
    run, sql = CASES[name]
    assert_same(run(spark, small), duck(small), sql)


@pytest.mark.parametrize(
    "name",
    ["route_trips", "location_endpoints", "nightlife_dropoffs", "top_routes", "top_expensive_routes", "top_locations",
     "top_nightlife_spots", "parse_trip_lines", "parse_monthly_lines", "parse_totals_lines", "rank_saved_totals",
     "trip_reject_counts", "word_counts", "all_analyses_job"],
)
def test_matches_sql_on_medium_tables(spark, medium, name):
    run, sql = CASES[name]
    assert_same(run(spark, medium), duck(medium), sql)


@pytest.mark.parametrize(
    "name",
    ["drop_header_rows", "trip_calendar", "snap_trip_coordinates", "route_trips", "expensive_route_trips",
     "monthly_location_counts", "nightlife_totals", "top_routes", "top_locations", "yearly_top_routes",
     "trip_reject_counts", "merge_monthly_route_counts", "parse_monthly_lines"],
)
def test_matches_sql_on_tables_with_nulls_and_repeats(spark, odd, name):
    run, sql = CASES[name]
    assert_same(run(spark, odd), duck(odd), sql)
