"""DuckDB SQL that states what the end-to-end jobs publish (test oracle)."""

from __future__ import annotations

from tripgrid.plans import analyses_sql as A
from tripgrid.sources.trip_lines_sql import TRIPS_FROM_LINES_SQL


def from_lines(sql: str) -> str:
    """Run a query written over ``rides`` on the trips parsed from ``ride_lines``."""
    return f"WITH rides AS ({TRIPS_FROM_LINES_SQL}) SELECT * FROM ({sql})"


POPULAR_ROUTES_JOB_SQL = from_lines(A.TOP_ROUTES_SQL)
EXPENSIVE_ROUTES_JOB_SQL = from_lines(A.TOP_EXPENSIVE_ROUTES_SQL)
POPULAR_LOCATIONS_JOB_SQL = from_lines(A.TOP_LOCATIONS_SQL)
NIGHTLIFE_SPOTS_JOB_SQL = from_lines(A.TOP_NIGHTLIFE_SPOTS_SQL)
RESUMED_MONTHLY_ROUTE_COUNTS_SQL = from_lines(A.MONTHLY_ROUTE_COUNTS_SQL)


def _all_results(rides_sql_wrapper) -> str:
    return f"""
SELECT 'routes' AS analysis, CAST(NULL AS VARCHAR) AS location_type, rank, route AS label, trip_count, CAST(NULL AS DOUBLE) AS max_fare
FROM ({rides_sql_wrapper(A.TOP_ROUTES_SQL)})
UNION ALL
SELECT 'expensive_routes', NULL, rank, route, CAST(NULL AS BIGINT), max_fare FROM ({rides_sql_wrapper(A.TOP_EXPENSIVE_ROUTES_SQL)})
UNION ALL
SELECT 'locations', location_type, rank, location, trip_count, NULL FROM ({rides_sql_wrapper(A.TOP_LOCATIONS_SQL)})
UNION ALL
SELECT 'nightlife', NULL, rank, location, trip_count, NULL FROM ({rides_sql_wrapper(A.TOP_NIGHTLIFE_SPOTS_SQL)})
"""


# All four rankings from the raw lines.
ALL_ANALYSES_JOB_SQL = _all_results(from_lines)

# The four result files as lines: label TAB value; locations list DROPOFF before PICKUP.
RANKING_LINES_SQL = f"""
WITH r AS ({_all_results(lambda s: s)})
SELECT analysis,
       CAST(row_number() OVER (PARTITION BY analysis ORDER BY location_type NULLS FIRST, rank) AS INTEGER) AS line_no,
       CASE WHEN location_type IS NOT NULL THEN location_type || ': ' || label ELSE label END || chr(9) ||
       CASE WHEN analysis = 'expensive_routes' THEN CAST(max_fare AS VARCHAR) ELSE CAST(trip_count AS VARCHAR) END AS line
FROM r
"""
