"""DuckDB SQL that states the rankings and merges over saved output (test oracle)."""

from __future__ import annotations

from tripgrid.plans import analyses_sql as A
from tripgrid.sources.saved_lines_sql import PARSE_MONTHLY_LINES_SQL, PARSE_TOTALS_LINES_SQL

_PM = f"WITH pm AS ({PARSE_MONTHLY_LINES_SQL})"


def _top(source: str, value: str, label: str) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {value} DESC, {label}) AS INTEGER) AS rank, {label}, {value} "
        f"FROM {source} ORDER BY {value} DESC, {label} LIMIT 5"
    )


RERANK_SAVED_ROUTES_SQL = (
    f"{_PM}, t AS (SELECT label AS route, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM pm "
    f"WHERE folder = 'routes_by_month' GROUP BY label) {_top('t', 'trip_count', 'route')}"
)
RERANK_SAVED_FARES_SQL = (
    f"{_PM}, t AS (SELECT label AS route, max(max_fare) AS max_fare FROM pm "
    f"WHERE folder = 'route_fares_by_month' GROUP BY label) {_top('t', 'max_fare', 'route')}"
)
RERANK_SAVED_NIGHTLIFE_SQL = (
    f"{_PM}, t AS (SELECT label AS location, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM pm "
    f"WHERE folder = 'nightlife_by_month' GROUP BY label) {_top('t', 'trip_count', 'location')}"
)
RERANK_SAVED_LOCATIONS_SQL = f"""{_PM},
t AS (SELECT location_type, label AS location, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM pm
      WHERE folder = 'locations_by_month' AND location_type IN ('PICKUP', 'DROPOFF') GROUP BY 1, 2)
SELECT location_type, rank, location, trip_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY location_type ORDER BY trip_count DESC, location) AS INTEGER) AS rank FROM t)
WHERE rank <= 5
"""

RANK_SAVED_TOTALS_SQL = f"""
WITH pt AS ({PARSE_TOTALS_LINES_SQL}),
c AS (SELECT folder, location_type, label, CAST(sum(trip_count) AS BIGINT) AS trip_count, max(max_fare) AS max_fare
      FROM pt
      WHERE folder IN ('routes_totals', 'route_fares_totals', 'nightlife_totals')
         OR (folder = 'locations_totals' AND location_type IN ('PICKUP', 'DROPOFF'))
      GROUP BY 1, 2, 3),
s AS (SELECT *, CASE WHEN folder = 'route_fares_totals' THEN max_fare ELSE CAST(trip_count AS DOUBLE) END AS score FROM c)
SELECT folder, location_type, rank, label,
       CASE WHEN folder <> 'route_fares_totals' THEN trip_count END AS trip_count,
       CASE WHEN folder = 'route_fares_totals' THEN max_fare END AS max_fare
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY folder, location_type ORDER BY score DESC, label) AS INTEGER) AS rank FROM s)
WHERE rank <= 5
"""

MERGE_MONTHLY_ROUTE_COUNTS_SQL = f"""{_PM},
saved AS (SELECT month, label AS route, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM pm
          WHERE folder = 'routes_by_month' GROUP BY 1, 2),
new AS ({A.MONTHLY_ROUTE_COUNTS_SQL})
SELECT coalesce(s.month, n.month) AS month, coalesce(s.route, n.route) AS route,
       CAST(coalesce(s.trip_count, 0) + coalesce(n.trip_count, 0) AS BIGINT) AS trip_count
FROM saved s FULL OUTER JOIN new n ON s.month = n.month AND s.route = n.route
"""

MERGE_MONTHLY_ROUTE_MAX_FARES_SQL = f"""{_PM},
saved AS (SELECT month, label AS route, max(max_fare) AS max_fare FROM pm
          WHERE folder = 'route_fares_by_month' GROUP BY 1, 2),
new AS ({A.MONTHLY_ROUTE_MAX_FARES_SQL})
SELECT coalesce(s.month, n.month) AS month, coalesce(s.route, n.route) AS route,
       greatest(s.max_fare, n.max_fare) AS max_fare
FROM saved s FULL OUTER JOIN new n ON s.month = n.month AND s.route = n.route
"""
