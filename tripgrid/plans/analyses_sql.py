"""DuckDB SQL that states what the analyses return (test oracle)."""

from __future__ import annotations

from tripgrid.operators import projections_sql as Q


def _with(name: str, body: str) -> str:
    return f"WITH {name} AS ({body})\n"


def _top(source: str, value: str, label: str, k: int = 5) -> str:
    return (
        f"SELECT CAST(row_number() OVER (ORDER BY {value} DESC, {label}) AS INTEGER) AS rank, {label}, {value} "
        f"FROM {source} ORDER BY {value} DESC, {label} LIMIT {k}"
    )


def _top_per(source: str, groups: str, value: str, label: str, k: int = 5) -> str:
    return (
        f"SELECT {groups}, rank, {label}, {value} FROM ("
        f"SELECT *, CAST(row_number() OVER (PARTITION BY {groups} ORDER BY {value} DESC, {label}) AS INTEGER) AS rank "
        f"FROM {source}) WHERE rank <= {k}"
    )


_MRC = "SELECT month, route, CAST(count(*) AS BIGINT) AS trip_count FROM rt GROUP BY month, route"
_MRF = "SELECT month, route, max(fare_amount) AS max_fare FROM ert GROUP BY month, route"
_MLC = (
    "SELECT month, location_type, location, CAST(count(*) AS BIGINT) AS trip_count "
    "FROM le GROUP BY month, location_type, location"
)
_MNC = "SELECT month, location, CAST(count(*) AS BIGINT) AS trip_count FROM nd GROUP BY month, location"

_RT = _with("rt", Q.ROUTE_TRIPS_SQL)
_ERT = _with("ert", Q.EXPENSIVE_ROUTE_TRIPS_SQL)
_LE = _with("le", Q.LOCATION_ENDPOINTS_SQL)
_ND = _with("nd", Q.NIGHTLIFE_DROPOFFS_SQL)

# Monthly tables.
MONTHLY_ROUTE_COUNTS_SQL = _RT + _MRC
MONTHLY_ROUTE_MAX_FARES_SQL = _ERT + _MRF
MONTHLY_LOCATION_COUNTS_SQL = _LE + _MLC
MONTHLY_NIGHTLIFE_COUNTS_SQL = _ND + _MNC

# Totals over the year, rolled up from the monthly tables.
ROUTE_TOTALS_SQL = _RT + f", m AS ({_MRC}) SELECT route, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM m GROUP BY route"
ROUTE_MAX_FARES_SQL = _ERT + f", m AS ({_MRF}) SELECT route, max(max_fare) AS max_fare FROM m GROUP BY route"
LOCATION_TOTALS_SQL = (
    _LE
    + f", m AS ({_MLC}) SELECT location_type, location, CAST(sum(trip_count) AS BIGINT) AS trip_count "
    "FROM m GROUP BY location_type, location"
)
NIGHTLIFE_TOTALS_SQL = (
    _ND + f", m AS ({_MNC}) SELECT location, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM m GROUP BY location"
)

# Top five of the year.
TOP_ROUTES_SQL = f"WITH t AS ({ROUTE_TOTALS_SQL}) {_top('t', 'trip_count', 'route')}"
TOP_EXPENSIVE_ROUTES_SQL = f"WITH t AS ({ROUTE_MAX_FARES_SQL}) {_top('t', 'max_fare', 'route')}"
TOP_LOCATIONS_SQL = f"WITH t AS ({LOCATION_TOTALS_SQL}) {_top_per('t', 'location_type', 'trip_count', 'location')}"
TOP_NIGHTLIFE_SPOTS_SQL = f"WITH t AS ({NIGHTLIFE_TOTALS_SQL}) {_top('t', 'trip_count', 'location')}"

# Top five of every month.
MONTHLY_TOP_ROUTES_SQL = f"WITH t AS ({MONTHLY_ROUTE_COUNTS_SQL}) {_top_per('t', 'month', 'trip_count', 'route')}"
MONTHLY_TOP_EXPENSIVE_ROUTES_SQL = f"WITH t AS ({MONTHLY_ROUTE_MAX_FARES_SQL}) {_top_per('t', 'month', 'max_fare', 'route')}"
MONTHLY_TOP_LOCATIONS_SQL = (
    f"WITH t AS ({MONTHLY_LOCATION_COUNTS_SQL}) {_top_per('t', 'month, location_type', 'trip_count', 'location')}"
)
MONTHLY_TOP_NIGHTLIFE_SPOTS_SQL = (
    f"WITH t AS ({MONTHLY_NIGHTLIFE_COUNTS_SQL}) {_top_per('t', 'month', 'trip_count', 'location')}"
)

_YEAR_DIGITS = "regexp_full_match(substring(pickup_datetime, 1, 4), '[0-9]{4}')"
_YEARLY_BASE = f"{Q.NOT_HEADER} AND {_YEAR_DIGITS} AND {Q.VALID_MONTH}"

# Top five routes of every year in the data.
YEARLY_TOP_ROUTES_SQL = f"""
WITH t AS (
  SELECT CAST(substring(pickup_datetime, 1, 4) AS INTEGER) AS year, {Q.ROUTE} AS route,
         CAST(count(*) AS BIGINT) AS trip_count
  FROM rides WHERE {_YEARLY_BASE} AND {Q.nonzero(Q.ALL_COLS)}
  GROUP BY 1, 2)
{_top_per('t', 'year', 'trip_count', 'route')}
"""

# Top five nightlife cells of every year in the data.
YEARLY_TOP_NIGHTLIFE_SPOTS_SQL = f"""
WITH t AS (
  SELECT CAST(substring(pickup_datetime, 1, 4) AS INTEGER) AS year, {Q.DROPOFF_CELL} AS location,
         CAST(count(*) AS BIGINT) AS trip_count
  FROM rides WHERE {_YEARLY_BASE} AND {Q.NIGHT} AND {Q.nonzero(Q.DROPOFF_COLS)} AND {Q.in_box([Q.DROPOFF_COLS])}
  GROUP BY 1, 2)
{_top_per('t', 'year', 'trip_count', 'location')}
"""

# Rows per month of each of the four monthly tables.
MONTHLY_BREAKDOWN_SQL = (
    _RT[:-1] + ", " + _ERT[5:-1] + ", " + _LE[5:-1] + ", " + _ND[5:]
    + f"""
SELECT 'routes' AS analysis, month, CAST(count(*) AS BIGINT) AS row_count FROM ({_MRC}) GROUP BY month
UNION ALL
SELECT 'expensive_routes', month, CAST(count(*) AS BIGINT) FROM ({_MRF}) GROUP BY month
UNION ALL
SELECT 'locations', month, CAST(count(*) AS BIGINT) FROM ({_MLC}) GROUP BY month
UNION ALL
SELECT 'nightlife', month, CAST(count(*) AS BIGINT) FROM ({_MNC}) GROUP BY month
"""
)

# Published text form of the popular-routes monthly table.
MONTHLY_ROUTE_LINES_SQL = (
    f"WITH t AS ({MONTHLY_ROUTE_COUNTS_SQL}) "
    "SELECT month, lpad(CAST(month AS VARCHAR), 2, '0') || '__' || route || chr(9) || CAST(trip_count AS VARCHAR) AS line FROM t"
)

# Top five most expensive routes of every year in the data.
YEARLY_TOP_EXPENSIVE_ROUTES_SQL = f"""
WITH t AS (
  SELECT CAST(substring(pickup_datetime, 1, 4) AS INTEGER) AS year, {Q.ROUTE} AS route, max(fare_amount) AS max_fare
  FROM rides WHERE {_YEARLY_BASE} AND {Q.nonzero(Q.ALL_COLS)} AND {Q.FARE_OK}
  GROUP BY 1, 2)
{_top_per('t', 'year', 'max_fare', 'route')}
"""

_YEARLY_ENDPOINTS = f"""
FROM rides
WHERE {_YEARLY_BASE} AND {Q.nonzero(Q.ALL_COLS)} AND {Q.in_box([Q.PICKUP_COLS, Q.DROPOFF_COLS])}
"""

# Top five pickup cells and top five dropoff cells of every year in the data.
YEARLY_TOP_LOCATIONS_SQL = f"""
WITH e AS (
  SELECT CAST(substring(pickup_datetime, 1, 4) AS INTEGER) AS year, 'PICKUP' AS location_type, {Q.PICKUP_CELL} AS location {_YEARLY_ENDPOINTS}
  UNION ALL
  SELECT CAST(substring(pickup_datetime, 1, 4) AS INTEGER), 'DROPOFF', {Q.DROPOFF_CELL} {_YEARLY_ENDPOINTS}
), t AS (SELECT year, location_type, location, CAST(count(*) AS BIGINT) AS trip_count FROM e GROUP BY 1, 2, 3)
{_top_per('t', 'year, location_type', 'trip_count', 'location')}
"""
