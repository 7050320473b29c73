"""DuckDB SQL that states what the trip filters and projections return.

Used by the tests as an independent oracle over the same Parquet tables,
registered as views under their table names.  DuckDB snaps with a cast of
the double's shortest text to DECIMAL, which rounds half away from zero on
that text exactly as the Spark cast does.
"""

from __future__ import annotations

MONTHS = ", ".join(f"'{m:02d}'" for m in range(1, 13))
NIGHT_HOURS = "'20', '21', '22', '23', '00', '01', '02'"

NOT_HEADER = "(key IS NULL OR translate(key, 'KEY', 'key') <> 'key')"
IN_YEAR = "(pickup_datetime IS NOT NULL AND substring(pickup_datetime, 1, 4) = '2013')"
VALID_MONTH = f"(substring(pickup_datetime, 6, 2) IN ({MONTHS}))"
MONTH = "CAST(substring(pickup_datetime, 6, 2) AS INTEGER)"
NIGHT = f"(substring(pickup_datetime, 12, 2) IN ({NIGHT_HOURS}))"
FARE_OK = "(fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND fare_amount > 0 AND fare_amount <= 2000)"

PICKUP_COLS = ("pickup_longitude", "pickup_latitude")
DROPOFF_COLS = ("dropoff_longitude", "dropoff_latitude")
ALL_COLS = PICKUP_COLS + DROPOFF_COLS


def finite(cols) -> str:
    return "(" + " AND ".join(f"isfinite({c})" for c in cols) + ")"


def nonzero(cols) -> str:
    return "(" + " AND ".join(f"(isfinite({c}) AND {c} <> 0)" for c in cols) + ")"


def in_box(ends_cols) -> str:
    parts = []
    for lon, lat in ends_cols:
        parts.append(f"({lon} BETWEEN -75 AND -72 AND {lat} BETWEEN 39 AND 42)")
    return "(" + " AND ".join(parts) + ")"


def snapped_text(col: str, p: int) -> str:
    return f"CAST(TRY_CAST(TRY_CAST({col} AS VARCHAR) AS DECIMAL(18, {p})) AS VARCHAR)"


def label(cols, p: int) -> str:
    return " || ',' || ".join(snapped_text(c, p) for c in cols)


ROUTE = label(ALL_COLS, 5)
PICKUP_CELL = label(PICKUP_COLS, 4)
DROPOFF_CELL = label(DROPOFF_COLS, 4)
DATED = f"{NOT_HEADER} AND {IN_YEAR} AND {VALID_MONTH}"

# Trips valid for the route analyses: key, month, 5-decimal route.
ROUTE_TRIPS_SQL = f"""
SELECT key, {MONTH} AS month, {ROUTE} AS route
FROM rides
WHERE {DATED} AND {nonzero(ALL_COLS)}
"""

# Route trips with a fare in (0, 2000].
EXPENSIVE_ROUTE_TRIPS_SQL = f"""
SELECT key, {MONTH} AS month, {ROUTE} AS route, fare_amount
FROM rides
WHERE {DATED} AND {nonzero(ALL_COLS)} AND {FARE_OK}
"""

_ENDPOINT_BASE = f"""
FROM rides
WHERE {DATED} AND {nonzero(ALL_COLS)} AND {in_box([PICKUP_COLS, DROPOFF_COLS])}
"""

# Each valid trip as a PICKUP row and a DROPOFF row with its 4-decimal cell.
LOCATION_ENDPOINTS_SQL = f"""
SELECT key, {MONTH} AS month, 'PICKUP' AS location_type, {PICKUP_CELL} AS location {_ENDPOINT_BASE}
UNION ALL
SELECT key, {MONTH} AS month, 'DROPOFF' AS location_type, {DROPOFF_CELL} AS location {_ENDPOINT_BASE}
"""

# Night trips by 4-decimal dropoff cell.
NIGHTLIFE_DROPOFFS_SQL = f"""
SELECT key, {MONTH} AS month, {DROPOFF_CELL} AS location
FROM rides
WHERE {DATED} AND {NIGHT} AND {nonzero(DROPOFF_COLS)} AND {in_box([DROPOFF_COLS])}
"""

# Route at 5 decimals and both cells at 4 for rows with four finite coordinates.
SNAP_TRIP_COORDINATES_SQL = f"""
SELECT key, {ROUTE} AS route, {PICKUP_CELL} AS pickup_cell, {DROPOFF_CELL} AS dropoff_cell
FROM rides
WHERE {finite(ALL_COLS)}
"""


def _digits(start: int, length: int) -> str:
    part = f"substring(pickup_datetime, {start}, {length})"
    return f"CASE WHEN regexp_full_match({part}, '[0-9]{{{length}}}') THEN CAST({part} AS INTEGER) END"


# Year, month and hour sliced from the pickup text.
TRIP_CALENDAR_SQL = f"""
SELECT key, {_digits(1, 4)} AS year, {_digits(6, 2)} AS month, {_digits(12, 2)} AS hour
FROM rides
"""
