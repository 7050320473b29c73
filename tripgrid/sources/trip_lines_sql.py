r"""DuckDB SQL that states how raw trip lines parse (test oracle)."""

from __future__ import annotations

TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
DECIMAL_SHAPE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_SHAPE = r"[+-]?[0-9]+"


def lenient_double(x: str) -> str:
    t = TRIM.format(x=x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{DECIMAL_SHAPE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def lenient_int(x: str) -> str:
    t = TRIM.format(x=x)
    return f"CASE WHEN regexp_full_match({t}, '{INTEGER_SHAPE}') THEN TRY_CAST({t} AS INTEGER) END"


def field_count(arr: str) -> str:
    """Number of parts once trailing empty parts are discarded."""
    return f"coalesce(list_max(list_transform(range(1, len({arr}) + 1), lambda i: CASE WHEN {arr}[i] <> '' THEN i END)), 0)"


_CLASSIFIED = f"""
WITH s AS (SELECT file_name, byte_offset, line, string_split(line, ',') AS f FROM ride_lines),
c AS (SELECT *, {field_count('f')} AS n, translate(f[1], 'KEY', 'key') = 'key' AS is_header FROM s)
"""

# Typed trips from the raw lines: header lines and lines of fewer than 7 fields dropped.
PARSE_TRIP_LINES_SQL = (
    _CLASSIFIED
    + f"""
SELECT file_name, byte_offset, f[1] AS key, {lenient_double('f[2]')} AS fare_amount, f[3] AS pickup_datetime,
       {lenient_double('f[4]')} AS pickup_longitude, {lenient_double('f[5]')} AS pickup_latitude,
       {lenient_double('f[6]')} AS dropoff_longitude, {lenient_double('f[7]')} AS dropoff_latitude,
       {lenient_int('f[8]')} AS passenger_count
FROM c WHERE n >= 7 AND NOT is_header
"""
)

# Non-header lines with fewer than 7 fields, unchanged.
QUARANTINED_TRIP_LINES_SQL = _CLASSIFIED + "SELECT file_name, byte_offset, line FROM c WHERE n < 7 AND NOT is_header"

# The parsed lines as a trip table, for analyses that start from the raw CSV.
TRIPS_FROM_LINES_SQL = f"""
SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude,
       dropoff_latitude, passenger_count
FROM ({PARSE_TRIP_LINES_SQL})
"""
