"""DuckDB SQL that states what each trip filter keeps (test oracle)."""

from __future__ import annotations

from tripgrid.operators import projections_sql as Q

_ALL = "SELECT key, fare_amount, pickup_datetime, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, passenger_count FROM rides"

DROP_HEADER_ROWS_SQL = f"{_ALL} WHERE {Q.NOT_HEADER}"
TRIPS_IN_YEAR_SQL = f"{_ALL} WHERE {Q.IN_YEAR}"
NONZERO_COORDINATES_SQL = f"{_ALL} WHERE {Q.nonzero(Q.ALL_COLS)}"
WITHIN_BOX_SQL = f"{_ALL} WHERE {Q.in_box([Q.PICKUP_COLS, Q.DROPOFF_COLS])}"
FARE_IN_RANGE_SQL = f"{_ALL} WHERE {Q.FARE_OK}"
NIGHT_HOUR_TRIPS_SQL = f"{_ALL} WHERE {Q.NIGHT}"
