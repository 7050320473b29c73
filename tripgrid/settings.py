"""Defaults shared by every analysis: the trip schema and the rule constants.

Every constant is also a keyword argument of the function that uses it, so a
caller can rank another year, another city box or another grid without
editing this module.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Column order of the raw trip export (fixed and positional).
TRIP_COLUMNS = (
    "key",
    "fare_amount",
    "pickup_datetime",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "passenger_count",
)

TRIP_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
    ]
)

# Changes to a trip table: new values for a trip, or its withdrawal.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        *TRIP_SCHEMA.fields,
    ]
)

# Raw text lines of the trip export, one row per line.
TRIP_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Saved monthly or totals text lines, one row per line.
SAVED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# Text corpus for the word count (only the columns it reads).
DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])

# Published monthly tables of the publish job; analysis and month are folder partitions.
PUBLISHED_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("location_type", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("max_fare", T.DoubleType()),
        T.StructField("analysis", T.StringType()),
        T.StructField("month", T.IntegerType()),
    ]
)

DEFAULT_YEAR = 2013
TOP_K = 5
ROUTE_PRECISION = 5
CELL_PRECISION = 4

# Fare bounds: low is exclusive, high inclusive.
FARE_LOW = 0.0
FARE_HIGH = 2000.0

# Night window on the pickup clock: first and last hour, inclusive, wrapping midnight.
NIGHT_FIRST_HOUR = 20
NIGHT_LAST_HOUR = 2

PICKUP = "PICKUP"
DROPOFF = "DROPOFF"

# Raw coordinate columns of each trip end.
ENDS = {
    "pickup": ("pickup_longitude", "pickup_latitude"),
    "dropoff": ("dropoff_longitude", "dropoff_latitude"),
}


@dataclass(frozen=True)
class Box:
    """Closed longitude/latitude rectangle; edges are inside."""

    lon_min: float
    lon_max: float
    lat_min: float
    lat_max: float


# New York City and surroundings.
CITY_BOX = Box(lon_min=-75.0, lon_max=-72.0, lat_min=39.0, lat_max=42.0)

@dataclass(frozen=True)
class Rules:
    """What the analyses take from a trip table: the year, the city box, the fares and the hours of the night.

    Fares lie above ``fare_low`` and up to ``fare_high``.  The hours run from the
    first through the last, over midnight if the first is the larger one.
    """

    year: int = DEFAULT_YEAR
    box: Box = CITY_BOX
    fare_low: float = FARE_LOW
    fare_high: float = FARE_HIGH
    first_hour: int = NIGHT_FIRST_HOUR
    last_hour: int = NIGHT_LAST_HOUR


# Folder names of the saved text outputs, per analysis.
MONTHLY_FOLDERS = {
    "routes": "routes_by_month",
    "expensive_routes": "route_fares_by_month",
    "locations": "locations_by_month",
    "nightlife": "nightlife_by_month",
}
TOTALS_FOLDERS = {
    "routes": "routes_totals",
    "expensive_routes": "route_fares_totals",
    "locations": "locations_totals",
    "nightlife": "nightlife_totals",
}
