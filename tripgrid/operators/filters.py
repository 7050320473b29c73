"""Row filters of the trip analyses.

Each function takes a DataFrame with the trip columns and returns the rows
that pass; nothing is deduplicated, so repeated rows stay repeated.  All are
built-in expressions, so they stay inside whole-stage code generation and
the prefix and range tests reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.functions import calendar, numbers, text


def _end_columns(ends: Iterable[str]) -> list[str]:
    cols: list[str] = []
    for end in ends:
        cols.extend(S.ENDS[end])
    return cols


# Predicates -----------------------------------------------------------------


def not_header(key: str = "key") -> Column:
    return text.not_header_key(key)


def in_year(year: int = S.DEFAULT_YEAR, column: str = "pickup_datetime") -> Column:
    return F.col(column).isNotNull() & calendar.starts_with_year(column, year)


def valid_month(column: str = "pickup_datetime") -> Column:
    return calendar.has_valid_month(column)


def readable_coordinates(ends: Iterable[str] = ("pickup", "dropoff")) -> Column:
    """Every checked coordinate is present and finite."""
    cond = F.lit(True)
    for c in _end_columns(ends):
        cond = cond & numbers.is_finite(c)
    return cond


def nonzero(ends: Iterable[str] = ("pickup", "dropoff")) -> Column:
    """Every checked coordinate is present, finite and not 0 (either sign)."""
    cond = readable_coordinates(ends)
    for c in _end_columns(ends):
        cond = cond & (F.col(c) != F.lit(0.0))
    return cond


def inside_box(ends: Iterable[str] = ("pickup", "dropoff"), box: S.Box = S.CITY_BOX) -> Column:
    """Raw coordinates of every checked end lie in the closed box; NULL and NaN fail."""
    cond = F.lit(True)
    for end in ends:
        lon, lat = S.ENDS[end]
        cond = cond & F.col(lon).between(box.lon_min, box.lon_max) & F.col(lat).between(box.lat_min, box.lat_max)
    return cond


def fare_ok(low: float = S.FARE_LOW, high: float = S.FARE_HIGH, column: str = "fare_amount") -> Column:
    """low < fare <= high; Spark orders NaN above every number, so NaN fails."""
    fare = F.col(column)
    return fare.isNotNull() & ~F.isnan(fare) & (fare > F.lit(low)) & (fare <= F.lit(high))


def night_hours(
    first: int = S.NIGHT_FIRST_HOUR, last: int = S.NIGHT_LAST_HOUR, column: str = "pickup_datetime"
) -> Column:
    return calendar.hour_in_window(column, first, last)


# DataFrame filters ------------------------------------------------------------


def drop_header_rows(df: DataFrame, key: str = "key") -> DataFrame:
    """Drop stray header rows, recognised by a key of 'key' in any ASCII case."""
    return df.filter(not_header(key))


def require_fields(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose listed fields are readable: present, and finite for numbers.

    Each analysis names only the fields it reads, so a row with an unreadable
    fare still counts for the analyses that never look at the fare.
    """
    cond = F.lit(True)
    for c in columns:
        kind = df.schema[c].dataType.typeName()
        cond = cond & (numbers.is_finite(c) if kind in ("double", "float") else F.col(c).isNotNull())
    return df.filter(cond)


def trips_in_year(df: DataFrame, year: int = S.DEFAULT_YEAR, column: str = "pickup_datetime") -> DataFrame:
    """Keep rows whose pickup text starts with the year; nothing else is checked."""
    return df.filter(in_year(year, column))


def nonzero_coordinates(df: DataFrame, ends: Iterable[str] = ("pickup", "dropoff")) -> DataFrame:
    """Keep rows whose checked coordinates are present, finite and non-zero."""
    return df.filter(nonzero(ends))


def within_box(df: DataFrame, ends: Iterable[str] = ("pickup", "dropoff"), box: S.Box = S.CITY_BOX) -> DataFrame:
    """Keep rows whose checked ends lie inside the box, judged before snapping."""
    return df.filter(inside_box(ends, box))


def fare_in_range(df: DataFrame, low: float = S.FARE_LOW, high: float = S.FARE_HIGH) -> DataFrame:
    """Keep rows with low < fare_amount <= high."""
    return df.filter(fare_ok(low, high))


def night_hour_trips(df: DataFrame, first: int = S.NIGHT_FIRST_HOUR, last: int = S.NIGHT_LAST_HOUR) -> DataFrame:
    """Keep rows picked up between first:00:00 and last:59:59 on the clock as written."""
    return df.filter(night_hours(first, last))
