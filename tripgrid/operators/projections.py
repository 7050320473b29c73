"""Per-analysis trip projections: validate, snap and key each trip.

Every analysis has its own validity rules, so there is no shared "clean
trips" step.  The keyed forms (``*_keys``) carry the snapped coordinates as
decimals and are what the aggregates group on; the labelled forms add the
text labels that users see.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.functions import calendar, grid
from tripgrid.operators import filters

ROUTE_KEYS = ("plon", "plat", "dlon", "dlat", "wide")
CELL_KEYS = ("lon", "lat")


def _dated(rides: DataFrame, year: int) -> DataFrame:
    """Header, year and month checks shared by all analyses."""
    # The year prefix is the most selective and cheapest test, so it runs first.
    return rides.filter(filters.in_year(year) & filters.valid_month() & filters.not_header())


def _month() -> F.Column:
    return F.substring("pickup_datetime", 6, 2).cast("int").alias("month")


def snapped_route(precision: int) -> list[F.Column]:
    return [
        grid.snap("pickup_longitude", precision).alias("plon"),
        grid.snap("pickup_latitude", precision).alias("plat"),
        grid.snap("dropoff_longitude", precision).alias("dlon"),
        grid.snap("dropoff_latitude", precision).alias("dlat"),
        grid.wide_route([c for end in ("pickup", "dropoff") for c in S.ENDS[end]], precision).alias("wide"),
    ]


def trips_in_zone(trips: DataFrame, zone: str, year: int) -> DataFrame:
    """The trips of a year by another zone's clock: their UTC pickup text becomes that clock's.

    Trips whose text is not a valid time are dropped.  A clock is less than a day
    from UTC, so only neighbouring years are looked at, which the scan can skip by.
    """
    column = "pickup_datetime"
    near = reduce(or_, (calendar.starts_with_year(column, f"{y:04d}") for y in (year - 1, year, year + 1)))
    return trips.filter(near).withColumn(column, calendar.in_zone(column, zone)).filter(filters.in_year(year))


# Keyed forms ---------------------------------------------------------------


def route_keys(
    rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.ROUTE_PRECISION, extra: tuple[str, ...] = ("key",)
) -> DataFrame:
    """Trips valid for the route analyses: (extra..., month, plon, plat, dlon, dlat, wide).

    No bounding box: far-away and swapped points stay.
    """
    kept = _dated(rides, year).filter(filters.nonzero(("pickup", "dropoff")))
    return kept.select(*extra, _month(), *snapped_route(precision))


def expensive_route_keys(
    rides: DataFrame,
    year: int = S.DEFAULT_YEAR,
    precision: int = S.ROUTE_PRECISION,
    low: float = S.FARE_LOW,
    high: float = S.FARE_HIGH,
    extra: tuple[str, ...] = ("key",),
) -> DataFrame:
    """Route trips that also have a fare in (low, high]: adds fare_amount."""
    kept = _dated(rides, year).filter(
        filters.nonzero(("pickup", "dropoff")) & filters.fare_ok(low, high)
    )
    return kept.select(*extra, _month(), *snapped_route(precision), "fare_amount")


def endpoint_keys(
    rides: DataFrame,
    year: int = S.DEFAULT_YEAR,
    precision: int = S.CELL_PRECISION,
    box: S.Box = S.CITY_BOX,
    extra: tuple[str, ...] = ("key",),
) -> DataFrame:
    """Each valid trip as a PICKUP row and a DROPOFF row: (extra..., month, location_type, lon, lat).

    Both ends must be non-zero and inside the box, else the trip yields
    neither row.  The two rows come from one scan through a generator.
    """
    kept = _dated(rides, year).filter(filters.nonzero(("pickup", "dropoff")) & filters.inside_box(("pickup", "dropoff"), box))
    ends = F.array(
        F.struct(
            F.lit(S.PICKUP).alias("location_type"),
            grid.snap("pickup_longitude", precision).alias("lon"),
            grid.snap("pickup_latitude", precision).alias("lat"),
        ),
        F.struct(
            F.lit(S.DROPOFF).alias("location_type"),
            grid.snap("dropoff_longitude", precision).alias("lon"),
            grid.snap("dropoff_latitude", precision).alias("lat"),
        ),
    )
    return kept.select(*extra, _month(), F.inline(ends))


def nightlife_keys(
    rides: DataFrame,
    year: int = S.DEFAULT_YEAR,
    precision: int = S.CELL_PRECISION,
    box: S.Box = S.CITY_BOX,
    first_hour: int = S.NIGHT_FIRST_HOUR,
    last_hour: int = S.NIGHT_LAST_HOUR,
    extra: tuple[str, ...] = ("key",),
) -> DataFrame:
    """Night trips by dropoff cell: (extra..., month, lon, lat).

    Only the dropoff point is read; the month is the pickup's month.
    """
    kept = _dated(rides, year).filter(
        filters.night_hours(first_hour, last_hour)
        & filters.nonzero(("dropoff",))
        & filters.inside_box(("dropoff",), box)
    )
    return kept.select(
        *extra,
        _month(),
        grid.snap("dropoff_longitude", precision).alias("lon"),
        grid.snap("dropoff_latitude", precision).alias("lat"),
    )


# Labelled forms -------------------------------------------------------------


def route_trips(rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.ROUTE_PRECISION) -> DataFrame:
    """(key, month, route) for every trip valid for the route analyses."""
    keyed = route_keys(rides, year, precision)
    return keyed.select("key", "month", grid.route_label(*ROUTE_KEYS, precision).alias("route"))


def expensive_route_trips(
    rides: DataFrame,
    year: int = S.DEFAULT_YEAR,
    precision: int = S.ROUTE_PRECISION,
    low: float = S.FARE_LOW,
    high: float = S.FARE_HIGH,
) -> DataFrame:
    """(key, month, route, fare_amount) for trips valid for the expensive-route analysis."""
    keyed = expensive_route_keys(rides, year, precision, low, high)
    return keyed.select("key", "month", grid.route_label(*ROUTE_KEYS, precision).alias("route"), "fare_amount")


def location_endpoints(
    rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.CELL_PRECISION, box: S.Box = S.CITY_BOX
) -> DataFrame:
    """(key, month, location_type, location): two rows per valid trip."""
    keyed = endpoint_keys(rides, year, precision, box)
    return keyed.select("key", "month", "location_type", grid.cell_label("lon", "lat").alias("location"))


def nightlife_dropoffs(
    rides: DataFrame,
    year: int = S.DEFAULT_YEAR,
    precision: int = S.CELL_PRECISION,
    box: S.Box = S.CITY_BOX,
    first_hour: int = S.NIGHT_FIRST_HOUR,
    last_hour: int = S.NIGHT_LAST_HOUR,
) -> DataFrame:
    """(key, month, location) for night trips, by their dropoff cell."""
    keyed = nightlife_keys(rides, year, precision, box, first_hour, last_hour)
    return keyed.select("key", "month", grid.cell_label("lon", "lat").alias("location"))


def snap_trip_coordinates(
    rides: DataFrame, route_precision: int = S.ROUTE_PRECISION, cell_precision: int = S.CELL_PRECISION
) -> DataFrame:
    """(key, route, pickup_cell, dropoff_cell) for every row with four finite coordinates."""
    coords = [c for end in ("pickup", "dropoff") for c in S.ENDS[end]]
    kept = rides.filter(filters.readable_coordinates())
    fine, coarse = ([grid.coordinate_text(c, p) for c in coords] for p in (route_precision, cell_precision))
    return kept.select(
        "key",
        F.concat_ws(",", *fine).alias("route"),
        F.concat_ws(",", *coarse[:2]).alias("pickup_cell"),
        F.concat_ws(",", *coarse[2:]).alias("dropoff_cell"),
    )


def trip_calendar(rides: DataFrame) -> DataFrame:
    """(key, year, month, hour) sliced from the pickup text; NULL where not digits."""
    return rides.select(
        "key",
        calendar.year_of("pickup_datetime").alias("year"),
        calendar.month_of("pickup_datetime").alias("month"),
        calendar.hour_of("pickup_datetime").alias("hour"),
    )


__all__ = [
    "ROUTE_KEYS",
    "CELL_KEYS",
    "route_keys",
    "expensive_route_keys",
    "endpoint_keys",
    "nightlife_keys",
    "route_trips",
    "expensive_route_trips",
    "location_endpoints",
    "nightlife_dropoffs",
    "snap_trip_coordinates",
    "trip_calendar",
]
