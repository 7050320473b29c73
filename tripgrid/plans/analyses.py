"""The four trip analyses: monthly tables, yearly totals and top-K rankings.

* popular routes     -- trips per directed 5-decimal route
* expensive routes   -- highest fare per directed 5-decimal route
* popular locations  -- visits per endpoint type and 4-decimal cell
* nightlife spots    -- night trips per 4-decimal dropoff cell

Monthly tables and totals group on the snapped decimals and build their
text labels afterwards.  A ranking aggregates the trips once, without the
month: sum-of-monthly-counts and max-of-monthly-maxima equal the direct count
and maximum, so the extra shuffle through the monthly table is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.functions import calendar, grid
from tripgrid.operators import aggregates as A
from tripgrid.operators import filters
from tripgrid.operators import projections as P
from tripgrid.operators.ranking import top_k, top_k_per_group

ROUTE = P.ROUTE_KEYS
CELL = P.CELL_KEYS


def _route(precision: int = S.ROUTE_PRECISION) -> F.Column:
    return grid.route_label(*ROUTE, precision).alias("route")


def _location() -> F.Column:
    return grid.cell_label(*CELL).alias("location")


# Monthly tables ------------------------------------------------------------


def monthly_route_counts(rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.ROUTE_PRECISION) -> DataFrame:
    """(month, route, trip_count): the popular-routes monthly table."""
    keyed = P.route_keys(rides, year, precision, extra=())
    counts = A.count_by(keyed, ["month", *ROUTE])
    return counts.select("month", _route(precision), "trip_count")


def monthly_route_max_fares(
    rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.ROUTE_PRECISION
) -> DataFrame:
    """(month, route, max_fare): the expensive-routes monthly table."""
    keyed = P.expensive_route_keys(rides, year, precision, extra=())
    best = A.max_by_key(keyed, ["month", *ROUTE], "fare_amount", "max_fare")
    return best.select("month", _route(precision), "max_fare")


def monthly_location_counts(
    rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.CELL_PRECISION
) -> DataFrame:
    """(month, location_type, location, trip_count): the popular-locations monthly table."""
    keyed = P.endpoint_keys(rides, year, precision, extra=())
    counts = A.count_by(keyed, ["month", "location_type", *CELL])
    return counts.select("month", "location_type", _location(), "trip_count")


def monthly_nightlife_counts(
    rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.CELL_PRECISION
) -> DataFrame:
    """(month, location, trip_count): the nightlife monthly table."""
    keyed = P.nightlife_keys(rides, year, precision, extra=())
    counts = A.count_by(keyed, ["month", *CELL])
    return counts.select("month", _location(), "trip_count")


# Totals over the year ----------------------------------------------------------


def route_totals(rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.ROUTE_PRECISION) -> DataFrame:
    """(route, trip_count) over all months of the year."""
    counts = A.count_by(P.route_keys(rides, year, precision, extra=()), list(ROUTE))
    return counts.select(_route(precision), "trip_count")


def route_max_fares(rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.ROUTE_PRECISION) -> DataFrame:
    """(route, max_fare): each route's highest valid fare of the year."""
    best = A.max_by_key(P.expensive_route_keys(rides, year, precision, extra=()), list(ROUTE), "fare_amount", "max_fare")
    return best.select(_route(precision), "max_fare")


def location_totals(rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.CELL_PRECISION) -> DataFrame:
    """(location_type, location, trip_count) over all months; the two types stay apart."""
    counts = A.count_by(P.endpoint_keys(rides, year, precision, extra=()), ["location_type", *CELL])
    return counts.select("location_type", _location(), "trip_count")


def nightlife_totals(rides: DataFrame, year: int = S.DEFAULT_YEAR, precision: int = S.CELL_PRECISION) -> DataFrame:
    """(location, trip_count): night dropoffs per cell over all months."""
    counts = A.count_by(P.nightlife_keys(rides, year, precision, extra=()), list(CELL))
    return counts.select(_location(), "trip_count")


# Roll-ups of saved monthly tables --------------------------------------------


def roll_up_counts(monthly: DataFrame, keys: list[str], value: str = "trip_count") -> DataFrame:
    """Sum a monthly count table over its months."""
    return A.sum_by(monthly, keys, value)


def roll_up_max(monthly: DataFrame, keys: list[str], value: str = "max_fare") -> DataFrame:
    """Maximum of a monthly maximum table over its months."""
    return A.max_by_key(monthly, keys, value, value)


# Rankings -----------------------------------------------------------------------


def top_routes(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> DataFrame:
    """(rank, route, trip_count): the k most travelled directed routes of the year."""
    return top_k(route_totals(rides, year), "trip_count", "route", k)


def top_expensive_routes(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> DataFrame:
    """(rank, route, max_fare): the k routes with the highest single valid fare."""
    return top_k(route_max_fares(rides, year), "max_fare", "route", k)


def top_locations(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> DataFrame:
    """(location_type, rank, location, trip_count): the k busiest cells per endpoint type."""
    return top_k_per_group(location_totals(rides, year), ["location_type"], "trip_count", "location", k)


def top_nightlife_spots(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> DataFrame:
    """(rank, location, trip_count): the k dropoff cells with the most night trips."""
    return top_k(nightlife_totals(rides, year), "trip_count", "location", k)


def monthly_top_routes(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> DataFrame:
    """(month, rank, route, trip_count): each month's k most travelled routes."""
    return top_k_per_group(monthly_route_counts(rides, year), ["month"], "trip_count", "route", k)


def monthly_top_expensive_routes(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> DataFrame:
    """(month, rank, route, max_fare): each month's k routes with the highest single valid fare."""
    return top_k_per_group(monthly_route_max_fares(rides, year), ["month"], "max_fare", "route", k)


def monthly_top_locations(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> DataFrame:
    """(month, location_type, rank, location, trip_count) per month and endpoint type."""
    return top_k_per_group(
        monthly_location_counts(rides, year), ["month", "location_type"], "trip_count", "location", k
    )


def monthly_top_nightlife_spots(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> DataFrame:
    """(month, rank, location, trip_count): each month's k busiest night dropoff cells."""
    return top_k_per_group(monthly_nightlife_counts(rides, year), ["month"], "trip_count", "location", k)


# Every year at once ---------------------------------------------------------------


def dated_in_any_year(rides: DataFrame) -> DataFrame:
    """Rows with a four-digit year prefix, a valid month and no header key, plus year and month."""
    year = calendar.year_of("pickup_datetime")
    kept = rides.filter(year.isNotNull() & filters.valid_month() & filters.not_header())
    return kept.withColumn("year", year).withColumn("month", F.substring("pickup_datetime", 6, 2).cast("int"))


def yearly_top_routes(rides: DataFrame, k: int = S.TOP_K, precision: int = S.ROUTE_PRECISION) -> DataFrame:
    """(year, rank, route, trip_count): the k most travelled routes of every year in the data."""
    kept = dated_in_any_year(rides).filter(filters.nonzero(("pickup", "dropoff")))
    keyed = kept.select("year", *P.snapped_route(precision))
    counts = A.count_by(keyed, ["year", *ROUTE])
    totals = counts.select("year", _route(), "trip_count")
    return top_k_per_group(totals, ["year"], "trip_count", "route", k)


def yearly_top_nightlife_spots(
    rides: DataFrame,
    k: int = S.TOP_K,
    precision: int = S.CELL_PRECISION,
    box: S.Box = S.CITY_BOX,
    first_hour: int = S.NIGHT_FIRST_HOUR,
    last_hour: int = S.NIGHT_LAST_HOUR,
) -> DataFrame:
    """(year, rank, location, trip_count): the k busiest night dropoff cells of every year."""
    kept = dated_in_any_year(rides).filter(
        filters.night_hours(first_hour, last_hour) & filters.nonzero(("dropoff",)) & filters.inside_box(("dropoff",), box)
    )
    keyed = kept.select(
        "year",
        grid.snap("dropoff_longitude", precision).alias("lon"),
        grid.snap("dropoff_latitude", precision).alias("lat"),
    )
    counts = A.count_by(keyed, ["year", *CELL])
    totals = counts.select("year", _location(), "trip_count")
    return top_k_per_group(totals, ["year"], "trip_count", "location", k)


def yearly_top_expensive_routes(
    rides: DataFrame,
    k: int = S.TOP_K,
    precision: int = S.ROUTE_PRECISION,
    low: float = S.FARE_LOW,
    high: float = S.FARE_HIGH,
) -> DataFrame:
    """(year, rank, route, max_fare): the k routes with the highest single valid fare in every year."""
    kept = dated_in_any_year(rides).filter(filters.nonzero(("pickup", "dropoff")) & filters.fare_ok(low, high))
    keyed = kept.select("year", *P.snapped_route(precision), "fare_amount")
    best = A.max_by_key(keyed, ["year", *ROUTE], "fare_amount", "max_fare")
    totals = best.select("year", _route(), "max_fare")
    return top_k_per_group(totals, ["year"], "max_fare", "route", k)


def yearly_top_locations(
    rides: DataFrame, k: int = S.TOP_K, precision: int = S.CELL_PRECISION, box: S.Box = S.CITY_BOX
) -> DataFrame:
    """(year, location_type, rank, location, trip_count): the k busiest cells per endpoint type in every year."""
    both = ("pickup", "dropoff")
    kept = dated_in_any_year(rides).filter(filters.nonzero(both) & filters.inside_box(both, box))
    ends = F.array(
        *[
            F.struct(
                F.lit(t).alias("location_type"),
                grid.snap(S.ENDS[e][0], precision).alias("lon"),
                grid.snap(S.ENDS[e][1], precision).alias("lat"),
            )
            for t, e in ((S.PICKUP, "pickup"), (S.DROPOFF, "dropoff"))
        ]
    )
    keyed = kept.select("year", F.inline(ends))
    counts = A.count_by(keyed, ["year", "location_type", *CELL])
    totals = counts.select("year", "location_type", _location(), "trip_count")
    return top_k_per_group(totals, ["year", "location_type"], "trip_count", "location", k)


# Sliding windows ------------------------------------------------------------------


def top_locations_by_window(
    rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K, days: int = 7, box: S.Box = S.CITY_BOX
) -> DataFrame:
    """(first_day, location_type, rank, location, trip_count): the k busiest cells of every run of days within the year.

    Trips are counted once, per day; only these counts go into each window that
    holds their day.  Trips without a valid day are left out.
    """
    keyed = P.endpoint_keys(rides, year, box=box, extra=("pickup_datetime",))
    day = calendar.clock_day("pickup_datetime").alias("day")
    daily = A.count_by(keyed.select(day, "location_type", *CELL).filter("day is not null"), ["day", "location_type", *CELL])
    first = F.greatest(F.date_sub("day", days - 1), F.make_date(F.lit(year), F.lit(1), F.lit(1)))
    last = F.least(F.col("day"), F.date_sub(F.make_date(F.lit(year), F.lit(12), F.lit(31)), days - 1))
    windows = F.when(first <= last, F.sequence(first, last, F.expr("interval 1 day")))
    held = daily.select(F.explode(windows).alias("first_day"), "location_type", *CELL, "trip_count")
    totals = A.sum_by(held, ["first_day", "location_type", *CELL], "trip_count")
    labelled = totals.select("first_day", "location_type", _location(), "trip_count")
    return top_k_per_group(labelled, ["first_day", "location_type"], "trip_count", "location", k)
