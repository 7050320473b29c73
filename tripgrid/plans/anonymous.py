"""Routes published so that no single trip can be recognised.

A route that few trips share is named at fewer decimals, step by step, until
enough trips share the coarser one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.functions import grid
from tripgrid.operators import projections as P
from tripgrid.session import ensure_checkpoint_dir

LEAST_TRIPS = 10
DECIMALS = (5, 4, 3, 2, 1)
# Every route with more than a thousandth of the trips is among this many of the largest.
_LARGEST = 1_000

_COORDINATES = [c for end in S.ENDS.values() for c in end]


def anonymous_routes(trips: DataFrame, year: int = S.DEFAULT_YEAR, least: int = LEAST_TRIPS, decimals: Sequence[int] = DECIMALS) -> DataFrame:
    """(decimals, route, trip_count): each trip of the year counts in exactly one row.

    A route is published at the most decimals at which at least ``least`` trips
    with different keys share it; trips published earlier don't help.  A repeated
    trip is counted, but does not make a route less rare.  The trips that stay
    rare at every number of decimals form a last row, with 0 decimals and no route.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    left = P.route_keys(trips, year, extra=("key", *_COORDINATES)).select("key", *_COORDINATES)
    published = []
    for places in decimals:
        snapped = left.select("key", *_COORDINATES, *P.snapped_route(places))
        named = snapped.select("key", *_COORDINATES, grid.route_label(*P.ROUTE_KEYS, places).alias("route"))
        sizes = named.groupBy("route").agg(F.count_distinct("key").alias("keys"), F.count(F.lit(1)).alias("trip_count"))
        shared = sizes.filter(F.col("keys") >= least).select(F.lit(places).alias("decimals"), "route", "trip_count").checkpoint()
        published.append(shared)
        # The trips of the largest routes go before the others are shuffled, so none of these is large.
        largest = F.broadcast(shared.orderBy(F.desc("trip_count")).limit(_LARGEST).select("route"))
        left = named.join(largest, "route", "left_anti").join(shared, "route", "left_anti").drop("route").checkpoint()
    rest = left.agg(F.count(F.lit(1)).alias("trip_count")).filter("trip_count > 0")
    published.append(rest.select(F.lit(0).alias("decimals"), F.lit(None).cast("string").alias("route"), "trip_count"))
    return reduce(DataFrame.unionByName, published)
