"""Approximate rankings and distinct counts of the analyses.

The rankings use Spark's ``approx_top_k`` aggregate: a task keeps a bounded
number of counters instead of every key, and only those are shuffled.  With the
default of 10,000 counters a count is off by less than 0.05% of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.functions import grid
from tripgrid.operators import projections as P
from tripgrid.operators import sketches
from tripgrid.operators.ranking import top_k, top_k_per_group

# Counters kept per task and group.
TRACKED = 10_000


def _top(keyed: DataFrame, label: Column, name: str, k: int, tracked: int, groups: tuple[str, ...] = ()) -> DataFrame:
    """(groups..., rank, name, trip_count) with estimated counts."""
    # More than k candidates are asked for, as equal counts are ranked by text.
    frequent = F.expr(f"approx_top_k({name}, {min(tracked, k + 100)}, {tracked})")
    # Keys that are all rare have no frequent one among them; then any will do, and these are as good as others.
    bucket = F.pmod(F.xxhash64(name), F.lit(2 * k))
    any_keys = F.array_compact(F.array(*(F.min(F.when(bucket == i, F.col(name))) for i in range(2 * k))))
    rare = F.transform(any_keys, lambda key: F.struct(key.alias("item"), F.lit(1).cast("bigint").alias("count")))
    found = keyed.select(*groups, label.alias(name)).groupBy(*groups).agg(F.concat(frequent, rare).alias("items"))
    counts = found.select(*groups, F.inline("items")).groupBy(*groups, F.col("item").alias(name)).agg(F.max("count").alias("trip_count"))
    return top_k_per_group(counts, list(groups), "trip_count", name, k) if groups else top_k(counts, "trip_count", name, k)


def approx_top_routes(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K, tracked: int = TRACKED) -> DataFrame:
    """(rank, route, trip_count) with estimated counts."""
    return _top(P.route_keys(rides, year, extra=()), grid.route_label(*P.ROUTE_KEYS), "route", k, tracked)


def approx_top_locations(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K, tracked: int = TRACKED) -> DataFrame:
    """(location_type, rank, location, trip_count) with estimated counts, per endpoint type."""
    return _top(P.endpoint_keys(rides, year, extra=()), grid.cell_label(*P.CELL_KEYS), "location", k, tracked, ("location_type",))


def approx_top_nightlife_spots(rides: DataFrame, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K, tracked: int = TRACKED) -> DataFrame:
    """(rank, location, trip_count) with estimated counts."""
    return _top(P.nightlife_keys(rides, year, extra=()), grid.cell_label(*P.CELL_KEYS), "location", k, tracked)


def approx_distinct_routes_per_month(rides: DataFrame, year: int = S.DEFAULT_YEAR, rsd: float = 0.01) -> DataFrame:
    """(month, distinct_routes): HyperLogLog++ estimate per month (1% standard error)."""
    keyed = P.route_keys(rides, year, extra=())
    return sketches.approx_distinct(keyed, ["month"], P.ROUTE_KEYS, rsd=rsd, name="distinct_routes")
