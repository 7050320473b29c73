"""Every route's monthly history over all years, stored so that single routes can be looked up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.functions import grid
from tripgrid.operators import filters
from tripgrid.operators import projections as P
from tripgrid.operators.ranking import top_k
from tripgrid.plans.analyses import dated_in_any_year


def route_history(trips: DataFrame, fare_low: float = S.FARE_LOW, fare_high: float = S.FARE_HIGH) -> DataFrame:
    """(route, year, month, trip_count, max_fare): one row for each month in which a route had trips.

    ``max_fare`` is the highest valid fare, null without any.
    """
    kept = dated_in_any_year(trips).filter(filters.nonzero())
    fare = F.when(filters.fare_ok(fare_low, fare_high), F.col("fare_amount")).alias("fare")
    keyed = kept.select("year", "month", *P.snapped_route(S.ROUTE_PRECISION), fare)
    months = keyed.groupBy("year", "month", *P.ROUTE_KEYS).agg(F.count(F.lit(1)).alias("trip_count"), F.max("fare").alias("max_fare"))
    return months.select(grid.route_label(*P.ROUTE_KEYS).alias("route"), "year", "month", "trip_count", "max_fare")


def write_history(history: DataFrame, path: str, row_group_bytes: int = 16 << 20) -> None:
    """Write a history in place of an earlier one, in order of the routes.

    Every file, and every row group in it, then spans a short range of routes.
    Its statistics and a Bloom filter tell a reader that it lacks a route.
    """
    ordered = history.repartitionByRange("route", "year", "month").sortWithinPartitions("route", "year", "month")
    writer = ordered.write.mode("overwrite").option("parquet.block.size", row_group_bytes)
    writer.option("parquet.bloom.filter.enabled#route", "true").parquet(path)


def look_up(spark: SparkSession, path: str, routes: Sequence[str]) -> DataFrame:
    """The history of some routes; row groups without them are not read."""
    return spark.read.parquet(path).filter(F.col("route").isin(*routes))


def busiest_routes(spark: SparkSession, path: str, year: int = S.DEFAULT_YEAR, k: int = S.TOP_K) -> list[str]:
    """The k routes with the most trips in a year, from the stored history."""
    of_year = spark.read.parquet(path).filter(F.col("year") == year)
    totals = of_year.groupBy("route").agg(F.sum("trip_count").alias("trip_count"))
    return [r.route for r in top_k(totals, "trip_count", "route", k).collect()]
