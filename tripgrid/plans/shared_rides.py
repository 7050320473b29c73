"""Trips that could have shared a cab: begun and ended close by at nearly the same time.

Trips are joined by cells of pickup time and place.  Each is entered in every
cell within half its reach, so two trips in reach of each other meet in the cell
that holds the point halfway between them, and only that cell counts them.
Cells are several times wider than that, so a trip is in two or three on average.  Both
sides of the join are the same rows, which Spark shuffles once.

Matches are counted while they are joined.  Only those with a key that has
several different rows are kept as pairs of keys until the end, because such a
key may match twice but counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.functions import calendar, grid
from tripgrid.operators import filters
from tripgrid.plans.analyses import dated_in_any_year

DECIMALS = 6
REACH_SECONDS = 600
# In units of the last decimal: 0.002 degrees.
REACH_UNITS = 2_000

_COORDINATES = [c for end in S.ENDS.values() for c in end]


def _seconds(clock: Column) -> Column:
    """Seconds since 1970 of a time without zone."""
    return F.unix_date(clock.cast("date")).cast("bigint") * 86_400 + F.hour(clock) * 3_600 + F.minute(clock) * 60 + F.second(clock)


def _close(coordinate: str, units: int) -> Column:
    """Whether both sides' coordinates, rounded, lie within reach in exact decimals."""
    near = F.abs(F.col(f"a.{coordinate}") - F.col(f"b.{coordinate}")) <= units
    # Units are null beyond the grid's range; from 1e32 on neighbouring doubles are far apart.
    one, other = F.col(f"a.wide.{coordinate}"), F.col(f"b.wide.{coordinate}")
    one_wide, other_wide = (c.try_cast(f"decimal(38,{DECIMALS})") for c in (one, other))
    return F.coalesce(near, F.abs(one_wide - other_wide) <= F.lit(units).cast("decimal(10,0)") / 10**DECIMALS, one == other)


def _position(axis: str, side: str = "") -> Column:
    """Where a trip lies on an axis, as a double."""
    known = F.col(f"{side}{axis}").cast("double")
    return known if axis == "time" else F.coalesce(known, F.col(f"{side}wide.{axis}") * 10**DECIMALS)


def _cells(position: Column, reach: int, width: int) -> Column:
    """The cells within half the reach of a position, and a little more where doubles are far apart."""
    half = F.lit(reach / 2) + F.abs(position) * 3.4e-16
    return F.array_distinct(F.array(*(F.floor(at / width) for at in (position - half, position, position + half))))


def possible_partners(trips: DataFrame, seconds: int = REACH_SECONDS, units: int = REACH_UNITS) -> DataFrame:
    """(key, partner_count): the keys that match another one, and how many different ones they match.

    Two trips match if their pickup times are at most ``seconds`` apart and each of
    their four coordinates at most ``units`` millionths of a degree.  Trips without
    a valid pickup time match none.
    """
    kept = dated_in_any_year(trips).filter(filters.nonzero()).withColumn("clock", calendar.clock_time("pickup_datetime"))
    in_units = [(grid.snap(c, DECIMALS) * 10**DECIMALS).cast("bigint").alias(c) for c in _COORDINATES]
    rows = kept.filter("clock is not null").select("key", _seconds(F.col("clock")).alias("time"), *in_units, grid.wide_route(_COORDINATES, DECIMALS).alias("wide"))
    # Rows of a key are brought together once, both to drop copies and to see which keys have several rows.
    rows = rows.repartition("key").distinct()
    entered = rows.withColumn("several", F.count(F.lit(1)).over(Window.partitionBy("key")) > 1)

    # Reach and width of a cell.  Wider cells need fewer entries, but more comparisons.
    axes = {"time": (seconds, 2 * seconds + 1), "pickup_longitude": (units, 4 * units + 1), "pickup_latitude": (units, 4 * units + 1)}
    for axis, (reach, width) in axes.items():
        entered = entered.withColumn(f"{axis}_cell", F.explode(_cells(_position(axis), reach, width)))

    match = F.abs(F.col("a.time") - F.col("b.time")) <= seconds
    for c in _COORDINATES:
        match &= _close(c, units)
    match &= F.col("a.key") != F.col("b.key")
    for axis, (_, width) in axes.items():
        halfway = _position(axis, "a.") / 2 + _position(axis, "b.") / 2
        match &= (F.col(f"a.{axis}_cell") == F.col(f"b.{axis}_cell")) & (F.col(f"a.{axis}_cell") == F.floor(halfway / width))
    again = F.col("a.several") | F.col("b.several")
    pairs = entered.alias("a").join(entered.alias("b"), match).select(F.col("a.key").alias("key"), F.when(again, F.col("b.key")).alias("partner"))
    counts = pairs.groupBy("key").agg(F.count_if(F.col("partner").isNull()).alias("once"), F.count_distinct("partner").alias("again"))
    return counts.select("key", (F.col("once") + F.col("again")).alias("partner_count"))
