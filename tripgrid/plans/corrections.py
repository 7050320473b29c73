"""Withdrawn, corrected and late trips: a feed of changes applied to a trip table.

A change names a trip by its key and either puts new values in its place or
withdraws it.  Of all changes of a key only the last one counts, by time of
arrival and then by number, whatever order the feed has them in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S

PUT, WITHDRAW = "put", "withdraw"


def is_valid() -> Column:
    """A change with a key and a known action, in any case."""
    return F.col("key").isNotNull() & F.coalesce(F.lower("action").isin(PUT, WITHDRAW), F.lit(False))


def change_order() -> Column:
    """What later changes have more of; a null arrival comes first."""
    return F.struct("arrived_at", "change_id")


def last_changes(changes: DataFrame) -> DataFrame:
    """(key, place, put, the other trip columns): the last valid change of every key.

    A key that changes very often is reduced in each task before the shuffle.
    """
    values = [c for c in S.TRIP_COLUMNS if c != "key"]
    row = F.struct(change_order().alias("place"), (F.lower("action") == PUT).alias("put"), *values)
    last = changes.filter(is_valid()).groupBy("key").agg(F.max(row).alias("last"))
    return last.select("key", "last.place", "last.put", *(f"last.{c}" for c in values))


def apply_changes(trips: DataFrame, changes: DataFrame) -> DataFrame:
    """The trip table after the changes: one row for each key put, none for those withdrawn, all others as they were."""
    last = last_changes(changes)
    untouched = trips.join(last.select("key"), "key", "left_anti").select(*S.TRIP_COLUMNS)
    return untouched.unionByName(last.filter("put").select(*S.TRIP_COLUMNS))
