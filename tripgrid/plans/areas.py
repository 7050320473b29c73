"""Trips between named areas of the city, which may have any shape.

Which area a point lies in can't be found by an equality join, and a join of all
trips with all areas would test every pair.  Here the areas go to the tasks in
blocks of bounded size, in order of their ids.  A task tests whole columns of
points at once, and only those that have no area yet and lie in the next one's
bounding box, so most points meet few areas.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid import settings as S
from tripgrid.operators import filters
from tripgrid.operators import projections as P

# Corners that a block of areas may have: a few MB per task.
BLOCK_CORNERS = 200_000
_ENDS = {"from_area": S.ENDS["pickup"], "to_area": S.ENDS["dropoff"]}


def _usable(areas: DataFrame) -> DataFrame:
    """(area_id, lon, lat): the corners of areas with three or more points, all of them finite."""
    corners = areas.select("area_id", F.col("boundary.lon").alias("lon"), F.col("boundary.lat").alias("lat"))
    for axis in ("lon", "lat"):
        finite = F.forall(axis, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
        corners = corners.filter(finite)
    return corners.filter(F.size("lon") >= 3).orderBy("area_id")


def _blocks(areas: DataFrame) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    block, corners = [], 0
    for area in _usable(areas).toLocalIterator():
        block.append((area.area_id, np.array(area.lon), np.array(area.lat)))
        corners += len(area.lon)
        if corners >= BLOCK_CORNERS:
            yield block
            block, corners = [], 0
    if block:
        yield block


def _finder(areas: list[tuple[int, np.ndarray, np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step that fills in the area of every end that has none yet.

    A point is inside an area if an odd number of sides cross its latitude to the
    east of it; a side includes its lower end.  The functions are nested so that
    they travel to the tasks by themselves.
    """
    ends, ids = _ENDS, np.array([area_id for area_id, _, _ in areas])

    def inside(x: np.ndarray, y: np.ndarray, lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
        odd = np.zeros(lon.size, bool)
        for x1, y1, x2, y2 in zip(x, y, np.roll(x, -1), np.roll(y, -1), strict=True):
            if y1 != y2:
                crossed = (lat >= min(y1, y2)) & (lat < max(y1, y2))
                odd ^= crossed & (x1 + (lat - y1) * (x2 - x1) / (y2 - y1) > lon)
        return odd

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, columns in ends.items():
                lon, lat = (batch.column(c).to_numpy(zero_copy_only=False) for c in columns)
                at = batch.schema.get_field_index(name)
                missing = batch.column(at).is_null().to_numpy(zero_copy_only=False).copy()
                found = batch.column(at).fill_null(0).to_numpy(zero_copy_only=False).copy()
                for area_id, (_, x, y) in zip(ids, areas, strict=True):
                    near = np.flatnonzero(missing & (lon >= x.min()) & (lon <= x.max()) & (lat >= y.min()) & (lat <= y.max()))
                    hits = near[inside(x, y, lon[near], lat[near])]
                    found[hits], missing[hits] = area_id, False
                batch = batch.set_column(at, name, pa.array(found, pa.int64(), mask=missing))
            yield batch

    return find


def with_areas(trips: DataFrame, areas: DataFrame) -> DataFrame:
    """The trips with ``from_area`` and ``to_area``: the lowest area_id that holds each end, null if none does.

    A boundary joins its points in order and the last to the first.  Boundaries
    with fewer than three points or with an unreadable one hold nothing.
    """
    out = trips.withColumns({name: F.lit(None).cast("bigint") for name in _ENDS})
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in out.schema])
    for block in _blocks(areas):
        out = out.mapInArrow(_finder(block), schema)
    return out


def area_flows(trips: DataFrame, areas: DataFrame, rules: S.Rules | None = None) -> DataFrame:
    """(month, from_area, to_area, trip_count, median_fare): trips of the year between areas.

    Takes the trips that count for routes.  The median is exact and over valid
    fares.  Trips are first counted per fare, so a busy pair of areas does not
    reach one task trip by trip.
    """
    rules = rules or S.Rules()
    fare = F.when(filters.fare_ok(rules.fare_low, rules.fare_high), F.col("fare_amount")).alias("fare")
    ends = [c for end in S.ENDS.values() for c in end]
    kept = P.route_keys(trips, rules.year, extra=(*ends, "fare_amount")).select("month", *ends, fare)
    keys = ["month", *_ENDS]
    counts = with_areas(kept, areas).groupBy(*keys, "fare").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(F.sum("n").alias("trip_count"), F.percentile("fare", F.lit(0.5), F.col("n")).alias("median_fare"))
