"""Nightlife districts: dense groups of night dropoffs, whatever the grid's lines.

A dropoff is busy if enough others lie within reach of it, and busy dropoffs in
reach of each other share a district, in chains of any length.

Cells as wide as the reach make this cheap.  All busy dropoffs of a cell share a
district, so only cells have to be linked.  And a busy dropoff needs a set share
of all dropoffs in its own and the eight cells around it.  No dropoff is in more
than nine such groups, so with a share of 1/1000 at most 9,000 cells can have
busy ones, however many trips there are.  That many rows can safely be broadcast
and linked in one place.  Dropoffs are first counted per point, so a popular
address is one row.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.operators import projections as P

DECIMALS = 6
# Half a thousandth of a degree, in units of the last decimal.
REACH = 500
LEAST_DROPOFFS = 5
LEAST_SHARE = 1_000

_DISTRICT = "trip_count bigint, min_longitude double, max_longitude double, min_latitude double, max_latitude double"
_CELL = "cx bigint, cy bigint, n bigint, x0 bigint, x1 bigint, y0 bigint, y1 bigint, links array<struct<cx: bigint, cy: bigint>>"


def _cell(value: str, reach: int) -> Column:
    return F.expr(f"({value} - pmod({value}, {reach})) div {reach}")


def _around(cells: DataFrame, width: int) -> DataFrame:
    """Each cell (cx, cy) with the cells (nx, ny) up to ``width`` steps away, itself included."""
    for near, own in (("nx", F.col("cx")), ("ny", F.col("cy"))):
        cells = cells.withColumn(near, F.explode(F.sequence(own - width, own + width)))
    return cells


def _busy_part(reach: int, least: int):
    """For one cell and the points up to two cells away: its busy points summed up, and the cells its busy points reach."""

    def near(x, y, n, at_x, at_y):
        """The points (x, y), each n times, within reach of every point (at_x, at_y)."""
        import numpy as np

        xs, ys = np.unique(x), np.unique(y)
        # Sums over all points up to a row and column; both axes have their distinct values only.
        sums = np.zeros((xs.size + 1, ys.size + 1), np.int64)
        np.add.at(sums, (np.searchsorted(xs, x) + 1, np.searchsorted(ys, y) + 1), n)
        sums = sums.cumsum(axis=0).cumsum(axis=1)
        a, b = np.searchsorted(xs, at_x - reach), np.searchsorted(xs, at_x + reach, "right")
        c, d = np.searchsorted(ys, at_y - reach), np.searchsorted(ys, at_y + reach, "right")
        return sums[b, d] - sums[a, d] - sums[b, c] + sums[a, c]

    def find(key, points):
        import pandas as pd

        cx, cy = (int(k) for k in key)
        x, y, n = (points[c].to_numpy() for c in ("x", "y", "n"))
        busy = near(x, y, n, x, y) >= least
        x, y, n = x[busy], y[busy], n[busy]
        own = (x // reach == cx) & (y // reach == cy)
        if not own.any():
            return pd.DataFrame(columns=["cx", "cy", "n", "x0", "x1", "y0", "y1", "links"])
        links = []
        for i, j in ((cx - 1, cy + 1), (cx, cy + 1), (cx + 1, cy + 1), (cx + 1, cy)):  # the other four find this cell themselves
            there = (x // reach == i) & (y // reach == j)
            if near(x[there], y[there], n[there], x[own], y[own]).any():
                links.append({"cx": i, "cy": j})
        x, y = x[own], y[own]
        return pd.DataFrame([{"cx": cx, "cy": cy, "n": n[own].sum(), "x0": x.min(), "x1": x.max(), "y0": y.min(), "y1": y.max(), "links": links}])

    return find


def _joined(cells: list) -> Iterator[list]:
    """The cells of each district."""
    above = {(c.cx, c.cy): (c.cx, c.cy) for c in cells}

    def top(cell):
        while above[cell] != cell:
            above[cell] = cell = above[above[cell]]
        return cell

    for c in cells:
        for link in c.links:
            above[top((link.cx, link.cy))] = top((c.cx, c.cy))
    districts: dict = {}
    for c in cells:
        districts.setdefault(top((c.cx, c.cy)), []).append(c)
    yield from districts.values()


def dense_groups(dropoffs: DataFrame, reach: int = REACH, least: int = LEAST_DROPOFFS, share: int = LEAST_SHARE) -> DataFrame:
    """One row per district of the points (lon, lat), decimals of six places.

    A point is busy if at least ``least`` points, and one in ``share`` of all, are
    at most ``reach`` from it on both axes, itself included.
    """
    unit = 10**DECIMALS
    points = dropoffs.select(*((F.col(c) * unit).cast("bigint").alias(name) for c, name in (("lon", "x"), ("lat", "y"))))
    points = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")).select("*", _cell("x", reach).alias("cx"), _cell("y", reach).alias("cy"))
    sizes = points.groupBy("cx", "cy").agg(F.sum("n").alias("n"))
    least = max(least, -(-(sizes.agg(F.sum("n")).first()[0] or 0) // share))
    possible = _around(sizes, 1).groupBy(F.col("nx").alias("cx"), F.col("ny").alias("cy")).agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    near = _around(possible.select("cx", "cy"), 2).select(F.col("cx").alias("of_x"), F.col("cy").alias("of_y"), F.col("nx").alias("cx"), F.col("ny").alias("cy"))
    cells = points.join(F.broadcast(near), ["cx", "cy"]).groupBy("of_x", "of_y").applyInPandas(_busy_part(reach, least), _CELL).collect()
    rows = [
        (sum(c.n for c in own), *(pick(getattr(c, name) for c in own) / unit for name, pick in (("x0", min), ("x1", max), ("y0", min), ("y1", max))))
        for own in _joined(cells)
    ]
    return dropoffs.sparkSession.createDataFrame(rows, _DISTRICT)


def nightlife_districts(trips: DataFrame, rules: S.Rules | None = None) -> DataFrame:
    """(trip_count, min_longitude, max_longitude, min_latitude, max_latitude) of each nightlife district of the year."""
    rules = rules or S.Rules()
    dropoffs = P.nightlife_keys(trips, rules.year, DECIMALS, rules.box, rules.first_hour, rules.last_hour, extra=())
    return dense_groups(dropoffs.select("lon", "lat"))
