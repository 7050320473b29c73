"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.frames import join_skewed, keep


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every linked node; ``links`` has long columns a and b.

    Each round makes every node's larger neighbours, and then its smaller ones,
    point at the smallest node next to it.  The links of a component so turn
    into a star around its smallest node, in a number of rounds that grows with
    the logarithm of its size.  No node's neighbours are ever collected: a round
    is two minimum aggregations and two joins.  Nodes without links to others
    are not in the result.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = join_skewed(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = join_skewed(large, least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
        edges = keep(small.where("a <> b").distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Changes when the set of edges does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
