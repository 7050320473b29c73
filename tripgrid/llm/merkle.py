"""A Merkle manifest of a document table: one root digest, and for every document the proof that it belongs to it.

Documents become leaves, the leaves of each language form a tree, and the roots
of these trees are the leaves of one tree above them.  A proof is the list of
siblings on the way from a leaf to the root.

The trees are built in blocks: a block of 256 neighbouring nodes fits in one row,
in which all levels above it are computed, and the tops of the blocks are the
nodes of the next, 256 times smaller round.  Proofs then come from pointer
jumping.  Every node starts with the siblings next to it, a path of one step.
A self-join appends to each path the path of the node that it has reached, which
doubles its length, so that a tree of any height takes a few joins.  Only nodes
whose paths are needed later take part, and those become rare quickly.

Digests are SHA-256 over the lowercase hex text of what they combine.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.llm.frames import keep

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_BLOCK_LEVELS = 8
# A side of a join is broadcast only if it has at most so many steps or rows.
_BROADCAST = 20_000
# monotonically_increasing_id has the partition above this many bits and the row below.
_ROW_BITS = 33


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _joint(*digests: Column) -> Column:
    """The digest of other digests; null ones are left out."""
    return F.unhex(F.sha2(F.concat(*(F.coalesce(_hex(d), F.lit("")) for d in digests)), 256))


def leaf_digest(columns: Sequence[Column | str] = COLUMNS) -> Column:
    """The digest of a row: each value in text form with its length in front, ``-`` for null."""

    def framed(column: Column | str) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*(framed(c) for c in columns)), 256))


def _if_small(side: DataFrame, size: int) -> DataFrame:
    return F.broadcast(side) if size <= _BROADCAST else side


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows with ``index``, their place in their tree, and ``up``, the tree's height.

    Rows are sorted by range, so that a large tree spreads over many tasks; only
    the counts of each range are added up per tree.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = keep(ranged.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", _ROW_BITS)
    counts = rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = keep(counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(own).alias("total")))
    placed = rows.withColumn("part", part).join(_if_small(starts, starts.count()), ["tree", "part"])
    # As many levels as the last index has binary digits.
    height = F.when(F.col("total") > 1, F.length(F.bin(F.col("total") - 1))).otherwise(0)
    return placed.select(*leaves.columns, (F.col("at") + F.col("shift")).alias("index"), height.alias("up"))


def _parents(level: str) -> Column:
    """The digests above those of a block's level, two by two."""
    pairs = F.sequence(F.lit(0), F.shiftright(F.size(level) - 1, 1))
    return F.transform(pairs, lambda i: _joint(F.get(level, 2 * i), F.get(level, 2 * i + 1)))


def _with_levels(blocks: DataFrame) -> DataFrame:
    """The blocks with the digests of every level above ``level0``, as far up as their trees go."""
    for level in range(1, _BLOCK_LEVELS + 1):
        blocks = blocks.withColumn(f"level{level}", F.when(F.col("up") >= level, _parents(f"level{level - 1}")))
    return blocks


def _step(level: int, i: Column) -> Column:
    """The path from a block's i-th node on one level to the node above: one step, or none from a root."""
    own = F.col(f"level{level}")
    left, right = F.when(i % 2 == 1, F.get(own, i - 1)), F.when(i % 2 == 0, F.get(own, i + 1))
    return F.when(F.col("up") > level, F.array(F.struct(left.alias("left"), right.alias("right")))).otherwise(F.array())


def _nodes(level: int, base: int) -> Column:
    """(level, index, path) of a block's nodes on one level but for roots."""
    first = F.shiftleft("block", _BLOCK_LEVELS - level)

    def node(_: Column, i: Column) -> Column:
        return F.struct(F.lit(base + level).alias("level"), (first + i).alias("index"), _step(level, i).alias("path"))

    return F.when(F.col("up") > level, F.transform(f"level{level}", node)).otherwise(F.array())


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(tree, index, row, digest, path) of the leaves, (tree, level, index, path) of the nodes between, and (tree, root)."""
    block, lowest = F.shiftright("index", _BLOCK_LEVELS).alias("block"), F.struct("index", "digest", "row")
    blocks = leaves.groupBy("tree", "up", block).agg(F.sort_array(F.collect_list(lowest)).alias("nodes"))
    lowest, between, roots, base = None, [], [], 0
    while True:
        blocks = keep(_with_levels(blocks.withColumn("level0", F.transform("nodes", lambda x: x["digest"]))))
        if lowest is None:
            leaf = F.transform("nodes", lambda x, i: F.struct(x["index"].alias("index"), x["row"].alias("row"), x["digest"].alias("digest"), _step(0, i).alias("path")))
            lowest = blocks.select("tree", F.inline(leaf))
        levels = range(0 if base else 1, _BLOCK_LEVELS)
        between.append(blocks.select("tree", F.inline(F.flatten(F.array(*(_nodes(level, base) for level in levels))))))
        top = F.coalesce(*(F.when(F.col("up") == level, F.get(f"level{level}", F.lit(0))) for level in range(_BLOCK_LEVELS + 1)))
        roots.append(blocks.where(F.col("up") <= _BLOCK_LEVELS).select("tree", top.alias("root")))
        higher = blocks.where(F.col("up") > _BLOCK_LEVELS)
        if higher.isEmpty():
            return lowest, reduce(DataFrame.unionByName, between), reduce(DataFrame.unionByName, roots)
        tops = F.struct(F.col("block").alias("index"), F.get(f"level{_BLOCK_LEVELS}", F.lit(0)).alias("digest"))
        above = higher.groupBy("tree", (F.col("up") - _BLOCK_LEVELS).alias("up"), F.shiftright("block", _BLOCK_LEVELS).alias("block"))
        blocks, base = above.agg(F.sort_array(F.collect_list(tops)).alias("nodes")), base + _BLOCK_LEVELS


def _whole_paths(leaves: DataFrame, between: DataFrame) -> DataFrame:
    """The leaves with their paths up to the roots of their trees, by pointer jumping."""
    reach, between = 1, keep(between)
    while True:
        ahead = between.where(F.col("level") % (2 * reach) == reach)
        ahead = ahead.select("tree", F.col("level").alias("_level"), F.col("index").alias("_index"), F.col("path").alias("_path"))
        count = ahead.count()
        if not count:
            return leaves
        ahead = _if_small(ahead, count * reach)

        def jump(nodes: DataFrame, level: Column, ahead: DataFrame = ahead, reach: int = reach) -> DataFrame:
            reached = nodes.withColumns({"_level": level + reach, "_index": F.shiftright("index", reach)})
            longer = F.when(F.col("_path").isNull(), F.col("path")).otherwise(F.concat("path", "_path"))
            return reached.join(ahead, ["tree", "_level", "_index"], "left").withColumn("path", longer).select(*nodes.columns)

        leaves = jump(leaves, F.lit(0))
        between = keep(jump(between.where(F.col("level") % (2 * reach) == 0), F.col("level")))
        reach *= 2


def prove(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, the columns named in ``carry``, leaf, subroot, root and path.

    ``subroot`` is the root of the document's language and ``path`` the siblings
    from the leaf to ``root``, each to the left or to the right; a node without
    one has a step without digests.  Documents are ordered by id, null first,
    then by leaf, so the order of the rows does not matter, and a repeated row is
    one more leaf.  A null language is one of its own and comes first.  An empty
    table has no root and gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    row = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), *carry)
    leaves = docs.select(tree.alias("tree"), leaf_digest().alias("digest"), row.alias("row"), F.monotonically_increasing_id().alias("tie"))
    # Kept before the sort by range, which would otherwise read all texts twice.
    leaves = keep(leaves.withColumn("doc_id", F.col("row.doc_id")))
    lowest, between, roots = _trees(_numbered(leaves, ["doc_id", "digest", "tie"]))
    of = F.struct(F.col("tree").alias("of")).alias("row")
    subroots, above, root = _trees(_numbered(roots.select(F.lit("").alias("tree"), F.col("root").alias("digest"), of, F.col("tree").alias("name")), ["name"]))
    subroots = _whole_paths(subroots, above).join(root, "tree")
    subroots = keep(subroots.select(F.col("row.of").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("_rest")))
    proved = _whole_paths(lowest, between).join(_if_small(subroots, subroots.count()), "tree")
    return proved.select("row.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "_rest").alias("path"))


def fold(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda digest, step: _joint(step["left"], digest, step["right"]))


def path_digest(path: Column | str = "path") -> Column:
    """One digest of all siblings on a path, in hex."""
    siblings = F.transform(path, lambda step: F.concat(*(F.coalesce(_hex(step[side]), F.lit("")) for side in ("left", "right"))))
    return F.sha2(F.array_join(siblings, ""), 256)


def verify(proofs: DataFrame, leaf: str = "leaf") -> DataFrame:
    """The proofs with ``folded_root``, computed from a column of leaves, and ``verified``: whether it is the root.

    A null leaf is not verified.
    """
    folded = F.when(F.col(leaf).isNotNull(), fold(leaf))
    return proofs.withColumn("folded_root", folded).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
