"""Near-duplicate documents by SimHash, compared around the points of a covering code.

A fingerprint's 64 bits fall into three blocks, so two fingerprints that differ
in at most ``3 r + 2`` bits agree in some block up to ``r`` bits (r = 1 for the
4 bits used by default).  The anchors of a block are the words of a covering
code with radius 1: Hamming's code on its first 15 bits with all values of the
rest.  Each fingerprint has one home, the anchor nearest to it, and is copied to
every anchor within the covering radius plus ``r``.  Two fingerprints close in
that block therefore meet at the home of either, where all their 64 bits are
compared.

The number of copies per fingerprint is fixed (about 45), and equal fingerprints
are merged first, so exact copies cost nothing.  Anchors with many fingerprints
are split: their homes are dealt over several cells, and copies go to each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.components import connected_components
from tripgrid.llm.frames import as_batch, join_skewed, keep, on_batches, row_tuples, texts, whole_keys

SHINGLE_WORDS = 4
MOST_BITS = 4
# (first bit, bits) of the three blocks.
BLOCKS = ((0, 21), (21, 21), (42, 22))
COVERED_BITS = 15
HOMES_PER_CELL = 4096
_PAIRS_AT_ONCE = 2_000_000
_PRINTS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("fingerprint", pa.int64())])
_CELLS = pa.schema([("anchor", pa.int64()), ("fingerprint", pa.int64()), ("home", pa.bool_())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set
    if it is set in over half of the shingles' XXH64 hashes, repeats included.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = [0, *ends[: max(0, len(tokens) - words)].tolist()]
    stops = (ends[min(words, len(tokens)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops, strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_documents(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) of every whole text; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield as_batch(_PRINTS, [(*row, fingerprint(text, words)) for *row, text in row_tuples(batch)])

    return on_batches(texts(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), compute, _PRINTS)


def _syndrome(values: np.ndarray | int) -> np.ndarray | int:
    """Exclusive or of the numbers (1 to 15) of the set bits: 0 for the words of Hamming's code, else the wrong bit."""
    out = values & 0
    for bit in range(COVERED_BITS):
        out = out ^ ((values >> bit) & 1) * (bit + 1)
    return out


def anchors(values: np.ndarray, bits: int, differing: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, anchor) of every anchor within the covering radius plus ``differing`` of each block value; homes come first."""
    rows, wrong = np.arange(len(values)), _syndrome(values)
    home = np.where(wrong > 0, values ^ (1 << np.maximum(wrong - 1, 0)), values)
    found = [(rows, home)]
    for flips in range(differing + 2):
        for changed in combinations(range(bits), flips):
            mask = sum(1 << bit for bit in changed)
            hit = wrong == _syndrome(mask)
            hit &= (values ^ mask) != home
            found.append((rows[hit], values[hit] ^ mask))
    row, anchor = (np.concatenate(x) for x in zip(*found, strict=True))
    return row, anchor


def _spread(prints: DataFrame, differing: int) -> DataFrame:
    """(anchor, fingerprint, home): every fingerprint at its anchors in each block."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for number, (first, bits) in enumerate(BLOCKS):
                block = (values >> first) & ((1 << bits) - 1)
                row, anchor = anchors(block, bits, differing)
                home = np.arange(len(row)) < len(values)
                columns = (anchor | number << 22, values[row], home)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _CELLS, strict=True)], schema=_CELLS)

    return on_batches(prints, spread, _CELLS)


def _close_pairs(cell: np.ndarray, prints: np.ndarray, home: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs (home, any) of the same cell with at most so many differing bits; rows are sorted by cell."""
    homes = np.flatnonzero(home)
    first, last = np.searchsorted(cell, cell[homes]), np.searchsorted(cell, cell[homes], "right")
    count = last - first
    total = np.cumsum(count)
    at = 0
    while at < len(homes):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _PAIRS_AT_ONCE, "right")))
        n = count[at:stop]
        a = np.repeat(homes[at:stop], n)
        b = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:stop], n)
        near = (np.bitwise_count(prints[a].view(np.uint64) ^ prints[b].view(np.uint64)) <= most_bits) & (prints[a] != prints[b])
        yield a[near], b[near]
        at = stop


def _joined(prints: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per fingerprint that joins the same ones as all pairs do."""
    nodes, index = np.unique(prints, return_inverse=True)
    root = np.arange(len(nodes))
    for a, b in pairs:
        a, b = index[a], index[b]
        while len(a):
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
            left = root[a] != root[b]
            a, b = a[left], b[left]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def close_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that join all of the distinct fingerprints at most so many bits apart."""
    spread = _spread(prints, most_bits // len(BLOCKS))
    # At most total / HOMES_PER_CELL anchors are this full; the others need no split.
    full = spread.where("home").groupBy("anchor").count().where(F.col("count") > HOMES_PER_CELL)
    full = full.select("anchor", F.ceil(F.col("count") / HOMES_PER_CELL).cast("int").alias("cells"))
    splits = {r.anchor: r.cells for r in full.collect()}

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            yield links([column.to_numpy() for column in table.columns])

    def links(rows: list[np.ndarray]) -> pa.RecordBatch:
        found = _joined(rows[1], _close_pairs(*rows, most_bits))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], schema=_LINKS)

    cell = F.col("anchor")
    if splits:
        cells = F.broadcast(prints.sparkSession.createDataFrame(list(splits.items()), "anchor bigint, cells int"))
        own = F.when(F.col("home"), F.array(F.pmod(F.xxhash64("fingerprint"), F.col("cells")))).otherwise(
            F.sequence(F.lit(0).cast("bigint"), F.col("cells").cast("bigint") - 1)
        )
        # A home is also a copy for the other cells of its anchor.
        both = F.when(F.col("home"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(False)))
        split = spread.join(cells, "anchor").withColumn("home", F.explode(both)).withColumn("part", F.explode(own))
        spread = spread.join(cells, "anchor", "left_anti").unionByName(
            split.select(F.col("anchor").bitwiseOR(F.shiftleft(F.col("part") + 1, 24)).alias("anchor"), "fingerprint", "home")
        )
    met = spread.select(cell, "fingerprint", "home").repartition("anchor").sortWithinPartitions("anchor")
    return on_batches(met, meet, _LINKS)


def near_copy_groups(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component_id) per document, with the fingerprint as a number."""
    rows = keep(fingerprint_documents(docs, words))
    prints = keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = connected_components(close_fingerprints(prints.select("fingerprint"), most_bits))
    member = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    member = member.withColumn("root", F.coalesce("root", "fingerprint"))
    least = member.groupBy("root").agg(F.min("first").alias("component_id"))
    known = join_skewed(member.select("fingerprint", "root"), least, "root").select("fingerprint", "component_id")
    return join_skewed(rows, known, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document, with the fingerprint as 16 hexadecimal digits.

    Documents whose fingerprints differ in at most ``most_bits`` bits are
    linked; component_id is the smallest doc_id reachable over links, itself
    included.  Texts without words all have the fingerprint 0.  A null doc_id
    gets a component_id only from others.
    """
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return near_copy_groups(docs, words, most_bits).select("doc_id", digits, "component_id")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The documents, all columns unchanged, with only the smallest doc_id of each group of near copies.

    Rows that share that doc_id all stay, and so do groups without any doc_id.
    """
    groups = near_copy_groups(docs, words, most_bits)
    gone = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), F.xxhash64(text).alias("hash"))
    return rows.join(gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left_anti").select("row.*")
