"""Removing long passages that occur elsewhere in the corpus, byte by byte.

A passage is repeated when a string of ``LENGTH`` bytes in it also starts at
another place.  Suffix arrays find such strings, but not all suffixes of a
large corpus fit anywhere together, so the text is first cut to what can match:

1. Every string of ``LENGTH`` bytes belongs to the smallest hash among its
   64-byte grams, its key.  Neighbouring strings share a key in runs of about
   70, and equal strings have equal keys wherever they stand.
2. A filter of fixed size notes which keys occur more than once.  Only pieces
   of text with such a key go on, and equal pieces are merged.
3. The different pieces of a key meet in one task.  It sorts their suffixes and
   builds longest-previous-factor arrays: of the suffixes next to one in suffix
   order, the nearest on either side that stand earlier in the corpus share the
   longest prefix with it, so they tell whether it repeats something earlier.
   The mirror image, with later positions, finds what is repeated later on.
4. The repeated strings return to the documents and their bytes are removed.

Keys with very many different pieces, such as the edge of a passage that a
third of all documents quote, are not gathered in one task: their strings are
counted by hash instead.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.frames import as_bitmap, join_skewed, on_batches, row_tuples, ship, texts, whole_keys

LENGTH = 200
GRAM = 64
# Keys that occur more often may have too many pieces for one task.
CROWDED = 50_000
FILTER_BITS = 28
_GROUP_BYTES = 1_000_000
# Arrays take many times the memory of the bytes they describe, so they cover fewer at a time.
_BLOCK_BYTES = 250_000

_BASE = 0x9E3779B97F4A7C15
_SLOTS = pa.schema([("slot", pa.int64()), ("n", pa.int64())])
_PLACE = [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64())]
_PIECES = pa.schema([("key", pa.int64()), ("piece", pa.int64()), *_PLACE, ("strings", pa.int64()), ("n", pa.int64()), ("raw", pa.binary())])
_SPANS = pa.schema([("piece", pa.int64()), *_PLACE, ("n", pa.int64()), ("spans", pa.list_(pa.int64()))])
_STRINGS = pa.schema([("string", pa.int64()), ("piece", pa.int64()), *_PLACE, ("n", pa.int64()), ("at", pa.int64())])


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        own = np.full(n, base, np.uint64)
        own[0] = 1
        out.append(np.multiply.accumulate(own))
    return tuple(out)


def _runs(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, first, count, key) of the runs of neighbouring strings with the same key."""
    found, begin, size = [], 0, 0
    for end, raw in enumerate(raws, 1):
        size += len(raw)
        if size >= _BLOCK_BYTES or end == len(raws):
            document, *rest = _block_runs(raws[begin:end])
            found.append((document + begin, *rest))
            begin, size = end, 0
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _block_runs(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    text = np.frombuffer(b"".join(raws), np.uint8)
    ends = np.cumsum([len(raw) for raw in raws])
    begins = ends - [len(raw) for raw in raws]
    if len(text) < LENGTH:
        return *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(0, np.uint64)
    up, down = (p[: len(text)] for p in _powers(1 << len(text).bit_length()))
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * up, out=sums[1:])
    gram = (sums[GRAM:] - sums[:-GRAM]) * down[: len(text) - GRAM + 1]
    gram ^= gram >> np.uint64(32)
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(29)
    least, grams, span = gram, LENGTH - GRAM + 1, 1
    while span < grams:  # the minimum of up to twice as many grams each time
        step = min(span, grams - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    new = np.ones(len(least) + 1, bool)
    # A run also ends where the string leaves its smallest gram behind and meets an equal one.
    new[1:-1] = (least[1:] != least[:-1]) | (gram[: len(least) - 1] == least[:-1])
    for edge in (begins, ends - LENGTH + 1):
        new[edge[(edge >= 0) & (edge < len(new))]] = True
    edges = np.flatnonzero(new)
    first, count = edges[:-1], np.diff(edges)
    document = np.searchsorted(ends, first, "right")
    inside = first + LENGTH <= ends[document]
    first, count, document = first[inside], count[inside], document[inside]
    return document, first - begins[document], count, least[first]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[bytes]]]:
    """The rows and the UTF-8 texts (last column) of about ``_GROUP_BYTES`` at a time."""
    rows, raws, size = [], [], 0
    for batch in batches:
        for *row, text in row_tuples(batch):
            rows.append(tuple(row))
            raws.append(text.encode())
            size += len(raws[-1])
            if size >= _GROUP_BYTES:
                yield rows, raws
                rows, raws, size = [], [], 0
    if rows:
        yield rows, raws


def _slot(keys: np.ndarray) -> np.ndarray:
    """A key's bit in the filter; keys are minima, so they are mixed once more."""
    return ((keys * np.uint64(0x94D049BB133111EB)) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _key_counts(rows: DataFrame) -> DataFrame:
    """(slot, n): how many runs have a key with this filter position."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, raws in _grouped(batches):
            slots, n = np.unique(_slot(_runs(raws)[3].astype(np.uint64)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], schema=_SLOTS)

    return on_batches(rows.select("text"), count, _SLOTS).groupBy("slot").agg(F.sum("n").alias("n"))


def _pieces(rows: DataFrame, repeated: np.ndarray, with_text: bool = False, crowded: np.ndarray | None = None, inside: bool = False) -> DataFrame:
    """The pieces of text whose key may occur more than once; with ``crowded``, only those in or outside these filter positions.

    With their text, equal pieces of neighbouring documents come as one row, at
    the earliest of their ``n`` places, and a task gives the text of a piece
    only with its first row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for own, raws in _grouped(batches):
            document, first, count, key = _runs(raws)
            key = key.astype(np.uint64)
            slot = _slot(key)
            hit = np.flatnonzero((repeated[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
            if crowded is not None:
                hit = hit[np.isin(slot[hit], crowded) == inside]
            views = [memoryview(raw) for raw in raws]
            spans = zip(document[hit].tolist(), first[hit].tolist(), count[hit].tolist(), strict=True)
            piece = np.array([xxhash.xxh3_64_intdigest(views[d][a : a + n + LENGTH - 1]) for d, a, n in spans], np.uint64).view(np.int64)
            n = np.ones(len(hit), np.int64)
            if with_text:
                places = [_order(*row) for row in own]
                rank = np.empty(len(own), np.int64)
                rank[sorted(range(len(own)), key=places.__getitem__)] = np.arange(len(own))
                order = np.lexsort([first[hit], rank[document[hit]]])
                piece, at, n = np.unique(piece[order], return_index=True, return_counts=True)
                hit = hit[order][at]
            document, first, count = document[hit].tolist(), first[hit], count[hit]
            raw: list[bytes | None] = [None] * len(hit)
            if with_text:
                for i, (p, d, a, c) in enumerate(zip(piece.tolist(), document, first.tolist(), count.tolist(), strict=True)):
                    if p not in sent:
                        raw[i] = bytes(views[d][a : a + c + LENGTH - 1])
                sent.update(piece.tolist())
            columns = key[hit].view(np.int64), piece, [own[d][0] for d in document], [own[d][1] for d in document], first, count, n, raw
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECES, strict=True)], schema=_PIECES)

    return on_batches(rows.select("doc_id", "text_hash", "text"), cut, _PIECES)


def _order(doc_id: int | None, *rest: int) -> tuple:
    """Sorts places in the order of the corpus; a null doc_id comes first."""
    return (doc_id is not None, doc_id or 0, *rest)


def _ranks(keys: np.ndarray) -> np.ndarray:
    """The rank of every key among the different ones."""
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), np.uint64)
    out[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    return out


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For every index the nearest one before it with a smaller value, or -1.

    Whatever lies between an index and its candidate is larger, so a candidate
    that is too large can pass on its own candidate.
    """
    values = np.concatenate([values, [np.iinfo(np.int64).min]])  # stands for index -1
    near = np.concatenate([np.arange(-1, len(values) - 2), [-1]])
    open_ = np.flatnonzero(values[near[:-1]] > values[:-1])
    while len(open_):
        near[open_] = near[near[open_]]
        open_ = open_[values[near[open_]] > values[open_]]
    return near[:-1]


def previous_factors(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes of a byte array: does each share ``LENGTH`` bytes with an earlier one, and with a later one?

    These are the longest-previous-factor array and its mirror image, as far as
    they reach ``LENGTH``.  ``at`` holds the suffixes' positions, ascending,
    each at least ``LENGTH`` bytes before the end.
    """
    padded = np.concatenate([text, np.zeros(2 * LENGTH, np.uint8)])
    n = len(text) + LENGTH
    rank = np.zeros(n, np.uint64)
    for i in range(8):
        rank = rank << np.uint64(8) | padded[i : i + n]
    rank, depth = _ranks(rank), 8
    while 2 * depth <= LENGTH:  # ranks by twice as many bytes each time
        following = np.concatenate([rank[depth:], np.zeros(depth, np.uint64)])
        rank, depth = _ranks(rank << np.uint64(32) | following), 2 * depth
    prefix = rank[at] << np.uint64(32) | rank[at + LENGTH - depth]
    order = np.lexsort([at, prefix])  # suffix order, as deep as matters
    prefix, place = prefix[order], at[order]
    out = []
    for position in (place, -place):
        before = _nearest_smaller(position)
        after = len(position) - 1 - _nearest_smaller(position[::-1])[::-1]
        same = (before >= 0) & (prefix[before] == prefix)
        same |= (after < len(position)) & (prefix[np.minimum(after, len(position) - 1)] == prefix)
        flags = np.empty(len(at), bool)
        flags[order] = same
        out.append(flags)
    return tuple(out)


def _spans(flags: np.ndarray) -> list[int]:
    """Start and stop of each run of true values, one after the other."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).tolist()


def _matched(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """Which strings of each different piece occur in others, by suffix arrays over the pieces of whole keys."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            rows = _merged(table.to_pylist())
            keys = [row["key"] for row in rows]
            # Alone with its key, a piece has nothing to match.
            alone = [a != key != b for a, key, b in zip([None, *keys], keys, [*keys[1:], None])]
            out = [(*_facts(row), []) for row, single in zip(rows, alone, strict=True) if single and row["n"] > 1]
            group, size = [], 0
            for i, (row, single) in enumerate(zip(rows, alone, strict=True)):
                if not single:
                    group.append(row)
                    size += len(row["raw"])
                if group and (i + 1 == len(rows) or size >= _BLOCK_BYTES and keys[i + 1] != keys[i]):
                    out += _compare(group, keep_first)
                    group, size = [], 0
            if out:
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SPANS, strict=True)], schema=_SPANS)

    return on_batches(pieces.repartition("key").sortWithinPartitions("key", "piece"), match, _SPANS)


def _merged(rows: list[dict]) -> list[dict]:
    """One row for each run of equal pieces: their number, the earliest place and the text."""
    out: list[dict] = []
    for row in rows:
        last = out[-1] if out else None
        if last is None or last["piece"] != row["piece"]:
            out.append(row)
            continue
        first, other = (row, last) if _place(row) < _place(last) else (last, row)
        out[-1] = first | {"n": row["n"] + last["n"], "raw": first["raw"] or other["raw"]}
    return out


def _place(row: dict) -> tuple:
    return _order(row["doc_id"], row["text_hash"], row["start"])


def _facts(row: dict) -> tuple:
    return row["piece"], row["doc_id"], row["text_hash"], row["start"], row["n"]


def _compare(group: list[dict], keep_first: bool) -> Iterator[tuple]:
    group.sort(key=_place)
    sizes = np.array([len(row["raw"]) for row in group])
    begins, strings = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
    edges = np.cumsum(strings)
    at = np.arange(edges[-1]) + np.repeat(begins - (edges - strings), strings)
    earlier, later = previous_factors(np.frombuffer(b"".join(row["raw"] for row in group), np.uint8), at)
    flags = earlier if keep_first else earlier | later
    for row, own in zip(group, np.split(flags, edges[:-1]), strict=True):
        if row["n"] > 1 or own.any():
            yield *_facts(row), _spans(own)


def _counted(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """The same for keys with too many different pieces for one task, by the hash of every string."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = memoryview(row["raw"])
                n = len(raw) - LENGTH + 1
                own = np.array([xxhash.xxh3_64_intdigest(raw[i : i + LENGTH]) for i in range(n)], np.uint64).view(np.int64)
                columns = (own, *([x] * n for x in _facts(row)), range(n))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _STRINGS, strict=True)], schema=_STRINGS)

    strings = on_batches(pieces, split, _STRINGS)
    place = F.struct("doc_id", "text_hash", (F.col("start") + F.col("at")).alias("start"))
    total = strings.groupBy("string").agg(F.count("*").alias("pieces"), F.min(place).alias("first")).where("pieces > 1")
    hit = join_skewed(strings, total, "string")
    hit = hit.where(~place.eqNullSafe(F.col("first"))) if keep_first else hit
    found = hit.groupBy("piece").agg(F.flatten(F.collect_list(F.array("at", F.col("at") + 1))).alias("spans"))
    facts = pieces.select("piece", "doc_id", "text_hash", "start", "n").join(found, "piece", "left")
    return facts.withColumn("spans", F.coalesce("spans", F.array().cast("array<bigint>"))).where("n > 1 or size(spans) > 0")


def repeated_spans(docs: DataFrame, keep_first: bool = True, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, text_hash, spans): the byte ranges of each document to remove, as pairs of start and stop that may overlap."""
    rows = texts(docs).withColumn("text_hash", F.xxhash64("text"))
    counts = _key_counts(rows).where("n > 1").persist()
    repeated = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part in as_bitmap(counts, "slot").toLocalIterator():  # the filter's size is fixed
        repeated[part.piece * 4096 : (part.piece + 1) * 4096] = np.frombuffer(part.bitmap, np.uint8)
    full = np.array([r.slot for r in counts.where(F.col("n") > crowded).select("slot").collect()], np.int64)
    counts.unpersist()

    place = F.struct("doc_id", "text_hash", "start")
    found = _matched(_pieces(rows, repeated, True, full), keep_first)
    if len(full):
        merged = _pieces(rows, repeated, True, full, inside=True).groupBy("piece").agg(
            F.sum("n").alias("n"), F.min(place).alias("place"), F.first("raw", ignorenulls=True).alias("raw")
        )
        found = found.unionByName(_counted(merged.select("piece", "place.*", "n", "raw"), keep_first))
    found = found.select("piece", F.struct("doc_id", "text_hash", "start").alias("first"), "n", F.col("spans").alias("own"))
    each = join_skewed(_pieces(rows, repeated).drop("key", "n", "raw"), found, "piece")
    whole = ~place.eqNullSafe(F.col("first")) if keep_first else F.col("n") > 1
    strings = F.when(whole, F.array(F.lit(0).cast("bigint"), F.col("strings"))).otherwise(F.col("own"))
    # A run of strings covers the bytes up to the end of its last one.
    spans = F.transform(strings, lambda x, i: F.col("start") + x + F.when(i % 2 == 1, LENGTH - 1).otherwise(0))
    return each.select("doc_id", "text_hash", spans.alias("s")).where("size(s) > 0").groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("s")).alias("spans"))


def cut_spans(raw: bytes, spans: list[int]) -> tuple[bytes, int]:
    """What is left without the spans, and how many separate runs were removed."""
    kept, at, runs, stop = [], 0, 0, -1
    pairs = np.asarray(spans, np.int64).reshape(-1, 2)
    for a, b in pairs[np.argsort(pairs[:, 0])].tolist():
        if a > stop:
            kept.append(raw[at:a])
            runs += 1
        stop = max(stop, b)
        at = stop
    return b"".join([*kept, raw[at:]]), runs


def _with_spans(rows: DataFrame, docs: DataFrame, keep_first: bool, crowded: int) -> DataFrame:
    spans = repeated_spans(docs, keep_first, crowded).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "spans")
    return rows.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")


def remove_repeats(docs: DataFrame, keep_first: bool = True, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_bytes, n_spans, kept): the bytes of every document that are left, and how many runs were removed.

    With ``keep_first`` the earliest copy (smallest doc_id, then position)
    stays, otherwise no copy does.  A null text counts as empty; a null doc_id
    comes first.  Rows equal in doc_id and text are the same place in that
    order, so both stay or both are cut.
    """
    rows = texts(docs).withColumnRenamed("doc_id", "id")

    @F.pandas_udf("kept binary, n_spans bigint")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = [cut_spans(t.encode(), s) if s is not None else (t.encode(), 0) for t, s in zip(text, spans, strict=True)]
        return pd.DataFrame(out, columns=["kept", "n_spans"])

    ship(docs.sparkSession)
    cleaned = _with_spans(rows, docs, keep_first, crowded).select(F.col("id").alias("doc_id"), F.octet_length("text").cast("bigint").alias("n_bytes"), cut("text", "spans").alias("c"))
    return cleaned.select("doc_id", "n_bytes", "c.n_spans", "c.kept")


def removal_digests(removed: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) from the result of ``remove_repeats``."""
    gone = F.col("n_bytes") - F.octet_length("kept")
    return removed.select("doc_id", "n_bytes", gone.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_later_copies(docs: DataFrame) -> DataFrame:
    """The documents with later copies of passages removed from their texts; other columns stay, n_chars follows the text.

    A character that loses some of its bytes goes as a whole.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if s is None else cut_spans(t.encode(), s)[0].decode("utf-8", "ignore") for t, s in zip(text, spans, strict=True)], dtype=object)

    ship(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cleaned = _with_spans(rows, docs, True, CROWDED).select("row", F.when(F.col("spans").isNotNull(), cut("text", "spans")).otherwise(F.col("row.text")).alias("cleaned"))
    return cleaned.select(*(_column(name) for name in docs.columns))


def _column(name: str) -> Column:
    if name == "text":
        return F.col("cleaned").alias(name)
    if name == "n_chars":
        same = F.col("cleaned").eqNullSafe(F.col("row.text"))
        return F.when(same, F.col("row.n_chars")).otherwise(F.length("cleaned")).alias(name)
    return F.col("row").getField(name).alias(name)
