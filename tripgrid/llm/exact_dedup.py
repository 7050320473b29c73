"""Exact deduplication that shuffles only rows that may be repeated.

Two passes over the documents, both inside the JVM.  The first sets two bits
per text in a Bloom filter, but only bits that at least two rows hit.  The
second looks every text up: a text that occurs twice finds both of its bits
set, so a row that misses one is unique and passes straight through.  Only the
other rows are grouped by their SHA-256.

The filter has a fixed size, so its broadcast does not grow with the data
(2**26 bits are 8 MB).  With n rows about (2 n / 2**26)**2 of the unique rows
are grouped needlessly; more bits lower that share, and no setting changes the
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.frames import PIECE_BITS, as_bitmap, join_skewed, texts

FILTER_BITS = 26


def _positions(text: Column, bits: int) -> list[Column]:
    """The two filter positions of a text: the upper and the lower bits of one hash."""
    h = F.xxhash64(text)
    return [F.shiftrightunsigned(h, 64 - bits), h.bitwiseAND(F.lit((1 << bits) - 1))]


def repeated_bits(rows: DataFrame, text: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """(piece, bitmap): the filter positions that two or more rows hit."""
    hits = rows.select(F.explode(F.array_distinct(F.array(*_positions(F.col(text), bits)))).alias("position"))
    return as_bitmap(hits.groupBy("position").count().where("count > 1"), "position")


def flag_possible_repeats(rows: DataFrame, text: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """The rows with a boolean ``_repeated``: false only for texts that occur once."""
    lookup, found = repeated_bits(rows, text, bits), F.lit(True)
    out = rows
    for i, position in enumerate(_positions(F.col(text), bits)):
        piece = F.broadcast(lookup.select(F.col("piece").alias(f"_piece{i}"), F.col("bitmap").alias(f"_bitmap{i}")))
        out = out.withColumn(f"_position{i}", position)
        out = out.join(piece, F.shiftright(f"_position{i}", PIECE_BITS) == F.col(f"_piece{i}"), "left")
        place = F.col(f"_position{i}").bitwiseAND(F.lit((1 << PIECE_BITS) - 1)).cast("int")
        byte = F.conv(F.hex(F.substring(F.col(f"_bitmap{i}"), F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
        found = found & F.coalesce(F.getbit(byte, place.bitwiseAND(F.lit(7))) == 1, F.lit(False))
    return out.select(*rows.columns, found.alias("_repeated"))


def exact_copies(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical; a null text equals the empty one.  The row
    with the largest doc_id of each group stays.  Rows of a group that also
    share that doc_id can't be told apart and are all marked as kept; a null
    doc_id is smaller than any other.  An empty table gives no rows.
    """
    rows = flag_possible_repeats(texts(docs), bits=bits).select("doc_id", F.sha2("text", 256).alias("text_sha256"), "_repeated")
    once = rows.where("not _repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    maybe = rows.where("_repeated").drop("_repeated")
    groups = maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    again = join_skewed(maybe, groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
    return once.unionByName(again)


def drop_exact_copies(docs: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """The documents, all columns unchanged, with one row left of every text.

    The row with the largest doc_id stays, and one of several rows that share
    it.  Unique rows are not shuffled.
    """
    packed = texts(docs.select("doc_id", "text")).columns  # fails early, by name, on tables without them
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(packed[0]).cast("bigint").alias("id"), text.alias("text"))
    rows = flag_possible_repeats(rows, bits=bits)
    maybe = rows.where("_repeated").select("row", "id", F.sha2("text", 256).alias("sha"))
    last = maybe.groupBy("sha").agg(F.max("id").alias("keep_id"))
    left = join_skewed(maybe, last, "sha").where(F.col("id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["sha"])
    return rows.where("not _repeated").select("row.*").unionByName(left.select("row.*"))
