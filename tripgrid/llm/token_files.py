"""Writing a corpus as compressed token ids, and reading it back.

A token file is a Parquet dataset with one row per segment, so it can lie on
any storage that Spark writes to.  Segments hold whole documents in ascending
order of doc_id: their ids as coded by ``range_coder`` (blocks that can be
checked one by one), the doc_ids and the number of ids of each document.
``part`` and ``segment`` give the order of segments.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.llm.frames import as_batch, on_batches, row_tuples, texts
from tripgrid.llm.range_coder import decode_ids, encode_ids
from tripgrid.llm.token_ids import ID_BYTES, document_ids

SEGMENT_IDS = 4_000_000
_SEGMENTS = pa.schema(
    [
        ("part", pa.int64()),
        ("segment", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
_CHECKS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str) -> None:
    """Encode every whole text and its end id, and write them in ascending order of doc_id.

    Equal ids are ordered by text, null ids come first, and a null text is the
    end id alone.  An empty table gives an empty dataset.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = segment = size = 0
        doc_ids: list[int | None] = []
        held: list[bytes] = []

        def done() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            return as_batch(_SEGMENTS, [(part, segment, len(ids), doc_ids, [len(x) // ID_BYTES for x in held], encode_ids(ids))])

        for batch in batches:
            parts, own, documents = (c.to_pylist() for c in batch.columns)
            for part, doc_id, ids in zip(parts, own, document_ids(documents, tokenizer_file), strict=True):
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids) // ID_BYTES
                if size >= SEGMENT_IDS:
                    yield done()
                    segment, size, doc_ids, held = segment + 1, 0, [], []
        if held:
            yield done()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text"), F.col("text")]
    ordered = texts(docs).repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    numbered = ordered.select(F.spark_partition_id().cast("bigint").alias("part"), "doc_id", "text")
    on_batches(numbered, encode, _SEGMENTS).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments with ``before``, the number of ids in all earlier ones."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()  # one number per written partition
    total, before = 0, []
    for row in sizes:
        before.append((row.part, total))
        total += row.n
    parts = F.broadcast(spark.createDataFrame(before, "part bigint, part_start bigint"))
    earlier = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.select("part", "segment", "n_tokens").join(parts, "part")
    starts = starts.select("part", "segment", (F.col("part_start") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("before"))
    # One short row per segment of millions of ids.
    return rows.join(F.broadcast(starts), ["part", "segment"]).select("before", "doc_ids", "lengths", "data")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, int, bytes]]]:
    """(doc_id, start, ids) of the documents of one segment after the other."""
    for batch in batches:
        for start, doc_ids, lengths, data in row_tuples(batch):
            ids, at, rows = decode_ids(data), 0, []
            for doc_id, n in zip(doc_ids, lengths, strict=True):
                rows.append((doc_id, start + at, ids[at : at + n].tobytes()))
                at += n
            yield rows


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): ids as little-endian unsigned 32-bit integers, start counts those of all documents before."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (as_batch(_DOCUMENTS, rows) for rows in _decoded(batches))

    return on_batches(_segments(spark, path), decode, _DOCUMENTS)


def check_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document as read back from the files."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _decoded(batches):
            yield as_batch(_CHECKS, [(doc_id, start, len(ids) // ID_BYTES, zlib.crc32(ids)) for doc_id, start, ids in rows])

    return on_batches(_segments(spark, path), check, _CHECKS)
