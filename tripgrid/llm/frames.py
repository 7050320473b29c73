"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

import tripgrid
from tripgrid.session import ensure_checkpoint_dir

_SHIPPED = "_tripgrid_on_workers"


def ship(spark: SparkSession) -> None:
    """Put this package on the path of the session's Python workers, once per session."""
    context, root = spark.sparkContext, Path(tripgrid.__file__).parent
    if not getattr(context, _SHIPPED, False) and root.is_dir():
        archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tripgrid-')}/tripgrid", "zip", root.parent, root.name)
        context.addPyFile(archive)
    setattr(context, _SHIPPED, True)


def give_back_memory() -> None:
    """Return freed memory to the system; idle Python workers stay alive and would keep it from the others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the C library of most Linux systems has it
    if trim is not None:
        trim(0)


def on_batches(df: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: pa.Schema) -> DataFrame:
    """Run ``step`` over the Arrow batches of every partition; it yields batches of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from step(batches)
        finally:
            give_back_memory()

    ship(df.sparkSession)
    return df.mapInArrow(run, from_arrow_schema(schema))


def as_batch(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    """The rows as one Arrow batch."""
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def row_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of an Arrow batch as Python tuples."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables that hold all rows of each of their keys; the rows come sorted by the first column."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            keys = table.column(0).to_numpy()
            whole = int(keys.searchsorted(keys[-1]))
            if whole:
                yield table.slice(0, whole)
            rest = table.slice(whole)
    if rest is not None:
        yield rest


# Spark's bitmap functions work on pieces of 32,768 bits.
PIECE_BITS = 15


def as_bitmap(rows: DataFrame, position: str) -> DataFrame:
    """(piece, bitmap): the bit positions in a column, as bitmaps of 4,096 bytes."""
    place = F.col(position).bitwiseAND(F.lit((1 << PIECE_BITS) - 1))
    return rows.groupBy(F.shiftright(position, PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(place).alias("bitmap"))


def texts(docs: DataFrame) -> DataFrame:
    """Only (doc_id, text) of the documents, with a null text as the empty one."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def join_skewed(rows: DataFrame, facts: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join one fact per key back to rows whose keys may be very uneven.

    The join also compares a checksum of the key.  Facts grouped by the key
    alone are then shuffled again for this join, and adaptive execution can
    split a hot key's rows over many tasks, which it can't do for a side that
    reuses its grouping's partitions.
    """
    check = F.xxhash64(F.lit(1), F.col(key))
    return rows.withColumn("_check", check).join(facts.withColumn("_check", check), [key, "_check"], how).drop("_check")


def keep(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it from there.

    Later steps then survive lost executors without repeating the work before.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
