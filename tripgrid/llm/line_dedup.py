"""Removing passages of three or more lines that were seen before.

Every three consecutive lines of a document form a window.  Windows are hashed
and counted over the whole corpus; of a window that occurs more than once, the
first occurrence (smallest doc_id, then line) stays, and the lines covered by
any later one are removed.  Overlapping windows merge, so longer passages go as
a whole.  Every removed line still stands at an earlier place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.frames import as_batch, join_skewed, on_batches, row_tuples, texts

WINDOW = 3
_CLEANED = pa.schema([("doc_id", pa.int64()), ("n_lines", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])


def later_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, starts): where later occurrences of repeated windows begin."""
    rows = texts(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n", -1).alias("lines"))
    parts = ", ".join(f"lines[i + {k}]" for k in range(window))
    hashes = F.expr(f"transform(sequence(0, size(lines) - {window}), i -> xxhash64({parts}))")
    windows = rows.where(F.size("lines") >= window).select("doc_id", "text_hash", F.posexplode(hashes).alias("start", "window"))
    place = F.struct("doc_id", "text_hash", "start")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = join_skewed(windows, first, "window").where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("start").alias("starts"))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_lines, n_removed, text) per document, with repeated passages removed.

    A null text counts as empty; documents with fewer lines than a window stay
    as they are.  Rows equal in doc_id and text are one document given twice:
    they keep the same lines.  A null doc_id comes first in the order.
    """
    later = later_windows(docs, window)
    rows = texts(docs).withColumn("text_hash", F.xxhash64("text")).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("d.text_hash") == F.col("l.text_hash"))
    joined = rows.join(later.alias("l"), same, "left").select("d.doc_id", "d.text", "l.starts")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, starts in row_tuples(batch):
                lines = text.split("\n")
                gone = {start + k for start in starts or () for k in range(window)}
                left = [line for i, line in enumerate(lines) if i not in gone]
                out.append((doc_id, len(lines), len(gone), "\n".join(left) if gone else text))
            yield as_batch(_CLEANED, out)

    return on_batches(joined, clean, _CLEANED)
