"""Lenient parsing of the raw trip CSV, one text line per row.

The export is comma-separated with no quoting and a fixed column order, so a
line is cut on every comma rather than handed to a CSV reader that would
guess at quotes and headers.  Header lines can appear anywhere (every export
file starts with one) and are recognised by content.  Lines with fewer than
seven fields go to a quarantine instead of failing the job; unreadable
numbers become NULL and are judged later by each analysis's own rules.

Parsing runs as a few stacked projections (fields, trimmed texts, numbers,
finite numbers): each intermediate is used more than once, so Spark keeps
the projections apart and computes every split, trim and cast once per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid import settings as S
from tripgrid.functions import numbers, text
from tripgrid.session import ensure_checkpoint_dir

# Eight fields are read; a ninth part holds the unread rest of the line.
_READ_FIELDS = 8
# 0-based positions of the double fields and the integer field.
_DOUBLE_FIELDS = {
    1: "fare_amount",
    3: "pickup_longitude",
    4: "pickup_latitude",
    5: "dropoff_longitude",
    6: "dropoff_latitude",
}
_INT_FIELD = (7, "passenger_count")
_MARK_BYTES = 3
# So many splits are broadcast at most (a few MB); beyond that they are joined by a shuffle.
_BROADCAST_SPLITS = 20_000


def _field(parts: Column, index: int) -> Column:
    """0-based field, NULL past the end of the line."""
    return F.get(parts, index)


def _has_seven_fields(parts: Column) -> Column:
    """At least seven fields once trailing empty fields are discarded."""
    rest = _field(parts, _READ_FIELDS)
    return (
        (F.coalesce(_field(parts, 6), F.lit("")) != "")
        | (F.coalesce(_field(parts, 7), F.lit("")) != "")
        | F.coalesce(rest.rlike("[^,]"), F.lit(False))
    )


def classify_trip_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the line cut at commas) and ``line_kind``: 'header', 'short' or 'trip'.

    'short' lines have fewer than seven fields; header lines are recognised by
    a first field of 'key' in any ASCII case.
    """
    cut = lines.withColumn("fields", F.split(F.col("line"), ",", _READ_FIELDS + 1))
    parts = F.col("fields")
    kind = (
        F.when(text.is_header_key(_field(parts, 0)), F.lit("header"))
        .when(~_has_seven_fields(parts), F.lit("short"))
        .otherwise(F.lit("trip"))
    )
    return cut.withColumn("line_kind", kind)


def typed_trips(classified: DataFrame, keep: tuple[str, ...] = ("file_name", "byte_offset")) -> DataFrame:
    """(keep..., the eight trip columns) for the classified lines of kind 'trip'."""
    parts = F.col("fields")
    trips = classified.filter(F.col("line_kind") == "trip")
    texts = trips.select(
        *keep,
        _field(parts, 0).alias("key"),
        _field(parts, 2).alias("pickup_datetime"),
        *[numbers.strip_control(_field(parts, i)).alias(f"_text{i}") for i in [*_DOUBLE_FIELDS, _INT_FIELD[0]]],
    )
    values = texts.select(
        *keep,
        "key",
        "pickup_datetime",
        *[
            F.when(F.col(f"_text{i}").rlike(numbers.DECIMAL_NUMBER), F.col(f"_text{i}").try_cast("double")).alias(f"_value{i}")
            for i in _DOUBLE_FIELDS
        ],
        numbers.integer_text_to_int(f"_text{_INT_FIELD[0]}").alias(_INT_FIELD[1]),
    )
    typed = {name: numbers.finite_or_null(f"_value{i}").alias(name) for i, name in _DOUBLE_FIELDS.items()}
    typed.update({"key": F.col("key"), "pickup_datetime": F.col("pickup_datetime"), _INT_FIELD[1]: F.col(_INT_FIELD[1])})
    return values.select(*keep, *[typed[c] for c in S.TRIP_COLUMNS])


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Typed trips from (file_name, byte_offset, line); header and short lines dropped."""
    return typed_trips(classify_trip_lines(lines))


def quarantined_trip_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be trips (fewer than seven fields), unchanged, headers excluded."""
    short = classify_trip_lines(lines).filter(F.col("line_kind") == "short")
    return short.select("file_name", "byte_offset", "line")


def trips_from_lines(lines: DataFrame) -> DataFrame:
    """Typed trips with only the eight trip columns, for the analyses."""
    return typed_trips(classify_trip_lines(lines), keep=())


def _raw_lines(spark: SparkSession, path: str, name: str | None) -> DataFrame:
    schema = "value string" if name is None else f"value string, `{name}` string"
    # Only a newline ends a line; by default Spark would also cut at carriage returns.
    lines = spark.read.schema(schema).option("lineSep", "\n").text(path)
    file_name = F.col("_metadata.file_path") if name is None else F.coalesce(F.col(name), F.lit(""))
    return lines.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"),
        F.col("value").alias("line"),
    )


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw trip CSV files as (file_name, line), for jobs that only need the trips."""
    return _raw_lines(spark, path, None).select("file_name", "line")


def read_trip_files(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Raw trip CSV files as (file_name, byte_offset, line), with each line's true place in its file.

    ``byte_offset`` is the number of bytes before the line.  Spark reads a file in
    splits, each in line order, so an offset is the bytes of all earlier splits of
    the file and of the earlier lines of its own.  Where the splits lie makes no
    difference.  ``file_name`` is the file's path, or the value V of the column
    ``name`` for files in folders called ``name=V``.
    """
    raw = _raw_lines(spark, path, name)
    sizes = raw.groupBy("path", "split", "size").agg(F.sum(F.octet_length("line") + 1).alias("bytes"))
    file = Window.partitionBy("path")
    before = F.coalesce(F.sum("bytes").over(file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # The reader drops a byte-order mark at the start of a file, which then is longer than its lines.  The last line
    # may lack a newline.
    missing = F.col("size") - F.sum("bytes").over(file)
    marked = missing.isin(_MARK_BYTES, _MARK_BYTES - 1)
    ensure_checkpoint_dir(spark)
    splits = sizes.select("path", "split", before.alias("before"), marked.alias("marked")).checkpoint()
    if splits.count() <= _BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    rows = _with_place_in_split(raw.select("file_name", "path", "split", "line")).join(splits, ["path", "split"])
    first = (F.col("before") == 0) & (F.col("place") == 0)
    return rows.select(
        "file_name",
        (F.col("before") + F.col("place") + F.when(F.col("marked") & ~first, _MARK_BYTES).otherwise(0)).alias("byte_offset"),
        F.when(F.col("marked") & first, F.concat(F.lit("\ufeff"), F.col("line"))).otherwise(F.col("line")).alias("line"),
    )


def _with_place_in_split(lines: DataFrame) -> DataFrame:
    """The lines with ``place``: the bytes before each line in its split.

    A running sum over rows as they are read; in SQL it would take a shuffle of
    all lines.  It is computed on whole Arrow columns, not row by row.
    """

    def add_place(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        last, total, start = None, 0, 0
        for batch in batches:
            if batch.num_rows:
                path, split, line = (batch.column(c) for c in ("path", "split", "line"))
                ends = total + np.cumsum(pc.binary_length(line).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
                begins = np.concatenate(([total], ends[:-1]))
                new = np.ones(batch.num_rows, bool)
                for column in (path, split):
                    same = pc.equal(column.slice(1), column.slice(0, batch.num_rows - 1)).to_numpy(zero_copy_only=False)
                    new[1:] &= same.astype(bool)
                new[1:] = ~new[1:]
                new[0] = last != (path[0].as_py(), split[0].as_py())
                starts = np.maximum.accumulate(np.where(new, begins, start))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(begins - starts)], [*batch.schema.names, "place"])
                last, total, start = (path[-1].as_py(), split[-1].as_py()), int(ends[-1]), int(starts[-1])

    return lines.mapInArrow(add_place, T.StructType([*lines.schema.fields, T.StructField("place", T.LongType())]))
