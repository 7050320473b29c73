"""Streaming ingest of the raw trip CSV into the typed trip table.

New line files are parsed as they arrive.  Each micro-batch writes its
typed trips and its quarantined short lines to ``batch_id=N`` folders of the
table and the quarantine, with overwrite, so a batch replayed after a restart
replaces its own output: with the source offsets in the checkpoint, every
line lands exactly once.  Header lines go to neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgrid import settings as S
from tripgrid.sources import files
from tripgrid.sources.trip_lines import classify_trip_lines, typed_trips

TYPED_COLUMNS = ("file_name", "byte_offset", *S.TRIP_COLUMNS)


def start_trip_ingest(
    spark: SparkSession,
    source: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> StreamingQuery:
    """Start the ingest of line files (file_name, byte_offset, line) in the folder ``source``."""
    reader = spark.readStream.schema(S.TRIP_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    lines = reader.parquet(source)
    table, quarantine = table_dir.rstrip("/"), quarantine_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Parsed twice rather than kept: a first batch can hold years of files.
        typed_trips(classify_trip_lines(batch)).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        short = classify_trip_lines(batch).filter(F.col("line_kind") == "short").select("file_name", "byte_offset", "line")
        short.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    w = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


TYPED_DDL = (
    "file_name string, byte_offset bigint, key string, fare_amount double, pickup_datetime string, "
    "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double, "
    "passenger_count int"
)
QUARANTINE_DDL = "file_name string, byte_offset bigint, line string"


def read_ingested_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed trips written by the ingest so far."""
    return _read(spark, table_dir, TYPED_DDL)


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Quarantined lines written by the ingest so far."""
    return _read(spark, quarantine_dir, QUARANTINE_DDL)


def _read(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    empty = spark.createDataFrame([], ddl)
    if not files.child_names(spark, folder):
        return empty
    return spark.read.schema(empty.schema).parquet(folder).select(*empty.columns)
