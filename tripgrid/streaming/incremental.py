"""Structured Streaming versions of the analyses.

Trips arrive as new files in a folder.  A streaming aggregation keeps one
counter (or maximum) per key in Spark's checkpointed state store, with no
watermark, so a trip is never dropped for arriving late whatever its pickup
time.  Each micro-batch emits only the keys it changed (``update`` mode) and
a ``foreachBatch`` writer publishes them:

* monthly tables: the changed rows go to ``updates/batch_id=N``; the current
  table is, per key, the row of the newest batch;
* rankings: counts and maxima only grow, so the new top K is the top K of the
  previous top K together with the changed keys -- a K-sized merge per batch
  instead of a re-sort of every key.  Each batch's top K goes to
  ``top/batch_id=N``.

Batch folders are written with overwrite, so a batch replayed after a
restart replaces its own output instead of adding to it; together with the
source offsets and state kept in the checkpoint this gives each row exactly
one effect, independent of how rows are split into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripgrid import settings as S
from tripgrid.functions import grid
from tripgrid.operators import projections as P
from tripgrid.operators.ranking import top_k, top_k_per_group
from tripgrid.sources import files


@dataclass(frozen=True)
class StreamSpec:
    """How one analysis keys, measures and labels its trips."""

    keyed: Callable[..., DataFrame]
    keys: tuple[str, ...]
    groups: tuple[str, ...]
    label: str
    measure: str

    def labelled(self) -> F.Column:
        if self.label == "route":
            return grid.route_label(*self.keys).alias("route")
        return grid.cell_label(*self.keys).alias("location")


SPECS = {
    "routes": StreamSpec(P.route_keys, P.ROUTE_KEYS, (), "route", "trip_count"),
    "expensive_routes": StreamSpec(
        P.expensive_route_keys, P.ROUTE_KEYS, (), "route", "max_fare"
    ),
    "locations": StreamSpec(P.endpoint_keys, P.CELL_KEYS, ("location_type",), "location", "trip_count"),
    "nightlife": StreamSpec(P.nightlife_keys, P.CELL_KEYS, (), "location", "trip_count"),
}


def read_trip_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Trip rows arriving as Parquet files in the folder ``source``.

    ``file_glob`` restricts the files picked up (for example to one table's
    file in a folder that holds several tables).
    """
    reader = spark.readStream.schema(S.TRIP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _aggregate(stream: DataFrame, spec: StreamSpec, by_month: bool, rules: dict) -> DataFrame:
    keyed = spec.keyed(stream, extra=(), **rules)
    keys = (["month"] if by_month else []) + list(spec.groups) + list(spec.keys)
    if spec.measure == "max_fare":
        return keyed.groupBy(*keys).agg(F.max("fare_amount").alias("max_fare"))
    return keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("trip_count"))


def _start(agg: DataFrame, writer, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    w = agg.writeStream.outputMode("update").foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(**(trigger or {"availableNow": True}))
    if name:
        w = w.queryName(name)
    return w.start()


# Monthly tables ---------------------------------------------------------------


def start_monthly_stream(
    spark: SparkSession,
    source: str,
    analysis: str,
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    **rules: object,
) -> StreamingQuery:
    """Keep one analysis's monthly table current as trip files arrive.

    ``rules`` go to the analysis's projection: year, precision, and where it
    has them box, first_hour and last_hour, or low and high fare.
    """
    spec = SPECS[analysis]
    agg = _aggregate(read_trip_stream(spark, source, max_files_per_trigger, file_glob), spec, by_month=True, rules=rules)
    out = out_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("month", *spec.groups, spec.labelled(), spec.measure)
        rows.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    return _start(agg, write, checkpoint, trigger, None)


def _committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    out = []
    for name in files.child_names(spark, folder):
        if name.startswith(prefix) and files.is_committed(spark, f"{folder}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def _current_monthly(spark: SparkSession, out: str, analysis: str, upto: int | None = None) -> DataFrame:
    spec = SPECS[analysis]
    keys = ["month", *spec.groups, spec.label]
    cols = [*keys, spec.measure, "batch_id"]
    snapshots = [v for v in _committed(spark, f"{out}/snapshots", "upto=") if upto is None or v <= upto]
    start = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        snap = spark.read.parquet(f"{out}/snapshots/upto={start}")
        parts.append(snap.withColumn("batch_id", F.lit(start)).select(*cols))
    if files.child_names(spark, f"{out}/updates"):
        schema = _empty(spark, cols[:-1], spec).schema.add("batch_id", T.IntegerType())
        newer = spark.read.schema(schema).parquet(f"{out}/updates").filter(F.col("batch_id") > start)
        if upto is not None:
            newer = newer.filter(F.col("batch_id") <= upto)
        parts.append(newer.select(*cols))
    if not parts:
        return _empty(spark, keys, spec)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = rows.groupBy(*keys).agg(F.max_by(spec.measure, "batch_id").alias(spec.measure))
    return latest.select(*keys, spec.measure)


def read_monthly_stream(spark: SparkSession, out_dir: str, analysis: str) -> DataFrame:
    """The current monthly table: each key's row from the newest batch that changed it.

    Starts from the newest compacted snapshot, if any, so only the batches
    after it are read.
    """
    return _current_monthly(spark, out_dir.rstrip("/"), analysis)


def compact_monthly_stream(spark: SparkSession, out_dir: str, analysis: str) -> int | None:
    """Fold every committed batch into a snapshot ``snapshots/upto=N``; returns N.

    Later reads start from the snapshot instead of every batch folder.  Safe
    while the stream runs: the snapshot covers exactly the batches up to N.
    """
    out = out_dir.rstrip("/")
    batches = _committed(spark, f"{out}/updates", "batch_id=")
    if not batches:
        return None
    upto = batches[-1]
    _current_monthly(spark, out, analysis, upto).write.mode("overwrite").parquet(f"{out}/snapshots/upto={upto}")
    return upto


# Rankings -------------------------------------------------------------------------


def _committed_batches(spark: SparkSession, folder: str) -> list[int]:
    return _committed(spark, folder, "batch_id=")


def _rank(df: DataFrame, spec: StreamSpec, k: int) -> DataFrame:
    if spec.groups:
        return top_k_per_group(df, list(spec.groups), spec.measure, spec.label, k)
    return top_k(df, spec.measure, spec.label, k)


def start_top_stream(
    spark: SparkSession,
    source: str,
    analysis: str,
    out_dir: str,
    checkpoint: str,
    k: int = S.TOP_K,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
    **rules: object,
) -> StreamingQuery:
    """Keep one analysis's top K of the year current as trip files arrive; ``rules`` as for the monthly table."""
    spec = SPECS[analysis]
    agg = _aggregate(read_trip_stream(spark, source, max_files_per_trigger, file_glob), spec, by_month=False, rules=rules)
    folder = f"{out_dir.rstrip('/')}/top"
    cols = [*spec.groups, spec.label, spec.measure]

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(*spec.groups, spec.labelled(), spec.measure)
        # Batches are numbered without gaps and each is committed before the next starts.
        if batch_id > 0:
            previous = spark.read.parquet(f"{folder}/batch_id={batch_id - 1}").select(*cols)
            changed = changed.unionByName(previous)
        # Values only grow, so the larger one is the current value of a key.
        current = changed.groupBy(*spec.groups, spec.label).agg(F.max(spec.measure).alias(spec.measure))
        _rank(current, spec, k).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return _start(agg, write, checkpoint, trigger, None)


def read_top_stream(spark: SparkSession, out_dir: str, analysis: str) -> DataFrame:
    """The newest published top K."""
    spec = SPECS[analysis]
    folder = f"{out_dir.rstrip('/')}/top"
    batches = _committed_batches(spark, folder)
    cols = [*spec.groups, "rank", spec.label, spec.measure]
    if not batches:
        return _empty(spark, cols, spec)
    return spark.read.parquet(f"{folder}/batch_id={batches[-1]}").select(*cols)


def _empty(spark: SparkSession, cols: list[str], spec: StreamSpec) -> DataFrame:
    types = {
        "month": "int",
        "rank": "int",
        "location_type": "string",
        "route": "string",
        "location": "string",
        "trip_count": "bigint",
        "max_fare": "double",
    }
    ddl = ", ".join(f"{c} {types[c]}" for c in cols + ([spec.measure] if spec.measure not in cols else []))
    return spark.createDataFrame([], ddl)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
