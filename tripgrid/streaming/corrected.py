"""Rankings that stay right while trips are withdrawn, corrected or arrive late.

Counts can fall here, so the previous top K and the changed keys do not settle
the next top K.  The rankings are kept by signed differences instead:

* ``parts`` holds what each trip counts for: a label in each analysis that takes
  it.  A change takes away its trip's old parts and adds the new ones.
* ``totals`` holds the sums of these differences per label, and per fare for the
  most expensive routes, where the highest fare that is left counts.
* ``reserve`` holds the best few hundred labels of each ranking with their exact
  totals, and a bound that no other label exceeds.  As long as the top K stay
  above the bound, a batch reads neither the other labels nor the trips; when
  they sink to it, the reserve is filled again from the totals.

Every batch writes folders of its own and reads only those of earlier batches,
so a batch that runs twice replaces its output.  Changes that are older than the
last one applied to their key have no effect, in whatever batch they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripgrid import settings as S
from tripgrid.operators.ranking import top_k_per_group
from tripgrid.plans import corrections
from tripgrid.plans import publish as PB
from tripgrid.session import ensure_checkpoint_dir
from tripgrid.sources import files

RESERVE = 500
_FIRST = -1
_GROUP = ["analysis", "location_type"]
_ENTRY = [*_GROUP, "label", "fare"]
_TABLES = {
    "parts": "key string, analysis string, location_type string, label string, fare double, n bigint",
    "totals": "analysis string, location_type string, label string, fare double, n bigint",
    "reserve": "analysis string, location_type string, label string, fare double, n bigint",
    "bounds": "analysis string, location_type string, bound double",
    "ledger": "key string, place struct<arrived_at: timestamp_ntz, change_id: bigint>",
    "top": "analysis string, location_type string, rank int, label string, trip_count bigint, max_fare double",
}
# The bound of each ranking, by analysis and location type; there are five rankings at most.
Bounds = dict[tuple[str, str | None], float]


def _write(df: DataFrame, out: str, table: str, batch: int) -> None:
    df.write.mode("overwrite").parquet(f"{out}/{table}/batch_id={batch}")


def _read(spark: SparkSession, out: str, table: str, which: Column) -> DataFrame:
    """Rows of a table with their ``batch_id``, from the batches that fit the condition."""
    if not files.child_names(spark, f"{out}/{table}"):
        return spark.createDataFrame([], f"{_TABLES[table]}, batch_id int")
    return spark.read.schema(f"{_TABLES[table]}, batch_id int").parquet(f"{out}/{table}").filter(which)


def _parts(trips: DataFrame, rules: S.Rules) -> DataFrame:
    """(key, analysis, location_type, label, fare, n): what trips count for; repeated trips count repeatedly."""
    return PB.labelled_rows(trips, rules).groupBy("key", *_ENTRY).agg(F.count(F.lit(1)).alias("n"))


def _sums(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_ENTRY).agg(F.sum("n").alias("n")).filter("n <> 0")


def _filled_reserve(totals: DataFrame) -> tuple[DataFrame, Bounds]:
    """The best entries of each ranking, and the value of the best one left out where there is one."""
    entries = _sums(totals).withColumn("value", F.coalesce("fare", F.col("n").cast("double")))
    best = top_k_per_group(entries, _GROUP, "value", "label", RESERVE + 1).checkpoint()
    left_out = best.filter(F.col("rank") > RESERVE).collect()
    return best.filter(F.col("rank") <= RESERVE).select(*_ENTRY, "n"), {(r.analysis, r.location_type): r.value for r in left_out}


def _moved_reserve(reserve: DataFrame, changes: DataFrame, bounds: Bounds) -> tuple[DataFrame, Bounds]:
    """The reserve and the bounds after signed changes.

    The reserve has every entry above its ranking's bound.  A fare above it that
    comes from outside is therefore new, and so is everything where nothing was
    left out.  Another label's count can have grown by its change at most, so the
    bound rises by the largest such change.
    """
    bound = F.lit(None).cast("double")
    for (analysis, location_type), value in bounds.items():
        own = (F.col("analysis") == analysis) & F.col("location_type").eqNullSafe(F.lit(location_type))
        bound = F.when(own, value).otherwise(bound)
    tagged = reserve.withColumn("inside", F.lit(True)).unionByName(changes.withColumn("inside", F.lit(False)))
    merged = tagged.groupBy(*_ENTRY).agg(F.sum("n").alias("n"), F.max("inside").alias("inside"))
    known = F.col("inside") | bound.isNull() | F.coalesce(F.col("fare") > bound, F.lit(False))
    merged = merged.select(*_ENTRY, "n", known.alias("known")).checkpoint()
    rises = merged.filter("not known and fare is null and n > 0").groupBy(*_GROUP).agg(F.max("n").alias("n")).collect()
    rise = {(r.analysis, r.location_type): r.n for r in rises}
    return merged.filter("known and n > 0").select(*_ENTRY, "n"), {group: value + rise.get(group, 0) for group, value in bounds.items()}


def _ranked(reserve: DataFrame, k: int) -> DataFrame:
    count = F.max(F.when(F.col("fare").isNull(), F.col("n"))).alias("trip_count")
    return PB.rank_totals(reserve.groupBy(*_GROUP, "label").agg(count, F.max("fare").alias("max_fare")), k).checkpoint()


def _settled(ranked: DataFrame, bounds: Bounds, k: int) -> bool:
    """Whether the last of the k best of every ranking is above all that the reserve lacks."""
    last = {(r.analysis, r.location_type): r.max_fare or r.trip_count for r in ranked.filter(F.col("rank") == k).collect()}
    return all(group in last and last[group] > bound for group, bound in bounds.items())


def _publish(spark: SparkSession, out: str, batch: int, k: int, changes: DataFrame | None = None) -> None:
    """Write a batch's rankings, from the reserve of the batch before if that settles them."""
    before, ranked = F.col("batch_id") == batch - 1, None
    if changes is not None:
        bounds = {(r.analysis, r.location_type): r.bound for r in _read(spark, out, "bounds", before).collect()}
        reserve, bounds = _moved_reserve(_read(spark, out, "reserve", before).drop("batch_id"), changes, bounds)
        ranked = _ranked(reserve, k)
    if ranked is None or not _settled(ranked, bounds, k):
        reserve, bounds = _filled_reserve(_read(spark, out, "totals", F.col("batch_id") <= batch))
        ranked = _ranked(reserve, k)
    _write(reserve, out, "reserve", batch)
    _write(spark.createDataFrame([(*group, bound) for group, bound in bounds.items()], _TABLES["bounds"]), out, "bounds", batch)
    _write(ranked.coalesce(1), out, "top", batch)


def _apply(spark: SparkSession, out: str, batch: int, changes: DataFrame, rules: S.Rules, k: int) -> None:
    """Let one batch of changes take effect."""
    _write(changes.filter(~corrections.is_valid()), out, "quarantine", batch)
    last, earlier = corrections.last_changes(changes), F.col("batch_id") < batch
    applied = _read(spark, out, "ledger", earlier).join(last.select("key"), "key", "left_semi")
    applied = applied.groupBy("key").agg(F.max("place").alias("applied"), F.max("batch_id").alias("at"))
    newer = last.join(applied, "key", "left").filter(F.col("applied").isNull() | (F.col("place") > F.col("applied"))).checkpoint()
    _write(newer.select("key", "place"), out, "ledger", batch)
    # A key's parts are those of the batch that changed it last, or the original ones.
    current = newer.select("key", F.coalesce("at", F.lit(_FIRST)).alias("batch_id"))
    old = _read(spark, out, "parts", earlier).join(current, ["key", "batch_id"]).withColumn("n", -F.col("n"))
    _write(_parts(newer.filter("put"), rules), out, "parts", batch)
    new = _read(spark, out, "parts", F.col("batch_id") == batch)
    _write(_sums(old.select(*_ENTRY, "n").unionByName(new.select(*_ENTRY, "n"))), out, "totals", batch)
    _publish(spark, out, batch, k, _read(spark, out, "totals", F.col("batch_id") == batch).drop("batch_id"))


def start_corrected_rankings(
    trips: DataFrame,
    changes: DataFrame,
    out_dir: str,
    checkpoint: str,
    rules: S.Rules | None = None,
    k: int = S.TOP_K,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the rankings of all analyses current while changes arrive.

    ``trips`` is the table that the changes refer to and ``changes`` a stream of
    them.  The trips are read once; a restart with the same folders goes on where
    the last run stopped.  Invalid changes go to ``quarantine`` unchanged.
    """
    spark, out, rules = trips.sparkSession, out_dir.rstrip("/"), rules or S.Rules()
    ensure_checkpoint_dir(spark)
    if not files.is_committed(spark, f"{out}/top/batch_id={_FIRST}"):
        _write(_parts(trips, rules).repartitionByRange("key").sortWithinPartitions("key"), out, "parts", _FIRST)
        _write(_sums(_read(spark, out, "parts", F.col("batch_id") == _FIRST)), out, "totals", _FIRST)
        _publish(spark, out, _FIRST, k)
    writer = changes.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(lambda batch, number: _apply(spark, out, number, batch, rules, k)).start()


def read_change_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Changes arriving as Parquet files in a folder."""
    reader = spark.readStream.schema(S.CHANGE_SCHEMA)
    for name, value in {"maxFilesPerTrigger": max_files_per_trigger, "pathGlobFilter": file_glob}.items():
        reader = reader.option(name, value) if value else reader
    return reader.parquet(folder)


def read_corrected_rankings(spark: SparkSession, out_dir: str) -> DataFrame:
    """(analysis, location_type, rank, label, trip_count, max_fare): the newest published rankings."""
    folder = f"{out_dir.rstrip('/')}/top"
    names = [name for name in files.child_names(spark, folder) if files.is_committed(spark, f"{folder}/{name}")]
    newest = max(int(name.split("=")[1]) for name in names)
    return _read(spark, out_dir.rstrip("/"), "top", F.col("batch_id") == newest).drop("batch_id")
