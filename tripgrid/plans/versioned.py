"""Idempotent upserts into a month-partitioned table kept as versioned month folders.

Layout under the table folder::

    snapshots/version=N/month=M/part-*.parquet   months rewritten by version N
    manifest/version=N/                          month -> version holding its current rows
    ledger/version=N/                            batch ids folded in up to version N

A merge reads only the months its batch touches, folds the batch in, and
writes those months as version N+1; untouched months stay where they are
and the new manifest points to them.  The ledger entry is written last and
is the commit point, so a version without a ledger entry is ignored and
simply rewritten on retry.  A batch id already in the ledger is not applied
again, so a retried merge of the same batch adds it only once.  Readers see
only committed versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid.session import ensure_checkpoint_dir
from tripgrid.sources import files

_LEDGER_SCHEMA = T.StructType([T.StructField("batch_id", T.StringType())])
_MANIFEST_SCHEMA = T.StructType([T.StructField("month", T.IntegerType()), T.StructField("at_version", T.IntegerType())])


def _versions(spark: SparkSession, table: str) -> list[int]:
    out = []
    for n in files.child_names(spark, f"{table}/ledger"):
        if n.startswith("version=") and files.is_committed(spark, f"{table}/ledger/{n}"):
            out.append(int(n.split("=", 1)[1]))
    return sorted(out)


def latest_version(spark: SparkSession, table: str) -> int | None:
    versions = _versions(spark, table)
    return versions[-1] if versions else None


def manifest(spark: SparkSession, table: str, version: int) -> dict[int, int]:
    """Month -> version folder of its current rows; one short row per month."""
    rows = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{table}/manifest/version={version}").collect()
    return {r.month: r.at_version for r in rows}


def ledger(spark: SparkSession, table: str, version: int) -> DataFrame:
    """Batch ids folded into a version, one row per batch."""
    return spark.read.schema(_LEDGER_SCHEMA).parquet(f"{table}/ledger/version={version}")


def is_applied(spark: SparkSession, table: str, version: int, batch_id: str) -> bool:
    """Whether the batch is already in the version's ledger (looked up by Spark, not collected)."""
    return ledger(spark, table, version).filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def _read_months(spark: SparkSession, table: str, months: dict[int, int]) -> DataFrame:
    """The rows of the given months; an empty DataFrame with the table's columns if there are none."""
    empty = spark.read.parquet(f"{table}/schema")
    paths = [f"{table}/snapshots/version={v}/month={m}" for m, v in sorted(months.items())]
    if not paths:
        return empty
    return spark.read.schema(empty.schema).option("basePath", f"{table}/snapshots").parquet(*paths).select(*empty.columns)


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The full table as of a committed version (default: the newest)."""
    v = latest_version(spark, table) if version is None else version
    if v is None:
        raise FileNotFoundError(f"{table} has no committed version")
    return _read_months(spark, table, manifest(spark, table, v))


def _commit(spark: SparkSession, table: str, version: int, months: dict[int, int], batches: DataFrame) -> None:
    spark.createDataFrame(sorted(months.items()), _MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{table}/manifest/version={version}"
    )
    batches.write.mode("overwrite").parquet(f"{table}/ledger/version={version}")


def _months_of(df: DataFrame) -> list[int]:
    """The months present in a DataFrame (at most one row per month reaches the driver)."""
    return sorted(r.month for r in df.select("month").distinct().collect())


def create(spark: SparkSession, table: str, initial: DataFrame) -> None:
    """Start a table at version 0 from an existing monthly DataFrame."""
    initial.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{table}/schema")
    initial.write.mode("overwrite").partitionBy("month").parquet(f"{table}/snapshots/version=0")
    names = files.child_names(spark, f"{table}/snapshots/version=0")
    months = [int(name.removeprefix("month=")) for name in names if name.startswith("month=")]
    _commit(spark, table, 0, {m: 0 for m in months}, spark.createDataFrame([], _LEDGER_SCHEMA))


def upsert(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    batch_id: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Fold ``batch`` into the table unless ``batch_id`` was already applied; return the newest table."""
    v = latest_version(spark, table)
    if v is None:
        raise FileNotFoundError(f"{table} has no committed version; create it first")
    if is_applied(spark, table, v, batch_id):
        return read_version(spark, table, v)
    current = manifest(spark, table, v)
    ensure_checkpoint_dir(spark)
    batch = batch.checkpoint(eager=True)  # its months and its rows come from one run over its sources
    touched = _months_of(batch)
    if touched:
        saved = _read_months(spark, table, {m: current[m] for m in touched if m in current})
        merged = merge(saved, batch)
        merged.write.mode("overwrite").partitionBy("month").parquet(f"{table}/snapshots/version={v + 1}")
    months = dict(current)
    months.update({m: v + 1 for m in touched})
    batches = ledger(spark, table, v).unionByName(spark.createDataFrame([(batch_id,)], _LEDGER_SCHEMA))
    _commit(spark, table, v + 1, months, batches)
    return read_version(spark, table, v + 1)
