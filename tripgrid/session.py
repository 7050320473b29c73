"""Session settings and the shared work folder.

Jobs that write intermediate or published output take their folders as
arguments.  The ready-made table runners put theirs under the shared folder
the cluster names in ``spark.checkpoint.dir``; that setting is read from the
session and only filled in by :func:`local_session` when it is unset.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings that matter at scale; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming aggregations keep one entry per key; RocksDB keeps large state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tripgrid") -> SparkSession:
    """A local session for tests and benchmarks, with a checkpoint folder if none is set."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if not spark.conf.get(CHECKPOINT_KEY, None):
        folder = tempfile.mkdtemp(prefix="tripgrid-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, folder)
        spark.sparkContext.setCheckpointDir(folder)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``.  A local session without the setting
    gets a fresh temporary folder; a cluster session must name one that every
    executor can reach.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_KEY} is not set; name a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="tripgrid-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared folder."""
    return f"{shared_folder(spark)}/tripgrid/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point DataFrame.checkpoint() at the shared folder if the context has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark) + "/rdd")
