"""Small file-system checks through the session's Hadoop configuration.

Works for every file system Spark can write to (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished and left its _SUCCESS marker."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def stream_location(spark: SparkSession, table_path: str) -> tuple[str, str | None]:
    """(folder, file glob) to stream a table stored either as a folder or as one file."""
    if is_directory(spark, table_path):
        return table_path, None
    folder, name = table_path.rstrip("/").rsplit("/", 1)
    return folder, name
