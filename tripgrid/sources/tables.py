"""Readers for the typed input tables, by folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns each query uses are selected, so the scan's ReadSchema stays
narrow and filters are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripgrid import settings as S


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_typed(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A table read with its known schema, so no file footer is read on the driver to infer it."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed trip table with its eight columns in their fixed order."""
    return read_typed(spark, tables_dir, "rides", S.TRIP_SCHEMA)


def read_trip_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawn, corrected and late trips."""
    return read_typed(spark, tables_dir, "trip_changes", S.CHANGE_SCHEMA)


def read_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named areas of the city with their boundaries."""
    return read_typed(spark, tables_dir, "areas", "area_id bigint, name string, boundary array<struct<lon: double, lat: double>>")


def read_ride_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trip CSV lines: (file_name, byte_offset, line)."""
    return read_typed(spark, tables_dir, "ride_lines", S.TRIP_LINE_SCHEMA)


def read_monthly_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved monthly text lines: (file_name, line_no, line)."""
    return read_typed(spark, tables_dir, "monthly_lines", S.SAVED_LINE_SCHEMA)


def read_totals_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved totals text lines: (file_name, line_no, line)."""
    return read_typed(spark, tables_dir, "totals_lines", S.SAVED_LINE_SCHEMA)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text corpus for the word count: (doc_id, text)."""
    return read_typed(spark, tables_dir, "documents", S.DOCUMENT_SCHEMA)
