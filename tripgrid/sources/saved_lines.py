"""Parsing of saved monthly and totals tables from their published text form.

Each line is ``KEY<TAB>VALUE``; a monthly key is ``MM__label`` (or
``MM__TYPE__cell`` for locations) and a totals key drops the month.  Blank,
malformed and out-of-range lines are skipped instead of failing the job, so
a ranking can be rebuilt from old output without rescanning the trips.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.sources import files
from tripgrid.functions import calendar, numbers, text

FARES_FOLDERS = (S.MONTHLY_FOLDERS["expensive_routes"], S.TOTALS_FOLDERS["expensive_routes"])
TYPED_MONTHLY_FOLDER = S.MONTHLY_FOLDERS["locations"]
TYPED_TOTALS_FOLDER = S.TOTALS_FOLDERS["locations"]


def _tokens(line: Column) -> Column:
    return text.ascii_tokens(numbers.strip_control(line))


def _split_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, folder, key, parts, value_text) for lines of at least two tokens.

    Each step is its own projection, so the tokens and the key's parts are cut
    once per line however often later steps use them.
    """
    base = lines.select(
        "file_name",
        "line_no",
        F.substring_index("file_name", "/", 1).alias("folder"),
        _tokens(F.col("line")).alias("tokens"),
    ).filter(F.size("tokens") >= 2)
    key = F.get(F.col("tokens"), 0)
    return base.select(
        "file_name",
        "line_no",
        "folder",
        key.alias("key"),
        F.split(key, "__", -1).alias("parts"),
        F.get(F.col("tokens"), 1).alias("value_text"),
    )


def _raw_values() -> list[Column]:
    v = F.col("value_text")
    return [
        F.when(v.rlike(numbers.DECIMAL_NUMBER), v.try_cast("double")).alias("fare_value"),
        numbers.integer_text_to_int(v).cast("bigint").alias("count_value"),
    ]


def _values() -> list[Column]:
    is_fare = F.col("folder").isin(list(FARES_FOLDERS))
    return [
        F.when(~is_fare, F.col("count_value")).alias("trip_count"),
        F.when(is_fare, numbers.finite_or_null("fare_value")).alias("max_fare"),
    ]


def parse_monthly_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, folder, month, location_type, label, trip_count, max_fare)."""
    parts = F.col("parts")
    typed = F.col("folder") == TYPED_MONTHLY_FOLDER
    month_text = F.get(parts, 0)
    keyed = _split_lines(lines).select(
        "file_name",
        "line_no",
        "folder",
        F.when(month_text.isin(calendar.MONTH_TEXTS), month_text.cast("int")).alias("month"),
        F.when(typed, F.get(parts, 1)).alias("location_type"),
        F.when(typed, F.get(parts, 2)).otherwise(F.get(parts, 1)).alias("label"),
        F.when(typed, text.has_field_from(parts, 3)).otherwise(text.has_field_from(parts, 2)).alias("enough"),
        *_raw_values(),
    )
    valued = keyed.select("file_name", "line_no", "folder", "month", "location_type", "label", "enough", *_values())
    valid = F.col("enough") & F.col("month").isNotNull() & (F.col("trip_count").isNotNull() | F.col("max_fare").isNotNull())
    return valued.filter(valid).drop("enough")


def parse_totals_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, folder, location_type, label, trip_count, max_fare)."""
    parts = F.col("parts")
    typed = F.col("folder") == TYPED_TOTALS_FOLDER
    keyed = _split_lines(lines).select(
        "file_name",
        "line_no",
        "folder",
        F.when(typed, F.get(parts, 0)).alias("location_type"),
        F.when(typed, F.get(parts, 1)).otherwise(F.col("key")).alias("label"),
        F.when(typed, text.has_field_from(parts, 2)).otherwise(F.lit(True)).alias("enough"),
        *_raw_values(),
    )
    valued = keyed.select("file_name", "line_no", "folder", "location_type", "label", "enough", *_values())
    valid = F.col("enough") & (F.col("trip_count").isNotNull() | F.col("max_fare").isNotNull())
    return valued.filter(valid).drop("enough")


def read_saved_text(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Saved text output files as (file_name, line_no, line).

    file_name is the path relative to ``root`` (default: ``path``'s parent),
    so its first component names the output folder.  Line ids come from the
    reader and identify lines; they are not positions within the file.
    """
    base = re.sub("^[A-Za-z0-9+.-]+:(//[^/]*)?", "", (root or path.rstrip("/").rsplit("/", 1)[0]).rstrip("/")) + "/"
    raw = spark.read.text(path)
    # Spark gives the path as a URL, so a space in it reads %20.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_extract(whole, re.escape(base) + "(.*)$", 1)
    return raw.select(rel.alias("file_name"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def _as_folder(raw: DataFrame, folder: str) -> DataFrame:
    """Text lines of one saved table, labelled with the folder name of its analysis."""
    return raw.select(
        F.concat(F.lit(folder + "/"), F.col("_metadata.file_name")).alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def read_saved_monthly_lines(spark: SparkSession, saved: str, analysis: str) -> DataFrame:
    """Monthly text lines of one analysis as (file_name, line_no, line).

    ``saved`` is the output folder of a publish run with text, or a folder of
    earlier output with one subfolder for each analysis, such as
    ``routes_by_month``.
    """
    folder = S.MONTHLY_FOLDERS[analysis]
    for path in (f"{saved.rstrip('/')}/{analysis}/monthly_text", f"{saved.rstrip('/')}/{folder}"):
        if files.exists(spark, path):
            return _as_folder(spark.read.option("recursiveFileLookup", "true").text(path), folder)
    raise FileNotFoundError(f"no saved monthly lines of {analysis} under {saved}")


def read_monthly(spark: SparkSession, path: str, analysis: str, fmt: str = "parquet") -> DataFrame:
    """A saved monthly table of one analysis, from Parquet or from ``MM__key<TAB>value`` text.

    Returns (month, [location_type,] label, trip_count | max_fare); text lines
    that do not parse are skipped.
    """
    measure = "max_fare" if analysis == "expensive_routes" else "trip_count"
    typed = ["location_type"] if analysis == "locations" else []
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if "analysis" in df.columns:
            df = df.filter(F.col("analysis") == analysis)
        return df.select("month", *typed, "label", measure)
    if fmt != "text":
        raise ValueError(f"unknown monthly format {fmt!r}")
    lines = _as_folder(spark.read.text(path), S.MONTHLY_FOLDERS[analysis])
    return parse_monthly_lines(lines).select("month", *typed, "label", measure)


def read_totals(spark: SparkSession, path: str, analysis: str) -> DataFrame:
    """Saved totals of one analysis from ``key<TAB>value`` text: ([location_type,] label, measure)."""
    measure = "max_fare" if analysis == "expensive_routes" else "trip_count"
    typed = ["location_type"] if analysis == "locations" else []
    lines = _as_folder(spark.read.text(path), S.TOTALS_FOLDERS[analysis])
    return parse_totals_lines(lines).select(*typed, "label", measure)
