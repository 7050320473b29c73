"""Group-bys of the analyses: monthly tables, roll-ups and the word count.

count, sum and max are all split by Spark into a partial aggregate before
the shuffle and a final one after it, so a hot key (one route can hold a
large share of all trips) is collapsed inside each map task and never
reaches a single reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import text


def count_by(df: DataFrame, keys: Sequence[str], name: str = "trip_count") -> DataFrame:
    """Rows per key as a 64-bit count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def max_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Largest value per key (a maximum, not a sum or a mean)."""
    return df.groupBy(*keys).agg(F.max(value).alias(name))


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """64-bit sum of value per key."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(name or value))


def rows_per_group(df: DataFrame, keys: Sequence[str], name: str = "row_count") -> DataFrame:
    """Number of rows per group (for example rows per month of a monthly table)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def word_counts(df: DataFrame, column: str = "text") -> DataFrame:
    """(word, word_count): whitespace-separated tokens counted exactly.

    Tokens split on runs of ASCII white space only; case, accents and other
    characters are kept as written.  Empty tokens and NULL texts add nothing.
    """
    words = df.select(F.explode(text.ascii_tokens(column)).alias("word")).filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
