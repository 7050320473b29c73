"""Approximate distinct counts through Spark's HyperLogLog++ aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, groups: Sequence[str], keys: Sequence[str], rsd: float = 0.01, name: str = "distinct") -> DataFrame:
    """(groups..., name): HyperLogLog++ estimate of distinct key tuples per group."""
    return df.groupBy(*groups).agg(F.approx_count_distinct(F.struct(*keys), rsd=rsd).cast("bigint").alias(name))
