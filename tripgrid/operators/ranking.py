"""Top-K rankings with a deterministic tie-break.

Rows are ordered by the measure descending, then by the label text ascending
(binary order, so '-73.9...' sorts before '-74.0...').  The cut is at exactly
K rows even inside a tie.

* A global top K is an ``orderBy(...).limit(k)``, which Spark plans as
  TakeOrderedAndProject: each partition keeps K rows and only those are
  merged, so the full key set is never sorted or moved to one task.
* A top K per group is a ``row_number()`` window with a ``<= k`` filter,
  which Spark plans with a partial WindowGroupLimit before the shuffle, so at
  most K rows per group leave each map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Up to this k Spark cuts every task's rows to k per group before the shuffle.
_LIMITED_K = 1000
_PARTS = 256


def _check_k(k: int) -> None:
    if k < 0:
        raise ValueError(f"k must be >= 0, got {k}")


def top_k(df: DataFrame, value: str, label: str, k: int, rank: str = "rank") -> DataFrame:
    """The k rows with the highest value, ties by label ascending, with a 1-based rank."""
    _check_k(k)
    order = [F.col(value).desc(), F.col(label).asc()]
    best = df.orderBy(*order).limit(k)
    # The window only ever sees the k rows that survived the limit.
    ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank, *[c for c in df.columns])


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], value: str | Sequence[str], label: str, k: int, rank: str = "rank"
) -> DataFrame:
    """The k rows with the highest value in every group; rank restarts at 1 per group.

    With several value columns, later ones order rows whose earlier ones are equal or NULL.
    """
    _check_k(k)
    order = [F.col(v).desc() for v in ([value] if isinstance(value, str) else value)] + [F.col(label).asc()]

    def best(rows: DataFrame, *keys: str | Column) -> DataFrame:
        own = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumn(rank, F.row_number().over(own).cast("int")).filter(F.col(rank) <= k)

    rows = df
    if k > _LIMITED_K:
        # Spark would sort each whole group in one task, so parts of a group are ranked first.
        rows = best(df, *groups, F.pmod(F.xxhash64(label), F.lit(_PARTS))).drop(rank)
    others = [c for c in df.columns if c not in groups]
    return best(rows, *groups).select(*groups, rank, *others)
