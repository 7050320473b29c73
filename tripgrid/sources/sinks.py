"""Writers and text renderers for published output.

* Monthly tables are written partitioned by month (one ``month=N`` folder per
  month), as Parquet by default or as the published ``MM__key<TAB>value``
  text lines.  A large month is written by several tasks, so the write scales
  with the data.
* A ranked result is at most K rows per group, so it is written as one
  ordered file of ``label<TAB>value`` lines.
* All writes replace earlier output; Spark's commit protocol keeps partial
  files out of sight until the job commits and marks the folder _SUCCESS.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions import numbers


def double_text(value: Column | str) -> Column:
    """A finite double in plain digits: the fewest that read back as the same double, at least one after the point."""
    v = F.col(value) if isinstance(value, str) else value
    whole, rest = numbers.plain_digits(v)
    return F.concat(F.when(v < 0, "-").otherwise(""), whole, F.lit("."), F.when((rest == "") | (v == 0), "0").otherwise(rest))


def value_text(value: Column | str, is_fare: bool) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return double_text(v) if is_fare else v.cast("string")


def month_key_line(month: Column | str, key: Column, value: Column) -> Column:
    """'MM__key<TAB>value' with a two-digit month."""
    m = F.col(month) if isinstance(month, str) else month
    return F.concat(F.lpad(m.cast("string"), 2, "0"), F.lit("__"), key, F.lit("\t"), value)


def write_monthly(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    line: Column | None = None,
    partitions: Sequence[str] = ("month",),
    mode: str = "overwrite",
    sort_by: Sequence[str] = (),
) -> None:
    """Write a monthly table partitioned by month.

    ``fmt='text'`` writes the ``line`` column (see :func:`month_key_line`)
    instead of the typed columns.

    Rows are rebalanced by the partition columns first: adaptive execution
    splits large months over several tasks and joins small ones, so the number
    of files follows the size of the data, not the number of tasks before.

    ``sort_by`` orders the rows of each file by those columns after the
    partition columns (the writer sorts by the partition columns anyway), so
    text files list their keys in order and Parquet row groups carry tight
    min/max statistics for filters on the key.
    """
    parts = list(partitions)
    df = df.hint("rebalance", *parts)
    if sort_by:
        df = df.sortWithinPartitions(*parts, *sort_by)
    if fmt == "parquet":
        df.write.mode(mode).partitionBy(*parts).parquet(path)
    elif fmt == "text":
        if line is None:
            raise ValueError("text output needs the line column")
        df.select(*parts, line.alias("value")).write.mode(mode).partitionBy(*parts).text(path)
    else:
        raise ValueError(f"unknown monthly format {fmt!r}")


def write_ranking(lines: DataFrame, path: str, partitions: Sequence[str] = (), mode: str = "overwrite") -> None:
    """Write ranked result lines as one ordered text file (per partition folder).

    ``lines`` has ``line_no`` and ``line``; a ranking is at most K rows per
    group, so a single writing task is bounded.
    """
    parts = list(partitions)
    ordered = lines.coalesce(1).sortWithinPartitions(*parts, "line_no")
    writer = ordered.select(*parts, F.col("line").alias("value")).write.mode(mode)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.text(path)
