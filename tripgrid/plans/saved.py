"""Rankings and upserts over saved monthly and totals text output.

These jobs work from earlier published text instead of the trips, so a
ranking can be rebuilt or a monthly table extended without rescanning the
trip history.  Labels are taken as written (not re-snapped) and matched by
exact text.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.operators.ranking import top_k, top_k_per_group
from tripgrid.sources import sinks
from tripgrid.sources.saved_lines import parse_monthly_lines, parse_totals_lines

RANKED_TYPES = (S.PICKUP, S.DROPOFF)


def saved_monthly(lines: DataFrame, analysis: str) -> DataFrame:
    """Parsed monthly rows of one analysis's folder."""
    return parse_monthly_lines(lines).filter(F.col("folder") == S.MONTHLY_FOLDERS[analysis])


def rerank_saved_routes(lines: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """(rank, route, trip_count) from a saved routes-by-month table."""
    rows = saved_monthly(lines, "routes")
    totals = rows.groupBy(F.col("label").alias("route")).agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    return top_k(totals, "trip_count", "route", k)


def rerank_saved_fares(lines: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """(rank, route, max_fare) from a saved route-fares-by-month table."""
    rows = saved_monthly(lines, "expensive_routes")
    best = rows.groupBy(F.col("label").alias("route")).agg(F.max("max_fare").alias("max_fare"))
    return top_k(best, "max_fare", "route", k)


def rerank_saved_locations(lines: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """(location_type, rank, location, trip_count) from a saved locations-by-month table."""
    rows = saved_monthly(lines, "locations").filter(F.col("location_type").isin(*RANKED_TYPES))
    totals = rows.groupBy("location_type", F.col("label").alias("location")).agg(
        F.sum("trip_count").cast("bigint").alias("trip_count")
    )
    return top_k_per_group(totals, ["location_type"], "trip_count", "location", k)


def rerank_saved_nightlife(lines: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """(rank, location, trip_count) from a saved nightlife-by-month table."""
    rows = saved_monthly(lines, "nightlife")
    totals = rows.groupBy(F.col("label").alias("location")).agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
    return top_k(totals, "trip_count", "location", k)


def rank_saved_totals(lines: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """(folder, location_type, rank, label, trip_count, max_fare) from saved totals of all analyses."""
    rows = parse_totals_lines(lines)
    known = list(S.TOTALS_FOLDERS.values())
    typed = F.col("folder") == S.TOTALS_FOLDERS["locations"]
    rows = rows.filter(F.col("folder").isin(known) & (~typed | F.col("location_type").isin(*RANKED_TYPES)))
    combined = rows.groupBy("folder", "location_type", "label").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"), F.max("max_fare").alias("max_fare")
    )
    is_fare = F.col("folder") == S.TOTALS_FOLDERS["expensive_routes"]
    scored = combined.select(
        "folder",
        "location_type",
        "label",
        F.when(~is_fare, F.col("trip_count")).alias("trip_count"),
        F.when(is_fare, F.col("max_fare")).alias("max_fare"),
    )
    ranked = top_k_per_group(scored, ["folder", "location_type"], ["max_fare", "trip_count"], "label", k)
    return ranked.select("folder", "location_type", "rank", "label", "trip_count", "max_fare")


def ranked_lines(ranked: DataFrame, label: str, value: str, is_fare: bool = False, group: str | None = None) -> DataFrame:
    """(line_no, line) of a ranking: 'label<TAB>value', groups in ascending order, each by rank."""
    text_label = F.concat(F.col(group), F.lit(": "), F.col(label)) if group else F.col(label)
    order = [F.col(group).asc(), F.col("rank")] if group else [F.col("rank")]
    return ranked.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("line_no"),
        F.concat(text_label, F.lit("\t"), sinks.value_text(value, is_fare)).alias("line"),
    )


# Upserts --------------------------------------------------------------------


def merge_route_counts(saved: DataFrame, new: DataFrame) -> DataFrame:
    """(month, route, trip_count): saved counts plus new counts per (month, route).

    A union and one aggregation instead of a full outer join: one shuffle,
    and a key present on only one side keeps its own value.
    """
    both = saved.select("month", "route", "trip_count").unionByName(new.select("month", "route", "trip_count"))
    return both.groupBy("month", "route").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))


def merge_route_max_fares(saved: DataFrame, new: DataFrame) -> DataFrame:
    """(month, route, max_fare): the larger of the saved and new maxima per (month, route)."""
    both = saved.select("month", "route", "max_fare").unionByName(new.select("month", "route", "max_fare"))
    return both.groupBy("month", "route").agg(F.max("max_fare").alias("max_fare"))


def saved_route_counts(lines: DataFrame) -> DataFrame:
    """(month, route, trip_count) of a saved routes-by-month table, summed per key."""
    rows = saved_monthly(lines, "routes")
    return rows.groupBy("month", F.col("label").alias("route")).agg(F.sum("trip_count").cast("bigint").alias("trip_count"))


def saved_route_max_fares(lines: DataFrame) -> DataFrame:
    """(month, route, max_fare) of a saved route-fares-by-month table, maximised per key."""
    rows = saved_monthly(lines, "expensive_routes")
    return rows.groupBy("month", F.col("label").alias("route")).agg(F.max("max_fare").alias("max_fare"))


def _by_analysis(lines: DataFrame) -> DataFrame:
    """Parsed monthly rows with the analysis that their folder belongs to; other folders are left out."""
    folders = F.create_map(*(F.lit(x) for name, folder in S.MONTHLY_FOLDERS.items() for x in (folder, name)))
    return parse_monthly_lines(lines).withColumn("analysis", folders[F.col("folder")]).filter(F.col("analysis").isNotNull())


def saved_totals_lines(lines: DataFrame) -> DataFrame:
    """(folder, line): saved monthly tables rolled up over months, files and runs, as the text of saved totals.

    Counts are summed and fares maximised.  Keys are taken as written, so the
    totals parse back to the same keys.
    """
    keys = ["analysis", "location_type", "label"]
    rolled = _by_analysis(lines).groupBy(*keys).agg(F.sum("trip_count").alias("trip_count"), F.max("max_fare").alias("max_fare"))
    folders = F.create_map(*(F.lit(x) for pair in S.TOTALS_FOLDERS.items() for x in pair))
    value = F.coalesce(F.col("trip_count").cast("string"), sinks.double_text("max_fare"))
    return rolled.select(folders[F.col("analysis")].alias("folder"), F.concat(F.concat_ws("__", "location_type", "label"), F.lit("\t"), value).alias("line"))


def write_saved_totals(lines: DataFrame, path: str) -> None:
    """Write the totals of saved monthly lines as text, one folder per analysis, in place of earlier ones."""
    totals = saved_totals_lines(lines).hint("rebalance", "folder")
    totals.select("folder", F.col("line").alias("value")).write.mode("overwrite").partitionBy("folder").text(path)


def compare_saved_months(lines: DataFrame, computed: DataFrame) -> DataFrame:
    """Every key of the monthly tables that saved lines and newly computed tables do not agree on.

    ``computed`` is (analysis, month, location_type, label, trip_count, max_fare).
    Both sides become rows of one table and are aggregated once, so neither is
    joined to the other, and a key that one side lacks shows as null there.
    """
    keys, values = ["analysis", "month", "location_type", "label"], ("trip_count", "max_fare")
    sides = {"saved": _by_analysis(lines), "computed": computed}
    tagged = [rows.select(*keys, *(F.col(v).alias(f"{side}_{v}") for v in values)) for side, rows in sides.items()]
    totals = [
        *(F.sum(f"{side}_trip_count").alias(f"{side}_trip_count") for side in sides),
        *(F.max(f"{side}_max_fare").alias(f"{side}_max_fare") for side in sides),
    ]
    both = tagged[0].unionByName(tagged[1], allowMissingColumns=True).groupBy(*keys).agg(*totals)
    same = (F.col(f"saved_{v}").eqNullSafe(F.col(f"computed_{v}")) for v in values)
    return both.filter(~reduce(and_, same))
