"""End-to-end publishing of the analyses from the raw trip CSV.

One run reads the trip lines once and feeds any subset of the four analyses:

1. parse the lines leniently (header and short lines dropped);
2. turn every trip into one keyed row per analysis that accepts it, through a
   single generator, so all analyses share one scan and one shuffle;
3. aggregate per (analysis, month, key) and write the monthly tables,
   partitioned by analysis and month;
4. read the committed monthly tables back, roll them up over the months and
   rank the top K per analysis (and per endpoint type for locations);
5. write one ordered ``label<TAB>value`` result file per analysis.

Each analysis keeps its own validity rules; there is no shared clean-trip
filter.  Every stage replaces earlier output, and an exception stops the run
before any later stage starts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripgrid import settings as S
from tripgrid.functions import grid
from tripgrid.operators import filters
from tripgrid.operators.ranking import top_k_per_group
from tripgrid.session import ensure_checkpoint_dir, run_folder
from tripgrid.sources import files, sinks
from tripgrid.sources.trip_lines import trips_from_lines

ANALYSES = ("routes", "expensive_routes", "locations", "nightlife")
LABEL_NAMES = {"routes": "route", "expensive_routes": "route", "locations": "location", "nightlife": "location"}
_KEY = grid.grid_type(S.ROUTE_PRECISION)
_SLOTS = ("c1", "c2", "c3", "c4")
_WIDE = T.StructType([T.StructField(c, T.DoubleType()) for end in S.ENDS.values() for c in end])
_RULES = S.Rules()
_STOPPED = "stopped while writing"


def _row(analysis: str, coords: Sequence[str], location_type: str | None = None, wide: bool = False, fare: bool = False) -> Column:
    """One analysis's keyed row; what it has no use for is NULL."""
    slots = [F.col(c).cast(_KEY) for c in coords] + [F.lit(None).cast(_KEY)] * (len(_SLOTS) - len(coords))
    return F.struct(
        F.lit(analysis).alias("analysis"),
        F.lit(location_type).cast("string").alias("location_type"),
        *[c.alias(name) for c, name in zip(slots, _SLOTS, strict=True)],
        (F.col("wide") if wide else F.lit(None).cast(_WIDE)).alias("wide"),
        (F.col("fare_amount") if fare else F.lit(None).cast("double")).alias("fare"),
    )


def analysis_rows(
    trips: DataFrame, analyses: Sequence[str] = ANALYSES, rules: S.Rules = _RULES, extra: Sequence[str] = ()
) -> DataFrame:
    """(extra..., month, analysis, location_type, c1..c4, wide, fare): one row per trip and accepting analysis.

    Routes use c1..c4 at 5 decimals; cells use c1, c2 at 4 decimals (held in
    the same decimal type, which represents them exactly).
    """
    unknown = set(analyses) - set(ANALYSES)
    if unknown:
        raise ValueError(f"unknown analyses: {sorted(unknown)}")
    # The year prefix is the most selective and cheapest test, so it runs first.
    dated = trips.filter(filters.in_year(rules.year) & filters.valid_month() & filters.not_header())
    both, drop = ("pickup", "dropoff"), ("dropoff",)
    ends = [c for e in both for c in S.ENDS[e]]
    fine, coarse = ([f"{c}_{p}" for c in ends] for p in (S.ROUTE_PRECISION, S.CELL_PRECISION))
    # Computed once, in a projection of their own, however many analyses use them.
    needs, options = {"month": F.substring("pickup_datetime", 6, 2).cast("int"), "fare_amount": F.col("fare_amount")}, []
    if {"routes", "expensive_routes"} & set(analyses):
        needs |= {name: grid.snap(c, S.ROUTE_PRECISION) for name, c in zip(fine, ends, strict=True)}
        needs |= {"wide": grid.wide_route(ends, S.ROUTE_PRECISION), "both_ends": filters.nonzero(both)}
    if {"locations", "nightlife"} & set(analyses):
        needs |= {name: grid.snap(c, S.CELL_PRECISION) for name, c in zip(coarse, ends, strict=True)}
    if "routes" in analyses:
        options.append(F.when(F.col("both_ends"), _row("routes", fine, wide=True)))
    if "expensive_routes" in analyses:
        needs["fare_fits"] = filters.fare_ok(rules.fare_low, rules.fare_high)
        options.append(F.when(F.col("both_ends") & F.col("fare_fits"), _row("expensive_routes", fine, wide=True, fare=True)))
    if "locations" in analyses:
        needs["in_city"] = filters.nonzero(both) & filters.inside_box(both, rules.box)
        options.append(F.when(F.col("in_city"), _row("locations", coarse[:2], S.PICKUP)))
        options.append(F.when(F.col("in_city"), _row("locations", coarse[2:], S.DROPOFF)))
    if "nightlife" in analyses:
        at_night = filters.night_hours(rules.first_hour, rules.last_hour)
        needs["at_night"] = at_night & filters.nonzero(drop) & filters.inside_box(drop, rules.box)
        options.append(F.when(F.col("at_night"), _row("nightlife", coarse[2:])))
    ready = dated.select(*extra, *(column.alias(name) for name, column in needs.items()))
    # Analyses that reject a trip leave a row of NULLs, dropped here to keep the generator in generated code.
    return ready.select(*extra, "month", F.inline(F.array(*options))).filter(F.col("analysis").isNotNull())


def _label(analysis: Column) -> Column:
    route = grid.route_label(*_SLOTS, "wide")
    cell = grid.cell_label(*(F.col(c).cast(grid.grid_type(S.CELL_PRECISION)) for c in _SLOTS[:2]))
    return F.when(analysis.isin("routes", "expensive_routes"), route).otherwise(cell)


def labelled_rows(trips: DataFrame, rules: S.Rules = _RULES) -> DataFrame:
    """(key, analysis, location_type, label, fare): what every trip counts for; fare is NULL where trips are counted."""
    rows = analysis_rows(trips, rules=rules, extra=("key",))
    return rows.select("key", "analysis", "location_type", _label(F.col("analysis")).alias("label"), "fare")


def monthly_tables(rows: DataFrame) -> DataFrame:
    """(analysis, month, location_type, label, trip_count, max_fare) from analysis rows.

    trip_count is NULL for expensive routes and max_fare NULL for the others.
    """
    keys = ["analysis", "month", "location_type", *_SLOTS, "wide"]
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("fare").alias("max_fare"))
    is_fare = F.col("analysis") == "expensive_routes"
    return agg.select(
        "analysis",
        "month",
        "location_type",
        _label(F.col("analysis")).alias("label"),
        F.when(~is_fare, F.col("n")).alias("trip_count"),
        F.when(is_fare, F.col("max_fare")).alias("max_fare"),
    )


def direct_totals(rows: DataFrame) -> DataFrame:
    """(analysis, location_type, label, trip_count, max_fare) straight from analysis rows.

    Equal to rolling up the monthly tables (a sum of counts and a maximum of
    maxima), with one shuffle instead of two.
    """
    keys = ["analysis", "location_type", *_SLOTS, "wide"]
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("fare").alias("max_fare"))
    is_fare = F.col("analysis") == "expensive_routes"
    return agg.select(
        "analysis",
        "location_type",
        _label(F.col("analysis")).alias("label"),
        F.when(~is_fare, F.col("n")).alias("trip_count"),
        F.when(is_fare, F.col("max_fare")).alias("max_fare"),
    )


def totals(monthly: DataFrame) -> DataFrame:
    """Roll a monthly table up over its months: counts summed, fares maximised."""
    return monthly.groupBy("analysis", "location_type", "label").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"), F.max("max_fare").alias("max_fare")
    )


def rank_totals(totals_df: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """(analysis, location_type, rank, label, trip_count, max_fare): top K per analysis and type."""
    ranked = top_k_per_group(totals_df, ["analysis", "location_type"], ["max_fare", "trip_count"], "label", k)
    return ranked.select("analysis", "location_type", "rank", "label", "trip_count", "max_fare")


def ranking_lines(ranked: DataFrame) -> DataFrame:
    """(analysis, line_no, line): the published result lines of each analysis.

    Locations list all DROPOFF lines first, then PICKUP, each by rank.
    """
    is_fare = F.col("analysis") == "expensive_routes"
    label = F.when(F.col("location_type").isNotNull(), F.concat(F.col("location_type"), F.lit(": "), F.col("label"))).otherwise(
        F.col("label")
    )
    value = F.when(is_fare, sinks.double_text("max_fare")).otherwise(F.col("trip_count").cast("string"))
    order = Window.partitionBy("analysis").orderBy(F.col("location_type").asc_nulls_first(), F.col("rank"))
    return ranked.select(
        "analysis",
        F.row_number().over(order).cast("int").alias("line_no"),
        F.concat(label, F.lit("\t"), value).alias("line"),
    )


def _monthly_line(monthly: DataFrame) -> Column:
    key = F.when(
        F.col("location_type").isNotNull(), F.concat(F.col("location_type"), F.lit("__"), F.col("label"))
    ).otherwise(F.col("label"))
    is_fare = F.col("analysis") == "expensive_routes"
    value = F.when(is_fare, sinks.double_text("max_fare")).otherwise(F.col("trip_count").cast("string"))
    return sinks.month_key_line("month", key, value)


def read_published_monthly(spark: SparkSession, out_dir: str, analyses: Sequence[str] = ANALYSES) -> DataFrame:
    """The committed monthly tables (Parquet form) of the analyses that were published there."""
    tables = [(name, f"{out_dir.rstrip('/')}/{name}/monthly") for name in analyses]
    tables = [(name, path) for name, path in tables if files.is_committed(spark, path)]
    if not tables:
        raise FileNotFoundError(f"no committed monthly tables under {out_dir}")
    schema = T.StructType([f for f in S.PUBLISHED_MONTHLY_SCHEMA if f.name != "analysis"])
    rows = [spark.read.schema(schema).parquet(path).withColumn("analysis", F.lit(name)) for name, path in tables]
    return reduce(DataFrame.unionByName, rows).select("analysis", "month", "location_type", "label", "trip_count", "max_fare")


def analysis_view(df: DataFrame, analysis: str, ranked: bool = False) -> DataFrame:
    """One analysis's rows with its own column names (route/location, its measure)."""
    label = F.col("label").alias(LABEL_NAMES[analysis])
    measure = "max_fare" if analysis == "expensive_routes" else "trip_count"
    lead = ["month"] if "month" in df.columns and not ranked else []
    typed = ["location_type"] if analysis == "locations" else []
    rank = ["rank"] if ranked else []
    return df.filter(F.col("analysis") == analysis).select(*lead, *typed, *rank, label, measure)


def write_published_monthly(spark: SparkSession, monthly: DataFrame, out_dir: str, analyses: Sequence[str] = ANALYSES) -> None:
    """Replace the published output of each analysis by its monthly table.

    Its earlier ranking and text lines are emptied first, so if this stops
    halfway no old result looks current.  Output of other analyses stays.
    """
    out, none = out_dir.rstrip("/"), spark.createDataFrame([], "value string")
    for name in analyses:
        for old in (f"{out}/{name}/ranking", f"{out}/{name}/monthly_text"):
            if files.exists(spark, old):
                none.write.mode("overwrite").text(old)
    if len(analyses) > 1:
        # One scan and one aggregation feed all tables, and each reads its own part of them.
        staged = run_folder(spark, "monthly-tables")
        monthly.hint("rebalance", "analysis").write.partitionBy("analysis").parquet(staged)
        monthly = spark.read.schema(monthly.schema).parquet(staged)
    for name in analyses:
        own = monthly.filter(F.col("analysis") == name).drop("analysis")
        sinks.write_monthly(own, f"{out}/{name}/monthly", sort_by=("location_type", "label"))


def _typed(source: DataFrame) -> DataFrame:
    return trips_from_lines(source) if "line" in source.columns else source


def publish_monthly(
    spark: SparkSession,
    source: DataFrame,
    out_dir: str,
    analyses: Sequence[str] = ANALYSES,
    rules: S.Rules = _RULES,
) -> None:
    """Stage 1 alone: write the monthly tables under ``out_dir/ANALYSIS/monthly``.

    Restart-safe: a rerun with the same input replaces whatever a stopped run
    left, and :func:`read_published_monthly` passes over a folder whose write
    did not commit.
    """
    write_published_monthly(spark, monthly_tables(analysis_rows(_typed(source), analyses, rules)), out_dir, analyses)


def publish(
    spark: SparkSession,
    source: DataFrame,
    out_dir: str,
    analyses: Sequence[str] = ANALYSES,
    rules: S.Rules = _RULES,
    k: int = S.TOP_K,
    monthly_format: str = "parquet",
) -> DataFrame:
    """Publish monthly tables and rankings for the analyses; returns the ranked rows.

    ``source`` is the raw trip lines or a typed trip table.
    Every analysis owns the folder ``out_dir/ANALYSIS``, with ``monthly/month=M/``
    and ``ranking/part-*.txt``; publishing it again replaces all of that and
    nothing else.  With ``monthly_format='text'`` a text copy of the monthly
    lines is also written under ``monthly_text/``.
    """
    out = out_dir.rstrip("/")
    publish_monthly(spark, source, out, analyses, rules)
    saved = read_published_monthly(spark, out, analyses)
    if monthly_format == "text":
        for name in analyses:
            own = saved.filter(F.col("analysis") == name)
            sinks.write_monthly(own, f"{out}/{name}/monthly_text", fmt="text", line=_monthly_line(own), sort_by=("location_type", "label"))
    ensure_checkpoint_dir(spark)
    ranked = rank_totals(totals(saved), k).checkpoint(eager=True)
    for name in analyses:
        sinks.write_ranking(ranking_lines(ranked).filter(F.col("analysis") == name), f"{out}/{name}/ranking")
    return ranked


def published_rankings(spark: SparkSession, out_dir: str, k: int = S.TOP_K) -> DataFrame:
    """The top K of every analysis published under ``out_dir``, from the monthly tables as they stand now."""
    return rank_totals(totals(read_published_monthly(spark, out_dir)), k)


def _write_until_last_month(spark: SparkSession, monthly: DataFrame, path: str) -> None:
    """Write a monthly table but fail in its last month: the months before are left in place, without a _SUCCESS marker."""
    ensure_checkpoint_dir(spark)
    monthly = monthly.checkpoint()
    last = monthly.agg(F.max("month")).first()[0]
    before, broken = (monthly.where(rows).hint("rebalance", "month") for rows in (F.col("month") < last, F.col("month") == last))
    for rows, mode in ((before, "overwrite"), (broken.withColumn("label", F.raise_error(F.lit(_STOPPED)).cast("string")), "append")):
        rows.write.mode(mode).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("month").parquet(path)


def publish_after_a_stop(spark: SparkSession, lines: DataFrame, out_dir: str, rules: S.Rules = _RULES) -> DataFrame:
    """Publish the monthly route counts by a run that breaks off at the last month and a second run; returns the table.

    Shows that a restart needs no cleaning up: the months that the first run wrote are replaced.
    """
    monthly = monthly_tables(analysis_rows(trips_from_lines(lines), ("routes",), rules)).drop("analysis")
    try:
        _write_until_last_month(spark, monthly, f"{out_dir.rstrip('/')}/routes/monthly")
    except Exception as stopped:  # the kind depends on where Spark notices it
        if _STOPPED not in str(stopped):
            raise
    publish_monthly(spark, lines, out_dir, ("routes",), rules)
    return analysis_view(read_published_monthly(spark, out_dir, ("routes",)), "routes")
