"""Validation report: why each analysis rejects the trips it does not keep.

Every row gets, per analysis, the first failing check in a fixed order, or
'kept'.  The checks are shared by the analyses, so each is evaluated once
per row as a flag, and the rows are first counted per combination of flags
(at most a few thousand combinations, collapsed by the partial aggregation
inside each task).  Reasons are then assigned to those few combination rows
for all four analyses at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.operators import filters

REASONS = ("header", "year", "month", "hour", "missing_coordinate", "zero_coordinate", "outside_box", "fare", "kept")
ANALYSES = ("routes", "expensive_routes", "locations", "nightlife")
_BOTH = ("pickup", "dropoff")
_DROP = ("dropoff",)


def _flags(year: int, box: S.Box) -> dict[str, Column]:
    return {
        "header_ok": filters.not_header(),
        "year_ok": filters.in_year(year),
        "month_ok": filters.valid_month(),
        "hour_ok": filters.night_hours(),
        "read_all": filters.readable_coordinates(_BOTH),
        "read_drop": filters.readable_coordinates(_DROP),
        "nonzero_all": filters.nonzero(_BOTH),
        "nonzero_drop": filters.nonzero(_DROP),
        "box_all": filters.inside_box(_BOTH, box),
        "box_drop": filters.inside_box(_DROP, box),
        "fare_ok": filters.fare_ok(),
    }


def _checks(analysis: str) -> list[tuple[str, str]]:
    """(reason, flag column) in order for one analysis."""
    ends = "drop" if analysis == "nightlife" else "all"
    checks = [("header", "header_ok"), ("year", "year_ok"), ("month", "month_ok")]
    if analysis == "nightlife":
        checks.append(("hour", "hour_ok"))
    checks += [("missing_coordinate", f"read_{ends}"), ("zero_coordinate", f"nonzero_{ends}")]
    if analysis in ("locations", "nightlife"):
        checks.append(("outside_box", f"box_{ends}"))
    if analysis == "expensive_routes":
        checks.append(("fare", "fare_ok"))
    return checks


def first_failure(analysis: str) -> Column:
    """The reason a row (given its flag columns) is rejected by the analysis, or 'kept'."""
    expr = None
    for reason, flag in _checks(analysis):
        fails = ~F.col(flag)
        expr = F.when(fails, F.lit(reason)) if expr is None else expr.when(fails, F.lit(reason))
    return expr.otherwise(F.lit("kept"))


def trip_reject_counts(rides: DataFrame, year: int = S.DEFAULT_YEAR, box: S.Box = S.CITY_BOX) -> DataFrame:
    """(analysis, reason, row_count) for the four analyses, repeats included."""
    flags = _flags(year, box)
    flagged = rides.select(*[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])
    combos = flagged.groupBy(*flags).agg(F.count(F.lit(1)).alias("n"))
    per_analysis = F.array(
        *[F.struct(F.lit(a).alias("analysis"), first_failure(a).alias("reason"), F.col("n").alias("n")) for a in ANALYSES]
    )
    reasons = combos.select(F.inline(per_analysis))
    return reasons.groupBy("analysis", "reason").agg(F.sum("n").cast("bigint").alias("row_count"))
