"""Command line: publish the analyses from trip CSV files, or rank saved output.

    python -m tripgrid publish --input trips.csv --output out/ [--analyses routes,nightlife] [--k 5] [--text]
    python -m tripgrid rerank --saved out_text/ --analysis routes --output ranked/ [--k 5]
    python -m tripgrid words --input corpus/ --output counts/

Paths may be any file system Spark can read and write.  The session comes
from the environment (spark-submit settings or a local default).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.operators.aggregates import word_counts
from tripgrid.plans import publish as PB
from tripgrid.plans import saved as SV
from tripgrid.session import RECOMMENDED_CONF
from tripgrid.sources import sinks
from tripgrid.sources.saved_lines import read_saved_monthly_lines
from tripgrid.sources.trip_lines import read_trip_csv

_RERANK = {
    "routes": (SV.rerank_saved_routes, "route", "trip_count", None),
    "expensive_routes": (SV.rerank_saved_fares, "route", "max_fare", None),
    "locations": (SV.rerank_saved_locations, "location", "trip_count", "location_type"),
    "nightlife": (SV.rerank_saved_nightlife, "location", "trip_count", None),
}


def _session(ui: bool) -> SparkSession:
    builder = SparkSession.builder.appName("tripgrid").config("spark.ui.enabled", "true" if ui else "false")
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripgrid")
    parser.add_argument("--ui", action="store_true", help="start Spark's web UI (off by default)")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="monthly tables and top K from trip CSV files")
    pub.add_argument("--input", required=True)
    pub.add_argument("--output", required=True)
    pub.add_argument("--analyses", default=",".join(PB.ANALYSES))
    pub.add_argument("--year", type=int, default=S.DEFAULT_YEAR)
    pub.add_argument("--box", type=float, nargs=4, metavar=("WEST", "EAST", "SOUTH", "NORTH"), help="city box of locations and nightlife")
    pub.add_argument("--hours", type=int, nargs=2, metavar=("FIRST", "LAST"), help="hours of nightlife, the last one included")
    pub.add_argument("--highest-fare", type=float, default=S.FARE_HIGH)
    pub.add_argument("--k", type=int, default=S.TOP_K)
    pub.add_argument("--text", action="store_true", help="also write the monthly tables as text lines")
    rr = sub.add_parser("rerank", help="top K from saved monthly text output")
    rr.add_argument("--saved", required=True, help="output folder of publish --text, or a folder of earlier monthly output")
    rr.add_argument("--analysis", required=True, choices=sorted(_RERANK))
    rr.add_argument("--output", required=True)
    rr.add_argument("--k", type=int, default=S.TOP_K)
    wc = sub.add_parser("words", help="count whitespace-separated words of text files")
    wc.add_argument("--input", required=True)
    wc.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = _session(args.ui)
    if args.command == "publish":
        lines = read_trip_csv(spark, args.input)
        analyses = tuple(a for a in args.analyses.split(",") if a)
        box, hours = S.Box(*args.box) if args.box else S.CITY_BOX, args.hours or (S.NIGHT_FIRST_HOUR, S.NIGHT_LAST_HOUR)
        rules = S.Rules(args.year, box, S.FARE_LOW, args.highest_fare, *hours)
        ranked = PB.publish(spark, lines, args.output, analyses, rules, args.k, "text" if args.text else "parquet")
        for row in ranked.orderBy("analysis", "location_type", "rank").collect():
            print("\t".join("" if v is None else str(v) for v in row))
    elif args.command == "rerank":
        fn, label, value, group = _RERANK[args.analysis]
        ranked = fn(read_saved_monthly_lines(spark, args.saved, args.analysis), args.k)
        sinks.write_ranking(SV.ranked_lines(ranked, label, value, value == "max_fare", group), args.output)
    else:
        counts = word_counts(spark.read.text(args.input).withColumnRenamed("value", "text"))
        line = F.concat(F.col("word"), F.lit("\t"), F.col("word_count").cast("string")).alias("value")
        counts.select(line).write.mode("overwrite").text(args.output)


if __name__ == "__main__":
    main()
