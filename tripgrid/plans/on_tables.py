"""Ready-made runs of every query over a folder of input tables.

Each function takes a session and a folder holding the input tables as
``<table>.parquet`` (``rides``, ``ride_lines``, ``monthly_lines``,
``totals_lines``, ``documents``) and returns the query's result as a
DataFrame.  Jobs that publish files write them to a fresh folder under the
cluster's shared folder (``spark.checkpoint.dir``) and return what they
published, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid import settings as S
from tripgrid.operators import filters as FL
from tripgrid.operators import projections as P
from tripgrid.operators.aggregates import word_counts as count_words
from tripgrid.operators.validation import trip_reject_counts as reject_counts
from tripgrid.plans import analyses as AN
from tripgrid.plans import anonymous as AY
from tripgrid.plans import approximate as AP
from tripgrid.plans import areas as AR
from tripgrid.plans import corrections as CO
from tripgrid.plans import districts as DI
from tripgrid.plans import fares as FA
from tripgrid.plans import history as HI
from tripgrid.plans import publish as PB
from tripgrid.plans import saved as SV
from tripgrid.plans import shared_rides as SR
from tripgrid.plans import versioned
from tripgrid.session import ensure_checkpoint_dir, run_folder
from tripgrid.sources import files, sinks
from tripgrid.sources import tables as TB
from tripgrid.sources.saved_lines import parse_monthly_lines as parse_monthly
from tripgrid.sources.saved_lines import parse_totals_lines as parse_totals
from tripgrid.sources.trip_lines import parse_trip_lines as parse_lines
from tripgrid.sources.trip_lines import quarantined_trip_lines, trips_from_lines
from tripgrid.streaming import corrected as SC
from tripgrid.streaming import incremental as ST
from tripgrid.streaming import ingest as IN


def _rides(spark: SparkSession, d: str) -> DataFrame:
    return TB.read_rides(spark, d)


# Filters and projections -----------------------------------------------------------


def drop_header_rows(spark: SparkSession, d: str) -> DataFrame:
    """Trips without stray header rows (key 'key' in any ASCII case)."""
    return FL.drop_header_rows(_rides(spark, d))


def trips_in_year(spark: SparkSession, d: str) -> DataFrame:
    """Trips whose pickup text starts with 2013."""
    return FL.trips_in_year(_rides(spark, d))


def nonzero_coordinates(spark: SparkSession, d: str) -> DataFrame:
    """Trips whose four coordinates are present, finite and non-zero."""
    return FL.nonzero_coordinates(_rides(spark, d))


def within_box(spark: SparkSession, d: str) -> DataFrame:
    """Trips whose pickup and dropoff lie inside the city box."""
    return FL.within_box(_rides(spark, d))


def fare_in_range(spark: SparkSession, d: str) -> DataFrame:
    """Trips with a fare above 0 and at most 2000."""
    return FL.fare_in_range(_rides(spark, d))


def night_hour_trips(spark: SparkSession, d: str) -> DataFrame:
    """Trips picked up from 20:00:00 through 02:59:59 on the clock as written."""
    return FL.night_hour_trips(_rides(spark, d))


def trip_calendar(spark: SparkSession, d: str) -> DataFrame:
    """Year, month and hour of every trip, sliced from the pickup text."""
    return P.trip_calendar(_rides(spark, d))


def snap_trip_coordinates(spark: SparkSession, d: str) -> DataFrame:
    """Every trip's 5-decimal route and 4-decimal end cells."""
    return P.snap_trip_coordinates(_rides(spark, d))


def route_trips(spark: SparkSession, d: str) -> DataFrame:
    """Trips kept by the route analyses, with month and route."""
    return P.route_trips(_rides(spark, d))


def expensive_route_trips(spark: SparkSession, d: str) -> DataFrame:
    """Trips kept by the expensive-route analysis, with month, route and fare."""
    return P.expensive_route_trips(_rides(spark, d))


def location_endpoints(spark: SparkSession, d: str) -> DataFrame:
    """A PICKUP and a DROPOFF row per trip kept by the location analysis."""
    return P.location_endpoints(_rides(spark, d))


def nightlife_dropoffs(spark: SparkSession, d: str) -> DataFrame:
    """Night trips by month and dropoff cell."""
    return P.nightlife_dropoffs(_rides(spark, d))


# Monthly tables, totals and rankings ------------------------------------------------


def monthly_route_counts(spark: SparkSession, d: str) -> DataFrame:
    """Trips per month and route in 2013."""
    return AN.monthly_route_counts(_rides(spark, d))


def monthly_route_max_fares(spark: SparkSession, d: str) -> DataFrame:
    """Highest fare per month and route in 2013."""
    return AN.monthly_route_max_fares(_rides(spark, d))


def monthly_location_counts(spark: SparkSession, d: str) -> DataFrame:
    """Visits per month, endpoint type and cell in 2013."""
    return AN.monthly_location_counts(_rides(spark, d))


def monthly_nightlife_counts(spark: SparkSession, d: str) -> DataFrame:
    """Night trips per month and dropoff cell in 2013."""
    return AN.monthly_nightlife_counts(_rides(spark, d))


def route_totals(spark: SparkSession, d: str) -> DataFrame:
    """Trips per route over 2013."""
    return AN.route_totals(_rides(spark, d))


def route_max_fares(spark: SparkSession, d: str) -> DataFrame:
    """Highest 2013 fare per route."""
    return AN.route_max_fares(_rides(spark, d))


def location_totals(spark: SparkSession, d: str) -> DataFrame:
    """Visits per endpoint type and cell over 2013."""
    return AN.location_totals(_rides(spark, d))


def nightlife_totals(spark: SparkSession, d: str) -> DataFrame:
    """Night trips per dropoff cell over 2013."""
    return AN.nightlife_totals(_rides(spark, d))


def top_routes(spark: SparkSession, d: str) -> DataFrame:
    """The five most travelled routes of 2013."""
    return AN.top_routes(_rides(spark, d))


def top_expensive_routes(spark: SparkSession, d: str) -> DataFrame:
    """The five routes of 2013 with the highest single fare."""
    return AN.top_expensive_routes(_rides(spark, d))


def top_locations(spark: SparkSession, d: str) -> DataFrame:
    """The five busiest pickup cells and dropoff cells of 2013."""
    return AN.top_locations(_rides(spark, d))


def top_nightlife_spots(spark: SparkSession, d: str) -> DataFrame:
    """The five busiest night dropoff cells of 2013."""
    return AN.top_nightlife_spots(_rides(spark, d))


def monthly_top_routes(spark: SparkSession, d: str) -> DataFrame:
    """The five most travelled routes of each month of 2013."""
    return AN.monthly_top_routes(_rides(spark, d))


def monthly_top_expensive_routes(spark: SparkSession, d: str) -> DataFrame:
    """The five most expensive routes of each month of 2013."""
    return AN.monthly_top_expensive_routes(_rides(spark, d))


def monthly_top_locations(spark: SparkSession, d: str) -> DataFrame:
    """The five busiest cells per endpoint type and month of 2013."""
    return AN.monthly_top_locations(_rides(spark, d))


def monthly_top_nightlife_spots(spark: SparkSession, d: str) -> DataFrame:
    """The five busiest night dropoff cells of each month of 2013."""
    return AN.monthly_top_nightlife_spots(_rides(spark, d))


def yearly_top_routes(spark: SparkSession, d: str) -> DataFrame:
    """The five most travelled routes of every year in the data."""
    return AN.yearly_top_routes(_rides(spark, d))


def yearly_top_nightlife_spots(spark: SparkSession, d: str) -> DataFrame:
    """The five busiest night dropoff cells of every year in the data."""
    return AN.yearly_top_nightlife_spots(_rides(spark, d))


def yearly_top_expensive_routes(spark: SparkSession, d: str) -> DataFrame:
    """The five most expensive routes of every year in the data."""
    return AN.yearly_top_expensive_routes(_rides(spark, d))


def yearly_top_locations(spark: SparkSession, d: str) -> DataFrame:
    """The five busiest cells per endpoint type of every year in the data."""
    return AN.yearly_top_locations(_rides(spark, d))


def rolling_week_locations(spark: SparkSession, d: str) -> DataFrame:
    """The five busiest pickup and dropoff cells of every seven days in a row of 2013."""
    return AN.top_locations_by_window(_rides(spark, d))


def monthly_breakdown(spark: SparkSession, d: str) -> DataFrame:
    """Rows per month of the four monthly tables, from one scan of the trips."""
    monthly = PB.monthly_tables(PB.analysis_rows(_rides(spark, d)))
    return monthly.groupBy("analysis", "month").agg(F.count(F.lit(1)).alias("row_count"))


def monthly_route_lines(spark: SparkSession, d: str) -> DataFrame:
    """The popular-routes monthly table as its published MM__route<TAB>count lines."""
    monthly = AN.monthly_route_counts(_rides(spark, d))
    line = sinks.month_key_line("month", F.col("route"), F.col("trip_count").cast("string"))
    return monthly.select("month", line.alias("line"))


def _monthly_lines(monthly: DataFrame, key: Column, value: Column) -> DataFrame:
    return monthly.select("month", sinks.month_key_line("month", key, value).alias("line"))


def monthly_route_fare_lines(spark: SparkSession, d: str) -> DataFrame:
    """The expensive-routes monthly table as its published MM__route<TAB>fare lines."""
    return _monthly_lines(AN.monthly_route_max_fares(_rides(spark, d)), F.col("route"), sinks.double_text("max_fare"))


def monthly_location_lines(spark: SparkSession, d: str) -> DataFrame:
    """The locations monthly table as its published MM__TYPE__cell<TAB>count lines."""
    key = F.concat_ws("__", "location_type", "location")
    return _monthly_lines(AN.monthly_location_counts(_rides(spark, d)), key, F.col("trip_count").cast("string"))


def monthly_nightlife_lines(spark: SparkSession, d: str) -> DataFrame:
    """The nightlife monthly table as its published MM__cell<TAB>count lines."""
    return _monthly_lines(AN.monthly_nightlife_counts(_rides(spark, d)), F.col("location"), F.col("trip_count").cast("string"))


def ranking_lines(spark: SparkSession, d: str) -> DataFrame:
    """The four top-five result files as lines, from one scan of the trips."""
    ranked = PB.rank_totals(PB.direct_totals(PB.analysis_rows(_rides(spark, d))))
    return PB.ranking_lines(ranked)


def trip_reject_counts(spark: SparkSession, d: str) -> DataFrame:
    """Rows each validation rule rejects, per analysis."""
    return reject_counts(_rides(spark, d))


# Approximations --------------------------------------------------------------------------


def approx_top_routes(spark: SparkSession, d: str) -> DataFrame:
    """Top five routes with bounded-error counts."""
    return AP.approx_top_routes(_rides(spark, d))


def approx_top_locations(spark: SparkSession, d: str) -> DataFrame:
    """Top five cells per endpoint type with bounded-error counts."""
    return AP.approx_top_locations(_rides(spark, d))


def approx_top_nightlife_spots(spark: SparkSession, d: str) -> DataFrame:
    """Top five night dropoff cells with bounded-error counts."""
    return AP.approx_top_nightlife_spots(_rides(spark, d))


def approx_distinct_routes_per_month(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct routes per month of 2013."""
    return AP.approx_distinct_routes_per_month(_rides(spark, d))


# Raw lines and saved output ---------------------------------------------------------


def parse_trip_lines(spark: SparkSession, d: str) -> DataFrame:
    """Typed trips parsed from the raw CSV lines."""
    return parse_lines(TB.read_ride_lines(spark, d))


def parse_monthly_lines(spark: SparkSession, d: str) -> DataFrame:
    """Saved monthly text lines parsed back into rows."""
    return parse_monthly(TB.read_monthly_lines(spark, d))


def parse_totals_lines(spark: SparkSession, d: str) -> DataFrame:
    """Saved totals text lines parsed back into rows."""
    return parse_totals(TB.read_totals_lines(spark, d))


def _publish_ranking(spark: SparkSession, name: str, ranked: DataFrame, label: str, value: str, group: str | None = None) -> DataFrame:
    """Materialise a ranking once, write its result file and return it."""
    ensure_checkpoint_dir(spark)
    kept = ranked.checkpoint(eager=True)
    lines = SV.ranked_lines(kept, label, value, is_fare=value == "max_fare", group=group)
    sinks.write_ranking(lines, run_folder(spark, name))
    return kept


def rerank_saved_routes(spark: SparkSession, d: str) -> DataFrame:
    """Top routes rebuilt from saved monthly text; writes the result file."""
    ranked = SV.rerank_saved_routes(TB.read_monthly_lines(spark, d))
    return _publish_ranking(spark, "rerank_saved_routes", ranked, "route", "trip_count")


def rerank_saved_fares(spark: SparkSession, d: str) -> DataFrame:
    """Top expensive routes rebuilt from saved monthly text; writes the result file."""
    ranked = SV.rerank_saved_fares(TB.read_monthly_lines(spark, d))
    return _publish_ranking(spark, "rerank_saved_fares", ranked, "route", "max_fare")


def rerank_saved_locations(spark: SparkSession, d: str) -> DataFrame:
    """Top cells per type rebuilt from saved monthly text; writes the result file."""
    ranked = SV.rerank_saved_locations(TB.read_monthly_lines(spark, d))
    return _publish_ranking(spark, "rerank_saved_locations", ranked, "location", "trip_count", group="location_type")


def rerank_saved_nightlife(spark: SparkSession, d: str) -> DataFrame:
    """Top night dropoff cells rebuilt from saved monthly text; writes the result file."""
    ranked = SV.rerank_saved_nightlife(TB.read_monthly_lines(spark, d))
    return _publish_ranking(spark, "rerank_saved_nightlife", ranked, "location", "trip_count")


def rank_saved_totals(spark: SparkSession, d: str) -> DataFrame:
    """Top five of every analysis from saved totals text."""
    return SV.rank_saved_totals(TB.read_totals_lines(spark, d))


def merge_monthly_route_counts(spark: SparkSession, d: str) -> DataFrame:
    """Fold the rides into the saved routes-by-month table as one idempotent batch."""
    table = run_folder(spark, "merge_monthly_route_counts")
    versioned.create(spark, table, SV.saved_route_counts(TB.read_monthly_lines(spark, d)))
    batch = AN.monthly_route_counts(_rides(spark, d))
    merged = versioned.upsert(spark, table, batch, "rides", SV.merge_route_counts)
    return merged.select("month", "route", "trip_count")


def merge_monthly_route_max_fares(spark: SparkSession, d: str) -> DataFrame:
    """Fold the rides into the saved route-fares-by-month table as one idempotent batch."""
    table = run_folder(spark, "merge_monthly_route_max_fares")
    versioned.create(spark, table, SV.saved_route_max_fares(TB.read_monthly_lines(spark, d)))
    batch = AN.monthly_route_max_fares(_rides(spark, d))
    merged = versioned.upsert(spark, table, batch, "rides", SV.merge_route_max_fares)
    return merged.select("month", "route", "max_fare")


# End-to-end jobs -------------------------------------------------------------------------


def _job(spark: SparkSession, d: str, name: str, analyses) -> DataFrame:
    out = run_folder(spark, name)
    return PB.publish(spark, TB.read_ride_lines(spark, d), out, analyses=analyses)


def popular_routes_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the popular-routes monthly table and top five from the raw lines."""
    return PB.analysis_view(_job(spark, d, "popular_routes_job", ("routes",)), "routes", ranked=True)


def expensive_routes_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the expensive-routes monthly table and top five from the raw lines."""
    ranked = _job(spark, d, "expensive_routes_job", ("expensive_routes",))
    return PB.analysis_view(ranked, "expensive_routes", ranked=True)


def popular_locations_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the locations monthly table and top five per type from the raw lines."""
    return PB.analysis_view(_job(spark, d, "popular_locations_job", ("locations",)), "locations", ranked=True)


def nightlife_spots_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the nightlife monthly table and top five from the raw lines."""
    return PB.analysis_view(_job(spark, d, "nightlife_spots_job", ("nightlife",)), "nightlife", ranked=True)


def resume_monthly_publish(spark: SparkSession, d: str) -> DataFrame:
    """The popular-routes monthly table after a publish that was stopped while writing and run again."""
    return PB.publish_after_a_stop(spark, TB.read_ride_lines(spark, d), run_folder(spark, "resume_monthly_publish"))


def all_analyses_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish all four analyses from one read of the raw lines."""
    return _job(spark, d, "all_analyses_job", PB.ANALYSES)


def own_settings_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the top ten of 2012 of all analyses, for an inner-city box, the evening rush hours and fares up to 500."""
    rules = S.Rules(year=2012, box=S.Box(-74.03, -73.90, 40.68, 40.88), fare_high=500.0, first_hour=17, last_hour=19)
    return PB.publish(spark, TB.read_ride_lines(spark, d), run_folder(spark, "own_settings_job"), rules=rules, k=10)


def refresh_one_analysis_job(spark: SparkSession, d: str) -> DataFrame:
    """All rankings after nightlife alone was published again, from the typed trips instead of the raw lines."""
    out = run_folder(spark, "refresh_one_analysis_job")
    PB.publish(spark, TB.read_ride_lines(spark, d), out)
    PB.publish(spark, _rides(spark, d), out, analyses=("nightlife",))
    return PB.published_rankings(spark, out)


def nightlife_local_time_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the nightlife analysis by New York's clock, from raw lines in UTC."""
    trips = P.trips_in_zone(trips_from_lines(TB.read_ride_lines(spark, d)), "America/New_York", S.DEFAULT_YEAR)
    ranked = PB.publish(spark, trips, run_folder(spark, "nightlife_local_time_job"), analyses=("nightlife",))
    return PB.analysis_view(ranked, "nightlife", ranked=True)


def compare_saved_months_job(spark: SparkSession, d: str) -> DataFrame:
    """Keys on which the saved monthly tables and those computed from the trips differ."""
    computed = PB.monthly_tables(PB.analysis_rows(_rides(spark, d)))
    return SV.compare_saved_months(TB.read_monthly_lines(spark, d), computed)


def roll_up_saved_months_job(spark: SparkSession, d: str) -> DataFrame:
    """Saved monthly tables rolled up into totals files, as read back from there."""
    out = run_folder(spark, "roll_up_saved_months_job")
    SV.write_saved_totals(TB.read_monthly_lines(spark, d), out)
    return spark.read.schema("value string, folder string").text(out).select("folder", F.col("value").alias("line"))


def trip_corrections_job(spark: SparkSession, d: str) -> DataFrame:
    """The trip table after all valid changes, as written; invalid changes go to a quarantine."""
    out, changes = run_folder(spark, "trip_corrections_job"), TB.read_trip_changes(spark, d)
    CO.apply_changes(_rides(spark, d), changes).write.mode("overwrite").parquet(f"{out}/trips")
    changes.filter(~CO.is_valid()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/trips")


def area_flows_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the trips of 2013 between any two areas by month, with the median fare."""
    out = run_folder(spark, "area_flows_job")
    flows = AR.area_flows(_rides(spark, d), TB.read_areas(spark, d))
    sinks.write_monthly(flows, out, sort_by=("from_area", "to_area"))
    return spark.read.schema(flows.schema).parquet(out).select(*flows.columns)


def nightlife_districts_job(spark: SparkSession, d: str) -> DataFrame:
    """The nightlife districts of 2013, which no grid line splits."""
    return DI.nightlife_districts(_rides(spark, d))


def route_history_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the history of all routes, and look up the five busiest of 2013 in it."""
    out = run_folder(spark, "route_history_job")
    HI.write_history(HI.route_history(_rides(spark, d)), out)
    return HI.look_up(spark, out, HI.busiest_routes(spark, out))


def anonymous_routes_job(spark: SparkSession, d: str) -> DataFrame:
    """Publish the routes of 2013, coarsened until at least ten trips share each."""
    out = run_folder(spark, "anonymous_routes_job")
    AY.anonymous_routes(_rides(spark, d)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def shared_rides_job(spark: SparkSession, d: str) -> DataFrame:
    """The trips that could have shared a cab, with the number of possible partners."""
    return SR.possible_partners(_rides(spark, d))


def fare_prediction_job(spark: SparkSession, d: str) -> DataFrame:
    """Learn fares from the trips of 2009 to 2014, and predict those of 2015 with the saved model."""
    out = run_folder(spark, "fare_prediction_job")
    FA.learn_fares(FA.priced_trips(_rides(spark, d), range(2009, 2015)), out)
    return FA.predict_fares(FA.priced_trips(_rides(spark, d), [2015]), out)


def trip_csv_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Typed trip table and quarantine from the raw lines; returns the table as written."""
    out = run_folder(spark, "trip_csv_ingest")
    lines = TB.read_ride_lines(spark, d)
    parse_lines(lines).write.mode("overwrite").parquet(f"{out}/trips")
    quarantined_trip_lines(lines).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/trips")


def word_counts(spark: SparkSession, d: str) -> DataFrame:
    """Word counts written as word<TAB>count lines, read back from the output folder."""
    out = run_folder(spark, "word_counts")
    counts = count_words(TB.read_documents(spark, d))
    counts.select(F.concat(F.col("word"), F.lit("\t"), F.col("word_count").cast("string")).alias("value")).write.mode(
        "overwrite"
    ).text(out)
    back = spark.read.text(out)
    parts = F.split(F.col("value"), "\t")
    return back.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("word_count"))


# Streaming ------------------------------------------------------------------------------


def _stream_monthly(spark: SparkSession, d: str, analysis: str) -> DataFrame:
    out = run_folder(spark, f"stream_monthly_{analysis}")
    folder, glob = files.stream_location(spark, TB.table_path(d, "rides"))
    q = ST.start_monthly_stream(spark, folder, analysis, out, f"{out}/_checkpoint", file_glob=glob)
    ST.run_to_end(q)
    return ST.read_monthly_stream(spark, out, analysis)


def _stream_top(spark: SparkSession, d: str, analysis: str) -> DataFrame:
    out = run_folder(spark, f"stream_top_{analysis}")
    folder, glob = files.stream_location(spark, TB.table_path(d, "rides"))
    q = ST.start_top_stream(spark, folder, analysis, out, f"{out}/_checkpoint", file_glob=glob)
    ST.run_to_end(q)
    return ST.read_top_stream(spark, out, analysis)


def stream_monthly_route_counts(spark: SparkSession, d: str) -> DataFrame:
    """Popular-routes monthly table kept current from arriving trip files."""
    return _stream_monthly(spark, d, "routes")


def stream_monthly_route_max_fares(spark: SparkSession, d: str) -> DataFrame:
    """Expensive-routes monthly table kept current from arriving trip files."""
    return _stream_monthly(spark, d, "expensive_routes")


def stream_monthly_location_counts(spark: SparkSession, d: str) -> DataFrame:
    """Locations monthly table kept current from arriving trip files."""
    return _stream_monthly(spark, d, "locations")


def stream_monthly_nightlife_counts(spark: SparkSession, d: str) -> DataFrame:
    """Nightlife monthly table kept current from arriving trip files."""
    return _stream_monthly(spark, d, "nightlife")


def stream_top_routes(spark: SparkSession, d: str) -> DataFrame:
    """Top five routes kept current from arriving trip files."""
    return _stream_top(spark, d, "routes")


def stream_top_expensive_routes(spark: SparkSession, d: str) -> DataFrame:
    """Top five expensive routes kept current from arriving trip files."""
    return _stream_top(spark, d, "expensive_routes")


def stream_top_locations(spark: SparkSession, d: str) -> DataFrame:
    """Top five cells per type kept current from arriving trip files."""
    return _stream_top(spark, d, "locations")


def stream_top_nightlife_spots(spark: SparkSession, d: str) -> DataFrame:
    """Top five night dropoff cells kept current from arriving trip files."""
    return _stream_top(spark, d, "nightlife")


def stream_trip_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Typed trip table and quarantine kept current from arriving line files."""
    out = run_folder(spark, "stream_trip_ingest")
    folder, glob = files.stream_location(spark, TB.table_path(d, "ride_lines"))
    q = IN.start_trip_ingest(spark, folder, f"{out}/trips", f"{out}/quarantine", f"{out}/_checkpoint", file_glob=glob)
    ST.run_to_end(q)
    return IN.read_ingested_trips(spark, f"{out}/trips")


def stream_corrected_rankings(spark: SparkSession, d: str) -> DataFrame:
    """All rankings kept current from arriving files of withdrawn, corrected and late trips."""
    out = run_folder(spark, "stream_corrected_rankings")
    folder, glob = files.stream_location(spark, TB.table_path(d, "trip_changes"))
    changes = SC.read_change_stream(spark, folder, file_glob=glob)
    ST.run_to_end(SC.start_corrected_rankings(_rides(spark, d), changes, out, f"{out}/_checkpoint"))
    return SC.read_corrected_rankings(spark, out)
