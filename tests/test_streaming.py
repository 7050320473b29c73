"""Streaming results equal the batch results, whatever the batch split or restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import bag
from tripgrid.plans import analyses as AN
from tripgrid.sources.tables import read_ride_lines, read_rides
from tripgrid.sources.trip_lines import parse_trip_lines, quarantined_trip_lines
from tripgrid.streaming import incremental as ST
from tripgrid.streaming import ingest as IN

PARTS = 6


def _split(df, parts: int):
    """The rows cut into ``parts`` Arrow tables, one per arriving file."""
    bucket = F.abs(F.xxhash64(*df.columns)) % parts
    return [df.filter(bucket == i).toArrow() for i in range(parts)]


def _arrive(table, folder: str, i: int) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, f"{folder}/part_{i:02d}.parquet")


def _arrivals(spark, src: str, landing: str, parts: int = PARTS) -> None:
    for i, t in enumerate(_split(read_rides(spark, src), parts)):
        _arrive(t, landing, i)


@pytest.mark.parametrize("analysis,batch", [
    ("routes", AN.monthly_route_counts),
    ("expensive_routes", AN.monthly_route_max_fares),
    ("locations", AN.monthly_location_counts),
    ("nightlife", AN.monthly_nightlife_counts),
])
def test_monthly_stream_with_restart(spark, small, scratch, analysis, batch):
    tables = _split(read_rides(spark, small), PARTS)
    landing = f"{scratch}/landing"
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    # First run sees half of the files, one file per batch; then the rest arrive.
    for i in range(PARTS // 2):
        _arrive(tables[i], landing, i)
    ST.run_to_end(ST.start_monthly_stream(spark, landing, analysis, out, ckpt, max_files_per_trigger=1))
    # The published table is current for the files seen so far.
    so_far = batch(spark.read.schema(read_rides(spark, small).schema).parquet(landing))
    first = ST.read_monthly_stream(spark, out, analysis)
    assert bag(first.collect()) == bag(so_far.select(*first.columns).collect())
    for i in range(PARTS // 2, PARTS):
        _arrive(tables[i], landing, i)
    ST.run_to_end(ST.start_monthly_stream(spark, landing, analysis, out, ckpt, max_files_per_trigger=2))
    got = ST.read_monthly_stream(spark, out, analysis)
    expected = batch(read_rides(spark, small))
    assert bag(got.collect()) == bag(expected.select(*got.columns).collect())


@pytest.mark.parametrize("analysis,batch", [
    ("routes", AN.top_routes),
    ("expensive_routes", AN.top_expensive_routes),
    ("locations", AN.top_locations),
    ("nightlife", AN.top_nightlife_spots),
])
def test_top_stream_matches_batch(spark, small, scratch, analysis, batch):
    landing = f"{scratch}/landing"
    _arrivals(spark, small, landing)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    ST.run_to_end(ST.start_top_stream(spark, landing, analysis, out, ckpt, max_files_per_trigger=1))
    got = ST.read_top_stream(spark, out, analysis)
    expected = batch(read_rides(spark, small))
    assert bag(got.collect()) == bag(expected.select(*got.columns).collect())


def test_trip_ingest_restart_lands_each_line_once(spark, small, scratch):
    lines = read_ride_lines(spark, small)
    landing = f"{scratch}/landing"
    table, quarantine, ckpt = f"{scratch}/trips", f"{scratch}/quarantine", f"{scratch}/ckpt"
    for i, t in enumerate(_split(lines, 4)):
        _arrive(t, landing, i)
        ST.run_to_end(IN.start_trip_ingest(spark, landing, table, quarantine, ckpt, max_files_per_trigger=1))
    # A further run with nothing new changes nothing.
    ST.run_to_end(IN.start_trip_ingest(spark, landing, table, quarantine, ckpt))
    assert bag(IN.read_ingested_trips(spark, table).collect()) == bag(parse_trip_lines(lines).collect())
    assert bag(IN.read_quarantine(spark, quarantine).collect()) == bag(quarantined_trip_lines(lines).collect())


def _forget_commit(ckpt: str, batch: str) -> None:
    for name in (batch, f".{batch}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")


def test_replayed_batch_is_not_counted_twice(spark, small, scratch):
    """A batch whose commit was lost (as after a crash mid-batch) runs again on restart."""
    landing = f"{scratch}/landing"
    _arrivals(spark, small, landing, parts=3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    ST.run_to_end(ST.start_monthly_stream(spark, landing, "routes", out, ckpt, max_files_per_trigger=1))
    commits = sorted((n for n in os.listdir(f"{ckpt}/commits") if n.isdigit()), key=int)
    assert len(commits) == 3
    # Forget the last commit, which the checkpoint wrote itself; Spark must replay that batch.
    _forget_commit(ckpt, commits[-1])
    ST.run_to_end(ST.start_monthly_stream(spark, landing, "routes", out, ckpt, max_files_per_trigger=1))
    assert os.path.exists(f"{ckpt}/commits/{commits[-1]}")
    got = ST.read_monthly_stream(spark, out, "routes")
    expected = AN.monthly_route_counts(read_rides(spark, small))
    assert bag(got.collect()) == bag(expected.collect())
    top_out, top_ckpt = f"{scratch}/top", f"{scratch}/top_ckpt"
    ST.run_to_end(ST.start_top_stream(spark, landing, "routes", top_out, top_ckpt, max_files_per_trigger=1))
    last = sorted((n for n in os.listdir(f"{top_ckpt}/commits") if n.isdigit()), key=int)[-1]
    _forget_commit(top_ckpt, last)
    ST.run_to_end(ST.start_top_stream(spark, landing, "routes", top_out, top_ckpt, max_files_per_trigger=1))
    assert bag(ST.read_top_stream(spark, top_out, "routes").collect()) == bag(AN.top_routes(read_rides(spark, small)).collect())


def test_compaction_keeps_the_current_table(spark, small, scratch):
    landing = f"{scratch}/landing"
    tables = _split(read_rides(spark, small), 4)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i in range(2):
        _arrive(tables[i], landing, i)
    ST.run_to_end(ST.start_monthly_stream(spark, landing, "locations", out, ckpt, max_files_per_trigger=1))
    assert ST.compact_monthly_stream(spark, out, "locations") == 1
    for i in range(2, 4):
        _arrive(tables[i], landing, i)
    ST.run_to_end(ST.start_monthly_stream(spark, landing, "locations", out, ckpt, max_files_per_trigger=1))
    expected = bag(AN.monthly_location_counts(read_rides(spark, small)).collect())
    assert bag(ST.read_monthly_stream(spark, out, "locations").collect()) == expected
    assert ST.compact_monthly_stream(spark, out, "locations") == 3
    assert bag(ST.read_monthly_stream(spark, out, "locations").collect()) == expected
