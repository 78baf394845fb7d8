"""Streaming jobs: files arriving over several runs, stops and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tarmac.plans import airports, carriers, routes
from tarmac.sources.extracts import parse_extract_lines, quarantine_lines
from tarmac.sources.flight_table import read_flight_table, read_quarantine
from tarmac.streaming import aggregates
from tarmac.streaming.ingest import start_extract_ingest

from helpers import assert_same_rows


def _land(df, folder: str, column: str, values: list, start: int = 0) -> None:
    """Drop the rows of each value of ``column`` into ``folder`` as a file of their own."""
    os.makedirs(folder, exist_ok=True)
    for i, value in enumerate(values, start=start):
        pq.write_table(df.where(F.col(column) == value).toArrow(), f"{folder}/part{i:03d}.parquet")


def test_ingest_resumes_without_loss_or_duplicates(spark, odd_dir, scratch_dir):
    lines = spark.read.parquet(f"{odd_dir}/flight_csv_lines.parquet")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    landing, table, checkpoint = (f"{scratch_dir}/{n}" for n in ("landing", "table", "checkpoint"))
    half = len(files) // 2
    _land(lines, landing, "file_name", files[:half])
    start_extract_ingest(spark, landing, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    # More files arrive; the restarted stream picks up only those.
    _land(lines, landing, "file_name", files[half:], start=half)
    start_extract_ingest(spark, landing, table, checkpoint, max_files_per_trigger=2).awaitTermination()
    start_extract_ingest(spark, landing, table, checkpoint).awaitTermination()

    got = read_flight_table(spark, table)
    rows = got.collect()
    keys = [(r.file_name, r.line_no) for r in rows]
    assert len(keys) == len(set(keys))
    ids = [r.flight_id for r in rows]
    assert len(ids) == len(set(ids))
    want = parse_extract_lines(lines)
    assert_same_rows([tuple(r) for r in got.drop("flight_id").collect()],
                     [tuple(r) for r in want.collect()])
    assert_same_rows([tuple(r) for r in read_quarantine(spark, table).collect()],
                     [tuple(r) for r in quarantine_lines(lines).collect()])


def _stream_totals(spark, folder, checkpoint, output, build):
    state = build(aggregates.flight_stream(spark, folder, max_files_per_trigger=4))
    aggregates.start_snapshots(state, output, checkpoint).awaitTermination()
    return aggregates.latest_snapshot(spark, output)


def test_running_statistics_resume_from_checkpoint(spark, odd_dir, scratch_dir):
    flights = spark.read.parquet(f"{odd_dir}/flights.parquet")
    files = sorted(r.source_file for r in flights.select("source_file").distinct().collect())
    # Later files first: late rows must count like any other.
    order = list(reversed(files))
    landing = f"{scratch_dir}/landing"
    cases = {
        "carriers": (aggregates.carrier_delay_state,
                     carriers.carrier_delay_stats(spark, odd_dir)),
        "airports": (aggregates.airport_traffic_state,
                     airports.airport_traffic_both(spark, odd_dir).drop("flights")),
        "routes": (aggregates.route_delay_state, None),
    }
    third = len(order) // 3
    _land(flights, landing, "source_file", order[:third])
    for name, (build, _) in cases.items():
        _stream_totals(spark, landing, f"{scratch_dir}/{name}-cp", f"{scratch_dir}/{name}-out", build)
    _land(flights, landing, "source_file", order[third:], start=third)
    for name, (build, want) in cases.items():
        got = _stream_totals(spark, landing, f"{scratch_dir}/{name}-cp", f"{scratch_dir}/{name}-out",
                             build)
        if want is None:
            means = routes.route_mean_arrival_delay(spark, odd_dir)
            got = got.select("origin_airport_id", "dest_airport_id", "num_flights",
                             (F.col("delay_sum") / F.col("num_flights")).alias("mean_delay"))
            want = means
        assert_same_rows([tuple(r) for r in got.select(*want.columns).collect()],
                         [tuple(r) for r in want.collect()])
