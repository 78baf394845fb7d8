"""Streaming jobs run to completion over the stored tables.

Each job streams the table's Parquet file(s) with an available-now trigger,
keeps its state or progress in a checkpoint under the shared folder and
returns the final result. Pointing the same job at a landing folder with a
processing-time trigger keeps it running as files arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import run_dir
from tarmac.sources.flight_table import read_flight_table
from tarmac.streaming import aggregates
from tarmac.streaming.ingest import start_extract_ingest


def _stream_path(data_dir: str, table: str) -> str:
    """A path pattern that streams a table whether it is one file or a folder of files.

    Spark refuses a plain path to a single file as a stream's source.
    """
    return f"{data_dir}/{table}.parque[t]"


def streaming_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines ingested by a stream into a new flight table, read back."""
    base = run_dir(spark, "streaming_ingest")
    query = start_extract_ingest(spark, _stream_path(data_dir, "flight_csv_lines"), f"{base}/table",
                                 f"{base}/checkpoint")
    query.awaitTermination()
    return read_flight_table(spark, f"{base}/table")


def _run_snapshots(spark: SparkSession, data_dir: str, job: str, build) -> DataFrame:
    base = run_dir(spark, job)
    state = build(aggregates.flight_stream(spark, _stream_path(data_dir, "flights")))
    query = aggregates.start_snapshots(state, f"{base}/snapshots", f"{base}/checkpoint")
    query.awaitTermination()
    return aggregates.latest_snapshot(spark, f"{base}/snapshots")


def streaming_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running completed departures, arrivals and traffic per airport."""
    snap = _run_snapshots(spark, data_dir, "streaming_airport_traffic",
                          aggregates.airport_traffic_state)
    return snap.select("airport_id", "departures", "arrivals",
                       (F.col("departures") + F.col("arrivals")).alias("flights"))


def streaming_carrier_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mergeable arrival delay summaries per airline."""
    snap = _run_snapshots(spark, data_dir, "streaming_carrier_delay_stats",
                          aggregates.carrier_delay_state)
    return snap.select("airline_id", "num_flights", "delay_sum", "delay_sq_sum", "max_delay")


def streaming_route_mean_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean arrival delay per directed route."""
    snap = _run_snapshots(spark, data_dir, "streaming_route_mean_delay",
                          aggregates.route_delay_state)
    return snap.select("origin_airport_id", "dest_airport_id", "num_flights",
                       (F.col("delay_sum") / F.col("num_flights")).alias("mean_delay"))
