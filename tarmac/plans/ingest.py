"""Jobs over raw extract lines: the flight load, quarantine, ids and raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import airport_report_line, carrier_report_line
from tarmac.operators.lookups import unknown_airline, with_name
from tarmac.operators.rankings import top_n, top_n_per_group
from tarmac.operators.stats import delay_stats, with_delay_score
from tarmac.operators.traffic import airport_flights
from tarmac.plans.airports import named_top_airports
from tarmac.session import run_dir
from tarmac.sources import exchange, store
from tarmac.sources.codes import airline_names
from tarmac.sources.extracts import parse_extract_lines
from tarmac.sources.flight_table import load_extracts, read_quarantine, append_lines
from tarmac.sources.lines import read_numbered_lines
from tarmac.sources.tables import flights as read_flights, read_table

SCORED = ["num_flights", "delay_sum", "delay_sq_sum", "max_delay", "mean_delay", "score"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_csv_lines")


def flight_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the extract lines into a new flight table and return it, read back."""
    table = run_dir(spark, "flight_table")
    return load_extracts(spark, _lines(spark, data_dir), table)


def load_extract_files(spark: SparkSession, csv_dir: str, dialect: str = "backslash") -> DataFrame:
    """Load the raw monthly CSV extract files under ``csv_dir`` into a new flight table.

    Each file is read with exact line numbers, then parsed, given ids,
    quarantined and written like :func:`flight_extract_load`; the flight
    table is returned, read back.
    """
    table = run_dir(spark, "flight_table")
    return load_extracts(spark, read_numbered_lines(spark, csv_dir), table, dialect)


def flight_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed or junk extract lines with their reason, as stored by the load."""
    table = run_dir(spark, "flight_table")
    append_lines(spark, _lines(spark, data_dir), table)
    return read_quarantine(spark, table)


def flight_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight row with a unique 64-bit id, written once and read back.

    The id encodes the task and the row position within it; it is computed
    in the writing job only, so rereads see the stored values.
    """
    flights = read_flights(spark, data_dir)
    path = run_dir(spark, "flight_ids") + "/flights"
    with_ids = flights.select(F.monotonically_increasing_id().alias("flight_id"), *flights.columns)
    store.write_table(with_ids, path)
    return spark.read.parquet(path)


def _parsed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_extract_lines(_lines(spark, data_dir))


def popular_airports_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` destinations by completed arrivals from the raw extracts, as a report.

    Writes the per-airport counts as an intermediate text summary, reads it
    back, names the top airports and writes ``count<TAB>name`` lines to one file.
    """
    base = run_dir(spark, "popular_airports")
    exchange.write_airport_counts(airport_flights(_parsed_flights(spark, data_dir), "dest"),
                                  f"{base}/counts")
    counts = exchange.read_airport_counts(spark, f"{base}/counts")
    named = named_top_airports(spark, data_dir, counts, n)
    exchange.write_report(named.select(airport_report_line().alias("line"), "rank"),
                          f"{base}/report", ["rank"])
    return named


def carrier_arrival_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` airlines by arrival score from the raw extracts, as a report.

    Writes per-airline summaries as ``id<TAB>n,sum,sumsq,max`` text, reads them
    back, ranks and names the airlines and writes ``(score) name`` lines.
    """
    base = run_dir(spark, "carrier_arrivals")
    exchange.write_carrier_stats(delay_stats(_parsed_flights(spark, data_dir), ["airline_id"]),
                                 f"{base}/stats")
    scored = with_delay_score(exchange.read_carrier_stats(spark, f"{base}/stats"))
    best = top_n(scored, [F.col("score").asc(), F.col("airline_id").asc()], n)
    names = airline_names(read_table(spark, data_dir, "airline_codes"))
    named = with_name(F.broadcast(best), names, "airline_id", "airline_name", unknown_airline) \
        .select(F.col("rank").cast("int").alias("rank"), "airline_id", *SCORED, "airline_name")
    exchange.write_report(named.select(carrier_report_line().alias("line"), "rank"),
                          f"{base}/report", ["rank"])
    return named


def route_carrier_arrival_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per route, the top ``n`` airlines by arrival score from the raw extracts.

    Writes route summaries as text, reads them back, ranks within each route,
    names the airlines and publishes the answers keyed by route.
    """
    base = run_dir(spark, "route_carrier_arrivals")
    route = ["origin_airport_id", "dest_airport_id"]
    exchange.write_route_stats(delay_stats(_parsed_flights(spark, data_dir),
                                           [*route, "airline_id"]), f"{base}/stats")
    summaries = exchange.read_route_stats(spark, f"{base}/stats")
    ranked = route_carrier_ranking_from_stats(summaries, n)
    names = airline_names(read_table(spark, data_dir, "airline_codes"))
    named = with_name(ranked, names, "airline_id", "airline_name", unknown_airline).select(
        *route, "rank", "airline_id", "num_flights", "mean_delay", "score", "airline_name")
    store.publish(named, f"{base}/answers", [*route, "rank"])
    return spark.read.parquet(f"{base}/answers")


def route_carrier_ranking_from_stats(summaries: DataFrame, n: int) -> DataFrame:
    """Per-route top ``n`` airlines from stored route summaries."""
    route = ["origin_airport_id", "dest_airport_id"]
    scored = with_delay_score(summaries)
    ranked = top_n_per_group(scored, route, [F.col("score").asc(), F.col("airline_id").asc()], n)
    return ranked.select(*route, F.col("rank").cast("int").alias("rank"), "airline_id",
                         "num_flights", "mean_delay", "score")
