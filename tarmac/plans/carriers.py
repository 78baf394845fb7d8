"""Carrier punctuality: summaries, scores, rankings, percentiles and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.text import carrier_report_line
from tarmac.operators.maintenance import find_by_keys
from tarmac.operators.measures import delay_measures, measure_columns, rank_groups
from tarmac.operators.percentiles import approx_percentile, delay_values, exact_percentile, percentile_of_counts
from tarmac.operators.rankings import top_n
from tarmac.operators.stats import (
    delay_stats, merge_delay_stats, scored_delay_stats, with_delay_score,
)
from tarmac.operators.traffic import flight_outcomes
from tarmac.operators.lookups import unknown_airline, with_name
from tarmac.session import run_dir
from tarmac.sources import exchange, increments
from tarmac.sources.codes import airline_names
from tarmac.sources.master import carrier_decode
from tarmac.sources.tables import flights as read_flights, read_table

SCORED = ["num_flights", "delay_sum", "delay_sq_sum", "max_delay", "mean_delay", "score"]
def best_first() -> list:
    """Best score first, ties by lower airline id."""
    return [F.col("score").asc(), F.col("airline_id").asc()]


def carrier_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable arrival delay summary per airline (count, sum, sum of squares, max)."""
    return delay_stats(read_flights(spark, data_dir), ["airline_id"])


def carrier_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airline's arrival summary with mean, sample deviation and score."""
    scored = scored_delay_stats(read_flights(spark, data_dir), ["airline_id"], with_sd=True)
    return scored.select("airline_id", *SCORED, "sd_delay")


def top_carriers(spark: SparkSession, data_dir: str, n: int = 10,
                 metric: str = "score") -> DataFrame:
    """The ``n`` airlines with the lowest arrival delay ``metric``; ties by lower id.

    ``metric`` is ``score`` (default), ``mean``, ``p95`` or ``late_share``; the
    last two add ``p95_delay`` and ``late_share`` columns.
    """
    measures = delay_measures(read_flights(spark, data_dir), ["airline_id"], metric=metric)
    return rank_groups(measures, "airline_id", n, metric).select(
        "rank", "airline_id", *SCORED, *measure_columns(metric))


def top_carriers_among_largest(spark: SparkSession, data_dir: str, n: int = 10,
                               largest: int = 25) -> DataFrame:
    """Best ``n`` scores among the ``largest`` airlines by completed flights with a delay."""
    scored = scored_delay_stats(read_flights(spark, data_dir), ["airline_id"])
    biggest = top_n(scored, [F.col("num_flights").desc(), F.col("airline_id").asc()], largest,
                    rank="size_rank")
    return top_n(biggest.drop("size_rank"), best_first(), n).select("rank", "airline_id", *SCORED)


def carrier_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile of arrival delay and the share 15+ minutes late, per airline."""
    values = delay_values(read_flights(spark, data_dir))
    out = exact_percentile(values, ["airline_id"], "arr_delay", 0.95, late_threshold=15)
    return out.select("airline_id", "num_flights", F.col("p").alias("p95_delay"), "late_share")


def approx_carrier_delay_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 95th percentile of arrival delay per airline (rank error ~0.1%)."""
    values = delay_values(read_flights(spark, data_dir))
    out = approx_percentile(values, ["airline_id"], "arr_delay", 0.95)
    return out.select("airline_id", "num_flights", F.col("p").cast("bigint").alias("p95_delay"))


def monthly_carrier_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival summary and score per airline and reported calendar month."""
    scored = scored_delay_stats(read_flights(spark, data_dir), ["year", "month", "airline_id"])
    return scored.select("year", "month", "airline_id", *SCORED)


def carrier_flight_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled, cancelled, diverted and completed flights per airline."""
    return flight_outcomes(read_flights(spark, data_dir), "airline_id").select(
        "airline_id", "scheduled", "cancelled", "diverted", "completed", "completed_share")


def weekday_arrival_ranking(spark: SparkSession, data_dir: str,
                            metric: str = "score") -> DataFrame:
    """The days of the week ranked by arrival delay ``metric`` (1 = best)."""
    measures = delay_measures(read_flights(spark, data_dir), ["day_of_week"], metric=metric)
    ranked = rank_groups(measures, "day_of_week", None, metric)
    return ranked.select("day_of_week", "rank", *SCORED, *measure_columns(metric))


def _named_ranking(spark: SparkSession, data_dir: str, scored: DataFrame, n: int) -> DataFrame:
    best = top_n(scored, best_first(), n)
    names = airline_names(read_table(spark, data_dir, "airline_codes"))
    # The ranking holds at most n rows, so broadcasting it is bounded.
    return with_name(F.broadcast(best), names, "airline_id", "airline_name", unknown_airline)


def carrier_report_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` airline ranking rendered as ``(score) name`` report lines."""
    scored = scored_delay_stats(read_flights(spark, data_dir), ["airline_id"])
    named = _named_ranking(spark, data_dir, scored, n)
    return named.select(F.col("rank").cast("int").alias("rank"),
                        carrier_report_line().alias("line")).orderBy("rank")


def carrier_stats_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airline summaries written as text lines and parsed back."""
    path = run_dir(spark, "carrier_stats_text") + "/stats"
    exchange.write_carrier_stats(delay_stats(read_flights(spark, data_dir), ["airline_id"]), path)
    return exchange.read_carrier_stats(spark, path)


def refresh_carrier_stats(spark: SparkSession, flights: DataFrame, folder: str) -> DataFrame:
    """Merge the summaries of not-yet-merged extract files into the store at ``folder``.

    The store keeps one partial summary per source file and, written last, a record of
    the files merged by each refresh. Flights of merged files are left out before
    anything is summarised, and partial summaries of a refresh that stopped before its
    record don't count, so no file is counted twice or lost. Returns the merged
    summary with mean and score.
    """
    flights = increments.new_flights(spark, flights, folder)
    refresh = increments.next_refresh(spark, folder)
    increments.write_part(delay_stats(flights, ["source_file", "airline_id"]), folder, "partials", refresh)
    increments.finish_refresh(flights, folder, refresh)
    return stored_carrier_stats(spark, folder)


def stored_carrier_stats(spark: SparkSession, folder: str) -> DataFrame:
    """The current merged summary of a refresh store, with mean and score."""
    merged = merge_delay_stats(increments.read_part(spark, folder, "partials"), ["airline_id"])
    return with_delay_score(merged).select("airline_id", *SCORED)


def carrier_stats_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries kept current by merging per-file partial summaries into a new store."""
    return refresh_carrier_stats(spark, read_flights(spark, data_dir), run_dir(spark, "carrier_stats_store"))


PERCENTILE_KINDS = {"carrier": ["airline_id"], "route": ["origin_airport_id", "dest_airport_id"],
                    "route_carrier": ["origin_airport_id", "dest_airport_id", "airline_id"]}
PERCENTILE_KEYS = PERCENTILE_KINDS["route_carrier"]


def refresh_delay_percentiles(spark: SparkSession, flights: DataFrame, folder: str) -> DataFrame:
    """Merge the arrival delays of new extract files into the store and return all percentiles.

    The store holds, for every refresh, how many flights of an airline on a route had each delay. These
    counts add up exactly, so no older file is read again.
    """
    flights = increments.new_flights(spark, flights, folder)
    refresh = increments.next_refresh(spark, folder)
    counts = delay_values(flights).groupBy(*PERCENTILE_KEYS, "arr_delay").agg(F.count(F.lit(1)).alias("flights"))
    increments.write_part(counts, folder, "delays", refresh)
    increments.finish_refresh(flights, folder, refresh)
    return stored_delay_percentiles(spark, folder)


def stored_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """True 95th percentile and late share per airline, route, and airline on a route, from stored counts."""
    stored = increments.read_part(spark, folder, "delays")
    results = []
    for kind, keys in PERCENTILE_KINDS.items():
        counts = stored.groupBy(*keys, "arr_delay").agg(F.sum("flights").alias("flights"))
        found = percentile_of_counts(counts, keys, "arr_delay", 0.95, late_threshold=15)
        ids = [F.col(k) if k in keys else F.lit(None).cast("int").alias(k) for k in PERCENTILE_KEYS]
        results.append(found.select(F.lit(kind).alias("kind"), *ids, "num_flights", F.col("p").alias("p95_delay"), "late_share"))
    return reduce(DataFrame.unionByName, results)


def delay_percentile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay percentiles kept current: the stored history first, then the latest extract file."""
    flights, folder = read_flights(spark, data_dir), run_dir(spark, "delay_percentiles")
    latest = flights.agg(F.max("source_file")).first()[0]
    refresh_delay_percentiles(spark, flights.where(F.col("source_file") < F.lit(latest)), folder)
    return refresh_delay_percentiles(spark, flights, folder)


def flying_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current carrier decode rows of exactly the airlines present in flights."""
    decode = carrier_decode(read_table(spark, data_dir, "carriers"))
    flying = read_flights(spark, data_dir).select("airline_id").distinct()
    return find_by_keys(decode, flying, "airline_id").select(
        "airline_id", "carrier", "carrier_name", "start_date", "stop_date")


