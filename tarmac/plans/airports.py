"""Airport traffic: counts, rankings, popularity distribution and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import departure_hour
from tarmac.functions.popularity_models import compare_models
from tarmac.functions.text import airport_report_line
from tarmac.operators.distribution import powerlaw_fit, rank_frequency, rank_size_fits
from tarmac.operators.lookups import unknown_airport, with_name
from tarmac.operators.measures import delay_measures, rank_groups
from tarmac.operators.network import network_importance
from tarmac.operators.rankings import rank_all, top_n
from tarmac.operators.stats import completed_flights as keep_completed
from tarmac.operators.traffic import (
    airport_flights, airport_traffic, airport_traffic_both as traffic_both,
    city_market_traffic as market_traffic, count_flights, flight_outcomes, scheduled_counts,
)
from tarmac.session import run_dir
from tarmac.sources import exchange
from tarmac.sources.codes import airport_names
from tarmac.sources.tables import flights as read_flights, read_table

def busiest_first() -> list:
    """Most flights first, ties by lower airport id."""
    return [F.col("flights").desc(), F.col("airport_id").asc()]


def completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights neither cancelled nor diverted, every column unchanged."""
    return keep_completed(read_flights(spark, data_dir))


def airport_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed arrivals per destination airport."""
    return airport_flights(read_flights(spark, data_dir), "dest")


def airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed departures per origin airport."""
    return airport_flights(read_flights(spark, data_dir), "origin")


def airport_traffic_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed departures, arrivals and their sum per airport."""
    return traffic_both(read_flights(spark, data_dir)).select(
        "airport_id", "departures", "arrivals", "flights")


def scheduled_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scheduled departures and arrivals per airport, plus a null-id total row."""
    return scheduled_counts(read_flights(spark, data_dir))


def airports_by_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origin airport ranked by completed departures (one row per airport)."""
    counts = airport_flights(read_flights(spark, data_dir), "origin")
    ranked = rank_all(counts, busiest_first())
    return ranked.select(F.col("rank").cast("int").alias("rank"), "airport_id", "flights")


def airport_completion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled, cancelled, diverted and completed departures per origin airport."""
    return flight_outcomes(read_flights(spark, data_dir), "origin_airport_id", "airport_id")


def city_market_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights to or from each city market and how many airports serve it."""
    return market_traffic(read_flights(spark, data_dir))


def _traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    both = traffic_both(read_flights(spark, data_dir))
    return both.select("airport_id", F.col("flights").alias("traffic"))


def top_airports(spark: SparkSession, data_dir: str, n: int = 10, side: str = "dest") -> DataFrame:
    """The ``n`` airports with the most completed flights on ``side``
    (``dest``, ``origin`` or ``both``), ties by lower id."""
    counts = airport_traffic(read_flights(spark, data_dir), side)
    ranked = top_n(counts, busiest_first(), n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "airport_id", "flights")


def airports_by_popularity(spark: SparkSession, data_dir: str, side: str = "dest") -> DataFrame:
    """Every airport ranked by completed flights on ``side``, busiest first."""
    counts = airport_traffic(read_flights(spark, data_dir), side)
    ranked = rank_all(counts, busiest_first())
    return ranked.select(F.col("rank").cast("int").alias("rank"), "airport_id", "flights")


def scheduled_flight_count(spark: SparkSession, data_dir: str, origin: int | None = None,
                           dest: int | None = None) -> DataFrame:
    """All scheduled flights from ``origin`` and/or to ``dest`` (the table without either)."""
    return count_flights(read_flights(spark, data_dir), origin, dest)


def top_airports_by_traffic(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest airports counting completed flights both to and from them."""
    ranked = top_n(_traffic(spark, data_dir),
                   [F.col("traffic").desc(), F.col("airport_id").asc()], n)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "airport_id", "traffic")


def airport_rank_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, share and cumulative share of every airport's traffic."""
    return rank_frequency(_traffic(spark, data_dir))


def airport_popularity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zipf, exponential and log-normal rank-size fits of airport traffic."""
    return rank_size_fits(rank_frequency(_traffic(spark, data_dir)))


def airport_network_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each airport is in the route network, links from central airports counting for more."""
    return network_importance(read_flights(spark, data_dir), run_dir(spark, "network_importance"))


def popularity_powerlaw_mle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete power-law fit of airport traffic with the cutoff chosen by KS distance."""
    return powerlaw_fit(_traffic(spark, data_dir))


def popularity_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a power law, an exponential or a log-normal shape describes the traffic of all airports best.

    The one group holds the distinct traffic values, of which there are no more than airports.
    """
    values = _traffic(spark, data_dir).where("traffic > 0").groupBy(F.col("traffic").alias("x")).agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy().applyInPandas(
        compare_models, "model string, log_likelihood double, ratio double, p_value double, airports long")


def airport_counts_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-airport arrival counts written as ``id<TAB>count`` text and read back."""
    path = run_dir(spark, "airport_counts") + "/counts"
    exchange.write_airport_counts(airport_flights(read_flights(spark, data_dir), "dest"), path)
    return exchange.read_airport_counts(spark, path)


def named_top_airports(spark: SparkSession, data_dir: str, counts: DataFrame,
                       n: int = 10) -> DataFrame:
    """Top ``n`` airports of ``counts`` with names from the airport code file."""
    best = top_n(counts, busiest_first(), n)
    names = airport_names(read_table(spark, data_dir, "airport_codes"))
    # At most n rows: broadcasting the ranking is bounded.
    named = with_name(F.broadcast(best), names, "airport_id", "airport_name", unknown_airport)
    return named.select(F.col("rank").cast("int").alias("rank"), "airport_id", "flights",
                        "airport_name")


def airport_report_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The top ``n`` destinations rendered as ``count<TAB>name`` report lines."""
    counts = airport_flights(read_flights(spark, data_dir), "dest")
    named = named_top_airports(spark, data_dir, counts, n)
    return named.select("rank", airport_report_line().alias("line")).orderBy("rank")


def departure_hour_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled departure hours ranked by departure delay score, the best hour to leave first.

    Per hour over completed flights with a departure delay: the summary,
    mean, score and the share leaving 15 or more minutes late. Rank 1 is the
    lowest score, ties by the earlier hour. Flights whose scheduled time is
    not a time of day are left out.
    """
    flights = read_flights(spark, data_dir).withColumn("hour", departure_hour(F.col("crs_dep_time")))
    flights = flights.where(F.col("hour").isNotNull())
    measures = delay_measures(flights, ["hour"], delay="dep_delay", metric="late_share")
    ranked = rank_groups(measures, "hour", None, "score")
    return ranked.select("hour", "rank", "num_flights", "delay_sum", "delay_sq_sum", "max_delay",
                         "mean_delay", "score", "late_share")
