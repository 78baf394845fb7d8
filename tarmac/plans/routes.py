"""Route and per-airport punctuality: summaries, rankings and lookups by code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import completed, departure_hour
from tarmac.functions.text import route_report_line
from tarmac.operators.lookups import find_flights, unknown_airline, with_name
from tarmac.operators.measures import delay_measures, measure_columns, rank_groups
from tarmac.operators.percentiles import approx_percentile, delay_values, exact_percentile
from tarmac.operators.rankings import top_n
from tarmac.operators.stats import delay_stats, scored_delay_stats
from tarmac.operators.traffic import airport_flights
from tarmac.session import run_dir
from tarmac.sources import exchange, store
from tarmac.sources.codes import airline_names
from tarmac.sources.master import airport_versions, latest_airports
from tarmac.sources.tables import flights as read_flights, read_table

ROUTE = ["origin_airport_id", "dest_airport_id"]
RANKED = ["num_flights", "mean_delay", "score"]


def route_carrier_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable arrival delay summary per origin, destination and airline."""
    return delay_stats(read_flights(spark, data_dir), [*ROUTE, "airline_id"])


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 95th percentile of arrival delay and late share per directed route."""
    values = delay_values(read_flights(spark, data_dir))
    out = exact_percentile(values, ROUTE, "arr_delay", 0.95, late_threshold=15)
    return out.select(*ROUTE, "num_flights", F.col("p").alias("p95_delay"), "late_share")


def approx_route_delay_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 95th percentile of arrival delay per directed route."""
    values = delay_values(read_flights(spark, data_dir))
    out = approx_percentile(values, ROUTE, "arr_delay", 0.95)
    return out.select(*ROUTE, "num_flights", F.col("p").cast("bigint").alias("p95_delay"))


def route_mean_delay(flights: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per directed route (completed, with a delay)."""
    stats = delay_stats(flights, ROUTE)
    return stats.select(*ROUTE, "num_flights",
                        (F.col("delay_sum") / F.col("num_flights")).alias("mean_delay"))


def route_mean_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean arrival delay per directed route, published for lookup by route."""
    path = run_dir(spark, "route_mean_delay") + "/answers"
    store.publish(route_mean_delay(read_flights(spark, data_dir)), path, ROUTE)
    return spark.read.parquet(path)


def route_carrier_ranking(flights: DataFrame, n: int = 10, metric: str = "score",
                          min_flights: int = 1) -> DataFrame:
    """Per route, the ``n`` airlines with the lowest arrival ``metric``
    among those with at least ``min_flights`` flights."""
    measures = delay_measures(flights, [*ROUTE, "airline_id"], metric=metric)
    ranked = rank_groups(measures, "airline_id", n, metric, within=ROUTE, min_flights=min_flights)
    return ranked.select(*ROUTE, "rank", "airline_id", *RANKED, *measure_columns(metric))


def route_report_lines(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each route's top ``n`` airlines as ``score mean name`` report lines."""
    ranked = route_carrier_ranking(read_flights(spark, data_dir), n)
    names = airline_names(read_table(spark, data_dir, "airline_codes"))
    named = with_name(ranked, names, "airline_id", "airline_name", unknown_airline)
    return named.select(*ROUTE, "rank", route_report_line().alias("line"))


def route_stats_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route summaries written as text lines in both layouts and parsed back.

    The summaries are written with the repeated airline, read back, and written again
    in the older layout without it; both are read by the same reader. Equal
    parses collapse to one row per key, so a layout read differently would
    show up as a second row for that key.
    """
    base = run_dir(spark, "route_stats_text")
    stats = delay_stats(read_flights(spark, data_dir), [*ROUTE, "airline_id"])
    exchange.write_route_stats(stats, f"{base}/current", repeat_airline=True)
    current = exchange.read_route_stats(spark, f"{base}/current")
    exchange.write_route_stats(current, f"{base}/older", repeat_airline=False)
    older = exchange.read_route_stats(spark, f"{base}/older")
    return current.unionByName(older).distinct()


def origin_carrier_departure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure delay summary and score per origin airport and airline."""
    scored = scored_delay_stats(read_flights(spark, data_dir), ["origin_airport_id", "airline_id"],
                                delay="dep_delay")
    return scored.select("origin_airport_id", "airline_id", "num_flights", "delay_sum",
                         "delay_sq_sum", "max_delay", "mean_delay", "score")


def origin_carrier_ranking(flights: DataFrame, n: int = 10, metric: str = "score",
                           min_flights: int = 1) -> DataFrame:
    """Per origin airport, the ``n`` airlines with the lowest departure ``metric``
    among those with at least ``min_flights`` flights."""
    measures = delay_measures(flights, ["origin_airport_id", "airline_id"], delay="dep_delay",
                              metric=metric)
    ranked = rank_groups(measures, "airline_id", n, metric, within=["origin_airport_id"],
                         min_flights=min_flights)
    return ranked.select("origin_airport_id", "rank", "airline_id", *RANKED,
                         *measure_columns(metric))


def origin_top_carriers(spark: SparkSession, data_dir: str, n: int = 10,
                        metric: str = "score", min_flights: int = 1) -> DataFrame:
    """Per airport, the ``n`` airlines with the best departure ``metric``, published by airport."""
    path = run_dir(spark, "origin_top_carriers") + "/answers"
    store.publish(origin_carrier_ranking(read_flights(spark, data_dir), n, metric, min_flights), path,
                  ["origin_airport_id", "rank"])
    return spark.read.parquet(path)


def origin_top_destinations(spark: SparkSession, data_dir: str, n: int = 10,
                            metric: str = "score", min_flights: int = 1) -> DataFrame:
    """Per airport, the ``n`` destinations with the best departure ``metric``, published by airport."""
    measures = delay_measures(read_flights(spark, data_dir), ROUTE, delay="dep_delay",
                              metric=metric)
    ranked = rank_groups(measures, "dest_airport_id", n, metric, within=["origin_airport_id"],
                         min_flights=min_flights)
    answers = ranked.select("origin_airport_id", "rank", "dest_airport_id", *RANKED,
                            *measure_columns(metric))
    path = run_dir(spark, "origin_top_destinations") + "/answers"
    store.publish(answers, path, ["origin_airport_id", "rank"])
    return spark.read.parquet(path)


def _current_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = airport_versions(read_table(spark, data_dir, "airports"))
    return versions.where(F.col("is_latest") == F.lit(True)).select(
        "airport_id", "airport_code", F.upper(F.col("airport_code")).alias("code_key"))


def _busiest_origin_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current code of the origin with the most completed departures."""
    busiest = top_n(airport_flights(read_flights(spark, data_dir), "origin"),
                    [F.col("flights").desc(), F.col("airport_id").asc()], 1)
    codes = latest_airports(airport_versions(read_table(spark, data_dir, "airports")))
    return busiest.join(codes, on="airport_id").select(
        F.upper(F.trim(F.col("airport_code"))).alias("code_key"))


def _code_key(spark: SparkSession, code: str) -> DataFrame:
    return spark.createDataFrame([(code.strip().upper(),)], "code_key string")


def origin_carriers_by_code(spark: SparkSession, data_dir: str, code: str | None = None,
                            n: int = 10, metric: str = "score", min_flights: int = 1) -> DataFrame:
    """The per-airport carrier ranking for a three-letter airport code.

    The code is trimmed and matched without regard to case against current
    airport versions; several airports may share it. Without a code, the
    busiest origin's code is used.
    """
    wanted = _busiest_origin_code(spark, data_dir) if code is None else _code_key(spark, code)
    airports = _current_codes(spark, data_dir).join(wanted, on="code_key", how="left_semi") \
        .select(F.col("airport_id").alias("origin_airport_id"), "airport_code").distinct()
    flights = read_flights(spark, data_dir).join(
        airports.select("origin_airport_id"), on="origin_airport_id", how="left_semi")
    ranked = origin_carrier_ranking(flights, n, metric, min_flights)
    return ranked.join(airports, on="origin_airport_id").select(
        "airport_code", "origin_airport_id", "rank", "airline_id", *RANKED, *measure_columns(metric))


def _busiest_route(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = read_flights(spark, data_dir).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("rows"))
    return top_n(counts, [F.col("rows").desc(), *[F.col(c).asc() for c in ROUTE]], 1) \
        .select(*ROUTE)


def route_top_carriers_by_codes(spark: SparkSession, data_dir: str,
                                origin_code: str | None = None,
                                dest_code: str | None = None, n: int = 10,
                                metric: str = "score", min_flights: int = 1) -> DataFrame:
    """The per-route carrier ranking for two airport codes (several ids may match).

    Without codes, the current codes of the busiest route's airports are used.
    """
    codes = _current_codes(spark, data_dir)
    if origin_code is None or dest_code is None:
        current = latest_airports(airport_versions(read_table(spark, data_dir, "airports")))
        keyed = current.select("airport_id", F.upper(F.trim("airport_code")).alias("code_key"))
        route = _busiest_route(spark, data_dir)
        origin_key = route.join(keyed.withColumnRenamed("airport_id", "origin_airport_id"),
                                on="origin_airport_id").select("code_key")
        dest_key = route.join(keyed.withColumnRenamed("airport_id", "dest_airport_id"),
                              on="dest_airport_id").select("code_key")
    else:
        origin_key, dest_key = _code_key(spark, origin_code), _code_key(spark, dest_code)
    origins = codes.join(origin_key, on="code_key", how="left_semi") \
        .select(F.col("airport_id").alias("origin_airport_id")).distinct()
    dests = codes.join(dest_key, on="code_key", how="left_semi") \
        .select(F.col("airport_id").alias("dest_airport_id")).distinct()
    flights = (read_flights(spark, data_dir)
               .join(origins, on="origin_airport_id", how="left_semi")
               .join(dests, on="dest_airport_id", how="left_semi"))
    return route_carrier_ranking(flights, n, metric, min_flights)


def route_carrier_flights(spark: SparkSession, data_dir: str, origin_airport_id: int | None = None,
                          dest_airport_id: int | None = None,
                          airline_id: int | None = None) -> DataFrame:
    """One airline's flights on one route, cancelled and diverted ones included.

    Without arguments: the airline with the most rows on the route with the
    most rows (ties by lower ids).
    """
    flights = read_flights(spark, data_dir)
    if origin_airport_id is not None and dest_airport_id is not None and airline_id is not None:
        return find_flights(flights, origin_airport_id, dest_airport_id, airline_id)
    # One aggregate per (route, airline), bounded by routes times airlines,
    # gives both the busiest route and its busiest airline; the flights are
    # then read once more to fetch that airline's rows on the route.
    per_airline = (flights.groupBy(*ROUTE, "airline_id").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("route_rows", F.sum("rows").over(Window.partitionBy(*ROUTE))))
    order = [F.col("route_rows").desc(), *[F.col(c).asc() for c in ROUTE],
             F.col("rows").desc(), F.col("airline_id").asc()]
    key = top_n(per_airline, order, 1).select(*ROUTE, "airline_id")
    # A single key row: broadcasting it is bounded.
    return flights.join(F.broadcast(key), on=[*ROUTE, "airline_id"], how="left_semi") \
        .select(*flights.columns)


def route_carrier_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's share of the completed flights on every directed route.

    ``flights`` counts completed rows (null delays included); ``share`` is
    that count over the route's completed flights and ``rank`` orders the
    airlines of a route by flights, most first, ties by lower airline id.
    The window runs per route over one row per airline, so a busy route
    never gathers its flights in one task.
    """
    counts = (read_flights(spark, data_dir).where(completed())
              .groupBy(*ROUTE, "airline_id").agg(F.count(F.lit(1)).alias("flights")))
    route = Window.partitionBy(*ROUTE)
    ranked = (counts
              .withColumn("share", F.col("flights") / F.sum("flights").over(route))
              .withColumn("rank", F.row_number().over(
                  route.orderBy(F.col("flights").desc(), F.col("airline_id").asc()))))
    return ranked.select(*ROUTE, "airline_id", "flights", "share",
                         F.col("rank").cast("int").alias("rank"))


def route_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay statistics per directed route and scheduled departure hour.

    Hours are 0-23 (``2400`` is midnight, hour 0); ``rank`` orders the hours
    of a route by arrival score, best first, ties by the earlier hour, so a
    traveller can pick the best time of day to fly a given route. Flights
    whose scheduled time is not a time of day are left out. The ranking window runs
    per route over at most 24 rows.
    """
    flights = read_flights(spark, data_dir).withColumn("hour", departure_hour(F.col("crs_dep_time")))
    scored = scored_delay_stats(flights.where(F.col("hour").isNotNull()), [*ROUTE, "hour"])
    ranked = rank_groups(scored, "hour", None, "score", within=ROUTE)
    return ranked.select(*ROUTE, "hour", "rank", "num_flights", "delay_sum", "delay_sq_sum",
                         "max_delay", "mean_delay", "score")
