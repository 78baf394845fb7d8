"""Punctuality answers for every airport and route, stored once and served by airport code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lookups import with_airport_codes
from tarmac.operators.measures import delay_measures, rank_groups
from tarmac.plans.routes import ROUTE, origin_carrier_ranking, route_carrier_ranking, route_mean_delay
from tarmac.session import run_dir
from tarmac.sources import store
from tarmac.sources.master import airport_versions, latest_airports
from tarmac.sources.tables import flights as read_flights, read_table

ANSWER_COLUMNS = ["question", *ROUTE, "rank", "item_id", "num_flights", "value", "origin_code", "dest_code"]


def _answers(ranked: DataFrame, question: str, item: str | None, value: str, by_route: bool) -> DataFrame:
    none = F.lit(None).cast("int")
    return ranked.select(
        F.lit(question).alias("question"), "origin_airport_id",
        (F.col("dest_airport_id") if by_route else none).alias("dest_airport_id"),
        (F.col("rank") if item else F.lit(1)).cast("int").alias("rank"),
        (F.col(item) if item else none).alias("item_id"), "num_flights", F.col(value).alias("value"))


def store_airport_answers(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the answers to all questions to ``path``, sorted by airport code.

    Questions: ``origin_carriers`` and ``origin_destinations``, each airport's ten best by
    departure score; ``route_carriers``, each route's ten best by arrival score;
    ``route_mean``, each route's mean arrival delay.
    """
    flights = read_flights(spark, data_dir)
    destinations = rank_groups(delay_measures(flights, ROUTE, delay="dep_delay"), "dest_airport_id", 10,
                               within=["origin_airport_id"])
    answers = (_answers(origin_carrier_ranking(flights), "origin_carriers", "airline_id", "score", False)
               .unionByName(_answers(destinations, "origin_destinations", "dest_airport_id", "score", False))
               .unionByName(_answers(route_carrier_ranking(flights), "route_carriers", "airline_id", "score", True))
               .unionByName(_answers(route_mean_delay(flights), "route_mean", None, "mean_delay", True)))
    coded = with_airport_codes(answers, latest_airports(airport_versions(read_table(spark, data_dir, "airports"))))
    keyed = coded.withColumns({"origin_key": F.upper("origin_code"), "dest_key": F.upper("dest_code")})
    store.publish(keyed, path, ["origin_key", "dest_key", "question", "rank"])


def find_airport_answers(spark: SparkSession, path: str, origin_code: str | None = None,
                         dest_code: str | None = None) -> DataFrame:
    """Stored answers for airport codes, trimmed and in any case; None doesn't restrict."""
    asked = {"origin_key": origin_code, "dest_key": dest_code}
    key = {name: code.strip().upper() for name, code in asked.items() if code is not None}
    return store.lookup(spark, path, **key).select(*ANSWER_COLUMNS)


def airport_answer_store(spark: SparkSession, data_dir: str, origin_code: str | None = None,
                         dest_code: str | None = None) -> DataFrame:
    """Store all punctuality answers, then serve those for the given airport codes from the store."""
    path = run_dir(spark, "airport_answers") + "/answers"
    store_airport_answers(spark, data_dir, path)
    return find_airport_answers(spark, path, origin_code, dest_code)
