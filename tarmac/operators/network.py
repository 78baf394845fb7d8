"""The route network: which airports matter because important airports link to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import completed
from tarmac.sources.store import write_table

DAMPING = 0.85
#: Steps between two looks at the change, each of which writes one row per airport.
STEPS = 5


def route_shares(flights: DataFrame) -> DataFrame:
    """``origin, dest, share``: where the completed departures of each airport go.

    Every airport also has a row to itself that adds nothing, so that it is never left out.
    """
    routes = flights.where(completed()).groupBy(
        F.col("origin_airport_id").alias("origin"), F.col("dest_airport_id").alias("dest")).agg(F.count(F.lit(1)).alias("n"))
    departures = routes.groupBy("origin").agg(F.sum("n").alias("all"))
    shares = routes.join(departures, "origin").select("origin", "dest", (F.col("n") / F.col("all")).alias("share"))
    airports = routes.select(F.explode(F.array("origin", "dest")).alias("origin")).distinct()
    return shares.unionByName(airports.select("origin", F.col("origin").alias("dest"), F.lit(0.0).alias("share")))


def network_importance(flights: DataFrame, folder: str, tolerance: float = 1e-7) -> DataFrame:
    """``airport_id, score``: the share of time that a traveller who keeps flying spends at each airport.

    At each airport the traveller takes a random completed departure, but starts anew anywhere with
    a chance of 15 %, and always where no flight leaves. Scores add up to 1.

    Solved without the restarts from dead ends, which only scale all scores alike: ``value`` starts
    at 1 and becomes 1 plus 85 % of what flows in. The flights are read once; the steps run over the
    routes, whose number is bounded by the pairs of airports. They end once all that is still to
    come, at most the last change times 0.85 / 0.15, is within ``tolerance``; values are never below 1.
    """
    spark = flights.sparkSession
    write_table(route_shares(flights), f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")
    values, number = shares.select(F.col("origin").alias("airport_id"), F.lit(1.0).alias("value")).distinct(), 0
    while True:
        # Scaled to what the whole network must hold, the values settle faster.
        held = shares.groupBy("origin").agg(F.sum("share").alias("flowing")).join(
            values.withColumnRenamed("airport_id", "origin"), "origin").agg(
            F.count(F.lit(1)), F.sum("value"), F.sum(F.col("value") * F.col("flowing"))).first()
        if not held[0]:
            return values.select("airport_id", F.col("value").alias("score"))
        values = values.withColumn("value", F.col("value") * (held[0] / (held[1] - DAMPING * held[2])))
        for _ in range(STEPS):
            before = values
            flow = shares.join(values, F.col("origin") == F.col("airport_id")).groupBy("dest").agg(
                (1 + DAMPING * F.sum(F.col("share") * F.col("value"))).alias("value"))
            values = flow.withColumnRenamed("dest", "airport_id")
        write_table(values.join(before.withColumnRenamed("value", "before"), "airport_id"), f"{folder}/values-{number}")
        stepped = spark.read.parquet(f"{folder}/values-{number}")
        change, total = stepped.agg(F.sum(F.abs(F.col("value") - F.col("before"))), F.sum("value")).first()
        values, number = stepped.select("airport_id", "value"), number + 1
        if change * DAMPING / (1 - DAMPING) <= tolerance:
            return values.select("airport_id", (F.col("value") / total).alias("score"))
