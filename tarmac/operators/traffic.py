"""Airport and market traffic counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import completed


def airport_flights(flights: DataFrame, side: str = "dest") -> DataFrame:
    """Completed flights per airport on one ``side`` (``dest`` or ``origin``)."""
    key = f"{side}_airport_id"
    return (flights.where(completed())
            .groupBy(F.col(key).alias("airport_id"))
            .agg(F.count(F.lit(1)).alias("flights")))


SIDES = ("dest", "origin", "both")


def airport_traffic(flights: DataFrame, side: str = "dest") -> DataFrame:
    """Completed flights per airport as ``airport_id, flights``.

    ``side`` counts arrivals (``dest``), departures (``origin``) or both ends
    (``both``, one scan, a flight counted once at each end).
    """
    if side not in SIDES:
        raise ValueError(f"side must be one of {', '.join(SIDES)}, not {side!r}")
    if side == "both":
        return airport_traffic_both(flights).select("airport_id", "flights")
    return airport_flights(flights, side)


def count_flights(flights: DataFrame, origin: int | None = None,
                  dest: int | None = None) -> DataFrame:
    """All scheduled flights (cancelled and diverted included) from ``origin``
    and/or to ``dest``; the whole table when neither is given. One row, ``flights``."""
    cond = F.lit(True)
    if origin is not None:
        cond = cond & (F.col("origin_airport_id") == F.lit(origin))
    if dest is not None:
        cond = cond & (F.col("dest_airport_id") == F.lit(dest))
    return flights.where(cond).agg(F.count(F.lit(1)).alias("flights"))


def _both_ends(flights: DataFrame, origin: str, dest: str, name: str) -> DataFrame:
    """One row per flight end: ``name``, ``dep`` (1 at the origin) and ``arr``."""
    ends = F.explode(F.array(
        F.struct(F.col(origin).alias(name), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col(dest).alias(name), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))
    return flights.select(ends.alias("e")).select("e.*")


def airport_traffic_both(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and their sum per airport, from one scan.

    A flight from an airport to itself counts twice there.
    """
    ends = _both_ends(flights.where(completed()), "origin_airport_id", "dest_airport_id",
                      "airport_id")
    return (ends.groupBy("airport_id")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"))
            .withColumn("flights", F.col("departures") + F.col("arrivals")))


def scheduled_counts(flights: DataFrame) -> DataFrame:
    """All flights (none excluded) from and to each airport, plus a total row.

    The total row has a null ``airport_id`` and the row count in both columns;
    it is the grand-total level of a rollup over the same aggregation.
    """
    ends = _both_ends(flights, "origin_airport_id", "dest_airport_id", "airport_id")
    return (ends.rollup("airport_id")
            .agg(F.sum("dep").cast("bigint").alias("scheduled_departures"),
                 F.sum("arr").cast("bigint").alias("scheduled_arrivals")))


def city_market_traffic(flights: DataFrame) -> DataFrame:
    """Completed flights to or from each city market and the airports serving it."""
    done = flights.where(completed())
    ends = done.select(F.explode(F.array(
        F.struct(F.col("origin_city_market_id").alias("city_market_id"),
                 F.col("origin_airport_id").alias("airport_id"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("dest_city_market_id").alias("city_market_id"),
                 F.col("dest_airport_id").alias("airport_id"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )).alias("e")).select("e.*")
    # Reduce to one row per (market, airport) first: the distinct count then
    # works on a table bounded by the airport dimension.
    per_airport = (ends.groupBy("city_market_id", "airport_id")
                   .agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr")))
    return (per_airport.groupBy("city_market_id")
            .agg(F.sum("dep").cast("bigint").alias("departures"),
                 F.sum("arr").cast("bigint").alias("arrivals"),
                 F.count(F.lit(1)).alias("airports"))
            .withColumn("flights", F.col("departures") + F.col("arrivals"))
            .select("city_market_id", "departures", "arrivals", "flights", "airports"))


def flight_outcomes(flights: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """Scheduled, cancelled, diverted and completed flights per ``key``."""
    cancelled = F.col("cancelled") == F.lit(True)
    diverted = (F.col("diverted") == F.lit(True)) & ~cancelled
    return (flights.groupBy(F.col(key).alias(out_key or key))
            .agg(F.count(F.lit(1)).alias("scheduled"),
                 F.count(F.when(cancelled, 1)).alias("cancelled"),
                 F.count(F.when(diverted, 1)).alias("diverted"))
            .withColumn("completed", F.col("scheduled") - F.col("cancelled") - F.col("diverted"))
            .withColumn("completed_share", F.col("completed") / F.col("scheduled")))
