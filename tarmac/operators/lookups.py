"""Finders and code resolution for user-facing lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_flights(flights: DataFrame, origin_airport_id, dest_airport_id, airline_id) -> DataFrame:
    """One airline's flights on one route, cancelled and diverted included.

    The three equalities reach the Parquet scan as pushed filters.
    """
    return flights.where((F.col("origin_airport_id") == F.lit(origin_airport_id))
                         & (F.col("dest_airport_id") == F.lit(dest_airport_id))
                         & (F.col("airline_id") == F.lit(airline_id)))


def with_airport_codes(flights: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``origin_code`` and ``dest_code`` from each airport's current version.

    ``current`` holds one row per airport; Spark broadcasts it when its
    measured size allows (it is a dimension) and keeps every flight row.
    """
    codes = current.select("airport_id", "airport_code")
    origin = codes.select(F.col("airport_id").alias("origin_airport_id"),
                          F.col("airport_code").alias("origin_code"))
    dest = codes.select(F.col("airport_id").alias("dest_airport_id"),
                        F.col("airport_code").alias("dest_code"))
    return (flights.join(origin, on="origin_airport_id", how="left")
            .join(dest, on="dest_airport_id", how="left")
            .select(*flights.columns, "origin_code", "dest_code"))


def with_name(df: DataFrame, names: DataFrame, key: str, name: str, fallback) -> DataFrame:
    """Left-join a name by ``key``; a miss or null name gives ``fallback(key)``."""
    return (df.join(names, on=key, how="left")
            .withColumn(name, F.coalesce(F.col(name), fallback(F.col(key)))))


def unknown_airline(key):
    return F.concat(F.lit("(unknown: "), key.cast("string"), F.lit(")"))


def unknown_airport(key):
    return F.concat(F.lit("unknown ("), key.cast("string"), F.lit(")"))
