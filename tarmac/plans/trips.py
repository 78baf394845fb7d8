"""Two-leg trips with a two-day stopover."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import trips
from tarmac.operators.rankings import top_n
from tarmac.session import run_dir
from tarmac.sources import increments, store
from tarmac.sources.master import airport_versions, latest_airports
from tarmac.sources.tables import flights as read_flights, read_table

TRIP_SCHEMA = ("origin_airport_id int, stop_airport_id int, dest_airport_id int, leg1_date date, "
               "leg1_airline_id int, leg1_flight_number string, leg1_dep_time string, leg1_arr_delay long, "
               "leg2_airline_id int, leg2_flight_number string, leg2_dep_time string, leg2_arr_delay long")
TRIP_KEY = ["origin_airport_id", "stop_airport_id", "dest_airport_id", "leg1_date"]


def best_two_leg_trips(spark: SparkSession, data_dir: str, year: int = 2008,
                       gap_days: int = 2) -> DataFrame:
    """Least-delayed morning X-Y and afternoon Y-Z legs per X, Y, Z and start date.

    Published keyed by X, Y, Z and date so that one trip is a point lookup.
    """
    answers = trips.best_two_leg_trips(read_flights(spark, data_dir), year, gap_days)
    path = run_dir(spark, "best_two_leg_trips") + "/answers"
    store.publish(answers, path, TRIP_KEY)
    return spark.read.parquet(path)


def two_leg_connections(spark: SparkSession, data_dir: str, year: int = 2008,
                        gap_days: int = 2) -> DataFrame:
    """Number of possible leg pairings per X, Y, Z and start date."""
    return trips.two_leg_connections(read_flights(spark, data_dir), year, gap_days)


def best_trip_lookup(spark: SparkSession, data_dir: str, x_code: str | None = None,
                     y_code: str | None = None, z_code: str | None = None,
                     day: int | None = None, month: int | None = None,
                     year: int = 2008, folder: str | None = None) -> DataFrame:
    """The best trip for three airport codes and a start day and month, read from the stored trips.

    ``folder`` holds a store that :func:`refresh_trips` keeps; without one, it is built first.

    Codes are trimmed and matched without regard to case against current
    airport versions; one code may stand for several airports. Without
    arguments the first trip in key order is looked up by its codes.
    """
    if folder is None:
        folder = run_dir(spark, "trip_answers")
        refresh_trips(spark, read_flights(spark, data_dir), folder, year)
    answers = stored_trips(spark, folder).select(trips.TRIP_COLUMNS)
    versions = airport_versions(read_table(spark, data_dir, "airports"))
    current = versions.where(F.col("is_latest") == F.lit(True)).select(
        "airport_id", F.upper(F.col("airport_code")).alias("code_key"))
    if None in (x_code, y_code, z_code, day, month):
        first = top_n(answers, [F.col(c).asc() for c in TRIP_KEY], 1)
        latest = current.groupBy("airport_id").agg(F.max("code_key").alias("code_key"))
        wanted = (first
                  .join(latest.select(F.col("airport_id").alias("origin_airport_id"),
                                      F.col("code_key").alias("x")), "origin_airport_id")
                  .join(latest.select(F.col("airport_id").alias("stop_airport_id"),
                                      F.col("code_key").alias("y")), "stop_airport_id")
                  .join(latest.select(F.col("airport_id").alias("dest_airport_id"),
                                      F.col("code_key").alias("z")), "dest_airport_id")
                  .select("x", "y", "z", "leg1_date"))
    else:
        try:
            date = dt.date(year, month, day)
        except ValueError:
            return answers.limit(0)
        wanted = spark.createDataFrame(
            [(x_code.strip().upper(), y_code.strip().upper(), z_code.strip().upper(), date)],
            "x string, y string, z string, leg1_date date")
    ids = (wanted
           .join(current.select(F.col("airport_id").alias("origin_airport_id"),
                                F.col("code_key").alias("x")), "x")
           .join(current.select(F.col("airport_id").alias("stop_airport_id"),
                                F.col("code_key").alias("y")), "y")
           .join(current.select(F.col("airport_id").alias("dest_airport_id"),
                                F.col("code_key").alias("z")), "z")
           .select(*TRIP_KEY).distinct()).collect()  # the few airports that share these codes
    matches = [reduce(and_, [F.col(c) == F.lit(key[c]) for c in TRIP_KEY]) for key in ids]
    return answers.where(reduce(or_, matches, F.lit(False)))


CODES = {"x_code": "origin_airport_id", "y_code": "stop_airport_id", "z_code": "dest_airport_id"}


def _start_month(date: Column) -> Column:
    return (F.year(date) * 100 + F.month(date)).alias("start_month")


def refresh_trips(spark: SparkSession, flights: DataFrame, folder: str, year: int = 2008, gap_days: int = 2) -> None:
    """Merge new extract files into the stored trips.

    The store keeps the best leg of every half-day, which later files can only replace by a better one,
    and the trips of each start month. Months in which no leg is new stay as they are.
    """
    flights = increments.new_flights(spark, flights, folder)
    refresh = increments.next_refresh(spark, folder)
    increments.write_part(trips.best_half_day_legs(flights, year, gap_days), folder, "legs", refresh)
    starts = F.when(F.col("morning"), F.col("flight_date")).otherwise(F.date_sub("flight_date", gap_days))
    legs = increments.read_part(spark, folder, "legs", also=refresh).withColumn("start_month", _start_month(starts))
    touched = [r[0] for r in legs.where(F.col("refresh") == refresh).select("start_month").distinct().collect()]
    best = trips.merged_legs(legs.where(F.col("start_month").isin(touched)))
    found = trips.paired_legs(best, gap_days).withColumn("start_month", _start_month(F.col("leg1_date")))
    found = found.repartitionByRange("start_month", *TRIP_KEY).sortWithinPartitions("start_month", *TRIP_KEY)
    increments.write_part(found, folder, "trips", refresh, "start_month")
    # A month without trips has no folder, but its older trips must not show again.
    spark.createDataFrame([(m,) for m in touched], "start_month int").write.parquet(f"{folder}/months/refresh={refresh}")
    increments.finish_refresh(flights, folder, refresh)


def stored_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The current trips: those of each start month's latest refresh."""
    latest = {r["start_month"]: r["refresh"] for r in
              increments.read_part(spark, folder, "months").orderBy("refresh").collect()}  # a row per month and refresh
    table = spark.read.schema(f"{TRIP_SCHEMA}, refresh string, start_month int").parquet(f"{folder}/trips")
    current = F.lit(False)
    for refresh in set(latest.values()):
        months = [m for m, r in latest.items() if r == refresh]
        current = current | ((F.col("refresh") == refresh) & F.col("start_month").isin(months))
    return table.where(current)


def find_trips(spark: SparkSession, folder: str, airports: DataFrame, x_code: str | None = None, y_code: str | None = None,
               z_code: str | None = None, day: int | None = None, month: int | None = None) -> DataFrame:
    """The stored trips for three airport codes and a start day and month; None doesn't restrict.

    Codes are trimmed, matched in any case against the airports' current codes, and turned into ids that
    the scan of the store looks for.
    """
    found = stored_trips(spark, folder)
    current = latest_airports(airport_versions(airports)).select("airport_id", "airport_code")
    for (name, column), code in zip(CODES.items(), (x_code, y_code, z_code)):
        if code is not None:
            same = current.where(F.upper("airport_code") == code.strip().upper())
            found = found.where(F.col(column).isin([r["airport_id"] for r in same.collect()]))
        found = found.join(current.toDF(column, name), column, "left")
    if month is not None:
        found = found.where(F.col("start_month") % 100 == month)
    if day is not None:
        found = found.where(F.dayofmonth("leg1_date") == day)
    return found.select(*CODES, *trips.TRIP_COLUMNS)


def trip_answer_store(spark: SparkSession, data_dir: str, x_code: str | None = None, y_code: str | None = None,
                      z_code: str | None = None, day: int | None = None, month: int | None = None) -> DataFrame:
    """Best two-leg trips served from their store, after the latest extract file was merged into it."""
    flights, folder = read_flights(spark, data_dir), run_dir(spark, "trip_answers")
    latest = flights.agg(F.max("source_file")).first()[0]
    refresh_trips(spark, flights.where(F.col("source_file") < F.lit(latest)), folder)
    refresh_trips(spark, flights, folder)
    return find_trips(spark, folder, read_table(spark, data_dir, "airports"), x_code, y_code, z_code, day, month)
