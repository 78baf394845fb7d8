"""Two-leg trips: a morning X-Y flight, then an afternoon Y-Z flight two days later.

Both legs are independent once X, Y, Z and the start date are fixed, so the
best leg of each kind is chosen *before* the join: the join then pairs one
row per (X, Y, date) with one row per (Y, Z, date + 2), and its size is
bounded by the number of airport pairs per day rather than by the flights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import completed

NOON = "1200"
TRIP_COLUMNS = [
    "origin_airport_id", "stop_airport_id", "dest_airport_id", "leg1_date",
    "leg1_airline_id", "leg1_flight_number", "leg1_dep_time", "leg1_arr_delay",
    "leg2_airline_id", "leg2_flight_number", "leg2_dep_time", "leg2_arr_delay",
]


def candidate_legs(flights: DataFrame) -> DataFrame:
    """Completed flights with a known arrival delay and flight date."""
    return flights.where(completed() & F.col("arr_delay").isNotNull()
                         & F.col("flight_date").isNotNull())


def _year_bounds(year: int, gap_days: int):
    first = dt.date(year, 1, 1)
    last = dt.date(year, 12, 31)
    return first, last, first + dt.timedelta(days=gap_days), last + dt.timedelta(days=gap_days)


def first_legs(candidates: DataFrame, year: int, gap_days: int = 2) -> DataFrame:
    """Morning legs (scheduled before noon) flown in ``year``."""
    first, last, _, _ = _year_bounds(year, gap_days)
    return candidates.where(F.col("flight_date").between(F.lit(first), F.lit(last))
                            & (F.col("crs_dep_time") < NOON))


def second_legs(candidates: DataFrame, year: int, gap_days: int = 2) -> DataFrame:
    """Afternoon legs (scheduled after noon; 2400 counts) that can follow a first leg."""
    _, _, first, last = _year_bounds(year, gap_days)
    return candidates.where(F.col("flight_date").between(F.lit(first), F.lit(last))
                            & (F.col("crs_dep_time") > NOON))


def _pick() -> Column:
    """The leg order as one struct: delay, departure, airline, flight number as integer."""
    return F.struct(
        F.col("arr_delay"), F.col("crs_dep_time"), F.col("airline_id"),
        F.col("flight_number").try_cast("long").alias("flight_no"), F.col("flight_number"))


def best_legs(legs: DataFrame) -> DataFrame:
    """The least-delayed flight per (origin, dest, date).

    Ties: earliest departure, lower airline, lower flight number as integer.
    ``min`` over a struct is a partial aggregate, so a busy route day is
    reduced map-side and never gathered whole.
    """
    return (legs.groupBy("origin_airport_id", "dest_airport_id", "flight_date")
            .agg(F.min(_pick()).alias("best")))


def _both_halves(flights: DataFrame, year: int, gap_days: int) -> DataFrame:
    """Candidate legs of either kind from one scan, with ``morning`` telling them apart.

    Morning and afternoon legs are disjoint (noon itself is neither), so one
    aggregate keyed by half-day serves both sides of the join and the flights
    are read once.
    """
    first, last, first2, last2 = _year_bounds(year, gap_days)
    date = F.col("flight_date")
    morning = (F.col("crs_dep_time") < NOON) & date.between(F.lit(first), F.lit(last))
    afternoon = (F.col("crs_dep_time") > NOON) & date.between(F.lit(first2), F.lit(last2))
    # The join keys of both sides (either airport, the date and the date of
    # the second leg) are stated non-null here, in the shared part of the
    # plan, so the join adds no side-specific null filter that would split it.
    known = (F.col("origin_airport_id").isNotNull() & F.col("dest_airport_id").isNotNull()
             & F.date_add(F.col("flight_date"), gap_days).isNotNull())
    return (candidate_legs(flights).where((morning | afternoon) & known)
            .withColumn("morning", F.col("crs_dep_time") < NOON))


def _per_half(legs: DataFrame, value: Column) -> DataFrame:
    """``value`` per (origin, dest, date, half-day), with ``is_morning``.

    The sides of the trip join select their half by ``is_morning``, an
    aggregate output rather than a grouping key, so the selection is not
    pushed below the aggregate: both sides are the same plan and Spark
    reuses its shuffle instead of scanning the flights twice.
    """
    return (legs.groupBy("origin_airport_id", "dest_airport_id", "flight_date", "morning")
            .agg(value, F.max("morning").alias("is_morning")))


def best_half_day_legs(flights: DataFrame, year: int = 2008, gap_days: int = 2) -> DataFrame:
    """The ``best`` flight per origin, destination, date and half-day of trips that start in ``year``.

    The best legs of disjoint flights merge by taking the least again, see :func:`merged_legs`.
    """
    return _per_half(_both_halves(flights, year, gap_days), F.min(_pick()).alias("best"))


def merged_legs(legs: DataFrame) -> DataFrame:
    """The best of the legs that several batches of flights offer for the same half-day."""
    return _per_half(legs, F.min("best").alias("best"))


def best_two_leg_trips(flights: DataFrame, year: int = 2008, gap_days: int = 2) -> DataFrame:
    """One row per (X, Y, Z, start date in ``year``) with both legs present."""
    return paired_legs(best_half_day_legs(flights, year, gap_days), gap_days)


def paired_legs(best: DataFrame, gap_days: int = 2) -> DataFrame:
    """The trips that morning legs and the afternoon legs ``gap_days`` later make."""
    leg1 = best.where(F.col("is_morning")).select(
        F.col("origin_airport_id"), F.col("dest_airport_id").alias("stop_airport_id"),
        F.col("flight_date").alias("leg1_date"),
        F.date_add("flight_date", gap_days).alias("join_date"),
        F.col("best.airline_id").alias("leg1_airline_id"),
        F.col("best.flight_number").alias("leg1_flight_number"),
        F.col("best.crs_dep_time").alias("leg1_dep_time"),
        F.col("best.arr_delay").alias("leg1_arr_delay"))
    leg2 = best.where(~F.col("is_morning")).select(
        F.col("origin_airport_id").alias("stop_airport_id"),
        F.col("dest_airport_id"),
        F.col("flight_date").alias("join_date"),
        F.col("best.airline_id").alias("leg2_airline_id"),
        F.col("best.flight_number").alias("leg2_flight_number"),
        F.col("best.crs_dep_time").alias("leg2_dep_time"),
        F.col("best.arr_delay").alias("leg2_arr_delay"))
    return leg1.join(leg2, on=["stop_airport_id", "join_date"], how="inner").select(*TRIP_COLUMNS)


def two_leg_connections(flights: DataFrame, year: int = 2008, gap_days: int = 2) -> DataFrame:
    """Number of (leg 1, leg 2) flight pairs per (X, Y, Z, start date).

    Counted as the product of per-day leg counts, never by listing the pairs;
    both leg kinds come from one scan.
    """
    counts = _per_half(_both_halves(flights, year, gap_days), F.count(F.lit(1)).alias("n"))
    leg1 = counts.where(F.col("is_morning")).select(
        "origin_airport_id", F.col("dest_airport_id").alias("stop_airport_id"),
        F.col("flight_date").alias("leg1_date"), F.col("n").alias("n1"),
        F.date_add("flight_date", gap_days).alias("join_date"))
    leg2 = counts.where(~F.col("is_morning")).select(
        F.col("origin_airport_id").alias("stop_airport_id"), "dest_airport_id",
        F.col("flight_date").alias("join_date"), F.col("n").alias("n2"))
    return (leg1.join(leg2, on=["stop_airport_id", "join_date"], how="inner")
            .select("origin_airport_id", "stop_airport_id", "dest_airport_id", "leg1_date",
                    (F.col("n1") * F.col("n2")).alias("pairs")))
