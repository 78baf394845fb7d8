"""Delay statistics: completed flights, mergeable summaries and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import completed
from tarmac.functions.delay import (
    DELAY_STAT_COLUMNS, delay_stat_aggs, mean_delay, merge_aggs, score, sd_delay,
)


def completed_flights(flights: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted; repeats stay repeated."""
    return flights.where(completed())


def delay_stats(flights: DataFrame, keys: list[str], delay: str = "arr_delay") -> DataFrame:
    """Summary of ``delay`` per ``keys`` over completed flights with a delay.

    Groups without such a flight are absent. Spark computes it as a partial
    aggregate in each task followed by a final aggregate after the shuffle, so
    only one small row per key and task crosses the network.
    """
    return (completed_flights(flights)
            .where(F.col(delay).isNotNull())
            .groupBy(*keys)
            .agg(*delay_stat_aggs(delay)))


def merge_delay_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Merge summaries of disjoint row sets (any number, stacked in ``stats``)."""
    return stats.groupBy(*keys).agg(*merge_aggs())


def with_delay_score(stats: DataFrame, with_sd: bool = False) -> DataFrame:
    """Add ``mean_delay`` and ``score`` (and ``sd_delay`` when asked)."""
    out = stats.withColumn("mean_delay", mean_delay()).withColumn("score", score())
    if with_sd:
        out = out.withColumn("sd_delay", sd_delay())
    return out


def scored_delay_stats(flights: DataFrame, keys: list[str], delay: str = "arr_delay",
                       with_sd: bool = False) -> DataFrame:
    """Summary plus mean and score per ``keys``."""
    return with_delay_score(delay_stats(flights, keys, delay), with_sd=with_sd)


def stats_columns(keys: list[str]) -> list[str]:
    return [*keys, *DELAY_STAT_COLUMNS]
