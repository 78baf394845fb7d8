"""Mergeable delay statistics and the deviation-based punctuality score.

A summary is four numbers per group: ``num_flights``, ``delay_sum``,
``delay_sq_sum`` and ``max_delay``. Summaries of disjoint row sets merge by
adding the first three and taking the larger maximum, so they are computed
with partial (map-side) aggregation and can be refreshed incrementally.

From a summary: ``mean_delay = delay_sum / num_flights`` and the sample
deviation ``sd = sqrt(max(0, (delay_sq_sum - delay_sum^2 / n) / (n - 1)))``,
0 for a single flight. ``score = mean_delay + 2 * sd``; lower is better.
Sums are 64-bit and the square of the sum is taken in double precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELAY_STAT_COLUMNS = ["num_flights", "delay_sum", "delay_sq_sum", "max_delay"]


def delay_stat_aggs(delay: str = "arr_delay") -> list[Column]:
    """Aggregate expressions of a summary over the non-null values of ``delay``."""
    d = F.col(delay).cast("bigint")
    return [
        F.count(d).alias("num_flights"),
        F.sum(d).alias("delay_sum"),
        F.sum(d * d).alias("delay_sq_sum"),
        F.max(d).alias("max_delay"),
    ]


def merge_aggs() -> list[Column]:
    """Aggregate expressions that merge summaries."""
    return [
        F.sum("num_flights").alias("num_flights"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_sq_sum").alias("delay_sq_sum"),
        F.max("max_delay").alias("max_delay"),
    ]


def mean_delay() -> Column:
    n = F.col("num_flights")
    return F.when(n > 0, F.col("delay_sum").cast("double") / n).otherwise(F.lit(0.0))


def sd_delay() -> Column:
    n = F.col("num_flights")
    total = F.col("delay_sum").cast("double")
    variance = (F.col("delay_sq_sum").cast("double") - total * total / n) / (n - 1)
    return F.when(n > 1, F.sqrt(F.greatest(variance, F.lit(0.0)))).otherwise(F.lit(0.0))


def score() -> Column:
    return mean_delay() + F.lit(2.0) * sd_delay()
