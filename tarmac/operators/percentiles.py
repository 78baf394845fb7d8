"""Exact and approximate delay percentiles.

Exact percentiles usually collect every value of a group into one buffer,
which a group holding a large share of the rows cannot afford. Delays are
whole minutes with a small range, so the exact percentile is computed from a
histogram instead: ``(group, delay) -> count`` is a partial aggregate that
shrinks each task's rows to at most one row per distinct delay, and the
cumulative counts over that histogram locate the order statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import completed


def delay_values(flights: DataFrame, delay: str = "arr_delay") -> DataFrame:
    """Completed flights with a non-null delay."""
    return flights.where(completed() & F.col(delay).isNotNull())


def exact_percentile(values: DataFrame, keys: list[str], value: str, q: float,
                     late_threshold: int | None = None, with_summary: bool = False) -> DataFrame:
    """Linear-interpolation quantile ``q`` of ``value`` per ``keys``.

    Sorted values ``x1..xn``, ``h = q (n - 1)``:
    ``x[floor h + 1] + (h - floor h) (x[floor h + 2] - x[floor h + 1])``.
    Returns ``keys, num_flights, p`` and, with ``late_threshold``,
    ``late_share`` (share of values at or above it). With ``with_summary``
    the delay summary (``delay_sum, delay_sq_sum, max_delay``) comes from the
    same histogram, so one scan yields every measure.
    """
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("flights"))
    return percentile_of_counts(counts, keys, value, q, late_threshold, with_summary)


def percentile_of_counts(counts: DataFrame, keys: list[str], value: str, q: float,
                         late_threshold: int | None = None, with_summary: bool = False) -> DataFrame:
    """The same from a histogram, with one row per key and value and its number of ``flights``.

    Histograms of disjoint rows merge by adding the numbers, so percentiles can be kept current.
    """
    hist = counts.select(*keys, value, F.col("flights").alias("_c"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = (hist.withColumn("_cum", F.sum("_c").over(running))
              .withColumn("_n", F.sum("_c").over(by_group)))
    h = F.lit(q) * (F.col("_n") - 1)
    lo_rank = F.floor(h) + 1
    hi_rank = F.least(F.floor(h) + 2, F.col("_n"))
    aggs = [
        F.max("_n").alias("num_flights"),
        F.min(F.when(F.col("_cum") >= lo_rank, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= hi_rank, F.col(value))).alias("_hi"),
        F.max(h - F.floor(h)).alias("_frac"),
    ]
    if late_threshold is not None:
        aggs.append(F.sum(F.when(F.col(value) >= late_threshold, F.col("_c")).otherwise(0))
                    .alias("_late"))
    summary = ["delay_sum", "delay_sq_sum", "max_delay"]
    if with_summary:
        d = F.col(value).cast("bigint")
        aggs += [F.sum(d * F.col("_c")).alias("delay_sum"),
                 F.sum(d * d * F.col("_c")).alias("delay_sq_sum"),
                 F.max(d).alias("max_delay")]
    out = staged.groupBy(*keys).agg(*aggs)
    p = F.col("_lo") + F.col("_frac") * (F.col("_hi") - F.col("_lo"))
    cols = [*keys, "num_flights", *(summary if with_summary else []), p.cast("double").alias("p")]
    if late_threshold is not None:
        cols.append((F.col("_late") / F.col("num_flights")).alias("late_share"))
    return out.select(*cols)


def approx_percentile(values: DataFrame, keys: list[str], value: str, q: float,
                      accuracy: int = 1000) -> DataFrame:
    """Approximate quantile within a rank error of about ``n / accuracy``.

    Uses Spark's mergeable quantile sketch, so each task summarises its rows
    in bounded memory and the sketches merge after the shuffle.
    """
    return (values.groupBy(*keys)
            .agg(F.count(F.col(value)).alias("num_flights"),
                 F.percentile_approx(F.col(value), q, accuracy).alias("p")))
