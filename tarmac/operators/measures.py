"""Punctuality measures and rankings by a chosen measure.

Every ranking orders groups by one measure, lower being better:

* ``score``       mean delay plus two sample deviations (the default)
* ``mean``        mean delay
* ``p95``         true 95th percentile of the delay (linear interpolation)
* ``late_share``  share of flights 15 or more minutes late

``score`` and ``mean`` come from the mergeable summary. ``p95`` and
``late_share`` come from a per-group delay histogram, which also yields the
summary, so a ranking reads the flights once whatever the measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.percentiles import delay_values, exact_percentile
from tarmac.operators.rankings import rank_all, top_n, top_n_per_group
from tarmac.operators.stats import scored_delay_stats, with_delay_score

METRICS = ("score", "mean", "p95", "late_share")
LATE_MINUTES = 15
MEASURE_COLUMNS = ["num_flights", "delay_sum", "delay_sq_sum", "max_delay", "mean_delay", "score",
                   "p95_delay", "late_share"]
_METRIC_COLUMN = {"score": "score", "mean": "mean_delay", "p95": "p95_delay",
                  "late_share": "late_share"}


def check_metric(metric: str) -> str:
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not {metric!r}")
    return _METRIC_COLUMN[metric]


def delay_measures(flights: DataFrame, keys: list[str], delay: str = "arr_delay",
                   metric: str = "score") -> DataFrame:
    """Per ``keys`` over completed flights with a delay: the summary, mean and score,
    and for the histogram measures also ``p95_delay`` and ``late_share``."""
    check_metric(metric)
    if metric in ("score", "mean"):
        return scored_delay_stats(flights, keys, delay)
    hist = exact_percentile(delay_values(flights, delay), keys, delay, 0.95,
                            late_threshold=LATE_MINUTES, with_summary=True)
    return with_delay_score(hist.withColumnRenamed("p", "p95_delay")).select(
        *keys, *MEASURE_COLUMNS)


def best_by(measures: DataFrame, item: str, metric: str = "score") -> list:
    """Order: the chosen measure ascending, ties by the lower ``item`` id."""
    return [F.col(check_metric(metric)).asc(), F.col(item).asc()]


def rank_groups(measures: DataFrame, item: str, n: int | None, metric: str = "score",
                within: list[str] | None = None, min_flights: int = 1) -> DataFrame:
    """The best ``n`` rows by ``metric`` (within each ``within`` group when given), or all if None.

    Rows with fewer than ``min_flights`` flights are not ranked: one flight
    has no deviation, so tiny groups would otherwise rank too well.
    """
    if min_flights > 1:
        measures = measures.where(F.col("num_flights") >= F.lit(min_flights))
    order = best_by(measures, item, metric)
    if n is None:
        ranked = rank_all(measures, order, within=within)
    else:
        ranked = top_n_per_group(measures, within, order, n) if within else top_n(measures, order, n)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def measure_columns(metric: str) -> list[str]:
    """The measures a ranking by ``metric`` reports besides the default ones."""
    return ["p95_delay", "late_share"] if metric in ("p95", "late_share") else []
