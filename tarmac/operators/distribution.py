"""Airport popularity: rank-frequency table, rank-size fits, power-law fit.

All inputs here hold one row per airport (or per distinct traffic value),
so they are bounded by the airport dimension, not by the flight volume; the
ordered windows below therefore run over a few thousand rows at most.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tarmac.functions import special
from tarmac.functions.special import normal_quantile, powerlaw_alpha, powerlaw_cdf
from tarmac.operators.rankings import rank_all


def rank_frequency(traffic: DataFrame, value: str = "traffic") -> DataFrame:
    """Rank (1 = most, ties by lower id), share and cumulative share of traffic."""
    ranked = rank_all(traffic.where(F.col(value) > 0),
                      [F.col(value).desc(), F.col("airport_id").asc()])
    total = F.sum(value).over(Window.partitionBy())
    running = F.sum(value).over(Window.orderBy("rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return ranked.select(
        "airport_id", F.col(value).cast("bigint").alias("traffic"),
        F.col("rank").cast("int").alias("rank"),
        (F.col(value) / total).alias("share"),
        (running / total).alias("cumulative_share"))


def rank_size_fits(ranked: DataFrame) -> DataFrame:
    """Least-squares lines of ln(traffic) on three functions of the rank.

    ``zipf``: ln(rank); ``exponential``: rank; ``lognormal``: the standard
    normal quantile of ``1 - (rank - 0.5) / N``. Returns slope, intercept,
    r2 (squared correlation) and the number of airports N. Descriptive
    only: a high r2 does not prove a power law.
    """
    n_airports = F.count(F.lit(1)).over(Window.partitionBy())
    y = F.log(F.col("traffic").cast("double"))
    rank = F.col("rank").cast("double")
    points = ranked.select(
        y.alias("y"), rank.alias("rank"),
        n_airports.alias("n")).withColumn(
        "p", F.lit(1.0) - (F.col("rank") - F.lit(0.5)) / F.col("n"))
    models = F.explode(F.array(
        F.struct(F.lit("zipf").alias("model"), F.log(F.col("rank")).alias("x")),
        F.struct(F.lit("exponential").alias("model"), F.col("rank").alias("x")),
        F.struct(F.lit("lognormal").alias("model"), normal_quantile(F.col("p")).alias("x")),
    ))
    long = points.select("y", "n", models.alias("m")).select("m.model", "m.x", "y", "n")
    return (long.groupBy("model")
            .agg(F.regr_slope("y", "x").alias("slope"),
                 F.regr_intercept("y", "x").alias("intercept"),
                 F.pow(F.corr("x", "y"), 2).alias("r2"),
                 F.max("n").cast("bigint").alias("airports")))


@pandas_udf(DoubleType())
def _alpha_udf(xmin: pd.Series, n: pd.Series, sum_log: pd.Series) -> pd.Series:
    return pd.Series(powerlaw_alpha(xmin.to_numpy(), n.to_numpy(), sum_log.to_numpy()))


@pandas_udf(DoubleType())
def _cdf_udf(alpha: pd.Series, xmin: pd.Series, x: pd.Series) -> pd.Series:
    return pd.Series(powerlaw_cdf(alpha.to_numpy(), xmin.to_numpy(), x.to_numpy()))


def powerlaw_fit(traffic: DataFrame, value: str = "traffic", min_tail: int = 10) -> DataFrame:
    """Discrete power-law fit by maximum likelihood with the cutoff chosen by KS.

    For each candidate cutoff ``m`` (a distinct value with at least
    ``min_tail`` airports at or above it) the exponent maximises the
    likelihood ``prod x^-alpha / zeta(alpha, m)`` over the tail ``x >= m``,
    and ``ks`` is the largest gap between the empirical and fitted tail
    distribution functions at the tail values. The smallest ``ks`` wins,
    ties by smaller ``m``. Returns ``xmin, alpha, ks, tail_airports``.

    Pairs of (candidate, tail value) are generated by an index range and an
    equi-join on distinct values, never by a cross join.
    """
    values = (traffic.where(F.col(value) > 0)
              .groupBy(F.col(value).cast("long").alias("x"))
              .agg(F.count(F.lit(1)).alias("c")))
    desc = Window.orderBy(F.col("x").desc()).rowsBetween(Window.unboundedPreceding,
                                                         Window.currentRow)
    cumulative = (values
                  .withColumn("idx", F.row_number().over(Window.orderBy(F.col("x").desc())))
                  .withColumn("n_ge", F.sum("c").over(desc))
                  .withColumn("log_ge", F.sum(F.col("c") * F.log(F.col("x"))).over(desc)))
    candidates = (cumulative.where(F.col("n_ge") >= min_tail)
                  .select(F.col("idx").alias("cand_idx"), F.col("x").alias("xmin"),
                          F.col("n_ge").alias("tail_n"),
                          _alpha_udf(F.col("x").cast("double"), F.col("n_ge").cast("double"),
                                     F.col("log_ge")).alias("alpha")))
    # Tail values of candidate j are the distinct values with index 1..j.
    pairs = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("cand_idx"))).alias("idx"))
    tail = cumulative.select("idx", F.col("x"), F.col("n_ge"), F.col("c"))
    joined = pairs.join(tail, on="idx", how="inner")
    # Empirical P(X <= x) within the tail: (tail size - values above x) / tail size.
    empirical = (F.col("tail_n") - (F.col("n_ge") - F.col("c"))) / F.col("tail_n")
    fitted = _cdf_udf(F.col("alpha"), F.col("xmin").cast("double"), F.col("x").cast("double"))
    gaps = joined.select("xmin", "alpha", "tail_n", F.abs(empirical - fitted).alias("gap"))
    per_cutoff = gaps.groupBy("xmin", "alpha", "tail_n").agg(F.max("gap").alias("ks"))
    best = per_cutoff.orderBy(F.col("ks").asc(), F.col("xmin").asc()).limit(1)
    return best.select(F.col("xmin").cast("bigint").alias("xmin"), "alpha", "ks",
                       F.col("tail_n").cast("bigint").alias("tail_airports"))


# Ship this module's code and the numeric helpers with the pandas functions
# that use them, so executors need no separate installation of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(special)
