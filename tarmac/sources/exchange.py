"""Text summaries exchanged between jobs.

* airport counts: ``airport_id<TAB>count``
* carrier summaries: ``airline_id<TAB>n,sum,sumsq,max``
* route summaries: ``origin,dest,airline<TAB>airline,n,sum,sumsq,max``; an older
  layout omits the second airline, so readers take the last four numbers.

When reading summaries, a statistic that is not a signed integer becomes 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tarmac.functions.delay import DELAY_STAT_COLUMNS

AIRPORT_COUNT_SCHEMA = StructType([
    StructField("airport_id", IntegerType()),
    StructField("flights", LongType()),
])


def _statistic(text):
    """A signed integer statistic, else 0."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint")).otherwise(F.lit(0)) \
        .cast("bigint")


def write_airport_counts(counts: DataFrame, path: str) -> None:
    """Write ``airport_id, flights`` as tab-separated text."""
    counts.select("airport_id", "flights").write.mode("errorifexists") \
        .option("sep", "\t").csv(path)


def read_airport_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AIRPORT_COUNT_SCHEMA).option("sep", "\t").csv(path)


def write_carrier_stats(stats: DataFrame, path: str) -> None:
    """Write ``airline_id<TAB>n,sum,sumsq,max`` lines."""
    values = F.concat_ws(",", *[F.col(c).cast("string") for c in DELAY_STAT_COLUMNS])
    stats.select(F.concat_ws("\t", F.col("airline_id").cast("string"), values).alias("value")) \
        .write.mode("errorifexists").text(path)


def read_carrier_stats(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path)
    key = F.split(F.col("value"), "\t", 2)
    values = F.split(F.get(key, 1), ",", -1)
    return lines.select(
        F.get(key, 0).try_cast("int").alias("airline_id"),
        *[_statistic(F.get(values, i)).alias(c) for i, c in enumerate(DELAY_STAT_COLUMNS)])


def write_route_stats(stats: DataFrame, path: str, repeat_airline: bool = True) -> None:
    """Write ``origin,dest,airline<TAB>[airline,]n,sum,sumsq,max`` lines."""
    key = F.concat_ws(",", *[F.col(c).cast("string")
                             for c in ("origin_airport_id", "dest_airport_id", "airline_id")])
    parts = ([F.col("airline_id").cast("string")] if repeat_airline else []) + \
        [F.col(c).cast("string") for c in DELAY_STAT_COLUMNS]
    stats.select(F.concat_ws("\t", key, F.concat_ws(",", *parts)).alias("value")) \
        .write.mode("errorifexists").text(path)


def read_route_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read either route layout: the statistics are the last four values."""
    lines = spark.read.text(path)
    halves = F.split(F.col("value"), "\t", 2)
    keys = F.split(F.get(halves, 0), ",", -1)
    values = F.slice(F.split(F.get(halves, 1), ",", -1), -4, 4)
    return lines.select(
        F.get(keys, 0).try_cast("int").alias("origin_airport_id"),
        F.get(keys, 1).try_cast("int").alias("dest_airport_id"),
        F.get(keys, 2).try_cast("int").alias("airline_id"),
        *[_statistic(F.get(values, i)).alias(c) for i, c in enumerate(DELAY_STAT_COLUMNS)])


def write_report(lines: DataFrame, path: str, order_by: list) -> None:
    """Write a small ranked report as ordered text lines in one file.

    Only for reports bounded by their rank limit (a top-N list).
    """
    lines.orderBy(*order_by).coalesce(1).select("line").write.mode("errorifexists").text(path)
