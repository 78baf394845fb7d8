"""Stored tables, and answers published for point lookup."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def publish(df: DataFrame, path: str, keys: list[str]) -> None:
    """Store answers range-partitioned and sorted on ``keys``.

    Each file then covers a narrow key range and its row groups carry tight
    min/max statistics, so a lookup by key reads only a few row groups.
    """
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("errorifexists").parquet(path))


def lookup(spark: SparkSession, path: str, **key) -> DataFrame:
    """Fetch published answers by key equality (pushed to the Parquet scan)."""
    df = spark.read.parquet(path)
    for name, value in key.items():
        df = df.where(F.col(name) == F.lit(value))
    return df
