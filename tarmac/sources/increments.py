"""Stores that grow as extract files arrive, each file merged exactly once.

A refresh writes what it derives from new files as a part of its own, and last the names of
these files. Only parts of refreshes that got so far are read, so one that stopped leaves nothing
behind that counts, and its files are new to the next one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.store import read_if_present


def finished_refreshes(spark: SparkSession, folder: str) -> list[str]:
    """The names of finished refreshes, the oldest first."""
    merged = read_if_present(spark, f"{folder}/merged_files")
    return [] if merged is None else sorted(r["refresh"] for r in merged.select("refresh").distinct().collect())


def next_refresh(spark: SparkSession, folder: str) -> str:
    """A name for a new refresh, which sorts after all finished ones."""
    return refresh_name(len(finished_refreshes(spark, folder)))


def refresh_name(finished: int) -> str:
    """A name for the refresh that follows so many finished ones."""
    return f"r{finished:08d}-{uuid.uuid4().hex}"


def new_flights(spark: SparkSession, flights: DataFrame, folder: str) -> DataFrame:
    """The flights of extract files that no finished refresh has merged."""
    merged = read_if_present(spark, f"{folder}/merged_files")
    if merged is None:
        return flights
    known = merged.select(F.col("source_file").alias("known_file"))
    return flights.join(known, F.col("source_file").eqNullSafe(F.col("known_file")), "left_anti")


def write_part(df: DataFrame, folder: str, part: str, refresh: str, *partition_by: str) -> None:
    df.write.partitionBy(*partition_by).parquet(f"{folder}/{part}/refresh={refresh}")


def finish_refresh(flights: DataFrame, folder: str, refresh: str) -> None:
    """Record the files of ``flights`` as merged, which makes the parts of ``refresh`` count."""
    write_part(flights.select("source_file").distinct(), folder, "merged_files", refresh)


def read_part(spark: SparkSession, folder: str, part: str, also: str | None = None) -> DataFrame:
    """What finished refreshes wrote to ``part``, and the one named ``also``."""
    names = finished_refreshes(spark, folder) + ([also] if also else [])
    return spark.read.parquet(f"{folder}/{part}").where(F.col("refresh").isin(names))
