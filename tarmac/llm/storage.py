"""Intermediate tables in the shared folder, so that no job depends on one executor."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import run_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def released_shuffles(spark: SparkSession):
    """Let Spark delete a query's shuffle files as soon as its result is written."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and return it read back.

    This cuts the lineage: what follows reads files that every executor can
    reach, whichever executors are lost.
    """
    path = f"{folder}/{name}"
    with released_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str, name: str) -> None:
    """Delete a table that ``stored`` wrote in this run, once nothing reads it any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` in the shared folder."""
    return run_dir(spark, f"llm/{job}")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
