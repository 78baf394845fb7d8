"""The stored flight table: ids, appends, quarantine and resumable loads.

Layout under a table folder ``T``:

* ``T/flights``     typed flights, partitioned by ``year`` and ``month``
* ``T/quarantine``  malformed lines with their reason
* ``T/files``       the file-number registry, one folder per load or batch
* ``T/loaded``      the line ranges of every finished load or batch, written last

Readers see finished loads only, so what a stopped load leaves behind never counts.

Every extract file gets a number once, the first time any of its lines is
loaded, and ``flight_id = file_number * 2^32 + line_no``. Ids are therefore
unique, independent of partitioning or task retries, and the same on every
re-computation; they carry no order meaning.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.sources.extracts import parse_extract_lines, quarantine_lines
from tarmac.sources.store import read_if_present
from tarmac.sources.tables import EXTRACT_FIELDS, EXTRACT_LINE_SCHEMA, FLIGHT_SCHEMA

LOADED_COLUMNS = ["flight_id", "file_name", "line_no", *EXTRACT_FIELDS]
FLIGHT_TABLE_SCHEMA = StructType([StructField("flight_id", LongType()), *EXTRACT_LINE_SCHEMA.fields[:2],
                                  *[FLIGHT_SCHEMA[name] for name in EXTRACT_FIELDS]])
QUARANTINE_SCHEMA = StructType([*EXTRACT_LINE_SCHEMA.fields]).add("reason", "string")
#: Loaded lines are recorded in blocks of so many.
LINE_BLOCK = 1 << 20


def file_numbers(spark: SparkSession, lines: DataFrame, table: str, tag: str) -> DataFrame:
    """``file_name, file_no`` for every file of ``lines``, registering new files.

    New numbers continue after the largest number registered by *other*
    tags, so re-running a load or micro-batch with the same ``tag`` assigns
    the same numbers again.
    """
    registry = read_if_present(spark, f"{table}/files")
    names = lines.select("file_name").distinct()
    if registry is not None:
        registry = registry.where(F.col("tag") != tag).select("file_name", "file_no")
        known = names.join(registry, on="file_name", how="inner")
        fresh = names.join(registry, on="file_name", how="left_anti")
        # The registry holds one row per extract file: a scalar max over it is cheap.
        base = registry.agg(F.max("file_no")).first()[0] or 0
    else:
        known, fresh, base = None, names, 0
    numbered = fresh.withColumn(
        "file_no", (F.row_number().over(Window.orderBy("file_name")) + F.lit(base)).cast("bigint"))
    numbered.withColumn("tag", F.lit(tag)).write.mode("overwrite") \
        .parquet(f"{table}/files/tag={tag}")
    written = spark.read.parquet(f"{table}/files/tag={tag}").select("file_name", "file_no")
    return written if known is None else known.unionByName(written)


def with_flight_ids(parsed: DataFrame, numbers: DataFrame) -> DataFrame:
    """Add ``flight_id`` from the file number and the line number."""
    ids = (F.col("file_no") * F.lit(1 << 32) + F.col("line_no")).alias("flight_id")
    # One row per extract file, read back from the registry just written, so
    # Spark knows its size: it is broadcast while small and shuffled beyond.
    return parsed.join(numbers, on="file_name", how="inner").select(ids, *parsed.columns)


def append_lines(spark: SparkSession, lines: DataFrame, table: str, tag: str | None = None,
                 mode: str = "append", dialect: str = "backslash") -> None:
    """Parse ``lines`` and append flights and quarantined lines to ``table``.

    With ``mode="overwrite"`` and a fixed ``tag`` the write replaces the
    folder of that tag, which makes a retried micro-batch idempotent.
    ``dialect`` is the quoting of the lines (see :mod:`tarmac.sources.extracts`).
    """
    tag = tag or "t" + uuid.uuid4().hex
    numbers = file_numbers(spark, lines, table, tag)
    flights = with_flight_ids(parse_extract_lines(lines, dialect), numbers).select(*LOADED_COLUMNS)
    quarantined = quarantine_lines(lines, dialect)
    target = f"tag={tag}"
    # No shuffle: each task writes its rows into the month folders it holds
    # (extract files are monthly, so mostly one), sorted locally by the writer.
    quarantined.write.mode(mode).parquet(f"{table}/quarantine/{target}")
    flights.write.mode(mode).partitionBy("year", "month").parquet(f"{table}/flights/{target}")
    finish_load(lines, f"{table}/loaded/{target}")


def finish_load(lines: DataFrame, path: str) -> None:
    """Record the lines of a load, which makes its flights and quarantined lines count."""
    line_ranges(lines).write.mode("overwrite").parquet(path)


def line_ranges(lines: DataFrame) -> DataFrame:
    """The lines of each file as runs without gaps: ``file_name, block, first_line, last_line``.

    Runs end at multiples of ``LINE_BLOCK``, so that no task has to sort more lines than that.
    """
    numbers = lines.select("file_name", _block().alias("block"), "line_no").distinct()
    place = F.row_number().over(Window.partitionBy("file_name", "block").orderBy("line_no"))
    return (numbers.withColumn("gaps", F.col("line_no") - place).groupBy("file_name", "block", "gaps")
            .agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("gaps"))


def _block() -> Column:
    return F.floor(F.col("line_no") / LINE_BLOCK)


def load_extracts(spark: SparkSession, lines: DataFrame, table: str,
                  dialect: str = "backslash") -> DataFrame:
    """Load extract lines into the flight table, skipping lines already loaded.

    If a load stops before its end, nothing of it counts and the next load picks
    the same lines up again. Lines that were added to a file since it was loaded are
    loaded like those of a new file, so nothing is lost or loaded twice.
    """
    tags = finished_tags(spark, table)
    if tags:
        loaded = spark.read.parquet(f"{table}/loaded").where(F.col("tag").isin(tags)).alias("r")
        known = ((F.col("l.file_name") == F.col("r.file_name")) & (_block() == F.col("r.block"))
                 & F.col("l.line_no").between(F.col("r.first_line"), F.col("r.last_line")))
        lines = lines.alias("l").join(loaded, known, "left_anti")
    append_lines(spark, lines, table, dialect=dialect)
    return read_flight_table(spark, table)


def read_flight_table(spark: SparkSession, table: str) -> DataFrame:
    """The loaded flights in their column order; none before the first finished load."""
    return _finished(spark, table, "flights", FLIGHT_TABLE_SCHEMA)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The quarantined lines with their reason."""
    return _finished(spark, table, "quarantine", QUARANTINE_SCHEMA)


def finished_tags(spark: SparkSession, table: str) -> list[str]:
    """The tags of finished loads and batches, of which there is one for each."""
    loaded = read_if_present(spark, f"{table}/loaded")
    return [] if loaded is None else [r["tag"] for r in loaded.select("tag").distinct().collect()]


def _finished(spark: SparkSession, table: str, part: str, schema: StructType) -> DataFrame:
    """Rows of ``part`` that finished loads wrote; the folders of other loads are not read."""
    tags = finished_tags(spark, table)
    if not tags:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table}/{part}").where(F.col("tag").isin(tags)).select(schema.names)
