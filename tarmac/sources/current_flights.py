"""The stored table of current flights, which extract files correct one by one.

A folder holds, for every merged file,

* ``flights``       the flights that it reports, by month
* ``replaced``      the flights of earlier files that it reports again, as they were before
* ``months``        the months that it touches
* ``corrections``   the values that the file corrects
* ``merged_files``  the file's name, written last: only then does the merge count

The current flights are all reports without the replaced ones, so stored flights are never rewritten.
Flights of months that a file doesn't touch aren't read either, since a flight's month is part of its identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.quality import FLIGHT_IDENTITY
from tarmac.sources import increments
from tarmac.sources.tables import FLIGHT_SCHEMA

#: Year and month of a flight; either may be missing.
Month = tuple[int | None, int | None]
COMPARED = [c for c in FLIGHT_SCHEMA.names if c not in [*FLIGHT_IDENTITY, "source_file"]]
CORRECTION_COLUMNS = [*FLIGHT_IDENTITY, "source_file", "column_name", "previous_file", "old_values", "new_values"]


def merge_extracts(spark: SparkSession, flights: DataFrame, folder: str) -> None:
    """Merge the extract files of ``flights`` that ``folder`` doesn't know yet, in the order of their names.

    Flights without a file name come first. Each file is read by its name, which Parquet
    statistics narrow to the row groups that hold it.
    """
    new = increments.new_flights(spark, flights, folder).select("source_file").distinct()
    names = [r[0] for r in new.orderBy(F.col("source_file").asc_nulls_first()).collect()]  # one for each file
    finished, merges = len(increments.finished_refreshes(spark, folder)), _merges(spark, folder)
    for number, name in enumerate(names, finished):
        merge = increments.refresh_name(number)
        for month in _merge(spark, flights.where(F.col("source_file").eqNullSafe(F.lit(name))), folder, merge, merges):
            merges.setdefault(month, []).append(merge)


def _merge(spark: SparkSession, reported: DataFrame, folder: str, merge: str, merges: dict[Month, list[str]]) -> list[Month]:
    """Merge one file, and return the months that it touches.

    Only the file's own rows are dealt out. Most of them are of a month that no earlier file reports; the
    others are few enough, as a rule, for Spark to send them to the stored flights instead of the reverse.
    """
    rows = reported.select(*FLIGHT_SCHEMA.names).repartition(*FLIGHT_IDENTITY).distinct()
    increments.write_part(rows, folder, "flights", merge, "year", "month")
    written = spark.read.schema(FLIGHT_SCHEMA).parquet(f"{folder}/flights/refresh={merge}")
    touched = written.select("year", "month").distinct()
    months = [tuple(r) for r in touched.collect()]  # one for each calendar month
    known = {m: merges[m] for m in months if m in merges}
    fresh = _reports(spark, folder, {m: [merge] for m in known})
    again = _matching(_reports(spark, folder, known), fresh, FLIGHT_IDENTITY, "left_semi")
    increments.write_part(_without_replaced(spark, again, folder, known), folder, "replaced", merge)
    before = _replaced(spark, folder, [merge])
    increments.write_part(corrections(before, _matching(fresh, before, FLIGHT_IDENTITY, "left_semi")), folder, "corrections", merge)
    increments.write_part(touched, folder, "months", merge)
    increments.finish_refresh(written, folder, merge)
    return months


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """The columns whose non-null values differ between two reports of a flight, with the values as sorted text."""
    old, new = _values(before).alias("o"), _values(after).alias("n")
    same = [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in FLIGHT_IDENTITY]
    columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"o.{c}").alias("old_values"),
                                 F.col(f"n.{c}").alias("new_values")) for c in COMPARED])
    return (new.join(old, same)
            .select(*[f"n.{c}" for c in FLIGHT_IDENTITY], "n.source_file",
                    F.col("o.source_file").alias("previous_file"), F.inline(columns))
            .where(F.col("old_values") != F.col("new_values")).select(*CORRECTION_COLUMNS))


def _values(flights: DataFrame) -> DataFrame:
    sets = [F.sort_array(F.collect_set(F.col(c).cast("string"))).alias(c) for c in COMPARED]
    return flights.groupBy(*FLIGHT_IDENTITY).agg(F.max("source_file").alias("source_file"), *sets)


def current_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every flight as its latest merged file reports it."""
    merges = _merges(spark, folder)
    return _without_replaced(spark, _reports(spark, folder, merges), folder, merges)


def _merges(spark: SparkSession, folder: str) -> dict[Month, list[str]]:
    """The finished merges that touched each month."""
    if not increments.finished_refreshes(spark, folder):
        return {}
    months = increments.read_part(spark, folder, "months").groupBy("year", "month").agg(F.collect_set("refresh").alias("merges"))
    return {(r.year, r.month): r.merges for r in months.collect()}


def _reports(spark: SparkSession, folder: str, merges: dict[Month, list[str]]) -> DataFrame:
    """What the given merges reported of each month."""
    if not merges:
        return spark.createDataFrame([], FLIGHT_SCHEMA)
    paths = [f"{folder}/flights/refresh={merge}/" + "/".join(
        f"{name}={'__HIVE_DEFAULT_PARTITION__' if part is None else part}" for name, part in zip(("year", "month"), month))
        for month, names in merges.items() for merge in names]
    return spark.read.schema(FLIGHT_SCHEMA).option("basePath", f"{folder}/flights").parquet(*paths).select(*FLIGHT_SCHEMA.names)


def _replaced(spark: SparkSession, folder: str, merges: list[str]) -> DataFrame:
    return spark.read.schema(FLIGHT_SCHEMA).parquet(*[f"{folder}/replaced/refresh={merge}" for merge in merges])


def _without_replaced(spark: SparkSession, reports: DataFrame, folder: str, merges: dict[Month, list[str]]) -> DataFrame:
    """The reports that none of the given merges replaced."""
    if not merges:
        return reports
    replaced = _replaced(spark, folder, sorted({merge for names in merges.values() for merge in names}))
    return _matching(reports, replaced, [*FLIGHT_IDENTITY, "source_file"], "left_anti")


def _matching(flights: DataFrame, others: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Flights with (``left_semi``) or without (``left_anti``) an equal in ``others``, nulls being equal."""
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns]
    return flights.alias("a").join(others.select(*columns).alias("b"), same, how)
