"""Reference data: code-file lookups, the airport master and the carrier decode."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.lookups import with_airport_codes
from tarmac.operators.maintenance import delete_by_keys, upsert
from tarmac.session import run_dir
from tarmac.sources import codes, store
from tarmac.sources.master import (
    airport_versions, carrier_decode, latest_airports, read_airport_master, read_carrier_decode,
)
from tarmac.sources.tables import AIRPORT_SCHEMA, flights as read_flights, read_table

AIRPORT_TABLE_COLUMNS = [f.name for f in AIRPORT_SCHEMA.fields if f.name != "line_no"]


def airline_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline id to name and abbreviation, from the airline code file."""
    return codes.airline_lookup(read_table(spark, data_dir, "airline_codes"))


def airport_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport id to name and location, from the airport code file."""
    return codes.airport_lookup(read_table(spark, data_dir, "airport_codes"))


def world_area_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """World area code to description."""
    return codes.world_area_lookup(read_table(spark, data_dir, "world_areas"))


def unique_carrier_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique carrier code to description."""
    return codes.unique_carrier_lookup(read_table(spark, data_dir, "unique_carrier_codes"))


def code_file_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """All four lookups from the plain CSV code files in ``folder``: ``kind, code, name, detail``.

    ``detail`` is an airline's abbreviation or an airport's location.
    """
    raw = {table: codes.read_code_file(spark, f"{folder}/{name}") for table, name in codes.CODE_FILES.items()}
    none = F.lit(None).cast("string")
    parts = [("airline", codes.airline_lookup(raw["airline_codes"]), "name", F.col("abbreviation")),
             ("airport", codes.airport_lookup(raw["airport_codes"]), "name", F.col("location")),
             ("world_area", codes.world_area_lookup(raw["world_areas"]), "description", none),
             ("unique_carrier", codes.unique_carrier_lookup(raw["unique_carrier_codes"]), "description", none)]
    return reduce(DataFrame.unionByName, [
        lookup.select(F.lit(kind).alias("kind"), F.col("code").cast("string").alias("code"), F.col(name).alias("name"),
                      detail.alias("detail")) for kind, lookup, name, detail in parts])


def zipped_code_lookups(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """The airline and airport lookups from the zip archives in ``folder``: ``kind, code, name, detail``."""
    airlines, airports = (codes.read_zipped_code_file(spark, folder, codes.CODE_FILES[table], pattern)
                          for table in ("airline_codes", "airport_codes"))
    return (codes.airline_lookup(airlines).select(F.lit("airline").alias("kind"), "code", "name",
                                                  F.col("abbreviation").alias("detail"))
            .unionByName(codes.airport_lookup(airports).select(F.lit("airport").alias("kind"), "code", "name",
                                                               F.col("location").alias("detail"))))


def airline_search(spark: SparkSession, data_dir: str, abbreviation: str | None = None,
                   name: str | None = None) -> DataFrame:
    """Airlines whose abbreviation or name equals the given text (no terms: no rows)."""
    lookup = codes.airline_lookup(read_table(spark, data_dir, "airline_codes"))
    return codes.search_airlines(lookup, abbreviation, name)


def airport_search(spark: SparkSession, data_dir: str, location: str | None = None,
                   name: str | None = None) -> DataFrame:
    """Airports whose location or name equals the given text (no terms: no rows)."""
    lookup = codes.airport_lookup(read_table(spark, data_dir, "airport_codes"))
    return codes.search_airports(lookup, location, name)


def load_airport_table(spark: SparkSession, master_lines: DataFrame, path: str,
                       current: DataFrame | None = None) -> DataFrame:
    """Upsert airport master lines into the keyed table and write the new snapshot.

    A later line for the same ``airport_seq_id`` replaces an earlier one;
    applying a line again leaves the table unchanged.
    """
    if current is None:
        current = spark.createDataFrame([], AIRPORT_SCHEMA)
    snapshot = upsert(current, master_lines, "airport_seq_id", "line_no")
    store.write_table(snapshot, path)
    return spark.read.parquet(path)


def airport_master_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed airport table built from the master file, one row per version."""
    path = run_dir(spark, "airport_table") + "/snapshot"
    table = load_airport_table(spark, read_table(spark, data_dir, "airports"), path)
    return table.select(*AIRPORT_TABLE_COLUMNS)


def load_airport_master_file(spark: SparkSession, path: str) -> DataFrame:
    """The keyed airport table loaded from the raw airport master CSV file(s) under ``path``."""
    table = run_dir(spark, "airport_table") + "/snapshot"
    return load_airport_table(spark, read_airport_master(spark, path), table).select(
        *AIRPORT_TABLE_COLUMNS)


def load_carrier_decode_file(spark: SparkSession, path: str) -> DataFrame:
    """The keyed carrier table loaded from the raw carrier decode CSV file(s) under ``path``."""
    table = run_dir(spark, "carrier_table") + "/snapshot"
    store.write_table(carrier_decode(read_carrier_decode(spark, path)), table)
    return spark.read.parquet(table)


def carrier_decode_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed carrier table: one row per airline, its last decode line."""
    path = run_dir(spark, "carrier_table") + "/snapshot"
    store.write_table(carrier_decode(read_table(spark, data_dir, "carriers")), path)
    return spark.read.parquet(path)


def closed_airport_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new airport table snapshot without the airports whose current version is closed."""
    versions = airport_versions(read_table(spark, data_dir, "airports"))
    closed = latest_airports(versions).where(F.col("is_closed") == F.lit(True)).select("airport_id")
    kept = delete_by_keys(versions, closed, "airport_id")
    path = run_dir(spark, "airport_table") + "/snapshot"
    store.write_table(kept, path)
    return spark.read.parquet(path).select(
        "airport_seq_id", "airport_id", "airport_code", "is_latest", "is_closed")


def airport_code_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with the current three-letter codes of its two airports."""
    current = latest_airports(airport_versions(read_table(spark, data_dir, "airports")))
    return with_airport_codes(read_flights(spark, data_dir), current)


def airport_world_area_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's current code and world area with the area's name."""
    current = latest_airports(airport_versions(read_table(spark, data_dir, "airports")))
    areas = codes.world_area_lookup(read_table(spark, data_dir, "world_areas")).select(
        F.col("code").alias("airport_wac"), F.col("description").alias("world_area"))
    return current.join(areas, on="airport_wac", how="left").select(
        "airport_id", "airport_code", "airport_wac", "world_area")
