"""Code files: airline and airport names, world areas and unique carriers.

Each raw file has ``code``, ``description`` and ``line_no``; a later line for
the same code replaces an earlier one. Codes and descriptions are trimmed of
spaces and tabs. Descriptions of the airline file read ``Name: ABBREVIATION``
and of the airport file ``City, ST: Airport name``; only the first two
colon-separated parts count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import description_part, integer_text, trim_blank
from tarmac.operators.maintenance import latest_per_key
from tarmac.sources.zipped import read_zipped_csv

# The airport file names its catch-all code without a colon.
UNKNOWN_AIRPORT_CODE = 99999
UNKNOWN_AIRPORT_NAME = "Unknown Point"


#: The published code files, by the table that each holds.
CODE_FILES = {
    "airline_codes": "L_AIRLINE_ID.csv",
    "airport_codes": "L_AIRPORT_ID.csv",
    "world_areas": "L_WORLD_AREA_CODES.csv",
    "unique_carrier_codes": "L_UNIQUE_CARRIERS.csv",
}
RAW_COLUMNS = "code string, description string"


def read_code_file(spark: SparkSession, path: str) -> DataFrame:
    """``code, description, line_no`` of a plain CSV code file, or of a folder of its parts.

    The first line of each file is a header. Fields come through unchanged: quoted line breaks stay,
    and empty text doesn't become null. ``line_no`` orders the lines; parts follow by name.
    """
    rows = spark.read.schema(RAW_COLUMNS).csv(
        path, header=True, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue="\0", emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    part = F.col("_metadata.file_path")
    return rows.select("code", "description", F.struct(
        F.length(part).alias("length"), part.alias("part"), F.monotonically_increasing_id().alias("row")).alias("line_no"))


def read_zipped_code_file(spark: SparkSession, path: str, member: str, pattern: str = "*.zip") -> DataFrame:
    """``code, description, line_no`` of a code file spread over zip archives, whose lines follow by archive name."""
    rows = read_zipped_csv(spark, path, member, RAW_COLUMNS, pattern=pattern)
    return rows.select("code", "description", F.struct("archive", "record_no").alias("line_no"))


def _integer_coded(raw: DataFrame) -> DataFrame:
    keyed = (raw.select(integer_text("code", trim=True).alias("code"), "description", "line_no")
             .where(F.col("code").isNotNull()))
    return latest_per_key(keyed, "code")


def airline_lookup(raw: DataFrame) -> DataFrame:
    """``code int, name, abbreviation``; abbreviation null without a colon."""
    latest = _integer_coded(raw)
    return latest.select(
        "code",
        description_part("description", 0).alias("name"),
        description_part("description", 1).alias("abbreviation"),
    )


def airport_lookup(raw: DataFrame) -> DataFrame:
    """``code int, name, location``.

    Without a colon the description is the location and the name is null,
    except for the catch-all code, named ``Unknown Point`` with no location.
    """
    latest = _integer_coded(raw)
    has_colon = F.instr("description", ":") > 0
    unknown = ~has_colon & (F.col("code") == UNKNOWN_AIRPORT_CODE)
    return latest.select(
        "code",
        F.when(unknown, F.lit(UNKNOWN_AIRPORT_NAME))
         .otherwise(description_part("description", 1)).alias("name"),
        F.when(unknown, F.lit(None).cast("string"))
         .otherwise(description_part("description", 0)).alias("location"),
    )


def world_area_lookup(raw: DataFrame) -> DataFrame:
    """``code int, description``; commas and quotes inside are kept."""
    latest = _integer_coded(raw)
    return latest.select("code", trim_blank("description").alias("description"))


def unique_carrier_lookup(raw: DataFrame) -> DataFrame:
    """``code string, description``; codes are case-sensitive, empty codes dropped."""
    keyed = (raw.select(trim_blank("code").alias("code"), "description", "line_no")
             .where(F.col("code") != ""))
    latest = latest_per_key(keyed, "code")
    return latest.select("code", trim_blank("description").alias("description"))


def airline_names(raw: DataFrame) -> DataFrame:
    """``airline_id, airline_name`` for reports: the text before the first colon."""
    return airline_lookup(raw).select(F.col("code").alias("airline_id"),
                                      F.col("name").alias("airline_name"))


def airport_names(raw: DataFrame) -> DataFrame:
    """``airport_id, airport_name`` for reports: the text after the first colon."""
    return airport_lookup(raw).select(F.col("code").alias("airport_id"),
                                      F.col("name").alias("airport_name"))


def search_airlines(lookup: DataFrame, abbreviation: str | None = None,
                    name: str | None = None) -> DataFrame:
    """Lookup rows matching the abbreviation or the name exactly."""
    cond = F.lit(False)
    if abbreviation is not None:
        cond = cond | (F.col("abbreviation") == F.lit(abbreviation))
    if name is not None:
        cond = cond | (F.col("name") == F.lit(name))
    return lookup.where(cond)


def search_airports(lookup: DataFrame, location: str | None = None,
                    name: str | None = None) -> DataFrame:
    """Lookup rows matching the location or the name exactly; several may match."""
    cond = F.lit(False)
    if location is not None:
        cond = cond | (F.col("location") == F.lit(location))
    if name is not None:
        cond = cond | (F.col("name") == F.lit(name))
    return lookup.where(cond)
