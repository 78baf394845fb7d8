"""The airport master (versioned airports) and the carrier decode.

Both come as tables; :func:`read_airport_master` and :func:`read_carrier_decode`
read the raw CSV files of the same data (Excel quoting, a header line) into
those tables, with the file's line numbers for last-line-wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import integer_text
from tarmac.operators.maintenance import latest_per_key
from tarmac.sources.extracts import strip_carriage_return
from tarmac.sources.lines import read_numbered_lines
from tarmac.sources.tables import AIRPORT_SCHEMA, CARRIER_SCHEMA

# 0-based positions of the airport master file's fields; positions 15-23 hold
# coordinates, which no job uses. The file has 28 fields in all.
AIRPORT_FILE_POSITIONS = {
    "airport_seq_id": 0, "airport_id": 1, "airport_code": 2, "airport_name": 3,
    "airport_city_name": 4, "airport_wac": 5, "country_name": 6, "country_iso": 7,
    "state_name": 8, "state_code": 9, "state_fips": 10, "city_market_id": 11,
    "city_market_name": 12, "city_name_full": 13, "city_market_wac": 14,
    "start_date": 24, "thru_date": 25, "is_closed": 26, "is_latest": 27,
}
AIRPORT_FILE_FIELDS = 28
# The carrier decode file holds the carrier columns in table order, 13 fields.
CARRIER_FILE_POSITIONS = {f.name: i for i, f in enumerate(CARRIER_SCHEMA.fields) if f.name != "line_no"}
CARRIER_FILE_FIELDS = 13


def _typed(field: Column, kind: str) -> Column:
    if kind == "int":
        return integer_text(field)
    if kind == "date":
        return F.when(field.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(field, "yyyy-MM-dd"))
    if kind == "boolean":
        # A flag is false only for the text 0.
        return ~field.eqNullSafe(F.lit("0"))
    return field


def _read_master_file(spark: SparkSession, path: str, schema, positions: dict, width: int,
                      key: str) -> DataFrame:
    lines = read_numbered_lines(spark, path)
    ddl = ", ".join(f"f{i} STRING" for i in range(width))
    rows = lines.select("line_no", F.from_csv(strip_carriage_return(F.col("line")), ddl, {"escape": '"'}).alias("r"))
    kinds = {f.name: f.dataType.typeName() for f in schema.fields}
    kinds = {n: ("int" if k == "integer" else k) for n, k in kinds.items()}
    typed = rows.select(*[_typed(F.col(f"r.f{positions[name]}"), kinds[name]).alias(name)
                          for name in positions], "line_no")
    # The header and any line without a numeric key are not records.
    return typed.where(F.col(key).isNotNull()).select(*[f.name for f in schema.fields])


def read_airport_master(spark: SparkSession, path: str) -> DataFrame:
    """Airport master lines from the raw CSV file(s) under ``path``, as the airports table."""
    return _read_master_file(spark, path, AIRPORT_SCHEMA, AIRPORT_FILE_POSITIONS,
                             AIRPORT_FILE_FIELDS, "airport_seq_id")


def read_carrier_decode(spark: SparkSession, path: str) -> DataFrame:
    """Carrier decode lines from the raw CSV file(s) under ``path``, as the carriers table."""
    return _read_master_file(spark, path, CARRIER_SCHEMA, CARRIER_FILE_POSITIONS,
                             CARRIER_FILE_FIELDS, "airline_id")


def airport_versions(airports: DataFrame) -> DataFrame:
    """One row per ``airport_seq_id``: its line with the highest ``line_no``."""
    return latest_per_key(airports, "airport_seq_id").drop("line_no")


def latest_airports(versions: DataFrame) -> DataFrame:
    """Each airport's current version: ``is_latest`` true, highest seq id if several."""
    others = [c for c in versions.columns if c != "airport_id"]
    packed = F.struct(*[F.col(c) for c in others])
    return (versions.where(F.col("is_latest") == F.lit(True))
            .groupBy("airport_id")
            .agg(F.max_by(packed, F.col("airport_seq_id")).alias("_v"))
            .select("airport_id", *[F.col("_v")[c].alias(c) for c in others]))


def carrier_decode(carriers: DataFrame, keep: str = "last") -> DataFrame:
    """The carrier decode by airline.

    ``keep="last"``: one row per ``airline_id``, its last line whatever the
    validity dates. ``keep="all"``: every distinct line of the history, in
    file order within each airline (``line_no`` kept).
    """
    if keep == "last":
        return latest_per_key(carriers, "airline_id").drop("line_no")
    if keep == "all":
        return carriers.dropDuplicates(["line_no"])
    raise ValueError(f"keep must be 'last' or 'all', not {keep!r}")


def codes_matching(versions: DataFrame, code: str) -> DataFrame:
    """``airport_id, airport_code`` of current versions whose code equals ``code``.

    The code is trimmed and compared without regard to case; one code may
    belong to several airports.
    """
    wanted = code.strip().upper()
    return (versions.where((F.col("is_latest") == F.lit(True))
                           & (F.upper(F.col("airport_code")) == F.lit(wanted)))
            .select("airport_id", "airport_code").distinct())
