"""Access to the stored tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
)

# Typed flight columns in table order (the extract's 20 fields plus the file).
FLIGHT_SCHEMA = StructType([
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day_of_month", IntegerType()),
    StructField("day_of_week", IntegerType()),
    StructField("flight_date", DateType()),
    StructField("airline_id", IntegerType()),
    StructField("tail_number", StringType()),
    StructField("flight_number", StringType()),
    StructField("origin_airport_id", IntegerType()),
    StructField("origin_airport_seq_id", IntegerType()),
    StructField("origin_city_market_id", IntegerType()),
    StructField("dest_airport_id", IntegerType()),
    StructField("dest_airport_seq_id", IntegerType()),
    StructField("dest_city_market_id", IntegerType()),
    StructField("crs_dep_time", StringType()),
    StructField("dep_delay", LongType()),
    StructField("crs_arr_time", StringType()),
    StructField("arr_delay", LongType()),
    StructField("cancelled", BooleanType()),
    StructField("diverted", BooleanType()),
    StructField("source_file", StringType()),
])
FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]
# The twenty fields of an extract line, in order.
EXTRACT_FIELDS = FLIGHT_COLUMNS[:20]

EXTRACT_LINE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

CODE_FILE_SCHEMA = StructType([
    StructField("code", StringType()),
    StructField("description", StringType()),
    StructField("line_no", LongType()),
])

AIRPORT_SCHEMA = StructType([
    StructField("airport_seq_id", IntegerType()),
    StructField("airport_id", IntegerType()),
    StructField("airport_code", StringType()),
    StructField("airport_name", StringType()),
    StructField("airport_city_name", StringType()),
    StructField("airport_wac", IntegerType()),
    StructField("country_name", StringType()),
    StructField("country_iso", StringType()),
    StructField("state_name", StringType()),
    StructField("state_code", StringType()),
    StructField("state_fips", IntegerType()),
    StructField("city_market_id", IntegerType()),
    StructField("city_market_name", StringType()),
    StructField("city_name_full", StringType()),
    StructField("city_market_wac", IntegerType()),
    StructField("start_date", DateType()),
    StructField("thru_date", DateType()),
    StructField("is_closed", BooleanType()),
    StructField("is_latest", BooleanType()),
    StructField("line_no", LongType()),
])

CARRIER_SCHEMA = StructType([
    StructField("airline_id", IntegerType()),
    StructField("carrier", StringType()),
    StructField("carrier_entity", StringType()),
    StructField("carrier_name", StringType()),
    StructField("unique_carrier_code", StringType()),
    StructField("unique_carrier_entity", StringType()),
    StructField("unique_carrier_name", StringType()),
    StructField("wac", IntegerType()),
    StructField("carrier_group", IntegerType()),
    StructField("carrier_group_new", IntegerType()),
    StructField("region", StringType()),
    StructField("start_date", DateType()),
    StructField("stop_date", DateType()),
    StructField("line_no", LongType()),
])

SCHEMAS = {
    "flights": FLIGHT_SCHEMA,
    "flight_csv_lines": EXTRACT_LINE_SCHEMA,
    "airports": AIRPORT_SCHEMA,
    "carriers": CARRIER_SCHEMA,
    "airline_codes": CODE_FILE_SCHEMA,
    "airport_codes": CODE_FILE_SCHEMA,
    "world_areas": CODE_FILE_SCHEMA,
    "unique_carrier_codes": CODE_FILE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights")
