"""The named jobs. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame.

``data_dir`` is a folder holding one Parquet table per name (``flights``,
``flight_csv_lines``, ``airports``, ``carriers``, ``airline_codes``,
``airport_codes``, ``world_areas``, ``unique_carrier_codes``). Jobs that store
results write them under the session's shared folder (``spark.checkpoint.dir``)
in a new folder per run and return what they wrote, read back.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over views named like the tables."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
