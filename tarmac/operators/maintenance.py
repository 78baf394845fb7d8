"""Keyed-table maintenance: last-line-wins, upsert and delete by key.

Plain Parquet tables cannot be updated in place, so every operation returns
a new snapshot that the caller writes to a new location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str] | str, order_by: str = "line_no") -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    Expressed as a ``max_by`` aggregate over a struct of the row, so Spark
    reduces each key map-side before the shuffle; a key holding a large share
    of the rows never gathers them in one task. Rows tied on ``order_by``
    must be copies of each other (true of file line numbers).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, F.col(order_by)).alias("_row"))
            .select(*keys, *[F.col("_row")[c].alias(c) for c in others]))


def upsert(table: DataFrame, changes: DataFrame, keys: list[str] | str,
           order_by: str = "line_no") -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` in the table and the changes together.

    An older change never replaces a newer row, so changes may be applied again in any order.
    """
    return latest_per_key(table.unionByName(changes.select(*table.columns)), keys, order_by).select(*table.columns)


def find_by_keys(table: DataFrame, keys_df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Rows of ``table`` whose key appears in ``keys_df``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return table.join(keys_df.select(*keys), on=keys, how="left_semi")


def delete_by_keys(table: DataFrame, keys_df: DataFrame, keys: list[str] | str) -> DataFrame:
    """Rows of ``table`` whose key does not appear in ``keys_df``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return table.join(keys_df.select(*keys), on=keys, how="left_anti")
