"""Sorted, paged listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def page(df: DataFrame, order_by: list[Column], offset: int = 0, size: int | None = 50,
         position: str = "position") -> DataFrame:
    """Rows ``offset + 1 .. offset + size`` of ``df`` in ``order_by`` order.

    ``orderBy().offset().limit()`` plans as a take-ordered operator keeping
    ``offset + size`` rows per task, so the table is never sorted as a whole.
    With ``size=None`` every row from ``offset + 1`` on is listed: a
    range-partitioned global sort, numbered by partition counts and the row
    index within each partition, without gathering rows in one task.
    """
    if size is None:
        return _all_from(df, order_by, offset, position)
    rows = df.orderBy(*order_by).offset(offset).limit(size) if offset else \
        df.orderBy(*order_by).limit(size)
    numbered = rows.withColumn(position, F.row_number().over(Window.orderBy(*order_by)) + offset)
    return numbered.select(F.col(position).cast("bigint").alias(position), *df.columns)


def _all_from(df: DataFrame, order_by: list[Column], offset: int, position: str) -> DataFrame:
    part = F.spark_partition_id()
    ordered = df.orderBy(*order_by).withColumn("_part", part)
    # Position within a partition follows the sort; partitions follow the ranges.
    within = Window.partitionBy("_part").orderBy(*order_by)
    local = ordered.withColumn("_i", F.row_number().over(within))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running start of each partition is tiny.
    starts = sizes.withColumn("_start", F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    numbered = local.join(F.broadcast(starts.select("_part", "_start")), "_part") \
        .withColumn(position, F.coalesce(F.col("_start"), F.lit(0)) + F.col("_i"))
    return numbered.where(F.col(position) > offset).select(
        F.col(position).cast("bigint").alias(position), *df.columns)


def full_order(columns: list[str], leading: list[str]) -> list[Column]:
    """Ascending, nulls-first order on ``leading`` then every other column."""
    rest = [c for c in columns if c not in leading]
    return [F.col(c).asc_nulls_first() for c in [*leading, *rest]]
