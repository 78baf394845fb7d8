"""Top-N rankings, global and per group.

Ties are never dropped silently: every ordering ends in a unique id, so the
result is deterministic and tied entries are kept in id order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order_by: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered from 1.

    ``orderBy().limit()`` plans as a take-ordered operator: every task keeps
    its best ``n`` rows and only those reach the final merge. The numbering
    window then runs over at most ``n`` rows.
    """
    best = df.orderBy(*order_by).limit(n)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))


def rank_all(df: DataFrame, order_by: list[Column], rank: str = "rank",
             within: list[str] | None = None) -> DataFrame:
    """Number every row in ``order_by`` order (no gaps), within each ``within`` group when given.

    Only for inputs bounded by a dimension (one row per airport or carrier):
    the numbering needs one ordered pass over all rows.
    """
    return df.withColumn(rank, F.row_number().over(Window.partitionBy(*within or []).orderBy(*order_by)))


def top_n_per_group(df: DataFrame, group: list[str], order_by: list[Column], n: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered from 1 within the group.

    Spark applies the limit before the shuffle as well (a group-limit
    operator), so a group never carries more than ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)
