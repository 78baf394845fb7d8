"""Weighted rendezvous hashing: spread records over shards by their key alone.

Every shard draws a pseudo-random score for a key, ``-weight / ln(u)`` with
``u`` hashed from key and shard, and the highest score takes the record. A
shard receives records in proportion to its weight. When a shard is added, the
other scores stay as they are, so records only ever move into the new shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import documents, new_folder, stored

#: Bytes counted for a record besides its text.
RECORD_OVERHEAD = 16


def _score(key: Column, shard: int, weight: float) -> Column:
    """The (score, shard) pair a shard offers for a key; on a tie the lower shard wins."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    u = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
    return F.struct((F.lit(-float(weight)) / F.log(u)).alias("score"), F.lit(-shard).alias("shard"))


def assign_shards(df: DataFrame, key: str, weights: Sequence[float], *,
                  column: str = "shard", grown_column: str | None = None,
                  grown_weight: float = 1.0) -> DataFrame:
    """Add ``column``, the shard (0 to ``len(weights) - 1``) of each record's ``key``.

    With ``grown_column``, also add the shard the record has once one more shard
    of ``grown_weight`` exists. Equal keys always share a shard; a null key
    counts as one key of its own. Existing columns of these names are replaced.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")
    text_key = F.col(f"`{key}`").cast("string")
    scores = [_score(text_key, i, w) for i, w in enumerate(weights)]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    columns = {column: -best["shard"]}
    if grown_column:
        grown = F.greatest(best, _score(text_key, len(weights), grown_weight))
        columns[grown_column] = -grown["shard"]
    return df.withColumns(columns)


def with_slots(df: DataFrame, folder: str, *, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``, each record's place in its shard: 0, 1, 2 ... without gaps.

    Records are numbered within (shard, input split) and shifted by the rows of
    the earlier splits, so no group is larger than a split whatever the keys are.
    ``df`` should hold narrow columns only; it is written to ``folder`` once,
    which fixes the numbering for every later read.
    """
    placed = stored(df.withColumns({"_split": F.spark_partition_id(),
                                    "_order": F.monotonically_increasing_id()}), folder, "placed")
    earlier = Window.partitionBy(shard).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    base = (placed.groupBy(shard, "_split").agg(F.count(F.lit(1)).alias("_rows"))
            .select(shard, "_split", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_base")))
    within = F.row_number().over(Window.partitionBy(shard, "_split").orderBy("_order"))
    return (placed.withColumn("_place", within).join(base, [shard, "_split"])
            .withColumn(slot, F.col("_base") + F.col("_place") - 1)
            .drop("_split", "_order", "_place", "_base"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard, its slot there, and its shard if there were one more.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. ``size`` is
    the text's UTF-8 bytes plus 16 (a null text has none); ``text_crc32`` of a null
    text is that of the empty one. Only ``doc_id`` and the number of shards decide
    (``law`` is ``key``), so all rows of a repeated ``doc_id`` share a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    assigned = assign_shards(rows, "doc_id", [1.0] * shards, grown_column="grown_shard")
    return with_slots(assigned, new_folder(spark, "sharded_documents")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
