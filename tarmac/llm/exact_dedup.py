"""Exact deduplication with a cuckoo-filter index over text digests.

The index is split into buckets by digest. A bucket holds a cuckoo filter of
short fingerprints and the live digests themselves with the document kept for
each. A digest that misses the filter is new and is stored without a lookup; a
hit may be a false alarm, so it is verified against the stored digests. When a
filter overflows, a larger one is built from the stored digests. Digests can be
taken out again, after which their text counts as new.

An index is a DataFrame with one row per bucket, so it is stored, read back and
updated like any table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import documents, new_folder, stored

#: Digests planned for one bucket when an index is created.
BUCKET_DIGESTS = 40_000

INDEX_SCHEMA = ("bucket int, slots binary, digests array<binary>, keep_ids array<bigint>, "
                "keep_rows array<bigint>, copies array<bigint>")
_LAST = 2 ** 63 - 1  # orders a null doc_id behind every other


class CuckooFilter:
    """Fingerprints of 16 bits in buckets of four slots, two buckets open to each key."""

    SLOTS = 4
    MAX_KICKS = 200

    def __init__(self, capacity: int, slots: bytes | None = None):
        if slots is None:
            buckets = 1 << max(2, int(np.ceil(np.log2(max(capacity, 1) / (0.85 * self.SLOTS)))))
            self.slots = [0] * (buckets * self.SLOTS)
        else:
            self.slots = np.frombuffer(slots, np.uint16).tolist()
        self.mask = len(self.slots) // self.SLOTS - 1

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = key >> 48 or 1
        first = key & self.mask
        return mark, first, first ^ (mark * 0x5BD1E995 & self.mask)

    def _find(self, mark: int, bucket: int) -> int:
        at = bucket * self.SLOTS
        group = self.slots[at:at + self.SLOTS]
        return at + group.index(mark) if mark in group else -1

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return self._find(mark, first) >= 0 or self._find(mark, second) >= 0

    def add(self, key: int) -> bool:
        """Insert a key; False if no slot could be freed, after which the filter must be rebuilt."""
        mark, bucket, other = self._places(key)
        for b in (bucket, other):
            free = self._find(0, b)
            if free >= 0:
                self.slots[free] = mark
                return True
        for kick in range(self.MAX_KICKS):
            at = bucket * self.SLOTS + kick % self.SLOTS
            mark, self.slots[at] = self.slots[at], mark
            bucket ^= mark * 0x5BD1E995 & self.mask
            free = self._find(0, bucket)
            if free >= 0:
                self.slots[free] = mark
                return True
        return False

    def remove(self, key: int) -> None:
        """Take out a key that was inserted before."""
        mark, first, second = self._places(key)
        at = max(self._find(mark, first), self._find(mark, second))
        if at >= 0:
            self.slots[at] = 0

    def to_bytes(self) -> bytes:
        return np.array(self.slots, np.uint16).tobytes()


class BucketIndex:
    """The live digests of one bucket: digest -> (kept doc_id, its row, number of copies)."""

    def __init__(self, slots: bytes | None = None, entries: dict | None = None):
        self.entries: dict[bytes, tuple[int, int, int]] = entries or {}
        self.filter = CuckooFilter(len(self.entries) + 64, slots)

    @staticmethod
    def _key(digest: bytes) -> int:
        return int.from_bytes(digest[8:16], "little")

    def insert(self, digest: bytes, doc_id: int, row: int, copies: int) -> None:
        key = self._key(digest)
        held = self.entries.get(digest) if key in self.filter else None
        if held is None:
            self.entries[digest] = (doc_id, row, copies)
            if not self.filter.add(key):
                self._grow()
        else:
            self.entries[digest] = (*min(held[:2], (doc_id, row)), held[2] + copies)

    def delete(self, digest: bytes) -> None:
        key = self._key(digest)
        if key in self.filter and self.entries.pop(digest, None):
            self.filter.remove(key)

    def _grow(self) -> None:
        capacity = len(self.filter.slots)
        while True:
            capacity *= 2
            self.filter = CuckooFilter(capacity)
            if all(self.filter.add(self._key(d)) for d in self.entries):
                return


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text with every run of ASCII white space made one space.

    A null text counts as empty.
    """
    # Runs that are one plain space already are left alone.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ").cast("binary"), 256))


def new_index(spark: SparkSession) -> DataFrame:
    """An index without digests."""
    return spark.createDataFrame([], INDEX_SCHEMA)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest and batch, so that copies are counted before they are shuffled."""
    for batch in batches:
        rows = pa.Table.from_batches([batch]).to_pandas()
        rows = rows.sort_values(["doc_id", "row"], kind="stable")
        out = rows.groupby(["bucket", "digest"], sort=False).agg(
            doc_id=("doc_id", "first"), row=("row", "first"), copies=("row", "size")).reset_index()
        yield pa.RecordBatch.from_pandas(out, preserve_index=False)


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(buckets)).cast("int")


def insert(index: DataFrame, rows: DataFrame, buckets: int) -> DataFrame:
    """The index after inserting ``rows`` (``digest, doc_id, row``).

    ``buckets`` is fixed for the life of an index. Of equal digests the smallest
    ``(doc_id, row)`` is kept, a null ``doc_id`` coming last.
    """
    new = (rows.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest",
                       F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), "row")
           .mapInArrow(_combine, "bucket int, digest binary, doc_id long, row long, copies long"))
    return _update(index, new, BucketIndex.insert, ["digest", "doc_id", "row", "copies"])


def delete(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """The index after deleting every ``digest`` in ``digests``; unknown ones change nothing."""
    gone = digests.select(_bucket(F.col("digest"), buckets).alias("bucket"), "digest").distinct()
    return _update(index, gone, BucketIndex.delete, ["digest"])


def _update(index: DataFrame, changes: DataFrame, apply, columns: list[str]) -> DataFrame:
    def merge(key, held: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        bucket = BucketIndex()
        for r in held.itertuples():
            entries = {bytes(d): e for d, *e in zip(r.digests, r.keep_ids, r.keep_rows, r.copies)}
            bucket = BucketIndex(r.slots, {d: tuple(map(int, e)) for d, e in entries.items()})
        for change in zip(*(new[c].tolist() for c in columns)):
            apply(bucket, *change)
        ids, rows, copies = zip(*bucket.entries.values()) if bucket.entries else ((), (), ())
        return pd.DataFrame({"bucket": [key[0]], "slots": [bucket.filter.to_bytes()],
                             "digests": [list(bucket.entries)], "keep_ids": [list(ids)],
                             "keep_rows": [list(rows)], "copies": [list(copies)]})

    return (index.groupBy("bucket").cogroup(changes.groupBy("bucket"))
            .applyInPandas(merge, INDEX_SCHEMA))


def entries(index: DataFrame) -> DataFrame:
    """The live digests: ``digest, keep_id, keep_row, copies``."""
    return (index.select(F.inline(F.arrays_zip("digests", "keep_ids", "keep_rows", "copies")))
            .toDF("digest", "keep_id", "keep_row", "copies")
            .withColumn("keep_id", F.nullif("keep_id", F.lit(_LAST))))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays among the documents of equal text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal if
    they are after making each run of white space one space; a null text equals
    an empty one. Exactly one row of a group stays, also if its ``doc_id`` repeats.
    """
    folder = new_folder(spark, "exact_copies")
    digests = stored(documents(spark, data_dir).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest")),
        folder, "digests")
    buckets = max(1, -(-digests.count() // BUCKET_DIGESTS))
    index = stored(insert(new_index(spark), digests, buckets), folder, "index")
    copied = entries(index).where("copies > 1")  # all other documents stand for themselves
    return digests.join(copied, "digest", "left").select(
        "doc_id", F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
