"""Remove repeated passages: every byte inside a 100-byte string that occurs earlier.

Equal strings must meet in one task. Each 100-byte window is sent to the place named
by its anchor, the 32-byte piece with the smallest hash in it: equal windows have
equal anchors, and neighbouring windows mostly share theirs, so they travel together
as one slice of text. Only anchors that occur more than once matter. In each task a
suffix array over the slices, built by two-stage sorting, brings equal windows next
to each other, and adjacent common prefixes of 100 bytes show the repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import discard, documents, new_folder, stored
from tarmac.llm.suffix_array import DEPTH, share_prefix, sort_suffixes
from tarmac.llm.words import _BYTE_VALUE, mix, text_blocks

LENGTH = 100
_PIECE = 32
#: Anchors with more slices than this are split by the content of each window.
HOT_ANCHOR = 500_000
#: Bytes of slices sorted at a time.
_SORT_BYTES = 3_000_000
_PLACE = np.uint64((1 << 24) - 1)


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window start the place of its anchor, and the hash of the piece at every place."""
    windows = len(data) - LENGTH + 1
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    piece, factor, size = _BYTE_VALUE[data], 0x9E3779B97F4A7C15, 1
    while size < _PIECE:
        piece = piece[:-size] * np.uint64(factor) + piece[size:]
        factor, size = factor * factor % 2 ** 64, 2 * size
    piece = mix(piece)
    low = (piece & ~_PLACE) | np.arange(len(piece), dtype=np.uint64) & _PLACE  # ties go to the left
    span, size = LENGTH - _PIECE + 1, 1
    while 2 * size <= span:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    low = np.minimum(low[:windows], low[span - size:span - size + windows])
    start = np.arange(windows)
    return start + ((low & _PLACE).astype(np.int64) - start) % (1 << 24), piece


def _windows(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text: ``row, bytes, first window of each slice, its number of windows, anchor hash``."""
    for first, data, offsets in text_blocks(column, 400_000):
        anchor, piece = anchors(data)
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            mine = anchor[a:max(a, b - LENGTH + 1)]
            if len(mine):
                begin = np.flatnonzero(np.append(True, mine[1:] != mine[:-1]))
                yield first + i, data[a:b], begin, np.diff(np.append(begin, len(mine))), piece[mine[begin]]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, begins, marks = [], [], []
        for row, _, begin, _, mark in _windows(batch.column("text")):
            rows.append(np.full(len(begin), row))
            begins.append(begin.astype(np.int32))
            marks.append(mark)
        if rows:
            row = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(row), batch.column("tie").take(row), pa.array(np.concatenate(begins)),
                 pa.array(np.concatenate(marks).view(np.int64))], names=["doc", "tie", "begin", "anchor"])


_SLICE = "anchor long, doc long, tie long, begin int, windows int, body binary"


def _slices(hot: np.ndarray):
    """Cut out the slices that begin at given places.

    Of equal slices in a batch only the first by (doc, tie, begin) keeps its body;
    the others are known to repeat it.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            docs, ties = batch.column("doc").to_pylist(), batch.column("tie").to_pylist()
            wanted = batch.column("begins").to_pylist()
            for row, data, begin, windows, mark in _windows(batch.column("text")):
                body = data.tobytes()
                at = np.flatnonzero(np.isin(begin, wanted[row]))
                for b, n, m, split in zip(begin[at].tolist(), windows[at].tolist(), mark[at].view(np.int64).tolist(),
                                          np.isin(mark[at], hot).tolist()):
                    if split:
                        for w in range(b, b + n):
                            piece = body[w:w + LENGTH]
                            key = int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest(), "little", signed=True)
                            out.append((key, docs[row], ties[row], w, 1, piece))
                    else:
                        out.append((m, docs[row], ties[row], b, n, body[b:b + n + LENGTH - 1]))
            rows = pd.DataFrame(out, columns=["anchor", "doc", "tie", "begin", "windows", "body"])
            rows = rows.sort_values(["doc", "tie", "begin"], kind="stable")
            rows.loc[rows.duplicated(["anchor", "body"]), "body"] = None
            yield pa.RecordBatch.from_pandas(rows, preserve_index=False, schema=pa.schema(
                [("anchor", pa.int64()), ("doc", pa.int64()), ("tie", pa.int64()), ("begin", pa.int32()),
                 ("windows", pa.int32()), ("body", pa.binary())]))
    return cut


def repeated_windows(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of windows in some slices that also occur earlier: ``doc, tie, begin, end`` in bytes."""
    rows = rows.sort_values(["doc", "tie", "begin"])
    copy = rows.duplicated(["anchor", "body"])  # whole slices seen before needn't be sorted
    copies, rows = rows.loc[copy, ["doc", "tie", "begin", "windows"]].astype("int64"), rows[~copy]
    copies["end"] = copies["begin"] + copies.pop("windows") + LENGTH - 1
    sizes = rows["body"].str.len().to_numpy(np.int64)
    base = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    text = np.frombuffer(b"".join(b + bytes(DEPTH) for b in rows["body"]), np.uint8)
    counts = rows["windows"].to_numpy(np.int64)
    row = np.repeat(np.arange(len(rows)), counts)
    wanted = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + base[row]
    order, keys = sort_suffixes(text, wanted)
    # Slices are in document order, so the earliest window of a class has the lowest place.
    first = np.flatnonzero(np.append(True, ~share_prefix(order, keys, LENGTH)))
    earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(order))))
    repeats = np.sort(order[order != earliest])
    row = np.searchsorted(base, repeats, "right") - 1
    at = repeats - base[row] + rows["begin"].to_numpy(np.int64)[row]
    new = np.flatnonzero(np.append(True, (np.diff(repeats) != 1) | (np.diff(row) != 0))[:len(repeats)])
    last = np.append(new[1:], len(repeats)) - 1 if len(new) else new
    found = pd.DataFrame({"doc": rows["doc"].to_numpy()[row[new]], "tie": rows["tie"].to_numpy()[row[new]],
                          "begin": at[new], "end": at[last] + LENGTH})
    return pd.concat([found, copies])


def _find_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sort slices that come ordered by anchor, never parting those of one anchor."""
    held = pd.DataFrame()
    for batch in batches:
        held = pd.concat([held, batch]) if len(held) else batch
        if held["body"].str.len().sum() > _SORT_BYTES:
            open_anchor = held["anchor"].to_numpy() == held["anchor"].iloc[-1]
            if not open_anchor.all():
                yield repeated_windows(held[~open_anchor])
                held = held[open_anchor]
    if len(held):
        yield repeated_windows(held)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc, tie, text, spans in zip(batch["doc"], batch["tie"], batch["text"], batch["spans"]):
            data, kept, at, removed, runs = text.encode(), hashlib.sha256(), 0, 0, 0
            end = -1
            for begin, stop in sorted((s["begin"], s["end"]) for s in spans):
                if begin > end:
                    kept.update(data[max(end, 0):begin])
                    runs, end = runs + 1, begin
                removed += max(0, stop - end)
                end = max(end, stop)
            kept.update(data[max(end, 0):])
            out.append((doc, tie, removed, runs, kept.hexdigest()))
        yield pd.DataFrame(out, columns=["doc", "tie", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(df: DataFrame, folder: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """What is left of each text without the bytes of repeated 100-byte strings.

    Returns ``key, n_bytes, n_removed, n_spans, kept_sha256``. Earlier means a smaller key, or
    the same text and an earlier start; strings are judged on the input. Keys are integers, a
    null key comes first, and texts with the same key are ordered by a hash. Rows
    with the same key and text are one document. A null text is empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63)).alias("doc"), F.xxhash64(body).alias("tie"),
                     body.alias("text"))
    texts = stored(rows.select("doc", "tie", F.octet_length("text").cast("long").alias("n_bytes"),
                               F.sha2(F.col("text").cast("binary"), 256).alias("sha256")), folder, "texts")
    # A whole copy of an earlier text is removed whole; its windows needn't be looked at.
    first = texts.where(f"n_bytes >= {LENGTH}").groupBy("tie", "sha256").agg(F.min("doc").alias("first"), F.count(F.lit(1)).alias("n"))
    copied = first.where("n > 1").drop("n")
    texts = stored(texts.join(copied, ["tie", "sha256"], "left").withColumn("copy", F.coalesce(F.col("doc") > F.col("first"), F.lit(False)))
                   .drop("first"), folder, "marked")
    copies = texts.where("copy").select("doc", "tie").distinct()

    pieces = stored(rows.mapInArrow(_anchor_rows, "doc long, tie long, begin int, anchor long"), folder, "anchors")
    shared = pieces.groupBy("anchor").count().where("count > 1").select("anchor")
    pieces = stored(pieces.join(shared, "anchor").join(copies, ["doc", "tie"], "left_anti"), folder, "shared")
    discard(df.sparkSession, folder, "anchors")
    counts = stored(pieces.groupBy("anchor").count().where("count > 1"), folder, "counts")
    hot = counts.where(F.col("count") > HOT_ANCHOR).select("anchor").toPandas()["anchor"]  # few by their size
    begins = pieces.join(counts, "anchor").groupBy("doc", "tie").agg(F.collect_set("begin").alias("begins"))
    looked_at = stored(rows.join(begins, ["doc", "tie"]).dropDuplicates(["doc", "tie"]), folder, "looked-at")
    slices = stored(looked_at.mapInArrow(_slices(hot.to_numpy(np.int64).view(np.uint64)), _SLICE), folder, "slices")

    span = "doc long, tie long, begin long, end long"
    known = slices.where("body IS NULL").select("doc", "tie", F.col("begin").cast("long"),
                                                (F.col("begin") + F.col("windows") + LENGTH - 1).cast("long").alias("end"))
    found = (slices.where("body IS NOT NULL").repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(_find_repeats, span))
    spans = known.union(found).groupBy("doc", "tie").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    changed = (looked_at.drop("begins").join(spans, ["doc", "tie"])
               .mapInPandas(_remove, "doc long, tie long, n_removed long, n_spans long, kept_sha256 string"))
    changed = stored(changed, folder, "changed")
    nothing = hashlib.sha256(b"").hexdigest()
    return texts.join(changed, ["doc", "tie"], "left").select(
        F.nullif("doc", F.lit(-2 ** 63)).alias(key), "n_bytes",
        F.when(F.col("copy"), F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(F.col("copy"), F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(F.col("copy"), F.lit(nothing)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated passages; see ``remove_repeats`` for the columns."""
    return remove_repeats(documents(spark, data_dir), new_folder(spark, "repeated_passages"))
