"""Near-duplicate texts: a Jaccard join on sets of word shingles with prefix filtering.

Two texts link if their sets of five-word shingles overlap by 80 % or more of the
union. Order every set rarest shingle first; then two linked sets must share a
shingle within their first ``n - ceil(0.8 n) + 1`` ones, their prefixes. So only
texts that share a prefix shingle are compared, and only if their sizes (length
filter), the place of the shared shingle (positional filter) and the spread of
the rest (suffix filter) leave room for enough common shingles. Each remaining
pair is verified once on the full sets.

Large groups of similar texts are never expanded into all their pairs: each text
is first compared with one leader, the text whose prefix is shared most widely around it,
such as the original of many reworked copies, and then only with texts that its links so far
don't reach. No link between different groups is
missed by that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.storage import discard, documents, new_folder, stored
from tarmac.llm.words import mix, sequence_hashes, text_blocks, word_hashes, word_spans

#: Words in a shingle.
SHINGLE = 5
#: Cells of the table of frequencies that orders the shingles. It is sent to every task, two bytes a cell,
#: whatever the size of the corpus. Shingles that share a cell count as equally frequent.
CELLS = 1 << 21
#: How often each text is compared with one leader before the remaining pairs are listed.
LEADER_ROUNDS = 2

_FITS = ("5 * least(x.n, y.n) >= 4 * greatest(x.n, y.n) "  # length filter
         "AND 9 * (1 + least(x.n - x.place, y.n - y.place)) >= 4 * (x.n + y.n)")  # positional filter


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text of fewer than five words has one shingle, all its words; one without words has none.
    """
    for _, data, offsets in text_blocks(column):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        runs = sequence_hashes(words, SHINGLE)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            yield np.unique(runs[a:b - SHINGLE + 1]) if b - a >= SHINGLE else sequence_hashes(words[a:b], max(b - a, 1))


def _signature(grams: np.ndarray) -> int:
    return int((mix(grams + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(grams))).view(np.int64))


def _sketch(grams: np.ndarray) -> bytes:
    """1,024 bits, each telling whether an odd number of the set's members fall into its range."""
    return np.packbits(np.bincount((grams >> np.uint64(54)).astype(np.int64), minlength=1024) & 1).tobytes()


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with the size and signature of its set, and rows with shingles that several sets hold."""
    held, size, seen = [], 0, set()

    def repeated() -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(held), return_counts=True)
        grams, counts = grams[counts > 1].view(np.int64), counts[counts > 1]
        none = pa.nulls(len(grams), pa.int64())
        return pa.RecordBatch.from_arrays([none, none, none, none, pa.nulls(len(grams), pa.binary()), pa.array(grams),
                                           pa.array(counts)], names=_DESCRIBED)

    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        marks = [_signature(s) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(marks, pa.int64()),
             pa.array([len(s) for s in sets], pa.int64()), pa.array([_sketch(s) for s in sets], pa.binary()),
             *[pa.nulls(len(sets), pa.int64())] * 2], names=_DESCRIBED)
        for mark, grams in zip(marks, sets):
            if mark not in seen:  # copies count once
                seen.add(mark)
                held.append(grams)
                size += len(grams)
        if size > 8_000_000:
            yield repeated()
            held, size = [], 0
    if held:
        yield repeated()


_DESCRIBED = ["doc_id", "text_hash", "set_id", "n", "sketch", "gram", "texts"]


def _frequencies(described: DataFrame) -> np.ndarray:
    """For each cell, how many sets hold its most frequent shingle, as far as splits hold it more than once."""
    cell = F.pmod("gram", F.lit(CELLS)).cast("int").alias("cell")
    cells = (described.where("texts IS NOT NULL").groupBy("gram").agg(F.sum("texts").alias("texts"))
             .groupBy(cell).agg(F.least(F.max("texts"), F.lit(65535)).cast("int").alias("texts")).toArrow())
    table = np.zeros(CELLS, np.uint16)
    table[cells["cell"].to_numpy()] = cells["texts"].to_numpy()
    return table


def _prefixes(frequency: np.ndarray):
    """A function giving the prefix shingles of each text, rare ones first by the table of frequencies."""
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            grams, owner, size, place = [], [], [], []
            for s in shingle_sets(batch.column(0)):
                mark = _signature(s)
                if not len(s) or mark in seen:  # copies within a split have the same prefix
                    continue
                seen.add(mark)
                s = s[np.argsort(frequency[s % np.uint64(CELLS)], kind="stable")]
                keep = len(s) - -(-4 * len(s) // 5) + 1
                grams.append(s[:keep])
                owner.append(np.full(keep, mark))
                size.append(np.full(keep, len(s), np.int32))
                place.append(np.arange(1, keep + 1, dtype=np.int32))
            if grams:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(grams).view(np.int64)),
                     *[pa.array(np.concatenate(c)) for c in (owner, size, place)]], names=["gram", "set_id", "n", "place"])
    return emit


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress whole texts, which are far smaller on their way than their sets of hashes."""
    codec = pa.Codec("zstd")
    for batch in batches:
        bodies = [(t or "").encode() for t in batch.column("text").to_pylist()]
        packed = [len(b).to_bytes(8, "little") + codec.compress(b, asbytes=True) for b in bodies]
        yield pa.RecordBatch.from_arrays([batch.column("set_id"), pa.array(packed, pa.binary())], names=["set_id", "packed"])


def _unpacked_set(packed: bytes) -> np.ndarray:
    body = pa.Codec("zstd").decompress(packed[8:], int.from_bytes(packed[:8], "little"), asbytes=True)
    return next(shingle_sets(pa.array([body], pa.binary()).cast(pa.string())))


def _enough_overlap(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sorted sets overlap by 80 % of their union."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= 80 * (len(x) + len(y) - common)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, theirs = None, None
    for batch in batches:
        linked = []
        for x, y in zip(batch.column("x"), batch.column("y")):
            y = y.as_py()
            if y != last:  # pairs come ordered by their second text
                last, theirs = y, _unpacked_set(y)
            linked.append(_enough_overlap(_unpacked_set(x.as_py()), theirs))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffix filter: every odd-even difference between two sketches is a member only one set has."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, 16) for c in ("x", "y"))
        apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
        yield batch.select(["a", "b"]).filter(pa.array(9 * apart <= np.asarray(batch.column("size")), pa.bool_()))


def _linked(pairs: DataFrame, tried: DataFrame | None, texts: DataFrame, rows: DataFrame, folder: str,
            name: str) -> tuple[DataFrame, DataFrame]:
    """The pairs (``a, b``) of set ids whose sets overlap enough, and all pairs compared so far.

    Pairs in ``tried`` are left out. Only texts of possible pairs are fetched.
    """
    if tried is not None:
        pairs = pairs.join(tried, (F.least("a", "b") == F.col("low")) & (F.greatest("a", "b") == F.col("high")), "left_anti")
    sketches = texts.dropDuplicates(["set_id"]).select("set_id", "n", "sketch")
    pairs = (pairs.join(sketches.toDF("a", "n", "x"), "a").join(sketches.toDF("b", "m", "y"), "b")
             .select("a", "b", "x", "y", F.expr("n + m").alias("size")).mapInArrow(_possible, "a long, b long"))
    pairs = stored(pairs, folder, f"{name}-pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = (texts.join(members, "set_id", "left_semi").groupBy("set_id")
              .agg(F.min(F.struct("doc_id", "text_hash")).alias("text")).select("set_id", "text.*"))
    same = (F.col("d.text_hash") == F.col("c.text_hash")) & F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
    bodies = stored(rows.alias("d").join(chosen.alias("c"), same).select("c.set_id", "d.text")
                    .mapInArrow(_packed, "set_id long, packed binary").dropDuplicates(["set_id"]), folder, f"{name}-texts")
    seconds = bodies.join(pairs.select(F.col("b").alias("set_id")).distinct(), "set_id", "left_semi")
    links = stored(pairs.join(bodies.toDF("a", "x"), "a").join(seconds.toDF("b", "y"), "b")
                   .select("a", "b", "x", "y").mapInArrow(_verify, "a long, b long"), folder, f"{name}-links")
    discard(texts.sparkSession, folder, f"{name}-texts")
    compared = pairs.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
    return links, compared if tried is None else tried.union(compared)


def _placed(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Prefix rows with the ``component`` that each set belongs to so far, at first its own."""
    if groups is None:
        return shared.withColumn("component", F.col("set_id"))
    return (shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .withColumn("component", F.coalesce("component", "set_id")))


def near_duplicates(df: DataFrame, folder: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the texts of ``df`` by links; returns ``key, n_shingles, component_id``.

    ``component_id`` is the smallest key that links lead to, the row's own included. A
    null or empty text links with nothing. Rows with the same key and text are one
    document; null keys are ignored in choosing the smallest. Keys are integers.
    ``folder`` takes the intermediate tables.
    """
    rows = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
                     F.xxhash64(text).alias("text_hash"))
    described = stored(rows.mapInArrow(_describe, ", ".join(f"{c} {'binary' if c == 'sketch' else 'long'}" for c in _DESCRIBED)), folder, "described")
    texts = described.where("texts IS NULL").drop("gram", "texts")  # one row per document
    prefixes = stored(rows.select("text").mapInArrow(
        _prefixes(_frequencies(described)), "gram long, set_id long, n int, place int"), folder, "prefixes")
    held = (prefixes.groupBy("gram")
            .agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"), F.count(F.lit(1)).alias("held"))
            .where("low < high").select("gram", "held"))
    shared = stored(prefixes.join(held, "gram").dropDuplicates(["gram", "set_id"]), folder, "shared")
    # The original among reworked copies has a prefix that many others share; theirs hold what they changed.
    central = shared.groupBy("set_id").agg((F.sum("held") / (F.first("n") / 5 + 1)).alias("central"))
    shared = stored(shared.drop("held").join(central, "set_id"), folder, "central")

    discard(df.sparkSession, folder, "prefixes")
    discard(df.sparkSession, folder, "shared")

    # First each set with the leader it shares most prefix shingles with, among those not reached yet.
    links = groups = tried = None
    for number in range(LEADER_ROUNDS):
        placed = _placed(shared, groups)
        alone = (F.col("component") == F.col("set_id")).alias("alone")  # later, the next groups get leaders
        leaders = placed.groupBy("gram").agg(F.max(F.struct(alone, "central", "set_id", "n", "component")).alias("leader"))
        pairs = (placed.join(leaders, "gram")
                 .where("component != leader.component AND 5 * least(n, leader.n) >= 4 * greatest(n, leader.n)")
                 .groupBy("set_id", F.col("leader.set_id").alias("leader")).count()
                 .groupBy("set_id").agg(F.max(F.struct("count", "leader")).alias("best"))
                 .select(F.col("set_id").alias("a"), F.col("best.leader").alias("b")))
        found, tried = _linked(pairs, tried, texts, rows, folder, f"leader-{number}")
        links = found if links is None else links.union(found)
        # Only the last groups must be whole: the others just save comparisons.
        last = number == LEADER_ROUNDS - 1
        groups = connected_components(links, f"{folder}/leaders-{number}", rounds=None if last else 1)

    # Then whatever shares a prefix shingle but isn't connected yet.
    placed = _placed(shared, groups)
    mixed = (placed.groupBy("gram", "component").count()
             .groupBy("gram").agg(F.max(F.struct("count", "component")).alias("main"), F.count(F.lit(1)).alias("groups"))
             .where("groups > 1").select("gram", F.col("main.component").alias("main")))
    placed = stored(placed.join(mixed, "gram"), folder, "unconnected")
    # Of two groups at least one isn't the main one of the shingle, so these pairs miss none.
    rest = (placed.where("component != main").alias("x").join(placed.alias("y"), "gram")
            .where("x.component != y.component AND " + _FITS)
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct())
    found, _ = _linked(rest, tried, texts, rows, folder, "other")
    if not found.isEmpty():
        groups = connected_components(groups.toDF("a", "b").union(found), f"{folder}/all")

    named = (texts.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
             .withColumn("component", F.coalesce("component", "set_id")))
    smallest = named.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "component", "left")
            .select(F.col("doc_id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: ``doc_id, n_shingles, component_id``."""
    return near_duplicates(documents(spark, data_dir), new_folder(spark, "similar_documents"))
