"""Find documents that hold benchmark passages, verbatim or reworded.

Latent semantic retrieval proposes candidates: the TF-IDF vectors of the benchmark
passages are reduced by a randomised singular value decomposition, whose products Spark
computes over the passages, and every window of every document is compared with them
in that space. Passages longer than a window are compared piece by piece. A
candidate counts only if a long common subsequence of words covers most of the
passage, its closing words, where the answer stands, included. Verbatim copies are
also looked up by the rarest word of each passage, so that none depends on the space.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import documents

#: Benchmark passages, or pieces of long ones, searched for at once; this bounds what is sent to every task.
BLOCK_ITEMS = 2000
#: Passages or pieces that share a latent space, its dimensions, and the products that settle it.
SPACE_PIECES, RANK, ROUNDS = 400, 128, 3
#: Words in a document window, in one for very short passages, and from one window to the next.
WINDOW, SHORT_WINDOW, STRIDE = 32, 16, 8
#: A candidate window points the same way as the passage, and holds this share of its latent weight.
#: Both hold for passages that fill a window; the less of it one fills, the less is asked for.
MIN_COSINE, MIN_SHARE = 0.65, 0.55
#: Share of a passage's words, and of its last quarter, that must appear in order.
MIN_COVERAGE, MIN_ANSWER = 0.6, 0.5
#: Weight of words that stand in every document; they count little, but never nothing.
MIN_IDF = 0.1

_WORD = re.compile(r"\w+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def common_words(a: list[str], b: list[str]) -> int:
    """The length of the longest common subsequence, by bit-parallel dynamic programming."""
    at: dict[str, int] = {}
    for i, w in enumerate(a):
        at[w] = at.get(w, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for w in b:
        hit = free & at.get(w, 0)
        free = (free + hit | free - hit) & full
    return len(a) - free.bit_count()


@dataclass
class LatentSpace:
    """Some pieces of benchmark passages with their latent vectors."""

    terms: dict[str, int]
    idf: np.ndarray       # by term
    basis: np.ndarray     # term x rank, times idf
    #: By words in a window: the passages of the pieces, their vectors of unit length, and the least cosine and weight.
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    def windows(self, text: list[str]) -> Iterator[tuple[int, int, float]]:
        """``(first word, passage, cosine)`` of the windows of ``text`` that are like a passage."""
        numbers = np.fromiter(map(self.terms.get, text, repeat(-1)), np.int64, len(text))
        places = np.flatnonzero(numbers >= 0)
        if not len(places):
            return
        terms, blocks = numbers[places], places // STRIDE
        first = np.flatnonzero(np.diff(blocks, prepend=-1))
        weight = self.idf[terms]
        latent = np.add.reduceat(self.basis[terms], first, axis=0)
        squares = np.add.reduceat(weight ** 2, first)[:, None]
        for width, (items, vectors, least_cosine, least_weight) in self.pieces.items():
            sums = _window_sums(latent, blocks[first], width)
            whole = np.sqrt(np.maximum(_window_sums(squares, blocks[first], width), 1e-9))
            product = sums @ vectors.T
            inside = np.maximum(np.linalg.norm(sums, axis=1), 1e-9)
            window, item = np.nonzero(product >= np.maximum(inside[:, None] * least_cosine, whole * least_weight))
            cosine = product[window, item] / inside[window]
            yield from zip((window * STRIDE).tolist(), items[item].tolist(), cosine.tolist())


@dataclass
class Passages:
    """A block of benchmark passages."""

    ids: list[int]
    words: list[list[str]]
    rarest: dict[str, list[tuple[int, int]]]  # word: the passages it is the rarest of, and its place there
    spaces: list[LatentSpace]

    def copies(self, text: list[str]) -> set[int]:
        """The passages that stand in ``text`` word by word."""
        found = set()
        for at in [at for at, w in enumerate(text) if w in self.rarest]:
            for item, place in self.rarest[text[at]]:
                start, passage = at - place, self.words[item]
                if item not in found and start >= 0 and text[start:start + len(passage)] == passage:
                    found.add(item)
        return found

    def find(self, text: str | None) -> list[tuple[int, float, float]]:
        """The passages a text holds: ``(item, cosine, coverage)``."""
        all_words = words(text)
        best = dict.fromkeys(self.copies(all_words), (1.0, 1.0))
        for start, item, cosine in (w for space in self.spaces for w in space.windows(all_words)):
            if best.get(item, (0, 0))[1] == 1:
                continue
            passage = self.words[item]
            near = all_words[max(0, start - len(passage)):start + WINDOW + len(passage)]
            if sum(map(set(near).__contains__, passage)) < MIN_COVERAGE * len(passage):
                continue  # too few of its words, in whatever order
            coverage = common_words(passage, near) / len(passage)
            answer = passage[-max(1, len(passage) // 4):]
            if coverage >= MIN_COVERAGE and common_words(answer, near) >= MIN_ANSWER * len(answer):
                best[item] = max(best.get(item, (0.0, 0.0)), (cosine, coverage), key=lambda x: x[::-1])
        return [(self.ids[i], *scores) for i, scores in best.items()]


def _window_sums(values: np.ndarray, blocks: np.ndarray, words_in_window: int) -> np.ndarray:
    """Sums over the window that starts at each block of ``STRIDE`` words; ``values`` are given by block."""
    width, count = words_in_window // STRIDE, int(blocks[-1]) + 1
    padded = np.zeros((count + width - 1, values.shape[1]), np.float32)
    padded[blocks] = values
    return sum(padded[k:k + count] for k in range(width))


def _document_counts(df: DataFrame, vocabulary: set[str]) -> tuple[int, dict[str, int]]:
    """The number of texts, and in how many of them each word of the vocabulary occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, int] = {"": 0}  # the empty word counts the texts
        for batch in batches:
            found[""] += len(batch)
            for text in batch["text"]:
                for w in vocabulary.intersection(words(text)):
                    found[w] = found.get(w, 0) + 1
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    sums = df.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = {r["word"]: r["n"] for r in sums}
    return counts.pop("", 0), counts


def pieces(passage: list[str]) -> list[list[str]]:
    """A passage cut to the length of a window; the last piece may overlap the one before."""
    last = max(0, len(passage) - WINDOW)
    return [passage[at:at + WINDOW] for at in [*range(0, last, WINDOW), last]]


def latent_space(spark: SparkSession, parts: list[tuple[int, list[str]]], idf: dict[str, float]) -> LatentSpace:
    """The space of the leading right singular vectors of the pieces' TF-IDF matrix.

    ``parts`` holds the passage of each piece and its words. Random directions are multiplied
    with the matrix and its transpose, again and again, until they span that space.
    """
    known = sorted({w for _, part in parts for w in part})
    terms, weights = {w: i for i, w in enumerate(known)}, np.array([idf[w] for w in known], np.float32)
    rows = [_vector(part, terms, weights) for _, part in parts]
    spread = spark.sparkContext.parallelize(rows, min(len(rows), 8))
    basis = np.random.default_rng(0).standard_normal((len(terms), min(RANK, len(rows), len(terms))), np.float32)
    for _ in range(ROUNDS):
        basis = np.linalg.qr(spread.mapPartitions(_gram_product(basis)).treeReduce(np.add))[0]
    vectors = np.array([weight @ basis[at] for at, weight in rows])
    lengths = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    vectors /= lengths[:, None]
    items, sizes = np.array([item for item, _ in parts]), np.array([len(part) for _, part in parts])
    widths = np.where(sizes <= STRIDE, SHORT_WINDOW, WINDOW)
    filled = np.sqrt(sizes / widths).astype(np.float32)
    columns = items, vectors, MIN_COSINE * filled, MIN_SHARE * filled * lengths
    by_width = {int(width): tuple(c[widths == width] for c in columns) for width in np.unique(widths)}
    return LatentSpace(terms, weights, basis * weights[:, None], by_width)


def _gram_product(basis: np.ndarray):
    """The product of a part of the matrix, given by rows, with ``basis``, multiplied with its transpose."""
    def multiply(rows: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        total = np.zeros_like(basis)
        for at, weight in rows:
            np.add.at(total, at, np.outer(weight, weight @ basis[at]))
        yield total
    return multiply


def _vector(piece: list[str], terms: dict[str, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A piece's terms and their weights, of unit length."""
    at = np.array([terms[w] for w in piece], np.int64)
    weight = idf[at]
    return at, weight / max(float(np.linalg.norm(weight)), 1e-9)


def benchmark_leaks(df: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The benchmark passages found in whole texts: ``key, item_id, cosine, coverage``.

    The benchmark is worked through in blocks of about ``BLOCK_ITEMS`` passages or pieces. Null
    and empty texts hold nothing, and passages without a word are never found.
    """
    passages = benchmark.where(F.col(item_text).rlike(r"\w")).select(
        F.col(item).cast("long").alias("item"), F.col(item_text).alias("text"))
    size = passages.agg(F.sum(F.ceil(F.size(F.split("text", r"\s+")) / WINDOW))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_ITEMS))
    kind = df.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, item_id long, cosine double, coverage double"
    texts = df.select(F.col(key), F.col(text).cast("string").alias("text"))
    results = None
    for block in range(blocks):
        mine = passages.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = texts.mapInPandas(_search(_prepare(texts.select("text"), mine), key), schema)
        results = found if results is None else results.union(found)
    return results


def _prepare(texts: DataFrame, block: DataFrame) -> Passages:
    rows = sorted(block.collect())  # a bounded block
    split = [words(r["text"]) for r in rows]
    total, counts = _document_counts(texts, {w for p in split for w in p})
    idf = {w: max(MIN_IDF, math.log((1 + total) / (1 + counts.get(w, 0)))) for p in split for w in p}
    rarest: dict[str, list[tuple[int, int]]] = {}
    for item, passage in enumerate(split):
        place = min(range(len(passage)), key=lambda i: counts.get(passage[i], 0))
        rarest.setdefault(passage[place], []).append((item, place))
    parts = [(item, piece) for item, passage in enumerate(split) for piece in pieces(passage)]
    spaces = [latent_space(texts.sparkSession, parts[at:at + SPACE_PIECES], idf)
              for at in range(0, len(parts), SPACE_PIECES)]
    return Passages([r["item"] for r in rows], split, rarest, spaces)


def _search(passages: Passages, key: str):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [(doc, *hit) for doc, text in zip(batch[key], batch["text"]) for hit in passages.find(text)]
            yield pd.DataFrame(hits, columns=[key, "item_id", "cosine", "coverage"])
    return find


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a passage of the ``benchmark`` table, one row per pair.

    Returns ``doc_id, item_id, cosine, coverage``.
    """
    return benchmark_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
