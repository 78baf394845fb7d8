"""Toxicity scores from an online-learned linear model over hashed word n-grams.

Features are the distinct words of a text, their first four and six bytes
(inflected forms share these), word pairs, and pairs that skip one word, each
hashed. The model is logistic regression trained by FTRL-proximal: every
coordinate has its own learning rate, and the L1 penalty keeps all but the
telling features at exactly zero, so the weights are small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import documents
from tarmac.llm.words import mix, sequence_hashes, text_blocks, word_hashes, word_spans

#: Upper bound, in expectation, of the labelled texts used for training.
TRAINING_TEXTS = 12_000
#: Coordinates of the model during training are feature hashes modulo this.
COORDINATES = 1 << 22
_STEMS = (4, 6)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature hashes of some texts, repeats included, and the text each belongs to."""
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, owner = [words], [text]
    for size in _STEMS:
        long = ends - starts > size
        found.append(mix(word_hashes(data, starts[long], starts[long] + size) + np.uint64(size)))
        owner.append(text[long])
    for gap in (1, 2):
        joined = text[gap:] == text[:-gap]
        pairs = sequence_hashes(np.stack([words[:-gap], words[gap:]], axis=1)[joined].ravel(), 2)[::2]
        found.append(mix(pairs + np.uint64(gap)))
        owner.append(text[gap:][joined])
    return np.concatenate(found), np.concatenate(owner)


class FtrlProximal:
    """Logistic regression on sets of active coordinates."""

    def __init__(self, coordinates: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 3.0, l2: float = 0.01):
        self.alpha, self.beta, self.l2 = alpha, beta, l2
        self.l1 = np.full(coordinates, l1)
        self.l1[0] = 0  # the constant term: without telling features a text is as toxic as the average one
        self.z = np.zeros(coordinates)
        self.n = np.zeros(coordinates)

    def weights(self, at) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = self.l1[at]
        shrunk = np.sign(z) * l1 - z
        return np.where(np.abs(z) <= l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, active: np.ndarray, label: int) -> None:
        """One step on an example whose ``active`` coordinates, all distinct, are 1."""
        w = self.weights(active)
        error = _sigmoid(w.sum()) - label
        n = self.n[active]
        self.z[active] += error - (np.sqrt(n + error * error) - np.sqrt(n)) / self.alpha * w
        self.n[active] = n + error * error


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(labelled: DataFrame, *, text: str = "text", label: str = "label", key: str = "doc_id",
          epochs: int = 3) -> pd.DataFrame:
    """Learn from a bounded table of labelled texts; returns ``feature, weight`` of non-zero weights.

    The rows are taken in the order of a hash of their key. FTRL is sequential, so
    this runs in one task: bound the table first, as ``toxic_documents`` does. The
    feature 0 is the constant term. Rows without a label are left out.
    """
    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "text"])
        sets = []
        for _, data, offsets in text_blocks(pa.array(rows["text"], pa.string())):
            found, owner = features(data, offsets)
            parts = np.split(found[np.argsort(owner, kind="stable")],
                             np.cumsum(np.bincount(owner, minlength=len(offsets) - 1))[:-1])
            sets += [np.unique(p) for p in parts]
        model = FtrlProximal(COORDINATES)
        for _ in range(epochs):
            for found, y in zip(sets, rows["label"]):
                model.learn(np.unique(np.append(found % COORDINATES, 0).astype(np.int64)), y)
        # Scoring compares whole hashes, so unseen features never borrow a weight.
        dense = model.weights(slice(None))
        used = np.unique(np.concatenate([s[dense[s % COORDINATES] != 0] for s in sets] + [np.zeros(1, np.uint64)]))
        return pd.DataFrame({"feature": used.view(np.int64), "weight": dense[used % COORDINATES]})

    rows = labelled.where(F.col(label).isNotNull()).select(
        F.xxhash64(F.col(key)).alias("order"), F.coalesce(text, F.lit("")).alias("text"),
        F.col(label).cast("int").alias("label"), F.lit(0).alias("model"))
    return rows.groupBy("model").applyInPandas(fit, "feature long, weight double").toPandas()


def score(df: DataFrame, weights: pd.DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) for every whole text; without a model every score is 0."""
    order = np.argsort(weights["feature"].to_numpy().view(np.uint64))
    known = weights["feature"].to_numpy().view(np.uint64)[order]
    value = weights["weight"].to_numpy(float)[order]
    constant = float(value[known == 0].sum()) if len(known) else -30.0

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(COORDINATES, bool)
        maybe[known % COORDINATES] = True
        for batch in batches:
            total = np.full(len(batch), constant)
            for first, data, offsets in text_blocks(batch.column(1)):
                found, owner = features(data, offsets)
                hit = maybe[found % COORDINATES]
                pairs = pd.DataFrame({"owner": owner[hit], "feature": found[hit]}).drop_duplicates()
                at = np.minimum(np.searchsorted(known, pairs["feature"]), max(len(known) - 1, 0))
                same = known[at] == pairs["feature"].to_numpy() if len(pairs) else np.zeros(0, bool)
                np.add.at(total, first + pairs["owner"].to_numpy()[same], value[at[same]])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_sigmoid(total))], names=[key, "score"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, F.col(text).cast("string")).mapInArrow(apply, f"`{key}` {kind}, score double")


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents whose labels training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str, max_texts: int = TRAINING_TEXTS) -> DataFrame:
    """The toxicity of every document, learned from the labels not held out.

    Returns ``doc_id, held_out, score, predicted``. About ``max_texts`` labelled
    documents, chosen by a hash of their id, train the model.
    """
    docs = documents(spark, data_dir).select("doc_id", "text")
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("label")).where("label is not null"))
    share = max_texts / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    weights = train(docs.join(F.broadcast(chosen), "doc_id"))  # at most about max_texts small rows
    return score(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
