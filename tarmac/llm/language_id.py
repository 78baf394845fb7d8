"""Language identification with rank-order profiles of letter n-grams.

A language's profile lists the most frequent n-grams (one to three characters,
letters only, word edges as a space) of its training texts, most frequent
first. A document gets the same kind of list, and its distance to a language is
the sum of how far each of its n-grams is out of place in that profile; an n-gram
the profile lacks counts as far as a place can be. The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import documents

#: n-grams in a profile, of a language and of a document alike.
PROFILE_SIZE = 400
#: Upper bound, in expectation, of the training texts read for one language.
TRAINING_TEXTS = 4000
#: Characters of a text whose n-grams are counted at once.
PIECE_CHARS = 500_000
#: The answer for a text that is null or has no letter.
UNDETERMINED = "und"

_SPACE = 32
_PREDICTION = pa.struct([("name", pa.string()), ("score", pa.float64())])
_code_points: np.ndarray | None = None


def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else a space. Built once per process."""
    global _code_points
    if _code_points is None:
        _code_points = np.array([i if chr(i).isalpha() else _SPACE for i in range(0x110000)], np.int64)
    return _code_points


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as integers, and how often each occurs.

    An n-gram packs its code points, 21 bits each. Runs of anything but letters
    count as one space; n-grams made of a space alone are left out. Long texts are
    counted piece by piece, which bounds the arrays in use.
    """
    text, last, parts = f"{text.lower()} ", np.array([_SPACE]), []
    for at in range(0, len(text), PIECE_CHARS):
        piece = _letters()[np.frombuffer(text[at:at + PIECE_CHARS].encode("utf-32-le", "replace"), np.uint32)]
        codes = np.concatenate([last, piece])
        codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
        new = codes[len(last):]
        pairs = codes[:-1] << 21 | codes[1:]
        parts.append(_summed(np.concatenate([new[new != _SPACE], pairs[len(last) - 1:], pairs[:-1] << 21 | codes[2:]])))
        last = codes[-2:]
    if len(parts) == 1:
        return parts[0]
    return _summed(*map(np.concatenate, zip(*parts)))


def _summed(grams: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams in order, and the sum of the counts of each, which are 1 if not given."""
    if counts is None:
        grams.sort()
    else:
        order = np.argsort(grams, kind="stable")
        grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    if counts is None:
        return grams[first], np.diff(np.append(first, len(grams)))
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties in n-gram order."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def profiles(labelled: DataFrame, *, text: str = "text", label: str = "lang",
             key: str = "doc_id", size: int = PROFILE_SIZE,
             max_texts: int = TRAINING_TEXTS) -> dict[str, np.ndarray]:
    """Learn one profile for each non-null label from about ``max_texts`` of its texts.

    Texts are chosen by a hash of their key, so the choice doesn't depend on
    order or layout. Counts are summed by Spark; only the top n-grams of each
    language reach the driver.
    """
    known = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.col(label).cast("string").alias("label"))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if not totals:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, max_texts / n)]),
                         F.col("label"))
    draw = F.pmod(F.xxhash64(F.lit("profile"), "key"), F.lit(1_000_003)) / 1_000_003

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, names = batch.column("text").to_pylist(), np.array(batch.column("label").to_pylist(), object)
            for name in dict.fromkeys(names):
                grams, counts = ngram_counts(" ".join(texts[i] for i in np.flatnonzero(names == name)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                    names=["label", "gram", "n"])

    sums = (known.where(draw < share).mapInArrow(count, "label string, gram long, n long")
            .groupBy("label", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("label").orderBy(F.desc("n"), "gram")
    top = sums.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).collect()
    out: dict[str, list] = {}
    for r in sorted(top, key=lambda r: (r["label"], r["place"])):
        out.setdefault(r["label"], []).append(r["gram"])
    return {k: np.array(v, np.int64) for k, v in out.items()}


class RankOrderClassifier:
    """Compares documents with a set of language profiles."""

    def __init__(self, learned: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.names = sorted(learned)
        self.size = size
        self.grams = np.unique(np.concatenate([np.zeros(0, np.int64), *learned.values()]))
        # places[i, k]: rank of n-gram i in profile k; absent n-grams are `size` places away from any.
        self.places = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for k, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, learned[name]), k] = np.arange(len(learned[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: the closeness to it, from 0 (nothing shared) to 1.

        A tie goes to the language first in alphabetical order.
        """
        grams, counts = ngram_counts(text or "")
        if not len(grams) or not self.names:
            return UNDETERMINED, 0.0
        mine = ranked(grams, counts, self.size)
        at = np.searchsorted(self.grams, mine)
        at[at == len(self.grams)] = 0
        at = np.where(self.grams[at] == mine, at, len(self.grams))
        places = self.places[at]
        out_of_place = np.where(places < 0, self.size, np.abs(places - np.arange(len(mine))[:, None]))
        distance = np.minimum(out_of_place, self.size).sum(axis=0)
        best = int(np.argmin(distance))
        return self.names[best], float(1 - distance[best] / (self.size * len(mine)))


def identify(df: DataFrame, learned: dict[str, np.ndarray], *, text: str = "text",
             language: str = "lang_pred", score: str = "lang_score") -> DataFrame:
    """Add the predicted language of every whole text and the score of the prediction.

    A null text, an empty one and one without letters give ``und`` and 0. Existing
    columns of these names are replaced.
    """
    classifier = RankOrderClassifier(learned)

    def predict(texts: pa.Array) -> pa.Array:
        found = [classifier.predict(text.as_py()) for text in texts]
        return pa.array([{"name": name, "score": score} for name, score in found], _PREDICTION)

    # Spark would run the function once more for a condition on its result if it were free to repeat it.
    predict = F.arrow_udf(predict, "struct<name string, score double>").asNondeterministic()
    found = predict(F.col(f"`{text}`"))
    return (df.withColumn("_language", found)
            .withColumns({language: F.col("_language.name"), score: F.col("_language.score")})
            .drop("_language"))


def held_out(key: str = "doc_id"):
    """True for the quarter of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents not held out.

    Returns ``doc_id, held_out, lang_pred, score``; a document without letters is ``und``.
    """
    docs = documents(spark, data_dir)
    learned = profiles(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), learned, score="score")
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
