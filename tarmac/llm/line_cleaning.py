"""Line-first cleaning: judge a text line by line, drop the bad lines, then judge what is left.

A line fails if it isn't written like prose (too many symbols, shouting, repeated
words, no closing punctuation in a short line), if it looks like navigation (a row of
short items between separators) or if it is boilerplate (legal and site phrases, or a
repeat of an earlier line). A document goes if its failed lines hold too much of it, or
if its words are too few or too repetitive as a whole.

Everything is decided within one text, so the job is a single pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import documents
from tarmac.llm.words import mix, sequence_hashes, text_blocks, word_hashes, word_spans

#: Words in a window that should not come twice in a text.
WINDOW = 8


@dataclass(frozen=True)
class Limits:
    """When lines and documents fail."""

    min_words: int = 20          # in a document
    max_repeated: float = 0.3    # share of a document's words that stand in repeated windows
    max_lost: float = 0.4        # share of a document's text in failed lines
    max_symbols: float = 0.1     # symbols for each word of a line
    max_shouting: float = 0.5    # share of capitals in a line's letters, from `min_capitals` on
    min_capitals: int = 20
    item_words: int = 6          # words between two separators of a navigation line
    open_line: int = 4           # a line of up to so many words needs closing punctuation
    min_distinct: float = 0.2    # share of different words in a line of `long_line` words or more,
    long_line: int = 20
    distinct_span: int = 200     # of which no more than so many count, as long lines repeat common words


_SYMBOL = re.compile(r"[#*$%&|<>{}\\^~=_]")
_CAPITAL, _SMALL = re.compile(r"[A-ZÀ-ÖØ-ÞĀ-Ž]"), re.compile(r"[a-zß-öø-ÿ]")
_CLOSED = re.compile(r"[.!?:;…。！？।؟][\"'”’»)\]]*\s*$")
_SEPARATOR = re.compile(r"\s[|»›•·/>]+\s")
#: Phrases of site furniture and legal notices, in lower case.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "cookie settings",
    "accept cookies", "accept all cookies", "enable javascript", "lorem ipsum", "click here", "read more",
    "sign up to", "sign in to", "log in to", "subscribe to", "share this", "powered by", "copyright ©", "copyright (c)",
    "licensed under", "permission is hereby granted", "without warranty", "without warranties",
)


def has_boilerplate(text: str) -> bool:
    small = text.lower()
    return any(phrase in small for phrase in BOILERPLATE)


def _count(characters: re.Pattern, line: str) -> int:
    return len(line) - len(characters.sub("", line))


def failed_rule(line: str, words: int, distinct: int, limits: Limits = Limits()) -> str | None:
    """The rule that a line of ``words`` words, ``distinct`` of them different, fails, or None.

    One of ``boilerplate``, ``navigation`` and ``punctuation``. Phrases of ``BOILERPLATE`` and
    repeats of earlier lines are looked for in the whole text.
    """
    separators = sum(1 for _ in _SEPARATOR.finditer(line))
    if separators >= 2 and words <= limits.item_words * (separators + 1):
        return "navigation"
    if _count(_SYMBOL, line) > limits.max_symbols * words:
        return "punctuation"
    capitals = _count(_CAPITAL, line)
    if capitals >= limits.min_capitals and capitals > limits.max_shouting * (capitals + _count(_SMALL, line)):
        return "punctuation"
    if words <= limits.open_line and not _CLOSED.search(line):
        return "punctuation"
    if words >= limits.long_line and distinct < limits.min_distinct * min(words, limits.distinct_span):
        return "boilerplate"
    return None


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, how many words stand in windows of ``WINDOW`` words that it holds twice or more.

    ``first`` gives the first word of each text, and the end. Windows are compared by 64-bit hashes.
    """
    counts = np.diff(first)
    windows = sequence_hashes(hashes, WINDOW)
    if not len(windows):
        return np.zeros(len(counts), np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    whole = np.flatnonzero(text[:len(windows)] == text[WINDOW - 1:])
    _, which, times = np.unique(mix(windows[whole] ^ mix(text[whole].astype(np.uint64) + np.uint64(1))),
                                return_inverse=True, return_counts=True)
    found = whole[times[which] > 1]
    depth = np.bincount(found, minlength=len(hashes) + 1) - np.bincount(found + WINDOW, minlength=len(hashes) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(depth[:-1]) > 0)])
    return covered[first[1:]] - covered[first[:-1]]


_IN_WORD = np.ones(256, bool)  # bytes that start a character of a word
_IN_WORD[[0x20, *range(0x09, 0x0E), *range(0x80, 0xC0)]] = False
_COUNTED_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _clean(body: bytes, starts: np.ndarray, hashes: np.ndarray, limits: Limits) -> tuple[bytes, int, int, float]:
    """The lines that pass, how many failed, how many repeat an earlier one, and the share of bytes lost.

    ``starts`` and ``hashes`` are those of the text's words.
    """
    kept, seen, failed, repeats, lost, total, at = [], set(), 0, 0, 0, 0, 0
    suspect = has_boilerplate(body.decode())
    for line in body.split(b"\n"):
        a, b = np.searchsorted(starts, (at, at + len(line)))
        at += len(line) + 1
        if a == b:
            kept.append(line)
            continue
        total += len(line)
        repeated = line in seen
        seen.add(line)
        repeats += repeated
        distinct = b - a if b - a < limits.long_line else len(np.unique(hashes[a:b]))
        content = line.decode()
        if repeated or suspect and has_boilerplate(content) or failed_rule(content, b - a, distinct, limits):
            failed += 1
            lost += len(line)
        else:
            kept.append(line)
    return b"\n".join(kept), failed, repeats, lost / max(total, 1)


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_lines"]


def clean_lines(df: DataFrame, *, key: str = "doc_id", text: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Clean every text of ``df`` line by line and say which documents to keep.

    Returns ``key``, ``text`` (the lines that pass), ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``
    (words in windows of eight that the text holds again), ``n_failed_lines``, ``lost`` (the share of
    the text in failed lines), ``base_failed`` (too few or too repetitive words) and ``kept``. All counts
    are those of the text before cleaning. A null text is an empty one: it has no words and isn't kept.
    Every row is judged alone, so repeated rows and keys give repeated results.
    """
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, first = word_spans(data, offsets)
                hashes = word_hashes(data, starts, ends, fold_case=False)
                repeated = _repeated_words(hashes, first).tolist()
                texts, lost, measures = [], [], []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    part, words = data[a:b], slice(first[i], first[i + 1])
                    cleaned, failed, repeats, share = _clean(part.tobytes(), starts[words] - a, hashes[words], limits)
                    texts.append(cleaned)
                    lost.append(share)
                    measures.append((first[i + 1] - first[i], np.count_nonzero(_IN_WORD[part]),
                                     np.count_nonzero(_COUNTED_SYMBOL[part]), repeats, repeated[i], failed))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first_row, len(texts)), pa.array(texts, pa.binary()).cast(pa.string()),
                     *[pa.array(m, pa.int64()) for m in zip(*measures)], pa.array(lost, pa.float64())],
                    names=[key, "text", *_MEASURES, "lost"])

    kind = df.schema[key].dataType.simpleString()
    measured = df.select(F.col(key), F.col(text).cast("string").alias("text")).mapInArrow(
        clean, f"`{key}` {kind}, text string, {', '.join(f'{m} long' for m in _MEASURES)}, lost double")
    failed = ((F.col("n_words") < limits.min_words)
              | (100 * F.col("n_repeat_words") > round(100 * limits.max_repeated) * F.col("n_words")))
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= limits.max_lost)))


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of ``clean_lines`` for every document, without the texts."""
    return clean_lines(documents(spark, data_dir)).select(
        "doc_id", *_MEASURES[:-1], "base_failed", "kept", "n_failed_lines", "lost")
