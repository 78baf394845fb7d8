"""Find stretches of text that repeat the same words over and over, and keep each cycle once.

A run is a stretch of words with period ``q`` (each word equals the one ``q`` words on) that
holds at least four cycles. Comparing every word at every distance would take quadratic time.
Instead, each dyadic scale ``t`` selects positions by the hashes of the next ``t`` words such that
equal surroundings are selected alike (a string synchronising set). If two successive selected
positions have the same next ``2 t`` words, their distance is proposed as a period, and the words
around are compared to find the whole run. Within highly periodic regions, which would select too
many positions, nothing is selected: their small periods are known from the scales below, or at the
bottom from comparing neighbours directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import documents
from tarmac.llm.words import mix, text_blocks, word_hashes, word_spans

#: Least words in a run, and least cycles.
MIN_LENGTH, MIN_CYCLES = 6, 4
#: The smallest scale; shorter periods are found by comparing neighbours.
FIRST_SCALE = 8

_NEVER = np.uint64(2 ** 64 - 1)
_NO_RUNS = np.zeros((0, 3), np.int64)


def _short_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    """Runs ``(start, end, period)`` with a period below ``FIRST_SCALE``, also those that have a smaller one."""
    for period in range(1, min(FIRST_SCALE, len(words))):
        same = np.zeros(len(words) - period + 2, np.int8)
        same[1:-1] = words[period:] == words[:-period]
        change = np.diff(same)
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + period
        long = end - start >= max(MIN_LENGTH, MIN_CYCLES * period)
        yield np.stack([start[long], end[long], np.full(long.sum(), period)], axis=1)


def _selected(blocks: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """The synchronising set of a scale, given the hash of the next ``scale`` words at each position.

    A position is selected if it, or the one ``scale`` words on, has the least hash of all from here to
    there. ``periodic`` positions don't take part.
    """
    order = np.where(periodic, _NEVER, mix(blocks + np.uint64(scale)))
    least, width = order, 1
    while width < scale:
        least, width = np.minimum(least, np.roll(least, -width)), 2 * width
    least = np.minimum(least, np.roll(order, -scale))
    return np.flatnonzero((least != _NEVER) & ((least == order) | (least == np.roll(order, -scale))))


def _agreeing(x: np.ndarray, y: np.ndarray) -> int:
    """How many leading items two arrays share."""
    done, step, size = 0, 256, min(len(x), len(y))
    while done < size:
        differ = np.flatnonzero(x[done:done + step][:size - done] != y[done:done + step][:size - done])
        if len(differ):
            return done + int(differ[0])
        done, step = done + step, 2 * step
    return size


def _extended(words: np.ndarray, position: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """The runs around proposed periods: ``distance`` words on from each position, the same words follow."""
    found, last = [], (-1, -1, -1)
    order = np.lexsort((position, distance))
    for at, period in zip(position[order].tolist(), distance[order].tolist()):
        if last[2] == period and at < last[1]:
            continue  # in the stretch just looked at
        end = at + period + _agreeing(words[at:], words[at + period:])
        start = at - _agreeing(words[:at][::-1], words[:at + period][::-1])
        last = start, end, period
        if end - start >= max(MIN_LENGTH, MIN_CYCLES * period):
            found.append(last)
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs ``(start, end, period)`` in texts whose words have the given hashes, by start and period.

    ``first`` holds the place of each text's first word, and the end. No run spans texts.
    """
    lengths = np.diff(first)
    # A mark of its own before each text and at the end keeps texts apart.
    marks = mix(np.arange(len(first), dtype=np.uint64) + np.uint64(0xA5A5A5A5))
    line = np.insert(words, first, marks)
    runs = np.concatenate([_NO_RUNS, *_short_periods(line)])
    place, blocks, width, scale = np.arange(len(line)), line, 1, FIRST_SCALE
    text_lengths = lengths
    while len(text_lengths) and text_lengths.max() >= MIN_CYCLES * scale:
        # Only texts that can hold a run of this scale stay in the line.
        stays = text_lengths >= MIN_CYCLES * scale
        chosen = np.append(np.repeat(stays, text_lengths + 1), True)
        place, blocks, text_lengths = place[chosen], blocks[chosen], text_lengths[stays]
        while width < scale:
            blocks, width = _joined(blocks, width), 2 * width
        both = _joined(blocks, scale)

        known = runs[(MIN_CYCLES * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        depth = np.zeros(len(line) + 1, np.int32)
        np.add.at(depth, known[:, 0], 1)
        np.add.at(depth, known[:, 1] - scale + 1, -1)
        selected = _selected(blocks, scale, np.cumsum(depth)[place] > 0)

        selected = selected[np.argsort(both[selected], kind="stable")]
        distance = np.diff(selected)
        alike = np.flatnonzero((both[selected[1:]] == both[selected[:-1]]) & (distance >= scale) & (distance <= 2 * scale))
        runs = np.concatenate([runs, _extended(line, place[selected[alike]], distance[alike])])
        blocks, width, scale = both, 2 * scale, 2 * scale
    # The same stretch may have been found with multiples of its period.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, :2] -= np.searchsorted(first + np.arange(len(first)), runs[:, :1], "right")
    return runs


def _joined(blocks: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice as many words, from those of the next ``width`` words at each position."""
    return mix(blocks * np.uint64(0x9E3779B97F4A7C15) + np.roll(blocks, -width))


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> bytes:
    """A text's words joined by spaces, without what its runs repeat; places in ``runs`` are the text's own."""
    parts, at = [], 0
    for start, end in sorted((start + period, end) for start, end, period in runs.tolist()):
        if start > at:
            parts.append((at, start))
        at = max(at, end)
    if at < len(starts):
        parts.append((at, len(starts)))
    return b" ".join(b" ".join(data[starts[a]:ends[b - 1]].tobytes().split()) for a, b in parts)


def collapse_runs(df: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The runs of every text and the text without their repetitions: ``key, runs, text``.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and ``period`` in words, by
    start and period. Words are separated by ASCII white space and compared exactly. ``text`` holds
    the remaining words, joined by single spaces. A null text is an empty one. Rows are independent
    of each other, so repeated rows and keys give repeated results.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, first = word_spans(data, offsets)
                runs = find_runs(word_hashes(data, starts, ends, fold_case=False), first)
                bounds = np.searchsorted(runs[:, 0], first)
                texts = []
                for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    own = runs[bounds[i]:bounds[i + 1]] - [a, a, 0]
                    texts.append(_collapsed(data, starts[a:b], ends[a:b], own))
                start = runs[:, 0] - np.repeat(first[:-1], np.diff(bounds))
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(start), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                    names=["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)), lists, pa.array(texts, pa.binary()).cast(pa.string())],
                    names=[key, "runs", "text"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(F.col(key), F.col(text).cast("string").alias("text")).mapInArrow(
        collapse, f"`{key}` {kind}, runs array<struct<start: long, length: long, period: long>>, text string")


def longest_run(runs: Column) -> Column:
    """The longest of the ``runs``, the first of several; null if there are none."""
    ranked = F.transform(runs, lambda r: F.struct(
        r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"), r.alias("run")))
    return F.array_max(ranked)["run"]


def repetitive_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold runs, with their runs and the text without the repetitions."""
    return collapse_runs(documents(spark, data_dir)).where(F.size("runs") > 0)
