"""Vectorised hashing of words and word sequences over Arrow text columns.

Words are runs of bytes other than ASCII white space (``\\x20``, ``\\x09``-``\\x0D``). Hashes
are 64-bit and depend on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, which bounds the arrays in use.
BLOCK_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


def powers(n: int, base: int = _BASE) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    A row longer than the limit makes a block of its own. Null texts are empty.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word.

    The last array has one entry more than there are texts. Words never span texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | starts_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | starts_text))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word ``data[start:end]``, lower-cased unless ``fold_case`` is off."""
    table = _BYTE_VALUE[_LOWER] if fold_case else _BYTE_VALUE
    lengths = ends - starts
    reach = np.cumsum(lengths)
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # in pieces of bounded size, of which a very long word is one
        done = reach[first] - lengths[first]
        last = max(first + 1, int(np.searchsorted(reach, done + BLOCK_BYTES, "right")))
        if lengths[first] > BLOCK_BYTES:
            last, out[first] = first + 1, _long_word_sum(table, data[starts[first]:ends[first]])
        else:
            size = lengths[first:last]
            before = np.cumsum(size) - size
            place = np.arange(size.sum()) - np.repeat(before, size)
            values = table[data[place + np.repeat(starts[first:last], size)]]
            out[first:last] = np.add.reduceat(values * powers(int(size.max()))[place], before)
        first = last
    return mix(out + lengths.astype(np.uint64))


def _long_word_sum(table: np.ndarray, word: np.ndarray) -> np.uint64:
    """The sum of a word's byte values times powers of the base, computed piece by piece."""
    steps, total = powers(BLOCK_BYTES), 0
    for at in range(0, len(word), BLOCK_BYTES):
        part = table[word[at:at + BLOCK_BYTES]]
        total += int((part * steps[:len(part)]).sum(dtype=np.uint64)) * pow(_BASE, at, 2 ** 64)
    return np.uint64(total % 2 ** 64)


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive word hashes."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size, np.uint64)
    for k, p in enumerate(powers(size + 1)[1:]):
        total += words[k:k + n] * p
    return mix(total)
