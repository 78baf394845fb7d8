"""Simple-8b coding of unsigned integers into 64-bit words.

The top 4 bits of a word select how many values share the other 60 bits: from 60
values of one bit to one value of 60 bits. Selector 0 is an escape: the next
word is one raw 64-bit value. Values are coded in blocks that start at a word of
their own, so all blocks are packed and unpacked with array operations at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values in a word by selector 1, 2, ...; each gets 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS
# By all 16 values of a word's top bits; raw words may show any.
_COUNT_OF = np.array([1, *COUNTS, 1])
_BITS_OF = np.array([60, *BITS, 60], np.uint64)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    # The exponent of the nearest double; above 2**53 it may be one too many, which only costs room.
    return np.maximum((values.astype(np.float64).view(np.int64) >> 52) - 1022, 0).astype(np.int8)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words, and for each block of ``BLOCK`` values the index of its first word."""
    values = np.asarray(values, np.uint64)
    if not len(values):
        return values, np.zeros(0, np.int64)
    blocks = -(-len(values) // BLOCK)
    # Each block is followed by zeros, so that its last word can be filled up.
    padded = np.zeros((blocks, BLOCK + 60), np.uint64)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[:len(values)] = values
    padded[:, :BLOCK] = full.reshape(blocks, BLOCK)
    widths = _bit_lengths(padded.ravel())
    # widest[k]: the largest width among the k values from each place on.
    widest = {1: widths}
    for k in (2, 4, 8, 16, 32):
        half = widest[k // 2]
        widest[k] = np.maximum(half, np.append(half[k // 2:], np.zeros(k // 2, np.int8)))
    # Where a count doesn't fit, no larger one does, so each count that fits lowers the selector by one.
    places = len(widths) - 60
    selector = np.full(places, len(COUNTS) + 1, np.int8)
    for count, bits in zip(COUNTS.tolist(), BITS.tolist()):
        k = 1 << (count.bit_length() - 1)
        selector -= np.maximum(widest[k][:places], widest[k][count - k:][:places]) <= bits
    selector[selector > len(COUNTS)] = 0
    size = np.full(blocks, BLOCK)
    size[-1] = len(values) - (blocks - 1) * BLOCK
    # Follow the words of all blocks side by side.
    row, at, found = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(row):
        place = row * (BLOCK + 60) + at
        found.append(place)
        at = at + _COUNT_OF[selector[place]]
        more = at < size[row]
        row, at = row[more], at[more]
    places = np.sort(np.concatenate(found))
    chosen = selector[places]
    width = 1 + (chosen == 0)
    first = np.cumsum(width) - width
    words = np.zeros(int(width.sum()), np.uint64)
    flat = padded.ravel()
    for number in np.unique(chosen):
        mine = chosen == number
        if number == 0:
            words[first[mine] + 1] = flat[places[mine]]
            continue
        shifts = np.arange(COUNTS[number - 1], dtype=np.uint64) * np.uint64(BITS[number - 1])
        group = flat[places[mine][:, None] + np.arange(COUNTS[number - 1])]
        words[first[mine]] = np.bitwise_or.reduce(group << shifts, axis=1) | np.uint64(int(number) << 60)
    starts = np.searchsorted(places, np.arange(blocks) * (BLOCK + 60))
    return words, np.append(first, len(words))[starts].astype(np.int64)


def decode(words: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values of some whole blocks; ``starts`` are the blocks' first words."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for at in np.flatnonzero(selector == 0):  # rare: only values of over 60 bits are escaped
        if not raw[at]:
            raw[at + 1] = True
    escape = (selector == 0) & ~raw
    counts = np.where(escape, 0, np.where(raw, 1, _COUNT_OF[selector]))
    before = np.cumsum(counts) - counts
    word = np.repeat(np.arange(len(words)), counts)
    place = np.arange(len(word)) - before[word]
    bits = _BITS_OF[selector[word]]
    out = (words[word] >> (place.astype(np.uint64) * bits)) & ((np.uint64(1) << bits) - np.uint64(1))
    out[raw[word]] = words[word][raw[word]]
    # Drop what only fills up the last word of a block.
    begin = np.append(before, len(word))[starts]
    within = np.arange(len(word)) - np.repeat(begin, np.diff(np.append(begin, len(word))))
    return out[within < BLOCK][:count]
