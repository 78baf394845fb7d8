"""Two-stage suffix sorting over byte arrays.

Only suffixes that are smaller than their successor are sorted directly. Scanning
the buckets of equal first bytes in ascending order then puts every other suffix in
its place, because its successor has been placed before. Comparisons end after
``DEPTH`` bytes, beyond which the caller doesn't look.
"""

from __future__ import annotations

import numpy as np

DEPTH = 104


def _eight_bytes(text: np.ndarray) -> np.ndarray:
    """At every place the next eight bytes as one number that sorts like them."""
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out[:len(text) - i] |= text[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    return out


def _rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than its successor; a tie up to the end counts as smaller."""
    changes = np.flatnonzero(text[:-1] != text[1:])
    after = np.searchsorted(changes, np.arange(len(text)))
    up = np.append(text[changes] < text[changes + 1], True)
    return up[after]


def _sort_directly(places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Sort suffixes eight bytes at a time, looking further only where there are ties."""
    places = places[np.argsort(keys[places], kind="stable")]
    same = keys[places[1:]] == keys[places[:-1]]
    group = np.cumsum(np.append(True, ~same)) if len(places) else np.zeros(0, np.int64)
    for depth in range(8, DEPTH, 8):
        tied = np.flatnonzero(np.append(same, False) | np.append(False, same))
        if not len(tied):
            break
        mine, groups = places[tied], group[tied]
        key = keys[mine + depth]
        order = np.lexsort((key, groups))
        mine, key = mine[order], key[order]
        places[tied] = mine
        joined = (groups[1:] == groups[:-1]) & (key[1:] == key[:-1])
        same = np.zeros(len(places) - 1, bool)
        same[tied[:-1][joined]] = True
        group[tied] = np.cumsum(np.append(True, ~joined))
    return places


def sort_suffixes(text: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` places in the order of the suffixes that start there, and eight-byte keys.

    ``text`` must end with ``DEPTH`` zero bytes or more. Equal beginnings of up to ``DEPTH - 4``
    bytes stand next to each other.
    """
    keys, rises = _eight_bytes(text), _rises(text)
    # Placing a suffix needs its successor, and so on up to one that is sorted directly.
    places = np.arange(len(text))
    anchor = np.minimum.accumulate(np.where(rises, places, len(text))[::-1])[::-1]
    chosen = np.zeros(len(text) + 1, np.int32)
    np.add.at(chosen, wanted, 1)
    np.add.at(chosen, anchor[wanted] + 1, -1)
    chosen = np.cumsum(chosen[:-1]) > 0
    direct = _sort_directly(np.flatnonzero(chosen & rises), keys)
    induced = chosen & ~rises
    first_of = np.searchsorted(text[direct], np.arange(257))
    queues: dict[int, list[np.ndarray]] = {}
    ordered = []
    for byte in range(256):
        wave = np.concatenate(queues.pop(byte, [direct[:0]]))
        bucket = []
        while len(wave):  # a run of one byte is placed from its end to its start
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[induced[before] & (text[before] == byte)]
        bucket.append(direct[first_of[byte]:first_of[byte + 1]])
        placed = np.concatenate(bucket)
        ordered.append(placed)
        before = placed[placed > 0] - 1
        before = before[induced[before] & (text[before] > byte)]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
                queues.setdefault(int(text[part[0]]), []).append(part)
    ordered = np.concatenate(ordered)
    keep = np.zeros(len(text), bool)
    keep[wanted] = True
    return ordered[keep[ordered]], keys


def share_prefix(order: np.ndarray, keys: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix but the first shares ``length`` bytes (8 or more) with the one before it."""
    same = np.ones(max(len(order) - 1, 0), bool)
    for depth in [*range(0, length - 8, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = keys[order[left] + depth] == keys[order[left + 1] + depth]
    return same
