"""Encoding texts with the ``tokenizers`` library, each distinct piece once."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tarmac.llm.words import text_blocks

#: Pieces one worker remembers at most, which bounds its memory.
MAX_PIECES = 1_000_000
#: Texts are cut and looked up in blocks of about this many bytes.
BLOCK_BYTES = 4_000_000
#: Pieces given to the tokenizer at once.
_BATCH = 10_000


def _bytes(*values: int) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(values)] = True
    return found


_LETTER = _bytes(*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARK = _bytes(*b".,!|;:")
_VISIBLE = _bytes(*range(0x21, 0x7F))
# First bytes of characters that are surely not white space; all white space beyond ASCII starts with C2, E1, E2 or E3.
_SOLID = _VISIBLE | _bytes(*({*range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut texts, given as UTF-8 bytes, into pieces that can be encoded alone.

    A byte-level BPE pre-tokenizer always cuts before a space that has a character other than
    white space on either side, between a letter and a mark, and around a single line break.
    """
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = first[:-1].copy()
    before, after = np.append(np.uint8(0), data), np.append(data[1:], np.uint8(0))
    at = np.flatnonzero(data == ord(" "))
    starts[at[_VISIBLE[before[at]] | (_SOLID[after[at]] & ~first[at + 1])]] = True
    at = np.flatnonzero(_MARK[data])
    starts[at[_LETTER[before[at]]]] = True
    at = np.flatnonzero(data == ord("\n"))
    at = at[_VISIBLE[before[at]]]
    starts[at] = True
    at = at[_SOLID[after[at]] & ~first[at + 1]]
    starts[at + 1] = True
    return np.flatnonzero(starts)


class CachedTokenizer:
    """Encodes texts from a cache of pieces; one instance per worker process and vocabulary.

    Texts that hold one of the vocabulary's added tokens are encoded whole, as a cut may split it.
    When the cache is full, the pieces not used since it was last half full are forgotten.
    """

    _loaded: dict[str, CachedTokenizer] = {}

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @classmethod
    def load(cls, vocabulary: str) -> CachedTokenizer:
        if vocabulary not in cls._loaded:
            cls._loaded[vocabulary] = cls(vocabulary)
        return cls._loaded[vocabulary]

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of every piece, as the bytes of 32-bit integers."""
        if len(self.recent) > MAX_PIECES // 2:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        unknown = []
        for piece in [p for p in pieces if p not in recent]:
            if piece in older:
                recent[piece] = older[piece]
            else:
                unknown.append(piece)
        for at in range(0, len(unknown), _BATCH):
            batch = unknown[at:at + _BATCH]
            for piece, coded in zip(batch, self.tokenizer.encode_batch_fast(batch, add_special_tokens=False)):
                recent[piece] = array("I", coded.ids).tobytes()
        return [recent[p] for p in pieces]

    def _encode_block(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        starts = piece_starts(data, offsets)
        pieces = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)).dictionary_encode()
        coded = self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = np.frombuffer(b"".join(coded), np.uint32)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        begins, which = np.cumsum(sizes) - sizes, pieces.indices.to_numpy()
        ends = np.append(0, np.cumsum(sizes[which]))
        joined = ids[np.repeat(begins[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(starts, offsets)].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield joined[start:end]

    def encode(self, texts: list[str] | pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, without special tokens around it."""
        column = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        whole = np.zeros(len(column), bool)
        for token in self.added:
            whole |= pc.match_substring(column, token).to_numpy(zero_copy_only=False)
        others = (ids for _, *block in text_blocks(column.filter(pa.array(~whole)) if whole.any() else column, BLOCK_BYTES)
                  for ids in self._encode_block(*block))
        for i, alone in enumerate(whole.tolist()):
            if alone:
                yield np.array(self.tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids, np.uint32)
            else:
                yield next(others)
