"""Split texts into the pieces that byte-level BPE encodes one by one.

The split pattern of the byte-level vocabularies is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Its matches cover the whole text, so they are found from changes between
letters, numbers, white space and other characters, on whole arrays of bytes.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from mandi.llm.arrow_text import ranges, span_hash

OTHER, LETTER, NUMBER, BLANK = range(4)

# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    first = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    codes = np.frombuffer(first.encode("ascii"), np.uint8)
    kinds = np.where(codes == ord("L"), LETTER, np.where(codes == ord("N"), NUMBER, OTHER)).astype(np.uint8)
    kinds[WHITE_SPACE] = BLANK
    return kinds


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of multi-byte characters in UTF-8 bytes, and their code points."""
    lead = np.flatnonzero(data >= 0xC0)
    b = data[lead].astype(np.int64)
    size = 2 + (b >= 0xE0) + (b >= 0xF0)
    points = b & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        points[more] = (points[more] << 6) | (data[lead[more] + k] & 0x3F)
    return lead, points


def _byte_kinds(data: np.ndarray) -> np.ndarray:
    """The kind of each byte's character."""
    kinds = _kinds()[data]
    lead, points = code_points(data)
    kind = _kinds()[points]
    for k in range(4):
        here = lead[points >= (0, 0, 0x800, 0x10000)[k]] + k
        kinds[here] = kind[points >= (0, 0, 0x800, 0x10000)[k]]
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where each piece begins; pieces never cross from one text to the next."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    kinds = _byte_kinds(data)
    texts = np.zeros(n + 1, bool)
    texts[offsets] = True
    cut = np.ones(n + 1, bool)
    cut[1:n] = kinds[1:] != kinds[:-1]
    cut |= texts
    # The last white-space character before other text is a piece of its own,
    # or the first character of the next piece if it is an ordinary space.
    follow = np.flatnonzero(cut[1:n] & ~texts[1:n] & (kinds[:-1] == BLANK)) + 1
    last = follow - 1
    while (inside := (data[last] & 0xC0) == 0x80).any():
        last[inside] -= 1
    cut[last] = True
    cut[follow[data[follow - 1] == 32]] = False
    # Contractions split off only where a piece begins with the apostrophe.
    quotes = np.flatnonzero((data == 39) & cut[:n])
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    ends = offsets[np.searchsorted(offsets, quotes, "right")]
    for word in CONTRACTIONS:
        hit = quotes + len(word) < ends
        for k, letter in enumerate(word):
            hit &= padded[quotes + 1 + k] == letter
        at = quotes[hit]
        cut[at + 1] = False
        cut[at + 1 + len(word)] = True
    return np.flatnonzero(cut[:n])


class Codebook:
    """Token ids of pieces, each different piece encoded once per task.

    ``encode(data, starts, ends)`` returns the ids of many pieces, one after
    another, and how many each has. The book forgets its entries when they
    pass ``limit`` pieces, which bounds memory and never changes a result.
    """

    def __init__(self, encode: Callable, limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.at = self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def tokens(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of the texts, and the offsets of each text in them."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        keys, first, which = np.unique(span_hash(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.limit:
            self._clear()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            ids, size = self.encode(data, starts[first[new]], ends[first[new]])
            at = len(self.ids) + np.cumsum(size) - size
            merged = np.concatenate([self.keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self.keys = merged[order]
            self.at = np.concatenate([self.at, at])[order]
            self.size = np.concatenate([self.size, size])[order]
            self.ids = np.concatenate([self.ids, ids])
        found = np.searchsorted(self.keys, keys)[which]
        size = self.size[found]
        total = np.concatenate([[0], np.cumsum(size)])
        return self.ids[ranges(self.at[found], size)], total[np.searchsorted(starts, offsets)]
