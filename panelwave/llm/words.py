"""Words of many texts at once, as 64-bit hashes.

A word is a run of digits, letters a-z (A-Z count as these) and characters
beyond ASCII.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BYTES_AT_ONCE = 1 << 20
_BASE = 0x9E3779B97F4A7C15

_FOLD = np.zeros(256, np.uint8)
_FOLD[48:58] = range(48, 58)
_FOLD[65:91] = range(97, 123)
_FOLD[97:123] = range(97, 123)
_FOLD[128:] = range(128, 256)
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Each number scrambled so that all its bits count."""
    numbers = (numbers ^ (numbers >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts in a row: their hashes, where they lie in ``data``, and how many each text has."""

    first_text: int
    counts: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    def strings(self, first: int, end: int) -> list[str]:
        """Words ``first`` to ``end``, in lower case."""
        return [
            self.data[self.starts[k] : self.ends[k]].translate(LOWER).decode("utf-8", "replace")
            for k in range(first, end)
        ]


def words_of(texts: pa.Array, fold: np.ndarray = _FOLD) -> Iterator[Words]:
    """The words of an array of texts without nulls, about a megabyte of whole texts at a time.

    ``fold`` gives the number that each byte counts as, 0 for bytes between words.
    """
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = memoryview(texts.buffers()[2]) if texts.buffers()[2] else memoryview(b"")
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BYTES_AT_ONCE, "right")) - 1)
        own = data[offsets[first] : offsets[end]]
        yield _split(first, own, offsets[first : end + 1] - offsets[first], fold)
        first = end


def _split(first: int, data: memoryview, offsets: np.ndarray, fold: np.ndarray) -> Words:
    folded = fold[np.frombuffer(data, np.uint8)]
    # a border before each byte that doesn't continue the word before it
    inside = np.zeros(len(folded) + 1, bool)
    inside[1:] = folded != 0
    begins, stops = inside[1:].copy(), inside[1:].copy()
    begins[1:] &= ~inside[1:-1]
    stops[:-1] &= ~inside[2:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(folded))]
    begins[borders] = inside[1:][borders]
    stops[borders - 1] = inside[1:][borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    up, down = _powers(max(BYTES_AT_ONCE, 1 << int(len(folded)).bit_length()))
    sums = np.zeros(len(folded) + 1, np.uint64)
    np.cumsum(folded * up[: len(folded)], dtype=np.uint64, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(first, np.diff(np.searchsorted(starts, offsets)), hashes, starts, ends, bytes(data))
