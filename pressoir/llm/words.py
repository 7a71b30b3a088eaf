"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  Texts come as one byte array with offsets (``batches.text_bytes``); words and
windows never cross from one text into the next.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Java and Python pattern of a run of the six white-space characters.
SPACES = r"[\x20\x09-\x0D]+"
#: Java pattern of a word.
WORD = r"[^\x20\x09-\x0D]+"

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a slice of texts: byte ranges, the text of each, and each text's first word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    n = len(data)
    edge = np.ones(n + 2, bool)  # edge[i + 1]: byte i is white space, or outside
    edge[1:n + 1] = IS_SPACE[data]
    word = ~edge[1:n + 1]
    opens = edge[:n].copy()
    opens[offsets[:-1][offsets[:-1] < n]] = True
    closes = edge[2:].copy()
    closes[offsets[1:][offsets[1:] > 0] - 1] = True
    start = np.flatnonzero(word & opens)
    end = np.flatnonzero(word & closes) + 1
    first = np.searchsorted(start, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    return Words(start, end, text, first)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range (equal bytes, equal hash)."""
    n = len(data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, n), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, n + 1)[start])


def hash_windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words of one text, and their first words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += hashes[k:k + n]
    at = np.flatnonzero(words.text[:n] == words.text[size - 1:])
    return mix(out[at]), at


def sum_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``offsets`` (0 for empty ranges)."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
