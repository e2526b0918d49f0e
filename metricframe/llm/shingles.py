"""Sets of hashed word shingles, computed for many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

#: White space and, per byte, a random number: A-Z as a-z, 0 for white space.
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_CODE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODE[65:91] = _CODE[97:123]
_CODE[_SPACE] = 0

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, n: int) -> np.ndarray:
    """The first ``n`` powers (modulo 2**64) of the base or of its inverse."""
    if len(_powers[direction]) < n:
        factors = np.full(n, _BASE if direction == "up" else _INVERSE, np.uint64)
        factors[0] = 1
        _powers[direction] = np.cumprod(factors)
    return _powers[direction][:n]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-cased word of all texts in order, and each text's number of words.

    A word's hash is a polynomial in its bytes, taken for all words by one multiplication and one
    segmented sum over the column's buffer.
    """
    texts = texts.cast(pa.large_string())
    n = len(texts)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    space = _SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    starts[first] = ~space[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    sums = np.add.reduceat(_CODE[data] * _power("up", len(data)), at)
    words = _mixed(sums * _power("down", len(data))[at])
    return words, np.bincount(np.searchsorted(offsets, at, side="right") - 1, minlength=n)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; without words, none.
    """
    words, counts = _word_hashes(texts)
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        grams = _mixed(grams * _BASE + words[k:k + len(grams)])
    ends = np.cumsum(counts)
    out = []
    for start, n in zip((ends - counts).tolist(), counts.tolist(), strict=True):
        if n >= size:
            out.append(np.unique(grams[start:start + n - size + 1]))
        else:
            whole = np.full(min(n, 1), n, np.uint64)
            for w in words[start:start + n]:
                whole = _mixed(whole * _BASE + w)
            out.append(whole)
    return out
