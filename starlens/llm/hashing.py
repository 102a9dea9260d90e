"""Hashes of many byte ranges or words at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
#: A random number for each value of a byte.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64 - 1, 256, np.uint64)
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(log_size: int, base: int) -> np.ndarray:
    steps = np.full(1 << log_size, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class RangeHashes:
    """Hashes of any ranges of ``data``, after one pass over it.

    The hash of a range is a polynomial in BASE over its bytes, so equal ranges have equal hashes
    wherever they lie.
    """

    def __init__(self, data: np.ndarray, values: np.ndarray = BYTE_VALUES):
        log_size = max(16, len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _powers(log_size, BASE)[:len(data)], out=self._sums[1:])
        self._back = _powers(log_size, pow(BASE, -1, 1 << 64))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])


def in_parts(texts: list[bytes], most: int = 1 << 20) -> Iterator[slice]:
    """Slices of neighbouring texts of about ``most`` bytes together; a longer text stands alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > most or i - start >= 1 << 15):
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the number of the text that holds it."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = np.concatenate([[False], ~WHITE_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    firsts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
    return RangeHashes(data).of(starts, ends), np.searchsorted(firsts, starts, "right") - 1


def word_runs(hashes: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``length`` words and its text; a shorter text is one run."""
    total, whole = np.zeros(len(hashes), np.uint64), np.ones(len(hashes), bool)
    for k in range(length):
        n = len(hashes) - k
        if n <= 0:
            whole[:] = False
            break
        same = owner[k:] == owner[:n]
        total[:n] += np.where(same, mix(hashes[k:] + np.uint64(k + 1)) * np.uint64(2 * k + 3), 0).astype(np.uint64)
        whole[:n] &= same
        whole[n:] = False
    first = np.ones(len(owner), bool)
    first[1:] = owner[1:] != owner[:-1]
    kept = whole | first
    return mix(total[kept]), owner[kept]
