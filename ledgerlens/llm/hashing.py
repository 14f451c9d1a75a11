"""Vectorised 64-bit hashes of the words and windows of a text."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(0x5EED)
_BYTE = _RNG.integers(0, 1 << 64, (2, 256), dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_powers: list[np.ndarray] = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread all bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class HashSet:
    """A set of 64-bit hashes that is asked for many at once; a table of their first bits rules most others out."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values)
        self.firsts = np.zeros(1 << 20 if len(values) else 1, dtype=bool)
        if len(values):
            self.firsts[self.values >> np.uint64(44)] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.values):
            return np.zeros(len(hashes), dtype=bool)
        found = self.firsts[hashes >> np.uint64(44)]
        asked = hashes[found]
        found[found] = self.values[np.minimum(np.searchsorted(self.values, asked), len(self.values) - 1)] == asked
        return found


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, grown by doubling and kept by the worker."""
    while len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            known = _powers[i]
            _powers[i] = np.concatenate([known, known * np.uint64(pow(base, len(known), 1 << 64))])
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: int = 0) -> np.ndarray:
    """Hash of ``data[start:end]`` for each span of a byte array; equal bytes hash alike wherever they stand.

    The hashes of ``table`` 0 and 1 are independent of each other.
    """
    prefix, inverse = _prefix_sums(data, table)
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """``span_hashes`` of all spans of ``width`` bytes."""
    prefix, inverse = _prefix_sums(data, 0)
    count = max(0, len(data) - width + 1)
    return mix((prefix[width : width + count] - prefix[:count]) * inverse[:count] + np.uint64(width))


def _prefix_sums(data: np.ndarray, table: int) -> tuple[np.ndarray, np.ndarray]:
    power, inverse = _power_tables(len(data) + 1)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[table][data] * power[: len(data)], out=prefix[1:])
    return prefix, inverse


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word between ASCII white space; NULL and blank texts have none."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    inside = np.concatenate([[False], ~_WHITE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return span_hashes(data, edges[::2], edges[1::2])
