"""Enhanced suffix arrays of token sequences, built with array operations."""

from __future__ import annotations

import numpy as np


def enhanced_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, lcp)``: suffix starts in sorted order and what each shares with the one before it.

    Ranks over 1, 2, 4, ... tokens are refined until no two suffixes tie; only
    suffixes that still tie are sorted again.  Two ranks that agree at a level
    stand for that many equal tokens, which gives the common prefixes from the
    longest level down.
    """
    size = len(tokens)
    if not size:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    rank, tied = _ranked(tokens)
    levels, width = [rank], 1
    while len(tied):
        after = np.zeros(len(tied), dtype=np.int64)
        inside = tied + width < size
        after[inside] = rank[tied[inside] + width] + 1
        # Both ranks in one number: a single sort, and ties may come in any order.
        key = rank[tied] * (size + 1) + after
        by = np.argsort(key)
        ordered = key[by]
        old = ordered // (size + 1)
        both = _group_starts(ordered)
        rank = rank.copy()
        rank[tied[by]] = old + both - _group_starts(old)
        levels.append(rank)
        width *= 2
        tied = tied[_in_ties(by, ordered)]
    order = np.empty(size, dtype=np.int64)
    order[rank] = np.arange(size)

    lcp = np.zeros(size, dtype=np.int64)
    pairs = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    a, b, shared = order[pairs - 1], order[pairs], np.zeros(len(pairs), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < size) & (y < size)
        equal = np.zeros(len(pairs), dtype=bool)
        equal[inside] = levels[level][x[inside]] == levels[level][y[inside]]
        shared[equal] += 1 << level
    lcp[pairs] = shared
    return order, lcp


def _ranked(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of smaller tokens for each token, and the places of those that occur again."""
    by = np.argsort(tokens)
    ordered = tokens[by]
    rank = np.empty(len(tokens), dtype=np.int64)
    rank[by] = _group_starts(ordered)
    return rank, np.flatnonzero(_in_ties(by, ordered))


def _in_ties(by: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values equal another one, given the order ``by`` that sorts them and the sorted values."""
    same = ordered[1:] == ordered[:-1]
    tie = np.empty(len(by), dtype=bool)
    tie[by] = np.append(same, False) | np.append(False, same)
    return tie


def _group_starts(values: np.ndarray) -> np.ndarray:
    """For sorted values, the index at which each one's run of equals begins."""
    first = np.concatenate([[True], values[1:] != values[:-1]])
    return np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))


def longest_repeats(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest string that starts there and occurs again.

    The deepest common-prefix interval that holds a suffix has the larger of
    the suffix's two neighbouring common prefixes as its length.
    """
    repeat = np.empty(len(order), dtype=np.int64)
    repeat[order] = np.maximum(lcp, np.append(lcp[1:], 0)) if len(order) else lcp
    return repeat


def covered(starts: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """Mask of the places covered by any span of ``lengths`` from ``starts``."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0


def stretches(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]
