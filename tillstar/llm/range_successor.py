"""Occurrences of blocks of words inside given windows of a text.

Suffixes that begin with the same block are neighbours in suffix order. A wavelet tree over
the suffix positions tells, for many blocks at once, which of its occurrences come next
after a place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def block_intervals(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For lengths 1, 2, 4, ... up to longest: the length, suffixes in order of so many first
    words, and for each place the range of suffixes in it that begin as the words there do.

    Every order refines the one before, so a range holds the same suffixes in all later orders.
    """
    n, length, key = len(words), 1, words.astype(np.int64)
    while True:
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.flatnonzero(np.diff(ordered, prepend=ordered[0] - 1))
        sizes = np.diff(fresh, append=n)
        low, high = np.empty(n, np.int32), np.empty(n, np.int32)
        begin = np.repeat(fresh.astype(np.int32), sizes)
        low[order], high[order] = begin, begin + np.repeat(sizes.astype(np.int32), sizes)
        yield length, order, low, high
        if 2 * length > longest:
            return
        key = low * np.int64(n + 1)
        key[:-length] += low[length:] + 1
        length *= 2


class Successors:
    """A wavelet tree over suffix positions in suffix order."""

    def __init__(self, order: np.ndarray):
        self.levels, order = [], order.astype(np.int32)
        for shift in reversed(range(max(1, len(order).bit_length()))):
            bit = (order >> shift & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)])
            self.levels.append((shift, ones, len(order) - int(ones[-1])))
            order = np.concatenate([order[~bit], order[bit]])

    def before(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many of the suffixes in each range start before the place."""
        count = np.zeros(len(place), np.int32)
        for shift, ones, zeros in self.levels:
            a, b = ones[low], ones[high]
            bit = (place >> shift & 1).astype(bool)
            count += np.where(bit, high - low - b + a, 0)
            low, high = np.where(bit, zeros + a, low - a), np.where(bit, zeros + b, high - b)
        return count

    def pick(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The k-th smallest start, from 0, of the suffixes in each range."""
        found = np.zeros(len(k), np.int32)
        for shift, ones, zeros in self.levels:
            a, b = ones[low], ones[high]
            left = high - low - b + a
            bit = k >= left
            k = np.where(bit, k - left, k)
            found += bit.astype(np.int32) << shift
            low, high = np.where(bit, zeros + a, low - a), np.where(bit, zeros + b, high - b)
        return found

    def within(self, at: np.ndarray, low: np.ndarray, high: np.ndarray, nearest: int, farthest: int):
        """The blocks (place and range) that occur again so many words later, how many of their
        occurrences come before that window, and how many lie in it.
        """
        size = 1 << len(self.levels)
        start = self.before(low, high, np.minimum(at + nearest, size - 1))
        count = self.before(low, high, np.minimum(at + farthest + 1, size - 1)) - start
        some = np.flatnonzero(count)
        return (at[some], low[some], high[some]), start[some], count[some]
