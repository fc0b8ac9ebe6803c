"""An FM-index over the words of one shard of text.

Words are positive numbers and 0 separates runs that no phrase may cross. The index
holds the Burrows-Wheeler transform of the shard in a wavelet matrix, whose ranks narrow
a phrase's range of suffixes word by word from its end, for many phrases at once.
Positions are stored for every run start and every SAMPLED-th word; others are found by
walking back to the nearest stored one.
"""

from __future__ import annotations

import numpy as np

from tillstar.llm.columns import ragged

SAMPLED = 16


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order; each separator counts as a word of its own."""
    separator = words == 0
    rank = np.where(separator, np.cumsum(separator) - 1, words.astype(np.int64) + int(separator.sum()))
    length = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-length] = rank[length:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        fresh = np.empty(len(rank), np.int64)
        fresh[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0) - 1
        if fresh.max() == len(rank) - 1 or length >= len(rank):
            return order
        rank, length = fresh, 2 * length


class WordIndex:
    def __init__(self, words: np.ndarray, n_words: int):
        """words: the shard, which ends with a separator; n_words: the largest possible number."""
        order = suffix_order(words)
        self.last = words[order - 1]  # the word before each suffix
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=n_words + 1))])
        stored = (order % SAMPLED == 0) | (self.last == 0)
        self.stored, self.stored_at, self.positions = stored, np.cumsum(stored) - 1, order[stored]
        self.levels = []
        left = self.last
        for shift in reversed(range(max(1, int(n_words).bit_length()))):
            bit = (left >> shift & 1).astype(bool)
            ones = np.concatenate([[0], np.cumsum(bit, dtype=np.int32)])
            self.levels.append((shift, ones, len(left) - int(ones[-1])))
            left = np.concatenate([left[~bit], left[bit]])

    def step(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For each word, its suffixes' first row plus how often it occurs in last[:row]."""
        low, high = np.zeros(len(rows), np.int64), rows
        for shift, ones, zeros in self.levels:
            bit = (words >> shift & 1).astype(bool)
            below, upto = ones[low], ones[high]
            low, high = np.where(bit, zeros + below, low - below), np.where(bit, zeros + upto, high - upto)
        return self.first_row[words] + high - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases are rows, filled up with 0."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in reversed(range(phrases.shape[1])):
            open_ = np.flatnonzero((lengths > k) & (low < high))
            words = phrases[open_, k]
            low[open_], high[open_] = self.step(words, low[open_]), self.step(words, high[open_])
        return low, high

    def locate(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The positions of the suffixes in all given ranges, range by range."""
        rows = ragged(low, high - low)
        found, walked, left = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            done = self.stored[rows]
            found[left[done]] = self.positions[self.stored_at[rows[done]]] + walked
            left, rows = left[~done], rows[~done]
            rows, walked = self.step(self.last[rows], rows), walked + 1
        return found
