"""Context-tree weighting over bytes: how likely each byte is after the bytes before it.

A byte is decided bit by bit. For each bit, a tree of contexts (no byte before, the last one,
the last two, ...) holds how often the bit was 0 and 1. Every context has its own
Krichevsky-Trofimov estimate, and the estimates of all depths are mixed, weighted by how well
each would have coded what was counted. Contexts that share their last CUT bytes form a part
that is worked out on its own; the depths above are few numbers and join the parts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bytes of context at most, and those that all contexts of a part share.
DEPTH, CUT = 5, 2

# Stands before a text, so that its first bytes have a context, and after it. Not a byte of UTF-8.
EDGE = 255

# Sums of logarithms up to so many counts come from a table, beyond it from Stirling's series.
TABLE = 4096
HALVES = np.concatenate([[0], np.cumsum(np.log(np.arange(TABLE) + 0.5))])
WHOLES = np.concatenate([[0], np.cumsum(np.log(np.arange(TABLE) + 1.0))])


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function, for large x."""
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x ** 3)


def log_sum(table: np.ndarray, first: float, count: np.ndarray) -> np.ndarray:
    """log(first) + log(first + 1) + ..., so many terms; the table has the first sums."""
    few = np.minimum(count, TABLE)
    return np.where(count <= TABLE, table[few], table[TABLE] - log_gamma(np.array(TABLE + first)) + log_gamma(
        np.maximum(count, TABLE) + first))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability of a sequence with so many zeros and ones, as a logarithm."""
    return log_sum(HALVES, 0.5, zeros) + log_sum(HALVES, 0.5, ones) - log_sum(WHOLES, 1.0, zeros + ones)


def weigh(own: np.ndarray, deeper: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight of a context's own estimate against longer contexts, and the mixed log probability."""
    return 1 / (1 + np.exp(np.clip(deeper - own, -700, 700))), np.logaddexp(own, deeper) - np.log(2)


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of each text, and one EDGE after it, with its context in one number: the last
    byte of context leads, the byte itself ends it. Also, how many numbers each text has.
    """
    lengths = np.diff(offsets)
    place = np.arange(len(data)) + np.repeat(np.arange(len(lengths)) + 1, lengths) * DEPTH
    padded = np.full(len(data) + (len(lengths) + 1) * DEPTH, EDGE, np.uint64)
    padded[place] = data
    strings = padded.copy()
    for k in range(1, DEPTH + 1):
        strings[k:] |= padded[:-k] << np.uint64(8 * (DEPTH + 1 - k))
    ends = np.cumsum(lengths + DEPTH)
    wanted = np.ones(len(padded), bool)
    wanted[:DEPTH] = False
    for k in range(1, DEPTH):
        wanted[ends + k] = False
    return strings[wanted], lengths + 1


@dataclass
class Level:
    """Contexts of one depth: the estimate of the bit in question, and the weight against deeper ones."""

    node: np.ndarray  # of each string, its context and leading bits
    zeros: np.ndarray  # per node, as all below
    ones: np.ndarray
    weight: np.ndarray
    mixed: np.ndarray

    def chance(self, bit: np.ndarray) -> np.ndarray:
        n = np.where(bit, self.ones[self.node], self.zeros[self.node])
        return (n + 0.5) / (self.zeros + self.ones + 1)[self.node]


def bit_levels(strings: np.ndarray, counts: np.ndarray, place: int) -> list[Level]:
    """The levels from DEPTH up to CUT for one of the eight bits of a byte; strings ascend."""
    bit = (strings >> np.uint64(7 - place) & np.uint64(1)).astype(bool)
    levels: list[Level] = []
    for depth in range(DEPTH, CUT - 1, -1):
        context = strings >> np.uint64(8 * (DEPTH + 1 - depth))
        name = context << np.uint64(8) | (strings & np.uint64(255)) >> np.uint64(8 - place)
        found, first, node = np.unique(name, return_index=True, return_inverse=True)
        ones = np.bincount(node, np.where(bit, counts, 0), len(found)).astype(np.int64)
        zeros = np.bincount(node, np.where(bit, 0, counts), len(found)).astype(np.int64)
        own = log_estimate(zeros, ones)
        if levels:
            below = levels[-1]
            parent = np.empty(len(below.mixed), np.int64)
            parent[below.node] = node
            weight, mixed = weigh(own, np.bincount(parent, below.mixed, len(found)))
        else:
            weight, mixed = np.ones(len(found)), own
        levels.append(Level(node, zeros, ones, weight, mixed))
    return levels


def part_totals(strings: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the top of the tree, per last byte and leading bits (led by a 1): zeros, ones and log probability."""
    totals = []
    for place in range(8):
        top = bit_levels(strings, counts, place)[-1]
        leading = (strings & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - place)
        key = np.zeros(len(top.mixed), np.int64)
        key[top.node] = (strings >> np.uint64(8 * DEPTH) << np.uint64(8) | leading).astype(np.int64)
        found, group = np.unique(key, return_inverse=True)
        totals.append([found, *(np.bincount(group, v) for v in (top.zeros, top.ones, top.mixed))])
    return tuple(np.concatenate(column) for column in zip(*totals))


class TreeTop:
    """The contexts of no byte and of one byte, whose estimates all strings share."""

    def __init__(self, key: np.ndarray, zeros: np.ndarray, ones: np.ndarray, deeper: np.ndarray):
        """Totals of all parts: their sums per last byte and leading bits, as part_totals() gives them."""
        tables = np.zeros((3, 1 << 16))
        tables[:, key] = zeros, ones, deeper
        zeros, ones, deeper = tables
        self.levels = []
        for _ in range(2):
            whole = zeros.astype(np.int64), ones.astype(np.int64)
            weight, mixed = weigh(log_estimate(*whole), deeper)
            self.levels.append((zeros, ones, weight))
            zeros, ones, deeper = (np.tile(v.reshape(256, 256).sum(0), 256) for v in (zeros, ones, mixed))

    def log_chances(self, strings: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The logarithm (base 10) of how likely each string's last byte is after the others."""
        total = np.zeros(len(strings))
        for place in range(8):
            bit = (strings >> np.uint64(7 - place) & np.uint64(1)).astype(bool)
            chance = np.full(len(strings), 0.5)
            for level in bit_levels(strings, counts, place):
                weight = level.weight[level.node]
                chance = weight * level.chance(bit) + (1 - weight) * chance
            leading = (strings & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - place)
            key = (strings >> np.uint64(8 * DEPTH) << np.uint64(8) | leading).astype(np.int64)
            for zeros, ones, weight in self.levels:
                own = (np.where(bit, ones[key], zeros[key]) + 0.5) / (zeros[key] + ones[key] + 1)
                chance = weight[key] * own + (1 - weight[key]) * chance
            total += np.log10(chance)
        return total
