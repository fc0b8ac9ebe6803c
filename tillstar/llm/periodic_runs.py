"""Stretches of words that repeat with a period, as loops of generated or scraped text do.

A run is a stretch whose words recur a fixed number of words later, at least twice in all,
and that no neighbouring word extends. Every run with a period near some length holds a
block of words at a multiple of a power of two, and the same block one period later. So each
block asks for its occurrences in the window of places where that copy may start. Several
occurrences in one window lie at equal distances; such a progression stands for the periods
it can give.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillstar.llm.columns import list_array, with_text_results
from tillstar.llm.range_successor import Successors, block_intervals

# Words that a run has at least.
MIN_WORDS = 12

# Words compared at a time around a candidate, before it is followed to its ends on its own.
FIRST_LOOK = 32


class Matches:
    """Follows, in one text after the other, how far words recur a period later."""

    def __init__(self, words: np.ndarray):
        """words begin and end with separators; each separator is a number of its own."""
        self.words = words
        self.latest: dict[int, list[tuple[int, int]]] = {}

    def likely(self, at: np.ndarray, periods: np.ndarray, need: np.ndarray) -> np.ndarray:
        """Which stretches of recurring words around the places may be as long as needed."""
        found = np.zeros(len(at), np.int64)
        for step in (1, -1):
            place, left = at + min(step, 0), np.arange(len(at))
            for _ in range(FIRST_LOOK):
                left = left[self.words[place[left]] == self.words[place[left] + periods[left]]]
                if not len(left):
                    break
                found[left] += 1
                place[left] += step
            found[left] = np.maximum(found[left], need[left])
        return found >= need

    def run(self, at: int, period: int) -> tuple[int, int]:
        """Start and end of the longest stretch with the period around a place that recurs.

        Places mostly ascend, so the two latest stretches of a period answer for most of them.
        """
        known = self.latest.setdefault(period, [])
        for low, high in known:
            if low <= at < high - period:
                return low, high
        ends = []
        for step in (1, -1):
            place, size = at, FIRST_LOOK
            while True:
                size *= 2
                low, high = (place, min(place + size, len(self.words) - period)) if step > 0 else (max(0, place - size), place)
                differs = self.words[low:high] != self.words[low + period:high + period]
                if differs.any():
                    ends.append(low + int(differs.argmax()) if step > 0 else high - int(differs[::-1].argmax()))
                    break
                place = high if step > 0 else low
        self.latest[period] = [(ends[1], ends[0] + period), *known[:1]]
        return self.latest[period][0]


def windows(longest: int, min_words: int) -> dict[int, list[tuple[int, int]]]:
    """For each length of blocks, the periods (first, last) whose runs always hold a block and its copy.

    A block that starts less than its length after the run does must end a period before the run.
    """
    periods = np.arange(1, longest // 2 + 1)
    lengths = 1 << np.frexp((np.maximum(min_words, 2 * periods) - periods + 1) // 2)[1] - 1
    found: dict[int, list[tuple[int, int]]] = {}
    for part in np.split(periods, np.flatnonzero(np.diff(lengths)) + 1):
        if len(part):
            length = int(lengths[part[0] - 1])
            found.setdefault(length, []).extend(
                (int(k), int(min(k + length - 1, part[-1]))) for k in range(part[0], part[-1] + 1, length))
    return found


def progression_periods(matches: Matches, block: int, first: int, step: int, last: int) -> list[int]:
    """Periods that copies of a block at first, first + step, ..., last can belong to.

    The block itself has the period step, and so have the stretches around it and around its
    copies. If both are one stretch, no longer period is its smallest. Otherwise a period must
    carry an end of one stretch to that of the other, unless the stretches meet: then each
    copy may give a run across the place where they do.
    """
    (low, high), (next_low, next_high) = matches.run(block, step), matches.run(first, step)
    copies = range(first - block, last - block + 1, step)
    if low == next_low:
        return [step] if step in copies else []
    found = {next_low - low, next_high - high}
    if next_low <= high:
        found.update(q for q in copies if min(high, next_high - q) - max(low, next_low - q) >= q)
    return [q for q in found if q in copies]


def periodic_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> np.ndarray:
    """Start, length and smallest period of every run, by start and period.

    words are numbers; a separator, which no other number equals, stands at both ends and
    between texts. longest is the number of words in the longest text.
    """
    wanted = windows(longest, min_words)
    if longest < min_words or not wanted:
        return np.zeros((0, 3), np.int64)
    blocks = []
    for length, order, low, high in block_intervals(words, max(wanted)):
        if length in wanted:
            at = np.arange(0, len(words), length)
            at = at[high[at] - low[at] > 1]
            blocks.append((length, at, low[at], high[at]))
    successors, matches = Successors(order), Matches(words)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length, *block in blocks:
        # Most blocks have no copy near them, so all windows are asked about at once first.
        block = successors.within(*block, wanted[length][0][0], wanted[length][-1][1])[0]
        for nearest, farthest in wanted[length]:
            (block_at, low, high), start, count = successors.within(*block, nearest, farthest)
            first, last = successors.pick(low, high, start), successors.pick(low, high, start + count - 1)
            few = count <= 2
            places += [block_at[few], block_at[few]]
            periods += [first[few] - block_at[few], last[few] - block_at[few]]
            for b, f, l, n in zip(*(v[~few].tolist() for v in (block_at, first, last, count))):
                more = progression_periods(matches, b, f, (l - f) // (n - 1), l)
                places.append(np.full(len(more), b))
                periods.append(np.array(more, np.int64))
    place, period = np.concatenate(places), np.concatenate(periods)
    likely = matches.likely(place, period, np.maximum(min_words - period, period))
    order = np.lexsort((place[likely], period[likely]))
    found: dict[tuple[int, int], int] = {}
    last_period = end = 0
    for at, q in zip(place[likely][order].tolist(), period[likely][order].tolist()):
        if q == last_period and at < end - q:
            continue
        start, end = matches.run(at, q)
        last_period = q
        if end - start >= max(min_words, 2 * q):
            found.setdefault((start, end), q)  # the smallest period comes first
    return np.array(sorted((start, end - start, q) for (start, end), q in found.items()), np.int64).reshape(-1, 3)


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Find the runs of every text, and the text without their repetitions.

    Words are what ASCII white space separates. Returns ``row`` (the columns of docs),
    ``runs`` (start, length and smallest period in words, by start and period) and
    ``collapsed``: the words that no run repeats, joined by single spaces. A null or empty
    text, or one with too few words, has no runs; rows that repeat are judged each.
    """
    def compute(texts: pa.Array) -> list[pa.Array]:
        split = [(t or b"").split() for t in texts.cast(pa.binary()).to_pylist()]
        counts = np.array([len(w) for w in split], np.int64)
        numbers: dict[bytes, int] = {}
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in chain.from_iterable(split)), np.int64, int(counts.sum()))
        separators = len(numbers) + np.arange(len(counts) + 1)
        begins = np.cumsum(counts + 1) - counts
        words = np.insert(ids, np.concatenate([np.cumsum(counts) - counts, [len(ids)]]), separators)
        runs = periodic_runs(words, int(counts.max(initial=0)), min_words)
        text = np.searchsorted(begins, runs[:, 0], "right") - 1
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(dropped) == 0
        collapsed = [b" ".join(w if mask.all() else [v for v, k in zip(w, mask.tolist()) if k])
                     for w, a, n in zip(split, begins.tolist(), counts.tolist()) for mask in [kept[a:a + n]]]
        fields = [runs[:, 0] - begins[text], runs[:, 1], runs[:, 2]]
        structs = pa.StructArray.from_arrays([pa.array(f) for f in fields], names=["start", "length", "period"])
        return [list_array(structs, np.bincount(text, minlength=len(counts))),
                pa.array(collapsed, pa.binary()).cast(pa.string())]

    run = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
    return with_text_results(docs, [StructField("runs", ArrayType(run)), StructField("collapsed", StringType())], compute)
