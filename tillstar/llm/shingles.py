"""Word n-grams (shingles) of many texts as sets of 64-bit hashes."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

# One odd multiplier per place in a shingle: powers, so that swapped words don't cancel out.
PLACES = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(64)], np.uint64)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, texts in a row, and how many each has.

    Words are what ASCII white space separates, with A-Z in lower case. A text with fewer
    words than size has one shingle of all its words; one without words has none.
    """
    words = [(t or b"").lower().split() for t in texts.cast(pa.binary()).to_pylist()]
    counts = np.array([len(w) for w in words], np.int64)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.uint64), counts
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, total)
    starts = np.cumsum(counts) - counts
    left = np.repeat(starts + counts, counts) - np.arange(total)  # words from each one to its text's end
    mixed = np.zeros(total, np.uint64)
    for k in range(min(size, total)):
        part = hashed[k:] * PLACES[k]
        part[left[:total - k] <= k] = 0
        mixed[:total - k] += part
    whole = left >= size
    short = starts[(counts > 0) & (counts < size)]
    whole[short] = True
    mixed[short] += left[short].astype(np.uint64)
    mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(29)
    text = np.repeat(np.arange(len(counts)), counts)[whole]
    mixed = mixed[whole]
    order = np.lexsort((mixed, text))
    text, mixed = text[order], mixed[order]
    fresh = np.ones(len(mixed), bool)
    fresh[1:] = (mixed[1:] != mixed[:-1]) | (text[1:] != text[:-1])
    return mixed[fresh], np.bincount(text[fresh], minlength=len(counts))
