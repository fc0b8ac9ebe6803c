"""Runs of repeating words, compared with a search over all periods. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from tillstar.llm.periodic_runs import find_periodic_runs, periodic_runs


def runs_by_all_periods(words, min_words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k < len(words) - period:
            start = k
            while k < len(words) - period and words[k] == words[k + period]:
                k += 1
            if k - start + period >= max(min_words, 2 * period):
                found.setdefault((start, k + period), period)
            k += k == start
    return sorted((a, b - a, period) for (a, b), period in found.items())


def loops(rnd):
    """Few different words; mostly a loop with some words replaced, or nested loops."""
    kinds, n = rnd.choice([1, 2, 3, 5]), rnd.randint(0, 90)
    text = [rnd.randrange(kinds) for _ in range(rnd.randint(1, 14))] * 90
    text = text[:n] if rnd.random() < 0.7 else [rnd.randrange(kinds) for _ in range(n)]
    for _ in range(rnd.randint(0, 2) if n else 0):
        text[rnd.randrange(n)] = rnd.randrange(kinds)
    inner = ([0, 0, 1] * 8)[:rnd.randint(4, 20)]
    return text[:5] + inner * 2 + inner[:5] + text[:5] if rnd.random() < 0.2 else text


@pytest.mark.parametrize("min_words", [2, 7, 12, 20])
def test_runs_equal_a_search_over_all_periods(min_words):
    rnd = random.Random(min_words)
    for _ in range(400):
        texts = [loops(rnd) for _ in range(rnd.randint(1, 3))]
        words, expected = [100], []
        for k, text in enumerate(texts):
            expected += [(len(words) + a, n, period) for a, n, period in runs_by_all_periods(text, min_words)]
            words += [*text, 101 + k]
        found = periodic_runs(np.array(words), max(map(len, texts)), min_words)
        assert [tuple(run) for run in found.tolist()] == expected, texts


def test_documents_lose_repetitions_only(spark):
    loop = " ".join(["buy it now or"] * 4)
    texts = [None, "", " \n", "one two", f"Start  {loop} end", f"Start  {loop} end", "x " * 30_000]
    docs = spark.createDataFrame([(k, t, "a", 1) for k, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    found = {r.row.doc_id: ([tuple(run) for run in r.runs], r.collapsed) for r in find_periodic_runs(docs).collect()}
    assert found == {0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one two"), 4: ([(1, 16, 4)], "Start buy it now or end"),
                     5: ([(1, 16, 4)], "Start buy it now or end"), 6: ([(0, 30_000, 1)], "x")}
    assert find_periodic_runs(docs.limit(0)).collect() == []
