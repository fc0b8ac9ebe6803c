"""Scores of made-up texts, compared with a context tree of plain dictionaries."""

import collections
import functools
import math
import random

import pytest

from tillstar.llm.context_tree import DEPTH
from tillstar.llm.text_likelihood import score_texts


def bits_in_context(text):
    """Each bit of each byte, and of the end: leading bits, bit and the bytes before, the latest first."""
    padded = bytes([255] * DEPTH) + text + b"\xff"
    for k in range(DEPTH, len(padded)):
        for place in range(8):
            yield (padded[k] | 256) >> (8 - place), padded[k] >> (7 - place) & 1, padded[k - DEPTH:k][::-1]


def tree_scores(learned, texts):
    counts, longer = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)
    for text in learned:
        for leading, bit, context in bits_in_context(text):
            for depth in range(DEPTH + 1):
                counts[leading, context[:depth]][bit] += 1
                longer[leading, context[:depth - 1] if depth else None].add(context[:depth])

    @functools.cache
    def weight(leading, context):
        zeros, ones = counts.get((leading, context), (0, 0))
        own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
        if len(context) == DEPTH:
            return 1, own
        deeper = sum(weight(leading, c)[1] for c in longer.get((leading, context), ()))
        both = max(own, deeper) + math.log1p(math.exp(-abs(own - deeper)))
        return math.exp(own - both), both - math.log(2)

    for text in texts:
        total = 0
        for leading, bit, context in bits_in_context(text):
            chance = 0.5
            for depth in range(DEPTH, -1, -1):
                own, n = weight(leading, context[:depth])[0], counts.get((leading, context[:depth]), (0, 0))
                chance = own * (n[bit] + 0.5) / (sum(n) + 1) + (1 - own) * chance
            total += math.log10(chance)
        yield total


@pytest.mark.parametrize("most_sent", [1_000_000, 40, 0])
def test_scores_equal_a_plain_tree(spark, most_sent):
    rnd = random.Random(5)
    texts = [None, "", " ", "é", "A b a B", "A b a B", "q" * 3000, *(
        " ".join(rnd.choice(["the", "cat", "Cat", "sat", "é€", "x" * 9]) for _ in range(rnd.randint(0, 30))) for _ in range(30))]
    docs = spark.createDataFrame([(k, t, "a", 1) for k, t in enumerate(texts)], "doc_id long, text string, score string, n int")
    plain = [(t or "").encode().lower() for t in texts]
    learned = [t for k, t in enumerate(plain) if k % 3]
    words = collections.Counter(word for text in learned for word in [*text.split(), b"\n"])
    space = words.total() + len(words) + 1
    found = {r.row.doc_id: r for r in score_texts(docs, "doc_id % 3 <> 0", most_sent).collect()}
    for k, (text, score) in enumerate(zip(plain, tree_scores(learned, plain))):
        tokens = [*text.split(), b"\n"]
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (
            len(tokens), sum(words[t] > 0 for t in tokens), words.total())
        assert found[k].base_score == pytest.approx(sum(math.log10((words[t] + 1) / space) for t in tokens))
        assert found[k].score == pytest.approx(score)


def test_nothing_learned_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = score_texts(docs, "false").first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)
    assert score_texts(docs.limit(0), "true").collect() == []
