"""Basket mining against brute force, and the approximate jobs against their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tillstar import jobs
from tillstar.plans import baskets
from tillstar.plans.warehouse import fact_from_sources, over_load_steps

from compare import _norm, assert_same_rows


@pytest.fixture(scope="module")
def fact_rows(spark, sf_dir):
    return fact_from_sources(spark, sf_dir).collect()


@pytest.fixture(scope="module")
def order_baskets(fact_rows):
    out = defaultdict(set)
    for r in fact_rows:
        out[r.order_id].add(r.product_id)
    return out


def test_product_affinity_matches_sql(spark, sf_dir, duck_factory):
    actual = jobs.product_affinity(spark, sf_dir).collect()
    expected = duck_factory(sf_dir).execute(over_load_steps(baskets.PRODUCT_AFFINITY_SQL)).fetchall()
    assert [tuple(map(_norm, r)) for r in actual] == [tuple(map(_norm, r)) for r in expected]


def test_frequent_sets_match_brute_force(spark, sf_dir, order_baskets):
    counts = Counter()
    for items in order_baskets.values():
        s = sorted(items)
        for i, a in enumerate(s):
            counts[(a,)] += 1
            for j in range(i + 1, len(s)):
                counts[(a, s[j])] += 1
    min_orders = 0.005 * len(order_baskets)
    frequent_pairs = {k for k, v in counts.items() if len(k) == 2 and v >= min_orders}
    items = {a for k in frequent_pairs for a in k}
    for basket in order_baskets.values():
        s = sorted(basket & items)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                for k in range(j + 1, len(s)):
                    counts[(s[i], s[j], s[k])] += 1
    expected = {k: v for k, v in counts.items() if v >= min_orders}
    actual = {tuple(r["items"]): r["orders"] for r in jobs.frequent_product_sets(spark, sf_dir).collect()}
    assert actual == expected
    assert any(len(k) == 2 for k in actual)


def test_copurchase_components_match_union_find(spark, sf_dir, order_baskets):
    pair_orders = Counter()
    for basket in order_baskets.values():
        s = sorted(basket)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                pair_orders[(s[i], s[j])] += 1
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for (a, b), n in pair_orders.items():
        if n >= 3:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    expected = [(x, min(m), len(m)) for m in members.values() for x in m]
    actual = jobs.product_copurchase_components(spark, sf_dir).collect()
    assert len(expected) > 0
    assert_same_rows(actual, expected, "components")


def test_components_on_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 12)] + [(50, 51)], "a long, b long")
    labels = {r.node: r.label for r in baskets.connected_components(edges).collect()}
    assert all(labels[i] == 1 for i in range(1, 13))
    assert labels[50] == labels[51] == 50


def test_approx_distinct_within_five_percent(spark, sf_dir, fact_rows):
    exact = defaultdict(set)
    for r in fact_rows:
        exact[(r.store_id, r.order_date.year, r.order_date.month)].add(r.customer_id)
    actual = jobs.approx_distinct_customers(spark, sf_dir).collect()
    assert len(actual) == len(exact)
    for r in actual:
        true = len(exact[(r.store_id, r.year, r.month)])
        assert abs(r.est_customers - true) <= 0.05 * true


def test_quantiles_within_rank_error(spark, sf_dir, fact_rows):
    by_store = defaultdict(list)
    for r in fact_rows:
        by_store[r.store_id].append(float(r.total_sale))
    for r in jobs.approx_line_amount_quantiles(spark, sf_dir).collect():
        values = by_store[r.store_id]
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_heavy_hitters_bounds(spark, sf_dir, fact_rows):
    counts = Counter(r.product_id for r in fact_rows)
    n = len(fact_rows)
    actual = {r.product_id: r.est_lines for r in jobs.approx_top_products(spark, sf_dir).collect()}
    for pid, c in counts.items():
        if c >= 0.01 * n:
            assert pid in actual
        if c < 0.009 * n:
            assert pid not in actual
    for pid, est in actual.items():
        assert abs(est - counts[pid]) <= 0.001 * n


def test_sample_size_per_store(spark, sf_dir, fact_rows):
    sizes = Counter(r.store_id for r in fact_rows)
    sample = jobs.sample_fact_by_store(spark, sf_dir, seed=11).collect()
    got = Counter(r.store_id for r in sample)
    for store, n in sizes.items():
        mean = 0.01 * n
        assert abs(got.get(store, 0) - mean) <= 4 * math.sqrt(mean * 0.99) + 1
    again = jobs.sample_fact_by_store(spark, sf_dir, seed=11).collect()
    assert_same_rows(sample, again, "same seed")


def test_pair_lift_matches_sql(spark, sf_dir, duck_factory):
    actual = jobs.basket_pair_lift(spark, sf_dir).collect()
    expected = duck_factory(sf_dir).execute(over_load_steps(baskets.BASKET_PAIR_LIFT_SQL)).fetchall()
    assert len(expected) > 0
    assert_same_rows(actual, expected, "lift")
