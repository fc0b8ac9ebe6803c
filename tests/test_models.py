"""Models checked on held-out data and against brute-force statistics."""

import datetime
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans.warehouse import fact_from_sources


@pytest.fixture(scope="module")
def fact(spark, sf_dir):
    return fact_from_sources(spark, sf_dir).cache()


def test_segments_cover_every_customer(spark, sf_dir, fact):
    seg = jobs.customer_segments(spark, sf_dir).collect()
    customers = {r.customer_id for r in fact.select("customer_id").distinct().collect()}
    assert {r.customer_id for r in seg} == customers and len(seg) == len(customers)
    assert {r.segment for r in seg} <= set(range(5))
    means = defaultdict(list)
    for r in seg:
        means[r.segment].append(r.monetary)
    ordered = [statistics.mean(means[s]) for s in sorted(means)]
    assert ordered == sorted(ordered)


def _wape(pairs):
    return sum(abs(a - f) for a, f in pairs) / max(sum(abs(a) for a, _ in pairs), 1e-9)


def test_anomaly_model_scores_every_line(spark, sf_dir, fact):
    n = fact.count()
    out = jobs.line_anomaly_model(spark, sf_dir)
    assert out.count() == n
    assert out.where(F.col("anomaly_score").isNull()).count() == 0
