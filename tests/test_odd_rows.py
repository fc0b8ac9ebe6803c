"""The load and the reports on the small copy of the extracts with nulls, repeated rows and repeated keys."""

import os

import pytest

from tillstar import jobs
from tillstar.plans import  reports


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_reconciliation_accounts_for_every_line(spark, odd_dir):
    rows = jobs.load_reconciliation(spark, odd_dir).collect()
    total = sum(r.lines for r in rows)
    assert total == spark.read.parquet(os.path.join(odd_dir, "pos_transactions.parquet")).count()
    loaded = {r.outcome: r for r in rows}["loaded"]
    assert loaded.fact_rows == jobs.load_warehouse(spark, odd_dir).count()
