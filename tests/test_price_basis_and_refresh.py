"""Prices over time, cohorts, quarterly loads and the refreshed reports."""

import pytest

from compare import assert_same_rows
from tillstar import jobs


def test_normalizing_reads_the_stored_table(spark, small_dir, tmp_dir):
    jobs.enrich_transactions(spark, small_dir, f"{tmp_dir}/enriched")
    found = jobs.normalize_order_dates(spark, "no such folder", f"{tmp_dir}/enriched").collect()
    assert_same_rows(found, jobs.normalize_order_dates(spark, small_dir).collect(), "normalized")
