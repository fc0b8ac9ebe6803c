"""Plan shape: pruned scans, pushed filters, no Python on the report paths, no single-task exchange of fact rows."""

import re

import pytest

from tillstar import jobs
from tillstar.plans import reports
from tillstar.plans.warehouse import Warehouse, load_warehouse
from tillstar.sources.extracts import read_pos_transactions

REPORTS = ["top_revenue_by_day_type", "store_quarterly_growth", "supplier_contribution", "seasonal_product_sales",
           "monthly_revenue_volatility", "top_products_by_quantity", "revenue_rollup", "half_year_product_sales",
           "sale_outliers", "top_products_per_month", "chronological_volatility", "yearly_revenue_rollup",
           "daily_revenue_spikes", "top_customers_per_store", "revenue_by_customer", "basket_size_by_store_month"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_report_plans_stay_in_the_jvm(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    # The transaction scan reads only the columns the load needs, never time_id or seq.
    scans = [line for line in plan.splitlines() if "pos_transactions" in line and "ReadSchema" in line]
    assert scans
    assert all("time_id" not in line and "received_at" not in line for line in scans)


def test_year_filter_reaches_the_stored_fact_scan(spark, small_dir, tmp_dir):
    load_warehouse(spark, small_dir, tmp_dir)
    plan = _plan(reports.store_quarterly_growth(Warehouse(spark, tmp_dir).fact()))
    assert "GreaterThanOrEqual(order_date" in plan and "LessThan(order_date" in plan


def test_hot_keys_are_pre_aggregated_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.supplier_contribution(spark, small_dir))
    assert "partial_sum" in plan


def test_year_partitions_are_pruned(spark, small_dir, tmp_dir):
    load_warehouse(spark, small_dir, tmp_dir)
    wh = Warehouse(spark, tmp_dir)
    plan = _plan(reports.store_quarterly_growth(wh.fact(years=[2017])))
    assert re.search(r"PartitionFilters: \[[^\]]*isnotnull\(sale_year", plan)
    full = reports.store_quarterly_growth(wh.fact()).collect()
    pruned = reports.store_quarterly_growth(wh.fact(years=[2017])).collect()
    assert full == pruned


def test_tasks_read_small_pieces(spark, small_dir):
    read_pos_transactions(spark, small_dir)
    sizes = [spark.conf.get(f"spark.sql.{name}") for name in (
        "files.maxPartitionBytes", "adaptive.advisoryPartitionSizeInBytes", "adaptive.skewJoin.skewedPartitionThresholdInBytes")]
    assert sizes == ["32MB", "16MB", "32MB"]


def test_shuffled_pieces_do_not_grow_with_the_rows(spark, small_dir):
    read_pos_transactions(spark, small_dir)
    # Small sizes stand in for many rows: a piece is full after a few of them.
    names = [f"spark.sql.adaptive.{name}" for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")]
    saved = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "1KB")
        pieces = spark.range(100_000).repartition("id").groupBy("id").count().rdd.getNumPartitions()
    finally:
        for name, value in saved.items():
            spark.conf.set(name, value)
    assert pieces > 100
