"""Replays, rebuilds, failures and snapshots of a warehouse. All sales are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillstar.plans.warehouse import DIMENSIONS, Warehouse, load_extracts
from tillstar.sources.extracts import CUSTOMER_DATA, POS_TRANSACTIONS, PRODUCTS_DATA


@pytest.fixture()
def masters(spark):
    customers = spark.createDataFrame([(1, "Ann", "F"), (2, "Bob", "M")], CUSTOMER_DATA)
    products = spark.createDataFrame([(7, "Tea", "$2", 1, "S", 1, "North"), (8, "Jam", "3", 2, "T", 2, "South")], PRODUCTS_DATA)
    return customers, products


def sales(spark, *rows):
    """(order, time, product, customer, month received)"""
    return spark.createDataFrame(
        [(order, time, product, "1", customer, None, order, datetime.datetime(2017, month, 1))
         for order, time, product, customer, month in rows], POS_TRANSACTIONS)


def tables(wh):
    return {"fact": wh.fact().collect()} | {kind: wh.dimension(kind).collect() for kind in DIMENSIONS}


def assert_same_tables(found, expected):
    for name in expected:
        assert_same_rows(found[name], expected[name], name)


def test_a_corrected_replay_leaves_nothing_of_the_first(spark, masters, tmp_dir):
    faulty = sales(spark, (1, "2017-01-05 10:00:00", 7, 1, 1), (2, "2011-01-05 10:00:00", 8, 2, 1))
    true = sales(spark, (1, "2017-01-05 10:00:00", 7, 1, 1), (3, "2017-01-06 10:00:00", 7, 1, 1))
    load_extracts(spark, faulty, *masters, f"{tmp_dir}/a", batch_id=1)
    load_extracts(spark, true, *masters, f"{tmp_dir}/a", batch_id=1)
    load_extracts(spark, true, *masters, f"{tmp_dir}/b", batch_id=1)
    found = tables(Warehouse(spark, f"{tmp_dir}/a"))
    assert len(found["fact"]) == 2 and [r.product_id for r in found["product"]] == [7]
    assert_same_tables(found, tables(Warehouse(spark, f"{tmp_dir}/b")))


def test_a_failed_load_changes_nothing(spark, masters, tmp_dir):
    load_extracts(spark, sales(spark, (1, "2017-01-05 10:00:00", 7, 1, 1)), *masters, tmp_dir, batch_id=1)
    wh = Warehouse(spark, tmp_dir)
    before = tables(wh)
    joined = spark.read.parquet(f"{tmp_dir}/staging_joined").drop("load_id").withColumn("customer_name", F.lit("Eve"))

    def stop(batch_id):
        raise RuntimeError("stopped between dimensions and facts")
    for batch in (1, 2):
        with pytest.raises(RuntimeError):
            wh.write_batch(joined, batch, after_dimensions=stop)
        assert_same_tables(tables(wh), before)


def test_snapshots_change_no_row_and_allow_replays(spark, masters, tmp_dir):
    months = {m: sales(spark, (m, f"2017-0{m}-05 10:00:00", 7 + m % 2, 1, m)) for m in (1, 2, 3)}
    for month in (1, 2):
        load_extracts(spark, months[month], *masters, tmp_dir, batch_id=month, run_no=month)
    wh = Warehouse(spark, tmp_dir)
    before = tables(wh)
    wh.compact()
    assert_same_tables(tables(wh), before)
    assert wh.dimension_rows("customer").count() == 1
    version = wh.log.latest()[0]
    wh.compact()
    assert wh.log.latest()[0] == version
    load_extracts(spark, months[2], *masters, tmp_dir, batch_id=2, run_no=2)
    assert_same_tables(tables(wh), before)
    wh.compact()
    load_extracts(spark, months[3], *masters, tmp_dir, batch_id=3, run_no=3)
    load_extracts(spark, months[2].limit(0), *masters, tmp_dir, batch_id=2, run_no=2)
    assert sorted(r.order_id for r in wh.fact().collect()) == [1, 3]
    assert [r.product_id for r in wh.dimension("product").collect()] == [8]
