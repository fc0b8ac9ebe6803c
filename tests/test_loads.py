"""Incremental loads, the year rebuild, surrogate keys, the declared star and paging."""

import re

import pytest

from pyspark.sql import functions as F

from tillstar import jobs
from tillstar.plans import declared_star, warehouse
from tillstar.plans.warehouse import over_load_steps
from tillstar.sources.extracts import  read_products

from compare import _norm, assert_same_rows


def test_rebuild_year_leaves_the_full_fact(spark, small_dir, duck_factory):
    once = jobs.rebuild_fact_year(spark, small_dir).collect()
    expected = duck_factory(small_dir).execute(over_load_steps(warehouse.FACT_ROWS_SQL)).fetchall()
    assert_same_rows(once, expected, "rebuild")


def test_surrogate_keys_are_dense_and_follow_dates(spark, sf_dir):
    df = jobs.assign_surrogate_keys(spark, sf_dir, start=1000)
    rows = df.select("order_date", "fact_id").collect()
    ids = sorted(r.fact_id for r in rows)
    assert ids == list(range(1001, 1001 + len(rows)))
    by_date = {}
    for r in rows:
        lo, hi = by_date.get(r.order_date, (r.fact_id, r.fact_id))
        by_date[r.order_date] = (min(lo, r.fact_id), max(hi, r.fact_id))
    dates = sorted(by_date)
    assert all(by_date[a][1] < by_date[b][0] for a, b in zip(dates, dates[1:]))


def test_surrogate_keys_do_not_depend_on_partitioning(spark, small_dir):
    fact = warehouse.fact_from_sources(spark, small_dir)
    a = declared_star.assign_surrogate_keys(fact.repartition(3), "order_date", 0).collect()
    b = declared_star.assign_surrogate_keys(fact.repartition(7), "order_date", 0).collect()
    assert_same_rows(a, b, "partitioning")


def test_declared_star(spark, sf_dir, duck_factory):
    fact = jobs.build_declared_star(spark, sf_dir)
    n = fact.count()
    assert sorted(r.fact_id for r in fact.select("fact_id").collect()) == list(range(1, n + 1))
    bad = fact.where(F.col("revenue") != F.col("quantity_ordered") * F.col("product_price")).count()
    assert bad == 0
    expected = duck_factory(sf_dir).execute(over_load_steps(
        "SELECT order_id, product_id, CAST(strftime(CAST(order_time AS DATE), '%Y%m%d') AS INT), customer_id, "
        "store_id, supplier_id, qty, product_price FROM joined")).fetchall()
    cols = ["order_id", "product_id", "time_id", "customer_id", "store_id", "supplier_id", "quantity_ordered",
            "product_price"]
    assert_same_rows(fact.select(*cols).collect(), expected, "declared star")


def test_time_dimension(spark, sf_dir, duck_factory):
    actual = jobs.build_time_dimension(spark, sf_dir).collect()
    expected = duck_factory(sf_dir).execute(over_load_steps(declared_star.BUILD_TIME_DIMENSION_SQL)).fetchall()
    assert_same_rows(actual, expected, "time dimension")


def test_page_products(spark, sf_dir, duck_factory):
    actual = jobs.page_products(spark, sf_dir).collect()
    expected = duck_factory(sf_dir).execute(over_load_steps(declared_star.PAGE_PRODUCTS_SQL)).fetchall()
    assert len(actual) == 10
    assert [tuple(map(_norm, r)) for r in actual] == [tuple(map(_norm, r)) for r in expected]


def test_pages_cover_the_table_once(spark, small_dir):
    from tillstar.operators.cleaning import clean_product_master
    from tillstar.sources.extracts import read_products
    clean = clean_product_master(read_products(spark, small_dir)).select(*jobs.PAGE_ORDER)
    n = clean.count()
    seen = []
    for offset in range(0, n, 40):
        seen.extend(declared_star.page_rows(clean, jobs.PAGE_ORDER, offset, 40).collect())
    assert_same_rows(seen, clean.collect(), "pages")


def test_load_writes_every_table(spark, sf_dir, tmp_dir, duck_factory):
    facts = warehouse.load_warehouse(spark, sf_dir, tmp_dir)
    wh = warehouse.Warehouse(spark, tmp_dir)
    con = duck_factory(sf_dir)
    for kind, sql in (("product", warehouse.DIM_PRODUCT_SQL), ("customer", warehouse.DIM_CUSTOMER_SQL),
                      ("supplier", warehouse.DIM_SUPPLIER_SQL), ("store", warehouse.DIM_STORE_SQL),
                      ("order", warehouse.DIM_ORDER_SQL)):
        dim = wh.dimension(kind)
        key = warehouse.DIMENSIONS[kind].key
        assert dim.count() == dim.select(key).distinct().count()
        assert_same_rows(dim.collect(), con.execute(over_load_steps(sql)).fetchall(), kind)
    rejected = con.execute(over_load_steps("SELECT COUNT(*) FROM typed WHERE reject_reason IS NOT NULL")).fetchone()[0]
    assert wh.quarantine_lines().count() == rejected > 0
    bad = spark.read.parquet(wh.path("quarantine_products")).collect()
    assert bad and all(r.reject_reason == "bad_price" for r in bad)
    years = {r.sale_year for r in wh.fact_with_partitions().select("sale_year").distinct().collect()}
    assert years == {r.order_date.year for r in facts.select("order_date").distinct().collect()}


INCREMENTAL_PRODUCT_DIM_SQL = """
SELECT product_id, product_name, product_price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY run DESC, seq DESC, product_name DESC NULLS LAST,
                                                          product_price DESC NULLS LAST) AS rn
  FROM (
    SELECT 1 AS run, t.seq, m.product_id, m.product_name, m.product_price
    FROM typed t JOIN customer_data c ON t.customer_id = c.customer_id JOIN clean_products m ON t.product_id = m.product_id
    WHERE t.reject_reason IS NULL AND m.product_price IS NOT NULL AND t.received_at < TIMESTAMP '2018-01-01'
    UNION ALL
    SELECT 2, t.seq, v.product_id, v.product_name, v.product_price
    FROM typed t JOIN customer_data c ON t.customer_id = c.customer_id
    JOIN (SELECT v.* FROM versions v JOIN (
            SELECT product_id, MAX(extract_ts) AS ts FROM versions
            WHERE extract_ts IS NULL OR extract_ts < TIMESTAMP '2018-01-01' GROUP BY product_id) l
          ON v.product_id = l.product_id AND v.extract_ts IS NOT DISTINCT FROM l.ts) v ON t.product_id = v.product_id
    WHERE t.reject_reason IS NULL AND v.price_valid AND t.received_at >= TIMESTAMP '2018-01-01'))
WHERE rn = 1
"""


def _split_extracts(spark, source_dir, folder):
    """Two deliveries with the same masters, each with half of the lines."""
    from tillstar.sources.extracts import read_extract
    for half in (0, 1):
        for name in ("pos_transactions", "customer_data", "products_data"):
            rows = read_extract(spark, source_dir, name)
            rows = rows.where(f"seq % 2 = {half}") if name == "pos_transactions" else rows
            rows.write.parquet(f"{folder}/{half}/{name}.parquet")


def test_two_loads_into_one_warehouse_both_remain(spark, small_dir, tmp_dir):
    _split_extracts(spark, small_dir, tmp_dir)
    target = f"{tmp_dir}/warehouse"
    for half in (0, 1):
        warehouse.load_warehouse(spark, f"{tmp_dir}/{half}", target, batch_id=half)
    both = warehouse.Warehouse(spark, target).fact().collect()
    assert_same_rows(both, warehouse.fact_from_sources(spark, small_dir).collect(), "two loads")
    with pytest.raises(ValueError):
        warehouse.load_warehouse(spark, f"{tmp_dir}/1", target, batch_id=1)
    replayed = warehouse.load_warehouse(spark, f"{tmp_dir}/1", target, batch_id=1, replay=True).collect()
    assert_same_rows(replayed, both, "replay")


def test_replaced_extracts_give_new_answers(spark, small_dir, tmp_dir):
    _split_extracts(spark, small_dir, tmp_dir)
    source = f"{tmp_dir}/source"
    for half in (0, 1):
        for name in ("pos_transactions", "customer_data", "products_data"):
            spark.read.parquet(f"{tmp_dir}/{half}/{name}.parquet").write.mode("overwrite").parquet(
                f"{source}/{name}.parquet")
        for job in (jobs.customer_rfm, jobs.product_affinity, jobs.approx_top_products):
            assert_same_rows(job(spark, source).collect(), job(spark, f"{tmp_dir}/{half}").collect(), job.__name__)
