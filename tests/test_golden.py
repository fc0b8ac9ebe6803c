"""The ten reports on a hand-checked thirteen-line example, in their stated order."""

import datetime
from decimal import Decimal

import pytest

from tillstar.plans import reports
from tillstar.plans.warehouse import fact_from_extracts, joined_lines, upsert_dimension, DIMENSIONS
from tillstar.sources.extracts import CUSTOMER_DATA, POS_TRANSACTIONS, PRODUCTS_DATA

# Made-up customers, products and till lines whose report values were worked out by hand.
CUSTOMERS = [(1, "Ali", "M"), (2, "Bo", "F"), (3, "Cam", None)]
PRODUCTS = [(1, "Tea", "10.00$", 10, "Acme", 100, "North"), (2, "Rice", "$2.50", 10, "Acme", 100, "North"),
            (3, "Sample", "0$", 20, "Birch", 200, "South"), (4, "Oil", "4.00", 20, "Birch", 200, "South"),
            (5, "Salt", "1.00$", 30, "Cedar", 300, "East")]
LINES = [
    (1, "2017-01-06 09:00:00", 1, "1", 1), (1, "2017-01-06 09:00:00", 2, "4", 1),
    (2, "1/7/2017 8:05", 1, "2", 2), (2, "01/07/2017 08:05", 2, "2", 2),
    (3, "2017-03-06 10:00:00", 1, "1", 1), (4, "2017-08-06 11:00:00", 1, "10", 2),
    (5, "2017-02-01 12:00:00", 3, "5", 1), (6, "2017-06-30 23:59:59", 4, "3", 2),
    (7, "2018-01-15 14:00:00", 2, "8", 1), (7, "2018-01-15 14:00:00", 2, "8", 1),
    (8, "2017-07-01 09:00:00", 99, "1", 3), (9, "2017-07-01 09:00:00", 1, "1", 99),
    (6, "2017-10-02 09:00:00", 4, "1", 2),
]


@pytest.fixture(scope="module")
def extracts(spark):
    t0 = datetime.datetime(2018, 2, 1)
    pos = spark.createDataFrame([(o, ts, p, q, c, None, i + 1, t0 + datetime.timedelta(minutes=i))
                                 for i, (o, ts, p, q, c) in enumerate(LINES)], POS_TRANSACTIONS)
    return pos, spark.createDataFrame(CUSTOMERS, CUSTOMER_DATA), spark.createDataFrame(PRODUCTS, PRODUCTS_DATA)


@pytest.fixture(scope="module")
def fact(extracts):
    return fact_from_extracts(*extracts).cache()


def _rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(float(v), 2) if isinstance(v, (Decimal, float)) else v for v in r))
    return out


def test_load(fact):
    rows = fact.collect()
    assert len(rows) == 11
    assert sum(r.quantity for r in rows) == 45 and sum(r.total_sale for r in rows) == Decimal("211.00")


def test_q1(fact):
    assert _rows(reports.top_revenue_by_day_type(fact)) == [
        (2017, 8, "Weekend", 1, 100.0), (2018, 1, "Weekday", 2, 40.0), (2017, 1, "Weekend", 1, 20.0),
        (2017, 6, "Weekday", 4, 12.0), (2017, 1, "Weekday", 1, 10.0)]


def test_q2(fact):
    assert _rows(reports.store_quarterly_growth(fact)) == [
        (100, 1, 55.0, None, 0.0), (100, 3, 100.0, 55.0, 81.82), (200, 1, 0.0, None, 0.0),
        (200, 2, 12.0, 0.0, 0.0), (200, 4, 4.0, 12.0, -66.67)]


def test_q3(fact):
    assert _rows(reports.supplier_contribution(fact)) == [
        (100, 10, 1, 140.0), (100, 10, 2, 55.0), (200, 20, 3, 0.0), (200, 20, 4, 16.0)]


def test_q4(fact):
    assert _rows(reports.seasonal_product_sales(fact)) == [
        (1, "Spring", 10.0), (1, "Summer", 100.0), (1, "Winter", 30.0), (2, "Winter", 55.0), (3, "Winter", 0.0),
        (4, "Fall", 4.0), (4, "Summer", 12.0)]


def test_q5(fact):
    assert _rows(reports.monthly_revenue_volatility(fact)) == [
        (100, 10, 1, 45.0, None, None), (100, 10, 1, 40.0, 45.0, -11.11), (100, 10, 3, 10.0, 40.0, -75.0),
        (100, 10, 8, 100.0, 10.0, 900.0), (200, 20, 2, 0.0, None, None), (200, 20, 6, 12.0, 0.0, None),
        (200, 20, 10, 4.0, 12.0, -66.67)]


def test_q6(extracts, fact):
    dim = upsert_dimension(joined_lines(*extracts), DIMENSIONS["product"])
    assert _rows(reports.top_products_by_quantity(fact, dim)) == [
        (2, "Rice", 22), (1, "Tea", 14), (3, "Sample", 5), (4, "Oil", 4)]


def test_q7(fact):
    assert _rows(reports.revenue_rollup(fact)) == [
        (None, None, None, 211.0), (100, None, None, 195.0), (100, 10, None, 195.0), (100, 10, 1, 140.0),
        (100, 10, 2, 55.0), (200, None, None, 16.0), (200, 20, None, 16.0), (200, 20, 3, 0.0), (200, 20, 4, 16.0)]


def test_q8(fact):
    assert _rows(reports.half_year_product_sales(fact)) == [
        (1, 40.0, 4, 100.0, 10, 140.0, 14), (2, 55.0, 22, 0.0, 0, 55.0, 22), (3, 0.0, 5, 0.0, 0, 0.0, 5),
        (4, 12.0, 3, 4.0, 1, 16.0, 4)]


def test_q9(fact):
    assert _rows(reports.sale_outliers(fact)) == [(1, datetime.date(2017, 8, 6), 100.0, 40.0, "Outlier")]


def test_q10(spark, fact, tmp_dir):
    fact.write.parquet(f"{tmp_dir}/fact")
    name = reports.define_store_quarterly_sales_view(spark, f"parquet.`{tmp_dir}/fact`", "golden_store_quarterly_sales")
    assert _rows(spark.table(name)) == [
        (100, 1, 2017, 55.0), (100, 3, 2017, 100.0), (100, 1, 2018, 40.0), (200, 1, 2017, 0.0),
        (200, 2, 2017, 12.0), (200, 4, 2017, 4.0)]
    # Facts appended after the view was defined show up on the next read.
    fact.limit(1).write.mode("append").parquet(f"{tmp_dir}/fact")
    assert sum(r.total_sales for r in spark.table(name).collect()) > Decimal("211.00")


def test_order_dimension_keeps_the_latest_line(extracts):
    dim = upsert_dimension(joined_lines(*extracts), DIMENSIONS["order"])
    assert {r.order_id: r.order_date for r in dim.collect()}[6] == datetime.date(2017, 10, 2)
