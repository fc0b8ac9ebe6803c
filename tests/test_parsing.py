"""Typing of dirty text fields: which values are accepted, what they read as, and what is refused."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillstar.functions.parsing import clean_price, parse_order_time, parse_quantity, rewrite_slash_time

APRIL_5 = datetime.datetime(2019, 4, 5, 8, 7)


def _one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize("text,expected", [
    ("$12.50", Decimal("12.50")), ("12.5$", Decimal("12.50")), ("$$7", Decimal("7.00")), ("1.005", Decimal("1.01")),
    ("1e2", Decimal("100.00")), ("0$", Decimal("0.00")), (None, Decimal("0.00")),
    ("12.50\n", None), ("1,200.00", None), ("", None), ("100000000.00", None), ("N/A", None), ("Rs. 12.50", None),
])
def test_prices(spark, text, expected):
    assert _one(spark, clean_price, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("4/5/2019 8:07", APRIL_5), ("04/05/2019 08:07", APRIL_5), ("4/5/2019 8:7", APRIL_5),
    ("2019-04-05 08:07:00", APRIL_5),
    ("2019-04-05 08:07:00\n", None), ("4/5/19 8:07", None), ("13/5/2019 8:07", None), ("4/5/2019 8:07:09", None), ("2019-02-30 00:00:00", None),
    ("2019-04-05 24:00:00", None), ("2019-04-05", None), ("", None), (None, None), ("2019-04-05 08:07:60", None),
])
def test_sale_times(spark, text, expected):
    assert _one(spark, parse_order_time, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("3", 3), ("+3", 3), (" 3 ", 3), ("-2", -2), ("0", 0),
    ("3\n", None), ("3.0", None), ("2147483648", None), ("", None), ("two", None), (None, None),
])
def test_quantities(spark, text, expected):
    assert _one(spark, parse_quantity, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("4/5/2019 8:07", "2019-04-05 08:07:00"), ("13/5/2019 8:07", None), ("4/5/2019 8:07:09", None),
    ("2019-04-05 08:07:00", "2019-04-05 08:07:00"), ("2019-04-05", "2019-04-05"), ("", ""), (None, None),
])
def test_month_first_rewrite_is_idempotent(spark, text, expected):
    once = _one(spark, rewrite_slash_time, text)
    assert once == expected
    assert _one(spark, rewrite_slash_time, once) == once


def test_rewritten_times_ignore_the_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Clocks skip this half hour in New York.
        assert _one(spark, rewrite_slash_time, "3/12/2017 2:30") == "2017-03-12 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
