"""Streaming loads on small made-up feeds: batch equivalence, replay, a changing master, mid-batch failure."""

import datetime
import os
import shutil

import pytest
from pyspark.sql.utils import StreamingQueryException

from tillstar.operators.cleaning import parse_transactions
from tillstar.plans.warehouse import Warehouse, fact_from_extracts
from tillstar.sources.extracts import CUSTOMER_DATA, POS_TRANSACTIONS, PRODUCT_UPDATES, PRODUCTS_DATA
from tillstar.streaming import feed

from compare import assert_same_rows

T0 = datetime.datetime(2017, 1, 6, 9, 0)

# Made-up customers, products and till lines.
CUSTOMERS = [(1, "Ali", "M"), (2, "Bo", "F"), (3, "Cam", None)]
PRODUCTS = [(1, "Tea", "10.00$", 10, "Acme", 100, "North"), (2, "Rice", "$2.50", 10, "Acme", 100, "North"),
            (3, "Sample", "0$", 20, "Birch", 200, "South"), (4, "Oil", "4.00", 20, "Birch", 200, "South"),
            (5, "Salt", "1.00$", 30, "Cedar", 300, "East")]
LINES = [
    (1, "2017-01-06 09:00:00", 1, "1", 1, None, 1), (1, "2017-01-06 09:00:00", 2, "4", 1, None, 2),
    (2, "1/7/2017 8:05", 1, "2", 2, None, 3), (2, "01/07/2017 08:05", 2, "2", 2, None, 4),
    (3, "2017-03-06 10:00:00", 1, "1", 1, None, 5), (4, "2017-08-06 11:00:00", 1, "10", 2, None, 6),
    (5, "2017-02-01 12:00:00", 3, "5", 1, None, 7), (6, "2017-06-30 23:59:59", 4, "3", 2, None, 8),
    (7, "2018-01-15 14:00:00", 2, "8", 1, None, 9), (7, "2018-01-15 14:00:00", 2, "8", 1, None, 10),
    (8, "2017-07-01 09:00:00", 99, "1", 3, None, 11), (9, "2017-07-01 09:00:00", 1, "1", 99, None, 12),
    (6, "2017-10-02 09:00:00", 4, "1", 2, None, 13), (10, "2017-02-31 09:00:00", 1, "two", 1, None, 14),
]


def _lines(spark):
    rows = [r + (T0 + datetime.timedelta(hours=r[-1]),) for r in LINES]
    return spark.createDataFrame(rows, POS_TRANSACTIONS)


def _land(spark, tmp_dir, splits):
    """Write the lines as one file per split into a landing folder, oldest first."""
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    lines = _lines(spark)
    for i, (lo, hi) in enumerate(splits):
        part = os.path.join(tmp_dir, f"part{i}")
        lines.where(f"seq >= {lo} AND seq <= {hi}").coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
        dst = os.path.join(landing, f"{i:03d}.parquet")
        shutil.copyfile(os.path.join(part, src), dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
    return landing


@pytest.fixture()
def masters(spark):
    return spark.createDataFrame(CUSTOMERS, CUSTOMER_DATA), spark.createDataFrame(PRODUCTS, PRODUCTS_DATA)


def _revenue(rows):
    return sum(float(r.total_sale) for r in rows)


def test_stream_load_equals_batch_and_replay_changes_nothing(spark, tmp_dir, masters):
    customers, products = masters
    landing = _land(spark, tmp_dir, [(1, 5), (6, 10), (11, 14)])
    ckpt, target = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "wh")
    feed.stream_load_warehouse(spark, landing, customers, products, ckpt, target)
    facts = Warehouse(spark, target).fact().collect()
    assert len(facts) == 11 and round(_revenue(facts), 2) == 211.00
    assert_same_rows(facts, fact_from_extracts(_lines(spark), customers, products).collect(), "batch")
    feed.stream_load_warehouse(spark, landing, customers, products, ckpt, target)
    assert_same_rows(Warehouse(spark, target).fact().collect(), facts, "rerun")
    order6 = Warehouse(spark, target).dimension("order").where("order_id = 6").first()
    assert order6.order_date == datetime.date(2017, 10, 2)
    quarantine = Warehouse(spark, target).quarantine_lines().collect()
    assert [r.reject_reason for r in quarantine] == ["bad_date_and_quantity"]


def test_failure_between_dimensions_and_facts_heals_on_restart(spark, tmp_dir, masters):
    customers, products = masters
    landing = _land(spark, tmp_dir, [(1, 5), (6, 10), (11, 14)])
    ckpt, target = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "wh")
    failed = []

    def stop_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped between the dimension and fact writes")
    with pytest.raises(StreamingQueryException):
        feed.stream_load_warehouse(spark, landing, customers, products, ckpt, target, after_dimensions=stop_once)
    feed.stream_load_warehouse(spark, landing, customers, products, ckpt, target, after_dimensions=stop_once)
    facts = Warehouse(spark, target).fact().collect()
    assert len(facts) == 11 and round(_revenue(facts), 2) == 211.00


def test_price_change_reaches_only_later_lines(spark, tmp_dir, masters):
    customers, products = masters
    # Tea costs 12.00 from an extract taken after the first five lines arrived.
    updates = spark.createDataFrame([(1, "Tea", "12.00", 10, "Acme", 100, "North", T0 + datetime.timedelta(hours=5.5))],
                                    PRODUCT_UPDATES)
    landing = _land(spark, tmp_dir, [(1, 5), (6, 10), (11, 14)])
    ckpt, target = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "wh")
    feed.stream_refresh_master(spark, landing, customers, lambda: products, lambda: updates, ckpt, target)
    wh = Warehouse(spark, target)
    facts = wh.fact().collect()
    assert round(_revenue(facts), 2) == 231.00
    assert float(wh.dimension("product").where("product_id = 1").first().product_price) == 12.00


def test_dedupe_keeps_one_row_per_arrival_number(spark, tmp_dir):
    lines = _lines(spark)
    # Made-up redelivery: the whole first file arrives again in a later file.
    landing = os.path.join(tmp_dir, "landing")
    lines.where("seq <= 7").coalesce(1).write.parquet(os.path.join(landing, "a"))
    lines.where("seq > 7").union(lines.where("seq <= 3")).coalesce(1).write.parquet(os.path.join(landing, "b"))
    out = os.path.join(tmp_dir, "out")
    flat = os.path.join(tmp_dir, "flat")
    os.makedirs(flat)
    for i, sub in enumerate(("a", "b")):
        src = [f for f in os.listdir(os.path.join(landing, sub)) if f.endswith(".parquet")][0]
        dst = os.path.join(flat, f"{i}.parquet")
        shutil.copyfile(os.path.join(landing, sub, src), dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
    feed.stream_dedupe_redelivered(spark, flat, os.path.join(tmp_dir, "ckpt"), out)
    rows = spark.read.parquet(out).collect()
    assert sorted(r.seq for r in rows) == list(range(1, 15))


def test_dedupe_keeps_the_seen_numbers_in_its_checkpoint(spark, tmp_dir):
    """Made-up copies that come again after a restart, also of a line without a number."""
    nameless = spark.createDataFrame([(20, "2017-01-06 09:00:00", 1, "1", 1, None, None, T0)], POS_TRANSACTIONS)
    landing, ckpt, out = (os.path.join(tmp_dir, name) for name in ("landing", "ckpt", "out"))
    for part in ("seq <= 6", "seq > 4", "seq in (1, 14)"):
        _lines(spark).where(part).union(nameless).coalesce(1).write.mode("append").parquet(landing)
        feed.stream_dedupe_redelivered(spark, landing, ckpt, out)
    rows = spark.read.parquet(out).collect()
    assert sorted(r.seq or 0 for r in rows) == list(range(15))
    assert sorted(r.seq or 0 for r in spark.read.parquet(f"{ckpt}/seen").collect()) == list(range(15))


def test_loads_do_not_depend_on_session_overwrite_mode_or_zone(spark, tmp_dir, masters):
    customers, products = masters
    landing = _land(spark, tmp_dir, [(1, 5), (6, 10), (11, 14)])
    ckpt, target = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "wh")
    saved = {k: spark.conf.get(k) for k in ("spark.sql.sources.partitionOverwriteMode", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        feed.stream_load_warehouse(spark, landing, customers, products, ckpt, target)
        facts = Warehouse(spark, target).fact().collect()
        assert len(facts) == 11 and round(_revenue(facts), 2) == 211.00
        assert Warehouse(spark, target).dimension("product").count() == 4
        counts = feed.late_line_counts(parse_transactions(_lines(spark))).collect()
        assert sum(r.lines for r in counts) == len(LINES)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_old_files_count_after_a_restart(spark, tmp_dir):
    landing, out, ckpt = _land(spark, tmp_dir, [(1, 6)]), os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ckpt")
    feed.stream_transactions(spark, landing, ckpt, out)
    # No line so far was rejected, and the outputs still read back.
    assert feed.read_typed_output(spark, out).count() == 6
    part = os.path.join(tmp_dir, "late")
    _lines(spark).where("seq > 6").coalesce(1).write.parquet(part)
    name = [f for f in os.listdir(part) if f.endswith(".parquet")][0]
    shutil.copyfile(os.path.join(part, name), os.path.join(landing, "late.parquet"))
    os.utime(os.path.join(landing, "late.parquet"), (1_000, 1_000))
    feed.stream_transactions(spark, landing, ckpt, out)
    assert feed.read_typed_output(spark, out).count() == len(LINES)


def test_sales_wait_for_a_price_across_restarts(spark, tmp_dir):
    """Made-up sales of a product that gets its first valid price later, and of one that never does."""
    day = [datetime.datetime(2018, 1, n) for n in range(1, 10)]
    customers = spark.createDataFrame([(1, "Ann", "F")], CUSTOMER_DATA)
    products = spark.createDataFrame([(7, "Tea", "N/A", 1, "S", 1, "N")], PRODUCTS_DATA)
    prices = [(7, "Tea", "2", 1, "S", 1, "N", day[4]), (7, "Tea", "3", 1, "S", 1, "N", day[6])]
    known = []

    def run(seq, product, received):
        row = (seq, "2018-01-01 10:00:00", product, "1", 1, None, seq, received)
        spark.createDataFrame([row], POS_TRANSACTIONS).write.mode("append").parquet(f"{tmp_dir}/landing")
        feed.stream_retry_unmatched(spark, f"{tmp_dir}/landing", customers, lambda: products,
                                    lambda: spark.createDataFrame(known, PRODUCT_UPDATES), f"{tmp_dir}/ckpt", f"{tmp_dir}/wh")
        facts = Warehouse(spark, f"{tmp_dir}/wh").fact_with_partitions(feed.MATCHED_AT).collect()
        return sorted((r.order_id, int(r.total_sale), r.matched_at) for r in facts)

    assert run(1, 7, day[1]) == []
    assert run(2, 8, day[2]) == []
    known.append(prices[0])
    assert run(3, 7, day[5]) == [(1, 2, day[4]), (3, 2, day[5])]
    known.append(prices[1])
    assert run(4, 7, day[7]) == [(1, 2, day[4]), (3, 2, day[5]), (4, 3, day[7])]
