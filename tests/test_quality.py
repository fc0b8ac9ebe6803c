"""Key checks and column profiles against brute force, with injected faults."""

import datetime
import os

import pandas as pd

from tillstar import jobs
from tillstar.operators import quality

from compare import assert_same_rows


def test_foreign_keys_find_injected_orphans(spark):
    # Made-up fact rows: product 9 and order 70 have no dimension row; a null store is not a violation.
    day = datetime.date(2018, 1, 2)
    fact = spark.createDataFrame(
        [(1, 10, day, 100, 5, 70, 1), (9, 10, day, 100, 5, 71, 1), (9, 10, day, None, 5, 71, 2)],
        "product_id long, supplier_id long, order_date date, store_id long, customer_id long, order_id long, "
        "quantity int")
    dims = {
        "product_id": (spark.createDataFrame([(1,)], "product_id long"), "product_id"),
        "supplier_id": (spark.createDataFrame([(10,)], "supplier_id long"), "supplier_id"),
        "store_id": (spark.createDataFrame([(100,)], "store_id long"), "store_id"),
        "customer_id": (spark.createDataFrame([(5,)], "customer_id long"), "customer_id"),
        "order_id": (spark.createDataFrame([(71,)], "order_id long"), "order_id"),
    }
    out = quality.check_foreign_keys(fact, dims).collect()
    assert_same_rows(out, [("product_id", 9, 2), ("order_id", 70, 1)], "orphans")


def test_loaded_warehouse_has_no_orphans(spark, sf_dir):
    assert jobs.check_foreign_keys(spark, sf_dir).count() == 0


def test_primary_keys_report_repeats_and_nulls(spark):
    # Made-up customer rows: id 2 twice, one null id.
    customers = spark.createDataFrame([(1, "A"), (2, "B"), (2, "B"), (None, "C")], "customer_id long, name string")
    out = quality.check_primary_keys({"customer_data": (customers, "customer_id")}).collect()
    assert_same_rows(out, [("customer_data", 2, 2), ("customer_data", None, 1)], "keys")


def test_dimensions_have_unique_keys(spark, sf_dir):
    rows = jobs.check_primary_keys(spark, sf_dir).collect()
    assert not [r for r in rows if r.table_name.startswith("dim_")]


def test_profile_matches_pandas(spark, small_dir):
    out = {(r.table_name, r.column_name): r for r in jobs.profile_columns(spark, small_dir).collect()}
    for table in ("pos_transactions", "customer_data", "products_data", "product_updates"):
        pdf = pd.read_parquet(os.path.join(small_dir, f"{table}.parquet"))
        for col in pdf.columns:
            r = out[(table, col)]
            assert r.row_count == len(pdf)
            assert r.null_count == int(pdf[col].isna().sum())
            assert r.distinct_count == int(pdf[col].dropna().nunique())


def test_name_variants_against_python(spark, sf_dir):
    import re
    import unicodedata
    from collections import defaultdict
    pdf = pd.read_parquet(os.path.join(sf_dir, "customer_data.parquet"))
    names, keys = defaultdict(set), defaultdict(set)
    for cid, name in zip(pdf.customer_id, pdf.customer_name):
        if isinstance(name, str):
            names[cid].add(name)
            keys[cid].add(re.sub(r"\s+", " ", unicodedata.normalize("NFC", name).lower()).strip())
    expected = [(c, len(n), len(keys[c]), "cosmetic" if len(keys[c]) == 1 else "conflict")
                for c, n in names.items() if len(n) > 1]
    actual = jobs.customer_name_variants(spark, sf_dir).collect()
    assert len(expected) > 0
    assert_same_rows(actual, expected, "variants")


def test_name_key_folds_composed_and_decomposed_forms(spark):
    # Made-up names: the same name typed with a composed and a decomposed accent, odd case and spaces.
    df = spark.createDataFrame([("Crème  Dorée",), ("crème dorée ",)], "n string")
    keys = {r.k for r in df.select(quality.name_key(df.n).alias("k")).collect()}
    assert keys == {"crème dorée"}
