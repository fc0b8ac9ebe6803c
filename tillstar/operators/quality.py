"""Data-quality reports over the raw extracts and the loaded tables.

Each report is one or two aggregations; none collects rows to the driver.
"""

from __future__ import annotations

import unicodedata


import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.calendar import month_start


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, row count, null count and exact distinct count of every column of every table.

    One aggregation pass per table computes all its columns' counts together.
    """
    out = None
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(df.columns):
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}"))
            aggs.append(F.countDistinct(F.col(c)).alias(f"d{i}"))
        wide = df.agg(*aggs)
        stack = ", ".join(
            f"'{c}', '{t}', n{i}, d{i}" for i, (c, t) in enumerate(df.dtypes))
        long = wide.selectExpr(
            f"'{table_name}' AS table_name", "__rows AS row_count",
            f"stack({len(df.columns)}, {stack}) AS (column_name, data_type, null_count, distinct_count)")
        long = long.select("table_name", "column_name", "data_type", "row_count",
                           F.col("null_count").cast("bigint"), F.col("distinct_count").cast("bigint"))
        out = long if out is None else out.unionByName(long)
    return out


def duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values of one table that are null or appear in more than one row."""
    return (df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "row_count"))


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Null or repeated key values, per table, for ``{name: (table, key)}``."""
    parts = [duplicate_keys(df, name, key) for name, (df, key) in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(fact: DataFrame, dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Fact key values with no row in their dimension, for ``{fact column: (dimension, key)}``.

    Fact keys are reduced to distinct values with counts before the anti-join,
    so the join sees one row per key instead of one per fact line.
    """
    parts = []
    for column, (dim, key) in dims.items():
        counts = (fact.where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows")))
        missing = counts.join(dim.select(F.col(key).alias("key_value")), "key_value", "left_anti")
        parts.append(missing.select(F.lit(column).alias("column_name"), "key_value", "fact_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_transaction_keys(pos: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids on lines that the masters do not know."""
    def orphans(kind, column, master):
        known = master.select(F.col(column).alias("key_value")).distinct()
        lines = (pos.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("key_value"))
                 .agg(F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_received"),
                      F.max("received_at").alias("last_received")))
        return lines.join(known, "key_value", "left_anti").select(
            F.lit(kind).alias("key_kind"), "key_value", "lines", "first_received", "last_received")
    return orphans("customer", "customer_id", customers).unionByName(orphans("product", "product_id", products))


def load_reconciliation(parsed: DataFrame, customers: DataFrame, priced_products: DataFrame) -> DataFrame:
    """Every input line's outcome with the facts and revenue it produced.

    The masters are reduced to one row per id (its number of rows, and for
    products the sum of valid prices) so the join back never multiplies lines:
    a loaded line gives customer rows x product rows facts, and its revenue is
    qty x that sum of prices x customer rows, exactly.
    """
    cust = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c_rows"))
    prod = priced_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("p_rows"),
                                                      F.sum("product_price").alias("p_price_sum"))
    lines = parsed.join(cust, "customer_id", "left").join(prod, "product_id", "left")
    outcome = (F.when(F.col("reject_reason").isNotNull(), F.lit("rejected"))
               .when(F.col("c_rows").isNull(), F.lit("no_customer"))
               .when(F.col("p_rows").isNull(), F.lit("no_product"))
               .otherwise(F.lit("loaded")))
    loaded = outcome == "loaded"
    facts = F.when(loaded, F.col("c_rows") * F.col("p_rows")).otherwise(F.lit(0))
    revenue = F.when(loaded, F.col("qty") * F.col("p_price_sum") * F.col("c_rows"))
    return (lines.withColumn("outcome", outcome)
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(facts).cast("bigint").alias("fact_rows"),
                 F.coalesce(F.sum(revenue), F.lit(0)).cast("decimal(28,2)").alias("revenue")))


def order_date_conflicts(parsed: DataFrame) -> DataFrame:
    """Orders whose lines with a sale time carry more than one date, and the date the dimension keeps."""
    dated = parsed.where(F.col("order_time").isNotNull()).withColumn("d", F.to_date("order_time"))
    return (dated.groupBy("order_id")
            .agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"),
                 F.countDistinct("d").alias("dates"), F.count(F.lit(1)).alias("lines"),
                 F.max_by("d", F.struct("seq", "d")).alias("kept_date"))
            .where(F.col("dates") > 1))


def repeated_transaction_lines(pos: DataFrame) -> DataFrame:
    """Lines that repeat under different arrival numbers, with their delivery counts."""
    keys = ["order_id", "order_ts", "product_id", "quantity", "customer_id"]
    return (pos.groupBy(*keys)
            .agg(F.countDistinct("seq").alias("distinct_seqs"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("distinct_seqs") > 1))


def master_conflicts(clean_products: DataFrame) -> DataFrame:
    """Product ids whose master rows disagree on name, price, supplier or store."""
    row = F.struct(*[F.col(c) for c in clean_products.columns])
    return (clean_products.groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct(row).alias("_distinct_rows"),
                 F.countDistinct("product_name").alias("names"), F.countDistinct("product_price").alias("prices"),
                 F.countDistinct("supplier_id").alias("suppliers"), F.countDistinct("store_id").alias("stores"))
            .where(F.col("_distinct_rows") > 1)
            .drop("_distinct_rows"))


@F.arrow_udf(T.StringType())
def _nfc(names: pa.Array) -> pa.Array:
    """Unicode NFC form, so composed and decomposed accents compare equal."""
    return pa.array([name and unicodedata.normalize("NFC", name) for name in names.to_pylist()], pa.string())


def name_key(name: Column) -> Column:
    """A name reduced for comparison: NFC form, lower case, runs of white space as one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(_nfc(name)), r"(?U)\s+", " "))


def customer_name_variants(customers: DataFrame) -> DataFrame:
    """Customer ids listed with more than one name, and whether the names differ only cosmetically.

    'cosmetic' when all the id's names agree after Unicode normalisation, case
    folding and white-space clean-up; 'conflict' when they still differ.
    """
    named = customers.where(F.col("customer_name").isNotNull()).select(
        "customer_id", "customer_name", name_key(F.col("customer_name")).alias("key"))
    out = (named.groupBy("customer_id")
           .agg(F.countDistinct("customer_name").alias("names"), F.countDistinct("key").alias("distinct_keys"))
           .where(F.col("names") > 1))
    return out.withColumn("kind", F.when(F.col("distinct_keys") == 1, F.lit("cosmetic")).otherwise(F.lit("conflict")))


def quarantine_summary(parsed: DataFrame) -> DataFrame:
    """Set-aside lines per reason and arrival month."""
    rejected = parsed.where(F.col("reject_reason").isNotNull())
    return (rejected.groupBy("reject_reason", month_start(F.col("received_at")).alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders")))


# The reports as SQL over the load-step CTEs, used to check the plans.
ORPHAN_TRANSACTION_KEYS_SQL = """
SELECT 'customer' AS key_kind, customer_id AS key_value, COUNT(*) AS lines, MIN(received_at) AS first_received,
       MAX(received_at) AS last_received
FROM pos_transactions WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_data) GROUP BY customer_id
UNION ALL
SELECT 'product', product_id, COUNT(*), MIN(received_at), MAX(received_at)
FROM pos_transactions WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products_data) GROUP BY product_id
"""

LOAD_RECONCILIATION_SQL = """
SELECT outcome, COUNT(*) AS lines, CAST(SUM(facts) AS BIGINT) AS fact_rows, COALESCE(SUM(revenue), 0) AS revenue
FROM (
  SELECT t.*,
    CASE WHEN t.reject_reason IS NOT NULL THEN 'rejected'
         WHEN c.n IS NULL THEN 'no_customer'
         WHEN p.n IS NULL THEN 'no_product' ELSE 'loaded' END AS outcome,
    CASE WHEN t.reject_reason IS NULL THEN COALESCE(c.n * p.n, 0) ELSE 0 END AS facts,
    CASE WHEN t.reject_reason IS NULL THEN t.qty * p.price_sum * c.n END AS revenue
  FROM typed t
  LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM customer_data GROUP BY ALL) c ON t.customer_id = c.customer_id
  LEFT JOIN (SELECT product_id, COUNT(*) AS n, SUM(product_price) AS price_sum FROM clean_products
             WHERE product_price IS NOT NULL GROUP BY ALL) p ON t.product_id = p.product_id)
GROUP BY outcome
"""

ORDER_DATE_CONFLICTS_SQL = """
SELECT order_id, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(DISTINCT d) AS dates, COUNT(*) AS lines,
       arg_max(d, seq) AS kept_date
FROM (SELECT *, CAST(order_time AS DATE) AS d FROM typed WHERE order_time IS NOT NULL)
GROUP BY order_id HAVING COUNT(DISTINCT d) > 1
"""

REPEATED_TRANSACTION_LINES_SQL = """
SELECT order_id, order_ts, product_id, quantity, customer_id, COUNT(DISTINCT seq) AS distinct_seqs, COUNT(*) AS rows
FROM pos_transactions GROUP BY ALL HAVING COUNT(DISTINCT seq) > 1
"""

MASTER_CONFLICTS_SQL = """
SELECT c.product_id, COUNT(*) AS rows, COUNT(DISTINCT c.product_name) AS names,
       COUNT(DISTINCT c.product_price) AS prices, COUNT(DISTINCT c.supplier_id) AS suppliers,
       COUNT(DISTINCT c.store_id) AS stores
FROM clean_products c
JOIN (SELECT product_id FROM (SELECT DISTINCT * FROM clean_products) GROUP BY product_id HAVING COUNT(*) > 1) d
  ON c.product_id = d.product_id
GROUP BY c.product_id
"""

QUARANTINE_SUMMARY_SQL = """
SELECT reject_reason, CAST(date_trunc('month', received_at) AS DATE) AS arrival_month, COUNT(*) AS lines,
       COUNT(DISTINCT order_id) AS orders
FROM typed WHERE reject_reason IS NOT NULL GROUP BY ALL
"""

CHECK_PRIMARY_KEYS_SQL = """
SELECT 'customer_data' AS table_name, customer_id AS key_value, COUNT(*) AS row_count FROM customer_data
GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'products_data', product_id, COUNT(*) FROM products_data
GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
"""

CUSTOMER_NAME_VARIANTS_SQL = r"""
SELECT customer_id, COUNT(DISTINCT customer_name) AS names,
       COUNT(DISTINCT trim(regexp_replace(lower(nfc_normalize(customer_name)), '\s+', ' ', 'g'))) AS distinct_keys,
       CASE WHEN COUNT(DISTINCT trim(regexp_replace(lower(nfc_normalize(customer_name)), '\s+', ' ', 'g'))) = 1
            THEN 'cosmetic' ELSE 'conflict' END AS kind
FROM customer_data WHERE customer_name IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT customer_name) > 1
"""
