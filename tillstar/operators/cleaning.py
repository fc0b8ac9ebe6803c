"""Typing and cleaning of the raw extracts.

All steps are narrow column expressions: no shuffle, pushed into the scan's
whole-stage code, so they cost one pass over the data at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.parsing import clean_price, parse_order_time, parse_quantity, rewrite_slash_time

PARSED_COLUMNS = ["order_id", "order_time", "product_id", "qty", "customer_id", "time_id", "seq",
                  "received_at", "reject_reason"]
CLEAN_PRODUCT_COLUMNS = ["product_id", "product_name", "product_price", "price_valid", "supplier_id",
                         "supplier_name", "store_id", "store_name"]


def parse_transactions(pos: DataFrame) -> DataFrame:
    """Type sale time and quantity of every line and give each unparsable line a reason.

    One output row per input row. ``reject_reason`` is null when both fields
    parse, else 'bad_date', 'bad_quantity' or 'bad_date_and_quantity'.
    """
    # The two parsed fields come out of one generator step. A later filter on
    # them (valid or rejected lines) then stays above it instead of being
    # pushed into the scan with the whole parse inlined, which would parse
    # every line twice and, for a source with few splits, before the rows
    # are spread over the cores.
    parsed = F.struct(parse_order_time(F.col("order_ts")).alias("order_time"),
                      parse_quantity(F.col("quantity")).alias("qty"))
    typed = pos.select("order_id", "product_id", "customer_id", "time_id", "seq", "received_at",
                       F.inline(F.array(parsed)))
    bad_date = F.col("order_time").isNull()
    bad_qty = F.col("qty").isNull()
    reason = (F.when(bad_date & bad_qty, F.lit("bad_date_and_quantity"))
              .when(bad_date, F.lit("bad_date"))
              .when(bad_qty, F.lit("bad_quantity")))
    return typed.withColumn("reject_reason", reason).select(*PARSED_COLUMNS)


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Lines whose time and quantity both parsed."""
    return parsed.where(F.col("reject_reason").isNull())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside, with their reason."""
    return parsed.where(F.col("reject_reason").isNotNull())


def clean_product_master(products: DataFrame) -> DataFrame:
    """Strip '$' from prices and type them as decimal(10,2), flagging invalid prices.

    Every row is kept; other columns are unchanged. A null source price reads as
    0.00 and counts as valid.
    """
    return (products
            .withColumn("product_price", clean_price(F.col("product_price")))
            .withColumn("price_valid", F.col("product_price").isNotNull())
            .select(*CLEAN_PRODUCT_COLUMNS))


def priced_products(clean_products: DataFrame) -> DataFrame:
    """Product rows whose price is valid: the rows a sale may join to."""
    return clean_products.where(F.col("price_valid"))


def price_rejects(products: DataFrame) -> DataFrame:
    """Raw product rows whose price does not read, with the text kept for the quarantine."""
    return (products
            .withColumn("clean_price", clean_price(F.col("product_price")))
            .where(F.col("clean_price").isNull())
            .drop("clean_price")
            .withColumn("reject_reason", F.lit("bad_price")))


def unpriced_products(clean_products: DataFrame) -> DataFrame:
    """As price_rejects(), for a master that is cleaned already: the price text is no longer known."""
    return (clean_products.where(~F.col("price_valid")).withColumn("product_price", F.col("product_price").cast("string"))
            .drop("price_valid").withColumn("reject_reason", F.lit("bad_price")))


def normalize_order_dates(enriched: DataFrame) -> DataFrame:
    """Rewrite month-first sale times as ISO text; every other value stays as it was."""
    return enriched.withColumn("order_ts", rewrite_slash_time(F.col("order_ts")))


# The cleaning steps as SQL bodies over the load-step CTEs (see
# ``tillstar.plans.warehouse.LOAD_STEPS_SQL``), used to check the plans.
PARSE_TRANSACTIONS_SQL = """
SELECT order_id, order_time, product_id, qty, customer_id, time_id, seq, received_at, reject_reason FROM typed
"""

CLEAN_PRODUCT_MASTER_SQL = """
SELECT product_id, product_name, product_price, product_price IS NOT NULL AS price_valid, supplier_id,
       supplier_name, store_id, store_name
FROM clean_products
"""

NORMALIZE_ORDER_DATES_SQL = r"""
SELECT t.order_id,
  CASE WHEN t.order_ts NOT LIKE '%/%/% %:%' THEN t.order_ts
       WHEN regexp_full_match(t.order_ts, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}')
            AND CAST(regexp_extract(t.order_ts, ' ([0-9]+):', 1) AS INT) <= 23
            AND CAST(regexp_extract(t.order_ts, ':([0-9]+)$', 1) AS INT) <= 59
         THEN strftime(try(make_timestamp(CAST(regexp_extract(t.order_ts, '/([0-9]{4}) ', 1) AS BIGINT),
                                          CAST(regexp_extract(t.order_ts, '^([0-9]+)/', 1) AS BIGINT),
                                          CAST(regexp_extract(t.order_ts, '^[0-9]+/([0-9]+)/', 1) AS BIGINT),
                                          CAST(regexp_extract(t.order_ts, ' ([0-9]+):', 1) AS BIGINT),
                                          CAST(regexp_extract(t.order_ts, ':([0-9]+)$', 1) AS BIGINT), 0)),
                       '%Y-%m-%d %H:%M:%S')
  END AS order_ts,
  t.product_id, t.quantity, t.customer_id, c.customer_name, c.gender, t.time_id, t.seq, t.received_at
FROM pos_transactions t JOIN customer_data c ON t.customer_id = c.customer_id
"""
