"""The two load joins: sales to the customer master, then to the product master.

Both are plain inner equi-joins expressed declaratively. Spark chooses the
strategy from the measured size of each side: the master is broadcast only
while its size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE checks the
real size at runtime); above it the join is a sort-merge join, with AQE's
skew-join splitting the hot keys (the walk-in customer, the best-selling
product) across tasks. Null keys never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ENRICHED_COLUMNS = ["order_id", "order_ts", "product_id", "quantity", "customer_id", "customer_name",
                    "gender", "time_id", "seq", "received_at"]
JOINED_COLUMNS = ["order_id", "order_time", "customer_id", "customer_name", "qty", "seq", "product_id",
                  "product_name", "product_price", "supplier_id", "supplier_name", "store_id", "store_name"]
PRODUCT_ATTRIBUTES = ["product_name", "product_price", "supplier_id", "supplier_name", "store_id", "store_name"]


def enrich_transactions(pos: DataFrame, customers: DataFrame) -> DataFrame:
    """Raw lines with customer name and gender; unknown or null customers drop out.

    A customer id listed twice in the master gives each of its lines twice.
    """
    master = customers.select("customer_id", "customer_name", "gender")
    return pos.join(master, "customer_id", "inner").select(*ENRICHED_COLUMNS)


def join_customers(lines: DataFrame, customers: DataFrame, keep_gender: bool = False) -> DataFrame:
    """Typed lines joined to every customer row with the same id."""
    cols = ["customer_id", "customer_name"] + (["gender"] if keep_gender else [])
    return lines.join(customers.select(*cols), "customer_id", "inner")


def join_product_master(lines: DataFrame, customers: DataFrame, products: DataFrame,
                        keep_extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid, customer-enriched lines joined to the valid rows of the product master.

    ``lines`` are typed lines (parse_transactions, valid only); ``products`` the
    cleaned master restricted to valid prices. The result is the complete inner
    join: independent of how either side is split, and a product id listed twice
    gives two rows. ``keep_extra`` carries further line columns through.
    """
    enriched = join_customers(lines, customers, keep_gender="gender" in keep_extra)
    master = products.select("product_id", *PRODUCT_ATTRIBUTES)
    joined = enriched.join(master, "product_id", "inner")
    extra = [c for c in keep_extra if c not in JOINED_COLUMNS]
    return joined.select(*JOINED_COLUMNS, *extra)


# The joins as SQL bodies over the load-step CTEs, used to check the plans.
ENRICH_TRANSACTIONS_SQL = """
SELECT t.order_id, t.order_ts, t.product_id, t.quantity, t.customer_id, c.customer_name, c.gender, t.time_id,
       t.seq, t.received_at
FROM pos_transactions t JOIN customer_data c ON t.customer_id = c.customer_id
"""

JOIN_PRODUCT_MASTER_SQL = """
SELECT order_id, order_time, customer_id, customer_name, qty, seq, product_id, product_name, product_price,
       supplier_id, supplier_name, store_id, store_name
FROM joined
"""
