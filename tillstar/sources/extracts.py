"""The raw extracts the warehouse load receives, with their declared schemas.

Nothing is cleaned on read: dates, quantities and prices stay text until the
cleaning operators type them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillstar.session import apply_settings

POS_TRANSACTIONS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_ts", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("time_id", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

CUSTOMER_DATA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("gender", T.StringType()),
])

PRODUCTS_DATA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.StringType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
])

PRODUCT_UPDATES = T.StructType(PRODUCTS_DATA.fields + [T.StructField("extract_ts", T.TimestampNTZType())])

SCHEMAS = {
    "pos_transactions": POS_TRANSACTIONS,
    "customer_data": CUSTOMER_DATA,
    "products_data": PRODUCTS_DATA,
    "product_updates": PRODUCT_UPDATES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one extract from ``<root>/<name>.parquet`` with its declared schema.

    Every job starts here, so this also applies the session settings that jobs rely on.
    """
    apply_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_pos_transactions(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "pos_transactions")


def read_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "customer_data")


def read_products(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "products_data")


def read_product_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "product_updates")
