"""Relational-database sources and sinks over JDBC.

Reads split one table into parallel ranges of a numeric column; writes
replace whole tables, because the JDBC writer cannot upsert: dimensions are
reduced to one row per key in Spark before they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.warehouse import DIMENSIONS, Warehouse


def scan_jdbc(spark: SparkSession, url: str, table: str, column: str, partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    The bounds come from one ``min``/``max`` query, so every row falls into
    exactly one range whatever the number of partitions.
    """
    props = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                              properties=props).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions, properties=props)


def sink_star_jdbc(wh: Warehouse, url: str, properties: dict[str, str] | None = None,
                   batch_size: int = 10000) -> None:
    """Replace the five dimensions (one row per key) and the fact table in a database."""
    props = dict(properties or {}, batchsize=str(batch_size), truncate="true")
    for kind, dim in DIMENSIONS.items():
        wh.dimension(kind).write.jdbc(url, dim.name, mode="overwrite", properties=props)
    wh.fact().write.jdbc(url, "fact_sales", mode="overwrite", properties=props)


def read_fact_jdbc(spark: SparkSession, url: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, "fact_sales", properties=dict(properties or {})).select(
        F.col("sales").cast("decimal(18,2)"), "product_id", "supplier_id", F.col("order_date").cast("date"),
        "store_id", "customer_id", "order_id", F.col("quantity").cast("int"), F.col("total_sale").cast("decimal(18,2)"))
