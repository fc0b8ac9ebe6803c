"""The separately declared star: typed dimensions, a time dimension and a sales fact with surrogate ids.

Surrogate ids are dense and increase with the sale date. They are assigned
without a global sort in one task: rows are counted per (date, bucket), the
small table of counts gives each bucket its first id, and rows are numbered
within their bucket. A busy date is spread over many buckets, so no task
holds a whole date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import date_key
from tillstar.operators.latest import latest_per_key

ID_BUCKETS = 64


def build_time_dimension(fact: DataFrame, date_col: str = "order_date") -> DataFrame:
    """One row per sale date: yyyyMMdd id, day, month, year and the date."""
    d = F.col(date_col)
    return (fact.select(d.alias("datee")).where(F.col("datee").isNotNull()).distinct()
            .select(date_key(F.col("datee")).alias("time_id"), F.dayofmonth("datee").alias("day"),
                    F.month("datee").alias("month"), F.year("datee").alias("year"), "datee"))


def assign_surrogate_keys(df: DataFrame, order_col: str, start: int, id_col: str = "fact_id",
                          buckets: int = ID_BUCKETS) -> DataFrame:
    """Add ids ``start+1 .. start+N``, smaller for smaller ``order_col``; order within a value is open.

    Deterministic for a given input: the bucket is a hash of the row, and rows
    are numbered within a bucket in the order of all their columns.
    """
    cols = df.columns
    keyed = df.withColumn("_b", F.pmod(F.xxhash64(*cols), F.lit(buckets)))
    counts = keyed.groupBy(order_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per (value, bucket): a small table whatever the number of rows.
    first_ids = counts.withColumn(
        "_first", F.coalesce(F.sum("_n").over(Window.orderBy(order_col, "_b")
                                              .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + start)
    within = Window.partitionBy(order_col, "_b").orderBy(*cols)
    return (keyed.join(first_ids.select(order_col, "_b", "_first"), [order_col, "_b"])
            .withColumn(id_col, (F.col("_first") + F.row_number().over(within)).cast("bigint"))
            .select(*cols, id_col))


def _latest(joined: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    return latest_per_key(joined, key, attrs, ["seq"]).select(key, *attrs)


# The fact declares revenue as decimal(10,2).
MOST_REVENUE = 10 ** 8


def declared_star(joined: DataFrame) -> dict[str, DataFrame]:
    """The six declared tables from the joined load rows (with ``gender`` carried)."""
    amount = (F.col("product_price") * F.col("qty")).cast("decimal(10,2)")
    sales = joined.select(
        "order_id", "product_id", date_key(F.to_date("order_time")).alias("time_id"), "customer_id", "store_id",
        "supplier_id", F.col("qty").alias("quantity_ordered"), "product_price", amount.alias("revenue"))
    fact = assign_surrogate_keys(sales, "time_id", 0).select(
        "fact_id", "order_id", "product_id", "time_id", "customer_id", "store_id", "supplier_id",
        "quantity_ordered", "product_price", "revenue")
    null_text = F.lit(None).cast("string")
    return {
        "SalesFact": fact,
        "ProductDimension": _latest(joined, "product_id", ["product_name", "product_price"]).select(
            F.col("product_id").alias("ProductID"), F.col("product_name").alias("ProductName"),
            F.col("product_price").cast("double").alias("ProductPrice")),
        "StoreDimension": _latest(joined, "store_id", ["store_name"]).select(
            F.col("store_id").alias("StoreID"), F.col("store_name").alias("StoreName"), null_text.alias("Location")),
        "CustomerDimension": _latest(joined, "customer_id", ["customer_name", "gender"]).select(
            F.col("customer_id").alias("CustomerID"), F.col("customer_name").alias("CustomerName"),
            F.col("gender").alias("Gender"), F.lit(None).cast("int").alias("Age")),
        "SupplierDimension": _latest(joined, "supplier_id", ["supplier_name"]).select(
            F.col("supplier_id").alias("SupplierID"), F.col("supplier_name").alias("SupplierName"),
            null_text.alias("ContactInfo")),
        "TimeDimension": build_time_dimension(joined.select(F.to_date("order_time").alias("order_date"))),
    }


def build_declared_star(spark: SparkSession, joined: DataFrame, target_dir: str) -> DataFrame:
    """Write the six declared tables below ``target_dir`` and return SalesFact read back.

    The joined rows are written once first, so the six tables read files
    instead of each repeating the load joins. Lines whose revenue doesn't fit the declared
    type go to ``RejectedSales`` with the reason.
    """
    joined.write.mode("overwrite").parquet(f"{target_dir}/staging_joined")
    joined = spark.read.parquet(f"{target_dir}/staging_joined")
    fits = F.abs(F.col("product_price") * F.col("qty")) < MOST_REVENUE
    joined.where(~fits).withColumn("reject_reason", F.lit("revenue_too_large")).write.mode("overwrite").parquet(
        f"{target_dir}/RejectedSales")
    joined = joined.where(fits)
    for name, df in declared_star(joined).items():
        df.write.mode("overwrite").parquet(f"{target_dir}/{name}")
    return spark.read.parquet(f"{target_dir}/SalesFact")


def page_rows(df: DataFrame, order: list[str], offset: int, size: int) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` of ``df`` in ascending ``order``, nulls first.

    Planned as a distributed top-(offset+size): each task keeps its own first
    rows, so a page never sorts the whole table in one task.
    """
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).offset(offset).limit(size)


BUILD_TIME_DIMENSION_SQL = """
SELECT DISTINCT CAST(strftime(order_date, '%Y%m%d') AS INT) AS time_id, CAST(day(order_date) AS INT) AS day,
       CAST(month(order_date) AS INT) AS month, CAST(year(order_date) AS INT) AS year, order_date AS datee
FROM fact
"""

PAGE_PRODUCTS_SQL = """
SELECT product_id, product_name, product_price, supplier_id, supplier_name, store_id, store_name,
       product_price IS NOT NULL AS price_valid
FROM clean_products
ORDER BY product_id NULLS FIRST, product_name NULLS FIRST, product_price NULLS FIRST, supplier_id NULLS FIRST,
         supplier_name NULLS FIRST, store_id NULLS FIRST, store_name NULLS FIRST, price_valid NULLS FIRST
LIMIT 10 OFFSET 20
"""
