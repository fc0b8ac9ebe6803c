"""The ten sales reports, and the versions their titles promise.

Every report takes the fact table (``fact_sales`` columns) as a DataFrame.
Revenue is always the exact decimal sum of ``total_sale``. Aggregations run as
partial (map-side) plus final hash aggregates, so a hot product or store is
pre-reduced in every task before the shuffle. Windows only ever run over
already aggregated rows, never over raw fact lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.calendar import day_type, season
from tillstar.operators.topk import top_k_per_group



def _revenue():
    """The exact decimal revenue of a group."""
    return F.sum("total_sale")


def _pct_change(current: str, previous: str, zero_as=None):
    """(current - previous) / previous * 100 as a double; null (or ``zero_as``) for a missing or zero previous."""
    change = F.try_divide((F.col(current) - F.col(previous)).cast("double"), F.col(previous).cast("double")) * 100
    change = F.when(F.col(previous) != 0, change)
    return F.coalesce(change, F.lit(zero_as)) if zero_as is not None else change


def year_range(year: int):
    """A half-open date range on ``order_date``; unlike ``year(d) = y`` it reaches the Parquet scan."""
    return ((F.col("order_date") >= F.lit(f"{year}-01-01").cast("date"))
            & (F.col("order_date") < F.lit(f"{year + 1}-01-01").cast("date")))


def revenue_by_day_type(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"),
                         day_type(F.col("order_date")).alias("day_type"), "product_id")
            .agg(_revenue().alias("total_revenue")))


def top_revenue_by_day_type(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k (year, month, day type, product) groups with the highest revenue overall."""
    return (revenue_by_day_type(fact)
            .orderBy(F.desc("total_revenue"), "year", "month", "day_type", "product_id")
            .limit(k))


def store_quarterly_growth(fact: DataFrame, year: int = 2017) -> DataFrame:
    """Each store's quarterly revenue in ``year`` with the previous quarter that had sales."""
    quarterly = (fact.where(year_range(year))
                 .groupBy("store_id", F.quarter("order_date").alias("quarter"))
                 .agg(_revenue().alias("revenue")))
    w = Window.partitionBy("store_id").orderBy("quarter")
    return (quarterly
            .withColumn("previous_quarter_revenue", F.lag("revenue").over(w))
            .withColumn("growth_rate", _pct_change("revenue", "previous_quarter_revenue", zero_as=0.0))
            .orderBy("store_id", "quarter"))


def supplier_contribution(fact: DataFrame) -> DataFrame:
    """Revenue per store, supplier and product (ids and amounts only)."""
    return (fact.groupBy("store_id", "supplier_id", "product_id")
            .agg(_revenue().alias("total_sales_contribution"))
            .orderBy("store_id", "supplier_id", "product_id"))


def seasonal_product_sales(fact: DataFrame) -> DataFrame:
    """Revenue per product and season over all years together."""
    return (fact.groupBy("product_id", season(F.col("order_date")).alias("season"))
            .agg(_revenue().alias("total_sales"))
            .orderBy("product_id", "season"))


def monthly_revenues(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("store_id", "supplier_id", F.year("order_date").alias("year"),
                         F.month("order_date").alias("month"))
            .agg(_revenue().alias("total_revenue")))


def monthly_revenue_volatility(fact: DataFrame) -> DataFrame:
    """Month revenue per store and supplier against the preceding group, ordered by month then year."""
    w = Window.partitionBy("store_id", "supplier_id").orderBy("month", "year")
    return (monthly_revenues(fact)
            .withColumn("previous_month_revenue", F.lag("total_revenue").over(w))
            .withColumn("revenue_volatility", _pct_change("total_revenue", "previous_month_revenue"))
            .orderBy("store_id", "supplier_id", "month", "year")
            .select("store_id", "supplier_id", "month", "total_revenue", "previous_month_revenue",
                    "revenue_volatility"))


def top_products_by_quantity(fact: DataFrame, dim_product: DataFrame, k: int = 5) -> DataFrame:
    """The k products with the most units sold, named from the product dimension.

    Units are summed per product before the join, so the join sees one row per
    product instead of one per fact line.
    """
    units = fact.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"))
    named = units.join(dim_product.select("product_id", "product_name"), "product_id", "inner")
    return (named.groupBy("product_id", "product_name")
            .agg(F.sum("total_quantity_sold").cast("bigint").alias("total_quantity_sold"))
            .orderBy(F.desc("total_quantity_sold"), "product_id", "product_name")
            .limit(k))


def revenue_rollup(fact: DataFrame) -> DataFrame:
    """Revenue rolled up over store, supplier and product, totals before details."""
    return (fact.rollup("store_id", "supplier_id", "product_id")
            .agg(_revenue().alias("yearly_revenue"))
            .orderBy(F.asc_nulls_first("store_id"), F.asc_nulls_first("supplier_id"),
                     F.asc_nulls_first("product_id")))


def half_year_product_sales(fact: DataFrame) -> DataFrame:
    """Revenue and units per product in months 1-6, 7-12 and in total, in one pass."""
    h1 = F.month("order_date") <= 6
    zero = F.lit(0)
    return (fact.groupBy("product_id")
            .agg(F.sum(F.when(h1, F.col("total_sale")).otherwise(zero)).alias("revenue_h1"),
                 F.sum(F.when(h1, F.col("quantity")).otherwise(zero)).cast("bigint").alias("quantity_h1"),
                 F.sum(F.when(~h1, F.col("total_sale")).otherwise(zero)).alias("revenue_h2"),
                 F.sum(F.when(~h1, F.col("quantity")).otherwise(zero)).cast("bigint").alias("quantity_h2"),
                 _revenue().alias("total_revenue"),
                 F.sum("quantity").cast("bigint").alias("total_quantity"))
            .select("product_id", F.col("revenue_h1").cast("decimal(28,2)").alias("revenue_h1"), "quantity_h1",
                    F.col("revenue_h2").cast("decimal(28,2)").alias("revenue_h2"), "quantity_h2",
                    "total_revenue", "total_quantity")
            .orderBy("product_id"))


def sale_outliers(fact: DataFrame, factor: int = 2) -> DataFrame:
    """Fact lines above ``factor`` times the mean line amount of their product and day of month.

    The group statistics (sum and count per product and day of month) are a
    small aggregate joined back to the lines, instead of a window over the raw
    lines, whose hottest partition would hold a tenth of the fact. The test
    ``amount * count > factor * sum`` is exact in decimals.
    """
    lines = fact.select("product_id", "order_date", "total_sale", F.dayofmonth("order_date").alias("dom"))
    stats = (lines.groupBy("product_id", "dom")
             .agg(F.sum("total_sale").alias("group_sum"), F.count(F.lit(1)).alias("group_lines")))
    return (lines.join(stats, ["product_id", "dom"], "inner")
            .where(F.col("total_sale") * F.col("group_lines") > F.col("group_sum") * factor)
            .select("product_id", "order_date", "total_sale",
                    (F.col("group_sum").cast("double") / F.col("group_lines")).alias("avg_daily_sales"),
                    F.lit("Outlier").alias("sales_type")))


STORE_QUARTERLY_SALES_SQL = """
SELECT store_id, quarter(order_date) AS quarter, year(order_date) AS year, SUM(total_sale) AS total_sales
FROM {fact}
GROUP BY store_id, quarter(order_date), year(order_date)
ORDER BY store_id, year, quarter
"""


def define_store_quarterly_sales_view(spark: SparkSession, fact_sql: str,
                                      name: str = "store_quarterly_sales") -> str:
    """Define a named view of revenue per store, quarter and year over the stored fact.

    fact_sql names the fact in SQL. The view is stored as text, so every read lists the
    fact's files again and includes facts appended after the view was defined.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS "
              + STORE_QUARTERLY_SALES_SQL.format(fact=fact_sql))
    return name


# Versions of the reports that their titles promise.

def top_products_per_month(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue products within each year, month and day type."""
    return top_k_per_group(revenue_by_day_type(fact), ["year", "month", "day_type"],
                           [F.desc("total_revenue"), F.asc("product_id")], k, rank_col="rank")


def supplier_contribution_named(fact: DataFrame, dim_product: DataFrame, dim_supplier: DataFrame,
                                dim_store: DataFrame) -> DataFrame:
    """Revenue per store, supplier and product with names from the dimensions.

    Aggregating first shrinks the fact to one row per group; the dimension
    joins are left joins on those rows, so null keys keep their group.
    """
    grouped = fact.groupBy("store_id", "supplier_id", "product_id").agg(_revenue().alias("total_sales_contribution"))
    return (grouped
            .join(dim_store.select("store_id", "store_name"), "store_id", "left")
            .join(dim_supplier.select("supplier_id", "supplier_name"), "supplier_id", "left")
            .join(dim_product.select("product_id", "product_name"), "product_id", "left")
            .select("store_id", "store_name", "supplier_id", "supplier_name", "product_id", "product_name",
                    "total_sales_contribution")
            .orderBy("store_id", "supplier_id", "product_id"))


def chronological_volatility(fact: DataFrame) -> DataFrame:
    """Monthly revenue change per store and supplier in calendar order, with the year."""
    w = Window.partitionBy("store_id", "supplier_id").orderBy("year", "month")
    return (monthly_revenues(fact)
            .withColumn("previous_month_revenue", F.lag("total_revenue").over(w))
            .withColumn("revenue_volatility", _pct_change("total_revenue", "previous_month_revenue"))
            .select("store_id", "supplier_id", "year", "month", "total_revenue", "previous_month_revenue",
                    "revenue_volatility"))


def yearly_revenue_rollup(fact: DataFrame) -> DataFrame:
    """Revenue rolled up over year, store, supplier and product."""
    return (fact.rollup(F.year("order_date").alias("year"), "store_id", "supplier_id", "product_id")
            .agg(_revenue().alias("yearly_revenue")))


def daily_revenue_spikes(fact: DataFrame, factor: int = 2) -> DataFrame:
    """Days on which a product's revenue exceeds ``factor`` times its mean daily revenue.

    The mean runs over the product's days with sales; the comparison is exact.
    """
    daily = fact.groupBy("product_id", "order_date").agg(_revenue().alias("daily_revenue"))
    stats = daily.groupBy("product_id").agg(F.sum("daily_revenue").alias("days_sum"),
                                            F.count(F.lit(1)).alias("days"))
    return (daily.join(stats, "product_id", "inner")
            .where(F.col("daily_revenue") * F.col("days") > F.col("days_sum") * factor)
            .select("product_id", "order_date", "daily_revenue",
                    (F.col("days_sum").cast("double") / F.col("days")).alias("avg_daily_revenue")))


# Each report as SQL over the ``fact`` CTE of the load steps, used to check the
# DataFrame plans against an independent engine (Sunday is day 0 there, so
# weekdays are 1 to 5).
DAY_TYPE_SQL = "CASE WHEN dayofweek(order_date) BETWEEN 1 AND 5 THEN 'Weekday' ELSE 'Weekend' END"
SEASON_SQL = ("CASE WHEN month(order_date) IN (3, 4, 5) THEN 'Spring' WHEN month(order_date) IN (6, 7, 8) "
              "THEN 'Summer' WHEN month(order_date) IN (9, 10, 11) THEN 'Fall' ELSE 'Winter' END")

REVENUE_BY_DAY_TYPE_SQL = f"""
SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month, {DAY_TYPE_SQL} AS day_type,
       product_id, SUM(total_sale) AS total_revenue
FROM fact GROUP BY ALL
"""

TOP_REVENUE_BY_DAY_TYPE_SQL = f"""
SELECT * FROM ({REVENUE_BY_DAY_TYPE_SQL}) ORDER BY total_revenue DESC, year, month, day_type, product_id LIMIT 5
"""

STORE_QUARTERLY_GROWTH_SQL = """
SELECT store_id, quarter, revenue, prev AS previous_quarter_revenue,
       COALESCE(CAST(revenue - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) * 100, 0) AS growth_rate
FROM (SELECT *, lag(revenue) OVER (PARTITION BY store_id ORDER BY quarter) AS prev
      FROM (SELECT store_id, CAST(quarter(order_date) AS INT) AS quarter, SUM(total_sale) AS revenue
            FROM fact WHERE year(order_date) = 2017 GROUP BY ALL))
ORDER BY store_id NULLS FIRST, quarter
"""

SUPPLIER_CONTRIBUTION_SQL = """
SELECT store_id, supplier_id, product_id, SUM(total_sale) AS total_sales_contribution
FROM fact GROUP BY ALL ORDER BY store_id NULLS FIRST, supplier_id NULLS FIRST, product_id NULLS FIRST
"""

SEASONAL_PRODUCT_SALES_SQL = f"""
SELECT product_id, {SEASON_SQL} AS season, SUM(total_sale) AS total_sales
FROM fact GROUP BY ALL ORDER BY product_id, season
"""

MONTHLY_REVENUES_SQL = """
SELECT store_id, supplier_id, CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
       SUM(total_sale) AS total_revenue
FROM fact GROUP BY ALL
"""

MONTHLY_REVENUE_VOLATILITY_SQL = f"""
SELECT store_id, supplier_id, month, total_revenue, prev AS previous_month_revenue,
       CAST(total_revenue - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) * 100 AS revenue_volatility
FROM (SELECT *, lag(total_revenue) OVER (PARTITION BY store_id, supplier_id ORDER BY month, year) AS prev
      FROM ({MONTHLY_REVENUES_SQL}))
ORDER BY store_id NULLS FIRST, supplier_id NULLS FIRST, month, year
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT f.product_id, p.product_name, CAST(SUM(f.quantity) AS BIGINT) AS total_quantity_sold
FROM fact f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY ALL ORDER BY total_quantity_sold DESC, f.product_id LIMIT 5
"""

REVENUE_ROLLUP_SQL = """
SELECT store_id, supplier_id, product_id, SUM(total_sale) AS yearly_revenue
FROM fact GROUP BY ROLLUP (store_id, supplier_id, product_id)
ORDER BY store_id NULLS FIRST, supplier_id NULLS FIRST, product_id NULLS FIRST
"""

HALF_YEAR_PRODUCT_SALES_SQL = """
SELECT product_id,
  SUM(CASE WHEN month(order_date) <= 6 THEN total_sale ELSE 0 END) AS revenue_h1,
  CAST(SUM(CASE WHEN month(order_date) <= 6 THEN quantity ELSE 0 END) AS BIGINT) AS quantity_h1,
  SUM(CASE WHEN month(order_date) > 6 THEN total_sale ELSE 0 END) AS revenue_h2,
  CAST(SUM(CASE WHEN month(order_date) > 6 THEN quantity ELSE 0 END) AS BIGINT) AS quantity_h2,
  SUM(total_sale) AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM fact GROUP BY product_id ORDER BY product_id
"""

SALE_OUTLIERS_SQL = """
SELECT f.product_id, f.order_date, f.total_sale, CAST(s.total AS DOUBLE) / s.n AS avg_daily_sales,
       'Outlier' AS sales_type
FROM fact f JOIN (SELECT product_id, day(order_date) AS dom, SUM(total_sale) AS total, COUNT(*) AS n
                  FROM fact GROUP BY ALL) s
  ON f.product_id = s.product_id AND day(f.order_date) = s.dom
WHERE f.total_sale * s.n > 2 * s.total
"""

STORE_QUARTERLY_SALES_VIEW_SQL = """
SELECT store_id, CAST(quarter(order_date) AS INT) AS quarter, CAST(year(order_date) AS INT) AS year,
       SUM(total_sale) AS total_sales
FROM fact GROUP BY ALL ORDER BY store_id NULLS FIRST, year, quarter
"""

TOP_PRODUCTS_PER_MONTH_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month, day_type
                                    ORDER BY total_revenue DESC, product_id) AS INT) AS rank
  FROM ({REVENUE_BY_DAY_TYPE_SQL})) WHERE rank <= 5
"""

SUPPLIER_CONTRIBUTION_NAMED_SQL = """
SELECT g.store_id, st.store_name, g.supplier_id, su.supplier_name, g.product_id, p.product_name,
       g.total_sales_contribution
FROM (SELECT store_id, supplier_id, product_id, SUM(total_sale) AS total_sales_contribution
      FROM fact GROUP BY ALL) g
LEFT JOIN dim_store st ON g.store_id = st.store_id
LEFT JOIN dim_supplier su ON g.supplier_id = su.supplier_id
LEFT JOIN dim_product p ON g.product_id = p.product_id
"""

CHRONOLOGICAL_VOLATILITY_SQL = f"""
SELECT store_id, supplier_id, year, month, total_revenue, prev AS previous_month_revenue,
       CAST(total_revenue - prev AS DOUBLE) / NULLIF(CAST(prev AS DOUBLE), 0) * 100 AS revenue_volatility
FROM (SELECT *, lag(total_revenue) OVER (PARTITION BY store_id, supplier_id ORDER BY year, month) AS prev
      FROM ({MONTHLY_REVENUES_SQL}))
"""

YEARLY_REVENUE_ROLLUP_SQL = """
SELECT CAST(year(order_date) AS INT) AS year, store_id, supplier_id, product_id, SUM(total_sale) AS yearly_revenue
FROM fact GROUP BY ROLLUP (year(order_date), store_id, supplier_id, product_id)
"""

DAILY_REVENUE_SPIKES_SQL = """
SELECT d.product_id, d.order_date, d.daily_revenue, CAST(s.total AS DOUBLE) / s.days AS avg_daily_revenue
FROM (SELECT product_id, order_date, SUM(total_sale) AS daily_revenue FROM fact GROUP BY ALL) d
JOIN (SELECT product_id, SUM(daily_revenue) AS total, COUNT(*) AS days
      FROM (SELECT product_id, order_date, SUM(total_sale) AS daily_revenue FROM fact GROUP BY ALL)
      GROUP BY ALL) s ON d.product_id = s.product_id
WHERE d.daily_revenue * s.days > 2 * s.total
"""
