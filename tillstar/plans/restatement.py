"""When are a month's figures final? Revenue known at month close against revenue after late lines.

About one order in fifty reaches the warehouse weeks or months after the
sale, so a month's revenue keeps changing after the month has closed. This
report measures by how much, from the arrival time of each loaded line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.calendar import month_start
from tillstar.plans.warehouse import sale_amount


def late_line_restatement(joined: DataFrame) -> DataFrame:
    """Per sale month: revenue of lines that had arrived by the month's close, final revenue, and the difference.

    ``joined`` are the joined load rows carrying ``received_at``. A line counts
    at close when it arrived before the first day of the next month. One
    aggregation pass with conditional sums.
    """
    rows = joined.select(month_start(F.to_date("order_time")).alias("month_start"), "received_at",
                         sale_amount().alias("amount"))
    closed = F.col("received_at") < F.add_months(F.col("month_start"), 1).cast("timestamp_ntz")
    zero = F.lit(0).cast("decimal(28,2)")
    out = (rows.groupBy("month_start")
           .agg(F.coalesce(F.sum(F.when(closed, F.col("amount"))), zero).alias("revenue_at_close"),
                F.sum("amount").alias("revenue_final"),
                F.count(F.when(~closed, 1)).alias("late_lines"),
                F.max("received_at").alias("last_arrival")))
    restated = (F.col("revenue_final") - F.col("revenue_at_close")).cast("decimal(28,2)")
    return out.select(
        "month_start", "revenue_at_close", "revenue_final", restated.alias("restated_amount"),
        F.when(F.col("revenue_final") != 0, restated.cast("double") / F.col("revenue_final").cast("double"))
        .alias("restated_share"),
        "late_lines", "last_arrival")


LATE_LINE_RESTATEMENT_SQL = """
SELECT month_start, revenue_at_close, revenue_final, revenue_final - revenue_at_close AS restated_amount,
       CAST(revenue_final - revenue_at_close AS DOUBLE) / NULLIF(CAST(revenue_final AS DOUBLE), 0) AS restated_share,
       late_lines, last_arrival
FROM (SELECT CAST(date_trunc('month', order_time) AS DATE) AS month_start,
             COALESCE(SUM(CAST(product_price * qty AS DECIMAL(18,2)))
                      FILTER (WHERE received_at < date_trunc('month', order_time) + INTERVAL 1 MONTH), 0)
               AS revenue_at_close,
             SUM(CAST(product_price * qty AS DECIMAL(18,2))) AS revenue_final,
             COUNT(*) FILTER (WHERE received_at >= date_trunc('month', order_time) + INTERVAL 1 MONTH) AS late_lines,
             MAX(received_at) AS last_arrival
      FROM joined GROUP BY ALL)
"""
