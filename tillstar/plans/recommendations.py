"""Products that each customer may want next, and customers who may not come back."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.ranking import count_smaller
from tillstar.session import staged

# Spreads products with equally many buyers over so many places in the ranking.
TIE_BREAKS = 1_000_003


def store_loyalty(bought: DataFrame, stores: DataFrame) -> float:
    """How far customers keep to stores of their own: 0 for customers who all choose alike, 1 for one store each.

    Compares how much each customer's purchases vary between stores with what chance alone
    gives, as the mean over all customers with more than one purchase.
    """
    n_stores = stores.count()
    per_customer = (bought.join(stores, "store_id").groupBy("customer_id")
                    .agg(F.sum("here").alias("n"), F.sum(F.col("here") ** 2 / F.col("store_share")).alias("spread"))
                    .where("n > 1"))
    excess = ((F.col("spread") / F.col("n") - F.col("n")) / max(n_stores - 1, 1) - 1) / (F.col("n") - 1)
    return min(max(per_customer.agg(F.avg(excess)).first()[0] or 0.0, 0.0), 1.0)


def recommend_products(fact: DataFrame, k: int = 10) -> DataFrame:
    """Up to k products for every customer that they haven't bought: rank 1 is the best.

    A product's score is its number of buyers, times how much more the customer buys at its
    store than others do. With few purchases, or where customers show no loyalty to stores,
    that factor stays near 1 and the list is that of the best-sellers. A customer who bought
    n products at a store can only need the first n + k of it, so no customer meets all products.
    """
    pairs = staged(fact.where("customer_id is not null and product_id is not null")
                   .select("customer_id", "product_id", F.coalesce("store_id", F.lit(-1)).alias("store_id")).distinct(), "purchases")
    bought = staged(pairs.groupBy("customer_id", "store_id").agg(F.count("*").alias("here")), "store-purchases")
    total = bought.agg(F.sum("here")).first()[0] or 1
    stores = bought.groupBy("store_id").agg((F.sum("here") / total).alias("store_share"))
    loyalty = store_loyalty(bought, stores)

    buyers = (pairs.groupBy("store_id", "product_id").agg(F.count("*").alias("buyers"))
              .withColumn("order", -F.col("buyers") * TIE_BREAKS - F.pmod(F.xxhash64("product_id", "store_id"), F.lit(TIE_BREAKS))))
    in_store = F.row_number().over(Window.partitionBy("store_id").orderBy("order", "product_id")) - 1
    products = staged(count_smaller(buyers, "order", "place").withColumn("store_place", in_store), "product-ranking")

    # loyalty = 1 / (1 + prior): a customer's choice of stores counts as so many purchases made as others make them.
    customers = bought.groupBy("customer_id").agg(F.sum("here").alias("n"))
    factor = ((loyalty * F.col("here") / F.col("store_share") + (1 - loyalty)) / (loyalty * F.col("n") + (1 - loyalty)))
    visited = bought.join(stores, "store_id").join(customers, "customer_id").select("customer_id", "store_id", "here", factor.alias("factor"))
    known = (visited.withColumn("store_place", F.explode(F.expr(f"sequence(0, cast(here as int) + {k - 1})")))
             .join(products, ["store_id", "store_place"]).select("customer_id", "product_id", F.expr("buyers * factor").alias("score")))
    elsewhere = ((1 - loyalty) / (loyalty * F.col("n") + (1 - loyalty))).alias("factor")
    anywhere = (customers.select("customer_id", elsewhere, F.explode(F.expr(f"sequence(0L, n + {k - 1})")).alias("place"))
                .join(products, "place").select("customer_id", "product_id", F.expr("buyers * factor").alias("score")))
    fresh = (known.union(anywhere).groupBy("customer_id", "product_id").agg(F.max("score").alias("score"))
             .join(pairs.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("customer_id", "rank", "product_id", "score")


# Months back over which a customer's orders are counted; the last one stands for all time.
SPANS = (1, 3, 12, 12000)


def customer_return(fact: DataFrame, month: datetime.date = datetime.date(2019, 6, 1), lessons: int = 6) -> DataFrame:
    """How likely each earlier customer is to buy in the month that starts at ``month``, and whether they did.

    A logistic regression learns from the ``lessons`` months before: who bought in them, given
    the orders until then. Sales from ``month`` on only fill ``returned``. Without earlier
    months to learn from, every score is 0.5.
    """
    monthly = staged(fact.groupBy("customer_id", F.trunc("order_date", "month").alias("bought"))
                     .agg(F.count_distinct("order_id").alias("orders")), "monthly-orders")
    starts = F.array(*[F.add_months(F.lit(month), -k) for k in range(lessons + 1)])
    age = F.months_between("start", "bought")
    counts = [F.log1p(F.sum(F.when(age.between(1, span), F.col("orders")).otherwise(0))).alias(f"orders_{span}") for span in SPANS]
    seen = (monthly.withColumn("start", F.explode(starts)).where("bought <= start").groupBy("customer_id", "start")
            .agg(F.max(F.col("bought") == F.col("start")).alias("returned"), F.log(F.min(F.when(age > 0, age))).alias("pause"),
                 F.log(F.max(age) + 1).alias("since"), *counts).where("pause is not null"))
    rows = staged(VectorAssembler(inputCols=["pause", "since", *(f"orders_{span}" for span in SPANS)], outputCol="features")
                  .transform(seen.withColumn("label", F.col("returned").cast("double"))), "customer-months")
    past, now = rows.where(F.col("start") < F.lit(month)), rows.where(F.col("start") == F.lit(month))
    if past.select("label").distinct().count() < 2:
        return now.select("customer_id", "returned", F.lit(0.5).alias("score"))
    scored = LogisticRegression(regParam=1e-4).fit(past).transform(now)
    return scored.select("customer_id", "returned", vector_to_array("probability")[1].alias("score"))
