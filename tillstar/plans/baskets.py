"""Market-basket analysis over the fact table: product pairs, frequent item sets, co-purchase clusters.

A basket is the set of distinct products of one order. Pairs are never
enumerated over whole baskets blindly: each job first drops products that
cannot reach its threshold (a pair occurs in no more orders than either of its
products), and only then pairs the remaining products of each order. Pair
counts are partial-aggregated before the shuffle, and a very large order is
split across tasks by AQE's skew handling of the self-join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import staged


def baskets(fact: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs: quantities and repeated lines do not matter."""
    return fact.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()


def item_support(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))


def _pair_counts(basket_items: DataFrame, products: DataFrame) -> DataFrame:
    """Orders containing each pair a < b of the given products (exact for those pairs)."""
    kept = basket_items.join(products.select("product_id"), "product_id", "left_semi")
    left = kept.select("order_id", F.col("product_id").alias("product_a"))
    right = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))


def _pairs(basket_items: DataFrame, min_orders: int, support: DataFrame | None = None) -> DataFrame:
    """Counts of product pairs a < b in at least ``min_orders`` orders (exact for those pairs)."""
    support = item_support(basket_items) if support is None else support
    frequent = support.where(F.col("orders") >= min_orders)
    return _pair_counts(basket_items, frequent).where(F.col("orders_together") >= min_orders)


def product_affinity(fact: DataFrame, k: int = 5, seed_products: int = 50) -> DataFrame:
    """The k product pairs bought together in the most orders (ties by product ids ascending).

    Two bounded passes instead of counting every pair of every basket. First,
    pairs among the ``seed_products`` best-selling products are counted; the
    k-th largest of those counts is a threshold T that at least k pairs reach.
    Every pair of the true top k therefore has at least T orders, and so has
    each of its products, so the second pass counts pairs only among products
    with at least T orders and is exact.
    """
    basket_items = staged(baskets(fact), "baskets")
    support = staged(item_support(basket_items), "item-support")
    seeds = support.orderBy(F.desc("orders"), "product_id").limit(seed_products)
    kth = (_pair_counts(basket_items, seeds).orderBy(F.desc("orders_together"))
           .offset(k - 1).limit(1).collect())
    threshold = kth[0].orders_together if kth else 1
    pairs = _pairs(basket_items, threshold, support)
    return pairs.orderBy(F.desc("orders_together"), "product_a", "product_b").limit(k)


def frequent_product_sets(fact: DataFrame, min_share: float = 0.005) -> DataFrame:
    """All sets of 1-3 products contained in at least ``min_share`` of baskets (Apriori).

    Level 2 pairs only frequent products; level 3 counts only candidate
    triples whose three pairs are all frequent, by extending each basket's
    frequent pairs with a third product of the same basket.
    """
    basket_items = staged(baskets(fact), "baskets")
    n_orders = basket_items.select("order_id").distinct().count()
    min_orders = max(1, math.ceil(min_share * n_orders - 1e-9))
    support = item_support(basket_items)
    singles = support.where(F.col("orders") >= min_orders)
    pairs = staged(_pairs(basket_items, min_orders, support), "frequent-pairs")

    # Candidate triples a < b < c: (a, b) and (a, c) frequent, and (b, c) frequent.
    ab = pairs.select(F.col("product_a").alias("a"), F.col("product_b").alias("b"))
    ac = pairs.select(F.col("product_a").alias("a"), F.col("product_b").alias("c"))
    bc = pairs.select(F.col("product_a").alias("b"), F.col("product_b").alias("c"))
    candidates = ab.join(ac, "a").where(F.col("b") < F.col("c")).join(bc, ["b", "c"], "left_semi")

    # Each basket's frequent pairs, extended by candidates and checked for the third product.
    kept = basket_items.join(singles.select("product_id"), "product_id", "left_semi")
    basket_pairs = (kept.select("order_id", F.col("product_id").alias("a"))
                    .join(kept.select("order_id", F.col("product_id").alias("b")), "order_id")
                    .where(F.col("a") < F.col("b"))
                    .join(ab, ["a", "b"], "left_semi"))
    triples = (basket_pairs.join(candidates, ["a", "b"])
               .join(kept.select("order_id", F.col("product_id").alias("c")), ["order_id", "c"], "left_semi")
               .groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("orders"))
               .where(F.col("orders") >= min_orders))

    return (singles.select(F.array("product_id").alias("items"), "orders")
            .unionByName(pairs.select(F.array("product_a", "product_b").alias("items"),
                                      F.col("orders_together").alias("orders")))
            .unionByName(triples.select(F.array("a", "b", "c").alias("items"), "orders")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Min-label propagation over an undirected edge list (columns ``a``, ``b``):
    each round every node takes the smallest label among itself and its
    neighbours; it stops when no label changes, after at most the graph's
    diameter rounds. Each round's labels are written, so a lost executor never
    replays the whole loop.
    """
    both = staged(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                  "edges")
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    while True:
        offered = (both.join(labels.withColumnRenamed("node", "a"), "a")
                   .select(F.col("b").alias("node"), "label"))
        updated = staged(labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label")), "labels")
        changed = (updated.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") < F.col("old")))
        if changed.isEmpty():
            return updated
        labels = updated


def product_copurchase_components(spark: SparkSession, fact: DataFrame, min_orders: int = 3) -> DataFrame:
    """Products clustered by frequent co-purchase: components of the graph of pairs in >= ``min_orders`` orders."""
    edges = _pairs(baskets(fact), min_orders).select(F.col("product_a").alias("a"), F.col("product_b").alias("b"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("product_id"),
                                              F.col("label").alias("component_id"), "size")


PRODUCT_AFFINITY_SQL = """
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
FROM (SELECT DISTINCT order_id, product_id FROM fact) a
JOIN (SELECT DISTINCT order_id, product_id FROM fact) b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL ORDER BY orders_together DESC, product_a, product_b LIMIT 5
"""

FREQUENT_PRODUCT_SETS_SQL = """
SELECT items, orders FROM (
  SELECT [a.product_id] AS items, COUNT(*) AS orders FROM (SELECT DISTINCT order_id, product_id FROM fact) a
  GROUP BY ALL
  UNION ALL
  SELECT [a.product_id, b.product_id], COUNT(*)
  FROM (SELECT DISTINCT order_id, product_id FROM fact) a
  JOIN (SELECT DISTINCT order_id, product_id FROM fact) b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY ALL
  UNION ALL
  SELECT [a.product_id, b.product_id, c.product_id], COUNT(*)
  FROM (SELECT DISTINCT order_id, product_id FROM fact) a
  JOIN (SELECT DISTINCT order_id, product_id FROM fact) b ON a.order_id = b.order_id AND a.product_id < b.product_id
  JOIN (SELECT DISTINCT order_id, product_id FROM fact) c ON a.order_id = c.order_id AND b.product_id < c.product_id
  GROUP BY ALL)
WHERE orders >= 0.005 * (SELECT COUNT(DISTINCT order_id) FROM fact)
"""


PAIR_LIFT_MIN_SHARE = 0.001


def basket_pair_lift(fact: DataFrame, min_share: float = PAIR_LIFT_MIN_SHARE) -> DataFrame:
    """Product pairs in at least ``min_share`` of orders, with lift and confidence in both directions.

    lift = orders_together x orders / (orders with a x orders with b): above 1
    the pair sells together more often than chance, which raw pair counts hide
    behind the best-selling products.
    """
    basket_items = staged(baskets(fact), "baskets")
    n_orders = basket_items.select("order_id").distinct().count()
    min_orders = max(2, math.ceil(min_share * n_orders - 1e-9))
    support = item_support(basket_items)
    pairs = _pairs(basket_items, min_orders, support)
    a = support.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    b = support.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    return (pairs.join(a, "product_a").join(b, "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together") * F.lit(float(n_orders))
                     / (F.col("orders_a") * F.col("orders_b"))).alias("lift"),
                    (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_to_b"),
                    (F.col("orders_together") / F.col("orders_b")).alias("confidence_b_to_a")))


BASKET_PAIR_LIFT_SQL = """
SELECT p.a AS product_a, p.b AS product_b, p.n AS orders_together, sa.n AS orders_a, sb.n AS orders_b,
       p.n * (SELECT COUNT(DISTINCT order_id) FROM fact) / (sa.n * sb.n) AS lift,
       p.n / sa.n AS confidence_a_to_b, p.n / sb.n AS confidence_b_to_a
FROM (SELECT x.product_id AS a, y.product_id AS b, COUNT(*) AS n
      FROM (SELECT DISTINCT order_id, product_id FROM fact) x
      JOIN (SELECT DISTINCT order_id, product_id FROM fact) y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY ALL) p
JOIN (SELECT product_id, COUNT(DISTINCT order_id) AS n FROM fact GROUP BY ALL) sa ON p.a = sa.product_id
JOIN (SELECT product_id, COUNT(DISTINCT order_id) AS n FROM fact GROUP BY ALL) sb ON p.b = sb.product_id
WHERE p.n >= GREATEST(2, CEIL(0.001 * (SELECT COUNT(DISTINCT order_id) FROM fact)))
"""
