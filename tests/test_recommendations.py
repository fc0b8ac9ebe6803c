"""Recommendations and return scores, on held-out sales and on made-up customers with known habits."""

import datetime
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillstar.plans.recommendations import customer_return, recommend_products
from tillstar.plans.warehouse import fact_from_sources
from tillstar.session import staged


@pytest.fixture(scope="module")
def fact(spark, sf_dir):
    return staged(fact_from_sources(spark, sf_dir), "fact")


def hits(found, bought, later):
    """How many later first purchases the ten recommendations and the ten best-sellers foresee."""
    buyers = Counter(product for products in bought.values() for product in products)
    listed = [product for product, _ in buyers.most_common()]
    best = 0
    for customer, products in bought.items():
        top = [p for p in listed if p not in products][:10]
        best += len(later[customer] & set(top))
    return sum(r.product_id in later[r.customer_id] for r in found), best


def sales_by_customer(rows):
    found = defaultdict(set)
    for r in rows.select("customer_id", "product_id").distinct().collect():
        found[r.customer_id].add(r.product_id)
    return found


def test_loyal_customers_get_more_fitting_products_than_best_sellers(spark):
    # Made-up customers who mostly buy at one of five stores with 60 products each.
    rnd = random.Random(3)
    rows = []
    for customer in range(400):
        for n in range(30):
            store = customer % 5 if rnd.random() < 0.8 else rnd.randrange(5)
            rows.append((customer, store * 100 + min(int(rnd.expovariate(0.07)), 59), store, n >= 20))
    sales = spark.createDataFrame(rows, "customer_id long, product_id long, store_id long, late boolean")
    bought = sales_by_customer(sales.where("not late"))
    found = recommend_products(sales.where("not late")).collect()
    assert {(c, n) for c, n in Counter(r.customer_id for r in found).items()} == {(c, 10) for c in bought}
    assert all(r.product_id not in bought[r.customer_id] for r in found)
    ours, best = hits(found, bought, sales_by_customer(sales.where("late")))
    assert ours > 1.5 * best


def test_recommendations_match_best_sellers_on_given_sales(fact):
    early = fact.where("order_date < '2019-01-01'")
    bought = sales_by_customer(early)
    ours, best = hits(recommend_products(early).collect(), bought, sales_by_customer(fact.where("order_date >= '2019-01-01'")))
    assert ours >= 0.9 * best > 0


def test_customers_who_bought_everything_get_nothing(spark):
    sales = spark.createDataFrame([(1, 1, 1), (1, 2, None), (2, 1, 1), (None, 3, 1)], "customer_id long, product_id long, store_id long")
    assert [(r.customer_id, r.product_id) for r in recommend_products(sales).collect()] == [(2, 2)]
    assert recommend_products(sales.limit(0)).count() == 0


def share_in_order(rows):
    """The share of pairs of one customer who came back and one who didn't in which the first has the higher score."""
    back, gone = [s for s, returned in rows if returned], [s for s, returned in rows if not returned]
    return sum((a > b) + (a == b) / 2 for a in back for b in gone) / (len(back) * len(gone))


def test_return_scores_rank_customers(fact):
    month = datetime.date(2019, 6, 1)
    found = {r.customer_id: r for r in customer_return(fact, month).collect()}
    before = fact.where(F.col("order_date") < month).groupBy("customer_id").agg(F.count_distinct("order_id").alias("n")).collect()
    came = {r[0] for r in fact.where("order_date between '2019-06-01' and '2019-06-30'").select("customer_id").distinct().collect()}
    assert found.keys() == {r.customer_id for r in before}
    assert all(r.returned == (r.customer_id in came) and 0 <= r.score <= 1 for r in found.values())
    assert (share_in_order([(r.score, r.returned) for r in found.values()])
            >= share_in_order([(r.n, r.customer_id in came) for r in before]) - 0.03)


def test_later_sales_play_no_part_in_scores(fact):
    month = datetime.date(2019, 3, 1)
    scores = [{r.customer_id: round(r.score, 6) for r in customer_return(rows, month).collect()}
              for rows in (fact, fact.where(F.col("order_date") < month))]
    assert scores[0] == scores[1]
    assert {r.score for r in customer_return(fact, datetime.date(2016, 8, 1)).collect()} == {0.5}
