"""Entry points: one function per job, each taking a session and the folder of raw extracts.

Each job reads the extracts it needs from ``source_dir`` (``<name>.parquet``),
builds its plan and returns the result DataFrame without collecting it. Jobs
that write tables write them below the shared folder named by
``spark.checkpoint.dir``, in a new sub-folder per run, and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import cleaning, quality
from tillstar.operators.joins import enrich_transactions as _enrich
from tillstar.plans import (approximate, baskets, customers, declared_star, loads, master, models, pricing,
                            recommendations, refresh, reports, restatement)
from tillstar.plans.commits import new_load_id
from tillstar.plans.warehouse import (DIMENSIONS, Warehouse, fact_from_sources, fact_rows, joined_lines,
                                      load_warehouse as _load, sale_amount, upsert_dimension)
from tillstar.session import new_work_dir
from tillstar.sources.extracts import (SCHEMAS, read_customers, read_extract, read_pos_transactions,
                                       read_product_updates, read_products)


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_from_sources(spark, source_dir)


def _joined(spark: SparkSession, source_dir: str) -> DataFrame:
    return joined_lines(read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                        read_products(spark, source_dir))


def _staged_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """The joined rows written once to the shared folder and read back, for jobs that read them several times."""
    path = new_work_dir(spark, "joined")
    _joined(spark, source_dir).write.parquet(path)
    return spark.read.parquet(path)


def _dim(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return upsert_dimension(_joined(spark, source_dir), DIMENSIONS[kind])


def _store(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a job's result as a table at ``path`` (by default a new folder under the shared root) and read it back."""
    path = path or new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


# Cleaning and loading

def _parsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.parse_transactions(read_pos_transactions(spark, source_dir))


def parse_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write typed valid lines and the quarantine of unparsable lines; return both together."""
    parsed = _parsed(spark, source_dir)
    lines = _store(spark, cleaning.valid_lines(parsed), "typed-lines")
    quarantine = _store(spark, cleaning.rejected_lines(parsed), "quarantine-lines")
    return lines.unionByName(quarantine)


def clean_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned product master and the report of rows whose price does not read."""
    products = read_products(spark, source_dir)
    _store(spark, cleaning.price_rejects(products), "price-rejects")
    return _store(spark, cleaning.clean_product_master(products), "clean-products")


def enrich_transactions(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Write the enriched transactions table at ``table``, where later jobs find it, and return it read back."""
    return _store(spark, _enrich(read_pos_transactions(spark, source_dir), read_customers(spark, source_dir)),
                  "enriched-transactions", table)


def normalize_order_dates(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite month-first times of the stored enriched transactions; write the result as a table of its own.

    ``table`` is what enrich_transactions() wrote; without it, that job runs first.
    """
    enriched = spark.read.parquet(table) if table else enrich_transactions(spark, source_dir)
    return _store(spark, cleaning.normalize_order_dates(enriched), "enriched-normalized")


def join_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return _joined(spark, source_dir)


def _upsert(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    """Upsert one dimension of a new warehouse with the joined rows and return it as stored."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    load_id = new_load_id()
    wh.write_dimension(_joined(spark, source_dir), kind, load_id)
    wh.commit_batch(0, load_id)
    return wh.dimension(kind)


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return _load(spark, source_dir, new_work_dir(spark, "warehouse"))


def upsert_product_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _upsert(spark, source_dir, "product")


def upsert_customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _upsert(spark, source_dir, "customer")


def upsert_supplier_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _upsert(spark, source_dir, "supplier")


def upsert_store_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _upsert(spark, source_dir, "store")


def upsert_order_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return _upsert(spark, source_dir, "order")


# The ten reports

def top_revenue_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_revenue_by_day_type(_fact(spark, source_dir))


def store_quarterly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.store_quarterly_growth(_fact(spark, source_dir))


def supplier_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.supplier_contribution(_fact(spark, source_dir))


def seasonal_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seasonal_product_sales(_fact(spark, source_dir))


def monthly_revenue_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_revenue_volatility(_fact(spark, source_dir))


def top_products_by_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_by_quantity(_fact(spark, source_dir), _dim(spark, source_dir, "product"))


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_rollup(_fact(spark, source_dir))


def half_year_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.half_year_product_sales(_fact(spark, source_dir))


def sale_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sale_outliers(_fact(spark, source_dir))


def store_quarterly_sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact table, define the named view over it and read the view."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    load_id = new_load_id()
    wh.write_facts(_fact(spark, source_dir), 0, load_id)
    wh.commit_batch(0, load_id)
    name = reports.define_store_quarterly_sales_view(spark, wh.live_fact_sql())
    return spark.table(name)


# The reports as their titles promise

def top_products_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_per_month(_fact(spark, source_dir))


def supplier_contribution_named(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = _staged_joined(spark, source_dir)
    return reports.supplier_contribution_named(
        fact_rows(joined), upsert_dimension(joined, DIMENSIONS["product"]),
        upsert_dimension(joined, DIMENSIONS["supplier"]), upsert_dimension(joined, DIMENSIONS["store"]))


def chronological_volatility(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.chronological_volatility(_fact(spark, source_dir))


def yearly_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_revenue_rollup(_fact(spark, source_dir))


def daily_revenue_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_revenue_spikes(_fact(spark, source_dir))


# Customer and store analytics

def _fact_with_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = joined_lines(read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                          read_products(spark, source_dir), keep_extra=("gender",))
    return joined.select(F.to_date("order_time").alias("order_date"), "customer_id", "gender",
                         F.col("qty").alias("quantity"), sale_amount().alias("total_sale"))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.revenue_by_customer(_fact(spark, source_dir))


def top_customers_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.top_customers_per_store(_fact(spark, source_dir))


def new_vs_returning_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_vs_returning_customers(_fact(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_rfm(_fact(spark, source_dir))


def revenue_by_gender_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.revenue_by_gender_month(_fact_with_gender(spark, source_dir))


def basket_size_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.basket_size_by_store_month(_fact(spark, source_dir))


def hourly_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.hourly_sales_profile(_joined(spark, source_dir))


def returns_by_store_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.returns_by_store_month(_fact(spark, source_dir))


def yearly_store_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.yearly_store_growth(_fact(spark, source_dir))


def store_revenue_rank_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.store_revenue_rank_by_quarter(_fact(spark, source_dir))


def product_monthly_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.product_monthly_running_revenue(_fact(spark, source_dir))


def supplier_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.supplier_revenue_share(_fact(spark, source_dir))


# Data quality

def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.profile_columns({name: read_extract(spark, source_dir, name) for name in SCHEMAS})


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = _staged_joined(spark, source_dir)
    tables = {"customer_data": (read_customers(spark, source_dir), "customer_id"),
              "products_data": (read_products(spark, source_dir), "product_id")}
    for dim in DIMENSIONS.values():
        tables[dim.name] = (upsert_dimension(joined, dim), dim.key)
    return quality.check_primary_keys(tables)


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = _staged_joined(spark, source_dir)
    dims = {dim.key: (upsert_dimension(joined, dim), dim.key) for dim in DIMENSIONS.values()}
    return quality.check_foreign_keys(fact_rows(joined), dims)


def orphan_transaction_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.orphan_transaction_keys(read_pos_transactions(spark, source_dir),
                                           read_customers(spark, source_dir), read_products(spark, source_dir))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.load_reconciliation(
        cleaning.parse_transactions(read_pos_transactions(spark, source_dir)), read_customers(spark, source_dir),
        cleaning.priced_products(cleaning.clean_product_master(read_products(spark, source_dir))))


def order_date_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_date_conflicts(_parsed(spark, source_dir))


def repeated_transaction_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_transaction_lines(read_pos_transactions(spark, source_dir))


def master_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.master_conflicts(cleaning.clean_product_master(read_products(spark, source_dir)))


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quarantine_summary(_parsed(spark, source_dir))


# The product master over time

def current_product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the merged master and return it read back."""
    merged = master.current_product_master(read_products(spark, source_dir), read_product_updates(spark, source_dir))
    return _store(spark, merged, "current-products")


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return master.product_price_history(read_products(spark, source_dir), read_product_updates(spark, source_dir))


# Further loads and the declared star

def incremental_warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.incremental_load(spark, read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                                  read_products(spark, source_dir), read_product_updates(spark, source_dir),
                                  new_work_dir(spark, "warehouse"))


def rebuild_fact_year(spark: SparkSession, source_dir: str, year: int = 2017) -> DataFrame:
    """Load the warehouse, then rebuild one sale year of its facts from the extracts."""
    target = new_work_dir(spark, "warehouse")
    _load(spark, source_dir, target)
    return loads.rebuild_fact_year(spark, read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                                   read_products(spark, source_dir), target, year)


def build_time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return declared_star.build_time_dimension(_fact(spark, source_dir))


def assign_surrogate_keys(spark: SparkSession, source_dir: str, start: int = 1000) -> DataFrame:
    return declared_star.assign_surrogate_keys(_fact(spark, source_dir), "order_date", start)


def build_declared_star(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = joined_lines(read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                          read_products(spark, source_dir), keep_extra=("gender",))
    return declared_star.build_declared_star(spark, joined, new_work_dir(spark, "declared-star"))


PAGE_ORDER = ["product_id", "product_name", "product_price", "supplier_id", "supplier_name", "store_id",
              "store_name", "price_valid"]


def page_products(spark: SparkSession, source_dir: str, offset: int = 20, size: int = 10) -> DataFrame:
    clean = cleaning.clean_product_master(read_products(spark, source_dir)).select(*PAGE_ORDER)
    return declared_star.page_rows(clean, PAGE_ORDER, offset, size)


# Baskets, approximate aggregates and sampling

def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_affinity(_fact(spark, source_dir))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(_fact(spark, source_dir))


def product_copurchase_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_copurchase_components(spark, _fact(spark, source_dir))


def approx_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers(_fact(spark, source_dir))


def approx_line_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_line_amount_quantiles(_fact(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_top_products(_fact(spark, source_dir))


def sample_fact_by_store(spark: SparkSession, source_dir: str, seed: int = 7) -> DataFrame:
    return approximate.sample_fact_by_store(_fact(spark, source_dir), seed=seed)


# Models

def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_segments(_fact(spark, source_dir))


def store_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.store_revenue_forecast(_fact(spark, source_dir))


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.product_demand_forecast(_fact(spark, source_dir))


def line_anomaly_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.line_anomaly_model(_fact(spark, source_dir))


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommendations.recommend_products(_fact(spark, source_dir))


def predict_customer_return(spark: SparkSession, source_dir: str) -> DataFrame:
    return recommendations.customer_return(_fact(spark, source_dir))


def price_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.price_change_impact(_fact(spark, source_dir), read_products(spark, source_dir),
                                       read_product_updates(spark, source_dir))


def basket_pair_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.basket_pair_lift(_fact(spark, source_dir))


def customer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_name_variants(read_customers(spark, source_dir))


def late_line_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    joined = joined_lines(read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                          read_products(spark, source_dir), keep_extra=("received_at",))
    return restatement.late_line_restatement(joined)


def revenue_at_sale_time_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.revenue_at_sale_time_prices(
        _fact(spark, source_dir), read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
        read_products(spark, source_dir), read_product_updates(spark, source_dir))


def article_prices_across_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.article_prices_across_stores(read_products(spark, source_dir), read_product_updates(spark, source_dir))


def supplier_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.supplier_price_drift(read_products(spark, source_dir), read_product_updates(spark, source_dir))


def overcounted_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.overcounted_revenue(read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                                       read_products(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(_fact(spark, source_dir))


def quarterly_warehouse_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.quarterly_loads(spark, read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                                 read_products(spark, source_dir), read_product_updates(spark, source_dir),
                                 new_work_dir(spark, "warehouse"))


def load_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.load_product_versions(spark, read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                                       read_products(spark, source_dir), read_product_updates(spark, source_dir),
                                       new_work_dir(spark, "versioned-warehouse"))


def refresh_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse once and write all ten reports from its tables."""
    target = new_work_dir(spark, "warehouse")
    _load(spark, source_dir, target)
    return refresh.refresh_reports(Warehouse(spark, target), new_work_dir(spark, "reports"))


def compact_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the quarterly loads of a warehouse into one snapshot; return each table's rows before and after."""
    target = new_work_dir(spark, "warehouse")
    loads.quarterly_loads(spark, read_pos_transactions(spark, source_dir), read_customers(spark, source_dir),
                          read_products(spark, source_dir), read_product_updates(spark, source_dir), target)
    return loads.compact(Warehouse(spark, target))
