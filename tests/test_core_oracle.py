"""The load and the reports against the same computation written as SQL."""

import pytest

from tillstar import jobs
from tillstar.operators import cleaning, joins
from tillstar.plans import reports, warehouse
from tillstar.plans.warehouse import over_load_steps

from compare import assert_same_rows

CASES = {
    "parse_transactions": cleaning.PARSE_TRANSACTIONS_SQL,
    "clean_product_master": cleaning.CLEAN_PRODUCT_MASTER_SQL,
    "enrich_transactions": joins.ENRICH_TRANSACTIONS_SQL,
    "normalize_order_dates": cleaning.NORMALIZE_ORDER_DATES_SQL,
    "join_product_master": joins.JOIN_PRODUCT_MASTER_SQL,
    "load_warehouse": warehouse.FACT_ROWS_SQL,
    "upsert_product_dim": warehouse.DIM_PRODUCT_SQL,
    "upsert_customer_dim": warehouse.DIM_CUSTOMER_SQL,
    "upsert_supplier_dim": warehouse.DIM_SUPPLIER_SQL,
    "upsert_store_dim": warehouse.DIM_STORE_SQL,
    "upsert_order_dim": warehouse.DIM_ORDER_SQL,
    "top_revenue_by_day_type": reports.TOP_REVENUE_BY_DAY_TYPE_SQL,
    "store_quarterly_growth": reports.STORE_QUARTERLY_GROWTH_SQL,
    "supplier_contribution": reports.SUPPLIER_CONTRIBUTION_SQL,
    "seasonal_product_sales": reports.SEASONAL_PRODUCT_SALES_SQL,
    "monthly_revenue_volatility": reports.MONTHLY_REVENUE_VOLATILITY_SQL,
    "top_products_by_quantity": reports.TOP_PRODUCTS_BY_QUANTITY_SQL,
    "revenue_rollup": reports.REVENUE_ROLLUP_SQL,
    "half_year_product_sales": reports.HALF_YEAR_PRODUCT_SALES_SQL,
    "sale_outliers": reports.SALE_OUTLIERS_SQL,
    "store_quarterly_sales_view": reports.STORE_QUARTERLY_SALES_VIEW_SQL,
    "top_products_per_month": reports.TOP_PRODUCTS_PER_MONTH_SQL,
    "supplier_contribution_named": reports.SUPPLIER_CONTRIBUTION_NAMED_SQL,
    "chronological_volatility": reports.CHRONOLOGICAL_VOLATILITY_SQL,
    "yearly_revenue_rollup": reports.YEARLY_REVENUE_ROLLUP_SQL,
    "daily_revenue_spikes": reports.DAILY_REVENUE_SPIKES_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, duck_factory, name):
    actual = getattr(jobs, name)(spark, sf_dir).collect()
    expected = duck_factory(sf_dir).execute(over_load_steps(CASES[name])).fetchall()
    assert len(expected) > 0
    assert_same_rows(actual, expected, name)
