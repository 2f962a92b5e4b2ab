"""Staging, marts, reports, audits and business questions against DuckDB SQL."""

from __future__ import annotations

import pytest

from shopwright.jobs import integrity, models
from shopwright.plans import analytics, audits, carts, demand, marts, patterns, reports, staging, warehouse
from tests.oracle import assert_same

CASES = [
    (models.stg_users, staging.STG_USERS_SQL, False),
    (models.stg_categories, staging.STG_CATEGORIES_SQL, False),
    (models.stg_products, staging.STG_PRODUCTS_SQL, False),
    (models.stg_orders, staging.STG_ORDERS_SQL, False),
    (models.stg_order_lines, staging.STG_ORDER_LINES_SQL, False),
    (models.stg_addresses, staging.STG_ADDRESSES_SQL, False),
    (models.mart_customers, marts.MART_CUSTOMERS_SQL, False),
    (models.mart_products, marts.MART_PRODUCTS_SQL, False),
    (models.mart_sales, marts.MART_SALES_SQL, False),
    (models.top_products_by_revenue, reports.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (models.monthly_revenue, reports.MONTHLY_REVENUE_SQL, True),
    (models.revenue_by_period, analytics.REVENUE_BY_PERIOD_SQL, False),
    (models.period_over_period, analytics.PERIOD_OVER_PERIOD_SQL, False),
    (models.revenue_by_category, analytics.REVENUE_BY_CATEGORY_SQL, False),
    (models.top_products_by_units, analytics.TOP_PRODUCTS_BY_UNITS_SQL, True),
    (models.top_customers_by_spend, analytics.TOP_CUSTOMERS_BY_SPEND_SQL, True),
    (models.top_customers_by_orders, analytics.TOP_CUSTOMERS_BY_ORDERS_SQL, True),
    (models.customer_order_history, analytics.CUSTOMER_ORDER_HISTORY_SQL, False),
    (models.order_summary, analytics.ORDER_SUMMARY_SQL, False),
    (models.category_monthly_revenue, analytics.CATEGORY_MONTHLY_REVENUE_SQL, False),
    (models.product_review_summary, analytics.PRODUCT_REVIEW_SUMMARY_SQL, False),
    (models.payment_method_mix, analytics.PAYMENT_METHOD_MIX_SQL, False),
    (models.customer_cohort_retention, analytics.CUSTOMER_COHORT_RETENTION_SQL, False),
    (models.reconcile_orders, analytics.RECONCILE_ORDERS_SQL, False),
    (models.payment_timeliness, analytics.PAYMENT_TIMELINESS_SQL, False),
    (models.reconcile_payments_by_method, analytics.RECONCILE_PAYMENTS_BY_METHOD_SQL, False),
    (models.customer_value_scores, patterns.CUSTOMER_VALUE_SCORES_SQL, False),
    (models.revenue_seasonality, patterns.REVENUE_SEASONALITY_SQL, False),
    (models.cart_audit, carts.CART_AUDIT_SQL, False),
    (models.cart_to_order_conversion, carts.CART_TO_ORDER_CONVERSION_SQL, False),
    (models.products_bought_together, demand.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    (models.stock_cover, demand.STOCK_COVER_SQL, False),
    (integrity.refresh_warehouse, warehouse.REFRESH_WAREHOUSE_SQL, False),
    (models.preview_users, audits.PREVIEW_USERS_SQL, True),
    (models.distinct_order_statuses, audits.DISTINCT_ORDER_STATUSES_SQL, False),
    (models.distinct_locations, audits.DISTINCT_LOCATIONS_SQL, True),
    (models.ratings_out_of_range, audits.RATINGS_OUT_OF_RANGE_SQL, False),
    (models.review_completeness, audits.REVIEW_COMPLETENESS_SQL, False),
    (models.payment_mismatches, audits.PAYMENT_MISMATCHES_SQL, False),
    (models.payment_status_counts, audits.PAYMENT_STATUS_COUNTS_SQL, False),
    (models.negative_price_or_stock, audits.NEGATIVE_PRICE_OR_STOCK_SQL, False),
    (models.top_products_by_price, audits.TOP_PRODUCTS_BY_PRICE_SQL, True),
    (models.top_products_by_stock, audits.TOP_PRODUCTS_BY_STOCK_SQL, True),
    (models.duplicate_national_ids, audits.DUPLICATE_NATIONAL_IDS_SQL, False),
    (models.duplicate_emails, audits.DUPLICATE_EMAILS_SQL, False),
    (models.scan_order_lines, audits.SCAN_ORDER_LINES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql, ordered):
    assert_same(job(spark, sf), sf, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same(job(spark, odd), odd, sql, ordered=ordered)
