"""Runnable jobs over a folder of source tables: staging views, marts, reports,
audits and business questions.

Each job takes a ``SparkSession`` and the folder holding the source tables as
``{name}.parquet``, and returns a lazy DataFrame; nothing runs until the
caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.plans import analytics, approx, audits, carts, demand, marts, offers, patterns, publish, reports, staging
from shopwright.session import shared_dir, state_dir
from shopwright.sources.sinks import replace_load
from shopwright.sources.tables import SourceTables, spread


def _sales(t: SourceTables) -> DataFrame:
    return marts.sales_from_sources(t.shop_orders, spread(t.order_lines, "order_id"))


def _products(t: SourceTables) -> DataFrame:
    return marts.products_from_sources(t.products, t.categories)


# staging
def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_users(SourceTables(spark, root).shoppers)


def stg_categories(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_categories(SourceTables(spark, root).categories)


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_products(SourceTables(spark, root).products)


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_orders(SourceTables(spark, root).shop_orders)


def stg_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_order_lines(SourceTables(spark, root).order_lines)


def stg_addresses(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_addresses(SourceTables(spark, root).shipping_addresses)


# marts
def mart_customers(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return marts.mart_customers(staging.stg_users(t.shoppers), staging.stg_addresses(t.shipping_addresses))


def mart_products(spark: SparkSession, root: str) -> DataFrame:
    return _products(SourceTables(spark, root))


def mart_sales(spark: SparkSession, root: str) -> DataFrame:
    return _sales(SourceTables(spark, root))


# reports
def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return reports.top_products_by_revenue(_sales(t), _products(t), k=5)


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(_sales(SourceTables(spark, root)))


# business questions
def revenue_by_period(spark: SparkSession, root: str) -> DataFrame:
    return analytics.revenue_by_period(_sales(SourceTables(spark, root)))


def period_over_period(spark: SparkSession, root: str) -> DataFrame:
    return analytics.period_over_period(_sales(SourceTables(spark, root)))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.revenue_by_category(_sales(t), _products(t))


def top_products_by_units(spark: SparkSession, root: str) -> DataFrame:
    return analytics.top_products_by_units(_sales(SourceTables(spark, root)), k=10)


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.top_customers(_sales(t), t.shoppers, by="spend", k=10)


def top_customers_by_orders(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.top_customers(_sales(t), t.shoppers, by="orders", k=10)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.customer_order_history(_sales(t), t.shoppers)


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return analytics.order_summary(_sales(SourceTables(spark, root)))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.category_monthly_revenue(_sales(t), _products(t))


def product_review_summary(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.product_review_summary(t.product_reviews, t.products)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.payment_method_mix(t.payment_history, t.payment_methods)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_cohort_retention(SourceTables(spark, root).shop_orders)


def reconcile_orders(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.reconcile_orders(t.shop_orders, t.order_lines, t.payment_history)


# audits
def preview_users(spark: SparkSession, root: str) -> DataFrame:
    return audits.preview_users(SourceTables(spark, root).shoppers, n=1000)


def distinct_order_statuses(spark: SparkSession, root: str) -> DataFrame:
    return audits.distinct_order_statuses(SourceTables(spark, root).shop_orders)


def distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    return audits.distinct_locations(SourceTables(spark, root).shipping_addresses)


def ratings_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    return audits.ratings_out_of_range(SourceTables(spark, root).product_reviews)


def review_completeness(spark: SparkSession, root: str) -> DataFrame:
    return audits.review_completeness(SourceTables(spark, root).product_reviews)


def payment_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return audits.payment_mismatches(t.shop_orders, t.payment_history)


def payment_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return audits.payment_status_counts(SourceTables(spark, root).payment_history)


def negative_price_or_stock(spark: SparkSession, root: str) -> DataFrame:
    return audits.negative_price_or_stock(SourceTables(spark, root).products)


def top_products_by_price(spark: SparkSession, root: str) -> DataFrame:
    return audits.top_products_by_price(SourceTables(spark, root).products, k=5)


def top_products_by_stock(spark: SparkSession, root: str) -> DataFrame:
    return audits.top_products_by_stock(SourceTables(spark, root).products, k=5)


def duplicate_national_ids(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_national_ids(SourceTables(spark, root).shoppers)


def duplicate_emails(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_emails(SourceTables(spark, root).shoppers)


def scan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return audits.scan_order_lines(SourceTables(spark, root).order_lines)


# approximations
def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_buyers_by_month(SourceTables(spark, root).shop_orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_sales(SourceTables(spark, root)))


def approx_top_products_by_lines(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products_by_lines(SourceTables(spark, root).order_lines, k=20)


# stored models
def build_marts(spark: SparkSession, root: str) -> DataFrame:
    """Publish the six staging views and store the three marts in place of the previous ones; row count per mart."""
    t = SourceTables(spark, root)
    built: list[DataFrame] = []
    replace_load(spark, state_dir(spark, "marts", root), lambda path: built.append(publish.build_marts(t, path)))
    return built[0]


def partitioned_sales_export(spark: SparkSession, root: str) -> DataFrame:
    """Store the sales mart partitioned by order month; row count per written partition."""
    return publish.partitioned_sales_export(_sales(SourceTables(spark, root)), state_dir(spark, "sales_by_month", root))


def payment_timeliness(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.payment_timeliness(t.payment_history, t.shop_orders)


def reconcile_payments_by_method(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return analytics.reconcile_payments_by_method(t.order_payments, t.payment_history)


# carts and demand
def cart_audit(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return carts.cart_audit(t.cart_items, t.shoppers, t.products)


def cart_to_order_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return carts.cart_to_order_conversion(t.cart_items, t.shop_orders, t.order_lines)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return demand.products_bought_together(_sales(SourceTables(spark, root)))


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return demand.stock_cover(t.products, _sales(t), days=90)


def customer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return patterns.customer_value_scores(customer_order_history(spark, root))


def revenue_seasonality(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return patterns.revenue_seasonality(category_monthly_revenue(spark, root))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each buyer, learned from all sales but those of the last 90 days."""
    shared_dir(spark)
    t = SourceTables(spark, root)
    return offers.recommend_products(offers.past_purchases(_sales(t), t.shoppers, days=90), t.products, k=10)
