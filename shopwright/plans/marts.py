"""Mart models: customers, products and sales, joined from staging.

The marts keep natural keys and no history. The sales mart has line grain and
filters nothing: every status counts and repeated lines each give a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopwright.functions.columns import line_amount
from shopwright.plans import staging


def mart_customers(stg_users: DataFrame, stg_addresses: DataFrame) -> DataFrame:
    """Every shopper with each of their addresses, or one address-less row.

    Not unique per user: joining sales to it would multiply revenue.
    """
    return stg_users.join(stg_addresses.drop("address_id"), "user_id", "left").select(
        "user_id", "first_name", "last_name", "email", "dni", "registration_date",
        "street_address", "city", "province", "country", "postal_code",
    )


def mart_products(stg_products: DataFrame, stg_categories: DataFrame) -> DataFrame:
    """Every product with its category name (null when uncategorised or unknown)."""
    return stg_products.join(
        stg_categories.select("category_id", "category_name"), "category_id", "left"
    ).select(
        "product_id", "product_name", "product_description", "category_name", "price", "stock_quantity",
    )


def mart_sales(stg_orders: DataFrame, stg_order_lines: DataFrame) -> DataFrame:
    """One row per order line whose order exists, with its exact amount."""
    lines = stg_order_lines.select("order_id", "product_id", "quantity", "unit_price")
    return stg_orders.join(lines, "order_id", "inner").select(
        "order_date", "user_id", "product_id", "quantity", "unit_price",
        line_amount("quantity", "unit_price").alias("total_amount"),
        "status", "order_id",
    )


def sales_from_sources(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The sales mart built straight from the source tables."""
    return mart_sales(staging.stg_orders(shop_orders), staging.stg_order_lines(order_lines))


def products_from_sources(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product mart built straight from the source tables."""
    return mart_products(staging.stg_products(products), staging.stg_categories(categories))


MART_CUSTOMERS_SQL = f"""
SELECT u.user_id, u.first_name, u.last_name, u.email, u.dni, u.registration_date,
       a.street_address, a.city, a.province, a.country, a.postal_code
FROM ({staging.STG_USERS_SQL}) u LEFT JOIN ({staging.STG_ADDRESSES_SQL}) a ON u.user_id = a.user_id
"""

MART_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name, p.product_description, c.category_name, p.price, p.stock_quantity
FROM ({staging.STG_PRODUCTS_SQL}) p LEFT JOIN ({staging.STG_CATEGORIES_SQL}) c ON p.category_id = c.category_id
"""

MART_SALES_SQL = f"""
SELECT o.order_date, o.user_id, l.product_id, l.quantity, l.unit_price,
       CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS total_amount, o.status, o.order_id
FROM ({staging.STG_ORDERS_SQL}) o JOIN ({staging.STG_ORDER_LINES_SQL}) l ON o.order_id = l.order_id
"""
