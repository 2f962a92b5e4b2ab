"""Staging models: the source tables with English snake_case columns.

Staging only selects, renames and casts; it never filters, repairs or removes
duplicates. Each model is a projection, so Catalyst folds it into whatever
reads it and prunes the columns nobody uses down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stg_users(shoppers: DataFrame) -> DataFrame:
    """Shoppers with a registration date; the password hash is dropped."""
    return shoppers.select(
        "user_id", "first_name", "last_name", "email", "dni",
        F.col("registered_at").cast("date").alias("registration_date"),
    )


def stg_categories(categories: DataFrame) -> DataFrame:
    return categories.select(
        "category_id",
        F.col("name").alias("category_name"),
        F.col("description").alias("category_description"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        F.col("name").alias("product_name"),
        F.col("description").alias("product_description"),
        "price",
        F.col("stock").alias("stock_quantity"),
        "category_id",
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    """Orders with their calendar date; the untrusted declared total is dropped."""
    return orders.select(
        "order_id", "user_id",
        F.col("ordered_at").cast("date").alias("order_date"),
        "status",
    )


def stg_order_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("line_id").alias("order_detail_id"),
        "order_id", "product_id", "quantity", "unit_price",
    )


def stg_addresses(addresses: DataFrame) -> DataFrame:
    """Addresses as stored; department, district and state are dropped."""
    return addresses.select(
        "address_id", "user_id",
        F.col("street").alias("street_address"),
        "city", "province", "country", "postal_code",
    )


STG_USERS_SQL = """
SELECT user_id, first_name, last_name, email, dni, CAST(registered_at AS DATE) AS registration_date
FROM shoppers
"""

STG_CATEGORIES_SQL = """
SELECT category_id, name AS category_name, description AS category_description FROM categories
"""

STG_PRODUCTS_SQL = """
SELECT product_id, name AS product_name, description AS product_description, price,
       stock AS stock_quantity, category_id
FROM products
"""

STG_ORDERS_SQL = """
SELECT order_id, user_id, CAST(ordered_at AS DATE) AS order_date, status FROM shop_orders
"""

STG_ORDER_LINES_SQL = """
SELECT line_id AS order_detail_id, order_id, product_id, quantity, unit_price FROM order_lines
"""

STG_ADDRESSES_SQL = """
SELECT address_id, user_id, street AS street_address, city, province, country, postal_code
FROM shipping_addresses
"""
