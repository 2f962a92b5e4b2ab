"""Exploratory audits of the source tables: previews, distinct values, range and
consistency checks, top lists and duplicate keys.

They read the source tables as stored, not staging. Filters are plain column
predicates, so Spark pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import is_blank, money_sum, normalized_key


def preview_users(shoppers: DataFrame, n: int = 1000) -> DataFrame:
    """The ``n`` shoppers with the lowest ids, all columns."""
    return shoppers.orderBy("user_id").limit(n)


def distinct_order_statuses(orders: DataFrame) -> DataFrame:
    """Order status values exactly as stored, exposing spelling variants."""
    return orders.select("status").distinct()


def distinct_locations(addresses: DataFrame) -> DataFrame:
    """Distinct (city, province, country) of the addresses, by country, province and city."""
    return (
        addresses.select("city", "province", "country")
        .distinct()
        .orderBy(
            F.col("country").asc_nulls_first(),
            F.col("province").asc_nulls_first(),
            F.col("city").asc_nulls_first(),
        )
    )


def ratings_out_of_range(reviews: DataFrame) -> DataFrame:
    """Reviews rated below 1 or above 5; null ratings are not returned."""
    return reviews.where((F.col("rating") < 1) | (F.col("rating") > 5))


def review_completeness(reviews: DataFrame) -> DataFrame:
    """One row: all reviews, and those whose comment is null or only spaces.

    The count of comment-less reviews is a SUM of flags, so an empty table
    gives (0, null) like the source model's query.
    """
    return reviews.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_reviews"),
        F.sum(F.when(is_blank("comment"), 1).otherwise(0)).cast("bigint").alias("reviews_without_comment"),
    )


def payment_mismatches(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose declared total differs from the sum of all their payment rows.

    Payments are summed per order before the join, so one row per order
    crosses it.
    """
    paid = payments.groupBy("order_id").agg(money_sum("amount").alias("total_paid"))
    return (
        orders.select("order_id", F.col("total").alias("declared_total"))
        .where(F.col("declared_total").isNotNull())
        .join(paid, "order_id", "inner")
        .where(F.col("declared_total") != F.col("total_paid"))
    )


def payment_status_counts(payments: DataFrame) -> DataFrame:
    """Payment rows per status value as stored."""
    return payments.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("payment_count"))


def negative_price_or_stock(products: DataFrame) -> DataFrame:
    """Products with a price or stock below zero."""
    return products.where((F.col("price") < 0) | (F.col("stock") < 0))


def top_products_by_price(products: DataFrame, k: int = 5) -> DataFrame:
    return (
        products.select("product_id", "name", "price")
        .orderBy(F.col("price").desc_nulls_last(), F.col("product_id").asc())
        .limit(k)
    )


def top_products_by_stock(products: DataFrame, k: int = 5) -> DataFrame:
    return (
        products.select("product_id", "name", "stock")
        .orderBy(F.col("stock").desc_nulls_last(), F.col("product_id").asc())
        .limit(k)
    )


def duplicate_values(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Each normalised value of ``column`` held by two or more rows, with its count."""
    name = alias or column
    return (
        df.groupBy(normalized_key(column).alias(name))
        .agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_national_ids(shoppers: DataFrame) -> DataFrame:
    return duplicate_values(shoppers, "dni")


def duplicate_emails(shoppers: DataFrame) -> DataFrame:
    return duplicate_values(shoppers, "email")


def scan_order_lines(lines: DataFrame) -> DataFrame:
    """Every order line, every column, as stored."""
    return lines.select("*")


PREVIEW_USERS_SQL = "SELECT * FROM shoppers ORDER BY user_id LIMIT 1000"
DISTINCT_ORDER_STATUSES_SQL = "SELECT DISTINCT status FROM shop_orders"
DISTINCT_LOCATIONS_SQL = """
SELECT DISTINCT city, province, country FROM shipping_addresses
ORDER BY country NULLS FIRST, province NULLS FIRST, city NULLS FIRST
"""
RATINGS_OUT_OF_RANGE_SQL = "SELECT * FROM product_reviews WHERE rating < 1 OR rating > 5"
REVIEW_COMPLETENESS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_reviews,
       CAST(SUM(CASE WHEN comment IS NULL OR trim(comment, ' ') = '' THEN 1 ELSE 0 END) AS BIGINT)
         AS reviews_without_comment
FROM product_reviews
"""
PAYMENT_MISMATCHES_SQL = """
WITH p AS (SELECT order_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS total_paid FROM payment_history GROUP BY order_id)
SELECT o.order_id, o.total AS declared_total, p.total_paid
FROM shop_orders o JOIN p ON o.order_id = p.order_id
WHERE o.total IS NOT NULL AND o.total <> p.total_paid
"""
PAYMENT_STATUS_COUNTS_SQL = """
SELECT status, CAST(COUNT(*) AS BIGINT) AS payment_count FROM payment_history GROUP BY status
"""
NEGATIVE_PRICE_OR_STOCK_SQL = "SELECT * FROM products WHERE price < 0 OR stock < 0"
TOP_PRODUCTS_BY_PRICE_SQL = """
SELECT product_id, name, price FROM products ORDER BY price DESC NULLS LAST, product_id LIMIT 5
"""
TOP_PRODUCTS_BY_STOCK_SQL = """
SELECT product_id, name, stock FROM products ORDER BY stock DESC NULLS LAST, product_id LIMIT 5
"""
DUPLICATE_NATIONAL_IDS_SQL = """
SELECT lower(rtrim(dni, ' ')) AS dni, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM shoppers GROUP BY 1 HAVING COUNT(*) > 1
"""
DUPLICATE_EMAILS_SQL = """
SELECT lower(rtrim(email, ' ')) AS email, CAST(COUNT(*) AS BIGINT) AS occurrences
FROM shoppers GROUP BY 1 HAVING COUNT(*) > 1
"""
SCAN_ORDER_LINES_SQL = "SELECT * FROM order_lines"
