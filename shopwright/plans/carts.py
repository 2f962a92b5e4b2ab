"""Questions about shopping carts: items that cannot be ordered, and items that were."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import month_start


def cart_audit(items: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Cart items that cannot become a valid order line, with the sorted list of their problems.

    ``bad_quantity``: nothing or less is wanted. ``over_stock``: more than the product's stock.
    ``unknown_product`` and ``unknown_user``: the id is given but has no row. Each item is judged alone.
    """
    stock = products.select("product_id", "stock", F.lit(True).alias("_product"))
    users = shoppers.select("user_id", F.lit(True).alias("_user"))
    problems = F.array(
        F.when(F.col("quantity") <= 0, F.lit("bad_quantity")),
        F.when(F.col("quantity") > F.col("stock"), F.lit("over_stock")),
        F.when(F.col("product_id").isNotNull() & F.col("_product").isNull(), F.lit("unknown_product")),
        F.when(F.col("user_id").isNotNull() & F.col("_user").isNull(), F.lit("unknown_user")),
    )
    return (
        items.join(stock, "product_id", "left").join(users, "user_id", "left")
        .select("cart_item_id", "user_id", "product_id", "quantity", F.array_compact(problems).alias("problems"))
        .where(F.size("problems") > 0)
    )


def cart_to_order_conversion(items: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month, the cart items and how many of them their user ordered at or after adding them.

    Only the latest order of each product by each user matters, so lines are reduced to it before
    they meet the carts and no item is ever multiplied.
    """
    dated = orders.where(F.col("user_id").isNotNull() & F.col("ordered_at").isNotNull())
    latest = (
        dated.select("order_id", "user_id", "ordered_at").join(lines.select("order_id", "product_id"), "order_id")
        .groupBy("user_id", "product_id").agg(F.max("ordered_at").alias("last_ordered_at"))
    )
    month = month_start("added_at").alias("month_start")
    added = items.groupBy(month).agg(F.count(F.lit(1)).alias("items"))
    converted = (
        items.join(latest, ["user_id", "product_id"]).where(F.col("last_ordered_at") >= F.col("added_at"))
        .groupBy(month).agg(F.count(F.lit(1)).alias("converted_items"))
    )
    return added.join(converted, "month_start", "left").select(
        "month_start", "items", F.coalesce("converted_items", F.lit(0)).cast("bigint").alias("converted_items"),
    ).withColumn("conversion_rate", F.col("converted_items").cast("double") / F.col("items"))


CART_AUDIT_SQL = """
SELECT * FROM (
  SELECT cart_item_id, user_id, product_id, quantity, list_filter([
    CASE WHEN quantity <= 0 THEN 'bad_quantity' END,
    CASE WHEN quantity > (SELECT MAX(stock) FROM products p WHERE p.product_id = c.product_id) THEN 'over_stock' END,
    CASE WHEN product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)
         THEN 'unknown_product' END,
    CASE WHEN user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.user_id = c.user_id)
         THEN 'unknown_user' END], lambda v: v IS NOT NULL) AS problems
  FROM cart_items c)
WHERE len(problems) > 0
"""

CART_TO_ORDER_CONVERSION_SQL = """
WITH judged AS (
  SELECT added_at, EXISTS (
    SELECT 1 FROM shop_orders o JOIN order_lines l ON o.order_id = l.order_id
    WHERE o.user_id = c.user_id AND l.product_id = c.product_id AND o.ordered_at >= c.added_at) AS bought
  FROM cart_items c)
SELECT CAST(date_trunc('month', added_at) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS items,
       CAST(COUNT(*) FILTER (WHERE bought) AS BIGINT) AS converted_items,
       COUNT(*) FILTER (WHERE bought) / CAST(COUNT(*) AS DOUBLE) AS conversion_rate
FROM judged GROUP BY 1
"""
