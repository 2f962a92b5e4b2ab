"""What sells together and how long the stock will last, from the sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.plans.marts import MART_SALES_SQL


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that some order contains, its number of orders and its lift over chance.

    Pairs are made within an order, so their number follows the length of orders, not how often a
    product sells.
    """
    baskets = sales.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("orders"))
    first, second = (baskets.withColumnRenamed("product_id", name) for name in ("product_a", "product_b"))
    pairs = (
        first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    every_order = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    return (
        pairs.join(orders.toDF("product_a", "orders_a"), "product_a").join(orders.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together",
                (F.col("orders_together") * every_order / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))
    )


def stock_cover(products: DataFrame, sales: DataFrame, days: int = 90) -> DataFrame:
    """Per product, the units sold in the last ``days`` days of sales and the days its stock lasts at that rate.

    The window ends with the latest sale of any product. Without net sales in it the cover is unknown.
    """
    last_day = sales.agg(F.max("order_date")).scalar()
    sold = (
        sales.where(F.col("order_date") > F.date_sub(last_day, days))
        .groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    )
    return products.select("product_id", "stock").join(sold, "product_id", "left").select(
        "product_id", "stock", F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
    ).withColumn("days_of_cover", F.when(F.col("units_sold") > 0, F.col("stock").cast("double") * days / F.col("units_sold")))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, product_id FROM ({MART_SALES_SQL}) s WHERE product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders_together,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b)
         / (CAST(ANY_VALUE(nx.orders) AS DOUBLE) * ANY_VALUE(ny.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY 1, 2
"""

STOCK_COVER_SQL = f"""
WITH s AS ({MART_SALES_SQL}),
u AS (SELECT p.product_id, p.stock, CAST(COALESCE((
        SELECT SUM(quantity) FROM s WHERE s.product_id = p.product_id
          AND order_date BETWEEN (SELECT MAX(order_date) FROM s) - 89 AND (SELECT MAX(order_date) FROM s)), 0) AS BIGINT)
      AS units_sold FROM products p)
SELECT *, CASE WHEN units_sold > 0 THEN CAST(stock AS DOUBLE) * 90 / units_sold END AS days_of_cover FROM u
"""
