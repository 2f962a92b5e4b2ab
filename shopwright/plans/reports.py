"""The two standing reports on the marts: top products by revenue and monthly revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import money_sum
from shopwright.plans.marts import MART_PRODUCTS_SQL, MART_SALES_SQL


def top_products_by_revenue(sales: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` product names with the highest revenue; products sharing a name merge.

    Sales are summed per product id before the join, so only one row per
    product crosses the join instead of one per line; the top-k runs as a
    bounded per-task heap (TakeOrderedAndProject), never a full sort.
    """
    per_product = sales.groupBy("product_id").agg(F.sum("total_amount").alias("revenue"))
    named = per_product.join(products.select("product_id", "product_name"), "product_id", "inner")
    return (
        named.groupBy("product_name")
        .agg(money_sum("revenue").alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc())
        .limit(k)
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per calendar month of order date (``anio``, ``mes``), in date order."""
    return (
        sales.groupBy(
            F.year("order_date").cast("int").alias("anio"),
            F.month("order_date").cast("int").alias("mes"),
        )
        .agg(money_sum("total_amount").alias("ingresos_mensuales"))
        .orderBy(F.col("anio").asc_nulls_first(), F.col("mes").asc_nulls_first())
    )


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT p.product_name, CAST(SUM(s.total_amount) AS DECIMAL(38,2)) AS total_revenue
FROM ({MART_SALES_SQL}) s JOIN ({MART_PRODUCTS_SQL}) p ON s.product_id = p.product_id
GROUP BY p.product_name
ORDER BY total_revenue DESC NULLS LAST, p.product_name
LIMIT 5
"""

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS anio, CAST(month(order_date) AS INTEGER) AS mes,
       CAST(SUM(total_amount) AS DECIMAL(38,2)) AS ingresos_mensuales
FROM ({MART_SALES_SQL}) s
GROUP BY 1, 2
ORDER BY anio NULLS FIRST, mes NULLS FIRST
"""
