"""The full run from raw extracts to stored sales reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import money_sum, month_start
from shopwright.plans import load, marts, quality, reports, staging
from shopwright.plans.marts import MART_SALES_SQL
from shopwright.sources.sinks import materialize_table


def _by_month(sales: DataFrame, suffix: str) -> DataFrame:
    return sales.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias(f"lines_{suffix}"), money_sum("total_amount").alias(f"revenue_{suffix}"))


def refresh_warehouse(spark: SparkSession, inputs: Mapping[str, DataFrame], gazetteer: DataFrame, out: str) -> DataFrame:
    """Load ``inputs``, repair addresses, and store marts and reports below ``out``.

    Everything after the load uses accepted rows only. Returns the lines and revenue of each month
    before and after the load, so that a month that lost much stands out.
    """
    result = load.load_tables(spark, inputs, f"{out}/load")
    kept = {name: load.accepted(spark, result, name) for name in result.tables}
    addresses = materialize_table(quality.repair_geography(kept["shipping_addresses"], gazetteer), f"{out}/shipping_addresses")
    materialize_table(marts.mart_customers(staging.stg_users(kept["shoppers"]), staging.stg_addresses(addresses)), f"{out}/mart_customers")
    products = materialize_table(marts.products_from_sources(kept["products"], kept["categories"]), f"{out}/mart_products")
    sales = materialize_table(marts.sales_from_sources(kept["shop_orders"], kept["order_lines"]), f"{out}/mart_sales")
    materialize_table(reports.monthly_revenue(sales), f"{out}/monthly_revenue")
    materialize_table(reports.top_products_by_revenue(sales, products), f"{out}/top_products_by_revenue")

    given = _by_month(marts.sales_from_sources(inputs["shop_orders"], inputs["order_lines"]), "given")
    both = given.unionByName(_by_month(sales, "kept"), allowMissingColumns=True)
    return both.groupBy("month_start").agg(
        F.max("lines_given").alias("lines_given"), F.max("revenue_given").alias("revenue_given"),
        F.coalesce(F.max("lines_kept"), F.lit(0)).cast("bigint").alias("lines_kept"), F.max("revenue_kept").alias("revenue_kept"))


REFRESH_WAREHOUSE_SQL = f"""{load.LOAD_CTES_SQL},
given AS (SELECT date_trunc('month', order_date) AS m, COUNT(*) AS n, SUM(total_amount) AS r FROM ({MART_SALES_SQL}) s GROUP BY 1),
kept AS (
  SELECT date_trunc('month', o.ordered_at) AS m, COUNT(*) AS n, SUM(l.quantity * l.unit_price) AS r
  FROM shop_orders_r o JOIN order_lines_r l ON o.order_id = l.order_id
  WHERE len(o._rules) = 0 AND len(l._rules) = 0 GROUP BY 1)
SELECT CAST(g.m AS DATE) AS month_start, CAST(g.n AS BIGINT) AS lines_given, CAST(g.r AS DECIMAL(38,2)) AS revenue_given,
       CAST(COALESCE(k.n, 0) AS BIGINT) AS lines_kept, CAST(k.r AS DECIMAL(38,2)) AS revenue_kept
FROM given g LEFT JOIN kept k ON g.m IS NOT DISTINCT FROM k.m
"""
