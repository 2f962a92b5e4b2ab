"""The transformation run: staging views and stored marts, and the sales mart
stored partitioned by order month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import month_start
from shopwright.plans import marts, staging
from shopwright.sources.sinks import materialize_table, materialize_view, overwrite_partitions
from shopwright.sources.tables import SourceTables

def publish_staging(t: SourceTables) -> dict[str, DataFrame]:
    """Publish the six staging models as session views and return them."""
    models = {
        "stg_users": staging.stg_users(t.shoppers),
        "stg_categories": staging.stg_categories(t.categories),
        "stg_products": staging.stg_products(t.products),
        "stg_orders": staging.stg_orders(t.shop_orders),
        "stg_order_lines": staging.stg_order_lines(t.order_lines),
        "stg_addresses": staging.stg_addresses(t.shipping_addresses),
    }
    return {name: materialize_view(df, name) for name, df in models.items()}


def build_marts(t: SourceTables, out: str) -> DataFrame:
    """Publish staging views, then rebuild the three marts as stored tables under ``out``.

    Marts read the published views, so they are built only after their
    staging inputs exist; each write replaces the previous mart. The sales
    mart is stored partitioned by order month and sorted by date. Returns
    the stored row count of each mart.
    """
    views = publish_staging(t)
    out = out.rstrip("/")
    built = {
        "mart_customers": materialize_table(
            marts.mart_customers(views["stg_users"], views["stg_addresses"]), f"{out}/mart_customers"
        ),
        "mart_products": materialize_table(
            marts.mart_products(views["stg_products"], views["stg_categories"]), f"{out}/mart_products"
        ),
        "mart_sales": materialize_table(
            marts.mart_sales(views["stg_orders"], views["stg_order_lines"]).withColumn(
                "order_month", month_start("order_date")
            ),
            f"{out}/mart_sales",
            partition_by=("order_month",),
            sort_within=("order_date", "order_id"),
        ),
    }
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("mart"), "row_count")
        for name, df in built.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def partitioned_sales_export(sales: DataFrame, out: str) -> DataFrame:
    """Store sales with one partition per order month (null dates in their own).

    Only the months present in ``sales`` are replaced on a rerun; rows are
    sorted by order date within each partition. Returns the stored row count of
    every partition that this run wrote.
    """
    with_month = sales.withColumn("month_start", month_start("order_date"))
    overwrite_partitions(with_month, out, ("month_start",), ("order_date", "order_id"))
    stored = with_month.sparkSession.read.parquet(out)
    counts = stored.groupBy("month_start").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    written = with_month.select(F.col("month_start").alias("written")).distinct()
    return counts.join(written, F.col("month_start").eqNullSafe(F.col("written")), "left_semi")


BUILD_MARTS_SQL = f"""
SELECT 'mart_customers' AS mart, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({marts.MART_CUSTOMERS_SQL}) c
UNION ALL SELECT 'mart_products', CAST(COUNT(*) AS BIGINT) FROM ({marts.MART_PRODUCTS_SQL}) p
UNION ALL SELECT 'mart_sales', CAST(COUNT(*) AS BIGINT) FROM ({marts.MART_SALES_SQL}) s
"""

PARTITIONED_SALES_EXPORT_SQL = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, CAST(COUNT(*) AS BIGINT) AS row_count
FROM ({marts.MART_SALES_SQL}) s GROUP BY 1
"""
