"""Approximate answers with bounded memory, from Spark's built-in sketches.

HyperLogLog++ (``approx_count_distinct``), the Greenwald-Khanna quantile
summary (``percentile_approx``) and a frequent-items sketch (``approx_top_k``)
are all mergeable: each task builds a fixed-size sketch and only sketches are
shuffled, whatever the number of rows or the skew of the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import month_start

# Relative standard deviation of the distinct-count sketch; 1% keeps each
# estimate well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error is at most 1/accuracy.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items sketch; a count is over-estimated by at
# most about 3.5/this share of all rows.
TOP_K_TRACKED = 10_000


def approx_distinct_buyers_by_month(orders: DataFrame) -> DataFrame:
    """Estimated distinct buyers per month of order date."""
    return (
        orders.where(F.col("user_id").isNotNull() & F.col("ordered_at").isNotNull())
        .groupBy(month_start("ordered_at").alias("month_start"))
        .agg(F.approx_count_distinct("user_id", rsd=DISTINCT_RSD).cast("double").alias("approx_buyers"))
    )


def approx_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile order values per year of order date."""
    values = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_id", F.year("order_date").cast("int").alias("year"))
        .agg(F.sum("total_amount").alias("value"))
        .where(F.col("value").isNotNull())
    )
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return values.groupBy("year").agg(q.alias("q")).select(
        "year",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_top_products_by_lines(lines: DataFrame, k: int = 20) -> DataFrame:
    """Products in the most order lines, from a frequent-items sketch.

    Each estimate is an upper bound of the true count, above it by at most
    the sketch's error; every product above that error is reported.
    """
    top = lines.where(F.col("product_id").isNotNull()).agg(
        F.expr(f"approx_top_k(product_id, {int(k)}, {TOP_K_TRACKED})").alias("top")
    )
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("bigint").alias("product_id"),
        F.col("t.count").cast("double").alias("approx_lines"),
    )
