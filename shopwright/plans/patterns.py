"""How valuable each customer is, and in which months each category sells best."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.operators.constraints import assign_identity
from shopwright.plans.analytics import CATEGORY_MONTHLY_REVENUE_SQL, CUSTOMER_ORDER_HISTORY_SQL


def customer_value_scores(history: DataFrame) -> DataFrame:
    """Each customer rated from 1 to 5 on their last order, their number of orders and their revenue.

    A score is 1 plus the whole part of 5 * B / N, where B of all N customers have a
    lower value; nulls are lowest. B comes from gap-free numbering by value, which
    never sorts all customers in one task.
    """
    customers = history.select("user_id", "last_order_date", "order_count", "revenue").checkpoint()
    total = max(customers.count(), 1)
    scored = customers
    for value, score in (("last_order_date", "recency_score"), ("order_count", "frequency_score"), ("revenue", "monetary_score")):
        numbered = assign_identity(customers.select(value), [value], name="place", start=0)
        below = numbered.where(F.col(value).isNotNull()).groupBy(value).agg(F.min("place").alias("below"))
        scored = scored.join(below, value, "left").withColumn(
            score, (1 + F.floor(5 * F.coalesce("below", F.lit(0)) / total)).cast("int")).drop("below")
    return scored.select("user_id", "last_order_date", "order_count", "revenue", "recency_score", "frequency_score", "monetary_score")


def revenue_seasonality(monthly: DataFrame) -> DataFrame:
    """Per category and calendar month, the mean ratio of revenue to its trend over a year around it.

    The trend needs six months on either side; a month without sales counts as 0. Windows
    hold one category's months, as many as the calendar has.
    """
    monthly = monthly.select("category_name", "month_start", F.coalesce("revenue", F.lit(0)).alias("revenue")).checkpoint()
    first, last = monthly.agg(F.min("month_start"), F.max("month_start")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    silent = monthly.select("category_name").distinct().select("category_name", F.explode(months).alias("month_start"), F.lit(0).alias("revenue"))
    filled = monthly.unionByName(silent).groupBy("category_name", "month_start").agg(F.sum("revenue").alias("revenue"))
    order = Window.partitionBy("category_name").orderBy("month_start")
    around = reduce(lambda a, b: a + b, [F.lag("revenue", k).over(order) for k in range(-5, 6)])
    edges = F.lag("revenue", 6).over(order) + F.lead("revenue", 6).over(order)
    # twelve times the trend, doubled; null where a month is missing on either side
    ratios = filled.select("category_name", F.month("month_start").alias("month"), "revenue", (2 * around + edges).alias("trend")).where("trend > 0")
    ratio = F.col("revenue").cast("double") * 24 / F.col("trend").cast("double")
    return ratios.groupBy("category_name", "month").agg(F.count(F.lit(1)).alias("years"), F.avg(ratio).alias("seasonal_index"))


def _score_sql(value: str) -> str:
    return f"CAST(1 + (5 * (RANK() OVER (ORDER BY {value} NULLS FIRST) - 1)) // COUNT(*) OVER () AS INTEGER)"


CUSTOMER_VALUE_SCORES_SQL = f"""
SELECT user_id, last_order_date, order_count, revenue, {_score_sql('last_order_date')} AS recency_score,
       {_score_sql('order_count')} AS frequency_score, {_score_sql('revenue')} AS monetary_score
FROM ({CUSTOMER_ORDER_HISTORY_SQL}) h
"""

REVENUE_SEASONALITY_SQL = f"""
WITH m AS ({CATEGORY_MONTHLY_REVENUE_SQL}),
grid AS (SELECT c.category_name, CAST(g.at AS DATE) AS month_start
         FROM (SELECT DISTINCT category_name FROM m) c,
              (SELECT unnest(generate_series((SELECT MIN(month_start) FROM m), (SELECT MAX(month_start) FROM m), INTERVAL 1 MONTH)) AS at) g),
f AS (SELECT g.category_name, g.month_start, COALESCE(m.revenue, 0) AS revenue
      FROM grid g LEFT JOIN m ON m.month_start = g.month_start AND m.category_name IS NOT DISTINCT FROM g.category_name),
t AS (SELECT a.category_name, a.month_start, a.revenue,
             SUM(CASE WHEN abs(datediff('month', a.month_start, b.month_start)) = 6 THEN b.revenue / 2.0 ELSE b.revenue END) / 12.0 AS trend
      FROM f a JOIN f b ON a.category_name IS NOT DISTINCT FROM b.category_name AND abs(datediff('month', a.month_start, b.month_start)) <= 6
      GROUP BY ALL HAVING COUNT(*) = 13)
SELECT category_name, CAST(month(month_start) AS INTEGER) AS month, COUNT(*) AS years, AVG(CAST(revenue AS DOUBLE) / trend) AS seasonal_index
FROM t WHERE trend > 0 GROUP BY 1, 2
"""
