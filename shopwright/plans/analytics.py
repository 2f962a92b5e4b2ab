"""Business questions answered from the sales mart and the source tables.

Each aggregation is pushed below its joins: lines are summed per product,
order or user first, so only aggregated rows cross a join and the partial
(map-side) aggregation absorbs hot keys such as a best-selling product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import is_blank, line_amount, money_sum, month_start, period_start
from shopwright.plans.marts import MART_PRODUCTS_SQL, MART_SALES_SQL
from shopwright.sources.tables import spread

GRAINS = ("day", "month", "quarter", "year")


def revenue_by_period(sales: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Revenue per period for each grain; periods without sales are absent.

    One scan: sales are summed per day, then each daily total is fanned out
    to its period of every grain and summed again.
    """
    daily = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    fanned = daily.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(g).alias("grain"), period_start("order_date", g).alias("period_start"))
                for g in grains
            ])
        ).alias("p"),
        "revenue",
    )
    return fanned.groupBy("p.grain", "p.period_start").agg(money_sum("revenue").alias("revenue"))


def monthly_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(money_sum("total_amount").alias("revenue"))
    )


def period_over_period(sales: DataFrame) -> DataFrame:
    """Monthly revenue beside the previous calendar month's, with change and growth.

    Every month between the first and last sale is present; months without a sale count as 0. A
    month whose amounts are all unknown has no revenue, as in the monthly totals.
    The window runs over one row per month, never over sales rows.
    """
    months = monthly_totals(sales)
    spine = months.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = spine.join(months.withColumn("_sold", F.lit(True)), "month_start", "left").select(
        "month_start", F.when(F.col("_sold"), F.col("revenue")).otherwise(F.lit(0).cast("decimal(38,2)")).alias("revenue")
    )
    w = Window.orderBy("month_start")
    prev = F.lag("revenue").over(w)
    return filled.select(
        "month_start",
        "revenue",
        prev.cast("decimal(38,2)").alias("previous_revenue"),
        (F.col("revenue") - prev).cast("decimal(38,2)").alias("change"),
    ).withColumn(
        "growth_rate",
        F.when(
            F.col("previous_revenue") != 0,
            F.col("change").cast("double") / F.col("previous_revenue").cast("double"),
        ),
    )


def _revenue_per_product(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_id").agg(
        F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units")
    )


def revenue_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Categories ranked by revenue (1, 2, 2, 4); unknown categories form one null group."""
    per_product = _revenue_per_product(sales)
    named = per_product.join(products.select("product_id", "category_name"), "product_id", "inner")
    per_category = named.groupBy("category_name").agg(money_sum("revenue").alias("revenue"))
    # one row per category: a bounded, single-partition ranking
    w = Window.orderBy(F.col("revenue").desc_nulls_last())
    return per_category.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def top_products_by_units(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product ids with the most units sold, ties to the lower id."""
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units_sold"))
        .orderBy(F.col("units_sold").desc_nulls_last(), F.col("product_id").asc())
        .limit(k)
    )


def _orders_of_sales(sales: DataFrame) -> DataFrame:
    """One row per order present in the sales mart, with its line figures."""
    return sales.groupBy("order_id", "user_id", "order_date", "status").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"),
    )


def customer_totals(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Per user that exists: revenue, distinct orders, units, first and last order date."""
    per_order = _orders_of_sales(sales).where(F.col("user_id").isNotNull())
    per_user = per_order.groupBy("user_id").agg(
        money_sum("revenue").alias("total_spent"),
        F.count(F.lit(1)).alias("order_count"),
        F.sum("units").cast("bigint").alias("units"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return per_user.join(users.select("user_id", "first_name", "last_name"), "user_id", "inner")


def top_customers(sales: DataFrame, users: DataFrame, by: str = "spend", k: int = 10) -> DataFrame:
    """The ``k`` users who spend most (``by="spend"``) or order most often (``by="orders"``)."""
    totals = customer_totals(sales, users)
    if by == "spend":
        cols = ["user_id", "first_name", "last_name", "total_spent", "order_count"]
        order = [F.col("total_spent").desc_nulls_last(), F.col("user_id").asc()]
    elif by == "orders":
        cols = ["user_id", "first_name", "last_name", "order_count", "total_spent"]
        order = [F.col("order_count").desc(), F.col("user_id").asc()]
    else:
        raise ValueError(f"unknown ranking {by!r}")
    return totals.orderBy(*order).limit(k).select(*cols)


def customer_order_history(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Per user that exists: first and last order date, orders, units and revenue."""
    return customer_totals(sales, users).select(
        "user_id", "first_order_date", "last_order_date", "order_count", "units",
        F.col("total_spent").alias("revenue"),
    )


def order_summary(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue per order that has at least one line."""
    return _orders_of_sales(sales).select(
        "order_id", "order_date", "user_id", "status",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("units").cast("bigint").alias("units"),
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
    )


def category_monthly_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per category name and month of order date."""
    per_product_month = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy("product_id", month_start("order_date").alias("month_start"))
        .agg(F.sum("total_amount").alias("revenue"), F.sum("quantity").alias("units"))
    )
    named = per_product_month.join(products.select("product_id", "category_name"), "product_id", "inner")
    return named.groupBy("category_name", "month_start").agg(
        F.sum("units").cast("bigint").alias("units"), money_sum("revenue").alias("revenue")
    )


def product_review_summary(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Per reviewed product: reviews, valid ratings, their mean, and reviews without a comment."""
    valid = F.col("rating").between(1, 5)
    per_product = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count(F.when(valid, 1)).alias("valid_ratings"),
        F.avg(F.when(valid, F.col("rating"))).cast("double").alias("avg_rating"),
        F.count(F.when(is_blank("comment"), 1)).alias("no_comment"),
    )
    return per_product.join(products.select("product_id"), "product_id", "left_semi").select(
        "product_id",
        F.col("review_count").cast("bigint"),
        F.col("valid_ratings").cast("bigint"),
        "avg_rating",
        F.col("no_comment").cast("bigint"),
    )


def payment_method_mix(payments: DataFrame, methods: DataFrame) -> DataFrame:
    """Distinct payments and amounts per payment method and month of payment."""
    unique = payments.where(F.col("paid_at").isNotNull()).dropDuplicates(["payment_id"])
    mix = unique.groupBy("method_id", month_start("paid_at").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payment_count"),
        money_sum("amount").alias("amount_total"),
    )
    names = methods.select("method_id", F.col("name").alias("method_name"))
    return mix.join(names, "method_id", "left").select(
        "method_id", "method_name", "month_start", "payment_count", "amount_total"
    )


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Of the buyers whose first order fell in a month, how many order in each later month.

    Orders are reduced to distinct (user, month) pairs with map-side
    aggregation, so a user with a huge share of orders costs at most one row
    per month from each task.
    """
    active = (
        orders.where(F.col("user_id").isNotNull() & F.col("ordered_at").isNotNull())
        .select("user_id", month_start("ordered_at").alias("month_start"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("month_start").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month_start") - F.year("cohort_month")) * 12 + F.month("month_start") - F.month("cohort_month")
    ).cast("int")
    activity = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month", "months_since",
        F.col("cohort_size").cast("bigint"),
        F.col("active_buyers").cast("bigint"),
        (F.col("active_buyers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def _dedup_by(df: DataFrame, key: str) -> DataFrame:
    """Drop exact repeats (same ``key``); the map-side combine collapses copies,
    however many there are, before anything is shuffled."""
    return df.dropDuplicates([key])


def reconcile_orders(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's declared total beside its lines' total and its payments' total."""
    line_totals = (
        _dedup_by(lines.select("line_id", "order_id", "quantity", "unit_price"), "line_id")
        .groupBy("order_id")
        .agg(money_sum(line_amount("quantity", "unit_price")).alias("lines_total"))
    )
    paid = (
        _dedup_by(payments.select("payment_id", "order_id", "amount"), "payment_id")
        .groupBy("order_id")
        .agg(money_sum("amount").alias("paid_total"))
    )
    joined = (
        orders.select("order_id", F.col("total").alias("declared_total"))
        .join(line_totals, "order_id", "left")
        .join(paid, "order_id", "left")
    )
    return joined.select(
        "order_id", "declared_total", "lines_total", "paid_total",
        F.coalesce(F.col("declared_total") == F.col("lines_total"), F.lit(False)).alias("lines_match"),
        F.coalesce(F.col("declared_total") == F.col("paid_total"), F.lit(False)).alias("paid_match"),
    )


REVENUE_BY_PERIOD_SQL = f"""
WITH s AS ({MART_SALES_SQL}), g(grain) AS (VALUES ('day'), ('month'), ('quarter'), ('year'))
SELECT g.grain,
       CASE g.grain WHEN 'day' THEN s.order_date ELSE CAST(date_trunc(g.grain, s.order_date) AS DATE) END
         AS period_start,
       CAST(SUM(s.total_amount) AS DECIMAL(38,2)) AS revenue
FROM s CROSS JOIN g
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
"""

PERIOD_OVER_PERIOD_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
         CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
  FROM ({MART_SALES_SQL}) s WHERE order_date IS NOT NULL GROUP BY 1),
spine AS (
  SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE)
         AS month_start FROM m),
f AS (
  SELECT spine.month_start, CASE WHEN m.month_start IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE m.revenue END AS revenue
  FROM spine LEFT JOIN m USING (month_start)),
l AS (SELECT month_start, revenue, lag(revenue) OVER (ORDER BY month_start) AS prev FROM f)
SELECT month_start, revenue, CAST(prev AS DECIMAL(38,2)) AS previous_revenue,
       CAST(revenue - prev AS DECIMAL(38,2)) AS change,
       CASE WHEN prev <> 0 THEN CAST(revenue - prev AS DOUBLE) / CAST(prev AS DOUBLE) END AS growth_rate
FROM l
"""

REVENUE_BY_CATEGORY_SQL = f"""
WITH c AS (
  SELECT p.category_name, CAST(SUM(s.total_amount) AS DECIMAL(38,2)) AS revenue
  FROM ({MART_SALES_SQL}) s JOIN ({MART_PRODUCTS_SQL}) p ON s.product_id = p.product_id
  GROUP BY p.category_name)
SELECT category_name, revenue, CAST(rank() OVER (ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM c
"""

TOP_PRODUCTS_BY_UNITS_SQL = f"""
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS units_sold
FROM ({MART_SALES_SQL}) s WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY units_sold DESC NULLS LAST, product_id LIMIT 10
"""

_CUSTOMER_TOTALS_SQL = f"""
SELECT s.user_id, u.first_name, u.last_name, CAST(SUM(s.total_amount) AS DECIMAL(38,2)) AS total_spent,
       CAST(COUNT(DISTINCT s.order_id) AS BIGINT) AS order_count,
       CAST(SUM(s.quantity) AS BIGINT) AS units, MIN(s.order_date) AS first_order_date,
       MAX(s.order_date) AS last_order_date
FROM ({MART_SALES_SQL}) s JOIN shoppers u ON s.user_id = u.user_id
GROUP BY s.user_id, u.first_name, u.last_name
"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
SELECT user_id, first_name, last_name, total_spent, order_count FROM ({_CUSTOMER_TOTALS_SQL}) t
ORDER BY total_spent DESC NULLS LAST, user_id LIMIT 10
"""

TOP_CUSTOMERS_BY_ORDERS_SQL = f"""
SELECT user_id, first_name, last_name, order_count, total_spent FROM ({_CUSTOMER_TOTALS_SQL}) t
ORDER BY order_count DESC, user_id LIMIT 10
"""

CUSTOMER_ORDER_HISTORY_SQL = f"""
SELECT user_id, first_order_date, last_order_date, order_count, units, total_spent AS revenue
FROM ({_CUSTOMER_TOTALS_SQL}) t
"""

ORDER_SUMMARY_SQL = f"""
SELECT order_id, order_date, user_id, status, CAST(COUNT(*) AS BIGINT) AS line_count,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM ({MART_SALES_SQL}) s GROUP BY order_id, order_date, user_id, status
"""

CATEGORY_MONTHLY_REVENUE_SQL = f"""
SELECT p.category_name, CAST(date_trunc('month', s.order_date) AS DATE) AS month_start,
       CAST(SUM(s.quantity) AS BIGINT) AS units, CAST(SUM(s.total_amount) AS DECIMAL(38,2)) AS revenue
FROM ({MART_SALES_SQL}) s JOIN ({MART_PRODUCTS_SQL}) p ON s.product_id = p.product_id
WHERE s.order_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_REVIEW_SUMMARY_SQL = """
SELECT r.product_id, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(COUNT(*) FILTER (WHERE r.rating BETWEEN 1 AND 5) AS BIGINT) AS valid_ratings,
       CAST(AVG(r.rating) FILTER (WHERE r.rating BETWEEN 1 AND 5) AS DOUBLE) AS avg_rating,
       CAST(COUNT(*) FILTER (WHERE r.comment IS NULL OR trim(r.comment, ' ') = '') AS BIGINT) AS no_comment
FROM product_reviews r WHERE r.product_id IN (SELECT product_id FROM products)
GROUP BY r.product_id
"""

PAYMENT_METHOD_MIX_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment_history WHERE paid_at IS NOT NULL)
SELECT p.method_id, m.name AS method_name, CAST(date_trunc('month', p.paid_at) AS DATE) AS month_start,
       CAST(COUNT(DISTINCT p.payment_id) AS BIGINT) AS payment_count,
       CAST(SUM(p.amount) AS DECIMAL(38,2)) AS amount_total
FROM p LEFT JOIN payment_methods m ON p.method_id = m.method_id
GROUP BY 1, 2, 3
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', ordered_at) AS DATE) AS m
  FROM shop_orders WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL),
c AS (SELECT user_id, MIN(m) AS cohort_month FROM a GROUP BY user_id),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST((year(a.m) - year(c.cohort_month)) * 12 + month(a.m) - month(c.cohort_month) AS INTEGER)
         AS months_since,
       CAST(z.cohort_size AS BIGINT) AS cohort_size, CAST(COUNT(*) AS BIGINT) AS active_buyers,
       CAST(COUNT(*) AS DOUBLE) / z.cohort_size AS retention
FROM a JOIN c USING (user_id) JOIN z USING (cohort_month)
GROUP BY c.cohort_month, months_since, z.cohort_size
"""

RECONCILE_ORDERS_SQL = """
WITH l AS (
  SELECT order_id, CAST(SUM(CAST(quantity * unit_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS lines_total
  FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
p AS (
  SELECT order_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS paid_total
  FROM (SELECT DISTINCT * FROM payment_history) GROUP BY order_id)
SELECT o.order_id, o.total AS declared_total, l.lines_total, p.paid_total,
       COALESCE(o.total = l.lines_total, false) AS lines_match,
       COALESCE(o.total = p.paid_total, false) AS paid_match
FROM shop_orders o LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id)
"""


def payment_timeliness(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Per payment method and month of order: distinct payments, payments stamped
    before their order, and the whole seconds from order to payment.

    Repeated payment rows count once. Only payments of existing orders with
    both timestamps are timed; the average is an exact total over a count.
    """
    unique = payments.select("payment_id", "order_id", "method_id", "paid_at").dropDuplicates(["payment_id"])
    dated = unique.join(orders.select("order_id", "ordered_at"), "order_id", "inner").where(
        F.col("ordered_at").isNotNull()
    )
    delay = F.timestamp_diff("SECOND", F.col("ordered_at"), F.col("paid_at"))
    timed = F.col("paid_at").isNotNull()
    per_group = dated.groupBy("method_id", month_start("ordered_at").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count(F.when(timed & (F.col("paid_at") < F.col("ordered_at")), 1)).cast("bigint").alias(
            "paid_before_order"
        ),
        F.count(F.when(timed, 1)).cast("bigint").alias("timed_payments"),
        F.sum(F.when(timed, delay)).cast("bigint").alias("total_delay_seconds"),
    )
    return per_group.withColumn(
        "avg_delay_hours",
        F.when(
            F.col("timed_payments") > 0,
            F.col("total_delay_seconds").cast("double") / F.col("timed_payments").cast("double") / 3600.0,
        ),
    )


PAYMENT_TIMELINESS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, order_id, method_id, paid_at FROM payment_history),
d AS (SELECT p.*, o.ordered_at FROM p JOIN shop_orders o ON p.order_id = o.order_id WHERE o.ordered_at IS NOT NULL),
g AS (
  SELECT method_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month_start,
         CAST(COUNT(*) AS BIGINT) AS payments,
         CAST(COUNT(*) FILTER (WHERE paid_at IS NOT NULL AND paid_at < ordered_at) AS BIGINT) AS paid_before_order,
         CAST(COUNT(*) FILTER (WHERE paid_at IS NOT NULL) AS BIGINT) AS timed_payments,
         CAST(SUM(date_sub('second', ordered_at, paid_at)) AS BIGINT) AS total_delay_seconds
  FROM d GROUP BY 1, 2)
SELECT *, CASE WHEN timed_payments > 0
               THEN CAST(total_delay_seconds AS DOUBLE) / CAST(timed_payments AS DOUBLE) / 3600.0 END
            AS avg_delay_hours
FROM g
"""


def reconcile_payments_by_method(order_payments: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders and methods whose recorded amounts differ from the payment history, or that only one of them has.

    Both tables are stacked and summed in one aggregation, which also matches null methods with each other.
    Nearly every payment is a group of its own, so each step deals the rows out by their number.
    """
    recorded = _dedup_by(spread(order_payments, "order_payment_id"), "order_payment_id").select(
        "order_id", "method_id", F.col("amount_paid").alias("recorded"))
    history = _dedup_by(spread(payments.select("payment_id", "order_id", "method_id", "amount"), "payment_id"), "payment_id").select(
        "order_id", "method_id", F.col("amount").alias("history"))
    stacked = spread(recorded.unionByName(history, allowMissingColumns=True), "order_id", "method_id", sized_by=(order_payments, payments))
    totals = stacked.groupBy("order_id", "method_id").agg(
        money_sum("recorded").alias("recorded_total"), money_sum("history").alias("history_total"))
    return totals.where(~F.col("recorded_total").eqNullSafe(F.col("history_total")))


RECONCILE_PAYMENTS_BY_METHOD_SQL = """
WITH r AS (SELECT order_id, method_id, SUM(amount_paid) AS total
           FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1, 2),
h AS (SELECT order_id, method_id, SUM(amount) AS total FROM (SELECT DISTINCT * FROM payment_history) GROUP BY 1, 2)
SELECT COALESCE(r.order_id, h.order_id) AS order_id, COALESCE(r.method_id, h.method_id) AS method_id,
       CAST(r.total AS DECIMAL(38,2)) AS recorded_total, CAST(h.total AS DECIMAL(38,2)) AS history_total
FROM r FULL JOIN h ON r.order_id = h.order_id AND r.method_id IS NOT DISTINCT FROM h.method_id
WHERE r.total IS DISTINCT FROM h.total
"""
