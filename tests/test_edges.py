"""Hand-worked answers for months and totals that the usual tables do not have."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopwright.plans.analytics import period_over_period
from shopwright.plans.star import orders_by_geography, revenue_concentration
from shopwright.sources.tables import FULL_LOAD_ORDER, SPECS


def test_a_month_of_unknown_amounts_has_no_revenue_and_an_empty_month_has_zero(spark):
    sales = spark.createDataFrame(
        [(dt.date(2024, 1, 5), Decimal(10)), (dt.date(2024, 2, 5), None), (dt.date(2024, 4, 5), Decimal(5))],
        "order_date date, total_amount decimal(18,2)")
    got = {r.month_start.month: (r.revenue, r.previous_revenue, r.change, r.growth_rate) for r in period_over_period(sales).collect()}
    assert got == {1: (10, None, None, None), 2: (None, 10, None, None), 3: (0, None, None, None), 4: (5, 0, 5, None)}


def test_concentration_has_no_shares_when_the_total_is_zero(spark):
    fact = spark.createDataFrame([(1, 1, Decimal(3)), (2, 2, Decimal(-3))], "order_id long, geography_key long, total_amount decimal(18,2)")
    places = spark.createDataFrame([(1, "Lima", "Lima"), (2, "Cusco", "Cusco")], "geography_key long, province string, city string")
    assert [(r.province, r.share, r.cumulative_share) for r in revenue_concentration(fact, places).orderBy("position").collect()] == [
        ("Lima", None, None), ("Cusco", None, None)]
    totals = {(r.level, r.province): r.order_count for r in orders_by_geography(fact, places).collect()}
    assert totals[("total", None)] == 2 and totals[("province", "Lima")] == 1


def test_carts_and_order_payments_load_after_their_parents():
    for number, name in enumerate(FULL_LOAD_ORDER):
        assert {fk.parent for fk in SPECS[name].foreign_keys} <= set(FULL_LOAD_ORDER[:number])


def test_many_payments_stay_dealt_out_by_their_number(spark):
    """Made-up payments, 1.2 million in both tables together, that few bytes hold: no task gets them all."""
    from pyspark.sql import functions as F

    from shopwright.plans.analytics import reconcile_payments_by_method

    amount = F.lit(1).cast("decimal(10,2)")
    columns = ("id AS order_id", "1L AS method_id")
    recorded = spark.range(600_000).selectExpr("id AS order_payment_id", *columns).withColumn("amount_paid", amount)
    paid = spark.range(1, 600_001).selectExpr("id AS payment_id", *columns).withColumn("amount", amount)
    found = reconcile_payments_by_method(recorded, paid).select("order_id", F.spark_partition_id().alias("task"))
    assert sorted(r["order_id"] for r in found.collect()) == [0, 600_000]
    assert found.rdd.getNumPartitions() >= 8


def test_many_sold_lines_stay_dealt_out_by_their_number(spark):
    """Made-up lines of one product: their prices are joined in several tasks, and each repeated line counts once."""
    from pyspark.sql import functions as F

    from shopwright.plans.star import _distinct_lines

    lines = spark.range(1_100_000).selectExpr("id % 1000000 AS line_id", "id % 1000000 AS order_id")
    distinct = _distinct_lines(lines, lines)
    assert distinct.rdd.getNumPartitions() >= 8
    assert distinct.agg(F.count("line_id"), F.countDistinct("line_id")).first() == (1_000_000, 1_000_000)
