"""Physical plans: filters reach the scan, only needed columns are read, no
Python UDFs or cartesian products on fact-sized data."""

from __future__ import annotations

import pytest

from shopwright.jobs import models, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    models.top_products_by_revenue, models.revenue_by_period, models.order_summary,
    models.customer_cohort_retention, models.reconcile_orders, quality.drop_orphan_lines,
])
def test_no_python_udf_or_cartesian(spark, sf, job):
    plan = _plan(job(spark, sf))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_columns_reach_the_scan(spark, sf):
    df = models.negative_price_or_stock(spark, sf)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(LessThan(price" in plan


def test_sales_scan_reads_only_needed_columns(spark, sf):
    plan = _plan(models.top_products_by_units(spark, sf))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in plan
