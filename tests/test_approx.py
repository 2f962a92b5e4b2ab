"""Approximate answers stay inside their stated error bounds."""

from __future__ import annotations

import math

import duckdb
import pytest

from shopwright.jobs import models
from shopwright.plans.marts import MART_SALES_SQL
from tests.oracle import duck


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_buyers_within_five_percent(spark, scale):
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    exact = dict(duck(root).execute(
        "SELECT CAST(date_trunc('month', ordered_at) AS DATE), COUNT(DISTINCT user_id) FROM shop_orders "
        "WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.month_start: r.approx_buyers for r in models.approx_distinct_buyers_by_month(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def _exact_quantile(values: list, q: float):
    """Smallest value with at least q of the values at or below it."""
    n = len(values)
    rank = max(1, math.ceil(q * n))
    return values[min(rank, n) - 1]


def test_order_value_quantiles_within_rank_error(spark, sf):
    con = duck(sf)
    per_year: dict[int, list] = {}
    for year, value in con.execute(
        f"SELECT year(order_date), SUM(total_amount) FROM ({MART_SALES_SQL}) s WHERE order_date IS NOT NULL "
        "GROUP BY order_id, year(order_date) HAVING SUM(total_amount) IS NOT NULL"
    ).fetchall():
        per_year.setdefault(year, []).append(float(value))
    got = {r.year: r for r in models.approx_order_value_quantiles(spark, sf).collect()}
    assert set(got) == set(per_year)
    for year, values in per_year.items():
        values.sort()
        for q, v in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            assert _exact_quantile(values, max(q - 0.01, 0)) <= v <= _exact_quantile(values, min(q + 0.01, 1))


def test_top_products_by_lines_bounds(spark, sf):
    con = duck(sf)
    total = con.execute("SELECT COUNT(*) FROM order_lines").fetchone()[0]
    exact = dict(con.execute(
        "SELECT product_id, COUNT(*) FROM order_lines WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.product_id: r.approx_lines for r in models.approx_top_products_by_lines(spark, sf).collect()}
    assert len(got) <= 20
    heavy = {p for p, c in exact.items() if c > 0.05 * total}
    assert heavy <= set(got)
    assert all(exact[p] <= c <= exact[p] + 0.001 * total for p, c in got.items())


def test_duckdb_is_available():
    assert duckdb.connect().execute("SELECT 1").fetchone()[0] == 1
