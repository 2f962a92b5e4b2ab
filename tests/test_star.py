"""Star schema: dimensions, fact and the questions over them against DuckDB SQL."""

from __future__ import annotations

import pytest

from shopwright.jobs import star as jobs
from shopwright.plans import star
from tests.oracle import assert_same

CASES = [
    (jobs.dim_date, star.DIM_DATE_SQL),
    (jobs.dim_customer_scd1, star.DIM_CUSTOMER_SCD1_SQL),
    (jobs.dim_product_scd2, star.DIM_PRODUCT_SCD2_SQL),
    (jobs.dim_geography_scd2, star.DIM_GEOGRAPHY_SCD2_SQL),
    (jobs.point_in_time_product_price, star.POINT_IN_TIME_PRODUCT_PRICE_SQL),
    (jobs.fact_sales, star.FACT_SALES_SQL),
    (jobs.revenue_time_rollup, star.REVENUE_TIME_ROLLUP_SQL),
    (jobs.orders_by_geography, star.ORDERS_BY_GEOGRAPHY_SQL),
    (jobs.revenue_concentration, star.REVENUE_CONCENTRATION_SQL),
    (jobs.units_by_price_version, star.UNITS_BY_PRICE_VERSION_SQL),
    (jobs.reconcile_mart_and_star, star.RECONCILE_MART_AND_STAR_SQL),
    (jobs.build_star_schema, star.BUILD_STAR_SCHEMA_SQL),
    (jobs.scd2_integrity_check, star.SCD2_INTEGRITY_CHECK_SQL),
    (jobs.product_price_drift, star.PRODUCT_PRICE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_orders_of_heavy_and_missing_users_are_spread_and_keep_their_keys(spark):
    # made-up orders: nine of ten from one user, some without any
    orders = spark.range(4000).selectExpr(
        "id AS order_id", "CASE WHEN id % 20 = 0 THEN NULL WHEN id % 10 = 1 THEN id ELSE 7 END AS user_id",
        "TIMESTAMP_NTZ'2023-01-01 10:00:00' + make_dt_interval(CAST(id % 300 AS INT)) AS ordered_at")
    customers = spark.sql("SELECT id AS original_user_id, id + 100 AS customer_key FROM range(3000)")
    places = spark.sql("""SELECT * FROM VALUES (1L, 50L, 7L, DATE'1900-01-01', DATE'2023-05-01'), (2L, 50L, 7L, DATE'2023-05-01', NULL),
        (3L, 51L, 7L, DATE'2023-05-01', DATE'2023-06-01'), (4L, 52L, 11L, DATE'2023-03-01', NULL), (5L, 53L, 5000L, DATE'1900-01-01', NULL)
        AS t(geography_key, original_address_id, original_user_id, start_date, end_date)""")
    spread, copies = star.spread_heavy_users(orders)
    sizes = spread.groupBy("user_id", "part").count().orderBy("count", ascending=False).collect()
    assert sizes[0]["count"] < 250 and copies.select("user_id").distinct().count() == 1
    for name, frame in {"o": orders, "c": customers, "g": places}.items():
        frame.createOrReplaceTempView(name)
    plain = spark.sql("""SELECT order_id, CAST(date_format(ordered_at, 'yyyyMMdd') AS INT), coalesce(max(customer_key), -1),
        coalesce(max_by(geography_key, struct(start_date, original_address_id)), -1), CAST(ordered_at AS DATE)
        FROM o LEFT JOIN c ON user_id = c.original_user_id LEFT JOIN g ON user_id = g.original_user_id AND start_date <= CAST(ordered_at AS DATE)
        AND (end_date IS NULL OR CAST(ordered_at AS DATE) < end_date) GROUP BY order_id, ordered_at""")
    got = star.order_keys(orders, customers, places)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, plain.collect()))
