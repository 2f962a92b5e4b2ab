"""Integrity audits, quality repair, numbering and stored models against DuckDB SQL."""

from __future__ import annotations

import pytest

from shopwright.jobs import integrity, models, quality
from shopwright.plans import integrity as integrity_sql
from shopwright.plans import publish
from shopwright.plans import quality as quality_sql
from tests.oracle import assert_same

CASES = [
    (integrity.check_not_null, integrity_sql.CHECK_NOT_NULL_SQL),
    (integrity.check_primary_key, integrity_sql.CHECK_PRIMARY_KEY_SQL),
    (integrity.foreign_key_violations, integrity_sql.FOREIGN_KEY_VIOLATIONS_SQL),
    (integrity.orphan_report, integrity_sql.ORPHAN_REPORT_SQL),
    (integrity.null_profile, integrity_sql.NULL_PROFILE_SQL),
    (quality.geography_audit, quality_sql.GEOGRAPHY_AUDIT_SQL),
    (quality.repair_geography, quality_sql.REPAIR_GEOGRAPHY_SQL),
    (quality.recompute_order_totals, quality_sql.RECOMPUTE_ORDER_TOTALS_SQL),
    (quality.drop_orphan_lines, quality_sql.DROP_ORPHAN_LINES_SQL),
    (quality.clean_sources, quality_sql.CLEAN_SOURCES_SQL),
    (quality.dense_line_numbers, quality_sql.DENSE_LINE_NUMBERS_SQL),
    (models.build_marts, publish.BUILD_MARTS_SQL),
    (models.partitioned_sales_export, publish.PARTITIONED_SALES_EXPORT_SQL),
    (quality.order_status_normalization, quality_sql.ORDER_STATUS_NORMALIZATION_SQL),
    (quality.address_repair_impact, quality_sql.ADDRESS_REPAIR_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_partition_rewrite_replaces_only_its_month(spark, sf):
    import datetime as dt
    import tempfile

    from pyspark.sql import functions as F

    from shopwright.jobs.models import mart_sales
    from shopwright.plans.publish import partitioned_sales_export

    out = tempfile.mkdtemp(prefix="run-") + "/sales"
    sales = mart_sales(spark, sf)
    first = {r.month_start: r.row_count for r in partitioned_sales_export(sales, out).collect()}
    one_month = sales.where(F.trunc("order_date", "month") == F.lit(dt.date(2022, 3, 1))).limit(5)
    again = {r.month_start: r.row_count for r in partitioned_sales_export(one_month, out).collect()}
    assert again == {dt.date(2022, 3, 1): 5}
    stored = {r.month_start: r["count"] for r in spark.read.parquet(out).groupBy("month_start").count().collect()}
    assert stored == first | again


def test_rows_without_a_parent_are_found_where_they_are(spark):
    """Many parents, of which the child names a few: made-up rows stay in their three tasks, repeated ones too."""
    from pyspark.sql import functions as F

    from shopwright.operators.constraints import foreign_key_orphans

    child = spark.range(0, 30, 1, 3).select("id", F.when(F.col("id") % 5 > 0, -(F.col("id") % 2)).alias("parent"))
    parents = spark.range(0, 2_000_000).toDF("parent")
    found = foreign_key_orphans(child, "c", "id", "parent", parents).select("row_id", "missing_id", F.spark_partition_id().alias("task")).collect()
    assert sorted((r["row_id"], r["missing_id"]) for r in found) == [(k, -1) for k in range(30) if k % 5 and k % 2]
    assert {r["row_id"] // 10 == r["task"] for r in found} == {True}
