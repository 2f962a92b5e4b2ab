"""Sources and sinks: versioned tables, views and JDBC round trips."""

from __future__ import annotations

import tempfile
import uuid
from shopwright.sources.sinks import latest_version, materialize_view, write_version
from shopwright.sources.tables import SourceTables


def test_latest_version_reads_the_newest_write(spark):
    base = tempfile.mkdtemp(prefix="run-") + "/dim"
    first = write_version(spark.range(3), base)
    second = write_version(spark.range(5), base)
    assert first != second
    assert latest_version(spark, base).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_views_are_published_by_name(spark, sf):
    materialize_view(SourceTables(spark, sf).categories, "categories_view")
    assert spark.table("categories_view").count() == SourceTables(spark, sf).categories.count()


def test_a_large_table_is_dealt_out_by_rows_and_a_small_one_stays(spark):
    from shopwright.sources.tables import spread

    rows = spark.range(0, 100, 1, 2)
    dealt = spread(rows, "id", per_task=10)
    assert dealt.rdd.getNumPartitions() == 10
    assert sorted(r["id"] for r in dealt.collect()) == list(range(100))
    assert spread(rows, "id", per_task=100).rdd.getNumPartitions() == 2


def test_rows_dealt_out_for_a_join_are_not_dealt_out_again(spark):
    """At least as many tasks as a shuffle has, or the join would deal out its larger side a second time."""
    from shopwright.sources.tables import spread

    joined = spread(spark.range(0, 100, 1, 2), "id", per_task=50).join(spark.range(50).hint("merge"), "id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert joined.count() == 50
