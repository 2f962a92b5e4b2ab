"""Slowly changing dimensions: resumable history, stable keys and type 1 laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopwright.jobs import star as jobs
from shopwright.plans import star
from shopwright.plans.history import SnapshotHistory
from shopwright.session import run_dir, state_dir
from shopwright.sources.tables import SourceTables

NO_KEY = [c for c in star.DIM_PRODUCT_COLUMNS if c != "product_key"]


class Stopped(Exception):
    pass


def _run_until(history, rows, steps):
    """Run the history and interrupt it after that many steps."""
    apply, done = history.apply, []

    def counted(*args):
        if len(done) == steps:
            raise Stopped
        done.append(args[0])
        return apply(*args)

    history.apply = counted
    try:
        history.run(rows)
    except Stopped:
        pass
    history.apply = apply
    return done


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_resumed_history_equals_one_pass(spark, sf):
    rows = star.product_snapshots(*(SourceTables(spark, sf).table(n) for n in
                                    ("product_snapshots", "products", "categories")))
    history = SnapshotHistory(spark, run_dir(spark, "test_history"))
    _run_until(history, rows, 3)
    assert history.last_step()["step"] == 2
    keys_before = {(r.original_product_id, r.start_date): r.product_key for r in history.dimension().collect()}
    final = history.run(rows)
    expected = jobs.dim_product_scd2(spark, sf)
    assert _rows(final, NO_KEY) == _rows(expected, NO_KEY)
    keys_after = {(r.original_product_id, r.start_date): r.product_key for r in final.collect()}
    assert all(keys_after[k] == v for k, v in keys_before.items())
    assert final.select("product_key").distinct().count() == final.count()


def test_history_refuses_an_earlier_date_and_ignores_a_replay(spark, sf):
    rows = star.product_snapshots(*(SourceTables(spark, sf).table(n) for n in
                                    ("product_snapshots", "products", "categories")))
    history = SnapshotHistory(spark, run_dir(spark, "test_history"))
    _run_until(history, rows, 2)
    last = history.last_step()["snapshot_date"]
    before = _rows(history.dimension(), star.DIM_PRODUCT_COLUMNS)
    history.apply(last, rows.where(F.col("snapshot_date") == F.lit(last)))
    assert _rows(history.dimension(), star.DIM_PRODUCT_COLUMNS) == before
    with pytest.raises(ValueError):
        history.apply(dt.date(2000, 1, 1), rows.where(F.col("snapshot_date") == F.lit(last)))


def test_two_runs_keep_issued_keys_and_stay_dense(spark, sf):
    rows = star.product_snapshots(*(SourceTables(spark, sf).table(n) for n in
                                    ("product_snapshots", "products", "categories")))
    first = star.dim_product_scd2(rows.where(F.col("snapshot_date") < "2023-01-01"))
    first_keys = {(r.original_product_id, r.start_date): r.product_key for r in first.collect()}
    final = jobs.assign_surrogate_keys(spark, sf).collect()
    got = {(r.original_product_id, r.start_date): r.product_key for r in final}
    assert all(got[k] == v for k, v in first_keys.items())
    issued = sorted(k for k in got.values() if k != -1)
    assert issued == list(range(1, len(issued) + 1))
    new = sorted((k for k in got if k not in first_keys), key=lambda k: k)
    assert [got[k] for k in new] == list(range(len(first_keys), len(first_keys) + len(new)))
    no_key = [c for c in NO_KEY if c in ("original_product_id", "start_date")]
    assert sorted(got) == sorted((r[0], r[1]) for r in _rows(jobs.dim_product_scd2(spark, sf), no_key))


def test_price_back_and_forth_gives_three_versions(spark):
    # made-up catalog rows: price 10 -> 12 -> 10, then an unchanged snapshot
    rows = spark.createDataFrame(
        [(7, dt.date(2021, 1, 1), "Mate", None, "Hogar", "10.00"),
         (7, dt.date(2021, 4, 1), "Mate", None, "Hogar", "12.00"),
         (7, dt.date(2021, 7, 1), "Mate", None, "Hogar", "10.00"),
         (7, dt.date(2021, 7, 1), "Mate", None, "Hogar", "10.00"),
         (7, dt.date(2021, 10, 1), "Mate", None, "Hogar", "10.00")],
        "original_product_id long, snapshot_date date, product_name string, product_description string, "
        "category_name string, price string",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    dim = star.dim_product_scd2(rows).where("product_key <> -1").orderBy("start_date").collect()
    assert [(str(r.price), r.start_date, r.end_date, r.is_current) for r in dim] == [
        ("10.00", dt.date(1900, 1, 1), dt.date(2021, 4, 1), False),
        ("12.00", dt.date(2021, 4, 1), dt.date(2021, 7, 1), False),
        ("10.00", dt.date(2021, 7, 1), None, True),
    ]


def test_type1_overwrites_in_place_and_replays_to_the_same_table(spark, sf):
    shoppers = SourceTables(spark, sf).shoppers
    first = star.dim_customer_scd1(shoppers.where("user_id % 2 = 0"))
    renamed = shoppers.withColumn("first_name", F.concat(F.lit("Nueva "), "first_name"))
    second = star.dim_customer_scd1(renamed, first)
    before = {r.original_user_id: r.customer_key for r in first.collect()}
    after = {r.original_user_id: (r.customer_key, r.full_name) for r in second.collect()}
    assert all(after[u][0] == k for u, k in before.items())
    assert len(after) == shoppers.count() + 1
    assert all(name.startswith("Nueva ") for u, (_, name) in after.items() if u != -1)
    again = star.dim_customer_scd1(renamed, second)
    assert _rows(again, second.columns) == _rows(second, second.columns)


def test_history_job_resumes_and_applies_nothing_twice(spark, sf, monkeypatch):
    applied = []
    apply = SnapshotHistory.apply

    def counted(self, snapshot_date, *args):
        if len(applied) == 4:
            raise Stopped
        applied.append(snapshot_date)
        return apply(self, snapshot_date, *args)

    source = sf + "/."  # the same tables under a name of their own, so that no other test has applied them
    monkeypatch.setattr(SnapshotHistory, "apply", counted)
    with pytest.raises(Stopped):
        jobs.resume_snapshot_history(spark, source)
    first = applied.copy()
    applied.clear()
    applied.extend([None] * 5)
    final = jobs.resume_snapshot_history(spark, source)
    assert applied[5:] and min(applied[5:]) > max(first)
    assert _rows(final, NO_KEY) == _rows(jobs.dim_product_scd2(spark, sf), NO_KEY)

    applied[:] = [None] * 5
    rows = star.product_snapshots(*(SourceTables(spark, sf).table(n) for n in ("product_snapshots", "products", "categories")))
    history = SnapshotHistory(spark, state_dir(spark, "snapshot_history", source))
    history.run(rows)
    assert applied[5:] == []


def _catalog(spark, *rows):
    """Made-up catalog rows of (product, date, price)."""
    return spark.createDataFrame([(p, dt.date.fromisoformat(d), f"P{p}", None, "Hogar", price) for p, d, price in rows],
                                 "original_product_id long, snapshot_date date, product_name string, product_description string, "
                                 "category_name string, price string").withColumn("price", F.col("price").cast("decimal(10,2)"))


def test_changed_rows_of_applied_dates_restate_the_history_but_keep_its_keys(spark):
    history = SnapshotHistory(spark, run_dir(spark, "test_history"))
    first = [(1, "2021-01-01", "10"), (2, "2021-01-01", "5"), (1, "2021-04-01", "12"), (2, "2021-04-01", "5")]
    keys = {(r.original_product_id, r.start_date): r.product_key for r in history.run(_catalog(spark, *first)).collect()}
    # product 2 changes its price on the last date, and product 3 appears there
    changed = _catalog(spark, *first[:3], (2, "2021-04-01", "6"), (3, "2021-04-01", "1"), (1, "2021-07-01", "9"))
    final = history.run(changed)
    after = {(r.original_product_id, r.start_date): r.product_key for r in final.collect()}
    assert {version: after[version] for version in keys} == keys
    assert min(set(after.values()) - set(keys.values())) > max(keys.values()) and len(set(after.values())) == len(after)
    assert _rows(final, NO_KEY) == _rows(star.dim_product_scd2(changed), NO_KEY)
    steps = len(history.steps())
    history.run(changed)
    assert len(history.steps()) == steps


def test_a_run_refuses_a_new_date_before_the_last_applied_one(spark):
    history = SnapshotHistory(spark, run_dir(spark, "test_history"))
    rows = [(1, "2021-01-01", "10"), (1, "2021-07-01", "12")]
    before = _rows(history.run(_catalog(spark, *rows)), star.DIM_PRODUCT_COLUMNS)
    with pytest.raises(ValueError, match="2021-04-01 is earlier"):
        history.run(_catalog(spark, *rows, (1, "2021-04-01", "11")))
    assert _rows(history.dimension(), star.DIM_PRODUCT_COLUMNS) == before
