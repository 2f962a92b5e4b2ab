"""Properties of the generic operators on generated inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopwright.operators.constraints import assign_identity, enforce_unique
from shopwright.operators.scd import scd2_merge

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(0, 50)), min_size=1, max_size=60))
def test_numbering_is_dense_ordered_and_partition_free(spark, pairs):
    df = spark.createDataFrame(pairs, "order_id long, line_id long")
    expected = {p: i + 1 for i, p in enumerate(sorted(set(pairs)))}
    for parts in (1, 3, 7):
        got = assign_identity(df, ["order_id", "line_id"], distinct=True, partitions=parts).collect()
        assert {(r.order_id, r.line_id): r.new_id for r in got} == expected
        assert len(got) == len(expected)


def _sequential(rows):
    holders = {"dni": set(), "email": set()}
    out = {}
    for uid, dni, email in sorted(rows):
        keys = {"dni": None if dni is None else dni.rstrip(" ").lower(),
                "email": None if email is None else email.rstrip(" ").lower()}
        clash = [k for k in ("dni", "email") if keys[k] is not None and keys[k] in holders[k]]
        if clash:
            out[uid] = (False, ",".join(clash))
        else:
            for k in ("dni", "email"):
                if keys[k] is not None:
                    holders[k].add(keys[k])
            out[uid] = (True, None)
    return out


key_text = st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b", "B  ", " a", "c", "á"]))


@SETTINGS
@given(st.lists(st.tuples(key_text, key_text), min_size=1, max_size=25))
def test_uniqueness_matches_the_sequential_rule(spark, keys):
    rows = [(i + 1, d, e) for i, (d, e) in enumerate(keys)]
    df = spark.createDataFrame(rows, "user_id long, dni string, email string")
    got = {r.user_id: (r.accepted, r.clash) for r in enforce_unique(df, ["dni", "email"], "user_id").collect()}
    assert got == _sequential(rows)


DATES = [dt.date(2021, 1, 1) + dt.timedelta(days=91 * i) for i in range(6)]


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from(DATES), st.sampled_from(["x", "y", None])),
                min_size=1, max_size=30))
def test_history_by_date_equals_one_pass(spark, snaps):
    seen, rows = set(), []
    for pid, d, v in snaps:
        if (pid, d) not in seen:
            seen.add((pid, d))
            rows.append((pid, d, v))
    df = spark.createDataFrame(rows, "pid long, snapshot_date date, v string")
    one_pass = scd2_merge(None, df, "pid", ["v"], "k")
    dim = None
    for d in sorted({r[1] for r in rows}):
        dim = scd2_merge(dim, df.where(F.col("snapshot_date") == F.lit(d)), "pid", ["v"], "k")
    cols = ["pid", "v", "is_current", "start_date", "end_date"]
    assert sorted(map(tuple, one_pass.select(cols).collect()), key=repr) == sorted(
        map(tuple, dim.select(cols).collect()), key=repr
    )
    versions = sorted(map(tuple, dim.select("pid", "start_date", "end_date").collect()))
    for (p1, s1, e1), (p2, s2, _) in zip(versions, versions[1:]):
        if p1 == p2:
            assert e1 == s2
    keys = [r.k for r in dim.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))


text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=12)
