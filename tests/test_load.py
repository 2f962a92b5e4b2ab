"""The load and the uniqueness rule against a row-by-row Python version."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from shopwright.jobs import integrity, quality
from shopwright.sources.tables import LOAD_ORDER, SPECS


def _frame(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _norm(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v).rstrip(" ").lower()


def _isnull(v) -> bool:
    return v is None or (not isinstance(v, str) and pd.isna(v))


def brute_force_load(root: str) -> list[tuple]:
    """Insert rows one at a time, in key order, the way a database applies constraints."""
    accepted_keys: dict[str, set] = {}
    out = []
    for name in LOAD_ORDER:
        spec = SPECS[name]
        df = _frame(root, name)
        records = df.to_dict("records")
        records.sort(key=lambda r: (r[spec.key] is None, r[spec.key]))
        seen_keys, accepted, unique_holders = set(), set(), {k: {} for k in spec.unique}
        local_rules = []
        for r in records:
            rules = set()
            for c in spec.required:
                if _isnull(r[c]):
                    rules.add(f"not_null:{c}")
            for c, w in spec.widths.items():
                if not _isnull(r[c]) and len(r[c]) > w:
                    rules.add(f"too_long:{c}")
            if "rating" in spec.checks and not _isnull(r["rating"]) and not 1 <= r["rating"] <= 5:
                rules.add("check:rating")
            key = r[spec.key]
            if _isnull(key) or key in seen_keys:
                rules.add("primary_key")
            seen_keys.add(key)
            local_rules.append(rules)
        for r, rules in zip(records, local_rules):
            key = r[spec.key]
            for k in spec.unique:
                holder = unique_holders[k].get(_norm(r[k]))
                if holder is not None and holder < r[spec.key]:
                    rules.add(f"unique:{k}")
            if spec.unique and not rules:
                for k in spec.unique:
                    if not _isnull(r[k]):
                        unique_holders[k][_norm(r[k])] = r[spec.key]
            for fk in spec.foreign_keys:
                v = r[fk.column]
                if not _isnull(v) and v not in accepted_keys[fk.parent]:
                    rules.add(f"foreign_key:{fk.column}")
            if rules:
                out.append((name, int(key), tuple(sorted(rules))))
            else:
                accepted.add(key)
        accepted_keys[name] = accepted
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_sources_matches_row_by_row_load(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = [(r.table_name, r.row_id, tuple(r.rules)) for r in integrity.load_sources(spark, root).collect()]
    expected = brute_force_load(root)
    assert Counter(got) == Counter(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_row_counts_add_up(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = integrity.load_row_counts(spark, root).collect()
    assert {r.table_name for r in rows} == set(LOAD_ORDER)
    rejected = Counter(t for t, _, _ in brute_force_load(root))
    for r in rows:
        assert r.input_rows == len(_frame(root, r.table_name))
        assert r.input_rows == r.accepted_rows + r.rejected_rows
        assert r.rejected_rows == rejected.get(r.table_name, 0)


def test_load_report_counts_each_rule(spark, sf):
    expected = Counter()
    for table, _, rules in brute_force_load(sf):
        for rule in rules:
            expected[(table, rule)] += 1
    got = {(r.table_name, r.rule): r.rejected_rows for r in integrity.load_report(spark, sf).collect()}
    assert got == dict(expected)


def brute_force_unique(root: str) -> dict[int, tuple]:
    shoppers = _frame(root, "shoppers").sort_values("user_id").to_dict("records")
    holders = {"dni": {}, "email": {}}
    out = {}
    for r in shoppers:
        clash = [k for k in ("dni", "email") if _norm(r[k]) is not None and _norm(r[k]) in holders[k]]
        if clash:
            out[r["user_id"]] = (False, ",".join(clash))
        else:
            for k in ("dni", "email"):
                if _norm(r[k]) is not None:
                    holders[k][_norm(r[k])] = r["user_id"]
            out[r["user_id"]] = (True, None)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_enforce_unique_users_matches_sequential_rule(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {r.user_id: (r.accepted, r.clash) for r in quality.enforce_unique_users(spark, root).collect()}
    assert got == brute_force_unique(root)


def test_rejected_shopper_blocks_nobody(spark):
    # made-up shoppers: (1, a) is accepted, (1, b) clashes on dni, (2, b) is free since (1, b) was rejected
    from shopwright.operators.constraints import enforce_unique

    rows = [(1, "1", "a"), (2, "1", "b"), (3, "2", "b"), (4, "2 ", "A"), (5, None, "c"), (6, None, "c")]
    df = spark.createDataFrame(rows, "user_id long, dni string, email string")
    got = {r.user_id: (r.accepted, r.clash) for r in enforce_unique(df, ["dni", "email"], "user_id").collect()}
    assert got == {
        1: (True, None), 2: (False, "dni"), 3: (True, None), 4: (False, "dni,email"), 5: (True, None),
        6: (False, "email"),
    }


def test_reports_read_the_standing_load_until_an_input_changes(spark, sf, tmp_path, monkeypatch):
    root = str(tmp_path)
    for name in LOAD_ORDER:
        spark.read.parquet(f"{sf}/{name}.parquet").limit(50).write.parquet(f"{root}/{name}.parquet")
    loads = []
    load_tables = integrity.load.load_tables
    monkeypatch.setattr(integrity.load, "load_tables", lambda *given: loads.append(given[2]) or load_tables(*given))
    first = integrity.load_sources(spark, root)
    before = Counter(map(str, first.collect()))
    assert integrity.load_row_counts(spark, root).agg({"input_rows": "sum"}).first()[0] > 0 and len(loads) == 1
    spark.read.parquet(f"{sf}/categories.parquet").limit(1).write.mode("append").parquet(f"{root}/categories.parquet")
    spark.catalog.refreshByPath(root)
    integrity.load_report(spark, root).collect()
    integrity.load_sources(spark, root)
    assert len(set(loads)) == 3
    assert Counter(map(str, first.collect())) == before
