"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "categories", "payment_methods", "city_provinces", "shoppers", "products", "product_snapshots",
    "shop_orders", "order_lines", "payment_history", "shipping_addresses", "address_snapshots",
    "product_reviews", "cart_items", "order_payments",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01")) if v == v.quantize(decimal.Decimal("0.01")) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(seq) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in seq]


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    try:
        rel = con.execute(sql)
        names = [d[0] for d in rel.description]
        return names, rows(rel.fetchall())
    finally:
        con.close()


def assert_same(df, root: str, sql: str, ordered: bool = False) -> None:
    names, expected = sql_rows(root, sql)
    assert df.columns == names, (df.columns, names)
    got = rows(df.collect())
    if ordered:
        assert got == expected
    else:
        diff_missing = Counter(expected) - Counter(got)
        diff_extra = Counter(got) - Counter(expected)
        assert not diff_missing and not diff_extra, (
            f"missing {list(diff_missing.items())[:5]} extra {list(diff_extra.items())[:5]}"
        )
