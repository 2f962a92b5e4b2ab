"""Defaults and type coercion on made-up rows, in any session time zone."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from shopwright.operators.constraints import apply_defaults, coerce_types
from shopwright.sources.tables import SPECS


@pytest.fixture(params=["UTC", "America/Lima", "Asia/Tokyo"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_defaults_fill_only_omitted_columns(spark, zone):
    batch = spark.createDataFrame([(1, 7, "10.00"), (2, None, None)], "order_id long, user_id long, total string")
    out = apply_defaults(batch, SPECS["shop_orders"], dt.datetime(2025, 1, 1)).collect()
    assert [tuple(r) for r in out] == [
        (1, 7, dt.datetime(2025, 1, 1), decimal.Decimal("10.00"), "Pendiente"),
        (2, None, dt.datetime(2025, 1, 1), None, "Pendiente"),
    ]
    given = spark.createDataFrame(
        [(3, None, None, None, None)], "order_id long, user_id long, ordered_at timestamp_ntz, total decimal(10,2), status string"
    )
    assert [tuple(r) for r in apply_defaults(given, SPECS["shop_orders"], dt.datetime(2025, 1, 1)).collect()] == [
        (3, None, None, None, None)
    ]


def test_coercion_flags_values_that_do_not_convert(spark, zone):
    # made-up text rows: a month 13, a non-numeric total and an overlong status
    rows = [
        ("1", "2024-02-29 10:00:00", "12.50", "Enviado"),
        ("2", "2024-13-01 10:00:00", "n/a", "x" * 51),
        ("3", None, None, None),
    ]
    df = spark.createDataFrame(rows, "order_id string, ordered_at string, total string, status string")
    out = {r.order_id: r for r in coerce_types(df, SPECS["shop_orders"]).collect()}
    assert out[1].ordered_at == dt.datetime(2024, 2, 29, 10) and out[1].bad_columns == []
    assert out[2].ordered_at is None and out[2].total is None and out[2].status is None
    assert out[2].bad_columns == ["ordered_at", "status", "total"]
    assert out[3].bad_columns == []
