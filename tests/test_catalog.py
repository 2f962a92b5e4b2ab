"""The database in the catalog: declared columns, refused rows, defaults and views for other sessions."""

from __future__ import annotations

import datetime as dt

import pytest

from shopwright.sources import catalog
from shopwright.sources.tables import FULL_LOAD_ORDER, SPECS, STAR_SCHEMAS


@pytest.fixture(scope="module")
def shop(spark):
    return catalog.create_tables(spark, "shop_test").collect()


def test_tables_have_their_declared_columns(spark, shop):
    found = {}
    for row in shop:
        found.setdefault(row.table_name, []).append((row.position, row.column_name, row.data_type, row.max_length))
    assert list(found) == [*FULL_LOAD_ORDER, *STAR_SCHEMAS]
    for name, columns in found.items():
        schema, widths = (SPECS[name].schema, SPECS[name].widths) if name in SPECS else (STAR_SCHEMAS[name], catalog.STAR_WIDTHS[name])
        assert columns == [(k, f.name, f.dataType.simpleString(), widths.get(f.name)) for k, f in enumerate(schema.fields, 1)]


def test_omitted_columns_take_their_default(spark, shop):
    catalog.append_rows(spark.sql("SELECT 1L AS order_id, 12.5BD AS total"), "shop_test", "shop_orders")
    row = spark.table("shop_test.shop_orders").first()
    assert (row.order_id, row.user_id, row.status) == (1, None, "Pendiente") and isinstance(row.ordered_at, dt.datetime)


@pytest.mark.parametrize(("row", "message"), [
    (f"1L AS category_id, '{'x' * 101}' AS name", "EXCEED_LIMIT_LENGTH"), ("1L AS category_id, CAST(NULL AS STRING) AS name", "categories.name is required"),
    ("1L AS category_id", "categories requires name")])
def test_rows_that_break_a_declaration_are_refused(spark, shop, row, message):
    with pytest.raises(Exception, match=message):
        catalog.append_rows(spark.sql(f"SELECT {row}"), "shop_test", "categories")
    assert spark.table("shop_test.categories").count() == 0


def test_views_are_read_by_other_sessions_and_a_second_run_empties_the_tables(spark, shop):
    catalog.append_rows(spark.sql("SELECT 7L AS category_id, 'Libros' AS name"), "shop_test", "categories")
    other = spark.newSession()
    assert [tuple(row) for row in other.table("shop_test.stg_categories").collect()] == [(7, "Libros", None)]
    assert {view: other.table(f"shop_test.{view}").count() for view in catalog.STAGING_VIEWS}["stg_users"] == 0
    assert catalog.create_tables(spark, "shop_test").collect() == shop
    assert spark.newSession().table("shop_test.stg_categories").count() == 0
