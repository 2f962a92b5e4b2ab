"""The shop's database in Spark's catalog: empty typed tables, checked writes and staging views.

Tables declare the width of their texts and their columns' defaults, so Spark itself
refuses a text that is too long and fills columns that a write leaves out. Required
columns are checked by :func:`append_rows`, as Parquet tables accept nulls anywhere.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.plans import staging
from shopwright.session import run_dir
from shopwright.sources.tables import FULL_LOAD_ORDER, LOAD_TIME, SPECS, STAR_SCHEMAS

#: Widths of texts in the star, those of the source columns that they come from.
STAR_WIDTHS: dict[str, dict[str, int]] = {
    "dim_date": {"month_name": 20, "day_of_week_name": 20},
    "dim_customer_scd1": {"full_name": 201, "email": 255, "dni": 20},
    "dim_product_scd2": {"product_name": 255, "category_name": 100},
    "dim_geography_scd2": {"full_address": 255, "city": 100, "province": 100, "country": 100, "postal_code": 20},
    "fact_sales": {},
}
STAGING_VIEWS = {
    "stg_users": staging.STG_USERS_SQL, "stg_categories": staging.STG_CATEGORIES_SQL, "stg_products": staging.STG_PRODUCTS_SQL,
    "stg_orders": staging.STG_ORDERS_SQL, "stg_order_lines": staging.STG_ORDER_LINES_SQL, "stg_addresses": staging.STG_ADDRESSES_SQL,
}


def _declared(field: T.StructField, width: int | None, required: bool, default: object) -> str:
    kind = f"VARCHAR({width})" if width else field.dataType.simpleString()
    value = "" if default is None else " DEFAULT localtimestamp()" if default == LOAD_TIME else f" DEFAULT '{default}'"
    return f"`{field.name}` {kind}{' NOT NULL' if required else ''}{value}"


def table_columns() -> dict[str, list[str]]:
    """The column declarations of the eleven source and five star tables."""
    source = {name: [_declared(f, SPECS[name].widths.get(f.name), f.name in SPECS[name].required, SPECS[name].defaults.get(f.name))
                     for f in SPECS[name].schema.fields] for name in FULL_LOAD_ORDER}
    star = {name: [_declared(f, STAR_WIDTHS[name].get(f.name), False, None) for f in schema.fields] for name, schema in STAR_SCHEMAS.items()}
    return source | star


def publish_views(spark: SparkSession, database: str, views: Mapping[str, str] = STAGING_VIEWS) -> None:
    """Store the views in the catalog, in the given order; they read the tables of ``database`` in every session."""
    current = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        for name, query in views.items():
            spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    finally:
        spark.catalog.setCurrentDatabase(current)


def create_tables(spark: SparkSession, database: str) -> DataFrame:
    """Set up the database anew: every table empty, and the staging views; returns one row per column.

    Each run keeps its tables in a new folder below ``spark.checkpoint.dir`` and points
    the catalog there. Files of earlier tables stay where they are; a session that has
    read those needs ``REFRESH TABLE`` to see the new ones.
    """
    folder = run_dir(spark, "database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    declared = table_columns()
    for name, columns in declared.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} ({', '.join(columns)}) USING parquet LOCATION '{folder}/{name}'")
    publish_views(spark, database)
    return describe_tables(spark, database, list(declared))


def describe_tables(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Position, type and declared width of each column, as the catalog has them."""
    held = []
    for name in names:
        described = spark.sql(f"DESCRIBE {database}.{name}").collect()
        columns = takewhile(lambda row: row["col_name"], described)  # an empty name ends the columns
        held += [(name, position, row["col_name"], row["data_type"]) for position, row in enumerate(columns, 1)]
    columns = spark.createDataFrame(held, "table_name string, position int, column_name string, declared string")
    width = F.regexp_extract("declared", r"^varchar\((\d+)\)$", 1)
    return columns.select("table_name", "position", "column_name",
                          F.when(width != "", "string").otherwise(F.col("declared")).alias("data_type"),
                          F.when(width != "", width).cast("int").alias("max_length"))


def append_rows(rows: DataFrame, database: str, name: str) -> None:
    """Add rows to a table by column name; columns that ``rows`` lacks take their default.

    The write fails as a whole if a text is too long or a required column is null or missing.
    """
    required = SPECS[name].required if name in SPECS else ()
    missing = [column for column in required if column not in rows.columns]
    if missing:
        raise ValueError(f"{name} requires {', '.join(missing)}")
    checked = [F.when(F.col(c).isNull(), F.raise_error(F.lit(f"{name}.{c} is required"))).otherwise(F.col(c)).alias(c) if c in required else F.col(c)
               for c in rows.columns]
    names = ", ".join(f"`{column}`" for column in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {database}.{name} ({names}) SELECT * FROM {{rows}}", rows=rows.select(*checked))
