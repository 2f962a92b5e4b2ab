"""Integrity audits of the source model: missing required values, repeated
identity keys, dangling references and null profiles.

They run over the tables as given, unvalidated, and report every failing row
rather than stopping at the first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.constraints import _union, duplicate_keys, foreign_key_orphans, not_null_violations
from shopwright.sources.tables import SPECS

# Tables covered by the model-wide audits.
AUDITED_TABLES = (
    "shoppers", "categories", "payment_methods", "products", "shop_orders", "order_lines",
    "shipping_addresses", "product_reviews", "payment_history",
)


def foreign_keys(tables: Mapping[str, DataFrame]):
    """(child table, spec foreign key) pairs among ``tables``, in load order."""
    for name, spec in SPECS.items():
        if name not in tables:
            continue
        for fk in spec.foreign_keys:
            if fk.parent in tables:
                yield name, fk


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per stored row and required column that holds null."""
    return _union([
        not_null_violations(df, name, SPECS[name].key, SPECS[name].required)
        for name, df in tables.items()
        if SPECS[name].required
    ])


def check_primary_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Identity keys that occur in two or more rows of their table."""
    return _union([duplicate_keys(df, name, SPECS[name].key) for name, df in tables.items()])


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every child row whose non-null reference matches no parent row."""
    return _union([
        foreign_key_orphans(
            tables[child], child, SPECS[child].key, fk.column,
            tables[fk.parent].select(fk.parent_column),
        )
        for child, fk in foreign_keys(tables)
    ])


def orphan_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key: child rows, null references and orphans.

    Child rows are counted per key before the join, so a key that many rows refer
    to crosses it once.
    """
    parts = []
    for child, fk in foreign_keys(tables):
        parents = (
            tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct()
            .withColumn("_parent", F.lit(True))
        )
        joined = tables[child].groupBy(fk.column).agg(F.count(F.lit(1)).alias("_rows")).join(parents, fk.column, "left")
        total = lambda wanted: F.coalesce(F.sum(F.when(wanted, F.col("_rows"))), F.lit(0)).cast("bigint")
        parts.append(
            joined.agg(
                total(F.lit(True)).alias("child_rows"),
                total(F.col(fk.column).isNull()).alias("null_refs"),
                total(F.col(fk.column).isNotNull() & F.col("_parent").isNull()).alias("orphan_rows"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(fk.column).alias("fk_column"),
                F.lit(fk.parent).alias("parent_table"),
                "child_rows", "null_refs", "orphan_rows",
            )
        )
    return _union(parts)


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count and null share of every column of every table.

    One aggregation per table computes all its null counts in a single scan;
    ``unpivot`` then turns the one wide row into one row per column.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols],
        )
        long = wide.unpivot("_rows", cols, "column_name", "null_count")
        parts.append(
            long.select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("null_count").cast("bigint").alias("null_count"),
                F.when(F.col("_rows") > 0, F.col("null_count") / F.col("_rows")).cast("double").alias("null_share"),
            )
        )
    return _union(parts)


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _not_null_sql() -> str:
    parts = []
    for name in AUDITED_TABLES:
        spec = SPECS[name]
        for c in spec.required:
            parts.append(
                f"SELECT '{name}' AS table_name, CAST({spec.key} AS BIGINT) AS row_id, '{c}' AS column_name "
                f"FROM {name} WHERE {c} IS NULL"
            )
    return _sql_union(parts)


def _primary_key_sql() -> str:
    return _sql_union([
        f"SELECT '{n}' AS table_name, CAST({SPECS[n].key} AS BIGINT) AS row_id, CAST(COUNT(*) AS BIGINT) AS copies "
        f"FROM {n} GROUP BY {SPECS[n].key} HAVING COUNT(*) > 1"
        for n in AUDITED_TABLES
    ])


def _fk_pairs():
    for name in AUDITED_TABLES:
        for fk in SPECS[name].foreign_keys:
            yield name, fk


def _fk_sql() -> str:
    return _sql_union([
        f"SELECT '{c}' AS table_name, CAST({SPECS[c].key} AS BIGINT) AS row_id, '{fk.column}' AS fk_column, "
        f"CAST({fk.column} AS BIGINT) AS missing_id FROM {c} WHERE {fk.column} IS NOT NULL AND "
        f"{fk.column} NOT IN (SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)"
        for c, fk in _fk_pairs()
    ])


def _orphan_sql() -> str:
    return _sql_union([
        f"SELECT '{c}' AS child_table, '{fk.column}' AS fk_column, '{fk.parent}' AS parent_table, "
        f"CAST(COUNT(*) AS BIGINT) AS child_rows, "
        f"CAST(COUNT(*) FILTER (WHERE {fk.column} IS NULL) AS BIGINT) AS null_refs, "
        f"CAST(COUNT(*) FILTER (WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
        f"(SELECT {fk.parent_column} FROM {fk.parent} WHERE {fk.parent_column} IS NOT NULL)) AS BIGINT) "
        f"AS orphan_rows FROM {c}"
        for c, fk in _fk_pairs()
    ])


def _null_profile_sql() -> str:
    parts = []
    for n in AUDITED_TABLES:
        for c in SPECS[n].columns:
            parts.append(
                f"SELECT '{n}' AS table_name, '{c}' AS column_name, "
                f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
                f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / NULLIF(COUNT(*), 0) AS null_share FROM {n}"
            )
    return _sql_union(parts)


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
FOREIGN_KEY_VIOLATIONS_SQL = _fk_sql()
ORPHAN_REPORT_SQL = _orphan_sql()
NULL_PROFILE_SQL = _null_profile_sql()
