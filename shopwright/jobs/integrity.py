"""Runnable integrity audits and loads over a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.plans import deliveries, integrity, load, warehouse
from shopwright.session import run_dir, shared_dir, state_dir
from shopwright.sources import catalog
from shopwright.sources.sinks import input_state, replace_load, standing_load
from shopwright.sources.tables import LOAD_ORDER, SourceTables


def _audited(spark: SparkSession, root: str, names=integrity.AUDITED_TABLES) -> dict[str, DataFrame]:
    t = SourceTables(spark, root)
    return {n: t.table(n) for n in names}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(_audited(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_key(_audited(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return integrity.foreign_key_violations(_audited(spark, root))


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    return integrity.orphan_report(_audited(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return integrity.null_profile(_audited(spark, root))


def _load(spark: SparkSession, root: str, again: bool) -> tuple[dict[str, DataFrame], load.LoadResult]:
    """The current load of the nine tables; made anew if asked for, or if an input file has changed since."""
    inputs, base = _audited(spark, root, LOAD_ORDER), state_dir(spark, "load_sources", root)
    state = input_state(inputs)
    path = None if again else standing_load(spark, base, state)
    path = path or replace_load(spark, base, lambda path: load.load_tables(spark, inputs, path), state)
    return inputs, load.LoadResult(path, LOAD_ORDER)


def load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Reload the nine source tables, replacing the previous load, and return the quarantined rows with their rules."""
    _, result = _load(spark, root, again=True)
    return load.load_sources(spark, result)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per table and rule of the current load."""
    _, result = _load(spark, root, again=False)
    return load.load_report(load.load_sources(spark, result))


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Input, accepted and rejected rows per table of the current load."""
    inputs, result = _load(spark, root, again=False)
    return load.load_row_counts(spark, inputs, result)


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load, repair, rebuild marts and reports in place of the previous run's; revenue per month before and after the load."""
    inputs, gazetteer = _audited(spark, root, LOAD_ORDER), SourceTables(spark, root).city_provinces
    months: list[DataFrame] = []
    replace_load(spark, state_dir(spark, "warehouse", root),
                 lambda path: months.append(warehouse.refresh_warehouse(spark, inputs, gazetteer, path)))
    return months[0]


def incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load orders, lines and payments in four deliveries; what loaded and what waited in each."""
    t = SourceTables(spark, root)
    children = {"order_lines": t.order_lines, "payment_history": t.payment_history}
    return deliveries.incremental_load(spark, t.shop_orders, children, run_dir(spark, "deliveries"))


def create_tables(spark: SparkSession, root: str, database: str = "shop") -> DataFrame:
    """Set up the empty database in the catalog; its tables do not depend on the rows below ``root``."""
    return catalog.create_tables(spark, database)
