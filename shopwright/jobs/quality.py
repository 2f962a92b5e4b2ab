"""Runnable data-quality, cleaning, uniqueness and numbering jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.operators.constraints import assign_identity, enforce_unique
from shopwright.plans import customers, quality
from shopwright.session import state_dir
from shopwright.sources.sinks import current_load, replace_load
from shopwright.sources.tables import SourceTables


def geography_audit(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return quality.geography_audit(t.shipping_addresses, t.city_provinces)


def repair_geography(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return quality.repair_geography(t.shipping_addresses, t.city_provinces)


def recompute_order_totals(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return quality.recompute_order_totals(t.shop_orders, t.order_lines)


def drop_orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return quality.drop_orphan_lines(t.order_lines, t.shop_orders, t.products)


def clean_sources(spark: SparkSession, root: str) -> DataFrame:
    """Write cleaned lines, repaired addresses and orders with recomputed totals, in place of the last cleaning's."""
    t = SourceTables(spark, root)
    cleaned: list[DataFrame] = []
    replace_load(spark, state_dir(spark, "clean_sources", root), lambda path: cleaned.append(quality.clean_sources(
        spark, t.order_lines, t.shop_orders, t.products, t.shipping_addresses, t.city_provinces, path)))
    return cleaned[0]


def cleaned_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table as the last run of :func:`clean_sources` over ``root`` left it."""
    path = current_load(spark, state_dir(spark, "clean_sources", root))
    if path is None:
        raise FileNotFoundError(f"the tables in {root} have not been cleaned yet")
    return spark.read.parquet(quality.CleanResult(path).path(name))


def enforce_unique_users(spark: SparkSession, root: str) -> DataFrame:
    """Accept shoppers in id order unless their dni or email clashes with an accepted one."""
    return enforce_unique(SourceTables(spark, root).shoppers, ["dni", "email"], "user_id")


def dense_line_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free numbers for the distinct order lines in (order_id, line_id) order."""
    lines = SourceTables(spark, root).order_lines
    splits = max(lines.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return assign_identity(
        lines, ["order_id", "line_id"], name="new_id", distinct=True, partitions=splits
    ).select("line_id", "order_id", "new_id")


def order_status_normalization(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_status_normalization(SourceTables(spark, root).shop_orders)


def address_repair_impact(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return quality.address_repair_impact(t.shipping_addresses, t.city_provinces)


def merge_duplicate_shoppers(spark: SparkSession, root: str) -> DataFrame:
    """Merge accounts that share a national id or email, in place of the last merge; every account with its customer."""
    t = SourceTables(spark, root)
    owned = {name: t.table(name) for name in ("shop_orders", "shipping_addresses", "product_reviews", "cart_items")}
    merged: list[DataFrame] = []
    replace_load(spark, state_dir(spark, "merged_customers", root),
                 lambda path: merged.append(customers.merge_duplicate_shoppers(t.shoppers, owned, path)))
    return merged[0]
