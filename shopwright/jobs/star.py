"""Runnable star-schema jobs: dimensions, the sales fact, their build and the
questions answered from them.

``build_star_schema`` stores the star below the shared checkpoint folder, where
``current_star`` finds it. Questions over the star compute it in the same plan
instead: every dimension's surrogate keys are checkpointed once while it is
built, so the fact and the question read the same keys without storing the
whole star first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.plans import marts, star
from shopwright.plans.history import SnapshotHistory
from shopwright.session import run_dir, state_dir
from shopwright.sources.sinks import current_load, latest_version, replace_load, write_version
from shopwright.sources.tables import SourceTables, spread

STAR_TABLES = ("dim_date", "dim_customer_scd1", "dim_product_scd2", "dim_geography_scd2", "fact_sales")


def _product_rows(t: SourceTables) -> DataFrame:
    return star.product_snapshots(t.product_snapshots, t.products, t.categories)


def _address_rows(t: SourceTables) -> DataFrame:
    return star.address_snapshots(t.address_snapshots, t.shipping_addresses, t.city_provinces)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_date(SourceTables(spark, root).shop_orders)


def dim_customer_scd1(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_customer_scd1(SourceTables(spark, root).shoppers)


def dim_product_scd2(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_product_scd2(_product_rows(SourceTables(spark, root)))


def dim_geography_scd2(spark: SparkSession, root: str) -> DataFrame:
    return star.dim_geography_scd2(_address_rows(SourceTables(spark, root)))


@dataclass(frozen=True)
class StoredStar:
    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return latest_version(self.spark, f"{self.root}/{name}")


def store_star(spark: SparkSession, root: str, out: str) -> StoredStar:
    """Build the star from the source tables in ``root`` and store it below ``out``.

    Dimensions are written first, each to a new version directory, and
    checked for overlapping history; the fact is then resolved against the
    stored dimensions, so every fact key names a stored row or the Unknown row.
    """
    t = SourceTables(spark, root)
    stored = StoredStar(spark, out.rstrip("/"))
    write_version(star.dim_date(t.shop_orders), f"{stored.root}/dim_date")
    write_version(star.dim_customer_scd1(t.shoppers), f"{stored.root}/dim_customer_scd1")
    write_version(star.dim_product_scd2(_product_rows(t)), f"{stored.root}/dim_product_scd2")
    write_version(star.dim_geography_scd2(_address_rows(t)), f"{stored.root}/dim_geography_scd2")
    checks = integrity_of(stored).where(
        (F.col("overlapping_keys") > 0) | (F.col("keys_without_one_current") > 0) | (F.col("misordered") > 0)
    ).collect()
    if checks:
        raise ValueError(f"history dimensions are inconsistent: {checks}")
    fact = star.fact_sales(
        t.order_lines, t.shop_orders, stored.table("dim_customer_scd1"), stored.table("dim_product_scd2"),
        stored.table("dim_geography_scd2"),
    )
    write_version(fact, f"{stored.root}/fact_sales")
    return stored


def integrity_of(stored: StoredStar) -> DataFrame:
    return star.scd2_integrity(
        stored.table("dim_product_scd2"), "dim_product_scd2", "original_product_id", "product_key"
    ).unionByName(
        star.scd2_integrity(
            stored.table("dim_geography_scd2"), "dim_geography_scd2", "original_address_id", "geography_key"
        )
    )


def current_star(spark: SparkSession, root: str) -> StoredStar | None:
    """The star that :func:`build_star_schema` last stored for the tables in ``root``."""
    path = current_load(spark, state_dir(spark, "star", root))
    return None if path is None else StoredStar(spark, path)


@dataclass(frozen=True)
class ComputedStar:
    """The star's tables as DataFrames whose surrogate keys are checkpointed."""

    tables: dict

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


def _computed(spark: SparkSession, root: str) -> ComputedStar:
    t = SourceTables(spark, root)
    dims = {
        "dim_date": star.dim_date(t.shop_orders),
        "dim_customer_scd1": star.dim_customer_scd1(t.shoppers),
        "dim_product_scd2": star.dim_product_scd2(_product_rows(t)),
        "dim_geography_scd2": star.dim_geography_scd2(_address_rows(t)),
    }
    dims["fact_sales"] = star.fact_sales(
        t.order_lines, t.shop_orders, dims["dim_customer_scd1"], dims["dim_product_scd2"],
        dims["dim_geography_scd2"],
    )
    return ComputedStar(dims)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the star in place of the last one; one row per stored table with its row count."""
    stored = StoredStar(spark, replace_load(spark, state_dir(spark, "star", root), lambda path: store_star(spark, root, path)))
    counts = [
        stored.table(name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("star_table"), "row_count"
        )
        for name in STAR_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return _computed(spark, root).table("fact_sales")


def point_in_time_product_price(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return star.point_in_time_product_price(
        t.order_lines, t.shop_orders, star.dim_product_scd2(_product_rows(t))
    )


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Build the product history in two runs split at 2023-01-01; keys issued by the
    first run never change and the second run numbers its new versions after them."""
    rows = _product_rows(SourceTables(spark, root))
    cut = F.lit("2023-01-01").cast("date")
    out = run_dir(spark, "assign_surrogate_keys")
    first = star.dim_product_scd2(rows.where(F.col("snapshot_date") < cut))
    path = write_version(first, f"{out}/dim_product_scd2")
    second = star.dim_product_scd2(rows.where(F.col("snapshot_date") >= cut), spark.read.parquet(path))
    return second.select("original_product_id", "start_date", "product_key")


def resume_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Apply the catalog snapshots that no earlier run has applied, date by date, then return the dimension."""
    history = SnapshotHistory(spark, state_dir(spark, "snapshot_history", root))
    return history.run(_product_rows(SourceTables(spark, root)))


def scd2_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return star.scd2_integrity(
        star.dim_product_scd2(_product_rows(t)), "dim_product_scd2", "original_product_id", "product_key"
    ).unionByName(
        star.scd2_integrity(
            star.dim_geography_scd2(_address_rows(t)), "dim_geography_scd2", "original_address_id",
            "geography_key",
        )
    )


def revenue_time_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return star.revenue_time_rollup(star.dated_sales(t.order_lines, t.shop_orders), star.dim_date(t.shop_orders))


def orders_by_geography(spark: SparkSession, root: str) -> DataFrame:
    s = _computed(spark, root)
    return star.orders_by_geography(s.table("fact_sales"), s.table("dim_geography_scd2"))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    s = _computed(spark, root)
    return star.revenue_concentration(s.table("fact_sales"), s.table("dim_geography_scd2"))


def units_by_price_version(spark: SparkSession, root: str) -> DataFrame:
    s = _computed(spark, root)
    return star.units_by_price_version(s.table("fact_sales"), s.table("dim_product_scd2"))


def reconcile_mart_and_star(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    return star.reconcile_mart_and_star(
        marts.sales_from_sources(t.shop_orders, t.order_lines), star.dated_sales(t.order_lines, t.shop_orders)
    )


def product_price_drift(spark: SparkSession, root: str) -> DataFrame:
    t = SourceTables(spark, root)
    priced = star.point_in_time_product_price(spread(t.order_lines, "order_id"), t.shop_orders, star.dim_product_scd2(_product_rows(t)))
    return star.product_price_drift(priced, t.order_lines)
