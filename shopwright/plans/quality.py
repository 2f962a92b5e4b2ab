"""Data-quality repair: orphan lines, address provinces and order totals.

The gazetteer of cities is a fixed lookup table; Spark broadcasts it by its
measured size, so checking or repairing billions of addresses is a map-only
join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import line_amount, money_sum

def _true_provinces(gazetteer: DataFrame) -> DataFrame:
    return gazetteer.select("city", F.col("province").alias("true_province"))


def geography_audit(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Label each address ``ok``, ``wrong`` or ``unmapped`` against the gazetteer (byte equality)."""
    joined = addresses.select("address_id", "city", "province").join(
        _true_provinces(gazetteer), "city", "left"
    )
    label = (
        F.when(F.col("true_province").isNull(), "unmapped")
        .when(F.col("province") == F.col("true_province"), "ok")
        .otherwise("wrong")
    )
    return joined.select("address_id", "city", "province", "true_province", label.alias("label"))


def repair_provinces(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Replace ``province`` with the gazetteer's when the city matches; keep it otherwise."""
    return (
        rows.join(_true_provinces(gazetteer), "city", "left")
        .withColumn("province", F.coalesce("true_province", "province"))
        .drop("true_province")
    )


def repair_geography(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Addresses with repaired provinces; ``state`` follows the province, department and
    district are cleared. Every row and id is kept."""
    fixed = repair_provinces(addresses, gazetteer)
    return fixed.select(
        "address_id", "user_id", "street", "city",
        F.lit(None).cast("string").alias("department"),
        "province",
        F.lit(None).cast("string").alias("district"),
        F.col("province").alias("state"),
        "postal_code", "country",
    )


def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's declared total beside the sum of its lines' quantity × unit price."""
    sums = (
        lines.where(F.col("unit_price").isNotNull())
        .groupBy("order_id")
        .agg(money_sum(line_amount("quantity", "unit_price")).alias("recomputed_total"))
    )
    return orders.select("order_id", F.col("total").alias("declared_total")).join(sums, "order_id", "left")


def drop_orphan_lines(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose order and product both exist; semi joins never add or remove repeats."""
    return lines.join(orders.select("order_id"), "order_id", "left_semi").join(
        products.select("product_id"), "product_id", "left_semi"
    ).select(*lines.columns)


@dataclass(frozen=True)
class CleanResult:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"


def clean_sources(
    spark: SparkSession,
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    addresses: DataFrame,
    gazetteer: DataFrame,
    root: str,
) -> DataFrame:
    """Write cleaned order lines, repaired addresses and orders with recomputed totals.

    Order totals are computed over the cleaned lines as written, so the
    de-duplication and orphan joins are not evaluated twice. Returns rows in
    and out per table.
    """
    out = CleanResult(root.rstrip("/"))
    drop_orphan_lines(lines.dropDuplicates(), orders, products).write.mode("overwrite").parquet(
        out.path("order_lines")
    )
    repair_geography(addresses, gazetteer).write.mode("overwrite").parquet(out.path("shipping_addresses"))
    cleaned_lines = spark.read.parquet(out.path("order_lines"))
    totals = recompute_order_totals(orders, cleaned_lines).select("order_id", "recomputed_total")
    orders.join(totals, "order_id", "left").select(*orders.columns, "recomputed_total").write.mode(
        "overwrite"
    ).parquet(out.path("shop_orders"))
    counts = []
    for name, given in (("order_lines", lines), ("shipping_addresses", addresses), ("shop_orders", orders)):
        both = given.select(F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
            spark.read.parquet(out.path(name)).select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
        )
        # one aggregation over both sides: no join between the two counts
        counts.append(
            both.agg(F.sum("_in").alias("rows_in"), F.sum("_out").alias("rows_out")).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
                F.coalesce("rows_out", F.lit(0)).cast("bigint").alias("rows_out"),
            )
        )
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


GEOGRAPHY_AUDIT_SQL = """
SELECT a.address_id, a.city, a.province, g.province AS true_province,
       CASE WHEN g.province IS NULL THEN 'unmapped' WHEN a.province = g.province THEN 'ok' ELSE 'wrong' END
         AS label
FROM shipping_addresses a LEFT JOIN city_provinces g ON a.city = g.city
"""

REPAIR_GEOGRAPHY_SQL = """
SELECT a.address_id, a.user_id, a.street, a.city, CAST(NULL AS VARCHAR) AS department,
       COALESCE(g.province, a.province) AS province, CAST(NULL AS VARCHAR) AS district,
       COALESCE(g.province, a.province) AS state, a.postal_code, a.country
FROM shipping_addresses a LEFT JOIN city_provinces g ON a.city = g.city
"""

RECOMPUTE_ORDER_TOTALS_SQL = """
WITH l AS (
  SELECT order_id, CAST(SUM(CAST(quantity * unit_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS recomputed_total
  FROM order_lines WHERE unit_price IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.total AS declared_total, l.recomputed_total
FROM shop_orders o LEFT JOIN l ON o.order_id = l.order_id
"""

DROP_ORPHAN_LINES_SQL = """
SELECT * FROM order_lines
WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)
"""

CLEAN_SOURCES_SQL = """
SELECT 'order_lines' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM order_lines) AS rows_in,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_lines)
        WHERE order_id IN (SELECT order_id FROM shop_orders)
          AND product_id IN (SELECT product_id FROM products)) AS rows_out
UNION ALL
SELECT 'shipping_addresses', (SELECT CAST(COUNT(*) AS BIGINT) FROM shipping_addresses),
       (SELECT CAST(COUNT(*) AS BIGINT) FROM shipping_addresses)
UNION ALL
SELECT 'shop_orders', (SELECT CAST(COUNT(*) AS BIGINT) FROM shop_orders),
       (SELECT CAST(COUNT(*) AS BIGINT) FROM shop_orders)
"""

DENSE_LINE_NUMBERS_SQL = """
SELECT line_id, order_id, CAST(ROW_NUMBER() OVER (ORDER BY order_id, line_id) AS BIGINT) AS new_id
FROM (SELECT DISTINCT * FROM order_lines)
"""


# The six order statuses of the shop, in their canonical spelling.
ORDER_STATUSES = ["Entregado", "Enviado", "Pendiente", "Procesando", "Cancelado", "Devuelto"]


def order_status_normalization(orders: DataFrame) -> DataFrame:
    """Each stored status spelling, the canonical status it means, and its orders.

    A spelling maps to a canonical status when they are equal after trimming
    spaces and lower-casing; other spellings map to null, as does a null status.
    """
    spark = orders.sparkSession
    canonical = spark.createDataFrame([(s,) for s in ORDER_STATUSES], "status string").select(
        F.lower("status").alias("_key"), "status"
    )
    spellings = orders.groupBy(F.col("status").alias("raw_status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders")
    )
    return spellings.join(
        canonical, F.lower(F.trim(spellings["raw_status"])) == canonical["_key"], "left"
    ).select("raw_status", "status", "orders")


def address_repair_impact(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per repaired province: addresses, how many the repair changes, and their share.

    A null stored province that the gazetteer fills counts as changed; an
    unmapped city is never changed.
    """
    audited = geography_audit(addresses, gazetteer).withColumn(
        "repaired", F.coalesce("true_province", "province")
    )
    changed = F.col("true_province").isNotNull() & ~F.col("province").eqNullSafe(F.col("true_province"))
    return audited.groupBy(F.col("repaired").alias("province")).agg(
        F.count(F.lit(1)).cast("bigint").alias("addresses"),
        F.count(F.when(changed, 1)).cast("bigint").alias("changed"),
        F.count(F.when(F.col("label") == "unmapped", 1)).cast("bigint").alias("unmapped"),
    ).withColumn("changed_share", (F.col("changed") / F.col("addresses")).cast("double"))


ORDER_STATUS_NORMALIZATION_SQL = f"""
WITH c(status) AS (VALUES {", ".join(f"('{s}')" for s in ORDER_STATUSES)})
SELECT s.status AS raw_status, c.status, CAST(COUNT(*) AS BIGINT) AS orders
FROM shop_orders s LEFT JOIN c ON lower(trim(s.status, ' ')) = lower(c.status)
GROUP BY s.status, c.status
"""

ADDRESS_REPAIR_IMPACT_SQL = """
WITH a AS (
  SELECT COALESCE(g.province, s.province) AS province, g.province AS true_province, s.province AS stored
  FROM shipping_addresses s LEFT JOIN city_provinces g ON s.city = g.city)
SELECT province, CAST(COUNT(*) AS BIGINT) AS addresses,
       CAST(COUNT(*) FILTER (WHERE true_province IS NOT NULL AND stored IS DISTINCT FROM true_province) AS BIGINT)
         AS changed,
       CAST(COUNT(*) FILTER (WHERE true_province IS NULL) AS BIGINT) AS unmapped,
       CAST(COUNT(*) FILTER (WHERE true_province IS NOT NULL AND stored IS DISTINCT FROM true_province) AS DOUBLE)
         / COUNT(*) AS changed_share
FROM a GROUP BY province
"""


ENFORCE_UNIQUE_USERS_SQL = """
WITH RECURSIVE s AS (
  SELECT user_id, lower(rtrim(dni, ' ')) AS d, lower(rtrim(email, ' ')) AS e,
         ROW_NUMBER() OVER (ORDER BY user_id) AS rn
  FROM shoppers),
r(rn, user_id, dni_clash, email_clash, dnis, emails) AS (
  SELECT rn, user_id, false, false, [d], [e] FROM s WHERE rn = 1
  UNION ALL
  SELECT s.rn, s.user_id,
         COALESCE(list_contains(r.dnis, s.d), false), COALESCE(list_contains(r.emails, s.e), false),
         CASE WHEN COALESCE(list_contains(r.dnis, s.d), false) OR COALESCE(list_contains(r.emails, s.e), false)
              THEN r.dnis ELSE list_append(r.dnis, s.d) END,
         CASE WHEN COALESCE(list_contains(r.dnis, s.d), false) OR COALESCE(list_contains(r.emails, s.e), false)
              THEN r.emails ELSE list_append(r.emails, s.e) END
  FROM r JOIN s ON s.rn = r.rn + 1)
SELECT user_id, NOT (dni_clash OR email_clash) AS accepted,
       CASE WHEN dni_clash AND email_clash THEN 'dni,email' WHEN dni_clash THEN 'dni'
            WHEN email_clash THEN 'email' END AS clash
FROM r
"""
