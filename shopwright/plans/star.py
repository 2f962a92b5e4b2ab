"""The star schema: date, customer, product and geography dimensions and the
line-grain sales fact, with history kept as of each order date.

Every dimension has an Unknown member with key -1 so that every fact key
resolves. Keys of history dimensions are dense, assigned in (natural key,
start date) order; customer keys in user id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import (
    HISTORY_START, UNKNOWN, UNKNOWN_KEY, date_key, line_amount, month_name, money_sum, month_start,
    weekday_name,
)
from shopwright.operators.scd import literal_row, point_in_time, scd1_apply, scd2_merge
from shopwright.plans.quality import repair_provinces
from shopwright.sources.tables import spread

# The current catalog and address tables act as one last snapshot on this date.
CURRENT_SNAPSHOT_DATE = "2025-01-01"

PRODUCT_TRACKED = ("product_name", "product_description", "category_name", "price")
GEOGRAPHY_TRACKED = ("full_address", "city", "province", "country", "postal_code")

DIM_PRODUCT_COLUMNS = (
    "product_key", "original_product_id", "product_name", "product_description", "category_name", "price",
    "is_current", "start_date", "end_date",
)
DIM_GEOGRAPHY_COLUMNS = (
    "geography_key", "original_address_id", "original_user_id", "full_address", "city", "province", "country",
    "postal_code", "is_current", "start_date", "end_date",
)

UNKNOWN_CUSTOMER = {
    "customer_key": UNKNOWN_KEY, "original_user_id": UNKNOWN_KEY, "full_name": UNKNOWN, "email": UNKNOWN,
    "dni": UNKNOWN, "registration_date": None,
}
UNKNOWN_PRODUCT = {
    "product_key": UNKNOWN_KEY, "original_product_id": UNKNOWN_KEY, "product_name": UNKNOWN,
    "product_description": None, "category_name": UNKNOWN, "price": "0.00", "is_current": True,
    "start_date": HISTORY_START, "end_date": None,
}
UNKNOWN_GEOGRAPHY = {
    "geography_key": UNKNOWN_KEY, "original_address_id": UNKNOWN_KEY, "original_user_id": UNKNOWN_KEY,
    "full_address": UNKNOWN, "city": UNKNOWN, "province": UNKNOWN, "country": UNKNOWN, "postal_code": None,
    "is_current": True, "start_date": HISTORY_START, "end_date": None,
}


def dim_date(orders: DataFrame, locale: str = "en") -> DataFrame:
    """One row per day from the first to the last order date, both included.

    Month and weekday names are full names in ``locale`` ('en' or 'es').
    """
    bounds = orders.where(F.col("ordered_at").isNotNull()).agg(
        F.min(F.col("ordered_at").cast("date")).alias("lo"), F.max(F.col("ordered_at").cast("date")).alias("hi")
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").cast("int").alias("year"),
        F.quarter("full_date").cast("int").alias("quarter"),
        F.month("full_date").cast("int").alias("month"),
        month_name("full_date", locale).alias("month_name"),
        F.dayofmonth("full_date").cast("int").alias("day"),
        weekday_name("full_date", locale).alias("day_of_week_name"),
    )


def customer_snapshot(shoppers: DataFrame) -> DataFrame:
    full_name = F.when(F.col("last_name").isNull(), F.col("first_name")).otherwise(
        F.concat_ws(" ", "first_name", "last_name")
    )
    return shoppers.select(
        F.col("user_id").alias("original_user_id"),
        full_name.alias("full_name"),
        "email", "dni",
        F.col("registered_at").cast("date").alias("registration_date"),
    )


def dim_customer_scd1(shoppers: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Type 1 customer dimension: apply ``shoppers`` as a snapshot to ``dim`` (empty by default)."""
    return scd1_apply(dim, customer_snapshot(shoppers), "original_user_id", "customer_key", UNKNOWN_CUSTOMER)


def product_snapshots(snapshots: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Dated catalog rows with category names, the current catalog dated last."""
    current = products.select(
        "product_id", F.lit(CURRENT_SNAPSHOT_DATE).cast("date").alias("snapshot_date"),
        "name", "description", "price", "stock", "category_id",
    )
    rows = snapshots.select(*current.columns).unionByName(current)
    names = categories.select("category_id", F.col("name").alias("_category"))
    return rows.join(names, "category_id", "left").select(
        F.col("product_id").alias("original_product_id"),
        "snapshot_date",
        F.col("name").alias("product_name"),
        F.col("description").alias("product_description"),
        F.coalesce("_category", F.lit(UNKNOWN)).alias("category_name"),
        "price",
    )


def with_unknown(versions: DataFrame, unknown: dict, columns) -> DataFrame:
    shaped = versions.select(*columns)
    return shaped.unionByName(literal_row(shaped, unknown))


def dim_product_scd2(
    snapshot_rows: DataFrame, dim: DataFrame | None = None, next_key: int | None = None
) -> DataFrame:
    """Type 2 product history from dated catalog rows (see :func:`product_snapshots`).

    ``next_key``, when the caller knows it, saves reading the highest key issued.
    """
    versions = scd2_merge(
        dim, snapshot_rows, "original_product_id", PRODUCT_TRACKED, "product_key", next_key=next_key
    )
    return with_unknown(versions, UNKNOWN_PRODUCT, DIM_PRODUCT_COLUMNS)


def address_snapshots(snapshots: DataFrame, addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Dated, repaired address rows, the current address table dated last."""
    cols = ["address_id", "snapshot_date", "user_id", "street", "city", "province", "postal_code", "country"]
    current = addresses.select(
        "address_id", F.lit(CURRENT_SNAPSHOT_DATE).cast("date").alias("snapshot_date"),
        *cols[2:],
    )
    rows = repair_provinces(snapshots.select(*cols).unionByName(current), gazetteer)
    return rows.select(
        F.col("address_id").alias("original_address_id"),
        "snapshot_date",
        F.col("user_id").alias("original_user_id"),
        F.col("street").alias("full_address"),
        "city",
        F.coalesce("province", F.lit(UNKNOWN)).alias("province"),
        "country", "postal_code",
    )


def dim_geography_scd2(snapshot_rows: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Type 2 address history; the user of the opening snapshot is carried on each version."""
    versions = scd2_merge(
        dim, snapshot_rows, "original_address_id", GEOGRAPHY_TRACKED, "geography_key",
        carried=("original_user_id",),
    )
    return with_unknown(versions, UNKNOWN_GEOGRAPHY, DIM_GEOGRAPHY_COLUMNS)


def sold_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines of existing orders, with the order's date and user."""
    return lines.join(
        orders.select("order_id", "user_id", F.col("ordered_at").cast("date").alias("order_date")),
        "order_id",
        "inner",
    )


def point_in_time_product_price(lines: DataFrame, orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Each sold line with the product version, and so the list price, valid on its order date."""
    sold = sold_lines(lines, orders).select("line_id", "order_id", "product_id", "order_date")
    joined = point_in_time(
        sold, dim_product, "product_id", "original_product_id", "order_date",
        [F.col("_v.product_key"), F.col("_v.start_date").alias("version_start"),
         F.col("_v.price").alias("version_price")],
    )
    return joined.select(
        "line_id", "order_id", "product_id", "order_date",
        F.coalesce("product_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("product_key"),
        "version_start", "version_price",
    )


def spread_heavy_users(orders: DataFrame, share: float = 0.01, parts: int = 32) -> tuple[DataFrame, DataFrame]:
    """Orders with a ``part``, and the parts that each heavy user's orders are in.

    A user with more than ``share`` of all orders is heavy, so there are fewer than
    1 / ``share`` of them, and their list can be broadcast at any scale. Orders without a
    user are spread likewise, as they would otherwise meet in one task.
    """
    least = orders.count() * share
    heavy = orders.where(F.col("user_id").isNotNull()).groupBy("user_id").count().where(F.col("count") > least).select(
        "user_id", F.lit(True).alias("heavy"))
    spread = orders.join(F.broadcast(heavy), "user_id", "left").withColumn(
        "part", F.when(F.col("heavy") | F.col("user_id").isNull(), F.pmod(F.xxhash64("order_id"), F.lit(parts))).otherwise(0)).drop("heavy")
    return spread, heavy.select("user_id", F.expr(f"explode(sequence(1L, {parts - 1}L))").alias("part"))


def order_keys(orders: DataFrame, dim_customer: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Per order: date, customer and geography keys as of the order date.

    Resolved once per order rather than per line. The geography is the
    user's address version valid on the order date with the latest start,
    then the highest address id. Each user's customer key and address versions, a
    handful, are gathered in one row first, so orders meet them in a single join that
    adds no rows; the orders of a heavy user are spread over several tasks.
    """
    customers = dim_customer.where(F.col("customer_key") != UNKNOWN_KEY).select(F.col("original_user_id").alias("user_id"), "customer_key")
    addresses = dim_geography.where(F.col("original_user_id") != UNKNOWN_KEY).groupBy(F.col("original_user_id").alias("user_id")).agg(
        F.collect_list(F.struct("start_date", "original_address_id", "geography_key", "end_date")).alias("versions"))
    users = customers.join(addresses, "user_id", "full")
    base, copies = spread_heavy_users(orders.select("order_id", "user_id", F.col("ordered_at").cast("date").alias("order_date")))
    placed = users.withColumn("part", F.lit(0).cast("bigint")).unionByName(users.join(F.broadcast(copies), "user_id"))
    valid = F.filter("versions", lambda v: (v["start_date"] <= F.col("order_date")) & (v["end_date"].isNull() | (F.col("order_date") < v["end_date"])))
    picked = base.join(placed, ["user_id", "part"], "left").groupBy("order_id", "order_date", "customer_key").agg(
        F.max(F.array_max(valid))["geography_key"].alias("geography_key"))
    return picked.select(
        "order_id",
        F.coalesce(date_key("order_date"), F.lit(UNKNOWN_KEY)).cast("int").alias("date_key"),
        F.coalesce("customer_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("customer_key"),
        F.coalesce("geography_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("geography_key"),
        "order_date",
    )


def fact_sales(
    lines: DataFrame, orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
    dim_geography: DataFrame,
) -> DataFrame:
    """Line-grain sales fact with every key resolved as of the order date."""
    unique_lines = (
        lines.where(F.col("unit_price").isNotNull())
        .dropDuplicates(["line_id"])
        .select("line_id", "order_id", "product_id", "quantity", "unit_price")
    )
    keyed = unique_lines.join(order_keys(orders, dim_customer, dim_geography), "order_id", "inner")
    resolved = point_in_time(
        keyed, dim_product, "product_id", "original_product_id", "order_date", [F.col("_v.product_key")]
    )
    return resolved.select(
        F.col("line_id").alias("order_detail_id"),
        "date_key", "customer_key",
        F.coalesce("product_key", F.lit(UNKNOWN_KEY)).cast("bigint").alias("product_key"),
        "geography_key", "order_id",
        F.col("quantity").alias("quantity_sold"),
        F.col("unit_price").alias("price_per_unit"),
        line_amount("quantity", "unit_price").alias("total_amount"),
        F.lit(0).cast("decimal(18,2)").alias("discount_amount"),
    )


def dated_sales(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """The fact's date key and amount alone, for questions that need no other dimension."""
    sold = lines.where(F.col("unit_price").isNotNull()).dropDuplicates(["line_id"]).select("order_id", "quantity", "unit_price")
    dates = orders.select("order_id", F.coalesce(date_key(F.col("ordered_at").cast("date")), F.lit(UNKNOWN_KEY)).cast("int").alias("date_key"))
    return sold.join(dates, "order_id").select("date_key", line_amount("quantity", "unit_price").alias("total_amount"))


def scd2_integrity(dim: DataFrame, name: str, natural_key: str, key: str) -> DataFrame:
    """Versions, natural keys, overlapping keys, keys without exactly one current version,
    and misordered periods of a history dimension (Unknown row excluded).

    Overlaps are found without comparing pairs: versions are sorted by start
    per key, and a version overlaps an earlier one iff it starts before the
    latest end seen so far (an open end counts as infinite).
    """
    versions = dim.where(F.col(key) != UNKNOWN_KEY)
    w = Window.partitionBy(natural_key).orderBy("start_date", "end_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    far = F.lit("9999-12-31").cast("date")
    flagged = versions.select(
        natural_key, "is_current",
        (F.col("start_date") < F.max(F.coalesce("end_date", far)).over(w)).alias("_overlap"),
        (F.col("end_date").isNotNull() & (F.col("end_date") <= F.col("start_date"))).alias("_misordered"),
    )
    per_key = flagged.groupBy(natural_key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.max(F.coalesce(F.col("_overlap"), F.lit(False)).cast("int")).alias("_overlap"),
        F.count(F.when(F.col("is_current"), 1)).alias("_current"),
        F.count(F.when(F.col("_misordered"), 1)).alias("_misordered"),
    )
    return per_key.agg(
        F.sum("_versions").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("natural_keys"),
        F.sum("_overlap").cast("bigint").alias("overlapping_keys"),
        F.count(F.when(F.col("_current") != 1, 1)).cast("bigint").alias("keys_without_one_current"),
        F.sum("_misordered").cast("bigint").alias("misordered"),
    ).select(F.lit(name).alias("dimension"), "*").na.fill(0, [
        "versions", "overlapping_keys", "misordered",
    ])


def revenue_time_rollup(fact: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Revenue at day, month, quarter and year level, with a grand total.

    The fact is summed per date key before the join, so the rollup runs over
    one row per day.
    """
    daily = (
        fact.where(F.col("date_key") != UNKNOWN_KEY)
        .groupBy("date_key")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    dated = daily.join(dim_date_df.select("date_key", "year", "quarter", "month", "day"), "date_key")
    rolled = dated.rollup("year", "quarter", "month", "day").agg(
        money_sum("revenue").alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = (
        F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month").when(F.col("_gid") == 3, "quarter")
        .when(F.col("_gid") == 7, "year").otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "day", "revenue")


def orders_by_geography(fact: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Distinct orders per (province, city), per province, and in total.

    An order has one geography key, so counts per key add up at every level.
    """
    per_key = fact.select("order_id", "geography_key").distinct().groupBy("geography_key").agg(F.count(F.lit(1)).alias("orders"))
    located = per_key.join(dim_geography.select("geography_key", "province", "city"), "geography_key")
    rolled = located.rollup("province", "city").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("order_count"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "city").when(F.col("_gid") == 1, "province").otherwise("total")
    return rolled.select(level.alias("level"), "province", "city", "order_count")


def revenue_concentration(fact: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Revenue per province with its share and cumulative share, largest first; without shares if the total is 0.

    The fact is summed per geography key before the join; the ranking window
    then runs over one row per province.
    """
    per_key = fact.groupBy("geography_key").agg(F.sum("total_amount").alias("revenue"))
    per_province = (
        per_key.join(dim_geography.select("geography_key", "province"), "geography_key")
        .groupBy("province")
        .agg(money_sum("revenue").alias("revenue"))
    )
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("province").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # exact decimal totals, one division each: the shares do not depend on summation order
    total = F.sum("revenue").over(Window.partitionBy(F.lit(1))).cast("double")
    return per_province.select(
        "province", "revenue",
        F.try_divide(F.col("revenue").cast("double"), total).alias("share"),
        F.try_divide(F.sum("revenue").over(running).cast("double"), total).alias("cumulative_share"),
        F.row_number().over(order).cast("int").alias("position"),
    )


def units_by_price_version(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units sold and fact rows per product and historical list price."""
    per_key = (
        fact.where(F.col("product_key") != UNKNOWN_KEY)
        .groupBy("product_key")
        .agg(F.sum("quantity_sold").alias("units"), F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_key.join(dim_product.select("product_key", "original_product_id", F.col("price").alias("list_price")),
                     "product_key")
        .groupBy("original_product_id", "list_price")
        .agg(F.sum("units").cast("bigint").alias("units_sold"), F.sum("lines").cast("bigint").alias("line_count"))
    )


def reconcile_mart_and_star(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Monthly revenue of the sales mart beside the fact's, and their difference."""
    mart = (
        sales.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month_start"))
        .agg(money_sum("total_amount").alias("mart_revenue"))
    )
    fact_dates = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    star = (
        fact.where(F.col("date_key") != UNKNOWN_KEY)
        .groupBy(F.trunc(fact_dates, "month").alias("month_start"))
        .agg(money_sum("total_amount").alias("fact_revenue"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    return mart.join(star, "month_start", "full").select(
        "month_start",
        F.coalesce("mart_revenue", zero).alias("mart_revenue"),
        F.coalesce("fact_revenue", zero).alias("fact_revenue"),
        (F.coalesce("mart_revenue", zero) - F.coalesce("fact_revenue", zero)).cast("decimal(38,2)").alias(
            "difference"
        ),
    )


DIM_DATE_SQL = """
WITH b AS (SELECT MIN(CAST(ordered_at AS DATE)) AS lo, MAX(CAST(ordered_at AS DATE)) AS hi
           FROM shop_orders WHERE ordered_at IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS full_date FROM b)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key,
       full_date, CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter,
       CAST(month(full_date) AS INTEGER) AS month, strftime(full_date, '%B') AS month_name,
       CAST(day(full_date) AS INTEGER) AS day, strftime(full_date, '%A') AS day_of_week_name
FROM d
"""

DIM_CUSTOMER_SCD1_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY user_id) AS BIGINT) AS customer_key, user_id AS original_user_id,
       CASE WHEN last_name IS NULL THEN first_name ELSE first_name || ' ' || last_name END AS full_name,
       email, dni, CAST(registered_at AS DATE) AS registration_date
FROM shoppers
UNION ALL
SELECT -1, -1, 'Unknown', 'Unknown', 'Unknown', NULL
"""

def _product_versions_sql(where: str = "TRUE", current: str = "TRUE") -> str:
    """Product history in SQL from the snapshots matching ``where`` (and the
    current catalog when ``current`` holds), keys in (product, start) order."""
    return f"""
WITH r AS (
  SELECT DISTINCT product_id, snapshot_date, name, description, price, category_id FROM product_snapshots
  WHERE {where}
  UNION
  SELECT product_id, DATE '2025-01-01', name, description, price, category_id FROM products WHERE {current}),
n AS (
  SELECT r.product_id AS original_product_id, r.snapshot_date, r.name AS product_name,
         r.description AS product_description, COALESCE(c.name, 'Unknown') AS category_name, r.price
  FROM r LEFT JOIN categories c ON r.category_id = c.category_id),
w AS (
  SELECT *, ROW_NUMBER() OVER w1 AS rn, LAG(product_name) OVER w1 AS p1, LAG(product_description) OVER w1 AS p2,
         LAG(category_name) OVER w1 AS p3, LAG(price) OVER w1 AS p4
  FROM n WINDOW w1 AS (PARTITION BY original_product_id ORDER BY snapshot_date)),
ch AS (
  SELECT * FROM w WHERE rn = 1 OR product_name IS DISTINCT FROM p1 OR product_description IS DISTINCT FROM p2
         OR category_name IS DISTINCT FROM p3 OR price IS DISTINCT FROM p4),
v AS (
  SELECT original_product_id, product_name, product_description, category_name, price,
         CASE WHEN rn = 1 THEN DATE '1900-01-01' ELSE snapshot_date END AS start_date,
         LEAD(snapshot_date) OVER (PARTITION BY original_product_id ORDER BY snapshot_date) AS end_date
  FROM ch)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY original_product_id, start_date) AS BIGINT) AS product_key,
       original_product_id, product_name, product_description, category_name, price,
       end_date IS NULL AS is_current, start_date, end_date
FROM v
UNION ALL
SELECT -1, -1, 'Unknown', NULL, 'Unknown', CAST(0 AS DECIMAL(10,2)), true, DATE '1900-01-01', NULL
"""


_PRODUCT_VERSIONS_SQL = _product_versions_sql()

_GEOGRAPHY_VERSIONS_SQL = """
WITH r AS (
  SELECT DISTINCT address_id, snapshot_date, user_id, street, city, province, postal_code, country
  FROM address_snapshots
  UNION
  SELECT address_id, DATE '2025-01-01', user_id, street, city, province, postal_code, country
  FROM shipping_addresses),
n AS (
  SELECT r.address_id AS original_address_id, r.snapshot_date, r.user_id AS original_user_id,
         r.street AS full_address, r.city, COALESCE(g.province, r.province, 'Unknown') AS province,
         r.country, r.postal_code
  FROM r LEFT JOIN city_provinces g ON r.city = g.city),
w AS (
  SELECT *, ROW_NUMBER() OVER w1 AS rn, LAG(full_address) OVER w1 AS p1, LAG(city) OVER w1 AS p2,
         LAG(province) OVER w1 AS p3, LAG(country) OVER w1 AS p4, LAG(postal_code) OVER w1 AS p5
  FROM n WINDOW w1 AS (PARTITION BY original_address_id ORDER BY snapshot_date)),
ch AS (
  SELECT * FROM w WHERE rn = 1 OR full_address IS DISTINCT FROM p1 OR city IS DISTINCT FROM p2
         OR province IS DISTINCT FROM p3 OR country IS DISTINCT FROM p4 OR postal_code IS DISTINCT FROM p5),
v AS (
  SELECT original_address_id, original_user_id, full_address, city, province, country, postal_code,
         CASE WHEN rn = 1 THEN DATE '1900-01-01' ELSE snapshot_date END AS start_date,
         LEAD(snapshot_date) OVER (PARTITION BY original_address_id ORDER BY snapshot_date) AS end_date
  FROM ch)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY original_address_id, start_date) AS BIGINT) AS geography_key,
       original_address_id, original_user_id, full_address, city, province, country, postal_code,
       end_date IS NULL AS is_current, start_date, end_date
FROM v
UNION ALL
SELECT -1, -1, -1, 'Unknown', 'Unknown', 'Unknown', 'Unknown', NULL, true, DATE '1900-01-01', NULL
"""

DIM_PRODUCT_SCD2_SQL = _PRODUCT_VERSIONS_SQL
DIM_GEOGRAPHY_SCD2_SQL = _GEOGRAPHY_VERSIONS_SQL

POINT_IN_TIME_PRODUCT_PRICE_SQL = f"""
WITH dp AS ({_PRODUCT_VERSIONS_SQL}),
s AS (SELECT l.line_id, l.order_id, l.product_id, CAST(o.ordered_at AS DATE) AS order_date
      FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id)
SELECT s.line_id, s.order_id, s.product_id, s.order_date, COALESCE(p.product_key, -1) AS product_key,
       p.start_date AS version_start, p.price AS version_price
FROM s LEFT JOIN dp p ON p.original_product_id = s.product_id AND p.product_key <> -1
  AND p.start_date <= s.order_date AND (p.end_date IS NULL OR s.order_date < p.end_date)
"""

_STAR_CTES = f"""
dc AS ({DIM_CUSTOMER_SCD1_SQL}),
dp AS ({_PRODUCT_VERSIONS_SQL}),
dg AS ({_GEOGRAPHY_VERSIONS_SQL}),
o AS (SELECT order_id, user_id, CAST(ordered_at AS DATE) AS d FROM shop_orders),
gk AS (
  SELECT o.order_id, g.geography_key,
         ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY g.start_date DESC, g.original_address_id DESC) AS rn
  FROM o JOIN dg g ON g.original_user_id = o.user_id AND g.geography_key <> -1
    AND g.start_date <= o.d AND (g.end_date IS NULL OR o.d < g.end_date)),
ok AS (
  SELECT o.order_id, o.d, COALESCE(dc.customer_key, -1) AS customer_key, COALESCE(gk.geography_key, -1) AS geography_key
  FROM o LEFT JOIN dc ON dc.original_user_id = o.user_id AND dc.customer_key <> -1
  LEFT JOIN gk ON gk.order_id = o.order_id AND gk.rn = 1),
l AS (SELECT DISTINCT * FROM order_lines WHERE unit_price IS NOT NULL),
fact AS (
  SELECT l.line_id AS order_detail_id,
         CAST(COALESCE(year(ok.d) * 10000 + month(ok.d) * 100 + day(ok.d), -1) AS INTEGER) AS date_key,
         ok.customer_key, COALESCE(p.product_key, -1) AS product_key, ok.geography_key, l.order_id,
         l.quantity AS quantity_sold, l.unit_price AS price_per_unit,
         CAST(l.quantity * l.unit_price AS DECIMAL(18,2)) AS total_amount, CAST(0 AS DECIMAL(18,2)) AS discount_amount
  FROM l JOIN ok ON l.order_id = ok.order_id
  LEFT JOIN dp p ON p.original_product_id = l.product_id AND p.product_key <> -1
    AND p.start_date <= ok.d AND (p.end_date IS NULL OR ok.d < p.end_date))
"""

FACT_SALES_SQL = f"WITH {_STAR_CTES} SELECT * FROM fact"

REVENUE_TIME_ROLLUP_SQL = f"""
WITH {_STAR_CTES},
dd AS ({DIM_DATE_SQL}),
x AS (SELECT dd.year, dd.quarter, dd.month, dd.day, f.total_amount FROM fact f JOIN dd ON f.date_key = dd.date_key
      WHERE f.date_key <> -1)
SELECT CASE GROUPING(year, quarter, month, day) WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter'
            WHEN 7 THEN 'year' ELSE 'total' END AS level,
       year, quarter, month, day, CAST(SUM(total_amount) AS DECIMAL(38,2)) AS revenue
FROM x GROUP BY ROLLUP (year, quarter, month, day)
"""

ORDERS_BY_GEOGRAPHY_SQL = f"""
WITH {_STAR_CTES},
x AS (SELECT DISTINCT f.order_id, g.province, g.city FROM fact f JOIN dg g ON f.geography_key = g.geography_key)
SELECT CASE GROUPING(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'total' END AS level,
       province, city, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM x GROUP BY ROLLUP (province, city)
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH {_STAR_CTES},
p AS (SELECT g.province, CAST(SUM(f.total_amount) AS DECIMAL(38,2)) AS revenue
      FROM fact f JOIN dg g ON f.geography_key = g.geography_key GROUP BY g.province),
s AS (SELECT province, revenue, CAST(SUM(revenue) OVER () AS DOUBLE) AS total FROM p)
SELECT province, revenue, CAST(revenue AS DOUBLE) / total AS share,
       CAST(SUM(revenue) OVER (ORDER BY revenue DESC NULLS LAST, province
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / total
         AS cumulative_share,
       CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, province) AS INTEGER) AS position
FROM s
"""

UNITS_BY_PRICE_VERSION_SQL = f"""
WITH {_STAR_CTES}
SELECT p.original_product_id, p.price AS list_price, CAST(SUM(f.quantity_sold) AS BIGINT) AS units_sold,
       CAST(COUNT(*) AS BIGINT) AS line_count
FROM fact f JOIN dp p ON f.product_key = p.product_key
WHERE f.product_key <> -1
GROUP BY 1, 2
"""

RECONCILE_MART_AND_STAR_SQL = f"""
WITH {_STAR_CTES},
m AS (SELECT CAST(date_trunc('month', CAST(o.ordered_at AS DATE)) AS DATE) AS month_start,
             CAST(SUM(CAST(l.quantity * l.unit_price AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS mart_revenue
      FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
      WHERE o.ordered_at IS NOT NULL GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', strptime(CAST(date_key AS VARCHAR), '%Y%m%d')) AS DATE) AS month_start,
             CAST(SUM(total_amount) AS DECIMAL(38,2)) AS fact_revenue
      FROM fact WHERE date_key <> -1 GROUP BY 1)
SELECT COALESCE(m.month_start, s.month_start) AS month_start,
       COALESCE(m.mart_revenue, CAST(0 AS DECIMAL(38,2))) AS mart_revenue,
       COALESCE(s.fact_revenue, CAST(0 AS DECIMAL(38,2))) AS fact_revenue,
       CAST(COALESCE(m.mart_revenue, 0) - COALESCE(s.fact_revenue, 0) AS DECIMAL(38,2)) AS difference
FROM m FULL JOIN s ON m.month_start = s.month_start
"""

BUILD_STAR_SCHEMA_SQL = f"""
WITH {_STAR_CTES}, dd AS ({DIM_DATE_SQL})
SELECT 'dim_date' AS star_table, CAST(COUNT(*) AS BIGINT) AS row_count FROM dd
UNION ALL SELECT 'dim_customer_scd1', CAST(COUNT(*) AS BIGINT) FROM dc
UNION ALL SELECT 'dim_product_scd2', CAST(COUNT(*) AS BIGINT) FROM dp
UNION ALL SELECT 'dim_geography_scd2', CAST(COUNT(*) AS BIGINT) FROM dg
UNION ALL SELECT 'fact_sales', CAST(COUNT(*) AS BIGINT) FROM fact
"""

SCD2_INTEGRITY_CHECK_SQL = f"""
WITH dp AS ({_PRODUCT_VERSIONS_SQL}), dg AS ({_GEOGRAPHY_VERSIONS_SQL}),
v AS (
  SELECT 'dim_product_scd2' AS dimension, original_product_id AS nk, is_current, start_date, end_date
  FROM dp WHERE product_key <> -1
  UNION ALL
  SELECT 'dim_geography_scd2', original_address_id, is_current, start_date, end_date
  FROM dg WHERE geography_key <> -1),
pairs AS (
  SELECT DISTINCT a.dimension, a.nk FROM v a JOIN v b
    ON a.dimension = b.dimension AND a.nk = b.nk AND (a.start_date, a.end_date) IS DISTINCT FROM (b.start_date, b.end_date)
   AND a.start_date < COALESCE(b.end_date, DATE '9999-12-31') AND b.start_date < COALESCE(a.end_date, DATE '9999-12-31')),
k AS (SELECT dimension, nk, COUNT(*) FILTER (WHERE is_current) AS cur FROM v GROUP BY 1, 2)
SELECT d.dimension,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM v WHERE v.dimension = d.dimension) AS versions,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM k WHERE k.dimension = d.dimension) AS natural_keys,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM pairs WHERE pairs.dimension = d.dimension) AS overlapping_keys,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM k WHERE k.dimension = d.dimension AND k.cur <> 1)
         AS keys_without_one_current,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM v WHERE v.dimension = d.dimension AND v.end_date IS NOT NULL
          AND v.end_date <= v.start_date) AS misordered
FROM (VALUES ('dim_product_scd2'), ('dim_geography_scd2')) d(dimension)
"""


def _distinct_lines(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """One row of ``rows`` per line, dealt out for a join on line and order by the number of ``lines``."""
    distinct = spread(rows, "line_id", sized_by=(lines,)).dropDuplicates(["line_id"])
    return spread(distinct, "line_id", "order_id", sized_by=(lines,))


def product_price_drift(priced_lines: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: sold lines with a list price, the totals of their line prices and
    of the list prices valid on their order dates, the difference, and that
    difference as a share of the list-price total.

    ``priced_lines`` is :func:`point_in_time_product_price`'s output; repeated
    lines count once, and lines without a valid version or a price are left out.
    Totals are exact decimals, so the share is the same wherever it is computed.
    """
    prices = _distinct_lines(lines.select("line_id", "order_id", "unit_price"), lines)
    priced = priced_lines.where(F.col("product_key") != UNKNOWN_KEY).select("line_id", "order_id", "product_id", "version_price")
    joined = _distinct_lines(priced, lines).join(prices, ["line_id", "order_id"]).where(F.col("unit_price").isNotNull())
    totals = joined.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        money_sum("unit_price").alias("line_price_total"),
        money_sum("version_price").alias("list_price_total"),
    )
    drift = (F.col("line_price_total") - F.col("list_price_total")).cast("decimal(38,2)")
    return totals.withColumn("drift_total", drift).withColumn(
        "drift_share",
        F.when(F.col("list_price_total") != 0,
               F.col("drift_total").cast("double") / F.col("list_price_total").cast("double")),
    )


PRODUCT_PRICE_DRIFT_SQL = f"""
WITH p AS ({POINT_IN_TIME_PRODUCT_PRICE_SQL}),
l AS (SELECT DISTINCT line_id, order_id, unit_price FROM order_lines),
j AS (SELECT DISTINCT p.line_id, p.order_id, p.product_id, p.version_price, l.unit_price
      FROM p JOIN l ON p.line_id = l.line_id AND p.order_id = l.order_id
      WHERE p.product_key <> -1 AND l.unit_price IS NOT NULL),
t AS (SELECT product_id, CAST(COUNT(*) AS BIGINT) AS lines,
             CAST(SUM(unit_price) AS DECIMAL(38,2)) AS line_price_total,
             CAST(SUM(version_price) AS DECIMAL(38,2)) AS list_price_total
      FROM j GROUP BY product_id)
SELECT product_id, lines, line_price_total, list_price_total,
       CAST(line_price_total - list_price_total AS DECIMAL(38,2)) AS drift_total,
       CASE WHEN list_price_total <> 0
            THEN CAST(line_price_total - list_price_total AS DOUBLE) / CAST(list_price_total AS DOUBLE) END
         AS drift_share
FROM t
"""


ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH first_run AS ({_product_versions_sql("snapshot_date < DATE '2023-01-01'", "FALSE")}),
final AS ({_product_versions_sql()}),
n AS (SELECT MAX(product_key) AS top FROM first_run),
fresh AS (
  SELECT f.original_product_id, f.start_date
  FROM final f LEFT JOIN first_run r
    ON f.original_product_id = r.original_product_id AND f.start_date = r.start_date
  WHERE r.product_key IS NULL)
SELECT r.original_product_id, r.start_date, r.product_key FROM first_run r
UNION ALL
SELECT fresh.original_product_id, fresh.start_date,
       CAST(n.top + ROW_NUMBER() OVER (ORDER BY fresh.original_product_id, fresh.start_date) AS BIGINT)
FROM fresh, n
"""

RESUME_SNAPSHOT_HISTORY_SQL = f"""
WITH v AS ({_PRODUCT_VERSIONS_SQL}),
first_seen AS (
  SELECT product_id, MIN(snapshot_date) AS first_date
  FROM (SELECT product_id, snapshot_date FROM product_snapshots
        UNION ALL SELECT product_id, DATE '2025-01-01' FROM products) GROUP BY product_id)
SELECT CASE WHEN v.product_key = -1 THEN -1 ELSE
         CAST(ROW_NUMBER() OVER (ORDER BY v.product_key = -1,
           CASE WHEN v.start_date = DATE '1900-01-01' THEN f.first_date ELSE v.start_date END,
           v.original_product_id) AS BIGINT) END AS product_key,
       v.original_product_id, v.product_name, v.product_description, v.category_name, v.price,
       v.is_current, v.start_date, v.end_date
FROM v LEFT JOIN first_seen f ON v.original_product_id = f.product_id
"""
