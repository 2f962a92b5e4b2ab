"""Several accounts of one person merged into a single customer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import normalized_key
from shopwright.operators.components import connected_components
from shopwright.session import shared_dir
from shopwright.sources.sinks import materialize_table


def same_customers(shoppers: DataFrame, identifiers: Sequence[str] = ("dni", "email")) -> DataFrame:
    """Each ``user_id`` with ``customer_id``, the lowest one linked to it by equal identifiers.

    Trailing spaces and case don't count; an empty identifier links nobody. A value held by several
    shoppers stands for the lowest of them. Only shoppers who hold two such values tie these
    together, so chains are followed over few links even where most shoppers share a value.
    """
    shared_dir(shoppers.sparkSession)
    users = shoppers.select("user_id", *(normalized_key(c).alias(c) for c in identifiers))
    for c in identifiers:
        held = users.where(F.col(c) != "").groupBy(c).agg(F.min("user_id").alias(f"{c}_first"), F.count(F.lit(1)).alias("holders"))
        # Stored, so that the join can split a value that very many shoppers hold.
        users = users.join(held.where("holders > 1").drop("holders").checkpoint(), c, "left")
    firsts = F.array_compact(F.array(*(f"{c}_first" for c in identifiers)))
    users = users.select("user_id", firsts.alias("firsts"), F.array_min(firsts).alias("first")).checkpoint()
    links = users.select(F.col("first").alias("a"), F.explode("firsts").alias("b")).where("a != b")
    chains = connected_components(links).select(F.col("node").alias("first"), "component").checkpoint()
    return users.join(chains, "first", "left").select("user_id", F.coalesce("component", "first", "user_id").alias("customer_id"))


def merge_duplicate_shoppers(shoppers: DataFrame, owned: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Store one shopper per customer, and the ``owned`` tables with their rows moved to that shopper, below ``out``.

    The lowest account of a customer stays as it is. Rows of null or unknown users stay too. Returns
    every account with its customer and the number of its rows that moved.
    """
    customers = materialize_table(same_customers(shoppers), f"{out}/customers")
    moved = customers.where("user_id != customer_id")
    materialize_table(shoppers.join(moved, "user_id", "left_anti").select(shoppers.columns), f"{out}/shoppers")
    for name, rows in owned.items():
        passed_on = rows.join(moved, "user_id", "left").withColumn("user_id", F.coalesce("customer_id", "user_id"))
        materialize_table(passed_on.select(rows.columns), f"{out}/{name}")
    held = reduce(DataFrame.unionAll, (rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")) for rows in owned.values()))
    held = held.groupBy("user_id").agg(F.sum("n").alias("n"))
    return customers.join(held, "user_id", "left").select(
        "user_id", "customer_id",
        F.when(F.col("user_id") != F.col("customer_id"), F.coalesce("n", F.lit(0))).otherwise(0).cast("bigint").alias("moved_rows"))


MERGE_DUPLICATE_SHOPPERS_SQL = """
WITH RECURSIVE
k AS (SELECT user_id, 'd' || lower(rtrim(dni, ' ')) AS v FROM shoppers WHERE rtrim(dni, ' ') <> ''
      UNION ALL SELECT user_id, 'e' || lower(rtrim(email, ' ')) FROM shoppers WHERE rtrim(email, ' ') <> ''),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM k a JOIN k b ON a.v = b.v AND a.user_id <> b.user_id),
r AS (SELECT user_id, user_id AS seen FROM shoppers UNION SELECT r.user_id, l.b FROM r JOIN l ON l.a = r.seen),
c AS (SELECT user_id, MIN(seen) AS customer_id FROM r GROUP BY 1),
h AS (SELECT user_id FROM shop_orders UNION ALL SELECT user_id FROM shipping_addresses
      UNION ALL SELECT user_id FROM product_reviews UNION ALL SELECT user_id FROM cart_items),
n AS (SELECT user_id, COUNT(*) AS n FROM h GROUP BY 1)
SELECT c.user_id, c.customer_id,
       CAST(CASE WHEN c.user_id = c.customer_id THEN 0 ELSE COALESCE(n.n, 0) END AS BIGINT) AS moved_rows
FROM c LEFT JOIN n ON n.user_id = c.user_id
"""
