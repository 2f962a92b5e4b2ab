"""Mixing a corpus to target weights through a tree such as domain, language and source.

Weights pass the token budget down the tree. A node without enough text takes all
it has; what it leaves goes to its siblings, and only what the siblings cannot use
goes up and across to the ancestor's other children. Each leaf then takes its
documents in a seeded random order: full epochs first, and of the last epoch the
prefix that still fits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.llm.text import small
from shopwright.session import shared_dir

#: Documents that share a slot of the random order; only a leaf's last slot is sorted row by row.
SLOT_DOCUMENTS = 4096


def _weight(path: Column, weights: Mapping[str, float]) -> Column:
    """The stated weight of a node, 1 where none is stated."""
    if not weights:
        return F.lit(1.0)
    table = F.create_map(*(F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))))
    return F.coalesce(F.element_at(table, path), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, depth: int, weights: Mapping[str, float], tokens: float, epochs: int) -> DataFrame:
    """Adds `budget` to the leaves, given by their path `leaf` and their `supply` of tokens.

    `weights` maps paths such as "web" or "web/en" to weights among siblings. A node
    gives child i the smaller of its supply times `epochs` and its weight's share,
    with the share raised until the budget is used or every child is full. Leaves
    below a node of weight 0 are left out.
    """
    path = lambda d: F.substring_index("leaf", "/", d) if d else F.lit("")
    out = leaves.withColumns({f"path_{d}": path(d) for d in range(depth + 1)} | {"budget_0": F.lit(float(tokens))})
    for level in range(1, depth + 1):
        out = out.where(_weight(F.col(f"path_{level}"), weights) > 0)
    for level in range(1, depth + 1):
        parent, node = f"path_{level - 1}", f"path_{level}"
        nodes = out.groupBy(parent, node).agg((F.sum("supply") * float(epochs)).alias("room"), F.first(f"budget_{level - 1}").alias("given"))
        nodes = nodes.withColumn("weight", _weight(F.col(node), weights))
        by_fullness = Window.partitionBy(parent).orderBy(F.col("room") / F.col("weight"), node)
        before = by_fullness.rowsBetween(Window.unboundedPreceding, -1)
        onwards = by_fullness.rowsBetween(0, Window.unboundedFollowing)
        # In the order in which the children run dry, each is offered its share of what is left.
        share = (F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) * F.col("weight") / F.sum("weight").over(onwards)
        nodes = nodes.withColumn("full", F.col("room") <= share)
        nodes = nodes.withColumn("full", F.min("full").over(by_fullness.rowsBetween(Window.unboundedPreceding, 0)))
        siblings = Window.partitionBy(parent)
        rest = F.col("given") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
        budget = F.when(F.col("full"), F.col("room")).otherwise(rest * F.col("weight") / open_weight)
        out = out.join(nodes.select(node, budget.alias(f"budget_{level}")), node)
    return out.select(*leaves.columns, F.col(f"budget_{depth}").alias("budget"))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, float], size: Column, tokens: float | None = None,
        epochs: int = 2, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
        copies_column: str = "copies") -> DataFrame:
    """The chosen documents with all their columns and `copies_column`, how often each is to be used.

    A column of that name in the documents gives way to it.

    `levels` names the tree's levels from the top with a column for each, `size`
    counts a document's tokens, and `tokens` is the budget, by default as many as
    the corpus has. No document is used more than `epochs` times. A null level counts as an
    empty one, and a slash in a level reads as %2F in its path. Documents without
    tokens, or below a node of weight 0, are left out. Rows that agree in id and text
    are chosen together. An empty corpus gives an empty mix.
    """
    shared_dir(docs.sparkSession)
    parts = (F.replace(F.coalesce(level.cast("string"), F.lit("")), F.lit("/"), F.lit("%2F")) for level in levels.values())
    rows = docs.select(F.struct(*docs.drop(copies_column).columns).alias("document"), F.concat_ws("/", *parts).alias("leaf"),
                       F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), docs[id_column], docs[text_column]).alias("draw")).where("size > 0")
    sizes = rows.drop("document").checkpoint()
    leaves = sizes.groupBy("leaf").agg(F.sum("size").alias("supply"), F.count("*").alias("documents"))
    if tokens is None:
        tokens = leaves.agg(F.sum("supply")).first()[0] or 0
    leaves = leaf_budgets(leaves, len(levels), weights, tokens, epochs)
    leaves = leaves.select(
        "leaf", F.floor(F.col("budget") / F.col("supply") + 1e-9).cast("int").alias("full_epochs"),
        F.ceil(F.col("documents") / SLOT_DOCUMENTS).alias("slots"), "supply", "budget",
    ).withColumn("rest", F.col("budget") - F.col("full_epochs") * F.col("supply")).checkpoint()

    # The last epoch has an order of its own. Its documents fall into slots; where the budget ends is
    # found among the slots' sums, and then row by row within that one slot.
    order = F.xxhash64("draw", "full_epochs")
    slot = F.pmod(F.shiftright(order, 20), "slots")
    drawn = sizes.join(small(leaves), "leaf").select("leaf", "size", "rest", order.alias("order"), slot.alias("slot"))
    earlier = Window.partitionBy("leaf").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        drawn.groupBy("leaf", "slot").agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
        .where("before <= rest and before + held > rest").select("leaf", "slot", "before").checkpoint()
    )
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("leaf").orderBy("order"))
    cut = drawn.join(small(last), ["leaf", "slot"]).withColumn("reached", reached).where("reached <= rest").groupBy("leaf").agg(
        F.max("order").alias("cut"))
    plan = (
        leaves.select("leaf", "full_epochs", "slots").join(last.select("leaf", F.col("slot").alias("last_slot")), "leaf", "left")
        .join(cut, "leaf", "left").checkpoint()
    )
    within = (slot < F.col("last_slot")) | ((slot == F.col("last_slot")) & (order <= F.col("cut")))
    copies = F.col("full_epochs") + F.when(within, 1).otherwise(0)
    return rows.join(small(plan), "leaf").select("document", copies.alias("copies")).where("copies > 0").select(
        "document.*", F.col("copies").alias(copies_column))


def repeat_copies(mixed: DataFrame, copies_column: str = "copies") -> DataFrame:
    """Each row as often as its `copies_column` says, without that column."""
    times = F.explode(F.array_repeat(copies_column, F.col(copies_column).cast("int")))
    return mixed.withColumn(copies_column, times).drop(copies_column)
