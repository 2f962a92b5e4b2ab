"""Products to offer each buyer, learned from what everyone bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.operators.constraints import assign_identity, store_few
from shopwright.sources.tables import spread

#: How many purchases of the average buyer each buyer's taste starts from.
PRIOR = 20
#: The list of all products, beside those of the categories, which are named by numbers.
ALL = "all"


def recommend_products(purchases: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """For each user up to ``k`` products that they have not bought, best first.

    ``purchases`` are rows of (user_id, product_id). A product scores by its number of buyers times the
    user's taste for its category: the category's share of the user's purchases against its share of all.

    Among products of one category, or of all, the order is that of buyers. So the best k are among the
    first k that the user lacks of every category bought from, and the first k that they lack of all.
    Purchases are dealt out by user once, and everything else happens where a user's purchases are: only
    the tops of these lists, as deep as any user needs them, go to every task.
    """
    category = F.coalesce(F.col("category_id").cast("string"), F.lit("")).alias("category")
    catalog = products.select("product_id", category).dropDuplicates(["product_id"])
    purchases = purchases.select("user_id", "product_id").distinct().checkpoint()
    buyers = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    scored = catalog.join(buyers, "product_id", "left").select(
        "product_id", "category", F.coalesce("buyers", F.lit(0)).alias("buyers"), (-F.coalesce("buyers", F.lit(0))).alias("rarity")).checkpoint()
    shelf = assign_identity(scored, ["category", "rarity", "product_id"], name="number")
    begins = shelf.groupBy("category").agg(F.min("number").alias("begin"))
    shelf = shelf.join(begins, "category").select(F.col("category").alias("list"), (F.col("number") - F.col("begin") + 1).alias("place"), "product_id", "buyers")
    top = assign_identity(scored, ["rarity", "product_id"], name="place").select(F.lit(ALL).alias("list"), "place", "product_id", "buyers")
    lists = shelf.unionByName(top).checkpoint()
    sizes = store_few(lists.groupBy("list").agg(F.sum("buyers").alias("sold"), F.count(F.lit(1)).alias("size")))
    total = scored.agg(F.coalesce(F.sum("buyers"), F.lit(0))).first()[0]

    places = lists.groupBy("product_id").agg(
        F.max(F.when(F.col("list") != ALL, F.col("list"))).alias("category"),
        F.max(F.when(F.col("list") != ALL, F.col("place"))).alias("place"), F.max(F.when(F.col("list") == ALL, F.col("place"))).alias("overall"))
    owned = spread(purchases.join(places, "product_id", "left").select("user_id", "category", "place", "overall"), "user_id",
                   per_task=250_000, sized_by=(purchases,))
    owned = owned.select("user_id", F.inline(F.array(
        F.struct(F.col("category").alias("list"), "place"), F.struct(F.lit(ALL).alias("list"), F.col("overall").alias("place"))))).where("list IS NOT NULL")
    # A product is in the way of the first k that the user lacks if fewer than k of those stand before it.
    order = Window.partitionBy("user_id", "list").orderBy(F.asc_nulls_last("place"))
    blocks = F.col("place") - F.row_number().over(order) < k
    held = owned.withColumn("blocks", blocks).groupBy("user_id", "list").agg(
        F.count(F.lit(1)).alias("held"), F.collect_list(F.when(F.col("blocks"), F.col("place"))).alias("taken"))
    held = held.withColumn("n", F.max(F.when(F.col("list") == ALL, F.col("held"))).over(Window.partitionBy("user_id")))
    liking = F.when(F.col("list") == ALL, F.lit(0.0)).otherwise(F.col("held") * F.lit(total) / F.col("sold"))
    wanted = held.join(sizes, "list").select(
        "user_id", "list", ((liking + PRIOR) / (F.col("n") + PRIOR)).alias("taste"), "taken", F.least(F.size("taken") + k, "size").alias("depth")).checkpoint()
    deepest = wanted.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    free = F.explode(F.array_except(F.sequence(F.lit(1).cast("bigint"), F.col("depth")), "taken")).alias("place")
    # Each row gives up to k offers, which then stay where they are.
    wanted = spread(wanted.where("depth > 0"), "user_id", per_task=1 + 1_000_000 // (k + 1))
    offers = wanted.select("user_id", "list", "taste", free).join(store_few(lists.where(F.col("place") <= deepest)), ["list", "place"])
    # A product found both ways keeps its score by taste, the higher one.
    offers = offers.groupBy("user_id", "product_id").agg(F.max(F.col("taste") * F.col("buyers")).alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return offers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")


def past_purchases(sales: DataFrame, shoppers: DataFrame, days: int = 90) -> DataFrame:
    """What known shoppers bought before the last ``days`` days of sales, which are left for testing."""
    last_day = sales.agg(F.max("order_date")).scalar()
    past = sales.where(F.col("order_date") <= F.date_sub(last_day, days)).select("user_id", "product_id").dropna()
    return past.join(shoppers.select("user_id"), "user_id", "left_semi")
