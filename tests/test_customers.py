"""Merged accounts, deliveries with late orders, and offers, against plain row-by-row versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from shopwright.jobs import integrity, models, quality
from shopwright.plans import customers, deliveries, offers
from shopwright.plans.marts import sales_from_sources
from shopwright.session import run_dir
from shopwright.sources.tables import SPECS, SourceTables
from tests.oracle import assert_same


def test_merge_matches_sql(spark, sf, odd):
    for root in (sf, odd):
        assert_same(quality.merge_duplicate_shoppers(spark, root), root, customers.MERGE_DUPLICATE_SHOPPERS_SQL)


def test_long_chains_and_a_shared_mailbox_are_one_customer_each(spark):
    # Made-up accounts: 1 to 300 form a chain, 1001 to 1300 share one address, two have nothing in common.
    rows = [(i, f"d{i // 2}", f"E{(i + 1) // 2} ") for i in range(1, 301)]
    rows += [(i, f"x{i}", "Info@shop ") for i in range(1001, 1301)] + [(5000, "", " "), (5001, "", "")]
    random.Random(1).shuffle(rows)
    found = {r[0]: r[1] for r in customers.same_customers(spark.createDataFrame(rows, "user_id long, dni string, email string")).collect()}
    assert found == {i: 1 if i <= 300 else 1001 if i <= 1300 else i for i, _, _ in rows}


def test_merging_again_moves_nothing(spark, sf):
    t, out = SourceTables(spark, sf), run_dir(spark, "merge_test")
    first = customers.merge_duplicate_shoppers(t.shoppers, {"shop_orders": t.shop_orders}, out)
    assert first.where("user_id != customer_id").count() > 0
    merged, orders = (spark.read.parquet(f"{out}/{name}") for name in ("shoppers", "shop_orders"))
    assert orders.count() == t.shop_orders.count() and merged.exceptAll(t.shoppers).isEmpty()
    again = customers.merge_duplicate_shoppers(merged, {"shop_orders": orders}, f"{out}/again")
    assert again.where("user_id != customer_id or moved_rows > 0").isEmpty()


def test_deliveries_match_sql(spark, sf, odd):
    for root in (sf, odd):
        assert_same(integrity.incremental_load(spark, root), root, deliveries.INCREMENTAL_LOAD_SQL)


def test_late_orders_release_waiting_rows_once(spark):
    def table(name, rows):
        filled = [tuple(row) + (None,) * (len(SPECS[name].columns) - len(row)) for row in rows]
        return spark.createDataFrame(filled, SPECS[name].schema)

    load = deliveries.DeliveryLoad(spark, run_dir(spark, "delivery_test"))
    steps = [([(1,)], [(10, 1), (11, 2), (11, 2), (12, None)]), ([(2,), (1,)], [(13, 1)]), ([], [])]
    for _ in range(2):  # applying every delivery again changes nothing
        for number, (orders, lines) in enumerate(steps, 1):
            load.apply(number, table("shop_orders", orders), {"order_lines": table("order_lines", lines)})
        log = [tuple(r)[:6] for r in load.log().orderBy("delivery").collect()]
        assert log == [(1, "order_lines", 3, 1, 0, 2), (2, "order_lines", 1, 1, 1, 1), (3, "order_lines", 0, 0, 0, 1)]
        assert sorted(r.line_id for r in load.loaded("order_lines").collect()) == [10, 11, 13]
        assert [r.line_id for r in load.waiting("order_lines").collect()] == [12]
        assert load.loaded("shop_orders").count() == 2


def _plain_offers(purchases, products, k):
    """Scores every product for every user."""
    category, bought = dict(products), defaultdict(set)
    for user, product in purchases:
        bought[user].add(product)
    buyers = Counter(p for items in bought.values() for p in items if p in category)
    sold = Counter()
    for p, n in buyers.items():
        sold[category[p]] += n
    out = []
    for user, items in bought.items():
        held, n = Counter(category[p] for p in items if p in category), len(items)
        taste = {c: (held[c] * sum(sold.values()) / sold[c] + offers.PRIOR if held[c] else offers.PRIOR) / (n + offers.PRIOR)
                 for c in set(category.values())}
        left = sorted((-taste[category[p]] * buyers[p], p) for p in category if p not in items)
        out += [(user, rank, p, round(-score, 9)) for rank, (score, p) in enumerate(left[:k], 1)]
    return sorted(out)


def test_offers_equal_scoring_every_product(spark):
    draw = random.Random(5)
    products = [(p, draw.choice([None, 1, 2, 3])) for p in range(40)]
    purchases = [(u, min(int(draw.expovariate(0.1)), 45)) for u in range(60) for _ in range(draw.randrange(1, 12))]
    purchases += [(99, p) for p in range(36)] + [(98, 1000)]  # one who has nearly all, one with an unknown product
    got = offers.recommend_products(spark.createDataFrame(purchases, "user_id long, product_id long"),
                                    spark.createDataFrame(products, "product_id long, category_id long"), k=10)
    assert sorted((r[0], r[1], r[2], round(r[3], 9)) for r in got.collect()) == _plain_offers(purchases, products, 10)


def test_offers_predict_later_purchases(spark, sf):
    t = SourceTables(spark, sf)
    sales = sales_from_sources(t.shop_orders, t.order_lines).select("user_id", "product_id", "order_date").dropna().toPandas()
    offered = defaultdict(set)
    for r in models.recommend_products(spark, sf).collect():
        offered[r.user_id].add(r.product_id)
    days = (sales.order_date.max() - sales.order_date).map(lambda d: d.days)
    past, later = sales[days >= 90].groupby("user_id").product_id.agg(set), sales[days < 90].groupby("user_id").product_id.agg(set)
    known = {r.user_id for r in t.shoppers.select("user_id").collect()}
    buyers = Counter(p for items in past for p in items)
    popular = sorted(buyers, key=lambda p: (-buyers[p], p))
    users = [u for u in later.index if u in past.index and u in known]
    hits = sum(bool(offered[u] & later[u]) for u in users)
    plain = sum(bool({p for p in [p for p in popular if p not in past[u]][:10]} & later[u]) for u in users)
    print(f"{len(users)} users, {hits} reached by offers, {plain} by the most popular products")
    assert set(offered) == set(past.index) & known
    assert hits >= 0.8 * plain > 0


def test_offers_are_ranked_where_they_are_made(spark):
    """Many made-up buyers: their short lists of wishes are dealt out once, the many offers never."""
    purchases = spark.range(60_000).selectExpr("id AS user_id", "id % 30 AS product_id")
    products = spark.range(60).selectExpr("id AS product_id", "id % 3 AS category_id")
    found = offers.recommend_products(purchases, products, 10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert found.groupBy("user_id").count().where("count = 10").count() == 60_000
