"""Items for every cart from a learned model, and the release of recommendation rules."""

from __future__ import annotations

import datetime as dt
import random

from tillroll.operators.cart_model import CartModel
from tillroll.operators.releases import release_rules
from tillroll.sinks.store import Published

TX = "trans_id long, item_id long"
CART = "cart_id long, item_id long"
RULE = "antecedent array<long>, consequent long, support_count long, antecedent_count long, support_pct double, confidence_pct double"


def _served(model, spark, carts, per_cart=10):
    found = {}
    rows = model.recommend(spark.createDataFrame([(c, i) for c, items in carts.items() for i in items], CART), per_cart).orderBy("cart_id", "rank")
    for row in rows.collect():
        found.setdefault(row["cart_id"], []).append(row)
    return found


def test_every_cart_gets_items_it_does_not_hold(spark):
    draw = random.Random(1)
    # pairs 2k and 2k + 1 are bought together; 30 to 34 are in many baskets, 40 to 44 were never sold
    baskets = [{2 * (k := draw.randrange(15)), 2 * k + 1} | {i for i in range(30, 35) if draw.random() < 0.4} for _ in range(900)]
    lines = [(t, i) for t, b in enumerate(baskets) for i in b]
    catalog = spark.createDataFrame([(i,) for i in range(45) if i != 7] * 2, "item_id long")
    model = CartModel(spark.createDataFrame(lines + lines[:50] + [(None, 1), (5000, None)], TX), catalog)
    everything = [i for i in range(45) if i not in (7, 12)]
    carts = {1: [4, 4, None], 2: [None], 3: [9, 31, 777], 4: everything, 5: [6], 6: everything[:-3]}
    found = _served(model, spark, carts)
    assert {c: len(rows) for c, rows in found.items()} == {1: 10, 2: 10, 3: 10, 4: 1, 5: 10, 6: 4}
    for cart, rows in found.items():
        items = [r["item_id"] for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(set(items)) == len(items) and not set(items) & {7, 777, *carts[cart]}
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    assert found[1][0]["item_id"] == 5 and found[3][0]["item_id"] == 8
    assert {r["item_id"] for r in found[2][:5]} == set(range(30, 35))  # nothing known: the most popular


def test_model_of_no_sales_lists_the_catalog(spark):
    model = CartModel(spark.createDataFrame([], TX), spark.createDataFrame([(i,) for i in range(4)], "item_id long"))
    assert [r["item_id"] for r in _served(model, spark, {1: [2]})[1]] == [0, 1, 3]


def test_rules_go_live_only_if_they_do_no_worse(spark, scratch):
    carts = spark.createDataFrame([(1, 10), (2, 10), (3, 10), (4, None)], CART)
    paid = spark.createDataFrame([(1, [10, 20]), (2, [20, None]), (3, [30]), (4, [20])], "cart_id long, bought array<long>")

    def rules(*consequents):
        return spark.createDataFrame([([10], y, 5, 10, 5.0, 50.0) for y in consequents], RULE)

    def live():
        return {r["consequent"] for r in Published(spark, scratch).table("rules").collect()}

    march, april, may, june = (dt.date(2026, month, 1) for month in (3, 4, 5, 6))
    assert release_rules(rules(20), carts, paid, march, scratch) == (march, 1, 4, 2, 0, True, march)
    assert release_rules(rules(30), carts, paid, april, scratch) == (april, 1, 4, 1, 2, False, march)
    assert live() == {20}
    assert release_rules(rules(20, 40), carts, paid, may, scratch) == (may, 2, 4, 2, 2, True, may)
    assert release_rules(rules(), carts, paid, june, scratch) == (june, 0, 4, 0, 2, False, may)
    assert live() == {20, 40}
