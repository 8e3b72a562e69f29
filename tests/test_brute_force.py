"""The miners against brute force on seeded random baskets."""

from __future__ import annotations

import itertools
import random
from fractions import Fraction

import pytest

from tillroll.operators import mining, rules


def _random_rows(seed, n_trans=60, n_items=9):
    rng = random.Random(seed)
    rows = []
    for t in range(1, n_trans + 1):
        width = rng.randint(0, 6)
        items = rng.sample(range(1, n_items + 1), width)
        rows += [(t, i) for i in items]
        if items and rng.random() < 0.2:
            rows.append((t, items[0]))  # a repeated scan
        if rng.random() < 0.05:
            rows.append((t, None))
    rows.append((None, 1))
    return rows


def _brute_sets(rows, s, K):
    baskets = {}
    for t, i in rows:
        if t is None:
            continue
        baskets.setdefault(t, set())
        if i is not None:
            baskets[t].add(i)
    n = len(baskets)
    items = sorted({i for b in baskets.values() for i in b})
    out = {}
    for k in range(1, K + 1):
        for combo in itertools.combinations(items, k):
            c = sum(1 for b in baskets.values() if set(combo) <= b)
            if c > 0 and 100 * c >= Fraction(str(s)) * n:
                out[combo] = c
    return out, n


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_miner_matches_brute_force(spark, seed):
    rows = _random_rows(seed)
    tx = spark.createDataFrame(rows, "trans_id bigint, item_id bigint")
    expected, _ = _brute_sets(rows, 10, 3)
    got = {tuple(r["items"]): r["support_count"] for r in mining.frequent_itemsets(tx, 10, 3).collect()}
    assert got == expected


@pytest.mark.parametrize("seed", [4, 5])
def test_rules_match_brute_force(spark, seed):
    rows = _random_rows(seed)
    tx = spark.createDataFrame(rows, "trans_id bigint, item_id bigint")
    sets, _ = _brute_sets(rows, 8, 3)
    expected = set()
    for whole, c in sets.items():
        if len(whole) < 2:
            continue
        for y in whole:
            x = tuple(i for i in whole if i != y)
            if 100 * c >= 40 * sets[x]:
                expected.add((x, y, c, sets[x]))
    found = rules.association_rules(tx, 8, 2, 40)
    got = {(tuple(r["antecedent"]), r["consequent"], r["support_count"], r["antecedent_count"])
           for r in found.collect()}
    assert got == expected


@pytest.mark.parametrize("seed", [6, 7])
def test_fpgrowth_option_matches_brute_force(spark, seed):
    rows = _random_rows(seed)
    tx = spark.createDataFrame(rows, "trans_id bigint, item_id bigint")
    expected, _ = _brute_sets(rows, 10, 9)
    found = mining.frequent_itemsets(tx, 10, None, method="fpgrowth")
    got = {tuple(r["items"]): r["support_count"] for r in found.collect()}
    assert got == expected


def test_fpgrowth_keeps_sets_on_the_threshold(spark):
    rows = [(t, 1) for t in range(1, 8)] + [(t, 2) for t in range(8, 101)]
    tx = spark.createDataFrame(rows, "trans_id bigint, item_id bigint")
    found = mining.frequent_itemsets(tx, 7, None, method="fpgrowth")
    assert (1,) in {tuple(r["items"]) for r in found.collect()}
