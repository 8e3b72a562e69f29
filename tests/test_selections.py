"""The best sets and items against brute force on small random baskets."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from tillroll.operators.selections import covering_items, top_itemsets

TX = "trans_id long, item_id long"


def _baskets(seed, n=150, n_items=80, widest=6):
    """Baskets where small ids are common; one group of items is always bought together."""
    draw = random.Random(seed)
    baskets = [{int(n_items * draw.random() ** 2) for _ in range(draw.randint(0, widest))} for _ in range(n)]
    for basket in baskets[::9]:
        basket |= {100, 101, 102, 103, 104}
    return baskets


def _rows(baskets):
    rows = [(t, i) for t, basket in enumerate(baskets) for i in basket] + [(t, None) for t in range(len(baskets))]
    return rows + rows[:40] + [(None, 1)]  # repeated lines, and one without a receipt


@pytest.mark.parametrize(("seed", "k"), [(1, 100), (2, 7), (3, 1), (4, 100_000)])
def test_top_itemsets(spark, seed, k):
    baskets = _baskets(seed, n=40 if k > 1000 else 150)
    counts = Counter(x for b in baskets for n in range(3, len(b) + 1) for x in itertools.combinations(sorted(b), n))
    best = sorted((-n, len(x), x) for x, n in counts.items())[:k]
    found = top_itemsets(spark.createDataFrame(_rows(baskets), TX), len(baskets), k).orderBy("rank").collect()
    assert [x["rank"] for x in found] == list(range(1, len(best) + 1))
    assert [(-x["support_count"], x["set_size"], tuple(x["items"])) for x in found] == best


@pytest.mark.parametrize(("seed", "at_once"), [(1, 10_000), (2, 0)])
def test_covering_items(spark, seed, at_once, monkeypatch):
    monkeypatch.setattr("tillroll.operators.selections._CANDIDATES", 5)
    monkeypatch.setattr("tillroll.operators.selections.broadcast_row_limit", lambda _: at_once)
    baskets = _baskets(seed, n=60, widest=3)
    left, chosen = list(baskets), []
    while len(chosen) < 12 and (counts := Counter(i for b in left for i in b)):
        item = min(counts, key=lambda i: (-counts[i], i))
        left = [b for b in left if item not in b]
        chosen.append((item, counts[item]))
    found = covering_items(spark.createDataFrame(_rows(baskets), TX), len(baskets), 12).orderBy("place").collect()
    assert [(x["item_id"], x["n_new"]) for x in found] == chosen
    assert [x["n_reached"] for x in found] == list(itertools.accumulate(n for _, n in chosen))


def test_no_transactions(spark):
    none = spark.createDataFrame([], TX)
    assert top_itemsets(none, 0).count() == covering_items(none, 0).count() == 0
