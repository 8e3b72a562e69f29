"""Substitutes against brute force; shuffles and rules held against chance."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tillroll import config
from tillroll.operators import substitutes
from tillroll.operators.substitutes import substitute_items

TX = "trans_id long, item_id long"


def _lines(spark, baskets):
    rows = [(t, i) for t, basket in enumerate(baskets) for i in basket] + [(t, None) for t in range(len(baskets))]
    return spark.createDataFrame(rows + rows[:40] + [(None, 1)], TX)  # repeated lines, and one without a receipt


def _substitutes(baskets, least):
    n = len(baskets)
    one = Counter(i for b in baskets for i in b)
    two = Counter(x for b in baskets for x in itertools.permutations(b, 2))
    weight = {x: math.log(k * n / (one[x[0]] * one[x[1]])) for x, k in two.items() if k >= 5 and k * n > one[x[0]] * one[x[1]]}
    norm = {a: math.sqrt(sum(weight.get((a, c), 0) ** 2 for c in one)) for a in one}
    found = {}
    for a, b in itertools.combinations(sorted(one), 2):
        if norm[a] and norm[b] and one[a] * one[b] >= 5 * n and 2 * two[a, b] * n <= one[a] * one[b]:
            cosine = sum(weight.get((a, c), 0) * weight.get((b, c), 0) for c in one) / norm[a] / norm[b]
            if cosine >= least:
                found[a, b] = (two[a, b], cosine)
    return found


@pytest.mark.parametrize("items_in_block", [2000, 5])
def test_substitute_items(spark, monkeypatch, items_in_block):
    monkeypatch.setattr(substitutes, "_ITEMS_IN_BLOCK", items_in_block)
    monkeypatch.setattr(substitutes, "_COLUMNS_AT_ONCE", 7)
    draw = random.Random(1)
    baskets = []
    for _ in range(600):  # kinds of baskets, each with one of two brands
        kind = draw.randrange(4)
        basket = {10 * kind + k for k in range(4) if draw.random() < 0.6} | {10 * kind + draw.choice([5, 6])}
        baskets.append(basket | {draw.randrange(60)} | ({99} if draw.random() < 0.5 else set()))
    catalog = spark.createDataFrame([(i,) for i in range(100) if i != 3] * 2, "item_id long")
    found = {(r["item_a"], r["item_b"]): (r["n_both"], r["similarity"]) for r in substitute_items(_lines(spark, baskets), catalog, 600).collect()}
    expected = _substitutes([b - {3} for b in baskets], 0.2)
    assert {(5, 6), (15, 16), (25, 26), (35, 36)} <= set(expected)
    assert found.keys() == expected.keys()
    assert all(found[x][0] == n and found[x][1] == pytest.approx(cosine) for x, (n, cosine) in expected.items())
