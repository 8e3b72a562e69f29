"""Closed sets, rules over departments, cart sequences and trends against brute force on small random tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from tillroll.operators.closed import closed_itemsets
from tillroll.operators.departments import item_department_rules
from tillroll.operators.sequences import fill_sequences
from tillroll.operators.trends import daily_summaries, find_shifts, sales_shifts, top_items_of_months

TX = "trans_id long, item_id long"
UTC = dt.timezone.utc


def _rows(baskets):
    rows = [(t, i) for t, basket in enumerate(baskets) for i in basket] + [(t, None) for t in range(len(baskets))]
    return rows + rows[:40] + [(None, 1)]  # repeated lines, and one without a receipt


def _baskets(seed, n, n_items, widest):
    draw = random.Random(seed)
    return [{int(n_items * draw.random() ** 2) for _ in range(draw.randint(0, widest))} for _ in range(n)]


def _closed(baskets, need):
    """Closed sets are what groups of baskets share: intersect until nothing new appears."""
    found, new = set(), {frozenset(b) for b in baskets if b}
    while new:
        found |= new
        new = {a & frozenset(b) for a in new for b in baskets} - found - {frozenset()}
    counts = {x: sum(x <= b for b in baskets) for x in found}
    return {tuple(sorted(x)): n for x, n in counts.items() if n >= need}


@pytest.mark.parametrize(("seed", "s", "everywhere"), [(1, 4, False), (2, 10, False), (3, 4, True), (4, 2, False)])
def test_closed_itemsets(spark, seed, s, everywhere):
    baskets = _baskets(seed, 50, 12, 6)
    if seed == 4:  # more items than one column of bits holds, forty of them always bought together
        for basket in baskets[::7]:
            basket |= set(range(100, 140))
        for k, basket in enumerate(baskets):
            basket |= {200 + k % 25, 300 + k % 20}
    if everywhere:
        baskets = [b | {7, 50} for b in baskets]
    catalog = spark.createDataFrame([(i,) for i in range(400) if i != 3] * 2, "item_id long")
    expected = _closed([b - {3} for b in baskets], Fraction(s * len(baskets), 100))
    found = closed_itemsets(spark.createDataFrame(_rows(baskets), TX), s, catalog).collect()
    assert len(found) == len(expected)
    assert {tuple(x["items"]): x["support_count"] for x in found} == expected
    assert all(x["set_size"] == len(x["items"]) for x in found)


def test_closed_itemsets_of_nothing(spark):
    assert closed_itemsets(spark.createDataFrame([], TX), 1).count() == 0
    assert closed_itemsets(spark.createDataFrame([(1, None)], TX), 1).count() == 0


def _department_rules(baskets, depts, s, k, c):
    own = {f"item {i}": f"dept {d}" if d is not None else None for i, d in depts.items()}
    held = [{f"item {i}" for i in b if i in depts} for b in baskets]
    held = [b | {own[x] for x in b} - {None} for b in held]
    sets = Counter(x for b in held for n in range(1, k + 2) for x in itertools.combinations(sorted(b), n))
    rules = {}
    for items, n in sets.items():
        if len(items) < 2 or 100 * n < s * len(baskets) or any(own.get(x) in items for x in items):
            continue
        for y in items:
            x = tuple(i for i in items if i != y)
            if 100 * n >= c * sets[x]:
                rules[x, y] = (n, sets[x])

    def explained(x, y):
        wider = {tuple(sorted({*x, own[i]} - {i})) for i in x if own.get(i)}
        return any(len(w) == len(x) and (w, y) in rules and Fraction(*rules[w, y]) >= Fraction(*rules[x, y]) for w in wider)

    return {key: n for key, n in rules.items() if not explained(*key)}


@pytest.mark.parametrize("seed", [1, 2])
def test_item_department_rules(spark, seed):
    baskets = _baskets(seed, 80, 15, 5)
    depts = {i: [None, "Dairy", "", "Öl", "Bread"][i % 5] for i in range(13)}
    found = item_department_rules(
        spark.createDataFrame(_rows(baskets), TX), spark.createDataFrame(list(depts.items()), "item_id long, dept string"), 3, 2, 30
    ).collect()
    expected = _department_rules(baskets, depts, 3, 2, 30)
    assert expected and len(found) == len(expected)
    assert {(tuple(x["antecedent"]), x["consequent"]): (x["support_count"], x["antecedent_count"]) for x in found} == expected


def _shown(events, gap):
    """All sequences that one cart shows, by following every event to every later one in reach."""
    shown, paths = set(), {((i,), t) for t, i in events}
    while paths:
        shown |= {items for items, _ in paths}
        paths = {(items + (i,), t) for items, end in paths for t, i in events if end < t <= end + gap}
    return shown


@pytest.mark.parametrize("seed", [1, 2])
def test_fill_sequences(spark, seed):
    draw = random.Random(seed)
    carts = {c: {(draw.randint(0, 90), draw.randint(1, 4)) for _ in range(draw.randint(0, 6))} for c in range(60)}
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [(c, i, start + dt.timedelta(minutes=t)) for c, events in carts.items() for t, i in events]
    rows += rows[:20] + [(c, None, start) for c in carts]
    counts = Counter(x for events in carts.values() for x in _shown(events, 30))
    expected = {x: (n, counts[x[:-1]]) for x, n in counts.items() if len(x) > 1 and 100 * n >= 5 * len(carts)}
    found = fill_sequences(spark.createDataFrame(rows, "cart_id long, item_id long, added_at timestamp"), 5).collect()
    assert max(map(len, expected)) > 2 and len(found) == len(expected)
    assert {tuple(x["items"]): x["n_carts"] for x in found} == {x: n for x, (n, _) in expected.items()}
    assert all(x["confidence_pct"] == (2000 * n + p) // (2 * p) / 10 for x in found for n, p in [expected[tuple(x["items"])]])


def _plain_shifts(held, total, start, end):
    best = None
    for day in range(start + 14, end - 13):
        n1, t1, n2, t2 = sum(held[start:day]), sum(total[start:day]), sum(held[day:end]), sum(total[day:end])
        n, t = n1 + n2, t1 + t2
        if not n * (t - n) * t1 * t2:
            continue
        strength, before, after = Fraction(t * (n1 * t2 - n2 * t1) ** 2, n * (t - n) * t1 * t2), Fraction(n1, t1), Fraction(n2, t2)
        if strength >= 25 and (2 * after >= 3 * before or 3 * after <= 2 * before) and (best is None or strength > best[3]):
            best = (day, before, after, strength)
    return [] if best is None else [best, *_plain_shifts(held, total, start, best[0]), *_plain_shifts(held, total, best[0], end)]


@pytest.mark.parametrize("seed", range(4))
def test_find_shifts(seed):
    draw = np.random.default_rng(seed)
    total = draw.integers(0, 60, 120)
    held = draw.binomial(total, np.repeat([0.1, 0.5, 0.2, 0.02], 30))
    expected = _plain_shifts(held.tolist(), total.tolist(), 0, 120)
    assert expected and sorted(find_shifts(held, total)) == sorted(expected)


def _sales(days, draw):
    """Receipts whose item 1 sells three times as often from the sixtieth day on; some lines come in a second time, later."""
    rows, receipt = [], 0
    for day in range(days):
        for _ in range(20):
            receipt += 1
            at = dt.datetime(2026, 1, 20, 23, 30, tzinfo=UTC) + dt.timedelta(days=day)
            items = {int(9 * draw.random() ** 2) + 2 for _ in range(3)} | ({1} if draw.random() < (0.2 if day < 60 else 0.6) else set())
            rows += [(receipt, i, at) for i in items] + [(receipt, None, at), (receipt, min(items), at + dt.timedelta(hours=1))]
    return rows


def test_sales_shifts_and_top_items(spark):
    rows = _sales(100, random.Random(5))
    lines = spark.createDataFrame(rows, "trans_id long, item_id long, sold_at timestamp")
    found = sales_shifts(lines, spark.createDataFrame([(1,), (1,), (2,)], "item_id long")).collect()
    assert [x["item_id"] for x in found] == [1]
    assert abs(found[0]["shift_date"] - dt.date(2026, 3, 21)) <= dt.timedelta(days=3)

    first = {}
    for receipt, _, at in rows:
        first[receipt] = min(at, first.get(receipt, at))
    held = defaultdict(set)
    for receipt, item, _ in rows:
        if item is not None:
            held[first[receipt].strftime("%Y-%m")].add((receipt, item))
    months = sorted(held)
    expected = {}
    for a, b in itertools.combinations_with_replacement(months, 2):
        counts = Counter(i for m in months if a <= m <= b for _, i in held[m])
        expected[a, b] = sorted(((-n, i) for i, n in counts.items()))[:10]
    got = defaultdict(list)
    top = top_items_of_months(daily_summaries(lines)).orderBy("from_date", "to_date", "rank").collect()
    for x in top:
        assert x["from_date"].day == 1 and (x["to_date"] + dt.timedelta(days=1)).day == 1
        got[str(x["from_date"])[:7], str(x["to_date"])[:7]].append((-x["est_transactions"], x["item_id"]))
    assert got == expected


def test_short_summaries_keep_their_bound(spark):
    rows = _sales(40, random.Random(6))
    lines = spark.createDataFrame(rows, "trans_id long, item_id long, sold_at timestamp")
    exact = {(x["from_date"], x["to_date"], x["item_id"]): x["est_transactions"] for x in top_items_of_months(daily_summaries(lines), 99).collect()}
    held = Counter()
    for (a, b, _), n in exact.items():
        held[a, b] += n
    short = {(x["from_date"], x["to_date"], x["item_id"]): x["est_transactions"] for x in top_items_of_months(daily_summaries(lines, 5), 99).collect()}
    assert all(0 <= n - short.get(key, 0) <= held[key[:2]] / 5 for key, n in exact.items())
