"""Properties: no broadcast needed, order and partitioning do not matter,
stricter thresholds only remove rows."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import candidates, mining, rules


def _rows(seed, n_trans=40, n_items=7):
    rng = random.Random(seed)
    return [(t, i) for t in range(1, n_trans + 1) for i in rng.sample(range(1, n_items + 1), rng.randint(0, 5))]


def _sets(df):
    return sorted((tuple(r["items"]), r["support_count"]) for r in df.collect())


def _rules(df):
    return sorted((tuple(r["antecedent"]), r["consequent"], r["support_count"]) for r in df.collect())


def test_same_answers_without_any_broadcast(spark):
    tx = spark.createDataFrame(_rows(11), "trans_id bigint, item_id bigint")
    sets = _sets(mining.frequent_itemsets(tx, 10, 3))
    found = _rules(rules.association_rules(tx, 10, 2, 40))
    known = mining.frequent_itemsets(tx, 10, 2)
    generated = sorted(tuple(r["items"]) for r in candidates.generate_candidates(known, 3).collect())
    paired = sorted(
        (tuple(r["antecedent"]), r["consequent"]) for r in rules.rule_candidates(known).collect()
    )
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        assert _sets(mining.frequent_itemsets(tx, 10, 3)) == sets
        assert _rules(rules.association_rules(tx, 10, 2, 40)) == found
        assert sorted(
            tuple(r["items"]) for r in candidates.generate_candidates(known, 3).collect()
        ) == generated
        assert sorted(
            (tuple(r["antecedent"]), r["consequent"]) for r in rules.rule_candidates(known).collect()
        ) == paired
    finally:
        spark.conf.set(key, before)


def test_candidates_of_a_member_that_most_sets_hold(spark):
    rng = random.Random(4)
    sets = {tuple(sorted({0, *rng.sample(range(1, 12), rng.randint(1, 3))})) for _ in range(60)} | {(3, 5), (7,), (11,)}
    df = spark.createDataFrame([(list(s),) for s in sorted(sets)], "items array<long>")
    for k in (3, 4):
        unions = {tuple(sorted({*a, *b})) for a in sets for b in sets if a != b and max(len(a), len(b)) <= k}
        found = candidates.generate_candidates(df, k, sets_a_part=7).collect()
        assert sorted(tuple(r["items"]) for r in found) == sorted(u for u in unions if len(u) == k)


def test_row_order_and_partitioning_do_not_matter(spark):
    rows = _rows(12)
    tx = spark.createDataFrame(rows, "trans_id bigint, item_id bigint")
    shuffled = list(rows)
    random.Random(3).shuffle(shuffled)
    tx2 = spark.createDataFrame(shuffled, "trans_id bigint, item_id bigint").repartition(5)
    assert _sets(mining.frequent_itemsets(tx, 10, 3)) == _sets(mining.frequent_itemsets(tx2, 10, 3))


@settings(max_examples=5, deadline=None)
@given(seed=st.integers(0, 10_000), low=st.sampled_from([5, 10, 15]), step=st.sampled_from([0, 5, 20]))
def test_raising_thresholds_only_removes_rows(spark, seed, low, step):
    tx = spark.createDataFrame(_rows(seed), "trans_id bigint, item_id bigint")
    loose = set(_sets(mining.frequent_itemsets(tx, low, 3)))
    strict = set(_sets(mining.frequent_itemsets(tx, low + step, 3)))
    assert strict <= loose
    for items, _ in loose:
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert any(s == sub for s, _ in loose)
    loose_rules = set(_rules(rules.association_rules(tx, low, 2, 30)))
    strict_rules = set(_rules(rules.association_rules(tx, low, 2, 30 + step)))
    assert strict_rules <= loose_rules
