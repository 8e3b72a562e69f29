"""Many given sets against the sales lines; all rows are made up for the tests."""

from __future__ import annotations

import random

import pytest

from tillroll import config
from tillroll.operators import support
from tillroll.plans import rules, search


def _sales(spark, draw):
    baskets = {t: set(draw.choices(range(12), k=draw.randint(1, 6))) for t in range(150)}
    lines = [(t, x) for t, basket in baskets.items() for x in basket for _ in range(draw.randint(1, 2))]
    return baskets, spark.createDataFrame([*lines, (None, 3), (7, None)], "trans_id long, item_id long")


@pytest.mark.parametrize("threshold", ["10m", "640b", "-1"])
def test_matches_equal_brute_force_for_any_broadcast_limit(spark, threshold):
    draw = random.Random(3)
    baskets, tx = _sales(spark, draw)
    sets = {tuple(sorted(set(draw.choices(range(14), k=draw.randint(1, 5))))) for _ in range(60)}
    given = spark.createDataFrame([(list(x),) for x in sets], "items array<long>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        found = sorted((tuple(x["items"]), x["trans_id"]) for x in support.matching_transactions(tx, given).collect())
        counts = {tuple(x["items"]): x["support_count"] for x in support.itemset_support(tx, given).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert found == sorted((x, t) for x in sets for t, basket in baskets.items() if basket.issuperset(x))
    assert counts == {x: sum(basket.issuperset(x) for basket in baskets.values()) for x in sets}


@pytest.mark.parametrize("job", [rules.score_rules, rules.filter_rules, rules.rule_request_scoring, rules.bundle_scoring, search.itemset_support, search.extend_itemsets])
def test_matches_are_counted_where_the_baskets_are(spark, sf0001, monkeypatch, job):
    """Baskets are shuffled once; what they hold is summed up before it moves."""
    plans = {}

    def staged(df, label):
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return config.stage(df, label)

    monkeypatch.setattr(support, "stage", staged)
    job(spark, sf0001).collect()
    assert plans["set-counts"].count("Exchange hashpartitioning") == 2


def test_matching_transactions_shuffles_only_the_baskets(spark, sf0001):
    plan = search.matching_transactions(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("threshold", ["640b", "-1"])
def test_a_low_broadcast_threshold_moves_no_more_than_baskets_and_sums(spark, sf0001, monkeypatch, threshold):
    plans = []

    def staged(df, label):
        plans.append((label, df._jdf.queryExecution().executedPlan().toString()))
        return config.stage(df, label)

    monkeypatch.setattr(support, "stage", staged)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        search.itemset_support(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [label for label, _ in plans] == ["listed-sets", "set-counts"]
    assert plans[1][1].count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("at_once", [2000, 300])
def test_sets_sent_in_parts_equal_brute_force(spark, monkeypatch, at_once):
    """At 300 bytes, the sets of one common item are more than one part."""
    monkeypatch.setattr(support, "_BYTES_AT_ONCE", at_once)
    draw = random.Random(5)
    baskets, tx = _sales(spark, draw)
    sets = {(0, x) for x in range(1, 12)} | {tuple(sorted(set(draw.choices(range(14), k=draw.randint(1, 5))))) for _ in range(20)}
    given = spark.createDataFrame([(list(x),) for x in sets], "items array<long>")
    found = sorted((tuple(x["items"]), x["trans_id"]) for x in support.matching_transactions(tx, given).collect())
    assert found == sorted((x, t) for x in sets for t, basket in baskets.items() if basket.issuperset(x))
