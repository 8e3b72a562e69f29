"""A worked example small enough to check by hand (made-up baskets).

Items: 1 bread, 2 milk, 3 eggs, 4 butter, 5 jam, 6 tea (never sold).
Eight baskets, N = 8.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.operators import candidates, measures, mining, reports, rules

BASKETS = {
    1: [1, 2, 3],
    2: [1, 2, 3, 4],
    3: [1, 2],
    4: [1, 3],
    5: [2, 3, 4],
    6: [1, 2, 3],
    7: [2, 4],
    8: [5],
}
NAMES = {1: "bread", 2: "milk", 3: "eggs", 4: "butter", 5: "jam", 6: "tea"}

ITEMSETS = [
    ([1], 5, 62.5),
    ([2], 6, 75.0),
    ([3], 5, 62.5),
    ([4], 3, 37.5),
    ([1, 2], 4, 50.0),
    ([1, 3], 4, 50.0),
    ([2, 3], 4, 50.0),
    ([2, 4], 3, 37.5),
    ([3, 4], 2, 25.0),
    ([1, 2, 3], 3, 37.5),
    ([2, 3, 4], 2, 25.0),
]

RULES = [
    ([1], 2, 4, 5, 50.0, 80.0),
    ([1], 3, 4, 5, 50.0, 80.0),
    ([3], 1, 4, 5, 50.0, 80.0),
    ([3], 2, 4, 5, 50.0, 80.0),
    ([4], 2, 3, 3, 37.5, 100.0),
    ([1, 2], 3, 3, 4, 37.5, 75.0),
    ([1, 3], 2, 3, 4, 37.5, 75.0),
    ([2, 3], 1, 3, 4, 37.5, 75.0),
    ([3, 4], 2, 2, 2, 25.0, 100.0),
]


@pytest.fixture()
def tx(spark):
    rows = [(t, i) for t, items in BASKETS.items() for i in items]
    return spark.createDataFrame(rows, "trans_id bigint, item_id bigint")


@pytest.fixture()
def catalog(spark):
    return spark.createDataFrame(
        [(i, n) for i, n in NAMES.items()], "item_id bigint, item_name string"
    )


def _sets(df):
    return sorted(
        (list(r["items"]), r["support_count"], r["support_pct"]) for r in df.collect()
    )


def _rules(df):
    return sorted(
        (
            list(r["antecedent"]),
            r["consequent"],
            r["support_count"],
            r["antecedent_count"],
            r["support_pct"],
            r["confidence_pct"],
        )
        for r in df.collect()
    )


@pytest.mark.parametrize("K,expected_rows", [(1, 4), (2, 9), (3, 11), (4, 11), (None, 11)])
def test_itemsets_by_size(tx, catalog, K, expected_rows):
    found = mining.frequent_itemsets(tx, 25, K, catalog=catalog)
    assert _sets(found) == sorted(ITEMSETS[:expected_rows])


def test_size_below_one_acts_as_one(tx):
    assert _sets(mining.frequent_itemsets(tx, 25, 0)) == sorted(ITEMSETS[:4])


@pytest.mark.parametrize("K,expected_rows", [(1, 5), (2, 9)])
def test_rules(tx, K, expected_rows):
    assert _rules(rules.association_rules(tx, 25, K, 75)) == sorted(RULES[:expected_rows])


def test_rule_chain_equals_miner(tx):
    """Candidates, scoring and filtering give the miner's rules."""
    itemsets = mining.frequent_itemsets(tx, 25, 2)
    scored = rules.score_rules(tx, rules.rule_candidates(itemsets))
    chained = rules.filter_rules(scored, 25, 75, 8)
    assert _rules(chained) == _rules(rules.association_rules(tx, 25, 2, 75))


def test_candidates_per_level(tx, spark):
    level1 = mining.frequent_itemsets(tx, 25, 1)
    gen2 = candidates.generate_candidates(level1, 2)
    assert sorted(list(r["items"]) for r in gen2.collect()) == [
        [1, 2], [1, 3], [1, 4], [2, 3], [2, 4], [3, 4]
    ]
    level2 = mining.frequent_itemsets(tx, 25, 2)
    gen3 = candidates.generate_candidates(level2.where(F.col("set_size") == 2), 3)
    assert sorted(list(r["items"]) for r in gen3.collect()) == [
        [1, 2, 3], [1, 2, 4], [1, 3, 4], [2, 3, 4]
    ]
    kept3 = candidates.prune_candidates(gen3, level2.where(F.col("set_size") == 2))
    assert sorted(list(r["items"]) for r in kept3.collect()) == [[1, 2, 3], [2, 3, 4]]
    level3 = mining.frequent_itemsets(tx, 25, 3).where(F.col("set_size") == 3)
    gen4 = candidates.generate_candidates(level3, 4)
    assert [list(r["items"]) for r in gen4.collect()] == [[1, 2, 3, 4]]
    assert candidates.prune_candidates(gen4, level3).count() == 0


def test_extend_equals_next_level(tx):
    level2 = mining.frequent_itemsets(tx, 25, 2)
    cands = candidates.prune_candidates(
        candidates.generate_candidates(level2.where(F.col("set_size") == 2), 3),
        level2.where(F.col("set_size") == 2),
    )
    extended = candidates.extend_itemsets(tx, level2, cands, 25)
    assert _sets(extended) == sorted(ITEMSETS)


def test_report_lines(tx, catalog):
    itemsets = mining.frequent_itemsets(tx, 25, 3)
    lines = {
        tuple(r["items"]): r["line"] for r in reports.itemset_report(itemsets, catalog).collect()
    }
    assert lines[(1, 2, 3)] == "{ bread, milk, eggs } ... 37.5%"
    found = rules.association_rules(tx, 25, 2, 75)
    rule_lines = {
        (tuple(r["antecedent"]), r["consequent"]): r["line"]
        for r in reports.rule_report(found, catalog).collect()
    }
    assert rule_lines[((3, 4), 2)] == (
        "{ eggs, butter } -> { milk } ... support = 25.0%, confidence = 100.0%"
    )


def test_numbering_is_dense_and_ordered(tx):
    itemsets = mining.frequent_itemsets(tx, 25, 3)
    flat = reports.number_itemsets(itemsets).collect()
    by_id = {}
    for r in flat:
        by_id.setdefault(r["set_id"], []).append(r["item_id"])
    assert sorted(by_id) == list(range(1, 12))
    assert [sorted(by_id[k]) for k in range(1, 12)] == [s for s, _, _ in ITEMSETS]


def test_summary(spark, tx):
    itemsets = mining.frequent_itemsets(tx, 25, 2)
    found = rules.association_rules(tx, 25, 2, 75)
    row = reports.result_summary(spark, itemsets, found).first()
    assert (row["n_itemsets"], row["n_rules"]) == (9, 9)


def test_nothing_found_gives_empty_frames(spark, tx):
    itemsets = mining.frequent_itemsets(tx, 100, 3)
    assert itemsets.count() == 0
    assert itemsets.columns == ["items", "set_size", "support_count", "support_pct"]
    found = rules.association_rules(tx, 100, 2, 75)
    assert found.count() == 0
    row = reports.result_summary(spark, itemsets, found).first()
    assert (row["n_itemsets"], row["n_rules"]) == (0, 0)


def test_item_support_with_catalog(tx, catalog):
    found = measures.item_support(tx, catalog)
    assert sorted(tuple(r["items"]) for r in found.collect()) == [(1,), (2,), (3,), (4,), (5,)]
