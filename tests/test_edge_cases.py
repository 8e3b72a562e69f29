"""Boundaries, rounding, nulls, repeats and other awkward inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions.values import as_fraction, min_count
from tillroll.operators import candidates, measures, mining, reports, rules


def _tx(spark, rows):
    return spark.createDataFrame(rows, "trans_id bigint, item_id bigint")


def _sets(df):
    return sorted((tuple(r["items"]), r["support_count"], r["support_pct"]) for r in df.collect())


def test_support_boundary_is_inclusive(spark):
    rows = [(t, 1) for t in range(1, 8)] + [(t, 2) for t in range(8, 101)]
    found = measures.frequent_items(_tx(spark, rows), 7)
    assert ((1,), 7, 7.0) in _sets(found)


def test_confidence_boundary_is_inclusive(spark):
    rows = [(t, 1) for t in range(1, 101)] + [(t, 2) for t in range(1, 30)]
    found = rules.association_rules(_tx(spark, rows), 29, 1, 29)
    got = [(list(r["antecedent"]), r["consequent"], r["support_pct"], r["confidence_pct"])
           for r in found.collect()]
    assert ([1], 2, 29.0, 29.0) in got


@pytest.mark.parametrize("count,total,expected", [(1, 16, 6.3), (23, 80, 28.8), (2, 3, 66.7)])
def test_percentages_round_halves_up(spark, count, total, expected):
    rows = [(t, 1) for t in range(1, count + 1)] + [(t, 2) for t in range(count + 1, total + 1)]
    found = dict((r["items"][0], r["support_pct"]) for r in
                 measures.item_support(_tx(spark, rows)).collect())
    assert found[1] == expected


def test_compare_before_rounding(spark):
    rows = [(1, 1), (2, 1), (3, 2)]
    tx = _tx(spark, rows)
    assert measures.frequent_items(tx, 66.7).where(F.col("items")[0] == 1).count() == 0
    kept = measures.frequent_items(tx, 66.6).where(F.col("items")[0] == 1).collect()
    assert kept[0]["support_pct"] == 66.7


def test_uncatalogued_items_are_not_mined(spark):
    tx = _tx(spark, [(1, 1), (2, 99)])
    catalog = spark.createDataFrame([(1, "a")], "item_id bigint, item_name string")
    assert _sets(mining.frequent_itemsets(tx, 50, 2, catalog=catalog)) == [((1,), 1, 50.0)]


def test_rule_wider_than_size_limit(spark):
    tx = _tx(spark, [(1, 1), (1, 2)])
    found = rules.association_rules(tx, 100, 1, 100)
    assert sorted((list(r["antecedent"]), r["consequent"]) for r in found.collect()) == [
        ([1], 2), ([2], 1)
    ]


def test_repeated_rows(spark):
    tx = _tx(spark, [(1, 1), (1, 1), (1, 1), (1, 2), (2, 2)])
    distinct = dict((tuple(r["items"]), r["support_pct"])
                    for r in mining.frequent_itemsets(tx, 1, 2).collect())
    assert distinct[(1,)] == 50.0 and distinct[(1, 2)] == 50.0
    by_rows = measures.frequent_items(tx, 1, count_rows=True)
    assert dict((tuple(r["items"]), r["support_pct"]) for r in by_rows.collect())[(1,)] == 150.0


def test_nulls(spark):
    tx = _tx(spark, [(1, 1), (2, None), (None, 1)])
    assert measures.transaction_count(tx) == 2
    assert _sets(measures.item_support(tx)) == [((1,), 1, 50.0)]
    by_rows = measures.frequent_items(tx, 1, count_rows=True)
    assert [r["support_pct"] for r in by_rows.collect()] == [100.0]


def test_zero_support(spark):
    tx = _tx(spark, [(1, 1), (2, 2), (3, 3)])
    sets = spark.createDataFrame([([1, 2],)], "items array<bigint>")
    from tillroll.operators.support import itemset_support

    assert _sets(itemset_support(tx, sets)) == [((1, 2), 0, 0.0)]
    asked = spark.createDataFrame([([1, 2], 3)], "antecedent array<bigint>, consequent bigint")
    scored = rules.score_rules(tx, asked).first()
    assert scored["support_count"] == 0 and scored["confidence_pct"] is None
    with pytest.raises(ValueError):
        mining.frequent_itemsets(tx, 0, 2)


def test_numeric_order_of_members(spark):
    sets = spark.createDataFrame([([10, 2, 2],)], "items array<bigint>")
    assert [list(r["items"]) for r in candidates.dedupe_itemsets(sets).collect()] == [[2, 10]]


def test_shared_names_stay_separate(spark):
    tx = _tx(spark, [(1, 1), (1, 2)])
    names = spark.createDataFrame([(1, "bread"), (2, "bread")], "item_id bigint, item_name string")
    sets = mining.frequent_itemsets(tx, 100, 2)
    lines = [r["line"] for r in reports.itemset_report(sets, names).collect()]
    assert "{ bread, bread } ... 100.0%" in lines


def test_wide_basket_with_size_limit(spark):
    rows = [(t, i) for t in (1, 2) for i in range(1, 41)]
    assert mining.frequent_itemsets(_tx(spark, rows), 100, 2).count() == 40 + 40 * 39 // 2


def test_thresholds_are_exact_fractions():
    assert as_fraction(0.35) * 100 == 35
    assert min_count(29, 100) == 29
    assert min_count(0.35, 147236) == 516


def test_empty_input_gives_full_schema(spark):
    tx = _tx(spark, [])
    found = rules.association_rules(tx, 10, 2, 50)
    assert found.count() == 0
    assert found.columns == rules.RULE_COLUMNS


def test_very_wide_basket_is_spread(spark):
    """A receipt wider than the spreading limit still gives every pair once."""
    from tillroll.config import WIDE_ARRAY
    from tillroll.operators.pairs import pair_counts

    width = WIDE_ARRAY + 50
    rows = [(1, i) for i in range(width)] + [(2, 0), (2, 1)]
    tx = _tx(spark, rows)
    counts = pair_counts(tx, 1)
    assert counts.count() == width * (width - 1) // 2
    assert counts.where((F.col("item_a") == 0) & (F.col("item_b") == 1)).first()["n_both"] == 2
    pairs = mining.frequent_itemsets(tx, 100, 2).where(F.col("set_size") == 2)
    assert [list(r["items"]) for r in pairs.collect()] == [[0, 1]]
