"""Physical plans: pruned scans, pushed filters, no products, no Python in the miners."""

from __future__ import annotations

import contextlib
import io

from tillroll.operators import mining, rules, support
from tillroll.plans import basics, quality, search
from tillroll.plans.common import Inputs


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(basics.frequent_items(spark, sf001))
    assert "ReadSchema: struct<trans_id:bigint,item_id:bigint>" in plan
    assert "IsNotNull(trans_id)" in plan and "IsNotNull(item_id)" in plan


def test_quality_scan_pushes_filters(spark, sf001):
    plan = _plan(quality.split_receipts(spark, sf001))
    assert "PushedFilters: [IsNotNull(trans_id)]" in plan


def test_miner_levels_have_no_product_or_python(spark, sf001):
    inp = Inputs(spark, sf001)
    for level in mining.mine_levels(inp.tx, 1, 3, n_transactions=inp.n):
        plan = _plan(level)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
            assert bad not in plan


def test_rule_and_support_plans_have_no_product_or_python(spark, sf001):
    inp = Inputs(spark, sf001)
    found = rules.association_rules(inp.tx, 1, 2, 30, n_transactions=inp.n)
    sets = search.dedupe_itemsets(spark, sf001).select("items")
    for df in (found, support.itemset_support(inp.tx, sets, inp.n)):
        plan = _plan(df)
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
            assert bad not in plan


def test_basket_regroup_reuses_the_transaction_partitioning(spark, sf001):
    """Filtering rare items out of the baskets adds no second shuffle by transaction."""
    import tillroll.operators.mining as m

    captured = {}
    original = m.stage_with_path

    def capture(df, label):
        if label == "baskets":
            captured["plan"] = _plan(df)
        return original(df, label)

    m.stage_with_path = capture
    try:
        inp = Inputs(spark, sf001)
        m.mine_levels(inp.tx, 1, 3, n_transactions=inp.n)
    finally:
        m.stage_with_path = original
    tree = captured["plan"].split("\n\n")[0].splitlines()
    above_cache = tree[: next(i for i, line in enumerate(tree) if "InMemoryTableScan" in line)]
    shuffles = [line for line in above_cache if "Exchange" in line and "Broadcast" not in line]
    assert len(shuffles) == 1, "\n".join(tree)


def test_catalog_is_joined_after_counting(spark):
    """Only counted items meet the catalog, never the sales lines."""
    from tillroll.operators.measures import frequent_items

    tx = spark.createDataFrame([(1, 10), (2, 10)], "trans_id long, item_id long")
    catalog = spark.createDataFrame([(10,)], "item_id long")
    plan = frequent_items(tx, 1, catalog=catalog, n_transactions=2)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and plan.index("Join") < plan.index("Aggregate")
