"""The four end-to-end tasks and the command-line entry point.

1. frequent catalogued items at support ``s``;
2. frequent catalogued single items and pairs;
3. frequent catalogued itemsets of 1 to ``K`` items;
4. rules ``X -> y`` with 1 to ``K`` antecedent items at ``s`` and ``c``.

Each task stores its result table under a store folder, replacing the last
run as one committed version, and returns the stored rows with a report
line per row.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import default_store_root
from tillroll.functions.values import as_fraction
from tillroll.operators import mining, reports, rules
from tillroll.operators.measures import frequent_items
from tillroll.plans.common import Inputs
from tillroll.sinks.store import Published, publish, read_published


def _store(spark: SparkSession, store: str | None, name: str) -> str:
    return store or f"{default_store_root(spark)}/{name}"


def _itemset_task(inp: Inputs, found: DataFrame, store: str | None, name: str) -> DataFrame:
    target = _store(inp.spark, store, name)
    publish({"itemsets": found}, target)
    stored = read_published(inp.spark, target, "itemsets")
    report = reports.itemset_report(stored, inp.names)
    return report.select("items", "set_size", "support_count", "support_pct", "line")


def task_frequent_items(spark: SparkSession, source_dir: str, s=5, store=None) -> DataFrame:
    """Task 1: catalogued items in at least ``s`` percent of transactions."""
    mining.check_support(s)
    inp = Inputs(spark, source_dir)
    found = frequent_items(inp.tx, s, catalog=inp.catalog, n_transactions=inp.n)
    return _itemset_task(inp, found, store, "task1")


def task_frequent_pairs(spark: SparkSession, source_dir: str, s=1, store=None) -> DataFrame:
    """Task 2: frequent catalogued single items and pairs."""
    inp = Inputs(spark, source_dir)
    found = mining.frequent_pairs(inp.tx, s, catalog=inp.catalog)
    return _itemset_task(inp, found, store, "task2")


def task_frequent_itemsets(spark: SparkSession, source_dir: str, s=1, K=3, store=None) -> DataFrame:
    """Task 3: frequent catalogued itemsets of 1 to K items."""
    inp = Inputs(spark, source_dir)
    found = mining.frequent_itemsets(inp.tx, s, K, catalog=inp.catalog)
    return _itemset_task(inp, found, store, "task3")


def mine_and_store_rules(inp: Inputs, s, K, c, target: str) -> str:
    """Mine catalogued sets to K+1 items and the rules on them; store both as one version."""
    k = max(int(K), 1)
    itemsets, n = mining.frequent_itemsets_and_n(inp.tx, s, k + 1, catalog=inp.catalog)
    found = rules.association_rules(inp.tx, s, k, c, n_transactions=n, itemsets=itemsets)
    return publish({"itemsets": itemsets, "rules": found}, target)


def task_association_rules(
    spark: SparkSession, source_dir: str, s=1, K=2, c=30, store=None
) -> DataFrame:
    """Task 4: rules among catalogued items, stored with the itemsets they come from."""
    mining.check_support(s)
    rules.check_confidence(c)
    inp = Inputs(spark, source_dir)
    target = _store(spark, store, "task4")
    mine_and_store_rules(inp, s, K, c, target)
    stored = read_published(spark, target, "rules")
    report = reports.rule_report(stored, inp.names)
    return report.select(*rules.RULE_COLUMNS, "line")


def check_task_arguments(task: int, s, K, c) -> None:
    """Validate arguments before any data is read."""
    if task not in (1, 2, 3, 4):
        raise ValueError(f"task must be 1, 2, 3 or 4, got {task}")
    support = as_fraction(s)
    if not (0 < support <= 100):
        raise ValueError(f"support must be above 0 and at most 100, got {s}")
    confidence = as_fraction(c)
    if not (0 <= confidence <= 100):
        raise ValueError(f"confidence must be from 0 to 100, got {c}")
    int(K)


def run_task(spark: SparkSession, source_dir: str, task=4, s=1, K=2, c=30, store=None) -> DataFrame:
    """Check arguments, run one task, and report (task, n_itemsets, n_rules).

    ``n_itemsets`` counts the frequent catalogued sets of 1 to ``K+1`` items
    (the sets rules are built from); ``n_rules`` the task-4 rules. Both are
    read from the task's stores when the task writes them.
    """
    check_task_arguments(task, s, K, c)
    k = max(int(K), 1)
    target = _store(spark, store, f"task{task}")
    if task == 1:
        task_frequent_items(spark, source_dir, s=s, store=target)
    elif task == 2:
        task_frequent_pairs(spark, source_dir, s=s, store=target)
    elif task == 3:
        task_frequent_itemsets(spark, source_dir, s=s, K=k, store=target)
    inp = Inputs(spark, source_dir)
    if task == 4:
        mine_and_store_rules(inp, s, k, c, target)
        stored = Published(spark, target)
        itemsets, found = stored.table("itemsets"), stored.table("rules")
    else:
        itemsets, n = mining.frequent_itemsets_and_n(inp.tx, s, k + 1, catalog=inp.catalog)
        found = rules.association_rules(inp.tx, s, k, c, n_transactions=n, itemsets=itemsets)
    return spark.createDataFrame(
        [(int(task), itemsets.count(), found.count())],
        "task int, n_itemsets bigint, n_rules bigint",
    )


def main(argv: list[str] | None = None) -> int:
    """``python -m tillroll.plans.tasks SOURCE_DIR --task 4 -s 1 -K 2 -c 30``"""
    parser = argparse.ArgumentParser(description="Run one market-basket task.")
    parser.add_argument("source_dir", help="folder holding trans.parquet and item_catalog.parquet")
    parser.add_argument("--task", type=int, default=4)
    parser.add_argument("-s", "--support", type=float, default=1.0)
    parser.add_argument("-K", "--max-size", type=int, default=2)
    parser.add_argument("-c", "--confidence", type=float, default=30.0)
    parser.add_argument("--store", default=None, help="folder for the stored results")
    args = parser.parse_args(argv)
    check_task_arguments(args.task, args.support, args.max_size, args.confidence)
    spark = SparkSession.builder.appName("tillroll-task").getOrCreate()
    row = run_task(
        spark, args.source_dir, args.task, args.support, args.max_size, args.confidence, args.store
    ).first()
    print(json.dumps(row.asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
