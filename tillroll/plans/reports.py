"""Report jobs: numbered flat layout, named report lines and result counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import mining, reports, rules
from tillroll.plans.common import Inputs


def number_itemsets(spark: SparkSession, source_dir: str, s=1) -> DataFrame:
    """Frequent sets of 1-2 items numbered 1.. and laid out one row per member."""
    inp = Inputs(spark, source_dir)
    return reports.number_itemsets(mining.frequent_pairs(inp.tx, s))


def itemset_report(spark: SparkSession, source_dir: str, s=1) -> DataFrame:
    """Frequent sets of 1-2 items with member names and a report line."""
    inp = Inputs(spark, source_dir)
    return reports.itemset_report(mining.frequent_pairs(inp.tx, s), inp.names)


def rule_report(spark: SparkSession, source_dir: str, s=0.5, K=3, c=50) -> DataFrame:
    """Mined rules with names on both sides and a report line."""
    inp = Inputs(spark, source_dir)
    return reports.rule_report(rules.association_rules(inp.tx, s, K, c), inp.names)


def result_summary(spark: SparkSession, source_dir: str, s_sets=1, s=0.5, K=3, c=50) -> DataFrame:
    """Counts of frequent sets (1-2 items at ``s_sets``) and of mined rules."""
    inp = Inputs(spark, source_dir)
    itemsets = mining.frequent_pairs(inp.tx, s_sets)
    found = rules.association_rules(inp.tx, s, K, c)
    return reports.result_summary(spark, itemsets, found)
