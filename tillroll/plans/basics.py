"""Scans and single-item measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import candidates, measures
from tillroll.plans.common import Inputs
from tillroll.sources import tables


def read_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line as (trans_id, item_id), nulls and repeats kept."""
    return Inputs(spark, source_dir).tx


def read_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One (item_id, item_name) per catalog id, name from its latest version."""
    return Inputs(spark, source_dir).names


def transaction_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row with N, the number of distinct transaction ids."""
    return measures.transaction_count_frame(Inputs(spark, source_dir).tx)


def restrict_to_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines whose item is catalogued."""
    inp = Inputs(spark, source_dir)
    return measures.restrict_to_catalog(inp.tx, inp.catalog)


def item_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support of every item sold, catalogued or not."""
    inp = Inputs(spark, source_dir)
    return measures.item_support(inp.tx, n_transactions=inp.n)


def frequent_items(spark: SparkSession, source_dir: str, s=10) -> DataFrame:
    """Items in at least ``s`` percent of transactions (distinct transactions)."""
    inp = Inputs(spark, source_dir)
    return measures.frequent_items(inp.tx, s, n_transactions=inp.n)


def frequent_items_count_rows(spark: SparkSession, source_dir: str, s=10) -> DataFrame:
    """Frequent single items counted by lines, the way a line-level count does."""
    inp = Inputs(spark, source_dir)
    return measures.frequent_items(inp.tx, s, count_rows=True, n_transactions=inp.n)


def singleton_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """One single-item seed set per catalog id."""
    return candidates.singleton_itemsets(Inputs(spark, source_dir).catalog)


def read_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """User bundles with canonical member sets."""
    return tables.read_bundles(Inputs(spark, source_dir).bundles)


def read_rule_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """User rule requests with canonical antecedents and a validity flag."""
    return tables.read_rule_requests(Inputs(spark, source_dir).rule_requests)
