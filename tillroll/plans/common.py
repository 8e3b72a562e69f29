"""Shared input handling for jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.candidates import dedupe_itemsets
from tillroll.operators.measures import transaction_count
from tillroll.sources.tables import load_table, read_items, read_rule_requests, read_transactions


class Inputs:
    """Lazily opened input tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._n = None

    @property
    def lines(self) -> DataFrame:
        return load_table(self.spark, self.source_dir, "trans")

    @property
    def tx(self) -> DataFrame:
        return read_transactions(self.lines)

    @property
    def catalog(self) -> DataFrame:
        return load_table(self.spark, self.source_dir, "item_catalog")

    @property
    def names(self) -> DataFrame:
        return read_items(self.catalog)

    @property
    def bundles(self) -> DataFrame:
        return load_table(self.spark, self.source_dir, "bundles")

    @property
    def rule_requests(self) -> DataFrame:
        return load_table(self.spark, self.source_dir, "rule_requests")

    @property
    def carts(self) -> DataFrame:
        return load_table(self.spark, self.source_dir, "carts")

    @property
    def checkouts(self) -> DataFrame:
        return load_table(self.spark, self.source_dir, "checkouts")

    @property
    def n(self) -> int:
        """N: distinct non-null transaction ids over all lines."""
        if self._n is None:
            self._n = transaction_count(self.tx)
        return self._n


def canonical_bundle_sets(bundles: DataFrame) -> DataFrame:
    """Distinct non-empty canonical member sets of the bundles."""
    return dedupe_itemsets(bundles).select("items")


def well_formed_rules(requests: DataFrame) -> DataFrame:
    """Distinct (antecedent, consequent) of well-formed rule requests."""
    return (
        read_rule_requests(requests)
        .where(F.col("is_valid"))
        .select("antecedent", "consequent")
        .distinct()
    )
