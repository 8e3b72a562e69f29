"""Itemset search: the miner and its individual steps over real sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import stage
from tillroll.operators import candidates, closed, mining, selections, support
from tillroll.plans.common import Inputs, canonical_bundle_sets


def _known_small_sets(inp: Inputs, s) -> DataFrame:
    """Frequent catalogued sets of one or two items: the seed of the step jobs."""
    return mining.frequent_pairs(inp.tx, s, catalog=inp.catalog)


def generate_candidates(spark: SparkSession, source_dir: str, k=3, s=1) -> DataFrame:
    """Distinct k-item unions of two different frequent catalogued sets (of 1-2 items)."""
    inp = Inputs(spark, source_dir)
    return candidates.generate_candidates(_known_small_sets(inp, s), k)


def prune_candidates(spark: SparkSession, source_dir: str, k=3, s=1) -> DataFrame:
    """The generated candidates whose every (k-1)-subset is a known frequent set."""
    inp = Inputs(spark, source_dir)
    known = _known_small_sets(inp, s)
    return candidates.prune_candidates(candidates.generate_candidates(known, k), known)


def dedupe_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bundles collapsed to one row per distinct member set."""
    return candidates.dedupe_itemsets(Inputs(spark, source_dir).bundles)


def matching_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each distinct bundle set, the transactions that hold all its items."""
    inp = Inputs(spark, source_dir)
    return support.matching_transactions(inp.tx, canonical_bundle_sets(inp.bundles))


def itemset_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support of each distinct bundle set, zero included."""
    inp = Inputs(spark, source_dir)
    return support.itemset_support(inp.tx, canonical_bundle_sets(inp.bundles), inp.n)


def extend_itemsets(spark: SparkSession, source_dir: str, s=1) -> DataFrame:
    """Frequent catalogued sets of 1-2 items plus the bundle sets reaching ``s``."""
    inp = Inputs(spark, source_dir)
    earlier, n = mining.frequent_itemsets_and_n(inp.tx, s, 2, catalog=inp.catalog)
    return candidates.extend_itemsets(
        inp.tx, earlier, canonical_bundle_sets(inp.bundles), s, n_transactions=n
    )


def frequent_pairs(spark: SparkSession, source_dir: str, s=1) -> DataFrame:
    """Frequent single items and pairs over all items."""
    inp = Inputs(spark, source_dir)
    return mining.frequent_pairs(inp.tx, s)


def frequent_itemsets(spark: SparkSession, source_dir: str, s=0.5, K=4) -> DataFrame:
    """Frequent itemsets of 1 to K items over all items."""
    inp = Inputs(spark, source_dir)
    return mining.frequent_itemsets(inp.tx, s, K)


def frequent_itemsets_count_rows(spark: SparkSession, source_dir: str, s=1, K=3) -> DataFrame:
    """Frequent catalogued itemsets where single items are counted by lines, larger sets by transactions."""
    inp = Inputs(spark, source_dir)
    return mining.frequent_itemsets(inp.tx, s, K, catalog=inp.catalog, count_rows=True)


def frequent_itemsets_unbounded(spark: SparkSession, source_dir: str, s=0.3) -> DataFrame:
    """Frequent catalogued itemsets of any size."""
    inp = Inputs(spark, source_dir)
    return mining.frequent_itemsets(inp.tx, s, None, catalog=inp.catalog)


def closed_itemsets(spark: SparkSession, source_dir: str, s=0.2) -> DataFrame:
    """Frequent catalogued itemsets of any size that no larger set can stand in for."""
    inp = Inputs(spark, source_dir)
    return closed.closed_itemsets(inp.tx, s, catalog=inp.catalog)


def top_itemsets(spark: SparkSession, source_dir: str, k=100) -> DataFrame:
    """The sets of three or more items bought together in the most transactions."""
    inp = Inputs(spark, source_dir)
    return selections.top_itemsets(inp.tx, inp.n, k)


def candidate_level_summary(spark: SparkSession, source_dir: str, s=1) -> DataFrame:
    """Per level k: candidates generated, kept by subset pruning, and frequent.

    The frequent sets of every size come from one run of the miner. For each
    k the candidates are generated from the frequent sets of fewer than k
    items and pruned against the frequent (k-1)-sets; every frequent k-set
    survives pruning (its subsets are frequent), so the frequent count of a
    level is the miner's count for that size. The loop stops at the first
    level that keeps no candidate.
    """
    inp = Inputs(spark, source_dir)
    levels = mining.mine_levels(inp.tx, s, None, catalog=inp.catalog)
    frequent = [lv.select("items", "set_size") for lv in levels]
    frequent_counts = [lv.count() for lv in levels]
    rows = []
    k = 2
    while True:
        known = frequent[0]
        for lv in frequent[1 : k - 1]:
            known = known.unionByName(lv)
        previous = frequent[k - 2] if k - 2 < len(frequent) else frequent[0].limit(0)
        generated = stage(candidates.generate_candidates(known, k), f"generated-{k}")
        kept = candidates.prune_candidates(generated, previous)
        n_generated, n_kept = generated.count(), kept.count()
        n_frequent = frequent_counts[k - 1] if k - 1 < len(frequent_counts) else 0
        rows.append((k, n_generated, n_kept, n_frequent))
        if n_kept == 0:
            break
        k += 1
    return spark.createDataFrame(
        rows, "k int, n_generated bigint, n_kept bigint, n_frequent bigint"
    )
