"""Item-pair counting.

Pairs are read from per-transaction baskets of distinct items, built by one
shuffle and cached for the job. Before any pair is emitted, items too rare
to reach the pair threshold are dropped (a pair is never more common than
either member), so wide baskets of rare items cost nothing and the pair
rows are bounded by what can qualify.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import spread_wide_rows, stage
from tillroll.functions.values import square_order
from tillroll.operators.baskets import item_counts, keep_items, transaction_baskets
from tillroll.operators.components import connected_components


def pairs_in_baskets(baskets: DataFrame) -> DataFrame:
    """(item_a, item_b) with a < b for each pair inside each (sorted) basket."""
    first = baskets.where(F.size("basket") >= 2).select(
        F.posexplode("basket").alias("pos", "item_a"), "basket"
    ).select(
        "item_a",
        F.slice("basket", F.col("pos") + 2, F.size("basket") - F.col("pos") - 1).alias("rest"),
    )
    return spread_wide_rows(first, "rest").select("item_a", F.explode("rest").alias("item_b"))


class PairSource:
    """Cached baskets and staged item counts of one set of lines."""

    def __init__(self, tx: DataFrame):
        self.baskets = transaction_baskets(tx).persist()
        self.counts = stage(item_counts(self.baskets), "item-counts")

    def release(self) -> None:
        self.baskets.unpersist()

    def pair_counts(self, min_count: int = 1, catalog: DataFrame | None = None) -> DataFrame:
        """Pairs (of catalogued items) held together by at least ``min_count`` transactions, staged."""
        keep = self.counts.where(F.col("n_transactions") >= min_count)
        if catalog is not None:
            keep = keep.join(catalog, "item_id", "left_semi")
        kept = keep_items(self.baskets, keep, keep.count())
        counted = (
            pairs_in_baskets(kept)
            .groupBy("item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("n_both"))
            .where(F.col("n_both") >= min_count)
        )
        return stage(counted, "pair-counts")

    def top_pair_floor(self, k: int, probe_items: int = 200) -> int:
        """A count every top-``k`` pair reaches, found from the most common items.

        Pairs among the ``probe_items`` most common items are real pairs, so
        the ``k``-th largest count among them is a lower bound on the true
        ``k``-th largest pair count; only items at least that common can be
        in the top ``k``.
        """
        probe = self.counts.orderBy(F.col("n_transactions").desc(), "item_id").limit(probe_items)
        probe_counts = (
            pairs_in_baskets(keep_items(self.baskets, probe, probe_items))
            .groupBy("item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        row = probe_counts.orderBy(F.col("n").desc()).limit(k).agg(
            F.count(F.lit(1)).alias("found"), F.min("n").alias("floor")
        ).first()
        if row["found"] < k:
            return 1
        return int(row["floor"])


def pair_counts(tx: DataFrame, min_count: int = 1) -> DataFrame:
    """(item_a, item_b, n_both) for pairs held together by at least ``min_count`` transactions."""
    source = PairSource(tx)
    try:
        return source.pair_counts(min_count)
    finally:
        source.release()


def top_pairs(tx: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pairs held together by the most transactions, with their counts."""
    source = PairSource(tx)
    try:
        floor = source.top_pair_floor(k)
        candidates = source.pair_counts(floor)
    finally:
        source.release()
    return candidates.orderBy(F.col("n_both").desc(), "item_a", "item_b").limit(k)


def linked_pairs(tx: DataFrame, catalog: DataFrame, n_transactions: int, min_count: int, lift: Fraction) -> DataFrame:
    """Pairs of catalogued items that meet in ``min_count`` transactions and ``lift`` times as often as chance gives.

    Returns item_a, item_b, n_both, n_a and n_b; both limits are compared exactly.
    """
    source = PairSource(tx)
    try:
        pairs = source.pair_counts(min_count, catalog)
    finally:
        source.release()
    a, b = (source.counts.select(F.col("item_id").alias(f"item_{x}"), F.col("n_transactions").alias(f"n_{x}")) for x in "ab")
    wide = "decimal(38,0)"
    met = F.col("n_both").cast(wide) * F.lit(lift.denominator * n_transactions)
    by_chance = F.col("n_a").cast(wide) * F.col("n_b") * F.lit(lift.numerator)
    return pairs.join(a, "item_a").join(b, "item_b").where(met >= by_chance)


def affinity_groups(tx: DataFrame, catalog: DataFrame, n_transactions: int, per_thousand: int = 1, lift: int = 2) -> DataFrame:
    """Groups of items joined by chains of linked pairs.

    Two items are linked when ``per_thousand`` of 1,000 transactions hold both, ``lift``
    times as many as chance gives. Returns a row per linked item: item_id,
    group_id (smallest item of the group), group_size and n_links.
    """
    min_count = max(1, -(-per_thousand * n_transactions // 1000))
    links = linked_pairs(tx, catalog, n_transactions, min_count, Fraction(lift))
    links = stage(links.select(F.col("item_a").alias("a"), F.col("item_b").alias("b")), "item-links")
    groups = stage(connected_components(links), "item-groups")
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))
    return groups.join(sizes, "component").join(degrees, "node").select(
        F.col("node").alias("item_id"), F.col("component").alias("group_id"), "group_size", "n_links"
    )


def bought_with(tx: DataFrame, catalog: DataFrame, n_transactions: int, per_item: int = 10, min_count: int = 5) -> DataFrame:
    """For each catalogued item, the items most typically bought with it.

    Neighbours share at least ``min_count`` transactions with the item and
    meet it 1.5 times as often as chance gives. They are ranked by the cosine
    n(a,b) / sqrt(n(a)*n(b)), compared exactly, so rare items have lists as good as
    common ones.
    """
    linked = linked_pairs(tx, catalog, n_transactions, min_count, Fraction(3, 2))
    sides = [
        linked.select(F.col(f"item_{x}").alias("item_id"), F.col(f"item_{y}").alias("neighbour_id"), "n_both", "n_a", "n_b", F.col(f"n_{y}").alias("n_neighbour"))
        for x, y in ("ab", "ba")
    ]
    # the item's own count is the same in all its rows, so it doesn't change their order
    square = square_order("n_both", "n_neighbour")
    order = Window.partitionBy("item_id").orderBy(*[key.desc() for key in square], "neighbour_id")
    ranked = sides[0].unionByName(sides[1]).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_item)
    similarity = F.col("n_both") / F.sqrt(F.col("n_a").cast("double") * F.col("n_b"))
    return ranked.select("item_id", "rank", "neighbour_id", F.col("n_both").cast("long").alias("n_both"), similarity.alias("similarity"))
