"""Items that can stand in for each other.

Two brands of butter are bought with the same bread and jam, but hardly ever together.
Each item is described by its company: the items that it meets more often than chance
gives. Items of like company that avoid each other are substitutes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.operators.baskets import keep_items
from tillroll.operators.pairs import PairSource, pairs_in_baskets

_WIDE = "decimal(38,0)"
_ITEMS_IN_BLOCK = 2000
_ENTRIES_IN_BLOCK = 1_000_000
_COLUMNS_AT_ONCE = 2048


def _products(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, first: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Scalar products of the rows below ``shape[0]`` marked ``first`` with all others, a slice of columns at a time."""
    order = np.argsort(columns, kind="stable")
    rows, columns, weights, first = rows[order], columns[order], weights[order], first[order]
    total = np.zeros(shape)
    for start in range(0, int(columns[-1]) + 1, _COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(columns, [start, start + _COLUMNS_AT_ONCE]))
        left, right = (np.zeros((n, _COLUMNS_AT_ONCE)) for n in shape)
        for side, chosen in ((left, first[part]), (right, ~first[part])):
            side[rows[part][chosen], columns[part][chosen] - start] = weights[part][chosen]
        total += left @ right.T
    return total


def similar_vectors(entries: DataFrame, least: float) -> DataFrame:
    """Pairs of sparse vectors with a cosine of ``least`` or more, ``least`` being above 0.

    entries: (item_id, companion, weight), one row per non-zero weight. Returns item_a <
    item_b and similarity. Vectors are dealt into blocks and each pair of blocks is one
    task, so the cost depends on the number of items and not on the number of sales.
    """
    norms = entries.groupBy("item_id").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    unit = stage(entries.join(norms, "item_id").select("item_id", "companion", (F.col("weight") / F.col("norm")).alias("weight")), "item-company")
    n_entries, n_items = unit.agg(F.count("*"), F.count_distinct("item_id")).first()
    blocks = max(1, -(-n_entries // _ENTRIES_IN_BLOCK), -(-n_items // _ITEMS_IN_BLOCK))
    own = F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")
    # each vector meets every block; of a pair of blocks, the smaller number is the first side
    met = unit.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    keyed = met.select(
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "item_id", "companion", "weight"
    )

    def compare(table: pa.Table) -> pa.Table:
        low, high, block, items, companions, weights = (table.column(i).to_numpy() for i in range(6))
        columns = np.unique(companions, return_inverse=True)[1]
        first = block == low[0]
        if low[0] == high[0]:
            ids = (np.unique(items),) * 2
            rows = np.searchsorted(ids[0], items)
            rows, columns, weights = (np.concatenate([x, x]) for x in (rows, columns, weights))
            first = np.arange(len(rows)) < len(items)
        else:
            ids = np.unique(items[first]), np.unique(items[~first])
            rows = np.where(first, np.searchsorted(ids[0], items), np.searchsorted(ids[1], items))
        if not len(ids[0]) or not len(ids[1]):
            return pa.table({"item_a": pa.array([], pa.int64()), "item_b": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
        found = _products(rows, columns, weights, first, (len(ids[0]), len(ids[1])))
        a, b = np.nonzero(found >= least)
        cosine, a, b = found[a, b], ids[0][a], ids[1][b]
        once = (a < b) if low[0] == high[0] else np.ones(len(a), bool)
        return pa.table({"item_a": np.minimum(a, b)[once], "item_b": np.maximum(a, b)[once], "similarity": cosine[once]})

    return keyed.groupBy("low", "high").applyInArrow(compare, "item_a long, item_b long, similarity double")


def substitute_items(
    tx: DataFrame, catalog: DataFrame, n_transactions: int, least: float = 0.2, min_count: int = 5
) -> DataFrame:
    """Pairs of catalogued items that are bought in like company but seldom together.

    An item's company are the items that share at least ``min_count`` transactions with
    it, more than chance gives; each weighs the logarithm of how many times more.
    Returned are item_a < item_b whose weights have a cosine of ``least`` or more, that chance would bring
    together ``min_count`` times or more, and that meet at most half as often as that.
    """
    source = PairSource(tx)
    try:
        common = source.counts.where(F.col("n_transactions") >= min_count).join(catalog, "item_id", "left_semi")
        kept = keep_items(source.baskets, common, common.count())
        met = stage(pairs_in_baskets(kept).groupBy("item_a", "item_b").agg(F.count("*").alias("n_both")), "item-meetings")
    finally:
        source.release()
    a, b = (source.counts.select(F.col("item_id").alias(f"item_{x}"), F.col("n_transactions").alias(f"n_{x}")) for x in "ab")
    by_chance = F.col("n_a").cast(_WIDE) * F.col("n_b")
    n = F.lit(n_transactions)
    lifted = met.where(F.col("n_both") >= min_count).join(a, "item_a").join(b, "item_b").where(F.col("n_both").cast(_WIDE) * n > by_chance)
    weight = F.log(F.col("n_both").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b")))
    both_ways = F.array(*[F.struct(F.col(f"item_{x}").alias("item_id"), F.col(f"item_{y}").alias("companion"), weight.alias("weight")) for x, y in ("ab", "ba")])
    alike = stage(similar_vectors(lifted.select(F.inline(both_ways)), least), "like-company")
    pairs = alike.join(a, "item_a").join(b, "item_b").where(by_chance >= F.lit(min_count) * n)
    pairs = pairs.join(met, ["item_a", "item_b"], "left").withColumn("n_both", F.coalesce("n_both", F.lit(0)).cast("long"))
    return pairs.where(F.lit(2) * F.col("n_both").cast(_WIDE) * n <= by_chance).select("item_a", "item_b", "n_both", "similarity")
