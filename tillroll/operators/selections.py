"""Choosing the best few: sets bought together most often, and items that reach most shoppers."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import broadcast_row_limit, stage
from tillroll.functions.values import percent_1dp
from tillroll.operators.baskets import item_counts, transaction_baskets
from tillroll.operators.mining import mine_levels, union_levels

_SET = ("items", "set_size", "support_count")
#: Items compared at once; each has a bit of a signed 64-bit number.
_CANDIDATES = 62


def _triples(tx: DataFrame, count: int, n: int) -> DataFrame:
    levels = mine_levels(tx, Fraction(100 * count, n), 3, n_transactions=n)
    return (levels[2] if len(levels) > 2 else levels[0].limit(0)).select(*_SET)


def _kth_count(sets: DataFrame, k: int) -> int | None:
    """Count of the ``k``-th most common set, or None if there are fewer."""
    best = sets.orderBy(F.desc("support_count")).limit(k).agg(F.count("*"), F.min("support_count")).first()
    return best[1] if best[0] == k else None


def top_itemsets(tx: DataFrame, n_transactions: int, k: int = 100) -> DataFrame:
    """The ``k`` sets of three or more items that most transactions hold.

    Returns rank, items, set_size, support_count and support_pct, by count, then size, then items.
    No threshold is given. Sets of the most common items alone show a count that the ``k``-th
    set surely reaches, which bounds the search for triples. The triples then raise the bound: at equal counts
    smaller sets come first, so larger sets are searched for only above the ``k``-th triple's count.
    """
    spark = tx.sparkSession
    n = n_transactions
    if n == 0:
        return spark.createDataFrame([], "rank int, items array<long>, set_size long, support_count long, support_pct double")
    by_count = stage(item_counts(transaction_baskets(tx)), "item-counts")
    n_items, most, floor = by_count.count(), 50, None
    while floor is None and most < n_items:
        common = by_count.orderBy(F.desc("n_transactions"), "item_id").limit(most).select("item_id")
        floor = _kth_count(_triples(tx.join(F.broadcast(common), "item_id"), 1, n), k)
        most *= 4
    triples = stage(_triples(tx, floor or 1, n), "triples")
    bound = _kth_count(triples, k) or 0
    found = triples
    above = triples.where(F.col("support_count") > bound)
    if above.count() >= 4:  # as many as a set of four holds
        # fewer than ``k`` triples are above the bound, so these are few items
        members = above.select(F.explode("items").alias("item_id")).distinct()
        larger = union_levels(mine_levels(tx.join(F.broadcast(members), "item_id"), Fraction(100 * (bound + 1), n), None, n_transactions=n))
        found = found.unionByName(larger.select(*_SET).where(F.col("set_size") > 3))
    order = [F.desc("support_count"), F.asc("set_size"), F.asc("items")]
    best = found.orderBy(*order).limit(k).agg(F.sort_array(F.collect_list(F.struct((-F.col("support_count")).alias("less"), "set_size", "items"))).alias("best"))
    return best.select(F.posexplode("best").alias("place", "x")).select(
        (F.col("place") + 1).alias("rank"), "x.items", "x.set_size", (-F.col("x.less")).alias("support_count"),
        percent_1dp(-F.col("x.less"), F.lit(n)).alias("support_pct"),
    )


def _gains(masks: DataFrame, n: int) -> Callable[[int], list[int]]:
    """A function of the candidates taken (a bit each) that gives each candidate's further transactions.

    masks: how many transactions (count) hold which candidates (held). Few such rows are kept here, many stay in Spark.
    """
    if masks.count() <= broadcast_row_limit(masks.sparkSession):
        table = masks.toArrow()
        held, count = table.column("held").to_numpy(), table.column("count").to_numpy()

        def gains(taken: int) -> list[int]:
            free = np.where(held & taken == 0, count, 0)
            return [int(free[held >> k & 1 == 1].sum()) for k in range(n)]

        return gains

    def gains_in_spark(taken: int) -> list[int]:
        free = masks.where(F.col("held").bitwiseAND(F.lit(taken).cast("long")) == 0)
        holds = [F.col("held").bitwiseAND(F.lit(1 << k).cast("long")) != 0 for k in range(n)]
        return [x or 0 for x in free.agg(*[F.sum(F.when(x, F.col("count"))) for x in holds]).first()]

    return gains_in_spark


def covering_items(tx: DataFrame, n_transactions: int, most: int = 50) -> DataFrame:
    """Items chosen one after another, each in the most transactions that hold none of those before.

    Returns place, item_id, n_new, n_reached and reached_pct. Ties go to the smaller id; the choice ends early when
    no item reaches another transaction. An item's gain only falls as others are chosen. So one pass over
    the baskets counts all items, and the first of them compete until one that was left out could be better.
    """
    left = stage(transaction_baskets(tx).select("basket"), "baskets")
    chosen: list[tuple[int, int]] = []
    while len(chosen) < most:
        counts = left.select(F.explode("basket").alias("item")).groupBy("item").count()
        first = [tuple(x) for x in counts.orderBy(F.desc("count"), "item").limit(_CANDIDATES + 1).collect()]
        if not first:
            break
        candidates = [item for item, _ in first[:_CANDIDATES]]
        # (count, -item) of the best item that doesn't compete
        rival = (first[_CANDIDATES][1], -first[_CANDIDATES][0]) if len(first) > _CANDIDATES else (0, 0)
        bits = F.create_map(*[F.lit(x) for k, item in enumerate(candidates) for x in (item, 1 << k)])
        held = F.aggregate("basket", F.lit(0).cast("long"), lambda found, item: found.bitwiseOR(F.coalesce(bits[item].cast("long"), F.lit(0).cast("long"))))
        masks = stage(left.select(held.alias("held")).where("held != 0").groupBy("held").count(), "held-candidates")
        gains = _gains(masks, len(candidates))
        taken, before = 0, len(chosen)
        while len(chosen) < most:
            gain, item = max((n, -item) for n, item in zip(gains(taken), candidates))
            if gain == 0 or (gain, item) < rival:
                break
            chosen.append((-item, gain))
            taken |= 1 << candidates.index(-item)
        left = left.where(~F.arrays_overlap("basket", F.array(*[F.lit(item).cast("long") for item, _ in chosen[before:]])))
    rows, reached = [], 0
    for place, (item, gain) in enumerate(chosen, 1):
        reached += gain
        rows.append((place, item, gain, reached))
    table = tx.sparkSession.createDataFrame(rows, "place int, item_id long, n_new long, n_reached long")
    return table.withColumn("reached_pct", percent_1dp("n_reached", F.lit(n_transactions)))
