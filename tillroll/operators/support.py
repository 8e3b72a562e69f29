"""Support of given item sets: relational division without a cross product.

A transaction holds a set when it holds every member. Each set is listed under
the pair of its two rarest members. The list is small beside the sales lines, so
it is sent to the baskets: every pair of items in a basket looks up the sets
listed under it, and the basket is checked for their other members on the spot.
Baskets are built by one shuffle and move no further, however many sets they
hold; counts are summed up in each task before they are shuffled. A very long list
is sent in parts, and each part looks at its own pairs only, so that all parts
together look at every pair once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.functions.values import percent_1dp
from tillroll.operators.baskets import transaction_baskets
from tillroll.operators.measures import ITEMSET_COLUMNS, transaction_count

_BYTES_AT_ONCE = 32 << 20  # of listed sets sent to the baskets; about 300,000 sets of three items


def _listed(tx: DataFrame, sets: DataFrame) -> DataFrame:
    """(low, high, items): each set under its two rarest members; sets with an unsold member drop out.

    A single item is listed under itself twice. Rarity goes by sales lines, which need no shuffle to count.
    """
    sold = tx.where("trans_id is not null and item_id is not null").groupBy("item_id").agg(F.count("*").alias("n_lines"))
    members = sets.select("items").distinct().select("items", F.explode("items").alias("item_id"))
    by_rarity = F.array_sort(F.collect_list(F.struct("n_lines", "item_id")))
    ranked = members.join(sold, "item_id").groupBy("items").agg(by_rarity.alias("ranked")).where(F.size("ranked") == F.size("items"))
    first = F.col("ranked")[0]["item_id"]
    second = F.coalesce(F.get("ranked", F.lit(1))["item_id"], first)
    return ranked.select(F.least(first, second).alias("low"), F.greatest(first, second).alias("high"), "items")


def _held(baskets: DataFrame, listed: DataFrame, own: Column | None = None) -> DataFrame:
    """(items, trans_id) pairs of the listed sets and the baskets holding them.

    own: on ``low``, which pairs to look up; all of them by default.
    """
    firsts = baskets.select("trans_id", "basket", F.explode("basket").alias("low"))
    if own is not None:
        firsts = firsts.where(own)
    pairs = firsts.select("trans_id", "basket", "low", F.explode("basket").alias("high"))
    whole = (F.size("items") <= 2) | F.forall("items", lambda x: F.array_contains(F.col("basket"), x))
    return pairs.where("low <= high").join(F.broadcast(listed), ["low", "high"]).where(whole).select("items", "trans_id")


def _match(tx: DataFrame, sets: DataFrame, result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``result`` of the (items, trans_id) matches, which must treat each set by itself.

    More sets than are sent at once are matched in several passes over the stored baskets.
    """
    listed = stage(_listed(tx, sets), "listed-sets")
    n_bytes = F.coalesce(F.sum(F.size("items") * 8 + 64), F.lit(0)).alias("n_bytes")
    total = listed.agg(n_bytes).first()["n_bytes"]
    if total <= _BYTES_AT_ONCE:
        return result(_held(transaction_baskets(tx), listed))
    baskets = stage(transaction_baskets(tx), "baskets")
    of_pass = F.pmod(F.xxhash64("low"), F.lit(-(-total * 5 // (_BYTES_AT_ONCE * 4))))  # a hash deals them out unevenly
    found = []
    for number, size in sorted(listed.groupBy(of_pass.alias("pass")).agg(n_bytes).collect()):
        parts = -(-size // (2 * _BYTES_AT_ONCE))  # more than one if very many sets share an item
        for part in range(parts):
            own = listed.where((of_pass == number) & (F.pmod(F.xxhash64("items"), F.lit(parts)) == part))
            found.append(stage(result(_held(baskets, own, of_pass == number)), "matches"))
    return reduce(DataFrame.unionByName, found)


def matching_transactions(tx: DataFrame, sets: DataFrame) -> DataFrame:
    """(items, trans_id) for every transaction holding all members of a set.

    ``sets.items`` must be canonical (sorted, distinct, no nulls, non-empty);
    repeated sets give one row per transaction.
    """
    return _match(tx, sets, lambda matches: matches)


def itemset_support(
    tx: DataFrame, sets: DataFrame, n_transactions: int | None = None
) -> DataFrame:
    """Count and percentage of each given set, zero for sets nobody bought."""
    n = transaction_count(tx) if n_transactions is None else n_transactions
    distinct_sets = sets.select("items").distinct()
    counted = F.count(F.lit(1)).alias("support_count")
    counts = stage(_match(tx, distinct_sets, lambda matches: matches.groupBy("items").agg(counted)), "set-counts")
    return (
        distinct_sets.join(counts, "items", "left")
        .select(
            "items",
            F.size("items").cast("long").alias("set_size"),
            F.coalesce("support_count", F.lit(0)).cast("long").alias("support_count"),
        )
        .withColumn("support_pct", percent_1dp("support_count", F.lit(n)))
        .select(*ITEMSET_COLUMNS)
    )
