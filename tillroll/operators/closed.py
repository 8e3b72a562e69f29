"""Closed itemsets: the frequent sets that no larger set with the same transactions can stand in for.

The search never lists the subsets of a closed set, so a few receipts that
share dozens of items cost a few rows and not one for every combination.

Frequent items are numbered from the rarest to the most common, and a basket is
kept as the list of its numbers and as bits in a few long columns. One level
adds an item to each closed set of the level before. The bitwise AND over all
baskets that hold the result shows every item they share, which is its closure,
and a plain aggregation computes it, combined before the shuffle. A closure that
brings in an item numbered below the added one is reached on another way too;
leaving it out there makes every closed set appear exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import broadcast_row_limit, discard_staged, spread_wide_rows, stage, stage_with_path
from tillroll.functions.values import min_count, percent_1dp
from tillroll.operators.measures import ITEMSET_COLUMNS
from tillroll.operators.mining import check_support

#: Bits used of each long column; the sign bit stays free.
_BITS = 62


def _numbered_baskets(baskets: DataFrame, ids: list[int], words: list[str]) -> DataFrame:
    """Different baskets of the items ``ids`` as numbers (rest) and bits (``words``), with their weight."""
    spark = baskets.sparkSession
    numbers = spark.createDataFrame(list(enumerate(ids)), "number int, item long")
    if len(ids) <= broadcast_row_limit(spark):
        numbers = F.broadcast(numbers)
    bits = [
        F.expr(f"aggregate(filter(rest, x -> x div {_BITS} = {k}), 0L, (a, x) -> a | shiftleft(1L, x % {_BITS}))").alias(word)
        for k, word in enumerate(words)
    ]
    return (
        baskets.select("trans_id", F.explode("basket").alias("item"))
        .join(numbers, "item")
        .groupBy("trans_id")
        .agg(F.array_sort(F.collect_list("number")).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("weight"))
        .select(F.array().cast("array<int>").alias("prefix"), "rest", "weight", *bits)
    )


def _closures(extended: DataFrame, need: int, n_items: int, words: list[str]) -> DataFrame:
    """(prefix, item, support_count, added, words): closures of prefix and item that are found first here."""
    counted = extended.groupBy("prefix", "item").agg(
        F.sum("weight").alias("support_count"), *[F.bit_and(word).alias(word) for word in words]
    )
    nothing_below = " and ".join(
        f"case when item div {_BITS} > {k} then {word} = 0"
        f" when item div {_BITS} = {k} then {word} & (shiftleft(1L, item % {_BITS}) - 1) = 0 else true end"
        for k, word in enumerate(words)
    )
    shared = f"shiftright(get(array({', '.join(words)}), cast(x div {_BITS} as int)), x % {_BITS}) & 1 = 1"
    added = F.expr(f"filter(sequence(item, {n_items - 1}), x -> {shared})")
    return counted.where(F.col("support_count") >= need).where(nothing_below).withColumn("added", added)


def closed_itemsets(tx: DataFrame, s, catalog: DataFrame | None = None) -> DataFrame:
    """Frequent itemsets whose support falls with every further item; no size limit.

    Returns items, set_size, support_count and support_pct. Every frequent set lies within a returned one, and its
    own count is the highest of those that hold it. With ``catalog``, only its items are mined, while every transaction counts in N.
    """
    check_support(s)
    spark = tx.sparkSession
    baskets = tx.where("trans_id is not null").groupBy("trans_id").agg(F.collect_set("item_id").alias("basket")).persist()
    try:
        n = baskets.count()
        need = min_count(s, n)
        frequent = baskets.select(F.explode("basket").alias("item_id")).groupBy("item_id").count().where(F.col("count") >= need)
        if catalog is not None:
            frequent = frequent.join(catalog.select("item_id"), "item_id", "left_semi")
        # at most 100/s times the mean basket size
        counts = sorted((count, item) for item, count in frequent.collect())
        everywhere = [item for count, item in counts if count == n]
        ids = [item for count, item in counts if count < n]
        words = [f"bits_{k}" for k in range(-(-len(ids) // _BITS))]
        found = [spark.createDataFrame([(everywhere, n)] if everywhere else [], "items array<long>, support_count long")]
        if ids:
            rows, path = stage_with_path(_numbered_baskets(baskets, ids, words), "numbered-baskets")
    finally:
        baskets.unpersist()
    while ids:
        extended = spread_wide_rows(rows, "rest").select(
            "prefix", F.posexplode("rest").alias("place", "item"), "rest", "weight", *words
        )
        level = stage(_closures(extended, need, len(ids), words), "closed-sets")
        if level.isEmpty():
            discard_staged(spark, path)
            break
        whole = F.concat("prefix", "added")
        names = F.array(*[F.lit(item).cast("long") for item in ids])
        items = F.concat(F.transform(whole, lambda x: F.get(names, x)), F.array(*[F.lit(x) for x in everywhere]).cast("array<long>"))
        found.append(level.select(F.array_sort(items).alias("items"), "support_count"))
        closure = level.select("prefix", "item", "added", *[F.col(word).alias(f"closed_{word}") for word in words])
        further = extended.join(closure, ["prefix", "item"]).select(
            whole.alias("prefix"),
            F.array_except(F.expr("slice(rest, place + 2, size(rest))"), "added").alias("rest"),
            "weight",
            *[F.expr(f"{word} & ~closed_{word}").alias(word) for word in words],
        )
        previous = path
        rows, path = stage_with_path(further.where(F.size("rest") > 0), "projected-baskets")
        discard_staged(spark, previous)
    sets = found[0]
    for level in found[1:]:
        sets = sets.unionByName(level)
    return sets.select(
        "items", F.size("items").cast("long").alias("set_size"), "support_count", percent_1dp("support_count", F.lit(n)).alias("support_pct")
    ).select(*ITEMSET_COLUMNS)
