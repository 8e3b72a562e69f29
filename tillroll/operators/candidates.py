"""Candidate sets for level-wise search, and the steps around them.

These are the search loop's steps exposed as operators over any table of
sets, so users can propose, prune and score their own bundles:

* ``generate_candidates``: distinct ``k``-item unions of two different sets
  of any sizes (wider than the textbook prefix join);
* ``prune_candidates``: keep a ``k``-set only if all its ``(k-1)``-subsets
  are known frequent sets;
* ``extend_itemsets``: count new candidates and append those reaching the
  support threshold to an earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import broadcast_row_limit, stage
from tillroll.functions.values import canonical_set, reaches_share
from tillroll.operators.measures import ITEMSET_COLUMNS, transaction_count
from tillroll.operators.support import itemset_support


def singleton_itemsets(catalog: DataFrame) -> DataFrame:
    """One single-item set per distinct catalog id, sold or not."""
    return (
        catalog.where(F.col("item_id").isNotNull())
        .select("item_id")
        .distinct()
        .select(F.array("item_id").alias("items"))
    )


def dedupe_itemsets(sets: DataFrame, items_col: str = "items") -> DataFrame:
    """One row per distinct canonical set, with how many input rows had it."""
    canon = canonical_set(items_col)
    return (
        sets.select(canon.alias("items"))
        .where(F.col("items").isNotNull() & (F.size("items") > 0))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("n_bundles"))
        .select("items", F.size("items").cast("long").alias("set_size"), "n_bundles")
    )


def pair_off(left: DataFrame, right: DataFrame, right_rows: int, condition) -> DataFrame:
    """All (left, right) row pairs meeting ``condition`` where no equi-key exists.

    The right side is broadcast when its row count fits the broadcast limit;
    beyond it, the left side is spread over a bucket for each shuffle
    partition and the right side replicated once per bucket, so the product is computed by a balanced
    shuffle join instead of one oversized broadcast.
    """
    spark = left.sparkSession
    if right_rows <= broadcast_row_limit(spark):
        return left.join(F.broadcast(right), condition, "inner")
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = F.sequence(F.lit(0), F.lit(n_buckets - 1))
    left_b = left.withColumn("_bucket", F.pmod(F.xxhash64(*left.columns), F.lit(n_buckets)))
    right_b = right.withColumn("_bucket", F.explode(buckets))
    return left_b.join(right_b, "_bucket").where(condition).drop("_bucket")


def _spread_busy(left: DataFrame, right: DataFrame, sets_a_part: int) -> tuple[DataFrame, DataFrame]:
    """Add ``part`` to both sides of a join on the member ``m``, so that no key holds too much work.

    A member of more than ``sets_a_part`` sets is busy: its left rows are dealt out over
    parts of that size, and its right rows go to each part. Other members have one part.
    """
    busy = stage(
        left.groupBy("m").agg(F.ceil(F.count("*") / sets_a_part).alias("parts")).where("parts > 1"), "busy-members"
    )
    if busy.count() <= broadcast_row_limit(left.sparkSession):
        busy = F.broadcast(busy)
    parts = F.coalesce("parts", F.lit(1))
    dealt = left.join(busy, "m", "left").withColumn("part", F.pmod(F.xxhash64("a"), parts)).drop("parts")
    copied = right.join(busy, "m", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return dealt, copied.drop("parts")


def generate_candidates(sets: DataFrame, k: int, sets_a_part: int = 5000) -> DataFrame:
    """Distinct ``k``-item unions of two different input sets of any sizes.

    The sets that hold a common member are joined in parts of about ``sets_a_part``.
    """
    base = (
        sets.select(canonical_set("items").alias("items"))
        .where(F.size("items") > 0)
        .where(F.size("items") <= k)
        .distinct()
        .withColumn("n", F.size("items"))
    )
    a = base.select(F.col("items").alias("a"), F.col("n").alias("na"))
    b = base.select(F.col("items").alias("b"), F.col("n").alias("nb"))

    # Sets sharing at least one member meet on that member (an equi-join). Sizes
    # and the number of shared members tell which unions have k items, and a pair
    # that meets on several members is kept for the least of them only.
    a_m, b_m = _spread_busy(
        a.select("a", "na", F.explode("a").alias("m")), b.select("b", "nb", F.explode("b").alias("m")), sets_a_part
    )
    shared = F.array_intersect("a", "b")
    overlapping = (
        a_m.join(b_m, ["m", "part"])
        .where((F.col("na") + F.col("nb") > k) & (F.col("a") < F.col("b")))
        .where((F.size(shared) == F.col("na") + F.col("nb") - k) & (F.array_min(shared) == F.col("m")))
        .select(F.array_sort(F.array_union("a", "b")).alias("items"))
    )

    # Disjoint sets of sizes summing to k have no shared key: pair them off,
    # broadcasting the smaller sets.
    disjoint = None
    sizes = [r[0] for r in base.select("n").distinct().collect()]
    for na in sizes:
        nb = k - na
        if nb < na or nb not in sizes:
            continue
        left = a.where(F.col("na") == nb).select(F.col("a").alias("big"))
        right = b.where(F.col("nb") == na).select(F.col("b").alias("small"))
        right_rows = right.count()
        cond = ~F.arrays_overlap("big", "small") & (
            (F.lit(na) != F.lit(nb)) | (F.col("big") < F.col("small"))
        )
        part = pair_off(left, right, right_rows, cond).select(
            F.array_sort(F.concat("big", "small")).alias("items")
        )
        disjoint = part if disjoint is None else disjoint.unionByName(part)
    out = overlapping if disjoint is None else overlapping.unionByName(disjoint)
    return out.distinct()


def subsets_dropping_one(sets: DataFrame) -> DataFrame:
    """(items, subset) for each way of removing one member from a set."""
    return sets.select("items", F.explode("items").alias("_drop")).select(
        "items", F.array_remove("items", F.col("_drop")).alias("subset")
    )


def prune_candidates(candidates: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Candidates whose every one-smaller subset is among ``itemsets``."""
    cands = candidates.select("items").distinct().where(F.size("items") >= 2)
    known = itemsets.select(F.col("items").alias("subset")).distinct()
    found = (
        subsets_dropping_one(cands)
        .join(known, "subset", "left_semi")
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("n_found"))
    )
    return found.where(F.col("n_found") == F.size("items")).select("items")


def next_candidates(level: DataFrame) -> DataFrame:
    """Sets one item larger than those of ``level`` whose every one-smaller subset is in it.

    level: distinct sorted sets of one size, two or more. Two of them that differ in the last
    item only make a candidate.
    """
    start = F.slice("items", F.lit(1), F.size("items") - 1)
    ends = level.select(start.alias("start"), F.element_at("items", -1).alias("last"))
    pairs = ends.join(ends.withColumnRenamed("last", "next"), "start").where("last < next")
    return prune_candidates(pairs.select(F.concat("start", F.array("last", "next")).alias("items")), level)


def extend_itemsets(
    tx: DataFrame,
    itemsets: DataFrame,
    candidates: DataFrame,
    s,
    n_transactions: int | None = None,
) -> DataFrame:
    """Earlier itemsets plus the new candidates that reach ``s`` percent."""
    n = transaction_count(tx) if n_transactions is None else n_transactions
    new = (
        candidates.select(canonical_set("items").alias("items"))
        .where(F.size("items") > 0)
        .distinct()
        .join(itemsets.select("items"), "items", "left_anti")
    )
    scored = itemset_support(tx, new, n_transactions=n).where(
        reaches_share("support_count", F.lit(n), s)
    )
    return itemsets.select(*ITEMSET_COLUMNS).unionByName(scored.select(*ITEMSET_COLUMNS))
