"""Approximate answers for screening very large loads.

Counts of distinct transactions use HyperLogLog++ (``approx_count_distinct``)
with a 1% relative standard deviation: one pass, fixed memory per group, and
partial sketches merged across the shuffle. Sampling picks whole
transactions by a hash of their id, so every line of a chosen receipt is
kept and the sample is the same on every run and every retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import mining
from tillroll.operators.measures import transaction_count
from tillroll.operators.pairs import PairSource
from tillroll.plans.common import Inputs

_RSD = 0.01
# 1.2% standard error; a sketch holds only what a rare item needs, however many items a task has
_SKETCH_BITS = 13


def approx_item_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated transactions per item (the item list itself is exact)."""
    tx = Inputs(spark, source_dir).tx
    held = tx.where(F.col("trans_id").isNotNull() & F.col("item_id").isNotNull())
    return held.groupBy("item_id").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("trans_id", _SKETCH_BITS)), F.lit(1))
        .cast("long")
        .alias("est_transactions")
    )


def approx_transaction_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct transactions."""
    tx = Inputs(spark, source_dir).tx
    return tx.agg(F.approx_count_distinct("trans_id", _RSD).cast("long").alias("est_transactions"))


def sample_transactions(tx: DataFrame, fraction: float) -> DataFrame:
    """Lines of a deterministic ``fraction`` of transactions, chosen by id hash."""
    place = F.shiftrightunsigned(F.xxhash64("trans_id"), 11) / F.lit(float(1 << 53))
    return tx.where(F.col("trans_id").isNotNull() & (place < F.lit(float(fraction))))


# Sampled percentages must stay within 0.5 points of the truth with
# probability 0.99 for every set, including sets near 50% support, whose
# sampling error is largest: z(0.995) * sqrt(0.25 / n) <= 0.45 points (0.05
# is left for rounding to one decimal) needs n >= 81,900 sampled receipts.
_MIN_SAMPLE = 82_000


def sample_fraction(n_transactions: int, fraction: float, min_sample: int = _MIN_SAMPLE) -> float:
    """``fraction``, raised where needed so the sample holds ``min_sample`` receipts."""
    if n_transactions <= 0:
        return 1.0
    return min(1.0, max(fraction, min_sample / n_transactions))


def sampled_frequent_itemsets(
    spark: SparkSession,
    source_dir: str,
    s=1,
    K=3,
    fraction=0.1,
    exact_below=100_000,
    min_sample=_MIN_SAMPLE,
) -> DataFrame:
    """Frequent itemsets mined on a sample of whole transactions.

    Inputs with fewer than ``exact_below`` transactions are mined whole, so
    the estimate is exact there. Larger inputs are sampled at ``fraction``,
    but never below ``min_sample`` receipts. The default keeps every estimate
    within half a point (see :data:`_MIN_SAMPLE`); from about 820,000 transactions on the
    sample is exactly ``fraction``.
    """
    inp = Inputs(spark, source_dir)
    if inp.n < exact_below:
        tx, n = inp.tx, inp.n
    else:
        share = sample_fraction(inp.n, fraction, min_sample)
        tx = inp.tx if share >= 1.0 else sample_transactions(inp.tx, share)
        n = transaction_count(tx)
    found = mining.frequent_itemsets(tx, s, K, n_transactions=n)
    return found.select(
        "items", "set_size", F.col("support_pct").alias("est_support_pct")
    )


def approx_top_pairs(
    spark: SparkSession, source_dir: str, k=100, relative_error=0.02, pilot=0.01
) -> DataFrame:
    """The ``k`` most common pairs, counted on a transaction sample when counts are large.

    A ``pilot`` share of the transactions gives a count that the ``k``-th pair
    reaches, less five standard deviations. The sample is then chosen so that this pair is expected to
    appear at least ``(4/relative_error)^2`` times in it (four standard
    deviations inside the error bound). Only when that needs the whole input are all
    baskets built; the counts are then exact.
    """
    tx = Inputs(spark, source_dir).tx
    fraction = 1.0
    tried = PairSource(sample_transactions(tx, pilot))
    try:
        seen = tried.top_pair_floor(k)
    finally:
        tried.release()
    if seen > 5 * seen**0.5:
        floor = (seen - 5 * seen**0.5) / pilot
        fraction = min(1.0, (4.0 / relative_error) ** 2 / floor)
    source = PairSource(tx if fraction >= 1.0 else sample_transactions(tx, fraction))
    try:
        # no pair of the top k is rarer than the k-th among the most common items
        counted = source.pair_counts(source.top_pair_floor(k))
    finally:
        source.release()
    counted = counted.withColumn(
        "est_count", F.round(F.col("n_both") / F.lit(fraction)).cast("long")
    )
    best = counted.orderBy(F.col("est_count").desc(), "item_a", "item_b").limit(k)
    order = Window.orderBy(F.col("est_count").desc(), "item_a", "item_b")
    return best.withColumn("rank", F.row_number().over(order)).select(
        F.col("rank").cast("int").alias("rank"), "item_a", "item_b", "est_count"
    )
