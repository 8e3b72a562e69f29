"""Per-transaction baskets: the one shuffle most basket jobs need.

Grouping the lines by transaction once gives each transaction's distinct
items as an array. Item counts, filtered baskets and containment checks are
then derived from that table: counting explodes it (partial aggregation
keeps the shuffle to one row per item and task), and filtering items out of
baskets regroups rows that are already partitioned by transaction, so it
needs no second shuffle of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import broadcast_row_limit


def transaction_baskets(tx: DataFrame) -> DataFrame:
    """(trans_id, basket): distinct non-null items of every transaction with any."""
    return (
        tx.where(F.col("trans_id").isNotNull() & F.col("item_id").isNotNull())
        .groupBy("trans_id")
        .agg(F.collect_set("item_id").alias("basket"))
    )


def basket_items(baskets: DataFrame) -> DataFrame:
    """(trans_id, item_id) holdings read back from baskets."""
    return baskets.select("trans_id", F.explode("basket").alias("item_id"))


def item_counts(baskets: DataFrame) -> DataFrame:
    """(item_id, n_transactions) from baskets."""
    return basket_items(baskets).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_transactions")
    )


def keep_items(baskets: DataFrame, keep: DataFrame, n_keep: int) -> DataFrame:
    """Baskets reduced to the items in ``keep`` (sorted); empty baskets dropped.

    ``keep`` is broadcast when its counted size fits; the regroup by
    transaction reuses the baskets' own partitioning.
    """
    side = keep.select("item_id")
    if n_keep <= broadcast_row_limit(baskets.sparkSession):
        side = F.broadcast(side)
    return (
        basket_items(baskets)
        .join(side, "item_id", "left_semi")
        .groupBy("trans_id")
        .agg(F.array_sort(F.collect_list("item_id")).alias("basket"))
    )
