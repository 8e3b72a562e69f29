"""Transaction counts and single-item support.

A transaction is a non-null ``trans_id``. It *holds* an item when some line
pairs the two; lines with a null id hold nothing and repeated lines change
nothing. ``N`` counts every transaction, including those whose items are all
null or uncatalogued, because support is a share of all receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.values import percent_1dp, reaches_share

ITEMSET_COLUMNS = ["items", "set_size", "support_count", "support_pct"]


def holdings(tx: DataFrame, item_col: str = "item_id") -> DataFrame:
    """Distinct (trans_id, item) pairs with both ids present."""
    return (
        tx.where(F.col("trans_id").isNotNull() & F.col(item_col).isNotNull())
        .select("trans_id", item_col)
        .distinct()
    )


def transaction_count_frame(tx: DataFrame) -> DataFrame:
    """One row, ``n_transactions``: distinct non-null transaction ids."""
    return tx.agg(F.count_distinct("trans_id").cast("long").alias("n_transactions"))


def transaction_count(tx: DataFrame) -> int:
    """``N`` as a Python int (one small aggregation job)."""
    return int(transaction_count_frame(tx).first()[0])


def restrict_to_catalog(tx: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines whose item is catalogued; repeats and null transaction ids stay.

    A left-semi join: a catalog id listed on several versions never
    multiplies lines, and Catalyst broadcasts the catalog side only when its
    measured size is under the broadcast threshold.
    """
    ids = catalog.select("item_id").where(F.col("item_id").isNotNull())
    return tx.join(ids, "item_id", "left_semi").select(*tx.columns)


def _item_counts(tx: DataFrame, count_rows: bool) -> DataFrame:
    if count_rows:
        return (
            tx.where(F.col("item_id").isNotNull())
            .groupBy("item_id")
            .agg(F.count(F.lit(1)).alias("support_count"))
        )
    return (
        holdings(tx)
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("support_count"))
    )


def as_itemsets(counts: DataFrame, n_transactions: int) -> DataFrame:
    """Shape (item_id, support_count) rows as one-item itemsets."""
    return counts.select(
        F.array(F.col("item_id")).alias("items"),
        F.lit(1).cast("long").alias("set_size"),
        F.col("support_count").cast("long").alias("support_count"),
        percent_1dp(F.col("support_count"), F.lit(n_transactions)).alias("support_pct"),
    )


def item_support(
    tx: DataFrame,
    catalog: DataFrame | None = None,
    count_rows: bool = False,
    n_transactions: int | None = None,
) -> DataFrame:
    """Support count and percentage of every item sold.

    ``count_rows=True`` counts lines instead of distinct transactions, the
    way a line-level count treats re-sent and repeated scans.
    """
    n = transaction_count(tx) if n_transactions is None else n_transactions
    counts = _item_counts(tx, count_rows)
    return as_itemsets(counts if catalog is None else restrict_to_catalog(counts, catalog), n)


def frequent_items(
    tx: DataFrame,
    s,
    catalog: DataFrame | None = None,
    count_rows: bool = False,
    n_transactions: int | None = None,
) -> DataFrame:
    """Items held by at least ``s`` percent of transactions, compared exactly."""
    n = transaction_count(tx) if n_transactions is None else n_transactions
    counts = _item_counts(tx, count_rows).where(reaches_share("support_count", F.lit(n), s))
    # only the few frequent items are looked up in the catalog, not every sales line
    return as_itemsets(counts if catalog is None else restrict_to_catalog(counts, catalog), n)
