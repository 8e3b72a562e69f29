"""Level-wise frequent-itemset mining (Apriori) on DataFrames.

The search grows prefixes inside each basket, so it only ever counts sets
that occur in some transaction:

1. Count single items per (segment, item) and keep those reaching the
   threshold. ``N`` includes every transaction, so it is fixed beforehand.
2. Build each basket as the sorted array of its *frequent* items and merge
   identical baskets into one weighted row. Rare items can never be part of
   a frequent set, which keeps wide baskets narrow.
3. Level ``k`` keeps rows ``(prefix, rest, weight)`` where ``prefix`` is a
   frequent ``(k-1)``-set and ``rest`` the basket items after its last
   member. ``posexplode(rest)`` appends one item; the weights are summed per
   new prefix (partial aggregation absorbs hot items before the shuffle),
   and rows whose prefix reached the threshold carry on to the next level.
4. Every level is written to the staging folder, which cuts lineage and
   gives the next level's join exact sizes. The search stops at the size
   limit or at an empty level.

Segmented mining (per store, per month, ...) adds the segment to every key,
with the threshold measured against each segment's own transaction count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import (
    broadcast_row_limit,
    discard_staged,
    spread_wide_rows,
    stage,
    stage_with_path,
)
from tillroll.functions.values import as_fraction, min_count, percent_1dp, reaches_share
from tillroll.operators.measures import ITEMSET_COLUMNS, frequent_items

_N = "_n_segment"


def _maybe_broadcast(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast only when the row count is known to fit the limit."""
    return F.broadcast(df) if n_rows <= broadcast_row_limit(df.sparkSession) else df


def check_support(s) -> None:
    """Mining needs a positive support: at zero every absent set would qualify.

    Above 100 percent nothing qualifies, and the results are empty.
    """
    if as_fraction(s) <= 0:
        raise ValueError(f"minimum support must be above 0, got {s}")


class _Totals:
    """Attaches the denominator (N, or N per segment) to count rows."""

    def __init__(self, segment_cols: Sequence[str], n_transactions=None, segment_sizes=None):
        self.segment_cols = list(segment_cols)
        self.n_transactions = n_transactions
        self.segment_sizes = segment_sizes

    def attach(self, df: DataFrame) -> DataFrame:
        if not self.segment_cols:
            return df.withColumn(_N, F.lit(int(self.n_transactions)).cast("long"))
        sizes = self.segment_sizes.select(*self.segment_cols, F.col("n").cast("long").alias(_N))
        return df.join(sizes, self.segment_cols)


def _finish(df: DataFrame, totals: _Totals, keep_total_as: str | None) -> DataFrame:
    seg = totals.segment_cols
    cols = [
        *seg,
        "items",
        F.col("set_size").cast("long").alias("set_size"),
        F.col("support_count").cast("long").alias("support_count"),
    ]
    if keep_total_as:
        cols.append(F.col(_N).alias(keep_total_as))
    cols.append(percent_1dp("support_count", _N).alias("support_pct"))
    return df.select(*cols)


class Levels(list):
    """Mined levels (element ``k-1`` holds the ``k``-sets) and the N they were measured on."""

    n_transactions: int | None = None


def mine_levels(
    lines: DataFrame,
    s,
    max_size: int | None,
    *,
    item_col: str = "item_id",
    segment_aggs: dict | None = None,
    n_transactions: int | None = None,
    keep_total_as: str | None = None,
    catalog: DataFrame | None = None,
    allowed: str | None = None,
) -> Levels:
    """Frequent itemsets level by level; element ``k-1`` holds the ``k``-sets.

    ``lines`` has ``trans_id`` and the item column; nulls and repeats are
    allowed. ``segment_aggs`` maps segment names to aggregate expressions
    giving, per transaction, the array of segments it belongs to (for
    example ``collect_set("store_id")``); sets are then mined inside each
    segment against that segment's transaction count. Each returned frame is
    staged and has ``[*segments, items, set_size, support_count, (total),
    support_pct]``.

    With ``catalog``, only catalogued items are mined while every
    transaction still counts in N. Without ``n_transactions``, N is read off
    the basket table, which holds one row per transaction anyway.

    ``allowed`` is an SQL condition on ``items`` that leaves out sets of two or
    more before they are counted. A set it leaves out must not be part of one it allows.
    """
    check_support(s)
    segment_aggs = dict(segment_aggs or {})
    seg = list(segment_aggs)
    limit = None if max_size is None else max(int(max_size), 1)

    # One shuffle by transaction builds every basket (and, for segmented
    # mining, the transaction's segments in the same aggregation); partial
    # aggregation drops repeated lines before they leave the map side. The
    # baskets are cached so the single-item counts and the frequent-item
    # baskets below reuse this partitioning instead of shuffling the lines
    # again. A lost cached block is recomputed from this one shuffle.
    usable = lines.where(F.col("trans_id").isNotNull())
    aggs = [F.collect_set(item_col).alias("basket")]
    aggs += [expr.alias(name) for name, expr in segment_aggs.items()]
    all_baskets = usable.groupBy("trans_id").agg(*aggs)
    for name in seg:
        all_baskets = all_baskets.withColumn(name, F.explode(name))
    all_baskets = all_baskets.select(*seg, "trans_id", "basket").persist()
    if seg:
        sizes = stage(all_baskets.groupBy(*seg).agg(F.count(F.lit(1)).alias("n")), "segments")
        totals = _Totals(seg, None, sizes)
    else:
        if n_transactions is None:
            n_transactions = all_baskets.count()
        totals = _Totals(seg, n_transactions, None)
    try:
        members = all_baskets.select(*seg, "trans_id", F.explode("basket").alias("item"))
        level1 = totals.attach(
            members.groupBy(*seg, "item").agg(F.count(F.lit(1)).alias("support_count"))
        ).where(reaches_share("support_count", _N, s))
        if catalog is not None:
            # only frequent items are looked up, and later levels build on these
            level1 = level1.join(catalog.select(F.col("item_id").alias("item")), "item", "left_semi")
        level1 = stage(
            _finish(
                level1.select(
                    *seg,
                    F.array("item").alias("items"),
                    F.lit(1).alias("set_size"),
                    "support_count",
                    _N,
                ),
                totals,
                keep_total_as or _N,
            ),
            "level-1",
        )
        levels = Levels([level1])
        levels.n_transactions = n_transactions
        n_level = level1.count()
        if n_level == 0 or limit == 1:
            all_baskets.unpersist()
            return _drop_totals(levels, keep_total_as)

        frequent_ids = level1.select(*seg, F.col("items")[0].alias("item"))
        baskets = (
            members.join(_maybe_broadcast(frequent_ids, n_level), [*seg, "item"], "left_semi")
            .groupBy(*seg, "trans_id")
            .agg(F.array_sort(F.collect_list("item")).alias("basket"))
            .where(F.size("basket") >= 2)
            .groupBy(*seg, "basket")
            .agg(F.count(F.lit(1)).alias("weight"))
        )
        # For pairs the weighted baskets have one consumer, so they stay a
        # lazy plan over the cached baskets; deeper searches stage them.
        scratch = []
        if limit != 2:
            baskets, baskets_path = stage_with_path(baskets, "baskets")
            scratch.append(baskets_path)
    except BaseException:
        all_baskets.unpersist()
        raise
    if limit != 2:
        all_baskets.unpersist()
    # Intermediate tables (weighted baskets, extension rows) can be as large
    # as the input; each is deleted once the next level no longer needs it.

    rows = spread_wide_rows(
        baskets.select(
            *seg,
            F.posexplode("basket").alias("pos", "item"),
            "basket",
            "weight",
        ).select(
            *seg,
            F.array("item").alias("prefix"),
            F.slice("basket", F.col("pos") + 2, F.size("basket") - F.col("pos") - 1).alias(
                "rest"
            ),
            "weight",
        ),
        "rest",
    )

    k = 2
    while limit is None or k <= limit:
        extended = (
            rows.where(F.size("rest") > 0)
            .select(*seg, "prefix", F.posexplode("rest").alias("pos", "item"), "rest", "weight")
            .select(
                *seg,
                F.concat("prefix", F.array("item")).alias("items"),
                F.slice("rest", F.col("pos") + 2, F.size("rest") - F.col("pos") - 1).alias("rest"),
                "weight",
            )
        )
        if allowed is not None:
            extended = extended.where(allowed)
        counted = totals.attach(
            extended.groupBy(*seg, "items").agg(F.sum("weight").alias("support_count"))
        ).where(reaches_share("support_count", _N, s))
        level = stage(
            _finish(counted.withColumn("set_size", F.lit(k)), totals, keep_total_as or _N),
            f"level-{k}",
        )
        n_level = level.count()
        if n_level == 0:
            break
        levels.append(level)
        if limit is not None and k == limit:
            break
        survivors = level.select(*seg, "items")
        rows, rows_path = stage_with_path(
            extended.where(F.size("rest") > 0)
            .join(_maybe_broadcast(survivors, n_level), [*seg, "items"], "left_semi")
            .select(*seg, F.col("items").alias("prefix"), "rest", "weight"),
            f"rows-{k}",
        )
        for path in scratch:
            discard_staged(lines.sparkSession, path)
        scratch = [rows_path]
        k += 1
    for path in scratch:
        discard_staged(lines.sparkSession, path)
    all_baskets.unpersist()
    return _drop_totals(levels, keep_total_as)


def _drop_totals(levels: Levels, keep_total_as: str | None) -> Levels:
    out = Levels(_drop_total(lv, keep_total_as) for lv in levels)
    out.n_transactions = levels.n_transactions
    return out


def _drop_total(level: DataFrame, keep_total_as: str | None) -> DataFrame:
    return level if keep_total_as else level.drop(_N)


def union_levels(levels: list[DataFrame]) -> DataFrame:
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def fpgrowth_itemsets(
    tx: DataFrame, s, K: int | None = None, catalog: DataFrame | None = None
) -> DataFrame:
    """Frequent itemsets by MLlib's FP-growth, for deep searches without a size limit.

    FP-growth takes support as a fraction of its input rows, so every
    transaction is passed as one basket (empty ones included, which keeps N
    right), the fraction is set half a count below the exact minimum, and
    the counts are then checked exactly. It has no size limit: ``K`` only
    filters the result, so use it where deep sets are wanted.
    """
    from pyspark.ml.fpm import FPGrowth

    check_support(s)
    usable = tx.where(F.col("trans_id").isNotNull())
    member = F.col("item_id")
    if catalog is not None:
        ids = (
            catalog.where(F.col("item_id").isNotNull())
            .select("item_id")
            .distinct()
            .withColumn("_catalogued", F.lit(True))
        )
        usable = usable.join(ids, "item_id", "left")
        member = F.when(F.col("_catalogued"), F.col("item_id"))
    baskets = stage(
        usable.groupBy("trans_id").agg(F.collect_set(member).alias("basket")), "fp-baskets"
    )
    n = baskets.count()
    need = min_count(s, n)
    empty = baskets.sparkSession.createDataFrame(
        [], "items array<bigint>, set_size bigint, support_count bigint, support_pct double"
    )
    if n == 0 or need > n:
        return empty
    model = FPGrowth(itemsCol="basket", minSupport=(need - 0.5) / n).fit(baskets)
    found = model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("support_count")
    ).where(reaches_share("support_count", F.lit(n), s))
    if K is not None:
        found = found.where(F.size("items") <= max(int(K), 1))
    return found.select(
        "items",
        F.size("items").cast("long").alias("set_size"),
        "support_count",
        percent_1dp("support_count", F.lit(n)).alias("support_pct"),
    )


def frequent_itemsets(
    tx: DataFrame,
    s,
    K: int | None,
    catalog: DataFrame | None = None,
    n_transactions: int | None = None,
    method: str = "levelwise",
    count_rows: bool = False,
) -> DataFrame:
    """All sets of 1 to ``K`` distinct items held by at least ``s`` percent of
    transactions (``K=None``: no limit; ``K < 1`` acts as 1).

    ``N`` counts every transaction, before the optional catalog restriction.
    ``method="fpgrowth"`` uses :func:`fpgrowth_itemsets` instead of the
    level-wise search. ``count_rows`` counts single items by lines, as
    :func:`tillroll.operators.measures.frequent_items` does; larger sets still
    count transactions.
    """
    if count_rows:
        larger, n = frequent_itemsets_and_n(tx, s, K, catalog=catalog)
        single = frequent_items(tx, s, catalog=catalog, count_rows=True, n_transactions=n)
        return single.unionByName(larger.where(F.col("set_size") > 1))
    if method == "fpgrowth":
        return fpgrowth_itemsets(tx, s, K, catalog=catalog)
    if method != "levelwise":
        raise ValueError(f"method must be 'levelwise' or 'fpgrowth', got {method!r}")
    return union_levels(
        mine_levels(tx, s, K, catalog=catalog, n_transactions=n_transactions)
    ).select(*ITEMSET_COLUMNS)


def frequent_itemsets_and_n(
    tx: DataFrame, s, K: int | None, catalog: DataFrame | None = None
) -> tuple[DataFrame, int]:
    """:func:`frequent_itemsets` together with the N it was measured on."""
    levels = mine_levels(tx, s, K, catalog=catalog)
    return union_levels(levels).select(*ITEMSET_COLUMNS), levels.n_transactions


def frequent_pairs(
    tx: DataFrame, s, catalog: DataFrame | None = None, n_transactions: int | None = None, count_rows: bool = False
) -> DataFrame:
    """Frequent single items and pairs."""
    return frequent_itemsets(tx, s, 2, catalog=catalog, n_transactions=n_transactions, count_rows=count_rows)


def segmented_itemsets(
    lines: DataFrame,
    segment_aggs: dict,
    s,
    K: int | None,
    total_col: str,
    item_col: str = "item_id",
) -> DataFrame:
    """Frequent itemsets mined separately inside each segment.

    ``segment_aggs`` maps each segment name to an aggregate over a
    transaction's lines that returns the array of segments the transaction
    belongs to; a transaction holds its items in each of them. Support is
    measured against each segment's own transaction count, reported as
    ``total_col``. Segments come out of the same aggregation that builds the
    baskets, so segmenting adds no shuffle.
    """
    levels = mine_levels(
        lines,
        s,
        K,
        item_col=item_col,
        segment_aggs=segment_aggs,
        keep_total_as=total_col,
    )
    return union_levels(levels)
