"""Mining inside segments: stores, months, periods, departments and a rolling window.

A segment is a property of the whole transaction (its store, the month of
its earliest sale), computed once per ``trans_id`` and joined back onto the
lines, so a late-loaded line still counts for its receipt's segment. All
segments are mined in one pass with the segment as part of every key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.values import percent_1dp, utc_month
from tillroll.operators import mining, rules
from tillroll.operators.departments import item_department_rules
from tillroll.operators.measures import transaction_count
from tillroll.operators.pairs import PairSource
from tillroll.operators.pairs import top_pairs as top_pair_rows
from tillroll.operators.support import matching_transactions
from tillroll.plans.common import Inputs
from tillroll.sources.tables import current_catalog


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of a UTC time written as ISO text."""
    moment = _dt.datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    delta = moment - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _stores() -> dict:
    """A transaction belongs to every store named on one of its lines."""
    return {"store_id": F.collect_set("store_id")}


def store_frequent_itemsets(spark: SparkSession, source_dir: str, s=2) -> DataFrame:
    """Frequent single items and pairs within each store."""
    inp = Inputs(spark, source_dir)
    found = mining.segmented_itemsets(inp.lines, _stores(), s, 2, "n_store_transactions")
    return found.select(
        "store_id", "items", "set_size", "support_count", "n_store_transactions", "support_pct"
    )


def store_rules(spark: SparkSession, source_dir: str, s=2, K=1, c=40) -> DataFrame:
    """Association rules mined separately within each store."""
    inp = Inputs(spark, source_dir)
    k = max(int(K), 1)
    found = mining.segmented_itemsets(inp.lines, _stores(), s, k + 1, "_n")
    out = rules.rules_from_itemsets(found, c, K=k, total="_n", segment_cols=["store_id"])
    return out.select("store_id", *rules.RULE_COLUMNS)


def _first_sale(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("trans_id").isNotNull())
        .groupBy("trans_id")
        .agg(F.min("sold_at").alias("first_sold_at"))
    )


def monthly_frequent_pairs(spark: SparkSession, source_dir: str, s=1) -> DataFrame:
    """Frequent single items and pairs per calendar month of the receipt's first sale."""
    inp = Inputs(spark, source_dir)
    month_of_first_sale = {"month": F.array(utc_month(F.min("sold_at")))}
    found = mining.segmented_itemsets(
        inp.lines, month_of_first_sale, s, 2, "n_month_transactions"
    )
    return found.select(
        "month", "items", "set_size", "support_count", "n_month_transactions", "support_pct"
    )


def _dept_lines(inp: Inputs) -> DataFrame:
    depts = current_catalog(inp.catalog).where(F.col("dept").isNotNull()).select("item_id", "dept")
    # a left join keeps every transaction, so N needs no separate count
    return inp.tx.join(depts, "item_id", "left").select("trans_id", "dept")


def dept_frequent_itemsets(spark: SparkSession, source_dir: str, s=5, K=3) -> DataFrame:
    """Frequent sets of departments bought together."""
    inp = Inputs(spark, source_dir)
    levels = mining.mine_levels(_dept_lines(inp), s, K, item_col="dept")
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out.select(
        F.col("items").alias("depts"), "set_size", "support_count", "support_pct"
    )


def dept_rules(spark: SparkSession, source_dir: str, s=5, K=2, c=50) -> DataFrame:
    """Rules between departments."""
    inp = Inputs(spark, source_dir)
    k = max(int(K), 1)
    levels = mining.mine_levels(_dept_lines(inp), s, k + 1, item_col="dept")
    found = levels[0]
    for lv in levels[1:]:
        found = found.unionByName(lv)
    return rules.rules_from_itemsets(found, c, K=k, total=levels.n_transactions)


def item_dept_rules(spark: SparkSession, source_dir: str, s=1, K=2, c=30) -> DataFrame:
    """Rules over items and departments together, without those that a department's own rule explains."""
    inp = Inputs(spark, source_dir)
    return item_department_rules(inp.tx, current_catalog(inp.catalog), s, K, c)


def period_tx(inp: Inputs, condition) -> tuple[DataFrame, int]:
    """Catalogued lines of the transactions whose first sale meets ``condition``."""
    chosen = _first_sale(inp.lines).where(condition).select("trans_id")
    tx = inp.tx.join(chosen, "trans_id", "left_semi")
    return tx, transaction_count(tx)


def rule_drift(
    spark: SparkSession, source_dir: str, s=1, c=30, split_at="2026-04-01 00:00:00"
) -> DataFrame:
    """Single-antecedent rules mined before ``split_at`` and rescored after it."""
    inp = Inputs(spark, source_dir)
    split = utc_micros(split_at)
    first = _first_sale(inp.lines)
    p1 = first.where(F.unix_micros("first_sold_at") < split).select("trans_id")
    p2 = first.where(F.unix_micros("first_sold_at") >= split).select("trans_id")
    tx1 = inp.tx.join(p1, "trans_id", "left_semi")
    tx2 = inp.tx.join(p2, "trans_id", "left_semi")
    n1 = p1.count()
    n2 = p2.count()
    mined = rules.association_rules(tx1, s, 1, c, n_transactions=n1, catalog=inp.catalog)
    one = mined.select(
        F.col("antecedent")[0].alias("antecedent"),
        "consequent",
        F.col("support_count").alias("p1_support_count"),
        F.col("antecedent_count").alias("p1_antecedent_count"),
        F.col("support_pct").alias("p1_support_pct"),
        F.col("confidence_pct").alias("p1_confidence_pct"),
    )
    rescored = rules.score_rules(
        tx2, mined.select("antecedent", "consequent"), n_transactions=n2
    ).select(
        F.col("antecedent")[0].alias("antecedent"),
        "consequent",
        F.col("support_count").alias("p2_support_count"),
        F.col("antecedent_count").alias("p2_antecedent_count"),
        F.col("support_pct").alias("p2_support_pct"),
        F.col("confidence_pct").alias("p2_confidence_pct"),
    )
    return one.join(rescored, ["antecedent", "consequent"], "left")


def emerging_pairs(
    spark: SparkSession, source_dir: str, s=1, split_at="2026-06-01 00:00:00"
) -> DataFrame:
    """Pairs frequent in exactly one of two periods: 'new' after ``split_at``, 'gone' before."""
    inp = Inputs(spark, source_dir)
    split = utc_micros(split_at)
    period_of_first_sale = {
        "period": F.array(F.when(F.unix_micros(F.min("sold_at")) >= split, 2).otherwise(1))
    }
    found = mining.segmented_itemsets(inp.lines, period_of_first_sale, s, 2, "n_period")
    first = _first_sale(inp.lines)
    periods = first.select(
        "trans_id",
        F.when(F.unix_micros("first_sold_at") >= split, 2).otherwise(1).alias("period"),
    )
    pairs = found.where(F.col("set_size") == 2).select(
        "period", F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b")
    )
    frequent_in = pairs.groupBy("item_a", "item_b").agg(
        F.collect_set("period").alias("periods")
    ).where(F.size("periods") == 1).select(
        "item_a",
        "item_b",
        F.when(F.col("periods")[0] == 2, F.lit("new")).otherwise(F.lit("gone")).alias("status"),
    )
    sizes = {r["period"]: r["n"] for r in periods.groupBy("period").agg(F.count(F.lit(1)).alias("n")).collect()}
    n1, n2 = sizes.get(1, 0), sizes.get(2, 0)
    tx_period = inp.tx.join(periods, "trans_id")
    return _period_pair_pcts(tx_period, frequent_in, n1, n2)


def _period_pair_pcts(tx_period: DataFrame, chosen: DataFrame, n1: int, n2: int) -> DataFrame:
    """Support of each chosen pair in each period (0.0 when absent).

    One containment pass over all transactions finds the holders of each
    pair; joining their periods splits the counts, so both periods cost a
    single pass.
    """
    sets = chosen.select(F.array("item_a", "item_b").alias("items"))
    periods = tx_period.select("trans_id", "period").distinct()
    held = matching_transactions(tx_period.select("trans_id", "item_id"), sets)
    counts = (
        held.join(periods, "trans_id")
        .groupBy("items")
        .agg(
            F.sum(F.when(F.col("period") == 1, 1).otherwise(0)).alias("c1"),
            F.sum(F.when(F.col("period") == 2, 1).otherwise(0)).alias("c2"),
        )
        .select(
            F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"), "c1", "c2"
        )
    )
    out = chosen.join(counts, ["item_a", "item_b"], "left")
    return out.select(
        "item_a",
        "item_b",
        "status",
        F.coalesce(percent_1dp(F.coalesce("c1", F.lit(0)), F.lit(n1)), F.lit(0.0)).alias(
            "p1_support_pct"
        ),
        F.coalesce(percent_1dp(F.coalesce("c2", F.lit(0)), F.lit(n2)), F.lit(0.0)).alias(
            "p2_support_pct"
        ),
    )


def rolling_window_rules(spark: SparkSession, source_dir: str, s=1, K=2, c=30, days=30) -> DataFrame:
    """Rules over the transactions of the last ``days`` days of sales."""
    inp = Inputs(spark, source_dir)
    latest = inp.lines.agg(F.unix_micros(F.max("sold_at")).alias("m")).first()["m"]
    start = (latest if latest is not None else 0) - int(days) * 86_400_000_000
    tx, n = period_tx(inp, F.unix_micros("first_sold_at") > F.lit(start))
    return rules.association_rules(tx, s, K, c, catalog=inp.catalog, n_transactions=n)


def pair_cooccurrence(spark: SparkSession, source_dir: str, min_count=5) -> DataFrame:
    """Pairs held together by at least ``min_count`` transactions, with member counts."""
    source = PairSource(Inputs(spark, source_dir).tx)
    try:
        both = source.pair_counts(min_count)
    finally:
        source.release()
    singles = source.counts
    a = singles.select(F.col("item_id").alias("item_a"), F.col("n_transactions").alias("n_a"))
    b = singles.select(F.col("item_id").alias("item_b"), F.col("n_transactions").alias("n_b"))
    return both.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "n_both", "n_a", "n_b"
    )


def top_pairs(spark: SparkSession, source_dir: str, k=100) -> DataFrame:
    """The ``k`` pairs bought together in the most transactions."""
    inp = Inputs(spark, source_dir)
    best = top_pair_rows(inp.tx, k)
    order = Window.orderBy(F.col("n_both").desc(), "item_a", "item_b")
    return best.withColumn("rank", F.row_number().over(order)).select(
        F.col("rank").cast("int").alias("rank"),
        "item_a",
        "item_b",
        F.col("n_both").cast("long").alias("support_count"),
        percent_1dp("n_both", F.lit(inp.n)).alias("support_pct"),
    )


__all__ = [
    "dept_frequent_itemsets",
    "dept_rules",
    "emerging_pairs",
    "item_dept_rules",
    "monthly_frequent_pairs",
    "pair_cooccurrence",
    "rolling_window_rules",
    "rule_drift",
    "store_frequent_itemsets",
    "store_rules",
    "top_pairs",
]
