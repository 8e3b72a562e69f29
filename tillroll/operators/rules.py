"""Association rules ``X -> y``: one consequent item outside a non-empty antecedent.

``support = 100*n(X+y)/N`` and ``confidence = 100*n(X+y)/n(X)``. Both
thresholds are inclusive and compared exactly on counts. The size limit
``K`` bounds the antecedent, so ``X+y`` may hold ``K+1`` items: mining
therefore runs to ``K+1`` and rules are read off the frequent sets, with no
second pass over the transactions. Every subset of a frequent set is
frequent, so ``n(X)`` is always found among the mined sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.values import as_fraction, percent_1dp, ratio_order, reaches_share
from tillroll.operators.candidates import pair_off
from tillroll.operators.measures import ITEMSET_COLUMNS, transaction_count
from tillroll.operators.mining import check_support, mine_levels, union_levels
from tillroll.operators.support import itemset_support

RULE_COLUMNS = [
    "antecedent",
    "consequent",
    "support_count",
    "antecedent_count",
    "support_pct",
    "confidence_pct",
]


def check_confidence(c) -> None:
    f = as_fraction(c)
    if f < 0 or f > 100:
        raise ValueError(f"minimum confidence is a percentage from 0 to 100, got {c}")


def confident(support_count, antecedent_count, c):
    """``100*n(X+y) >= c*n(X)`` exactly; false when ``n(X)`` is 0."""
    return (F.col(antecedent_count) > 0) & reaches_share(support_count, antecedent_count, c)


def _with_percentages(df: DataFrame, total) -> DataFrame:
    return df.withColumn("support_pct", percent_1dp("support_count", total)).withColumn(
        "confidence_pct", percent_1dp("support_count", "antecedent_count")
    )


def rules_from_itemsets(
    itemsets: DataFrame,
    c,
    K: int | None = None,
    total=None,
    segment_cols=(),
) -> DataFrame:
    """Rules read off frequent sets (which must be closed under subsets).

    Each set ``Z`` of two or more items gives ``Z - {y} -> y`` for each
    member ``y``; ``n(Z - {y})`` comes from an equi-join on the antecedent
    array. ``total`` is N (a number) or the name of a per-segment column.
    """
    seg = list(segment_cols)
    sets = itemsets.where(F.col("set_size") >= 2)
    if K is not None:
        sets = sets.where(F.col("set_size") <= max(int(K), 1) + 1)
    split = sets.select(
        *seg,
        "items",
        "support_count",
        *([total] if isinstance(total, str) else []),
        F.explode("items").alias("consequent"),
    ).select(
        *seg,
        F.array_remove("items", F.col("consequent")).alias("antecedent"),
        "consequent",
        "support_count",
        *([total] if isinstance(total, str) else []),
    )
    antecedents = itemsets.select(
        *seg, F.col("items").alias("antecedent"), F.col("support_count").alias("antecedent_count")
    )
    joined = split.join(antecedents, [*seg, "antecedent"]).where(
        confident("support_count", "antecedent_count", c)
    )
    total_col = F.col(total) if isinstance(total, str) else F.lit(total)
    out = _with_percentages(joined, total_col)
    return out.select(*seg, *RULE_COLUMNS, *([total] if isinstance(total, str) else []))


def association_rules(
    tx: DataFrame,
    s,
    K: int,
    c,
    catalog: DataFrame | None = None,
    n_transactions: int | None = None,
    itemsets: DataFrame | None = None,
) -> DataFrame:
    """Mine every rule with 1 to ``K`` antecedent items at support ``s`` and confidence ``c``.

    ``itemsets`` may pass already-mined frequent sets of up to ``K+1`` items.
    """
    check_support(s)
    check_confidence(c)
    k = max(int(K), 1)
    n = n_transactions
    if itemsets is None:
        levels = mine_levels(tx, s, k + 1, catalog=catalog, n_transactions=n)
        itemsets = union_levels(levels).select(*ITEMSET_COLUMNS)
        n = levels.n_transactions
    elif n is None:
        n = transaction_count(tx)
    return rules_from_itemsets(itemsets, c, K=k, total=n)


def rule_candidates(itemsets: DataFrame) -> DataFrame:
    """Every frequent set paired with every frequent single item outside it."""
    singles = itemsets.where(F.col("set_size") == 1).select(
        F.col("items")[0].alias("consequent")
    )
    sets = itemsets.select(F.col("items").alias("antecedent"))
    n_singles = singles.count()
    pairs = pair_off(
        sets, singles, n_singles, ~F.array_contains(F.col("antecedent"), F.col("consequent"))
    )
    return pairs.select("antecedent", "consequent")


def score_rules(tx: DataFrame, rules: DataFrame, n_transactions: int | None = None) -> DataFrame:
    """Support and confidence of given rules, zero counts included.

    ``rules`` holds canonical antecedents and consequents outside them. Both
    ``n(X)`` and ``n(X+y)`` are counted by :func:`itemset_support` in one
    pass over the distinct sets involved.
    """
    n = transaction_count(tx) if n_transactions is None else n_transactions
    distinct_rules = rules.select("antecedent", "consequent").distinct().withColumn(
        "whole", F.array_sort(F.array_union("antecedent", F.array("consequent")))
    )
    sets = (
        distinct_rules.select(F.col("antecedent").alias("items"))
        .unionByName(distinct_rules.select(F.col("whole").alias("items")))
        .distinct()
    )
    counts = itemset_support(tx, sets, n_transactions=n).select("items", "support_count")
    whole = counts.select(F.col("items").alias("whole"), "support_count")
    ante = counts.select(
        F.col("items").alias("antecedent"), F.col("support_count").alias("antecedent_count")
    )
    scored = distinct_rules.join(whole, "whole").join(ante, "antecedent")
    return _with_percentages(scored, F.lit(n)).select(*RULE_COLUMNS)


def filter_rules(rules: DataFrame, s, c, n_transactions: int) -> DataFrame:
    """Rules reaching both thresholds, each (antecedent, consequent) once."""
    check_confidence(c)
    return (
        rules.where(reaches_share("support_count", F.lit(n_transactions), s))
        .where(confident("support_count", "antecedent_count", c))
        .dropDuplicates(["antecedent", "consequent"])
        .select(*RULE_COLUMNS)
    )


def confidence_order() -> list[Column]:
    """Columns that order rules by their exact confidence."""
    return ratio_order("cast(support_count as decimal(20,0))", "cast(antecedent_count as decimal(20,0))")


def rank_rules(rules: DataFrame, partition_cols, rank_col: str = "rank") -> DataFrame:
    """Number rules inside each partition, strongest first.

    Order: exact confidence ``n(X+y)/n(X)`` descending, then support count
    descending, fewer antecedent items, then the antecedent itself.
    """
    w = Window.partitionBy(*partition_cols).orderBy(
        *[key.desc() for key in confidence_order()],
        F.col("support_count").desc(),
        F.size("antecedent").asc(),
        F.col("antecedent").asc(),
    )
    return rules.withColumn(rank_col, F.row_number().over(w))


def top_rules_per_consequent(rules: DataFrame, per_item: int = 5) -> DataFrame:
    """For each consequent, its ``per_item`` strongest rules."""
    ranked = rank_rules(rules, ["consequent"]).where(F.col("rank") <= per_item)
    return ranked.select(
        "consequent",
        "rank",
        "antecedent",
        "support_count",
        "antecedent_count",
        "support_pct",
        "confidence_pct",
    )


__all__ = [
    "RULE_COLUMNS",
    "association_rules",
    "check_confidence",
    "filter_rules",
    "rank_rules",
    "rule_candidates",
    "rules_from_itemsets",
    "score_rules",
    "top_rules_per_consequent",
]


def telling_rules(rules: DataFrame, itemsets: DataFrame, n_transactions: int, lift: str = "1.2") -> DataFrame:
    """Rules that beat chance and every simpler rule for the same consequent.

    rules: every rule at some support and confidence; itemsets: the frequent
    single items at least. A rule stays if its lift n(X+y)*N / (n(X)*n(y)) is at least
    ``lift`` and no non-empty proper subset of its antecedent predicts the consequent
    with at least the same confidence. Adds ``lift``.
    """
    wanted = as_fraction(lift)
    singles = itemsets.where(F.col("set_size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support_count").alias("n_y")
    )
    wide = "decimal(38,0)"
    both = F.col("support_count").cast(wide) * F.lit(n_transactions) * F.lit(wanted.denominator)
    chance = F.col("antecedent_count").cast(wide) * F.col("n_y") * F.lit(wanted.numerator)
    above = F.col("support_count").cast("double") * F.lit(n_transactions) / (F.col("antecedent_count").cast("double") * F.col("n_y"))
    lifted = rules.join(singles, "consequent").where(both >= chance).withColumn("lift", above)
    # every subset of an antecedent: each member doubles the list by the sets that also hold it
    subsets = F.aggregate(
        "antecedent",
        F.array(F.array().cast("array<bigint>")),
        lambda found, item: F.concat(found, F.transform(found, lambda x: F.array_append(x, item))),
    )
    simpler = lifted.select(
        "antecedent", "consequent", "support_count", "antecedent_count", F.explode(subsets).alias("fewer")
    ).where((F.size("fewer") > 0) & (F.size("fewer") < F.size("antecedent")))
    known = rules.select(
        F.col("antecedent").alias("fewer"), "consequent",
        F.col("support_count").alias("n_fewer_y"), F.col("antecedent_count").alias("n_fewer"),
    )
    as_good = F.col("n_fewer_y").cast(wide) * F.col("antecedent_count") >= F.col("support_count").cast(wide) * F.col("n_fewer")
    told = simpler.join(known, ["fewer", "consequent"]).where(as_good).select("antecedent", "consequent")
    return lifted.join(told, ["antecedent", "consequent"], "left_anti").drop("n_y")
