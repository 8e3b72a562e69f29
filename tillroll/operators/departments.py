"""Rules over items and their departments together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.mining import mine_levels, union_levels
from tillroll.operators.rules import RULE_COLUMNS, check_confidence, rules_from_itemsets

#: No item beside its own department.
_APART = "forall(items, x -> not exists(items, y -> y.name = x.own))"


def _elements(tx: DataFrame, departments: DataFrame) -> DataFrame:
    """(trans_id, element): every catalogued item held and its department.

    An element has its name and the name of its own department, empty if it has none.
    Transactions without any keep a row, so that they count.
    """
    dept = F.concat(F.lit("dept "), "dept")
    item = F.struct(F.concat(F.lit("item "), F.col("item_id").cast("string")).alias("name"), F.coalesce(dept, F.lit("")).alias("own"))
    whole = F.when(F.col("dept").isNotNull(), F.struct(dept.alias("name"), F.lit("").alias("own")))
    elements = departments.select("item_id", F.array_compact(F.array(item, whole)).alias("elements"))
    return tx.join(elements, "item_id", "left").select("trans_id", F.explode_outer("elements").alias("element"))


def item_department_rules(tx: DataFrame, departments: DataFrame, s, K: int, c) -> DataFrame:
    """Rules between items and departments that a department's own rule doesn't explain.

    departments: one row per catalogued item_id with its dept, which may be null. A transaction that holds an item
    holds its department too; no rule has both. A rule is left out if one of its items can be
    replaced by the item's department, with at least the same confidence. Elements read ``item 123`` or ``dept Dairy``.
    """
    check_confidence(c)
    k = max(int(K), 1)
    levels = mine_levels(_elements(tx, departments), s, k + 1, item_col="element", allowed=_APART)
    found = rules_from_itemsets(union_levels(levels), c, K=k, total=levels.n_transactions)
    named = found.withColumn("members", F.col("antecedent")).withColumns(
        {"antecedent": F.array_sort("members.name"), "consequent": F.col("consequent.name")}
    )
    wider = "array_sort(array_union(array_except(members.name, array(member.name)), array(member.own)))"
    replaced = (
        named.select("antecedent", "consequent", "support_count", "antecedent_count", "members", F.explode("members").alias("member"))
        .where("member.own != ''")
        .withColumn("wider", F.expr(wider))
        .where(F.size("wider") == F.size("antecedent"))
        .drop("members", "member")
    )
    known = named.select(
        F.col("antecedent").alias("wider"), "consequent", F.col("support_count").alias("n_wider_both"), F.col("antecedent_count").alias("n_wider")
    )
    wide = "decimal(38,0)"
    as_sure = F.col("n_wider_both").cast(wide) * F.col("antecedent_count") >= F.col("support_count").cast(wide) * F.col("n_wider")
    explained = replaced.join(known, ["wider", "consequent"]).where(as_sure).select("antecedent", "consequent")
    return named.join(explained, ["antecedent", "consequent"], "left_anti").select(*RULE_COLUMNS)
