"""Storing itemsets and rules in nested or flat layout.

Nested: one row per set (``items`` array) or per rule (``antecedent``
array). Flat: sets numbered 1, 2, ... by size and then members, one row per
(set id, member); rules refer to their antecedent by that set id, so the
numbered sets are stored in the same version and every id resolves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.reports import numbered_sets
from tillroll.sinks.store import publish, read_published


def write_itemsets(itemsets: DataFrame, target: str, layout: str = "nested") -> DataFrame:
    """Replace the stored itemsets of ``target``; return them read back."""
    if layout == "nested":
        table = itemsets
    elif layout == "flat":
        table = numbered_sets(itemsets).select(
            "set_id", F.explode("items").alias("item_id"), "support_pct"
        )
    else:
        raise ValueError(f"layout must be 'nested' or 'flat', got {layout!r}")
    publish({"itemsets": table}, target)
    return read_published(itemsets.sparkSession, target, "itemsets")


def write_rules(
    rules: DataFrame,
    target: str,
    layout: str = "nested",
    itemsets: DataFrame | None = None,
) -> DataFrame:
    """Replace the stored rules of ``target``; return them read back.

    The flat layout needs the itemsets the antecedents come from; they are
    stored alongside in flat layout.
    """
    spark = rules.sparkSession
    if layout == "nested":
        publish({"rules": rules}, target)
        return read_published(spark, target, "rules")
    if layout != "flat":
        raise ValueError(f"layout must be 'nested' or 'flat', got {layout!r}")
    if itemsets is None:
        raise ValueError("the flat layout needs the itemsets the antecedents come from")
    numbered = numbered_sets(itemsets)
    flat_sets = numbered.select("set_id", F.explode("items").alias("item_id"), "support_pct")
    ids = numbered.select(F.col("items").alias("antecedent"), "set_id")
    flat = rules.join(ids, "antecedent").select(
        "set_id", "consequent", "support_pct", "confidence_pct"
    )
    publish({"itemsets": flat_sets, "rules": flat}, target)
    return read_published(spark, target, "rules")
