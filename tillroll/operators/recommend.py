"""Recommendations for open carts from mined rules.

A rule ``X -> y`` applies to a cart holding all of ``X`` but not ``y``.
Rules are joined to cart lines on the antecedent member least common in
carts (an equi-join; the rule table is broadcast when its row count fits),
then verified against the cart's item array. Both rankings run in windows over
``cart_id``, so after the one shuffle that builds the cart arrays no other
exchange is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import broadcast_row_limit, stage
from tillroll.functions.values import percent_1dp
from tillroll.operators.rules import confidence_order


def cart_sets(carts: DataFrame) -> DataFrame:
    """(cart_id, cart) with the distinct non-null items of each cart."""
    return (
        carts.where(F.col("item_id").isNotNull())
        .groupBy("cart_id")
        .agg(F.collect_set("item_id").alias("cart"))
    )


def recommend_for_carts(carts: DataFrame, rules: DataFrame, per_cart: int = 3) -> DataFrame:
    """Top ``per_cart`` items per cart with the best applicable rule for each.

    Each rule is keyed on its antecedent member that is least common among
    cart items, which keeps the join to cart lines as small as possible. The
    cart sets are cached while the result is written to the staging folder.
    """
    sets = cart_sets(carts).persist()
    try:
        cart_lines = sets.select("cart_id", "cart", F.explode("cart").alias("anchor"))
        freq = cart_lines.groupBy(F.col("anchor").alias("item_id")).agg(
            F.count(F.lit(1)).alias("freq")
        )
        members = rules.select("antecedent", F.explode("antecedent").alias("item_id")).distinct()
        anchors = (
            members.join(freq, "item_id", "left")
            .groupBy("antecedent")
            .agg(
                F.min_by(
                    "item_id", F.struct(F.coalesce("freq", F.lit(0)).alias("f"), "item_id")
                ).alias("anchor")
            )
        )
        keyed = rules.join(anchors, "antecedent").select(
            "anchor", "antecedent", "consequent", "support_count", "antecedent_count",
            "support_pct", "confidence_pct",
        )
        keyed = stage(keyed, "keyed-rules")
        if keyed.count() <= broadcast_row_limit(carts.sparkSession):
            keyed = F.broadcast(keyed)
        applicable = cart_lines.join(keyed, "anchor").where(
            F.forall("antecedent", lambda x: F.array_contains(F.col("cart"), x))
            & ~F.array_contains(F.col("cart"), F.col("consequent"))
        )
        conf = [key.desc() for key in confidence_order()]
        best_rule = Window.partitionBy("cart_id", "consequent").orderBy(
            *conf, F.col("support_count").desc(), F.size("antecedent"), F.col("antecedent")
        )
        best = applicable.withColumn("_r", F.row_number().over(best_rule)).where(F.col("_r") == 1)
        by_cart = Window.partitionBy("cart_id").orderBy(
            *conf, F.col("support_count").desc(), F.col("consequent")
        )
        ranked = best.withColumn("rank", F.row_number().over(by_cart)).where(
            F.col("rank") <= per_cart
        )
        return stage(
            ranked.select(
                "cart_id",
                F.col("rank").cast("int").alias("rank"),
                F.col("consequent").alias("item_id"),
                "antecedent",
                "confidence_pct",
                "support_pct",
            ),
            "recommendations",
        )
    finally:
        sets.unpersist()


def recommendation_hits(carts: DataFrame, purchases: DataFrame, rules: DataFrame, per_cart: int = 3) -> DataFrame:
    """How many carts got each recommendation, and how many of them bought the item.

    purchases: (cart_id, bought), one row per cart to test; nulls and repeats in
    ``bought`` change nothing. Returns a row per antecedent and item that was
    recommended: n_carts, n_hits, hit_pct and the rule's confidence_pct.
    """
    tested = carts.join(purchases, "cart_id", "left_semi")
    given = recommend_for_carts(tested, rules, per_cart).join(purchases, "cart_id")
    hit = F.array_contains(F.array_compact("bought"), F.col("item_id"))
    counted = given.groupBy("antecedent", "item_id").agg(
        F.count("*").alias("n_carts"), F.count_if(hit).alias("n_hits"), F.max("confidence_pct").alias("confidence_pct")
    )
    return counted.select(
        "antecedent", "item_id", "n_carts", "n_hits", percent_1dp("n_hits", "n_carts").alias("hit_pct"), "confidence_pct"
    )
