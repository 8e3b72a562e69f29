"""Frequent sequences of items that are added to carts one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import discard_staged, stage, stage_with_path
from tillroll.functions.values import min_count, percent_1dp
from tillroll.operators.mining import check_support


def fill_sequences(carts: DataFrame, s, minutes: int = 30) -> DataFrame:
    """Sequences of two or more items that at least ``s`` percent of the carts show, of any length.

    carts: cart_id, item_id and added_at. Each item of a sequence is added later than the one before, by at most
    ``minutes``; others may come in between. Returns items, n_carts, support_pct and confidence_pct, the share
    of the carts with all but the last item that show the last one too.

    A cart can show a sequence in several ways, and only some of them may go on in time. So each cart keeps every moment
    at which the sequence can end, together with what was added afterwards; a longer sequence starts from there.
    """
    check_support(s)
    spark = carts.sparkSession
    moment = F.struct(F.unix_micros("added_at").alias("at"), F.col("item_id").alias("item"))
    events = F.array_sort(F.collect_set(F.when(F.col("item_id").isNotNull(), moment)))
    rows, path = stage_with_path(carts.groupBy("cart_id").agg(events.alias("later")), "carts")
    n = rows.count()
    need = min_count(s, n)
    gap = minutes * 60_000_000
    rows = rows.select(F.array().cast("array<long>").alias("prefix"), F.lit(None).cast("long").alias("n_prefix"), F.lit(None).cast("array<long>").alias("ends"), "later")
    found = []
    while True:
        # the first item may come at any time
        follows = f"ends is null or exists(ends, t -> e.at > t and e.at <= t + {gap}L)"
        extended = (
            rows.withColumn("next", F.expr(f"filter(later, e -> {follows})"))
            .select("prefix", "n_prefix", "later", "next", F.explode(F.array_distinct("next.item")).alias("item"))
            .withColumn("ends", F.expr("transform(filter(next, e -> e.item = item), e -> e.at)"))
        )
        level = stage(
            extended.groupBy("prefix", "n_prefix", "item").agg(F.count("*").alias("n_carts")).where(F.col("n_carts") >= need), "sequences"
        )
        if level.isEmpty():
            discard_staged(spark, path)
            break
        found.append(level.select(F.concat("prefix", F.array("item")).alias("items"), "n_carts", "n_prefix"))
        further = extended.drop("n_prefix").join(level.drop("n_prefix"), ["prefix", "item"]).select(
            F.concat("prefix", F.array("item")).alias("prefix"),
            F.col("n_carts").alias("n_prefix"),
            "ends",
            F.expr("filter(later, e -> e.at > ends[0])").alias("later"),
        )
        previous = path
        rows, path = stage_with_path(further.where(F.size("later") > 0), "cart-rests")
        discard_staged(spark, previous)
    sequences = spark.createDataFrame([], "items array<long>, n_carts long, n_prefix long")
    for level in found[1:]:
        sequences = sequences.unionByName(level)
    return sequences.select(
        "items", "n_carts", percent_1dp("n_carts", F.lit(n)).alias("support_pct"), percent_1dp("n_carts", "n_prefix").alias("confidence_pct")
    )
