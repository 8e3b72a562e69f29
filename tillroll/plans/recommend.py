"""Items that go together: cart recommendations and how well they did, neighbours and groups."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import default_store_root, stage
from tillroll.functions.values import utc_month
from tillroll.operators import mining, pairs, rules, selections, substitutes
from tillroll.operators.cart_model import CartModel
from tillroll.operators.measures import restrict_to_catalog
from tillroll.operators.recommend import recommendation_hits, recommend_for_carts
from tillroll.operators.releases import RELEASE, release_rules
from tillroll.operators.sequences import fill_sequences
from tillroll.plans.common import Inputs
from tillroll.plans.rules import catalogued_rules
from tillroll.plans.segments import period_tx, utc_micros


def cart_recommendations(
    spark: SparkSession, source_dir: str, s=1, K=2, c=30, per_cart=3
) -> DataFrame:
    """Up to ``per_cart`` items for each open cart, from rules whose antecedent it holds."""
    inp = Inputs(spark, source_dir)
    return recommend_for_carts(inp.carts, catalogued_rules(inp, s, K, c), per_cart)


def recommendation_backtest(
    spark: SparkSession, source_dir: str, s=1, K=2, c=30, per_cart=3, split_at="2026-04-01 00:00:00"
) -> DataFrame:
    """How often later carts bought what rules from the sales before ``split_at`` recommend.

    Tested are the carts begun at or after ``split_at`` that were paid for.
    """
    inp = Inputs(spark, source_dir)
    split = utc_micros(split_at)
    earlier, n = period_tx(inp, F.unix_micros("first_sold_at") < F.lit(split))
    found = rules.association_rules(earlier, s, K, c, catalog=inp.catalog, n_transactions=n)
    begun = inp.carts.groupBy("cart_id").agg(F.min("added_at").alias("begun_at"))
    later = begun.where(F.unix_micros("begun_at") >= F.lit(split)).select("cart_id")
    paid = inp.checkouts.where("outcome = 'paid' and items is not null").select("cart_id", F.col("items").alias("bought"))
    return recommendation_hits(inp.carts, paid.join(later, "cart_id", "left_semi"), found, per_cart)


def cart_fill_order(spark: SparkSession, source_dir: str, s=0.2, minutes=30) -> DataFrame:
    """In what order carts fill, and how often the last item of a sequence follows the others."""
    return fill_sequences(Inputs(spark, source_dir).carts, s, minutes)


def also_bought(spark: SparkSession, source_dir: str, per_item=10) -> DataFrame:
    """For each catalogued item, up to ``per_item`` items typically bought with it."""
    inp = Inputs(spark, source_dir)
    return pairs.bought_with(inp.tx, inp.catalog, inp.n, per_item)


def affinity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of items linked by being bought together far more than by chance."""
    inp = Inputs(spark, source_dir)
    return pairs.affinity_groups(inp.tx, inp.catalog, inp.n)


def flyer_items(spark: SparkSession, source_dir: str, most=50) -> DataFrame:
    """Catalogued items for a flyer, so that as many shoppers as possible buy at least one of them."""
    inp = Inputs(spark, source_dir)
    return selections.covering_items(restrict_to_catalog(inp.tx, inp.catalog), inp.n, most)


def substitute_items(spark: SparkSession, source_dir: str, least=0.2) -> DataFrame:
    """Pairs of items that are bought in like company but seldom together, to replace each other."""
    inp = Inputs(spark, source_dir)
    return substitutes.substitute_items(inp.tx, inp.catalog, inp.n, least)


def learned_cart_items(spark: SparkSession, source_dir: str, split_at="2026-05-01 00:00:00", per_cart=10) -> DataFrame:
    """Items for every cart begun at or after ``split_at``, by a model of the sales before."""
    inp = Inputs(spark, source_dir)
    split = F.lit(utc_micros(split_at))
    earlier = inp.lines.where(F.unix_micros("sold_at") < split).select("trans_id", "item_id")
    begun = inp.carts.groupBy("cart_id").agg(F.min("added_at").alias("begun_at")).where(F.unix_micros("begun_at") >= split)
    return CartModel(earlier, inp.catalog).recommend(inp.carts.join(begun, "cart_id", "left_semi"), per_cart)


def monthly_rule_release(
    spark: SparkSession, source_dir: str, s=1, K=2, c=30, per_cart=3, first="2026-03-01", months=5, target=None
) -> DataFrame:
    """Each month's fresh rules, tested on the carts paid since and put live if they do no worse.

    Rules released on the first of a month come from the sales of the second month before it
    and are tested on the carts begun and paid in the month between. All months are mined in one
    pass. The live rules stand in the store ``target``; without one, each run has a store of its own.
    """
    inp = Inputs(spark, source_dir)
    target = target or f"{default_store_root(spark)}/live_rules-{uuid.uuid4().hex}"
    known = inp.catalog.select("item_id").distinct().withColumn("known", F.col("item_id"))
    # items outside the catalog become null, so their transactions still count
    lines = inp.lines.join(known, "item_id", "left").select("trans_id", F.col("known").alias("item_id"), "sold_at")
    by_month = mining.segmented_itemsets(lines, {"month": F.array(utc_month(F.min("sold_at")))}, s, max(int(K), 1) + 1, "_n")
    mined = stage(rules.rules_from_itemsets(by_month, c, K=K, total="_n", segment_cols=["month"]), "rules-by-month")
    begun = inp.carts.groupBy("cart_id").agg(F.min("added_at").alias("begun_at"))
    paid = inp.checkouts.where("outcome = 'paid' and items is not null").select("cart_id", "closed_at", F.col("items").alias("bought"))
    paid = stage(paid.join(begun, "cart_id"), "paid-carts")
    rows, date = [], dt.date.fromisoformat(first)
    for _ in range(months):
        tested = (date - dt.timedelta(days=1)).replace(day=1)
        learned = (tested - dt.timedelta(days=1)).replace(day=1)
        start, end = (F.lit(utc_micros(day.isoformat())) for day in (tested, date))
        purchases = paid.where(
            (F.unix_micros("begun_at") >= start) & (F.unix_micros("begun_at") < end) & (F.unix_micros("closed_at") < end)
        ).select("cart_id", "bought")
        fresh = mined.where(F.col("month") == F.lit(learned)).select(*rules.RULE_COLUMNS)
        rows.append(release_rules(fresh, inp.carts, purchases, date, target, per_cart))
        date = (date + dt.timedelta(days=31)).replace(day=1)
    return spark.createDataFrame(rows, RELEASE)
