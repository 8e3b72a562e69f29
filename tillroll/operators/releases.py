"""Release of recommendation rules: fresh rules go live only if they do no worse than the live ones.

The live rules stand in a store of versions. A release writes a new version and commits it as
one unit, so whoever serves recommendations reads either the old rules or the new ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.operators.recommend import recommend_for_carts
from tillroll.sinks.store import Published, publish

RELEASE = "release_date date, n_rules long, n_carts long, n_hits long, live_hits long, released boolean, live_since date"


def count_hits(carts: DataFrame, purchases: DataFrame, rules: DataFrame, per_cart: int = 3) -> int:
    """How many recommended items were bought. purchases: (cart_id, bought), one row a cart."""
    given = recommend_for_carts(carts, rules, per_cart).join(purchases, "cart_id")
    return given.where(F.array_contains(F.array_compact("bought"), F.col("item_id"))).count()


def release_rules(
    candidates: DataFrame, carts: DataFrame, purchases: DataFrame, date: dt.date, target: str, per_cart: int = 3
) -> tuple:
    """Test ``candidates`` on paid carts and put them live in the store ``target`` if they have earned it.

    They go live if nothing is live yet, or if at least as many of their recommendations
    were bought as of the live rules'. Returns a row of :data:`RELEASE`. Dates are run in order, each once.
    """
    spark = candidates.sparkSession
    candidates = stage(candidates, "candidate-rules")
    tested = stage(carts.join(purchases, "cart_id", "left_semi"), "tested-carts")
    hits = count_hits(tested, purchases, candidates, per_cart)
    live = Published.newest(spark, target)
    live_hits = count_hits(tested, purchases, live.table("rules"), per_cart) if live else 0
    released = live is None or hits >= live_hits
    if released:
        publish({"rules": candidates, "release": spark.createDataFrame([(date,)], "live_since date")}, target)
        since = date
    else:
        since = live.table("release").first()["live_since"]
    return date, candidates.count(), purchases.count(), hits, live_hits, released, since
