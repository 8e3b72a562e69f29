"""Items for every cart, learned from earlier sales.

Each item that a cart holds gives other items a chance to be bought as well, and so does
their own popularity. The chances are taken as independent: an item is left out only if
none of them comes true. Carts that tell nothing get the most popular items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.operators.measures import transaction_count
from tillroll.operators.pairs import PairSource

_ALMOST_SURE = 0.999999


class CartModel:
    """What earlier sales say about the items that go with a cart.

    popularity: (item_id, prior, n_transactions) of every catalogued item, unsold ones included.
    followers: (item_id, follower, prior, chance), for each item the ``per_item`` items that it
    sells best; ``chance`` is what it adds to the follower's popularity. Pairs count if they meet
    more often than expected by ``deviations`` standard deviations. Chances from few transactions
    lean towards the popularity: ``doubt`` transactions of that kind are added.
    """

    def __init__(self, tx: DataFrame, catalog: DataFrame, per_item: int = 50, doubt: int = 10, deviations: float = 3):
        n = max(transaction_count(tx), 1)
        source = PairSource(tx)
        try:
            pairs = source.pair_counts(2, catalog)
        finally:
            source.release()
        ids = catalog.where("item_id is not null").select("item_id").distinct()
        sold = F.coalesce("n_transactions", F.lit(0))
        self.popularity = stage(
            ids.join(source.counts, "item_id", "left").select("item_id", (sold / F.lit(n)).alias("prior"), sold.alias("n_transactions")), "popularity"
        )
        both_ways = F.array(*[F.struct(F.col(f"item_{x}").alias("item_id"), F.col(f"item_{y}").alias("follower"), "n_both") for x, y in ("ab", "ba")])
        follower = self.popularity.select(F.col("item_id").alias("follower"), "prior")
        known = pairs.select(F.inline(both_ways)).join(source.counts, "item_id").join(follower, "follower")
        expected = F.col("n_transactions") * F.col("prior")
        telling = F.col("n_both") - expected > F.lit(deviations) * F.sqrt(F.greatest(expected, F.lit(1.0)))
        together = (F.col("n_both") + F.lit(doubt) * F.col("prior")) / (F.col("n_transactions") + F.lit(doubt))
        # bought together = popular, or else sold by the item
        chance = 1 - (1 - together) / (1 - F.least("prior", F.lit(_ALMOST_SURE)))
        best = Window.partitionBy("item_id").orderBy(F.col("chance").desc(), "follower")
        ranked = known.where(telling).withColumn("chance", chance).withColumn("place", F.row_number().over(best))
        self.followers = stage(ranked.where(F.col("place") <= per_item).select("item_id", "follower", "prior", "chance"), "followers")

    def recommend(self, carts: DataFrame, per_cart: int = 10) -> DataFrame:
        """(cart_id, rank, item_id, score): ``per_cart`` catalogued items for each cart that it doesn't hold.

        Carts with only null items are served too; there are fewer items only where the catalog runs out.
        """
        held = stage(carts.groupBy("cart_id").agg(F.collect_set("item_id").alias("cart")), "carts")
        widest = held.agg(F.max(F.size("cart"))).first()[0] or 0
        # so many that every cart finds enough items which it doesn't hold
        popular = self.popularity.orderBy(F.col("n_transactions").desc(), "item_id").limit(per_cart + widest)
        order = F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n_transactions")).alias("n"), "item_id", "prior"))), lambda x: F.struct(x["item_id"], x["prior"]))
        popular = popular.agg(order.alias("popular"))  # one row
        first = F.explode(F.slice("popular", F.lit(1), F.size("cart") + per_cart))
        common = held.crossJoin(F.broadcast(popular)).select("cart_id", "cart", first.alias("x")).select(
            "cart_id", "cart", F.col("x.item_id").alias("item_id"), F.col("x.prior").alias("prior"), F.lit(0.0).alias("chance")
        )
        lines = held.select("cart_id", "cart", F.explode("cart").alias("item_id")).join(self.followers, "item_id")
        offered = lines.select("cart_id", "cart", F.col("follower").alias("item_id"), "prior", "chance").unionByName(common)
        offered = offered.where(~F.array_contains("cart", F.col("item_id")))
        missed = F.sum(F.log1p(-F.least("chance", F.lit(_ALMOST_SURE)))) + F.log1p(-F.least(F.max("prior"), F.lit(_ALMOST_SURE)))
        scored = offered.groupBy("cart_id", "item_id").agg((1 - F.exp(missed)).alias("score"))
        best = Window.partitionBy("cart_id").orderBy(F.col("score").desc(), "item_id")
        ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_cart)
        return ranked.select("cart_id", "rank", "item_id", "score")
