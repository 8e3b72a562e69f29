"""Streaming counts over sales lines, exactly once across restarts.

The lines are read with ``readStream`` under the declared schema. Counts by day
drop repeats in Spark's own state store and write what each micro-batch adds. Pairs and rules are
merged by ``foreachBatch`` into a :class:`PairCounter`. Both go by the micro-batch id, so a batch
replayed after a failure is either skipped (already committed) or redone identically. The stream's own
checkpoint records which input files were consumed. ``availableNow``
processes everything present and stops, which is how a scheduled job runs;
the same code runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import discard_staged, stage, stage_with_path
from tillroll.functions.values import percent_1dp, reaches_share, utc_date
from tillroll.plans.incremental import source_store
from tillroll.sinks.incremental import SeenRows, without
from tillroll.sinks.increments import Increments
from tillroll.sinks.store import Published, committed_versions, publish, read_published
from tillroll.operators.candidates import next_candidates
from tillroll.operators.recommend import recommend_for_carts
from tillroll.operators.rules import rules_from_itemsets
from tillroll.operators.support import itemset_support
from tillroll.sources.tables import CARTS_SCHEMA, TRANS_SCHEMA, load_table

_DAY_MICROS = 86_400_000_000
#: Keeps large state on disk, and doesn't look up every key once more to count them.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def table_stream(spark: SparkSession, source_dir: str, name: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of a source folder as a stream, under the declared schema.

    The table is a folder of part files, read as they are added, or a single
    file. A file is read once, so new rows belong in new files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
    if path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir.rstrip("/"))


def sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines as a stream."""
    return table_stream(spark, source_dir, "trans", TRANS_SCHEMA, max_files_per_trigger)


def _run(stream: DataFrame, handle, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def first_seen(lines: DataFrame, count_lines: bool = True) -> DataFrame:
    """A stream's new facts about sale days, each reported once in the stream's life.

    lines: sales lines with ``sale_date``. A line can tell two things: that a
    transaction holds an item on a day, and, with ``count_lines``, that the line itself is there. Both go through one
    deduplication, whose state Spark keeps by key in its state store. A batch looks up only its own keys there.
    Returns sale_date, item_id, support_count and, with ``count_lines``, n_lines; one of the two counts is 1.
    """
    held = ["sale_date", "item_id", "trans_id"]
    if not count_lines:
        return lines.select(*held).dropDuplicates().select("sale_date", "item_id", F.lit(1).cast("long").alias("support_count"))
    rest = F.struct(*[f.name for f in TRANS_SCHEMA.fields if f.name not in held])  # tells apart the lines of a holding
    nothing = F.lit(None).cast(lines.select(rest.alias("line")).schema["line"].dataType)
    told = lines.select(*held, F.explode(F.array(nothing, rest)).alias("line")).dropDuplicates()
    return told.select(
        "sale_date", "item_id", F.col("line").isNull().cast("long").alias("support_count"), F.col("line").isNotNull().cast("long").alias("n_lines")
    )


def _count_days(spark: SparkSession, lines: DataFrame, root: str, count_lines: bool = True) -> DataFrame:
    """Keep the counts of each day and item current until the stream has no more lines; returns them."""
    sums = ["support_count", "n_lines"] if count_lines else ["support_count"]
    counts = Increments(spark, f"{root}/counts", ["sale_date", "item_id"], sums)
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():  # read when the stream starts
        spark.conf.set(key, value)
    try:
        _run(first_seen(lines, count_lines), lambda batch, batch_id: counts.add(batch, int(batch_id)), f"{root}/checkpoint")
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    found = counts.totals()
    if found is None:
        return spark.createDataFrame([], ", ".join(["sale_date date, item_id bigint", *[f"{name} bigint" for name in sums]]))
    return found


def streaming_item_support(spark: SparkSession, source_dir: str, store=None, max_files_per_trigger=None) -> DataFrame:
    """Per sale date and item: distinct transactions and copy-free line count."""
    root = store or source_store(spark, "streaming_item_support", source_dir)
    lines = sales_stream(spark, source_dir, max_files_per_trigger).where("trans_id is not null and item_id is not null")
    return _count_days(spark, lines.withColumn("sale_date", utc_date("sold_at")), root)


def streaming_windowed_item_support(
    spark: SparkSession, source_dir: str, lateness_hours=48, store=None
) -> DataFrame:
    """Per sale day and item, counting only lines loaded within the lateness allowance.

    A day closes ``lateness_hours`` after it ends; a line loaded later is
    dropped whatever order it arrives in, so the answer does not depend on
    how the stream is cut into batches.
    """
    root = store or source_store(spark, "streaming_windowed_item_support", source_dir)
    day = utc_date("sold_at")
    day_end = (F.unix_date(day).cast("long") + F.lit(1)) * F.lit(_DAY_MICROS)
    on_time = F.unix_micros("loaded_at") <= day_end + F.lit(int(lateness_hours) * 3_600_000_000)
    lines = sales_stream(spark, source_dir).where("trans_id is not null and item_id is not null").where(on_time)
    return _count_days(spark, lines.withColumn("sale_date", day), root, count_lines=False)


def _add_counts(previous: DataFrame, increments: DataFrame, keys) -> DataFrame:
    """Previous ``support_count`` plus increment ``d`` per key (full outer join)."""
    return previous.join(increments, keys, "full_outer").select(
        *keys,
        (F.coalesce("support_count", F.lit(0)) + F.coalesce("d", F.lit(0)))
        .cast("long")
        .alias("support_count"),
    )


class PairCounter:
    """Counts of item pairs per receipt, updated as lines of a receipt trickle in.

    State: the receipts and the (trans_id, item_id) holdings seen so far. A new
    holding pairs with the receipt's earlier items and with the other new items
    of the same batch, so each pair counts once per receipt however far apart
    its lines arrive. Pair counts, item counts and N are published together
    with the list of state folders that they rest on.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _store(self) -> str:
        return f"{self.root}/pairs"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of lines with non-null ``trans_id``."""
        published = Published.newest(self.spark, self._store)
        seen = SeenRows(self.spark, f"{self.root}/holdings", published)
        if seen.last_batch is not None and batch_id <= seen.last_batch:
            return
        receipts = stage(batch.select("trans_id").distinct(), "batch-receipts")
        known = seen.of_receipts("receipts", receipts.schema, receipts)
        d_n = seen.add("receipts", without(receipts, known, ["trans_id"]), batch_id).count()

        held = batch.where(F.col("item_id").isNotNull()).select("trans_id", "item_id").distinct()
        earlier, earlier_path = stage_with_path(seen.of_receipts("items", held.schema, receipts), "earlier-holdings")
        new = seen.add("items", without(held, earlier, held.columns), batch_id)

        a = new.select("trans_id", F.col("item_id").alias("x"))
        fresh = a.join(new.select("trans_id", F.col("item_id").alias("y")), "trans_id").where(
            F.col("x") < F.col("y")
        )
        fresh = fresh.unionByName(
            a.join(earlier.select("trans_id", F.col("item_id").alias("y")), "trans_id")
        )
        inc = (
            fresh.select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"))
            .groupBy("item_a", "item_b")
            .agg(F.count(F.lit(1)).alias("d"))
        )
        item_inc = new.groupBy("item_id").agg(F.count(F.lit(1)).alias("d"))
        if published is None:
            counts = inc.withColumnRenamed("d", "support_count")
            items = item_inc.withColumnRenamed("d", "support_count")
            n = d_n
        else:
            counts = _add_counts(published.table("counts"), inc, ["item_a", "item_b"])
            items = _add_counts(published.table("items"), item_inc, ["item_id"])
            n = published.table("total").first()["n_transactions"] + d_n
        total = self.spark.createDataFrame([(n,)], "n_transactions long")
        larger = self._larger_sets(published, seen, earlier, new, counts, n)
        publish({"counts": counts, "items": items, "total": total, **larger, "log": seen.log()}, self._store)
        discard_staged(self.spark, earlier_path)

    def _larger_sets(self, published, seen, earlier, new, pairs, n) -> dict[str, DataFrame]:
        """Further tables to publish with the pair counts; none here."""
        return {}

    def frequent(self, s) -> DataFrame:
        published = Published(self.spark, self._store)
        n = published.table("total").first()["n_transactions"]
        counts = published.table("counts")
        return counts.where(reaches_share("support_count", F.lit(n), s)).select(
            "item_a", "item_b", "support_count", percent_1dp("support_count", F.lit(n)).alias("support_pct")
        )


class RuleCounter(PairCounter):
    """Frequent itemsets of up to ``max_size`` items and their rules, updated as lines trickle in.

    Single items and pairs are counted as in :class:`PairCounter`. A larger
    set is counted while all its one-smaller subsets are frequent. Such a set's count
    changes only by the receipts that a batch adds to; the whole history is
    searched only for sets that have just become candidates.
    """

    def __init__(self, spark: SparkSession, root: str, s, max_size: int = 3):
        super().__init__(spark, root)
        self.s, self.max_size = s, max_size

    def _larger_sets(self, published, seen, earlier, new, pairs, n) -> dict[str, DataFrame]:
        counted = self.spark.createDataFrame([], "items array<long>, support_count long")
        if published is not None:
            before = published.table("sets")
            now = earlier.join(new.select("trans_id").distinct(), "trans_id", "left_semi")
            lost = itemset_support(now, before, n).select("items", F.col("support_count").alias("lost"))
            gained = itemset_support(now.unionByName(new), before, n).select("items", F.col("support_count").alias("gained"))
            counted = before.join(lost, "items").join(gained, "items").select(
                "items", (F.col("support_count") + F.col("gained") - F.col("lost")).alias("support_count")
            )
            counted = stage(counted, "set-counts")
        frequent = reaches_share("support_count", F.lit(n), self.s)
        level = stage(pairs.where(frequent).select(F.array("item_a", "item_b").alias("items")), "frequent-pairs")
        found = counted.limit(0)
        for _ in range(3, self.max_size + 1):
            candidates = stage(next_candidates(level), "set-candidates")
            sets = candidates.join(counted, "items")
            fresh = candidates.join(counted, "items", "left_anti")
            if not fresh.isEmpty():
                history = seen.read("items", new.schema)
                sets = sets.unionByName(itemset_support(history, fresh, n).select(sets.columns))
            sets = stage(sets, "set-counts")
            found = found.unionByName(sets)
            level = sets.where(frequent).select("items")
            if level.isEmpty():
                break
        return {"sets": found}

    def itemsets_and_rules(self, c, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Frequent sets of catalogued items, and their rules at confidence ``c``.

        Both are read off one version of the counts, with no pass over the sales lines.
        """
        published = Published(self.spark, self._store)
        n = published.table("total").first()["n_transactions"]
        singles = published.table("items").select(F.array("item_id").alias("items"), "support_count")
        pairs = published.table("counts").select(F.array("item_a", "item_b").alias("items"), "support_count")
        found = singles.unionByName(pairs).unionByName(published.table("sets"))
        found = stage(found.where(reaches_share("support_count", F.lit(n), self.s)), "frequent-sets")
        members = found.select("items", F.explode("items").alias("item_id"))
        unknown = members.join(catalog, "item_id", "left_anti").select("items")
        itemsets = found.join(unknown, "items", "left_anti").select(
            "items", F.size("items").cast("long").alias("set_size"), "support_count",
            percent_1dp("support_count", F.lit(n)).alias("support_pct"),
        )
        return itemsets, rules_from_itemsets(itemsets, c, total=n)


def streaming_pair_counts(spark: SparkSession, source_dir: str, s=1, store=None) -> DataFrame:
    """Pairs held together by at least ``s`` percent of the transactions seen so far."""
    root = store or source_store(spark, "streaming_pair_counts", source_dir)
    counter = PairCounter(spark, f"{root}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counter.merge(batch.where(F.col("trans_id").isNotNull()), int(batch_id))

    _run(sales_stream(spark, source_dir), handle, f"{root}/checkpoint")
    return counter.frequent(s)


def streaming_rule_mining(
    spark: SparkSession, source_dir: str, s=1, K=2, c=30, store=None
) -> DataFrame:
    """Frequent itemsets and rules among catalogued items, kept current from the stream.

    Equal to mining all lines at once: sets of up to ``K + 1`` items at support
    ``s``, and rules with up to ``K`` antecedent items at confidence ``c``. A row
    without a consequent is an itemset; with one, it is the rule from the other
    items to the consequent. The tables ``itemsets`` and ``rules`` are also
    stored together in the folder ``results`` of the store.
    """
    root = store or source_store(spark, "streaming_rule_mining", source_dir)
    counter = RuleCounter(spark, f"{root}/state", s, K + 1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        counter.merge(batch.where(F.col("trans_id").isNotNull()), int(batch_id))

    _run(sales_stream(spark, source_dir), handle, f"{root}/checkpoint")
    itemsets, rules = counter.itemsets_and_rules(c, load_table(spark, source_dir, "item_catalog"))
    publish({"itemsets": itemsets, "rules": rules}, f"{root}/results")
    stored = Published(spark, f"{root}/results")
    none = F.lit(None)
    sets = stored.table("itemsets").select(
        "items", none.cast("long").alias("consequent"), "support_count", none.cast("long").alias("antecedent_count"),
        "support_pct", none.cast("double").alias("confidence_pct"),
    )
    whole = F.array_sort(F.array_append("antecedent", F.col("consequent"))).alias("items")
    return sets.unionByName(stored.table("rules").select(whole, *sets.columns[1:]))


def carts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart additions as a stream."""
    return table_stream(spark, source_dir, "carts", CARTS_SCHEMA)


class CartRecommender:
    """Recommendations per open cart, kept current as carts and rules change.

    State: the (cart_id, item_id) additions seen so far. A batch re-ranks the
    carts it touches and those that hold an item from which a rule has changed
    since the last batch; other carts keep their rows. The rules used are
    published with the recommendations.
    """

    def __init__(self, spark: SparkSession, root: str, rules: RuleCounter, c, catalog, per_cart=3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rule_source = rules
        self.c, self.catalog, self.per_cart = c, catalog, per_cart

    @property
    def _store(self) -> str:
        return f"{self.root}/recommendations"

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of cart rows and re-rank."""
        published = Published.newest(self.spark, self._store)
        seen = SeenRows(self.spark, f"{self.root}/carts", published)
        if seen.last_batch is not None and batch_id <= seen.last_batch:
            return
        added = batch.where(F.col("item_id").isNotNull()).select("cart_id", "item_id").distinct()
        seen.add("items", added, batch_id)
        self._rank(published, seen, batch.select("cart_id").distinct())

    def refresh(self) -> None:
        """Re-rank the carts that the newest rules affect, without new cart rows."""
        published = Published.newest(self.spark, self._store)
        if published is not None:
            seen = SeenRows(self.spark, f"{self.root}/carts", published)
            self._rank(published, seen, self.spark.createDataFrame([], "cart_id long"))

    def _rank(self, published: Published | None, seen: SeenRows, touched: DataFrame) -> None:
        rules = stage(self.rule_source.itemsets_and_rules(self.c, self.catalog)[1], "cart-rules")
        held = seen.read("items", "cart_id long, item_id long").distinct()
        if published is not None:
            before = published.table("rules")
            changed = rules.exceptAll(before).unionByName(before.exceptAll(rules))
            items = changed.select(F.explode("antecedent").alias("item_id")).distinct()
            if items.isEmpty() and touched.isEmpty():
                return
            touched = touched.unionByName(held.join(items, "item_id", "left_semi").select("cart_id")).distinct()
        carts = held.join(touched, "cart_id", "left_semi").select("cart_id", "item_id")
        fresh = recommend_for_carts(carts, rules, self.per_cart)
        if published is not None:
            kept = published.table("recommendations").join(touched, "cart_id", "left_anti")
            fresh = kept.unionByName(fresh)
        publish({"recommendations": fresh, "rules": rules, "log": seen.log()}, self._store)

    def current(self) -> DataFrame:
        return read_published(self.spark, self._store, "recommendations")


def streaming_cart_recommendations(
    spark: SparkSession, source_dir: str, s=1, K=2, c=30, per_cart=3, store=None
) -> DataFrame:
    """Up to ``per_cart`` items per open cart, from rules kept current by the sales stream.

    The sales stream maintains the rule counts (as in
    :func:`streaming_rule_mining`); the cart stream then re-ranks each cart
    its micro-batch touches, and then every cart that changed rules affect. The
    result is the recommendation table after both streams are drained.
    """
    root = store or source_store(spark, "streaming_cart_recommendations", source_dir)
    rules = RuleCounter(spark, f"{root}/rules", s, K + 1)

    def on_sales(batch: DataFrame, batch_id: int) -> None:
        rules.merge(batch.where(F.col("trans_id").isNotNull()), int(batch_id))

    _run(sales_stream(spark, source_dir), on_sales, f"{root}/sales-checkpoint")
    catalog = load_table(spark, source_dir, "item_catalog")
    recommender = CartRecommender(spark, root, rules, c, catalog, per_cart)

    def on_carts(batch: DataFrame, batch_id: int) -> None:
        recommender.merge(batch, int(batch_id))

    _run(carts_stream(spark, source_dir), on_carts, f"{root}/carts-checkpoint")
    recommender.refresh()
    if not committed_versions(spark, f"{root}/recommendations"):
        return spark.createDataFrame(
            [],
            "cart_id bigint, rank int, item_id bigint, antecedent array<bigint>, "
            "confidence_pct double, support_pct double",
        )
    return recommender.current()
