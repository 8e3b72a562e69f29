"""Data-quality jobs: what the loads, the catalog and user input get wrong.

All are single-pass aggregations; the only joins are against the catalog's
distinct ids, which the optimizer broadcasts when they are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_name
from tillroll.functions.values import canonical_set, percent_1dp, utc_date
from tillroll.plans.common import Inputs
from tillroll.sources.tables import TRANS_SCHEMA

_LINES_IN_TASK = 500_000


def _catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.where(F.col("item_id").isNotNull()).select("item_id").distinct()


def uncatalogued_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items sold but absent from the catalog, with their sales volume."""
    inp = Inputs(spark, source_dir)
    unknown = inp.lines.where(F.col("item_id").isNotNull()).join(
        _catalog_ids(inp.catalog), "item_id", "left_anti"
    )
    return unknown.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("trans_id").alias("n_transactions"),
        F.min("sold_at").alias("first_sold_at"),
        F.max("sold_at").alias("last_sold_at"),
    )


def never_sold_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogued items no transaction holds."""
    inp = Inputs(spark, source_dir)
    # distinct first: a join can't split the lines of an item that is on half the receipts
    held = F.col("trans_id").isNotNull() & F.col("item_id").isNotNull()
    sold = inp.lines.where(held).select("item_id").distinct()
    return inp.names.join(sold, "item_id", "left_anti").select("item_id", "item_name")


def catalog_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items whose catalog rows carry two or more different names."""
    inp = Inputs(spark, source_dir)
    per_item = inp.catalog.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(
        F.array_sort(F.collect_set("item_name")).alias("names"),
        F.max_by("item_name", "updated_at").alias("latest_name"),
    )
    return per_item.where(F.size("names") >= 2).select(
        "item_id", F.size("names").cast("long").alias("n_names"), "names", "latest_name"
    )


def shared_item_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names shared by several items once case, blanks and accent form are ignored."""
    inp = Inputs(spark, source_dir)
    named = inp.names.where(F.col("item_name").isNotNull()).withColumn(
        "normalized_name", normalize_name(F.col("item_name"))
    )
    return (
        named.groupBy("normalized_name")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
        .where(F.size("item_ids") >= 2)
        .select("normalized_name", F.size("item_ids").cast("long").alias("n_items"), "item_ids")
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of lines equal in every column (nulls equal), with their size."""
    lines = Inputs(spark, source_dir).lines
    cols = [f.name for f in TRANS_SCHEMA.fields]
    return (
        lines.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )


def load_quality_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC load date: line count, nulls, exact copies, unknown items, late lines."""
    inp = Inputs(spark, source_dir)
    cols = [f.name for f in TRANS_SCHEMA.fields]
    known = _catalog_ids(inp.catalog).withColumn("_known", F.lit(True))
    groups = inp.lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    flagged = groups.join(known, "item_id", "left")
    delay = F.unix_micros("loaded_at") - F.unix_micros("sold_at")
    weight = F.col("_copies")
    return (
        flagged.withColumn("load_date", utc_date("loaded_at"))
        .groupBy("load_date")
        .agg(
            F.sum(weight).alias("n_lines"),
            F.sum(F.when(F.col("trans_id").isNull(), weight).otherwise(0)).alias("n_null_trans"),
            F.sum(F.when(F.col("item_id").isNull(), weight).otherwise(0)).alias("n_null_item"),
            F.sum(weight - 1).alias("n_copies"),
            F.sum(
                F.when(F.col("item_id").isNotNull() & F.col("_known").isNull(), weight).otherwise(0)
            ).alias("n_uncatalogued"),
            F.sum(F.when(delay > F.lit(86_400_000_000), weight).otherwise(0)).alias("n_late"),
            F.max(F.floor(delay / F.lit(1_000_000))).alias("max_delay_seconds"),
        )
        .select(
            "load_date",
            *[
                F.col(c).cast("long").alias(c)
                for c in [
                    "n_lines",
                    "n_null_trans",
                    "n_null_item",
                    "n_copies",
                    "n_uncatalogued",
                    "n_late",
                    "max_delay_seconds",
                ]
            ],
        )
    )


def split_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts whose lines were loaded on two or more UTC dates."""
    lines = Inputs(spark, source_dir).lines.where(F.col("trans_id").isNotNull())
    return (
        lines.groupBy("trans_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(utc_date("loaded_at")).alias("n_load_dates"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.min("sold_at").alias("sold_at"),
        )
        .where(F.col("n_load_dates") >= 2)
    )


def _reasons(*pairs) -> F.Column:
    """Sorted array of the reason names whose condition holds."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in pairs])
    return F.array_sort(F.array_compact(flagged).cast("array<string>"))


def invalid_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bundles that cannot be scored as given, with every reason."""
    inp = Inputs(spark, source_dir)
    b = inp.bundles.select("bundle_id", "items")
    members = b.select("bundle_id", F.explode("items").alias("item_id")).where(
        F.col("item_id").isNotNull()
    )
    unknown = (
        members.join(_catalog_ids(inp.catalog), "item_id", "left_anti")
        .select("bundle_id")
        .distinct()
        .withColumn("_unknown", F.lit(True))
    )
    items = F.col("items")
    non_null = F.array_compact(items)
    flagged = b.join(unknown, "bundle_id", "left").select(
        "bundle_id",
        F.when(
            items.isNull(), F.array(F.lit("null_list"))
        ).otherwise(
            _reasons(
                ("empty", F.size(non_null) == 0),
                ("null_element", F.size(non_null) < F.size(items)),
                ("repeated_item", F.size(F.array_distinct(non_null)) < F.size(non_null)),
                ("unknown_item", F.coalesce(F.col("_unknown"), F.lit(False))),
            )
        ).alias("reasons"),
    )
    return flagged.where(F.size("reasons") > 0)


def invalid_rule_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule requests that are malformed or repeat an earlier request, with every reason."""
    inp = Inputs(spark, source_dir)
    r = inp.rule_requests.select("rule_id", "antecedent", "consequent")
    ids = _catalog_ids(inp.catalog)
    ante_members = r.select("rule_id", F.explode("antecedent").alias("item_id"))
    cons_members = r.select("rule_id", F.col("consequent").alias("item_id"))
    unknown = (
        ante_members.unionByName(cons_members)
        .where(F.col("item_id").isNotNull())
        .join(ids, "item_id", "left_anti")
        .select("rule_id")
        .distinct()
        .withColumn("_unknown", F.lit(True))
    )
    canon = F.coalesce(canonical_set("antecedent"), F.array().cast("array<bigint>"))
    with_canon = r.withColumn("_canon", canon)
    # The first request of each (antecedent, consequent) comes from an
    # aggregate, which is combined map-side, so a rule requested very many
    # times never lands in one task the way a sorted window would.
    keyed = with_canon.where(F.col("consequent").isNotNull())
    first = keyed.groupBy("_canon", "consequent").agg(F.min("rule_id").alias("_first_id"))
    duplicates = (
        keyed.join(first, ["_canon", "consequent"])
        .where(F.col("rule_id") > F.col("_first_id"))
        .select("rule_id")
        .withColumn("_duplicate", F.lit(True))
    )
    ante = F.col("antecedent")
    non_null = F.array_compact(ante)
    flagged = (
        with_canon.join(unknown, "rule_id", "left")
        .join(duplicates, "rule_id", "left")
        .select(
            "rule_id",
            _reasons(
                ("null_antecedent", ante.isNull()),
                ("empty_antecedent", ante.isNotNull() & (F.size(non_null) == 0)),
                ("null_element", ante.isNotNull() & (F.size(non_null) < F.size(ante))),
                (
                    "repeated_item",
                    ante.isNotNull() & (F.size(F.array_distinct(non_null)) < F.size(non_null)),
                ),
                ("null_consequent", F.col("consequent").isNull()),
                (
                    "consequent_in_antecedent",
                    F.coalesce(F.array_contains(F.col("_canon"), F.col("consequent")), F.lit(False)),
                ),
                ("unknown_item", F.coalesce(F.col("_unknown"), F.lit(False))),
                ("duplicate", F.coalesce(F.col("_duplicate"), F.lit(False))),
            ).alias("reasons"),
        )
    )
    return flagged.where(F.size("reasons") > 0)


def hot_item_share(spark: SparkSession, source_dir: str, k=10) -> DataFrame:
    """The ``k`` items on the most lines, with their share of lines and transactions."""
    inp = Inputs(spark, source_dir)
    lines = inp.lines.where(F.col("item_id").isNotNull())
    n_lines_total = lines.count()
    per_item = lines.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("trans_id").alias("n_transactions"),
    )
    top = per_item.orderBy(F.col("n_lines").desc(), F.col("item_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("n_lines").desc(), F.col("item_id")))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "item_id",
        F.col("n_lines").cast("long").alias("n_lines"),
        percent_1dp("n_lines", F.lit(n_lines_total)).alias("line_share_pct"),
        F.col("n_transactions").cast("long").alias("n_transactions"),
        percent_1dp("n_transactions", F.lit(inp.n)).alias("transaction_share_pct"),
    )


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many transactions hold each number of distinct items."""
    lines = Inputs(spark, source_dir).tx.where(F.col("trans_id").isNotNull())
    # one exchange serves both steps, and a task's memory doesn't grow with the table
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // _LINES_IN_TASK))
    sizes = lines.repartition(tasks, "trans_id").groupBy("trans_id").agg(F.count_distinct("item_id").alias("basket_size"))
    return sizes.groupBy(F.col("basket_size").cast("long").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("n_transactions")
    )
