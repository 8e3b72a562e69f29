"""Readable reports and the flat, numbered layout of results.

Names are display values only: many items share a name, so everything is
mined on ids and names are attached last, each id looked up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import stage


def _display_name(name_col: str = "item_name", id_col: str = "item_id"):
    return F.coalesce(F.col(name_col), F.col(id_col).cast("string"))


def _pct_text(col):
    """One-decimal text of a percentage; null stays null (Java would print "n")."""
    return F.when(F.col(col).isNotNull(), F.format_string("%.1f", F.col(col)))


def name_arrays(df: DataFrame, array_col: str, names: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col``: the display names of ``array_col``'s ids, in the same order.

    A name is the catalog name as stored, or the id in decimal when the item
    is uncatalogued or its name is null. The key column must identify rows.
    """
    keys = df.select(array_col).distinct()
    exploded = keys.select(array_col, F.posexplode(array_col).alias("_pos", "item_id"))
    named = exploded.join(names, "item_id", "left").select(
        array_col, "_pos", _display_name().alias("_name")
    )
    collected = named.groupBy(array_col).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_name"))).alias("_pairs")
    )
    return df.join(
        collected.select(array_col, F.col("_pairs._name").alias(out_col)), array_col, "left"
    ).withColumn(out_col, F.coalesce(F.col(out_col), F.array().cast("array<string>")))


def itemset_line(names_col: str, pct_col: str = "support_pct"):
    """``{ A, B } ... 37.5%``"""
    return F.concat(
        F.lit("{ "), F.array_join(F.col(names_col), ", "), F.lit(" } ... "), _pct_text(pct_col),
        F.lit("%"),
    )


def rule_line(antecedent_names: str, consequent_name: str):
    """``{ A, B } -> { Y } ... support = P%, confidence = Q%``; a missing
    confidence prints as ``null``."""
    confidence = F.coalesce(_pct_text("confidence_pct"), F.lit("null"))
    return F.concat(
        F.lit("{ "),
        F.array_join(F.col(antecedent_names), ", "),
        F.lit(" } -> { "),
        F.col(consequent_name),
        F.lit(" } ... support = "),
        _pct_text("support_pct"),
        F.lit("%, confidence = "),
        confidence,
        F.lit("%"),
    )


def itemset_report(itemsets: DataFrame, names: DataFrame) -> DataFrame:
    """Itemsets with member names and one report line each, by size and then members."""
    named = name_arrays(itemsets, "items", names, "item_names")
    named = named.withColumn("line", itemset_line("item_names"))
    return named.select(*itemsets.columns, "item_names", "line").orderBy(F.size("items"), "items")


def rule_report(rules: DataFrame, names: DataFrame) -> DataFrame:
    """Rules with names on both sides and one report line each, by antecedent and then consequent."""
    named = name_arrays(rules, "antecedent", names, "antecedent_names")
    consequent_names = names.select(
        F.col("item_id").alias("consequent"), F.col("item_name").alias("_cname")
    )
    named = named.join(consequent_names, "consequent", "left").withColumn(
        "consequent_name", F.coalesce(F.col("_cname"), F.col("consequent").cast("string"))
    ).drop("_cname")
    named = named.withColumn("line", rule_line("antecedent_names", "consequent_name"))
    named = named.select(*rules.columns, "antecedent_names", "consequent_name", "line")
    return named.orderBy(F.size("antecedent"), "antecedent", "consequent")


def dense_ids(df: DataFrame, order_cols: list, id_col: str) -> DataFrame:
    """Number rows 1, 2, 3 ... in ``order_cols`` order without one-partition windows.

    The frame is range-partitioned and sorted, then staged with each row's
    partition and position inside it. Per-partition counts (one small row per
    partition) give each partition's offset, joined back by broadcast.
    """
    spark: SparkSession = df.sparkSession
    ordered = stage(
        df.orderBy(*order_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33),
        ),
        "dense-ids",
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_part"]):
        offsets.append((row["_part"], running))
        running += row["_n"]
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    return (
        ordered.join(F.broadcast(offset_df), "_part")
        .withColumn(id_col, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def number_itemsets(itemsets: DataFrame) -> DataFrame:
    """Sets numbered 1.. by (size, members); one row per member (flat layout)."""
    numbered = dense_ids(itemsets, [F.col("set_size"), F.col("items")], "set_id")
    return numbered.select(
        "set_id", F.explode("items").alias("item_id"), "support_pct"
    )


def numbered_sets(itemsets: DataFrame) -> DataFrame:
    """(set_id, items, ...) with the same numbering as :func:`number_itemsets`."""
    return dense_ids(itemsets, [F.col("set_size"), F.col("items")], "set_id")


def result_summary(spark: SparkSession, itemsets: DataFrame, rules: DataFrame) -> DataFrame:
    """One row: how many itemsets and rules a run found (0 when empty)."""
    return spark.createDataFrame(
        [(itemsets.count(), rules.count())], "n_itemsets bigint, n_rules bigint"
    )
