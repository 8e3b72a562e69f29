"""Jobs that store results: nested and flat layouts, history, exports, ingest
and the refresh of the itemset and rule stores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import default_store_root
from tillroll.functions.values import utc_date
from tillroll.operators import mining, reports, rules
from tillroll.plans.common import Inputs
from tillroll.plans.tasks import mine_and_store_rules, task_association_rules
from tillroll.sinks import results
from tillroll.sinks.history import read_history, upsert_by_date
from tillroll.sinks.store import publish, read_published, replace_table
from tillroll.sinks.text import export_lines
from tillroll.sources.tables import CATALOG, current_catalog, load_table


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or f"{default_store_root(spark)}/{name}"


def write_itemsets(spark: SparkSession, source_dir: str, s=1, target=None) -> DataFrame:
    """Frequent sets of 1-2 items stored in nested layout; returned read back."""
    inp = Inputs(spark, source_dir)
    found = mining.frequent_pairs(inp.tx, s)
    return results.write_itemsets(found, _target(spark, target, "itemsets_nested"))


def write_itemsets_flat(spark: SparkSession, source_dir: str, s=1, target=None) -> DataFrame:
    """Frequent sets of 1-2 items stored one row per (set id, member); read back."""
    inp = Inputs(spark, source_dir)
    found = mining.frequent_pairs(inp.tx, s)
    return results.write_itemsets(found, _target(spark, target, "itemsets_flat"), layout="flat")


def write_rules(spark: SparkSession, source_dir: str, s=1, K=2, c=30, target=None) -> DataFrame:
    """Task-4 rules stored in nested layout; returned read back."""
    inp = Inputs(spark, source_dir)
    found = rules.association_rules(inp.tx, s, K, c, catalog=inp.catalog)
    return results.write_rules(found, _target(spark, target, "rules_nested"))


def write_rules_flat(spark: SparkSession, source_dir: str, s=1, K=2, c=30, target=None) -> DataFrame:
    """Task-4 rules in flat layout, stored together with the numbered itemsets."""
    inp = Inputs(spark, source_dir)
    k = max(int(K), 1)
    mined, n = mining.frequent_itemsets_and_n(inp.tx, s, k + 1, catalog=inp.catalog)
    found = rules.association_rules(inp.tx, s, k, c, n_transactions=n, itemsets=mined)
    return results.write_rules(
        found,
        _target(spark, target, "rules_flat"),
        layout="flat",
        itemsets=mined.where(F.col("set_size") <= k),
    )


def itemset_history_upsert(spark: SparkSession, source_dir: str, s=1, target=None) -> DataFrame:
    """Frequent sets of 1-2 items merged into a history keyed by data date."""
    inp = Inputs(spark, source_dir)
    as_of = inp.lines.agg(utc_date(F.max("sold_at")).alias("as_of")).first()["as_of"]
    found = mining.frequent_pairs(inp.tx, s)
    rows = found.withColumn("as_of", F.lit(as_of)).select(
        "as_of", "items", "set_size", "support_count", "support_pct"
    )
    path = _target(spark, target, "itemset_history")
    upsert_by_date(rows, path, as_of)
    return read_history(spark, path, date=as_of).select(
        "as_of", "items", "set_size", "support_count", "support_pct"
    )


def export_rule_report(spark: SparkSession, source_dir: str, s=1, K=2, c=30, target=None) -> DataFrame:
    """Task-4 report lines written as a UTF-8 text folder; returned read back."""
    report = task_association_rules(
        spark, source_dir, s=s, K=K, c=c, store=_target(spark, None, "task4")
    )
    return export_lines(report.select("line"), _target(spark, target, "rule_report_text"))


def refresh_result_store(spark: SparkSession, source_dir: str, s=1, K=2, c=30, target=None) -> DataFrame:
    """Recompute itemsets (to K+1 items) and rules and replace both stores as one unit."""
    inp = Inputs(spark, source_dir)
    destination = _target(spark, target, "results")
    mine_and_store_rules(inp, s, K, c, destination)
    return read_published(spark, destination, "rules").select(*rules.RULE_COLUMNS)


def ingest_trans(spark: SparkSession, source_dir: str, target=None) -> DataFrame:
    """Schema-checked sales lines cleaned to one row per (trans_id, item_id).

    Lines without a transaction id go to a quarantine table stored in the
    same version, so both are replaced together.
    """
    lines = load_table(spark, source_dir, "trans")
    quarantine = lines.where(F.col("trans_id").isNull())
    usable = lines.where(F.col("trans_id").isNotNull())
    per_receipt = usable.groupBy("trans_id").agg(
        F.min("store_id").alias("store_id"), F.min("sold_at").alias("sold_at")
    )
    per_pair = usable.groupBy("trans_id", "item_id").agg(
        F.min("loaded_at").alias("first_loaded_at"), F.count(F.lit(1)).alias("n_lines")
    )
    clean = per_pair.join(per_receipt, "trans_id").select(
        "trans_id", "item_id", "store_id", "sold_at", "first_loaded_at", "n_lines"
    )
    destination = _target(spark, target, "clean_trans")
    publish({"trans": clean, "quarantine": quarantine}, destination)
    return read_published(spark, destination, "trans")


def ingest_catalog(spark: SparkSession, source_dir: str, target=None) -> DataFrame:
    """Schema-checked catalog stored as one current row per item id."""
    current = current_catalog(load_table(spark, source_dir, "item_catalog"))
    return replace_table(current, _target(spark, target, "current_catalog"), "catalog")


def _save_named(df: DataFrame, table: str) -> DataFrame:
    """Replace a named table by new files of its own; readers of the old ones aren't disturbed."""
    path = f"{default_store_root(df.sparkSession)}/named-tables/{table}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def report_named_tables(
    spark: SparkSession, database: str = "", s=1, K=2, c=30, itemsets_table="mined_itemsets", rules_table="mined_rules"
) -> DataFrame:
    """Mine the tables ``trans`` and ``item_catalog`` of a database and report in line order.

    Stores the itemsets and rules as named tables, replacing the last run's.
    Returns (section, line_no, line).
    """
    inp = Inputs(spark, f"{CATALOG}{database}")
    k = max(int(K), 1)
    mined, n = mining.frequent_itemsets_and_n(inp.tx, s, k + 1, catalog=inp.catalog)
    found = rules.association_rules(inp.tx, s, k, c, n_transactions=n, itemsets=mined)
    stored_sets = _save_named(mined.where(F.col("set_size") <= k), itemsets_table)
    stored_rules = _save_named(found, rules_table)
    sets = reports.itemset_report(stored_sets, inp.names)
    told = reports.rule_report(stored_rules, inp.names)
    sections = [
        reports.dense_ids(sets, [F.size("items"), F.col("items")], "line_no").select(F.lit("itemsets").alias("section"), "line_no", "line"),
        reports.dense_ids(told, [F.size("antecedent"), F.col("antecedent"), F.col("consequent")], "line_no").select(
            F.lit("rules").alias("section"), "line_no", "line"),
    ]
    return sections[0].unionByName(sections[1]).orderBy("section", "line_no")


def named_table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """:func:`report_named_tables` on a folder's tables, made known to the session by name."""
    for name in ("trans", "item_catalog"):
        load_table(spark, source_dir, name).createOrReplaceTempView(name)
    return report_named_tables(spark)
