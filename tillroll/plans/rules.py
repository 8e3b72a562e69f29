"""Rule jobs: candidates, scoring of given rules, mining and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.values import reaches_share
from tillroll.operators import chance, mining, rules
from tillroll.operators.reports import itemset_report, rule_line, name_arrays
from tillroll.operators.support import itemset_support
from tillroll.plans.common import Inputs, well_formed_rules
from tillroll.sources.tables import read_bundles, read_rule_requests


def rule_candidates(spark: SparkSession, source_dir: str, s=1) -> DataFrame:
    """Each frequent catalogued set of 1-2 items with each frequent item outside it."""
    inp = Inputs(spark, source_dir)
    itemsets = mining.frequent_pairs(inp.tx, s, catalog=inp.catalog)
    return rules.rule_candidates(itemsets)


def score_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support and confidence of every distinct well-formed rule request."""
    inp = Inputs(spark, source_dir)
    return rules.score_rules(inp.tx, well_formed_rules(inp.rule_requests), inp.n)


def filter_rules(spark: SparkSession, source_dir: str, s=1, c=30) -> DataFrame:
    """The requested rules that reach support ``s`` and confidence ``c``."""
    inp = Inputs(spark, source_dir)
    scored = rules.score_rules(inp.tx, well_formed_rules(inp.rule_requests), inp.n)
    return rules.filter_rules(scored, s, c, inp.n)


def association_rules(spark: SparkSession, source_dir: str, s=0.5, K=3, c=50) -> DataFrame:
    """All rules with up to K antecedent items over all items."""
    inp = Inputs(spark, source_dir)
    return rules.association_rules(inp.tx, s, K, c)


def catalogued_rules(inp: Inputs, s, K, c) -> DataFrame:
    """Rules among catalogued items (the rules of task 4)."""
    return rules.association_rules(inp.tx, s, K, c, catalog=inp.catalog)


def top_rules_per_consequent(
    spark: SparkSession, source_dir: str, s=1, K=2, c=30, per_item=5
) -> DataFrame:
    """For each item, its strongest rules among catalogued items."""
    inp = Inputs(spark, source_dir)
    return rules.top_rules_per_consequent(catalogued_rules(inp, s, K, c), per_item)


def rule_request_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule request scored by id, with a named report line; invalid ones flagged."""
    inp = Inputs(spark, source_dir)
    requests = read_rule_requests(inp.rule_requests)
    valid = requests.where(F.col("is_valid")).select("antecedent", "consequent").distinct()
    scored = rules.score_rules(inp.tx, valid, inp.n)
    names = inp.names
    named = name_arrays(scored, "antecedent", names, "_ante_names")
    cnames = names.select(F.col("item_id").alias("consequent"), F.col("item_name").alias("_c"))
    named = (
        named.join(cnames, "consequent", "left")
        .withColumn("_cons_name", F.coalesce("_c", F.col("consequent").cast("string")))
        .withColumn("line", rule_line("_ante_names", "_cons_name"))
        .drop("_c", "_ante_names", "_cons_name")
    )
    out = requests.join(named, ["antecedent", "consequent"], "left")
    valid_flag = F.col("is_valid")
    return out.select(
        "rule_id",
        "antecedent",
        "consequent",
        "is_valid",
        *[
            F.when(valid_flag, F.col(c)).alias(c)
            for c in [
                "support_count",
                "antecedent_count",
                "support_pct",
                "confidence_pct",
                "line",
            ]
        ],
    )


def bundle_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bundle scored by id: transactions holding all its items, with a report line."""
    inp = Inputs(spark, source_dir)
    bundles = read_bundles(inp.bundles).select("bundle_id", "items")
    sets = bundles.where(F.size("items") > 0).select("items").distinct()
    scored = itemset_report(itemset_support(inp.tx, sets, inp.n), inp.names)
    return bundles.join(
        scored.select("items", "support_count", "support_pct", "line"), "items", "left"
    ).select("bundle_id", "items", "support_count", "support_pct", "line")


def telling_rules(spark: SparkSession, source_dir: str, s=0.5, K=3, c=30, lift="1.2") -> DataFrame:
    """Rules among catalogued items that say more than chance and than any simpler rule."""
    inp = Inputs(spark, source_dir)
    itemsets, n = mining.frequent_itemsets_and_n(inp.tx, s, K + 1, catalog=inp.catalog)
    found = rules.association_rules(inp.tx, s, K, c, n_transactions=n, itemsets=itemsets)
    return rules.telling_rules(found, itemsets, n, lift).select(
        "antecedent", "consequent", "support_count", "support_pct", "confidence_pct", "lift"
    )


def chance_tested_rules(spark: SparkSession, source_dir: str, s=1, K=2, c=30, shuffles=99) -> DataFrame:
    """Rules among catalogued items with the probability that chance alone gives one as strong."""
    inp = Inputs(spark, source_dir)
    return chance.chance_tested_rules(inp.tx, inp.catalog, inp.n, s, K, c, shuffles)


def threshold_sweep(
    spark: SparkSession, source_dir: str, supports=(1, 2, 5, 10, 50, 101), confidences=(10, 30, 50, 70, 90)
) -> DataFrame:
    """How many itemsets and rules each pair of thresholds would give.

    Everything is mined once at the lowest thresholds; the others only count
    among what that finds.
    """
    inp = Inputs(spark, source_dir)
    itemsets, n = mining.frequent_itemsets_and_n(inp.tx, min(supports), 3, catalog=inp.catalog)
    found = rules.association_rules(inp.tx, min(supports), 2, min(confidences), n_transactions=n, itemsets=itemsets)
    frequent = {s: reaches_share("support_count", F.lit(n), s) for s in supports}
    sets = itemsets.agg(
        *[F.count_if(frequent[s] & (F.col("set_size") == k)).alias(f"sets_{s}_{k}") for s in supports for k in (1, 2, 3)]
    )
    held = found.agg(
        *[F.count_if(frequent[s] & rules.confident("support_count", "antecedent_count", c)).alias(f"rules_{s}_{c}")
          for s in supports for c in confidences]
    )
    rows = [
        F.struct(
            F.lit(s).alias("min_support"), F.lit(c).alias("min_confidence"), F.col(f"sets_{s}_1").alias("n_items"),
            F.col(f"sets_{s}_2").alias("n_pairs"), F.col(f"sets_{s}_3").alias("n_triples"), F.col(f"rules_{s}_{c}").alias("n_rules"),
        )
        for s in supports for c in confidences
    ]
    # both sides are one row
    return sets.crossJoin(held).select(F.inline(F.array(*rows)))
