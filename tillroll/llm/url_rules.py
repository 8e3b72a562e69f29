"""Allowing and blocking pages by their URLs.

Listed rules come first. Where none fits, rules mined from labelled URLs
decide: URL tokens, or combinations of them, that are nearly always blocked. A rule needs
a few blocked pages, however many pages there are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import stage

#: Words in a host name that mark unwanted pages; they label URLs to learn from.
UNWANTED_WORDS = (
    "ads", "adult", "bet", "bets", "casino", "gambling", "malware", "phishing", "pills", "poker", "porn", "spam", "tracker", "warez", "xxx",
)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null and for URLs without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise(F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def listed_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules (host, then path from its slash) that fits; null if none does.

    A rule fits its host and all hosts below it, for paths that start with its own.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        below = (host == name) | host.endswith("." + name)
        fits.append(F.when(below & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct words of a URL, marked by where they stand; page numbers are left out."""
    in_host = F.transform(F.split(host, r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("host:"), w))
    in_path = F.transform(F.split(path, r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("path:"), w))
    return F.filter(F.array_distinct(F.concat(in_host, in_path)), lambda w: ~w.rlike(r":\p{N}*$"))


def _unwanted(host: Column, words: Sequence[str]) -> Column:
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*[F.lit(w) for w in words]).cast("array<string>"))


def _listed_verdict(rule: Column, listed: Mapping[str, str]) -> Column:
    return F.coalesce(*[F.when(rule == k, F.lit(v)) for k, v in listed.items()], F.lit(None).cast("string"))


def label_urls(pages: DataFrame, words: Sequence[str] = UNWANTED_WORDS, listed: Mapping[str, str] | None = None) -> DataFrame:
    """(url, blocked): the verdict of the listed rule that fits; else whether one of ``words`` stands in the host name."""
    host, path = url_parts(F.col("url"))
    by_list = _listed_verdict(listed_rule(host, path, list(listed or {})), listed or {}) == "block"
    return pages.where("url is not null").select("url", F.coalesce(by_list, _unwanted(host, words)).alias("blocked"))


def _holding(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each URL with each rule whose tokens it all holds; looked up by a rule's first token."""
    held = urls.select("*", F.explode("items").alias("token")).join(rules.withColumn("token", F.col("tokens")[0]), "token")
    return held.where(F.size(F.array_except("tokens", "items")) == 0)


def mine_rules(labelled: DataFrame, least: int = 3, confidence: float = 0.9) -> DataFrame:
    """Token combinations that mark blocked URLs: (tokens, confidence), rarest token first.

    labelled: (url, blocked); rows with a null are left out. A rule's tokens
    stand in at least ``least`` blocked URLs, and at least ``confidence`` of all
    URLs that hold them are blocked. Combinations are mined from the blocked URLs that
    no single token marks, common ones first; rarer ones only from URLs that
    these don't mark, as long URLs have too many rare combinations to list. Rules
    that say no more than one with fewer tokens are dropped.
    """
    host, path = url_parts(F.col("url"))
    rows = labelled.where("url is not null and blocked is not null").select(url_tokens(host, path).alias("items"), "blocked")
    counted = F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked")
    share = F.col("n_blocked") / F.col("n")
    telling = (F.col("n_blocked") >= least) & (share >= confidence)
    counts = stage(rows.select(F.explode("items").alias("token"), "blocked").groupBy("token").agg(*counted), "url-tokens")
    rules = latest = counts.where(telling).select(F.array("token").alias("tokens"), share.alias("confidence"))

    rest = rows.where(F.col("blocked") & (F.size("items") > 1)).groupBy("items").agg(F.count("*").alias("n"))
    needed = None
    while needed != least:
        marked = _holding(rest, latest).select("items").distinct()
        rest = stage(rest.join(marked, "items", "left_anti"), "url-rest")
        n_rest = rest.agg(F.sum("n")).first()[0] or 0
        if n_rest < least:
            break
        needed = max(least, min(needed or n_rest, n_rest) // 10)
        latest = _combinations(rest, n_rest, needed, counts)
        held = _holding(rows, latest).groupBy("tokens").agg(*counted)
        latest = _simplest(stage(held.where(telling).select("tokens", share.alias("confidence")), "url-rules"))
        rules = rules.unionByName(latest)
    return rules


def _combinations(urls: DataFrame, n_urls: int, needed: int, counts: DataFrame) -> DataFrame:
    """Sets of two and more tokens that stand together in at least ``needed`` of the URLs, rarest token first.

    urls: (items, n), where n URLs have the same tokens; n_urls is their sum.
    """
    # copies are dealt out a thousand at a time, so that a very common URL doesn't fill one task
    parts = urls.select("items", "n", F.explode(F.expr("sequence(1L, n, 1000L)")).alias("first")).repartition("items", "first")
    copies = parts.select("items", F.explode(F.expr("sequence(first, least(first + 999, n))")).alias("copy")).select("items")
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / n_urls).fit(copies).freqItemsets.where(F.size("items") > 1)
    found = found.select(F.array_sort("items").alias("set")).select("set", F.explode("set").alias("token")).join(counts, "token")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("n", "token"))), lambda x: x["token"])
    return stage(found.groupBy("set").agg(ordered.alias("tokens")).select("tokens"), "url-combinations")


def _simplest(rules: DataFrame) -> DataFrame:
    """The rules without those that say no more than one with fewer tokens."""
    # a rule's shorter forms lack one token; by induction that finds every simpler rule
    shorter = rules.select(
        "tokens", "confidence", F.explode(F.transform("tokens", lambda x: F.array_remove("tokens", x))).alias("fewer")
    )
    simple = rules.select(F.col("tokens").alias("fewer"), F.col("confidence").alias("before"))
    told = shorter.join(simple, "fewer").where("before >= confidence").select("tokens")
    return rules.join(told, "tokens", "left_anti")


def judge_urls(pages: DataFrame, rules: DataFrame, listed: Mapping[str, str], words: Sequence[str] = ()) -> DataFrame:
    """A verdict on every page's URL.

    rules: from :func:`mine_rules`. listed: ``allow`` or ``block`` for each
    listed rule. Returns page_id, host, path, rule (the listed one that fits, else
    null) and verdict: the listed rule's; else ``block`` if one of ``words``
    stands in the host name or a mined rule's tokens all stand in the URL; else ``allow``. Rows that share a page_id and URL have
    the same verdict. Other columns are ignored.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", listed_rule(F.col("host"), F.col("path"), list(listed))
    )
    # each distinct host and path is looked up once, under the tokens that rules are listed by
    index = rules.select(F.element_at("tokens", 1).alias("token"), "tokens")
    urls = rows.where("rule is null").select("host", "path").distinct()
    urls = urls.withColumn("held", url_tokens(F.col("host"), F.col("path"))).withColumn("token", F.explode("held"))
    matched = urls.join(index, "token").where(F.size(F.array_except("tokens", "held")) == 0)
    matched = matched.select("host", "path", F.lit("block").alias("mined")).distinct()
    named = F.when(_unwanted(F.col("host"), words), F.lit("block"))
    by_list = _listed_verdict(F.col("rule"), listed)
    return rows.join(matched, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce(by_list, named, "mined", F.lit("allow")).alias("verdict")
    )
