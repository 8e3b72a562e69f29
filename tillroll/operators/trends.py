"""Items over time: days on which sales changed for good, and the top items of any range of days."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.functions.values import utc_date

#: Days that either side of a shift must have.
_LEAST_DAYS = 14
_SHIFT = "item_id long, shift_date date, share_before double, share_after double, strength double"


def dated_baskets(lines: DataFrame) -> DataFrame:
    """(day, basket): the different items of each transaction, on the UTC date of its earliest sale."""
    return (
        lines.where("trans_id is not null")
        .groupBy("trans_id")
        .agg(utc_date(F.min("sold_at")).alias("day"), F.collect_set("item_id").alias("basket"))
        .select("day", "basket")
    )


def daily_counts(baskets: DataFrame) -> DataFrame:
    """(day, item_id, n): transactions of each day that hold the item."""
    return baskets.select("day", F.explode("basket").alias("item_id")).groupBy("day", "item_id").agg(F.count("*").alias("n"))


def find_shifts(held: np.ndarray, total: np.ndarray) -> Iterator[tuple[int, Fraction, Fraction, Fraction]]:
    """Days that split a series for good: (day, share before, share after, strength).

    held, total: an item's transactions and all transactions of each day. Sums are Python integers, so that comparisons are exact.
    """
    n_to, total_to = (np.concatenate([[0], np.cumsum(x.astype(object))]) for x in (held, total))
    spans = [(0, len(total))]
    while spans:
        start, end = spans.pop()
        days = np.arange(start + _LEAST_DAYS, end - _LEAST_DAYS + 1)
        if not len(days):
            continue
        n1, t1 = n_to[days] - n_to[start], total_to[days] - total_to[start]
        n2, t2 = n_to[end] - n_to[days], total_to[end] - total_to[days]
        n, t = n1 + n2, t1 + t2
        above, below = t * (n1 * t2 - n2 * t1) ** 2, n * (t - n) * t1 * t2
        changed = (2 * n2 * t1 >= 3 * n1 * t2) | (3 * n2 * t1 <= 2 * n1 * t2)
        fit = np.flatnonzero((below > 0) & (above >= 25 * below) & changed)
        if len(fit):
            # the earliest of equals
            best = max(fit, key=lambda k: (Fraction(above[k], below[k]), -k))
            day = int(days[best])
            yield day, Fraction(n1[best], t1[best]), Fraction(n2[best], t2[best]), Fraction(above[best], below[best])
            spans += [(start, day), (day, end)]


def sales_shifts(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Days on which a catalogued item's share of transactions rose or fell by half or more, for good.

    A day splits a span of dates, each part at least two weeks long, where the chi-squared statistic of the shares before and
    after is highest; both parts are then searched alike. A task sees one item's daily counts at a time.
    """
    spark = lines.sparkSession
    baskets = dated_baskets(lines).persist()
    try:
        # one row a day
        totals = {x["day"]: x["n"] for x in baskets.groupBy("day").agg(F.count("*").alias("n")).collect()}
        if not totals:
            return spark.createDataFrame([], _SHIFT)
        first = min(totals)
        total = np.zeros((max(totals) - first).days + 1, dtype=np.int64)
        for day, n in totals.items():
            total[(day - first).days] = n
        counts = stage(daily_counts(baskets).join(catalog.select("item_id"), "item_id", "left_semi"), "daily-counts")
    finally:
        baskets.unpersist()

    def shifts_of_item(days: pd.DataFrame) -> pd.DataFrame:
        held = np.zeros(len(total), dtype=np.int64)
        held[days["place"]] = days["n"]
        found = [
            (days["item_id"].iloc[0], first + dt.timedelta(days=day), float(before), float(after), float(strength))
            for day, before, after, strength in find_shifts(held, total)
        ]
        return pd.DataFrame(found, columns=["item_id", "shift_date", "share_before", "share_after", "strength"])

    placed = counts.select("item_id", F.date_diff("day", F.lit(first)).alias("place"), "n")
    return placed.groupBy("item_id").applyInPandas(shifts_of_item, _SHIFT)


def daily_summaries(lines: DataFrame, size: int = 1000) -> DataFrame:
    """(day, item_id, n): the ``size`` most common items of each day; a day without items keeps a row of nulls.

    An item missing from a day's summary was in at most 1/``size`` of the day's holdings. So a sum over days
    misses at most that share of all holdings in them.
    """
    baskets = dated_baskets(lines)
    counts = baskets.select("day", F.explode_outer("basket").alias("item_id")).groupBy("day", "item_id").agg(F.count("*").alias("n"))
    order = Window.partitionBy("day").orderBy(F.col("item_id").isNull(), F.desc("n"), "item_id")
    return counts.withColumn("place", F.row_number().over(order)).where((F.col("place") <= size) & (F.col("item_id").isNotNull() | (F.col("place") == 1))).drop("place")


def top_items_of_months(summaries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common items of every range of whole months, added up from daily summaries.

    Returns from_date, to_date, rank, item_id and est_transactions. Ranges begin and end with months that have transactions.
    """
    monthly = summaries.groupBy(F.trunc("day", "month").alias("month"), "item_id").agg(F.sum("n").alias("n"))
    # one row a month
    months = sorted(x[0] for x in summaries.select(F.trunc("day", "month")).distinct().collect())
    spans = [(a, b) for a in months for b in months if a <= b]
    ranges = summaries.sparkSession.createDataFrame([(m, a, b) for a, b in spans for m in months if a <= m <= b], "month date, from_date date, last date")
    sums = (
        monthly.where("item_id is not null").join(ranges, "month")
        .groupBy("from_date", F.last_day("last").alias("to_date"), "item_id")
        .agg(F.sum("n").alias("est_transactions"))
    )
    order = Window.partitionBy("from_date", "to_date").orderBy(F.desc("est_transactions"), "item_id")
    return sums.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("from_date", "to_date", "rank", "item_id", "est_transactions")
