"""Items over time: lasting shifts of sales, and the top items of any range of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import default_store_root
from tillroll.operators import trends
from tillroll.plans.common import Inputs
from tillroll.sinks.store import replace_table


def item_sales_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a catalogued item's share of sales changed for good."""
    inp = Inputs(spark, source_dir)
    return trends.sales_shifts(inp.lines, inp.catalog)


def top_items_by_range(spark: SparkSession, source_dir: str, target=None) -> DataFrame:
    """The top ten items of every range of months, from stored summaries of each day.

    An estimate misses at most a thousandth of all holdings in its range.
    """
    lines = Inputs(spark, source_dir).lines
    stored = replace_table(trends.daily_summaries(lines), target or f"{default_store_root(spark)}/daily_top_items")
    return trends.top_items_of_months(stored)
