"""Daily incremental merge of newly loaded sales lines into per-item counts."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import default_store_root
from tillroll.functions.values import utc_date
from tillroll.plans.common import Inputs
from tillroll.sinks.incremental import IncrementalCounter
from tillroll.sources.tables import TRANS_SCHEMA


# Version of the state layout; a new layout starts from a fresh folder
# instead of reading state written in an older one.
STATE_FORMAT = 4


def source_store(spark: SparkSession, name: str, source_dir: str) -> str:
    """A store folder owned by one job over one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{default_store_root(spark)}/{name}/v{STATE_FORMAT}-{digest}"


def _day_number(col):
    """yyyymmdd of a date, as an int batch id."""
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def item_counter(spark: SparkSession, root: str) -> IncrementalCounter:
    return IncrementalCounter(
        spark,
        root,
        key_cols=["item_id"],
        line_cols=[f.name for f in TRANS_SCHEMA.fields],
        latest_col="loaded_at",
    )


def merge_load_days(
    spark: SparkSession, lines: DataFrame, root: str, one_day_at_a_time: bool = False
) -> IncrementalCounter:
    """Merge every line not merged yet, in order of load days.

    The last merged day stays open: lines that reach it later are merged too.

    By default the pending days are merged as one catch-up batch labelled
    with the last of them, which gives the same table as merging them one by
    one; ``one_day_at_a_time`` merges each day separately.
    """
    counter = item_counter(spark, root)
    usable = lines.where(F.col("trans_id").isNotNull() & F.col("item_id").isNotNull()).withColumn(
        "_day", _day_number(utc_date("loaded_at"))
    )
    last = counter.last_batch()
    pending = usable if last is None else usable.where(F.col("_day") >= F.lit(last))
    days = sorted(r[0] for r in pending.select("_day").distinct().collect())
    if not days:
        return counter
    if one_day_at_a_time:
        for day in days:
            counter.merge(pending.where(F.col("_day") == F.lit(day)).drop("_day"), day, reopen=True)
    else:
        counter.merge(pending.where(F.col("_day") <= F.lit(days[-1])).drop("_day"), days[-1], reopen=True)
    return counter


def incremental_item_counts(
    spark: SparkSession, source_dir: str, store=None, one_day_at_a_time=False
) -> DataFrame:
    """The stored per-item counts after merging every pending load day."""
    root = store or source_store(spark, "incremental_item_counts", source_dir)
    counter = merge_load_days(spark, Inputs(spark, source_dir).lines, root, one_day_at_a_time)
    return counter.counts().select(
        "item_id", "support_count", "n_lines", F.col("last_value").alias("last_loaded_at")
    )
