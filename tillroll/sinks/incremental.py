"""Exactly-once incremental counting of distinct transactions and lines.

Counts of *distinct* transactions cannot simply be added batch to batch: a
receipt whose lines arrive on two days must count once. The counter therefore
keeps the rows it has already counted as state:

* ``pairs``: (key, trans_id) of every batch;
* ``lines``: whole lines of every batch (for line counts that ignore exact copies).

A batch counts only rows that the state lacks. It writes them to a folder of
its own and then publishes the new counts together with the list of all folders
that belong to them. A merge that stops halfway leaves a folder that no list
names, so a rerun, with or without further lines, gives the same table as one
clean run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.config import broadcast_row_limit, stage
from tillroll.sinks.store import Published, publish

_LOG = "batch long, name string, path string"


def without(rows: DataFrame, seen: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are not in ``seen``, nulls being equal."""
    seen = seen.select(*[F.col(c).alias(f"_seen_{c}") for c in cols])
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_seen_{c}"))
    return rows.join(seen, same, "left_anti")


class SeenRows:
    """Rows that committed batches have brought, by name, and those of the batch at hand."""

    def __init__(self, spark: SparkSession, root: str, published: Published | None):
        self.spark = spark
        self.root = root
        self._log = [] if published is None else [tuple(r) for r in published.table("log").collect()]

    @property
    def last_batch(self) -> int | None:
        return max((batch for batch, _, _ in self._log), default=None)

    def read(self, name: str, schema) -> DataFrame:
        paths = [path for _, held, path in self._log if held == name]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def add(self, name: str, rows: DataFrame, batch: int) -> DataFrame:
        """Write the rows that ``batch`` brings; they count once :meth:`log` is published."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        self._log.append((batch, name, path))
        return self.spark.read.schema(rows.schema).parquet(path)

    def log(self) -> DataFrame:
        return self.spark.createDataFrame(self._log, _LOG)

    def of_receipts(self, name: str, schema, receipts: DataFrame) -> DataFrame:
        """State rows of the given receipts.

        When the distinct receipt ids fit the broadcast limit, the state scan
        is filtered map-side by a broadcast semi-join, so the state is read but
        never shuffled; only its few matching rows reach the anti-join.
        """
        state = self.read(name, schema)
        if receipts.count() <= broadcast_row_limit(self.spark):
            return state.join(F.broadcast(receipts), "trans_id", "left_semi")
        return state


class IncrementalCounter:
    """Per-key counts of distinct transactions and distinct lines, merged batch by batch.

    ``key_cols`` are computed on each line before merging; ``line_cols``
    identify a line for the copy-free line count; ``latest_col`` (optional)
    keeps the greatest value seen per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key_cols: Sequence[str],
        line_cols: Sequence[str],
        latest_col: str | None = None,
        count_lines: bool = True,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key_cols = list(key_cols)
        self.line_cols = list(line_cols)
        self.latest_col = latest_col
        self.count_lines = count_lines

    @property
    def _counts_store(self) -> str:
        return f"{self.root}/counts"

    def last_batch(self) -> int | None:
        """Id of the last committed batch, or None."""
        return SeenRows(self.spark, self.root, Published.newest(self.spark, self._counts_store)).last_batch

    def counts(self) -> DataFrame:
        return Published(self.spark, self._counts_store).table("counts")

    def merge(self, lines: DataFrame, batch: int, reopen: bool = False) -> bool:
        """Merge one batch of lines (already carrying the key columns).

        Returns False when there is nothing to do: the batch was committed
        before, or, with ``reopen``, it brings no line that isn't counted yet.
        ``reopen`` merges further lines of the last batch; lines merged before count once.
        """
        published = Published.newest(self.spark, self._counts_store)
        seen = SeenRows(self.spark, self.root, published)
        last = seen.last_batch
        if last is not None and (batch < last or batch == last and not reopen):
            return False
        keys = self.key_cols
        receipts = stage(lines.select("trans_id").distinct(), "batch-receipts")
        pairs = lines.select(*keys, "trans_id").distinct()
        known = seen.of_receipts("pairs", pairs.schema, receipts)
        new_pairs = seen.add("pairs", without(pairs, known, pairs.columns), batch)
        increments = new_pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias("d_support"))
        something = not new_pairs.isEmpty()

        if self.count_lines or self.latest_col:
            distinct_lines = lines.select(*self.line_cols).distinct()
            known = seen.of_receipts("lines", distinct_lines.schema, receipts)
            new_lines = seen.add("lines", without(distinct_lines, known, self.line_cols), batch)
            something = something or not new_lines.isEmpty()
            aggs = [F.count(F.lit(1)).alias("d_lines")]
            if self.latest_col:
                aggs.append(F.max(self.latest_col).alias("d_latest"))
            line_inc = new_lines.groupBy(*keys).agg(*aggs)
            increments = increments.join(line_inc, keys, "full_outer")
        if published is not None and reopen and not something:
            return False

        if published is None:
            merged = increments.select(
                *keys,
                F.coalesce("d_support", F.lit(0)).cast("long").alias("support_count"),
                *self._line_outputs(None),
            )
        else:
            merged = published.table("counts").join(increments, keys, "full_outer").select(
                *keys,
                (F.coalesce("support_count", F.lit(0)) + F.coalesce("d_support", F.lit(0)))
                .cast("long")
                .alias("support_count"),
                *self._line_outputs("old"),
            )
        publish({"counts": merged, "log": seen.log()}, self._counts_store)
        return True

    def _line_outputs(self, old):
        out = []
        if self.count_lines:
            base = F.coalesce("n_lines", F.lit(0)) if old else F.lit(0)
            out.append((base + F.coalesce("d_lines", F.lit(0))).cast("long").alias("n_lines"))
        if self.latest_col:
            if old:
                latest = F.greatest(F.col("last_value"), F.col("d_latest"))
            else:
                latest = F.col("d_latest")
            out.append(latest.alias("last_value"))
        return out
