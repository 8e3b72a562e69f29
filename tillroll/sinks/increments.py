"""Totals kept as the sum of what each batch of a stream adds.

A batch writes only its own increments, so its cost doesn't depend on what
came before. When ``_TOGETHER`` batches are complete, their sum is written as one
block, ``_TOGETHER`` such blocks become a larger one, and so on: readers add up few tables,
and each increment is rewritten a few times at most. Every table is committed as a whole, under the
number of its batch, so a batch that is replayed after a stop is written once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sinks.store import committed_versions, publish, read_published

_TOGETHER = 16


class Increments:
    """Sums per key over numbered batches; batches come in order, from 0."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], sums: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys, self.sums = list(keys), list(sums)

    def _place(self, level: int, number: int) -> str:
        return f"{self.root}/level-{level}/{number}"

    def _is_written(self, level: int, number: int) -> bool:
        return bool(committed_versions(self.spark, self._place(level, number)))

    def _write(self, rows: DataFrame, level: int, number: int) -> None:
        if not self._is_written(level, number):
            added = rows.groupBy(*self.keys).agg(*[F.sum(name).cast("long").alias(name) for name in self.sums])
            publish({"data": added}, self._place(level, number))

    def _read(self, places: list[tuple[int, int]]) -> DataFrame:
        return reduce(DataFrame.unionByName, [read_published(self.spark, self._place(*x), "data") for x in places])

    def add(self, rows: DataFrame, batch: int) -> None:
        """Add the rows of a batch; without effect if the batch was added before."""
        self._write(rows, 0, batch)
        level, number = 0, batch
        while (number + 1) % _TOGETHER == 0:
            number //= _TOGETHER
            parts = [(level, _TOGETHER * number + k) for k in range(_TOGETHER)]
            level += 1
            self._write(self._read(parts), level, number)

    def totals(self) -> DataFrame | None:
        """One row per key, or None before the first batch."""
        level = 0
        while self._is_written(level + 1, 0):
            level += 1
        places, number = [], 0
        while level >= 0:
            while self._is_written(level, number):
                places.append((level, number))
                number += 1
            level, number = level - 1, number * _TOGETHER
        if not places:
            return None
        return self._read(places).groupBy(*self.keys).agg(*[F.sum(name).alias(name) for name in self.sums])
