"""Dealing a corpus into shards of equal bytes by one sorted exchange.

Documents are ordered by a key made of their text's hash and their own, so equal
texts stand together. The keys that divide the order into shards are found by
counting: each round sums the bytes below a few candidate keys over all
partitions, and the next candidates lie between the two nearest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.llm.tables import text_or_empty

_KEYS = 1 << 63
_ROWS_SORTED_AT_ONCE = 100_000


def _key() -> Column:
    """40 bits of the text's hash, then 23 bits of the document's."""
    text = F.shiftrightunsigned(F.xxhash64(text_or_empty()), 24)
    return text * (1 << 23) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 23))


def _bytes_below(keys: DataFrame, probes: np.ndarray) -> np.ndarray:
    """Bytes of all documents whose key is below each probe."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(probes) + 1, dtype=np.int64)
        for rows in batches:
            np.add.at(total, np.searchsorted(probes, rows["key"].to_numpy(), side="right"), rows["size"].to_numpy())
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "bytes": total[cells]})

    total = np.zeros(len(probes) + 1, dtype=np.int64)
    found = keys.mapInPandas(count, "cell long, bytes long").groupBy("cell").agg(F.sum("bytes").alias("bytes")).toArrow()
    total[found.column("cell").to_numpy()] = found.column("bytes").to_numpy()
    return np.cumsum(total)[:-1]


def splitters(keys: DataFrame, parts: int, tolerance: float = 0.001, probes: int = 8) -> list[int]:
    """The ``parts - 1`` keys that divide (key, size) into parts of equal size.

    Keys are 0 or more. A splitter is good enough when the bytes below it are within
    ``tolerance`` of a part's size, or when no key lies between it and the next
    candidate.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    goals = [total * k / parts for k in range(1, parts)]
    low_end, high_end = (0, 0), (_KEYS - 1, total)
    low, high = [low_end] * (parts - 1), [high_end] * (parts - 1)
    # the first candidates stand where evenly spread keys would put the splitters
    wanted = {k: {_KEYS * (k + 1) // parts} for k in range(parts - 1)} if total else {}
    while wanted:
        tried = np.array(sorted(set().union(*wanted.values())), dtype=np.int64)
        below = _bytes_below(keys, tried)
        known = [low_end, *zip(tried.tolist(), below.tolist()), high_end]
        # the candidates on either side of each goal; bytes below them grow with the keys
        for k, after in zip(wanted, np.searchsorted(below, [goals[k] for k in wanted], side="right").tolist()):
            low[k], high[k] = max(low[k], known[after]), min(high[k], known[after + 1])
        wanted = {
            k: {low[k][0] + max(1, (high[k][0] - low[k][0]) * n // (probes + 1)) for n in range(1, probes + 1)}
            for k in wanted
            if min(goals[k] - low[k][1], high[k][1] - goals[k]) > tolerance * total / parts and high[k][0] - low[k][0] > 1
        }
    return [min(x, y, key=lambda z: abs(z[1] - goal))[0] for x, y, goal in zip(low, high, goals)]


def _part_of(key: str, bounds: list[int]) -> Column:
    """How many of the bounds are at or below the key, by binary search."""
    borders = np.sort(np.array(bounds, dtype=np.int64))

    @F.pandas_udf("long")
    def part(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, keys.to_numpy(), side="right"))

    return part(key)


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``docs`` with its place in ``shards`` shards of nearly equal bytes.

    Adds size (UTF-8 bytes of the text and one for its end), shard from 0, and
    slot, its place in the shard from 0 without gaps. Columns of these names in
    ``docs`` are replaced. Equal texts stand together and are split only where a shard is full.
    A null text counts as empty. Repeated rows each have a slot of their own.
    All columns are exchanged once.
    """
    size = F.octet_length(text_or_empty()).cast("long") + 1
    keys = stage(docs.select(_key().alias("key"), size.alias("size")), "keys")
    runs = max(1, -(-keys.count() // (shards * _ROWS_SORTED_AT_ONCE)))
    bounds = splitters(keys, shards * runs)
    placed = docs.withColumns({"_key": _key(), "size": size}).withColumn("_run", _part_of("_key", bounds))
    order = Window.partitionBy("_run").orderBy("_key", "doc_id")
    placed = placed.withColumn("shard", F.floor(F.col("_run") / runs).cast("int"))
    placed = placed.withColumn("slot", F.row_number().over(order).cast("long") - 1)
    if runs > 1:
        before = Window.partitionBy(F.floor(F.col("_run") / runs)).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
        ahead = keys.select(_part_of("key", bounds).alias("_run")).groupBy("_run").count()
        ahead = ahead.select("_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_ahead"))
        placed = placed.join(ahead, "_run").withColumn("slot", F.col("slot") + F.col("_ahead")).drop("_ahead")
    return placed.drop("_key", "_run")


def shard_places(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where :func:`shard_documents` puts each document, without its text.

    Returns doc_id, size, text_crc32 (of the UTF-8 text), law (``bytes``: sizes are
    near equal), shard, slot, and grown_shard, null because one more shard moves
    the bounds of all.
    """
    # made before the exchange, so that texts stay out of it
    rows = docs.select("doc_id", "text", F.crc32(text_or_empty().cast("binary")).alias("text_crc32"))
    return shard_documents(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
