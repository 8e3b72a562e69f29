"""Exact deduplication through an index of live text digests.

Two texts are equal when nothing but white space tells them apart. The index
is a plain table with one row per live text, so it can be stored, added to and
deleted from. Each task holds the digests of its share of that table in a
cuckoo filter: a digest without a matching mark is new, and a match is checked
against the digest kept in that slot, so a shared mark never merges two texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.llm.tables import SPACE, free_name, text_or_empty

_SLOTS = 4
_MOVES = 500
_NO_ID = (1 << 63) - 1
#: Digests that one task holds at most, about: each takes some 250 bytes.
_HELD_AT_ONCE = 2_000_000
_INDEX = "digest binary, n_points int, doc_id long, copies long"


class CuckooIndex:
    """Entries keyed by digest, found through 16-bit marks in two possible buckets.

    An entry is a list whose first item is the digest (16 bytes or more, evenly
    spread). When an entry finds no place, the table doubles and is filled
    again from the entries it holds.
    """

    def __init__(self, buckets: int = 1 << 10):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._last = buckets - 1
        self._marks = array("H", bytes(2 * _SLOTS * buckets))
        self._entries: list[list | None] = [None] * (_SLOTS * buckets)

    def __iter__(self) -> Iterator[list]:
        return (x for x in self._entries if x is not None)

    def _home(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2], "big") or 1, int.from_bytes(digest[-8:], "big") & self._last

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._last)

    def _slot(self, digest: bytes) -> int:
        mark, bucket = self._home(digest)
        for start in (_SLOTS * bucket, _SLOTS * self._other(bucket, mark)):
            for slot in range(start, start + _SLOTS):
                if self._marks[slot] == mark and self._entries[slot][0] == digest:
                    return slot
        return -1

    def find(self, digest: bytes) -> list | None:
        """The entry of a live digest, or None."""
        slot = self._slot(digest)
        return None if slot < 0 else self._entries[slot]

    def delete(self, digest: bytes) -> bool:
        """Drop a digest; False if it wasn't live."""
        slot = self._slot(digest)
        if slot < 0:
            return False
        self._marks[slot], self._entries[slot] = 0, None
        return True

    def insert(self, entry: list) -> None:
        """Add an entry whose digest isn't live yet."""
        left = self._place(entry)
        held, buckets = [*self, left] if left is not None else [], self._last + 1
        while left is not None:
            buckets *= 2
            self._clear(buckets)
            left = next((x for x in map(self._place, held) if x is not None), None)

    def _place(self, entry: list) -> list | None:
        """Put an entry in its place, moving others on; returns the one left without a place."""
        mark, bucket = self._home(entry[0])
        for move in range(_MOVES):
            for b in (bucket, self._other(bucket, mark)):
                for slot in range(_SLOTS * b, _SLOTS * b + _SLOTS):
                    if self._entries[slot] is None:
                        self._marks[slot], self._entries[slot] = mark, entry
                        return None
            bucket = self._other(bucket, mark)
            slot = _SLOTS * bucket + move % _SLOTS
            entry, self._entries[slot] = self._entries[slot], entry
            mark, self._marks[slot] = self._marks[slot], mark
        return entry


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_points, digest): code points of each text, and SHA-256 of it without white space."""
    bare = F.regexp_replace(text_or_empty(), SPACE, "")
    return docs.select(
        "doc_id", F.length(text_or_empty()).alias("n_points"), F.unhex(F.sha2(bare, 256)).alias("digest")
    )


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge the copies within each batch, so that a much repeated text sends few rows on."""
    for rows in batches:
        rows = rows.sort_values(["n_points", "doc_id"], ascending=[False, True])
        found = rows.groupby("digest", sort=False)
        yield found.agg(n_points=("n_points", "first"), doc_id=("doc_id", "first"), copies=("copies", "sum")).reset_index()


def _live(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per live text of this task's digests. Withdrawn texts come last."""
    index = CuckooIndex()
    for rows in batches:
        for digest, n_points, doc_id, copies, withdrawn in rows.itertuples(index=False, name=None):
            if withdrawn:
                index.delete(digest)
            elif (entry := index.find(digest)) is None:
                index.insert([digest, n_points, doc_id, copies])
            else:
                entry[3] += copies
                if (-n_points, doc_id) < (-entry[1], entry[2]):
                    entry[1:3] = n_points, doc_id
    held = iter(index)
    while block := [x for _, x in zip(range(50_000), held)]:
        yield pd.DataFrame(block, columns=["digest", "n_points", "doc_id", "copies"])


def live_texts(digests: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The index after adding ``digests`` to it and deleting ``withdrawn``.

    digests: rows of :func:`text_digests`. index: an earlier result; none at
    first. withdrawn: a ``digest`` column of texts to delete with all copies.
    Returns one row per live text: digest, n_points and doc_id of the document
    that stands for it (the longest as written, then the smallest id), copies.
    """
    rows = digests.select(
        "digest", "n_points", F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.lit(1).cast("long").alias("copies")
    )
    rows = rows.mapInPandas(_combined, _INDEX)
    if index is not None:
        rows = rows.unionByName(index.select(rows.columns))
    rows = rows.withColumn("withdrawn", F.lit(False))
    # the cluster's own number of tasks, or more where a task would hold too many digests
    held = digests.count() + (0 if index is None else index.count())
    wanted = -(-held // _HELD_AT_ONCE)
    tasks = [wanted] if wanted > int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    if withdrawn is None:
        return rows.repartition(*tasks, "digest").mapInPandas(_live, _INDEX)
    gone = withdrawn.select(
        "digest", F.lit(0).alias("n_points"), F.lit(0).cast("long").alias("doc_id"),
        F.lit(0).cast("long").alias("copies"), F.lit(True).alias("withdrawn"),
    )
    both = rows.unionByName(gone).repartition(*tasks, "digest").sortWithinPartitions("withdrawn")
    return both.mapInPandas(_live, _INDEX)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which document stands for each text.

    Returns a row per row of ``docs``: doc_id, keep_id (the document that
    stays: most code points as written, then smallest id), group_size, kept,
    text_sha256 (of the text without white space). A null text counts as
    empty. A null doc_id sorts after all others; rows that share text and
    doc_id are copies and have the same result. Other columns are ignored.
    """
    digests = stage(text_digests(docs), "digests")
    repeated = live_texts(digests).where("copies > 1")
    repeated = repeated.select("digest", F.col("doc_id").alias("keep"), "copies")
    keep = F.coalesce("keep", "doc_id")
    return digests.join(repeated, "digest", "left").select(
        "doc_id",
        F.nullif(keep, F.lit(_NO_ID)).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("doc_id", F.lit(_NO_ID)) == F.coalesce(keep, F.lit(_NO_ID))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, as :func:`exact_duplicates` chooses it."""
    own, digest = free_name(docs, "_id"), free_name(docs, "_digest")
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias(own), F.unhex("text_sha256").alias(digest))
    bare = F.regexp_replace(text_or_empty(), SPACE, "")
    marked = docs.withColumns({own: F.col("doc_id"), digest: F.unhex(F.sha2(bare, 256))})
    same = marked[own].eqNullSafe(kept[own]) & (marked[digest] == kept[digest])
    return marked.join(kept, same, "left_semi").dropDuplicates([own, digest]).select(docs.columns)
