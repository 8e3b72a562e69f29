"""Packing documents into training sequences of at most so many words.

A sequence holds at most one document of each source and one of each group of
equal texts, so that a model never sees a text next to its copy. Sequences that
still have room are kept by the room left. A document goes to the fullest one
that it fits and doesn't conflict with.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from functools import partial

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_DOCUMENTS_A_TASK = 4096
_CHARACTERS_A_TASK = 32 << 20
_SEQUENCE = "sequence_id string, doc_ids array<long>, starts array<int>, words array<int>, n_words int, text string"


class Sequences:
    """Open sequences, found by the room left in them."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._by_room: list[list[list]] = [[] for _ in range(capacity + 1)]
        self._rooms = 0  # bit n: there are sequences with room for n words

    def __iter__(self):
        return (items for level in self._by_room for _, _, items in level)

    def add(self, item: object, words: int, sources: int, clusters: int) -> None:
        """Put an item in the tightest sequence that shares no bit of either bitmap with it."""
        rooms = self._rooms >> words << words
        while rooms:
            room = (rooms & -rooms).bit_length() - 1
            level = self._by_room[room]
            for k, held in enumerate(level):
                if not held[0] & sources and not held[1] & clusters:
                    level[k] = level[-1]
                    level.pop()
                    if not level:
                        self._rooms ^= 1 << room
                    held[0] |= sources
                    held[1] |= clusters
                    held[2].append(item)
                    self._keep(held, room - words)
                    return
            rooms &= rooms - 1
        self._keep([sources, clusters, [item]], self._capacity - words)

    def _keep(self, held: list, room: int) -> None:
        self._by_room[room].append(held)
        self._rooms |= 1 << room


def _bits(values: Iterable[Hashable], least: int) -> defaultdict[Hashable, int]:
    """A bit for each value that occurs at least ``least`` times; 0 for others."""
    often = [x for x, n in Counter(values).items() if n >= least]
    return defaultdict(int, {x: 1 << k for k, x in enumerate(often)})


def _pack(key: tuple, rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    texts = [x or "" for x in rows["text"]]
    digests = [xxhash.xxh128_digest(b"".join(x.encode().split())) for x in texts]
    ids = [None if pd.isna(x) else int(x) for x in rows["doc_id"].astype(object)]
    sources = list(rows["source"])
    source_bit, text_bit = _bits(sources, 1), _bits(digests, 2)
    id_bit = _bits((x for x in ids if x is not None), 2)
    pieces = []
    for k, text in enumerate(texts):
        words = len(text.encode().split())
        if words <= capacity:
            pieces.append((words, k, 0, text))
            continue
        spans = [m.span() for m in _WORD.finditer(text)]
        for start in range(0, words, capacity):
            part = spans[start : start + capacity]
            pieces.append((len(part), k, start, text[part[0][0] : part[-1][1]]))
    pieces.sort(key=lambda x: -x[0])
    open_ = Sequences(capacity)
    for piece in pieces:
        k = piece[1]
        clusters = text_bit[digests[k]] | id_bit[ids[k]] << len(text_bit)
        open_.add(piece, piece[0], source_bit[sources[k]], clusters)
    found = [
        (f"{key[0]}-{n}", [ids[x[1]] for x in held], [x[2] for x in held], [x[0] for x in held], sum(x[0] for x in held),
         "\n\n".join(x[3] for x in held))
        for n, held in enumerate(open_)
    ]
    return pd.DataFrame(found, columns=["sequence_id", "doc_ids", "starts", "words", "n_words", "text"])


def pack_documents(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Sequences of at most ``capacity`` words that hold every document once.

    Returns a row per sequence: sequence_id, the doc_ids in it, the word of each
    document that its part starts with (0 unless the document was cut), the
    words of each part, n_words and the text, parts separated by a blank
    line. Only documents longer than a sequence are cut; their parts count as
    texts of their own. Documents are dealt at random to tasks of about 4,096,
    each of which packs its own. Texts equal but for white space and rows with the same
    doc_id never share a sequence; nor do two documents of a source, null being a
    source too. Null and blank texts are placed with 0 words. An empty table
    gives no sequence. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", "source")
    count, characters = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    tasks = max(1, -(-count // _DOCUMENTS_A_TASK), -(-characters // _CHARACTERS_A_TASK))
    task = F.pmod(F.xxhash64("doc_id", F.length("text"), "source"), F.lit(tasks))
    return rows.groupBy(task.alias("task")).applyInPandas(partial(_pack, capacity=capacity), _SEQUENCE)
