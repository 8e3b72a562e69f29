"""Near-duplicate detection by SimHash fingerprints.

A fingerprint has eight bytes, one for each position. Two fingerprints that
differ in ``d`` bits share at least ``8 - d`` of them, position by position.
The index therefore lists each fingerprint under several choices of its
positional bytes, so chosen that any two fingerprints that share ``8 - d``
meet in at least one list. A list under a single byte would hold 1/256 of the
whole corpus; under five bytes it holds little but true neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.operators.components import connected_components

_BYTES = 8
_SMALL = 64
_BITS_OF = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_POSITION = 256 * np.arange(_BYTES, dtype=np.int64)


def simhash(text: bytes, width: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text: A-Z in lower case, shingles of ``width`` words.

    Each shingle, repeats included, votes with the XXH64 (seed 42) of its words
    joined by blanks; a bit is set if over half the votes set it. A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends)]
    spans = zip(starts, ends[min(width, len(words)) - 1 :])
    votes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
    by_byte = np.bincount((votes.view(np.uint8).reshape(-1, _BYTES) + _POSITION).ravel(), minlength=256 * _BYTES)
    set_in = by_byte.reshape(_BYTES, 256) @ _BITS_OF
    return int(np.packbits(2 * set_in.ravel() > len(votes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        found = np.array([simhash(x.as_py() or b"", width) for x in texts], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """(doc_id, bits): the SimHash of every text as a signed long; null counts as empty."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_fingerprints, width=width), "doc_id long, bits long")


def listed_positions(max_bits: int) -> list[int]:
    """Masks of the positional bytes to list a fingerprint under.

    Any ``max_bits`` positions lie within the ones that some mask leaves out,
    so two fingerprints that differ in no more positions agree under it.
    """
    if not 0 <= max_bits < _BYTES - 1:
        raise ValueError(f"max_bits must be 0 to {_BYTES - 2}")
    choices = [set(c) for c in combinations(range(_BYTES), max_bits + 1)]
    open_ = {c for c in combinations(range(_BYTES), max_bits)}
    masks = []
    while open_:
        best = max(choices, key=lambda c: sum(c.issuperset(x) for x in open_))
        open_ = {x for x in open_ if not best.issuperset(x)}
        masks.append(sum(0xFF << 8 * p for p in range(_BYTES) if p not in best))
    return masks


def _near(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and then differ in few enough bits."""
    differ = np.ascontiguousarray(a ^ b)
    shared = (differ.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
    near = shared >= _BYTES - max_bits
    near[near] = np.bitwise_count(differ[near]) <= max_bits
    return near


def _neighbours(bits: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs of a long list, by looking up each fingerprint with some bits turned."""
    order = np.argsort(bits)
    held = bits[order]
    varying = int(np.bitwise_or.reduce(held ^ held[0]))
    places = [1 << k for k in range(64) if varying >> k & 1]
    for n in range(1, max_bits + 1):
        for turned in combinations(places, n):
            wanted = held ^ np.uint64(sum(turned))
            at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            found = np.flatnonzero((held[at] == wanted) & (held < wanted))
            yield order[found], order[at[found]]


def _linked(key: np.ndarray, bits: np.ndarray, doc_id: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links that join the near fingerprints within whole lists; at most one link less than rows."""
    root = list(range(len(bits)))

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    sizes = np.diff(np.r_[starts, len(key)])
    size = np.repeat(sizes, sizes)
    rest = size - (np.arange(len(key)) - np.repeat(starts, sizes))
    pairs = []
    for step in range(1, _SMALL):
        one = np.flatnonzero((rest > step) & (size <= _SMALL))
        if not len(one):
            break
        one = one[_near(bits[one], bits[one + step], max_bits)]
        pairs.append((one, one + step))
    for start, n in zip(starts[sizes > _SMALL], sizes[sizes > _SMALL]):
        pairs += [(start + a, start + b) for a, b in _neighbours(bits[start : start + n], max_bits)]
    links = []
    for one, other in pairs:
        for a, b in zip(one.tolist(), other.tolist()):
            x, y = top(a), top(b)
            if x != y:
                root[x] = y
                links.append((a, b))
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(doc_id[ends[:, 0]]), pa.array(doc_id[ends[:, 1]])], ["a", "b"])


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Go through rows sorted by list, keeping back the last list until it is whole."""
    held = [np.empty(0, dtype=np.int64)] * 3
    for batch in batches:
        new = [batch.column(name).to_numpy() for name in ("key", "bits", "doc_id")]
        held = [np.concatenate(x) for x in zip(held, new)]
        last = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
        if last:
            key, bits, doc_id = (x[:last] for x in held)
            held = [x[last:] for x in held]
            yield _linked(key, bits.view(np.uint64), doc_id, max_bits)
    if len(held[0]):
        yield _linked(held[0], held[1].view(np.uint64), held[2], max_bits)


def near_fingerprints(classes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between the doc_ids of distinct fingerprints, enough to connect all near ones.

    classes: one row (bits, doc_id) per distinct fingerprint. Fingerprints are
    near if they differ in at most ``max_bits`` bits.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in listed_positions(max_bits)]
    lists = F.explode(F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m).cast("long"))) for k, m in enumerate(masks)]))
    rows = classes.where("doc_id is not null").select(lists.alias("key"), "bits", "doc_id")
    rows = rows.repartition("key").sortWithinPartitions("key")
    return rows.mapInArrow(partial(_links, max_bits=max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of texts whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns a row per row of ``docs``: doc_id, fingerprint (16 hex digits),
    component_id (smallest doc_id that can be reached, itself included).
    Null and blank texts share fingerprint 0. A row without a doc_id gets the
    component of its fingerprint and links nothing on its own. Other columns
    are ignored.
    """
    prints = stage(fingerprints(docs, width), "fingerprints")
    classes = stage(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "classes")
    groups = connected_components(near_fingerprints(classes, max_bits))
    moved = classes.join(groups, classes["doc_id"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "doc_id").alias("component_id")
    )
    hex_digits = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return prints.join(moved, "bits").select("doc_id", hex_digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of :func:`near_duplicates`, the one with the smallest id."""
    found = near_duplicates(docs, width, max_bits)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]), "left_semi")
