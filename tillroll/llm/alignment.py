"""Which tokens of two tokenizers stand for the same stretch of text.

Both tokenizers cut a text into tokens, and where both cut at the same byte a
group ends. All sequences of a batch are merged in lockstep: one step moves every
sequence's pointer to the token that ends first, or both pointers where the two tokens end together.

No token of either tokenizer reaches over a blank that a word follows, so groups end there. Each
distinct word of a batch is therefore aligned once, and the documents take over its groups.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import broadcast_row_limit, stage
from tillroll.llm.pieces import PieceModel, cut_words, encode_words, gather, in_blocks

_MARK = "▁".encode()
#: First bytes of characters that may be white space: ASCII ones, then those of two and three bytes.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3])
#: How a byte-level tokenizer cuts a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words handed to the byte-level tokenizer in one string.
_JOINED = 1000
_FOUND = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
)


@dataclass
class ByteModel:
    """A byte-level tokenizer and the number of bytes in each of its tokens."""

    encoding: tiktoken.Encoding
    sizes: np.ndarray


def load_bytes(path: str | None = None) -> ByteModel:
    """The byte-level BPE of a definition file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Its ids must follow the order in which tokens are merged. Special tokens are left out, so
    their names are plain text.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = json.load(file)
    # printable bytes stand for themselves, the others for the characters from 256 on
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in plain]
    byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(others)}
    special = {x["id"] for x in definition["added_tokens"]}
    vocabulary = definition["model"]["vocab"]
    tokens = {bytes(byte_of[c] for c in x): k for x, k in vocabulary.items() if k not in special}
    merged = [vocabulary["".join(x.split() if isinstance(x, str) else x)] for x in definition["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids don't follow the order of merges")
    sizes = np.zeros(1 + max(vocabulary.values()), dtype=np.int64)
    sizes[list(tokens.values())] = [len(x) for x in tokens]
    return ByteModel(tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=tokens, special_tokens={}), sizes)


def _byte_tokens(words: pa.Array, model: ByteModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, one after another, and where each word's ids start (with the end as last)."""
    held = words.to_pylist()
    bounds = np.r_[0, np.cumsum([len(x) for x in held], dtype=np.int64)]
    # words of a blank and a letter are cut apart again; others are the first of their text and stand alone
    alone = np.array([len(x) < 2 or _MAYBE_SPACE[x[1]] for x in held], dtype=bool)
    cuts = np.unique(np.r_[np.arange(0, len(held), _JOINED), np.flatnonzero(alone), np.flatnonzero(alone) + 1, len(held)])
    joined = [b"".join(held[a:b]).decode() for a, b in zip(cuts, cuts[1:])]
    found = [model.encoding.encode_to_numpy(x, disallowed_special=()) for x in joined]
    ids = np.concatenate([*found, np.empty(0, dtype=np.int64)]).astype(np.int64)
    return ids, np.searchsorted(np.r_[0, np.cumsum(model.sizes[ids])], bounds)


def align(a_ends: np.ndarray, a_starts: np.ndarray, b_ends: np.ndarray, b_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and of B, whether it is the last of its group.

    a_ends, b_ends: the bytes up to each token's end within its sequence; a_starts,
    b_starts: where each sequence's tokens start (with the end as last). Both sides of a
    sequence cover the same bytes, and no token is empty.
    """
    a_cut, b_cut = np.zeros(len(a_ends), dtype=bool), np.zeros(len(b_ends), dtype=bool)
    a, b, end = a_starts[:-1].copy(), b_starts[:-1].copy(), a_starts[1:]
    on = a < end
    while True:
        if not on.all():
            a, b, end = a[on], b[on], end[on]
        if not len(a):
            return a_cut, b_cut
        ahead = a_ends[a] - b_ends[b]
        same = ahead == 0
        a_cut[a[same]] = b_cut[b[same]] = True
        a = a + (ahead <= 0)
        b = b + (ahead >= 0)
        on = a < end


def _counted(group: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids of each group: (group, id, times)."""
    keys, times = np.unique(group * size + ids, return_counts=True)
    return keys // size, keys % size, times


def _linked(a_group: np.ndarray, a: np.ndarray, b_group: np.ndarray, b: np.ndarray, n_groups: int) -> tuple[np.ndarray, ...]:
    """All pairs of distinct ids within each group, in order of groups: (group, pair, times). A pair is a * 2**32 + b."""
    size = 1 + int(max(a.max(initial=0), b.max(initial=0)))
    a_of, a_id, a_times = _counted(a_group, a, size)
    b_of, b_id, b_times = _counted(b_group, b, size)
    b_sizes = np.bincount(b_of, minlength=n_groups)
    b_first = np.cumsum(b_sizes) - b_sizes
    n = b_sizes[a_of]
    left = np.repeat(np.arange(len(a_of)), n)
    right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + b_first[a_of[left]]
    return a_of[left], a_id[left] << 32 | b_id[right], a_times[left] * b_times[right]


@dataclass
class _Words:
    """Groups of a block's distinct words. Places in flat arrays have the end as last."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    pair_starts: np.ndarray
    spelled: pa.Array


def _spelled(sizes: tuple[int, int]) -> pa.Array:
    """Each id as it is written in a group: A's before a comma, A's last, B's before a comma, B's last."""
    return pa.array([f"{k}{mark}".encode() for size, marks in zip(sizes, (",|", ",;")) for mark in marks for k in range(size)], pa.binary())


def _align_words(words: pa.Array, a_model: ByteModel, b_model: PieceModel, b_sizes: np.ndarray, names: pa.Array) -> _Words:
    a, a_starts = _byte_tokens(words, a_model)
    b, b_starts = encode_words(words, b_model)
    a_ends, b_ends = np.cumsum(a_model.sizes[a]), np.cumsum(b_sizes[b])  # the same bytes before each word
    a_last, b_last = align(a_ends, a_starts, b_ends, b_starts)
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    n_groups = int(a_last.sum())
    group_starts = np.r_[0, np.cumsum(a_last)][a_starts]

    of, pairs, times = _linked(a_group, a, b_group, b, n_groups)
    a_by_group, b_by_group = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    written = np.empty(len(a) + len(b), dtype=np.int64)
    written[np.arange(len(a)) + (np.cumsum(b_by_group) - b_by_group)[a_group]] = a + len(a_model.sizes) * a_last
    written[np.arange(len(b)) + np.cumsum(a_by_group)[b_group]] = b + 2 * len(a_model.sizes) + len(b_sizes) * b_last
    _, offsets, data = names.take(pa.array(written)).buffers()
    word_ends = np.frombuffer(offsets, dtype=np.int32)[a_starts + b_starts]
    return _Words(
        n_a=np.diff(a_starts), n_b=np.diff(b_starts), n_groups=np.diff(group_starts), pairs=pairs, times=times,
        pair_starts=np.searchsorted(of, group_starts),
        spelled=pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(word_ends.copy()), data]),
    )


def _align_texts(texts: list[bytes], a_model: ByteModel, b_model: PieceModel, b_sizes: np.ndarray, names: pa.Array) -> list[pa.Array]:
    """Columns of :data:`_FOUND` but doc_id for a block of UTF-8 texts."""
    # the piece vocabulary can't tell its mark from a blank, so texts with it don't come back whole
    texts = [b" " + x if x and _MARK not in x else b"" for x in texts]
    n = len(texts)
    sizes = np.array([len(x) for x in texts], dtype=np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    if not len(data):
        zeros, none = pa.array(np.zeros(n, dtype=np.int64)), [[]] * n
        return [zeros, zeros, zeros, zeros, pa.array([""] * n), pa.array(none, pa.list_(pa.int64())), pa.array(none, pa.list_(pa.int32()))]
    blank = data == 0x20
    first = blank & ~np.r_[False, blank[:-1]] & ~np.r_[_MAYBE_SPACE[data[1:]], True]
    first[(ends - sizes)[sizes > 0]] = True
    cut, at = cut_words(data, first)
    words, chosen = _align_words(cut.dictionary, a_model, b_model, b_sizes, names), cut.indices.to_numpy()
    bounds = np.r_[0, np.searchsorted(at, ends)]
    text_of = np.repeat(np.arange(n), np.diff(bounds))

    def total(of_words: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.r_[0, np.cumsum(of_words[chosen])][bounds]))

    _, offsets, spelled = words.spelled.take(pa.array(chosen)).buffers()
    cuts, whole = np.frombuffer(offsets, dtype=np.int32)[bounds], memoryview(spelled)
    digests = [hashlib.sha256(whole[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    known, number = np.unique(words.pairs, return_inverse=True)
    flat, starts = gather(np.arange(len(number)), words.pair_starts, chosen)
    keys = np.repeat(text_of, np.diff(starts)) * len(known) + number[flat]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    distinct = np.flatnonzero(np.diff(keys, prepend=-1))
    times = np.add.reduceat(words.times[flat[order]], distinct)
    lists = pa.array(np.searchsorted(keys[distinct] // len(known), np.arange(n + 1)), pa.int32())
    n_links = np.diff(np.r_[0, np.cumsum(times)][lists.to_numpy()])
    return [
        total(words.n_a), total(words.n_b), total(words.n_groups), pa.array(n_links), pa.array(digests),
        pa.ListArray.from_arrays(lists, pa.array(known[keys[distinct] % len(known)])),
        pa.ListArray.from_arrays(lists, pa.array(times, pa.int32())),
    ]


def _aligned(batches: Iterator[pa.RecordBatch], a_model: ByteModel, b_model: PieceModel) -> Iterator[pa.RecordBatch]:
    b_sizes = np.array(pc.binary_length(b_model.surface), dtype=np.int64)
    names = _spelled((len(a_model.sizes), len(b_sizes)))
    fields = [x.split()[0] for x in _FOUND.split(", ")]
    for batch in batches:
        done = 0
        for texts in in_blocks(batch.column("text")):
            columns = _align_texts(texts, a_model, b_model, b_sizes, names)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(done, len(texts)), *columns], fields)
            done += len(texts)


def align_documents(docs: DataFrame, a_model: ByteModel, b_model: PieceModel) -> DataFrame:
    """Align the tokens of two tokenizers over every whole text.

    Both tokenizers encode the text with a blank in front. Returns a row per row of
    ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that share a group),
    groups_sha256 (of the groups written like ``a1,a2|b1;a3|b2,b3``), pairs (each pair
    of linked ids as a * 2**32 + b) and times (how often the text links it). Null and
    empty texts, and texts with U+2581, which the second vocabulary can't keep,
    have no tokens. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_aligned, a_model=a_model, b_model=b_model), _FOUND)


def _common(counts: DataFrame, most: int) -> int:
    """The smallest power of two that at most ``most`` pairs reach as their count."""
    by_size = dict(counts.groupBy((F.length(F.bin("n_docs")) - 1).alias("size")).count().collect())
    size = 63
    while size >= 0 and sum(n for k, n in by_size.items() if k >= size) <= most:
        size -= 1
    return 1 << size + 1


def link_counts(docs: DataFrame, a_model: ByteModel, b_model: PieceModel) -> DataFrame:
    """How usual the links of each document are in all of ``docs``.

    A pair's count is the number of rows whose text links it. Adds to doc_id, n_a, n_b,
    n_groups, n_links and groups_sha256 of :func:`align_documents`: n_best, the
    links whose count is the highest for their A id, and count_sum, the counts of all links. Repeated
    rows count each for themselves.
    """
    aligned = stage(align_documents(docs, a_model, b_model).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    counts = stage(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    counts = counts.join(highest, "a").select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))

    # Common pairs are few but make up most links: they are looked up where the links are. Only rare ones are shuffled.
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    from_count = _common(counts, broadcast_row_limit(docs.sparkSession))
    common = F.broadcast(counts.where(F.col("n_docs") >= from_count))
    rare = counts.where(F.col("n_docs") < from_count)
    found = links.join(common, "pair").unionByName(links.join(common, "pair", "left_anti").join(rare, "pair"))
    sums = found.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum")
    )
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256",
    )
