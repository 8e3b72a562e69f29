"""Mixing sources to target weights, with DataFrame functions only.

The documents of a source stand in a random order that is fixed by a seed.
Going round and round through them gives the source's stream of words, and the
mix takes the stream's beginning, as long as the source's target. The stream is
cut into blocks of equal length. How many of each source's blocks an output
shard gets is drawn from the top down: a node of the splitting tree holds so many
blocks of each source and gives half its shards a random half of all blocks,
which makes the counts on either side multivariate hypergeometric. The shards
then take disjoint blocks of a permutation of each source's blocks, and each
shard orders its own documents at random.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import stage
from tillroll.llm.tables import free_name, text_or_empty, word_count

_DOCUMENTS_IN_ORDER = 20_000
_BLOCKS_A_SHARD = 64
_STRIDES = (1_000_003, 998_244_353)


@dataclass
class Mix:
    """sources: (source, source_size, target). pieces: (doc_id, copy, words, size, shard, place)."""

    sizes: DataFrame
    sources: DataFrame
    pieces: DataFrame


def _uniform(seed: int, *cols: Column) -> Column:
    """A number from 0 up to 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Add ``target`` to (source, source_size): the words that the mix takes from each source.

    Sources in code point order, null last, get the weights in turn and share
    100 % of all words by them. A target stops at ``most`` times the source's
    own words, and the others share what is left by weight. There is one row for each
    source, so the few windows over all of them are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    table = sources.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    everything = Window.partitionBy()
    # those with the least room for their weight reach their limit first
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    # the level rises up to the first source that stays below its limit, then falls
    table = table.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("limit"), F.col("level") * F.col("weight"))
    return table.select("source", "source_size", target.alias("target"))


def _left_half(seed: int, depth: int) -> Column:
    """How many blocks of each source a node of the tree gives to its left half.

    Deals out the node's blocks one by one, each to the left with the odds of
    the places left there, so all halves of the blocks are equally likely.
    """
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q["blocks"])
    start = F.struct(
        F.floor(total / 2).cast("long").alias("places"), total.alias("blocks"),
        F.array().cast("array<long>").alias("taken"),
    )

    def source(state: Column, q: Column) -> Column:
        first = F.struct(state["places"].alias("places"), state["blocks"].alias("blocks"), F.lit(0).cast("long").alias("taken"))

        def block(s: Column, k: Column) -> Column:
            left = (_uniform(seed + depth, F.col("node"), q["source_no"], k) * s["blocks"] < s["places"]).cast("long")
            return F.struct(
                (s["places"] - left).alias("places"), (s["blocks"] - 1).alias("blocks"), (s["taken"] + left).alias("taken")
            )

        blocks = F.when(q["blocks"] > 0, F.sequence(F.lit(1).cast("long"), q["blocks"])).otherwise(F.array().cast("array<long>"))
        after = F.aggregate(blocks, first, block)
        return F.struct(
            after["places"].alias("places"), after["blocks"].alias("blocks"),
            F.concat(state["taken"], F.array(after["taken"])).alias("taken"),
        )

    return F.aggregate("quotas", start, source)["taken"]


def _side(side: int, blocks: Callable[[Column, Column], Column]) -> Column:
    quotas = F.zip_with("quotas", "left", lambda q, n: F.struct(q["source_no"].alias("source_no"), blocks(q, n).alias("blocks")))
    return F.struct((2 * F.col("node") + side).alias("node"), quotas.alias("quotas"))


def block_quotas(sources: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """How many blocks of each source every shard gets: (source_no, shard, blocks).

    sources: (source_no, blocks). ``shards`` is a power of two. One row of the
    tree holds a count for each source, and the blocks number about 64 a shard.
    """
    pairs = F.sort_array(F.collect_list(F.struct("source_no", "blocks")))
    nodes = sources.agg(pairs.alias("quotas")).select(F.lit(0).alias("node"), "quotas")
    for depth in range(shards.bit_length() - 1):
        nodes = nodes.withColumn("left", _left_half(seed, depth))
        sides = [_side(0, lambda q, n: n), _side(1, lambda q, n: q["blocks"] - n)]
        nodes = nodes.select(F.explode(F.array(*sides)).alias("half")).select("half.*")
    return nodes.select(F.col("node").alias("shard"), F.explode("quotas").alias("q")).select("q.source_no", "shard", "q.blocks")


def _in_order(sizes: DataFrame, seed: int, per_part: int) -> DataFrame:
    """Add ``start``: the words of the source that stand before each document.

    A source is cut into parts by the documents' random keys. Words are summed
    within parts and over the parts before, so no task sorts a whole source.
    """
    parts = max(1, -(-sizes.count() // per_part))
    keyed = sizes.withColumn("key", _uniform(seed, F.col("doc_id"))).withColumn("part", F.floor(F.col("key") * parts))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("source_no", "part").agg(F.sum("size").alias("words")).select(
        "source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("source_no", "part").orderBy("key", "doc_id", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return placed.join(offsets, ["source_no", "part"]).withColumn("start", F.col("start") + F.col("offset")).drop("offset", "part", "key")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, shards: int = 16, seed: int = 0
) -> Mix:
    """Choose what the mix takes of each document and where it goes.

    A document's size is its number of words. Whole documents are taken, over and
    over up to ``most`` times; only the last one of a source may be cut, so that
    the source's words meet its target. ``Mix.pieces`` has a row for each time that a
    document is taken: copy from 0, the words taken from its beginning, the
    output shard and a random ``place`` to sort the shard by. The seed alone
    decides, so reruns agree. Null and blank texts have size 0 and are never
    taken; null sources form one source; an empty table gives empty results.
    """
    if shards < 1 or shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    rows = docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    rows = stage(rows.withColumn("row", F.monotonically_increasing_id()), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(totals, weights, most)
    take = F.round("target").cast("long")
    everything = Window.partitionBy()
    block = F.greatest(F.ceil(F.sum(take).over(everything) / (shards * _BLOCKS_A_SHARD)), F.lit(1))
    sources = stage(
        sources.select(
            "source", "source_size", "target", take.alias("take"), block.cast("long").alias("block"),
            F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("source_no"),
        ).withColumn("blocks", F.ceil(F.col("take") / F.col("block")).cast("long")),
        "sources",
    )
    same = rows["source"].eqNullSafe(sources["source"])
    numbered = rows.join(sources.select("source", "source_no"), same).select("doc_id", "row", "size", "source_no")
    placed = _in_order(numbered, seed, _DOCUMENTS_IN_ORDER).join(
        sources.select("source_no", "source_size", "take", "block", "blocks"), "source_no"
    ).where("size > 0 and start < take")
    copies = F.floor((F.col("take") - F.col("start") - 1) / F.col("source_size"))
    pieces = placed.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies)))
    at = F.col("start") + F.col("copy") * F.col("source_size")
    block_no = F.floor(at / F.col("block"))
    stride = F.when(F.col("blocks") % _STRIDES[0] != 0, F.lit(_STRIDES[0])).otherwise(F.lit(_STRIDES[1]))
    pieces = pieces.select(
        "doc_id", "row", "copy", "size", F.least("size", F.col("take") - at).alias("words"), "source_no",
        F.pmod(block_no * stride, F.col("blocks")).alias("block_no"),
    )
    ahead = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    quotas = block_quotas(sources.select("source_no", "blocks"), shards, seed)
    first = F.coalesce(F.sum("blocks").over(ahead), F.lit(0))
    dealt = quotas.withColumn("first", first).where("blocks > 0").select(
        "source_no", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)).alias("block_no")
    )
    pieces = pieces.join(dealt, ["source_no", "block_no"]).withColumn("place", F.xxhash64(F.lit(seed), "doc_id", "copy"))
    sizes = rows.join(sources.select("source", "source_size", "target"), same).select(
        "doc_id", "row", "size", "source_size", "target"
    )
    return Mix(sizes, sources.select("source", "source_size", "target"), pieces.drop("source_no", "block_no"))


def taken_words(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, shards: int = 16) -> DataFrame:
    """What :func:`mix_sources` takes of each row of ``docs``.

    Returns doc_id, size, source_size, target (its source's) and taken, the
    words that the mix takes of it, repeats counted.
    """
    mix = mix_sources(docs, weights, most, shards)
    used = mix.pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    return mix.sizes.join(used, "row", "left").select(
        "doc_id", "size", F.col("source_size").cast("long"), "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, shards: int = 16) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them.

    Only the columns of ``docs`` come back. Where the mix takes the beginning of
    a text, the text ends after the last word taken. Rows that share a doc_id
    share what is taken of it.
    """
    pieces = mix_sources(docs, weights, most, shards).pieces
    own, taken = free_name(docs, "_id"), free_name(docs, "_took")
    pieces = pieces.dropDuplicates(["doc_id", "copy"]).select(F.col("doc_id").alias(own), "words", "size")
    took = pieces.groupBy(own).agg(F.collect_list(F.struct("words", "size")).alias(taken))
    rows = docs.join(took, docs["doc_id"].eqNullSafe(took[own])).withColumn(taken, F.explode(taken))
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # each with the space after it
    indent = F.col("text").rlike(r"^[\x20\x09-\x0D]").cast("long")
    beginning = F.array_join(F.slice(words, 1, (F.col(f"{taken}.words") + indent).cast("int")), "")
    cut = F.when(F.col(f"{taken}.words") < F.col(f"{taken}.size"), beginning).otherwise(F.col("text"))
    return rows.withColumn("text", cut).select(docs.columns)
