"""Document fingerprints from word chains, with DataFrame functions only.

Common words such as "the" stand all over natural text and seldom in menus or
lists. Each of them is an anchor, and so is the start of the text. An anchor and the content words
after it make one signature, and the set of a text's signatures is its fingerprint. A word that no
anchor reaches starts a chain of its own, so texts in other languages, tables and code are covered to
their end. An edit changes only the chains that it touches.

Similar fingerprints are found without comparing all pairs: sets are partitioned by length, and two of
them meet only if they share one of their rarest signatures.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.config import stage

#: Words that start a chain: common ones of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was were with"
    " au aux avec ce dans des du elle en est et il la le les ne par pas pour que qui sur un une"
    " auf das dem den der des die ein eine für im ist mit nicht sich sie und von zu"
    " al con como del el es esta las lo los más no para por se su y"
).split()

_DIGITS = 8


def signatures(text: Column, length: int = 2, anchors: Sequence[str] = ANCHORS) -> Column:
    """Sorted 32-bit signatures of a text's chains; empty if it has no letter or digit.

    A chain is the anchors that stand together and the ``length`` content words after
    them, in lower case and without marks. Where more content words follow, each of them
    starts a chain of ``length`` words, so every word is in a chain.
    """
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    # an anchor sticks to the word after it: "of the old house" becomes "of:the:old house"
    joined = F.regexp_replace(plain, f"(?<= )({'|'.join(dict.fromkeys(anchors))}) ", "$1:")
    words = F.split(F.concat(F.lit(":"), F.trim(joined)), " ")

    def chains(words: Column) -> Column:
        def chain(word: Column, at: Column) -> Column:
            after = [F.substring_index(F.get(words, at + k), ":", -1) for k in range(1, length)]
            reached = [F.contains(F.get(words, at - k), F.lit(":")) for k in range(1, length)]
            starts = F.contains(word, F.lit(":")) | ~reduce(or_, reached, F.lit(False))
            return F.when(starts, F.xxhash64(word, *after).bitwiseAND(F.lit(0xFFFFFFFF)))

        return F.array_sort(F.array_distinct(F.array_compact(F.transform(words, chain))))

    # as an element of an array, the words are made once and not again for each chain
    found = F.element_at(F.transform(F.array(words), chains), 1)
    return F.when(F.length(F.trim(plain)) > 0, found).otherwise(F.array().cast("array<bigint>"))


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as one string, eight hex digits each."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.lower(F.hex(x)), _DIGITS, "0")), "")


def length_class(signatures: Column, least: float = 0.8) -> Column:
    """Partition by set size: sets with a likeness of ``least`` or more are in one or in neighbouring partitions."""
    if least >= 1:
        return F.size(signatures)
    return F.floor(F.log(F.greatest(F.size(signatures), F.lit(1))) / F.log(F.lit(1 / least)) + 1e-9).cast("int")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets.

    The smaller size over the larger one bounds it from above; where that is
    below ``least``, the sets aren't compared and the result is 0. Two empty sets are
    equal (1), an empty one and another have nothing in common (0).
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0).when((small == 0) | (small < least * large), 0.0)
        .otherwise(shared / (F.size(a) + F.size(b) - shared))
    )


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, signatures, fingerprint, length_class) of every whole text; null counts as empty."""
    found = docs.select("doc_id", signatures(F.coalesce("text", F.lit(""))).alias("signatures"))
    return found.select("doc_id", "signatures", fingerprint(F.col("signatures")).alias("fingerprint"), length_class(F.col("signatures")).alias("length_class"))


def fingerprint_classes(prints: DataFrame) -> DataFrame:
    """(class_id, signatures): the smallest doc_id of each set of signatures; rows without a doc_id are left out."""
    return prints.where("doc_id is not null").groupBy("signatures").agg(F.min("doc_id").alias("class_id"))


def similar_classes(classes: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs of different signature sets with a likeness of ``least`` or more, ``least`` being above 0.

    classes: (class_id, signatures) from :func:`fingerprint_classes`. Returns class_a < class_b
    and their likeness. Copies of a text are one class, so they add no pairs. Empty sets are like no other.

    Of n signatures, two similar sets share at least ``least`` * n. So they also share one of the
    n - ``least`` * n + 1 rarest of either, and only those are joined. Signatures that stand in
    many documents are among the rarest of few.
    """
    classes = stage(classes.where(F.size("signatures") > 0), "fingerprint-classes")
    listed = classes.select("class_id", F.explode("signatures").alias("signature"))
    ranked = listed.join(listed.groupBy("signature").agg(F.count("*").alias("n")), "signature")
    by_rarity = ranked.groupBy("class_id").agg(F.array_sort(F.collect_list(F.struct("n", "signature"))).alias("held"))
    n = F.size("held")
    first = F.slice("held", F.lit(1), n - F.ceil(n * F.lit(least) - 1e-9).cast("int") + 1)
    rare = stage(
        by_rarity.select("class_id", n.alias("n_held"), length_class(F.col("held"), least).alias("length"), F.explode(first).alias("x"))
        .select("class_id", "n_held", "length", F.col("x.signature").alias("signature")),
        "rare-signatures",
    )
    # a set looks for partners among those of its own length class and of the next
    seeking = rare.select(
        "signature", F.col("class_id").alias("short"), F.col("n_held").alias("n_short"),
        F.explode(F.array(F.col("length"), F.col("length") + 1)).alias("length"),
    )
    longer = (F.col("n_short") < F.col("n_held")) | ((F.col("n_short") == F.col("n_held")) & (F.col("short") < F.col("class_id")))
    near = F.col("n_short") >= F.lit(least) * F.col("n_held") - 1e-9
    met = seeking.join(rare, ["signature", "length"]).where(longer & near)
    pairs = met.select(F.least("short", "class_id").alias("class_a"), F.greatest("short", "class_id").alias("class_b")).distinct()
    a, b = (classes.select(F.col("class_id").alias(f"class_{x}"), F.col("signatures").alias(x)) for x in "ab")
    compared = pairs.join(a, "class_a").join(b, "class_b").withColumn("likeness", likeness(F.col("a"), F.col("b"), least))
    return compared.where(F.col("likeness") >= least).select("class_a", "class_b", "likeness")
