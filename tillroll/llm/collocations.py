"""Phrases whose words stand together more often than their parts alone would suggest.

Single words and pairs of words are counted first. Every place where at least
three words follow one another, in pairs that are all frequent, is then a pointer
to a suffix of the text. Suffixes are sent to tasks by their leading words, so a task holds all
that start alike, and sorts them with a multikey quicksort: it splits them three
ways by one word, then those with an equal word by the next. The size of an equal part is
the count of the phrase it has in common, and parts that are too small are dropped unsorted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import stage

LONGEST = 4
_WORDS = [f"w{k}" for k in range(1, LONGEST + 1)]
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK
#: Cells of the filter for frequent pairs: 4 MB, however many pairs there are.
_CELLS = 1 << 25
_CELLS_A_ROW = 1 << 15
#: Bytes of text counted at once, plus the rest of the last one.
_AT_ONCE = 1 << 20
_SORTED_AT_ONCE = 500_000
_NO_WORD = -1


def _words(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of UTF-8 texts, A-Z in lower case; the number of each word in turn; and how many words follow it in its piece.

    A piece ends at a mark such as a comma and at a line's end. At most ``LONGEST - 1`` words are counted.
    """
    data = np.frombuffer(b"\n".join(texts).lower(), dtype=np.uint8)
    kind = _KIND[data]
    inside = kind == _WORD
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    first, last = edges[::2], edges[1::2]
    offsets = np.r_[0, np.cumsum(last - first)].astype(np.int32)
    held = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    encoded = held.dictionary_encode()
    piece = np.cumsum(kind == _BREAK, dtype=np.int32)[first]
    follow = np.zeros(len(piece), dtype=np.int8)
    for apart in range(1, LONGEST):
        follow[:-apart] += piece[apart:] == piece[:-apart]
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), follow


def _by_lang(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Blocks of texts in one language."""
    blocks: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
        blocks[lang].append(text.as_py() or b"")
        sizes[lang] += len(blocks[lang][-1])
        if sizes[lang] >= _AT_ONCE:
            yield lang, blocks.pop(lang)
            del sizes[lang]
            pa.default_memory_pool().release_unused()  # the executor shares its memory with this process
    yield from blocks.items()


def _rows(lang: str, distinct: pa.Array, words: list[np.ndarray], times: np.ndarray) -> pa.RecordBatch:
    """Word numbers as words; ``_NO_WORD`` as null."""
    columns = [distinct.take(pa.array(w, mask=w == _NO_WORD)) for w in words]
    langs = pa.array([lang]).take(pa.array(np.zeros(len(times), dtype=np.int64)))
    return pa.RecordBatch.from_arrays([langs, *columns, pa.array(times)], ["lang", *_WORDS[: len(words)], "n"])


def _short_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, of pairs, and of all words together (both words null) in each block."""
    for batch in batches:
        for lang, texts in _by_lang(batch):
            distinct, word, follow = _words(texts)
            if not len(word):
                continue
            size = len(distinct)
            single = np.bincount(word, minlength=size)
            at = np.flatnonzero(follow > 0)
            pairs, times = np.unique(word[at] * size + word[at + 1], return_counts=True)
            none = np.full(size + 1, _NO_WORD)
            first, second = np.r_[np.arange(size), _NO_WORD, pairs // size], np.r_[none, pairs % size]
            yield _rows(lang, distinct, [first, second], np.r_[single, len(word), times])


def _cell(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The filter's cell of two words, by their hashes. :func:`_pair_filter` has the same in SQL functions."""
    return (first ^ second >> np.uint64(7)) & np.uint64(_CELLS - 1)


def _pair_filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each cell, set if a pair (w1, w2) falls into it."""
    cell = F.xxhash64("w1").bitwiseXOR(F.shiftrightunsigned(F.xxhash64("w2"), 7)).bitwiseAND(F.lit(_CELLS - 1).cast("long"))
    rows = pairs.select(F.floor(cell / _CELLS_A_ROW).alias("row"), F.bitmap_bit_position(cell + 1).alias("bit"))
    bits = np.zeros(_CELLS // 8, dtype=np.uint8)
    for row, held in rows.groupBy("row").agg(F.bitmap_construct_agg("bit")).collect():
        bits[row * _CELLS_A_ROW // 8 :][: len(held)] = np.frombuffer(held, dtype=np.uint8)
    return bits


def _suffixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The words from each place on, as far as their pairs may be frequent; places with fewer than three are left out."""
    for batch in batches:
        for lang, texts in _by_lang(batch):
            distinct, word, follow = _words(texts)
            hashes = np.array([xxhash.xxh64_intdigest(x, 42) for x in distinct.to_pylist()], dtype=np.uint64)[word]
            cell = _cell(hashes[:-1], hashes[1:])
            good = np.zeros(len(word) + LONGEST, dtype=bool)
            good[: len(cell)] = frequent[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1
            at = np.flatnonzero(good[: len(word)] & good[1 : len(word) + 1] & (follow > 1))
            held, open_, key = [word[at], word[at + 1], word[at + 2]], np.ones(len(at), dtype=bool), None
            for k in range(3, LONGEST):
                open_ = open_ & good[at + k - 1] & (follow[at] >= k)
                held.append(np.where(open_, word[np.minimum(at + k, len(word) - 1)], _NO_WORD))
            for w in held:  # equal suffixes get equal numbers, one word after the other
                key = w if key is None else key * (len(distinct) + 1) + w + 1
                _, one, key, times = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            if len(at):
                yield _rows(lang, distinct, [w[one] for w in held], times)


def frequent_starts(words: np.ndarray, times: np.ndarray, least: int, shortest: int = 1) -> list[tuple[int, int, int]]:
    """Phrases that suffixes start with at least ``least`` times, by a multikey three-way quicksort.

    words: a row for each suffix, negative where it has ended. times: how often it stands in the text.
    Returns (row of a suffix that starts so, number of words, count) for phrases of ``shortest`` words or more.
    """
    found = []
    parts = [(np.arange(len(words)), 0)]
    while parts:
        rows, depth = parts.pop()
        if times[rows].sum() < least:
            continue
        keys = words[rows, depth]
        pivot = keys[len(keys) // 2]
        same = rows[keys == pivot]
        parts += [(rows[keys < pivot], depth), (rows[keys > pivot], depth)]
        count = int(times[same].sum())
        if pivot < 0 or count < least:
            continue
        if depth + 1 >= shortest:
            found.append((int(same[0]), depth + 1, count))
        if depth + 1 < words.shape[1]:
            parts.append((same, depth + 1))
    return found


def _long_phrases(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of three words or more among the suffixes of this task."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None or not len(table):
        return
    columns = [table.column(name).combine_chunks() for name in ["lang", *_WORDS]]
    encoded = pa.concat_arrays(columns).dictionary_encode()
    # the language is sorted by as if it were the first word
    numbers = encoded.indices.fill_null(_NO_WORD).to_numpy().reshape(len(columns), -1).T
    found = frequent_starts(np.ascontiguousarray(numbers), table.column("n").to_numpy(), least, shortest=4)
    row, length, count = np.array(found, dtype=np.int64).reshape(-1, 3).T
    held = np.where(np.arange(len(columns)) < length[:, None], numbers[row], _NO_WORD)
    words = [encoded.dictionary.take(pa.array(x, mask=x == _NO_WORD)) for x in held.T]
    yield pa.RecordBatch.from_arrays([*words, pa.array(count)], ["lang", *_WORDS, "n"])


def count_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """Phrases of up to four words that stand at least ``least`` times in the texts of a language.

    Returns lang (null as ``und``), words (array<string>) and n, overlaps counted; and for each language a
    row without words whose n is the number of all words. Phrases don't reach over
    ``. , ; : ! ?`` or a line's end. Null and blank texts have no words.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    counted = rows.mapInArrow(_short_phrases, "lang string, w1 string, w2 string, n long")
    short = counted.groupBy("lang", "w1", "w2").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("w1").isNull())
    short = stage(short, "short-phrases")
    suffix = f"lang string, {', '.join(f'{w} string' for w in _WORDS)}, n long"
    frequent = _pair_filter(short.where("w2 is not null"))
    # equal suffixes are added up first, so even a phrase of every document sends few rows to its task
    suffixes = rows.mapInArrow(partial(_suffixes, frequent=frequent), suffix).groupBy("lang", *_WORDS).agg(F.sum("n").alias("n"))
    suffixes = stage(suffixes, "suffixes")
    tasks = max(suffixes.count() // _SORTED_AT_ONCE + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    long = suffixes.repartition(tasks, "lang", *_WORDS[:3]).mapInArrow(partial(_long_phrases, least=least), suffix)
    found = short.unionByName(long, allowMissingColumns=True)
    return found.select("lang", F.array_compact(F.array(*_WORDS)).alias("words"), "n")


def _exact(count: Column) -> Column:
    """A count whose products don't overflow."""
    return count.cast("decimal(19,0)")


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(docs: DataFrame, least: int = 30, covered_pct: int = 80, most: int = 2000) -> DataFrame:
    """The strongest phrases of two to four words in each language.

    A phrase with count ``a`` is cut into two parts with counts ``l`` and ``r`` where 2,000,000 a / (l + r),
    rounded down, is lowest; that is its score. A phrase is dropped if a longer one
    around it has at least ``covered_pct`` percent of its count. Returns the first ``most`` of each language by
    score, count and phrase: lang (null as ``und``), rank, phrase, a, l, r, n (all words of the language) and score.
    Only text and lang of ``docs`` are read; repeated rows count each for themselves.
    """
    counts = stage(count_phrases(docs, least), "phrases")
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    known = counts.where(F.size("words") > 0).select("lang", _phrase(F.col("words")).alias("phrase"), "n")
    phrases = counts.where(F.size("words") > 1).select("lang", "words", _phrase(F.col("words")).alias("phrase"), F.col("n").alias("a"))

    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumns({
        "first": _phrase(F.slice("words", 1, F.col("k"))),
        "rest": _phrase(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))),
    })
    cut = cut.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cut = cut.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cut = cut.withColumn("wanted", _exact(F.col("a")) * F.lit(2_000_000).cast("decimal(7,0)")).withColumn("parts", _exact(F.col("l")) + _exact(F.col("r")))
    best = cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("wanted div parts").alias("score"), "k", "l", "r")).alias("cut"))

    size = F.size("words")
    lengths = F.filter(F.sequence(F.lit(2), F.lit(LONGEST - 1)), lambda n: n < size)
    parts = F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda k: _phrase(F.slice("words", k, n)))))
    longer = phrases.where(size > 2).select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = best.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * _exact(F.col("around")) < covered_pct * _exact(F.col("a")))
    )

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # the first of each of many parts, then of the language
    parted = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "part"], ["lang"]):
        parted = parted.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    return parted.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
