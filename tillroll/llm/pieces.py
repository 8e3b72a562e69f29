"""Encoding and decoding with a SentencePiece BPE vocabulary, a batch of texts at a time.

Merges never cross the start of a word, so each distinct word of a batch is
encoded once. All words lie in one flat array of symbols. A round finds the best
pair of every word, merges it wherever it stands, from the left, and closes the gaps.
Words without a pair to merge leave the array, and rounds go on until it is empty.
"""

from __future__ import annotations

import codecs
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARK = "▁"
_BLANK = 0x20
_NO_PAIR = np.iinfo(np.int32).max
#: Characters beyond the vocabulary stand as symbols from its size on.
_POINTS = 0x110000
#: Bytes of text encoded at once; a longer text is encoded alone.
_AT_ONCE = 1 << 21


@dataclass
class PieceModel:
    """A vocabulary as arrays.

    surface: the bytes that each id decodes to. chars, char_ids: code points that
    are pieces, sorted, and their ids. pairs: two adjacent symbols as one number,
    sorted; merged and order: the piece they form and its place among all merges.
    inside: two adjacent characters of some piece, as one number, sorted.
    """

    surface: pa.Array
    chars: np.ndarray
    char_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    order: np.ndarray
    inside: np.ndarray
    byte_ids: np.ndarray
    begin: int
    end: int

    @property
    def size(self) -> int:
        return len(self.surface)


def load_pieces(path: str | None = None) -> PieceModel:
    """The vocabulary of a SentencePiece model file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    The model must be a BPE one with byte fallback that leaves texts as they are,
    but for a blank in front.
    """
    library = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    size = library.get_piece_size()
    byte_ids = [library.piece_to_id(f"<0x{x:02X}>") for x in range(256)]
    if not all(map(library.is_byte, byte_ids)):
        raise ValueError("the model has no byte fallback")
    if library.normalize(" A ﬁ  ") != f"{_MARK}{_MARK}A{_MARK}ﬁ{_MARK}{_MARK}":
        raise ValueError("the model changes texts before it encodes them")
    surface, ids = [], {}
    for k in range(size):
        piece = library.id_to_piece(k)
        if library.is_byte(k):
            surface.append(bytes([byte_ids.index(k)]))
        elif library.is_control(k):
            surface.append(b"")
        elif library.is_unknown(k):
            surface.append(" ⁇ ".encode())
        else:
            surface.append(piece.replace(_MARK, " ").encode())
            ids[piece.replace(_MARK, " ")] = k
    if any(" " in piece.lstrip(" ") for piece in ids):
        raise ValueError("the model has pieces that reach into the next word")

    symbols = size + _POINTS
    by_score = {x: k for k, x in enumerate(sorted({library.get_score(k) for k in ids.values()}, reverse=True))}

    def symbol(part: str) -> int | None:
        return ids.get(part, size + ord(part) if len(part) == 1 else None)

    found = {}
    for piece, k in ids.items():
        for cut in range(1, len(piece)):
            a, b = symbol(piece[:cut]), symbol(piece[cut:])
            if a is not None and b is not None:
                found[a * symbols + b] = (k, by_score[library.get_score(k)])
    pairs = np.array(sorted(found), dtype=np.int64)
    chars = np.array(sorted(ord(x) for x in ids if len(x) == 1), dtype=np.int64)
    return PieceModel(
        surface=pa.array(surface, pa.binary()),
        chars=chars,
        char_ids=np.array([ids[chr(x)] for x in chars], dtype=np.int64),
        pairs=pairs,
        merged=np.array([found[x][0] for x in pairs.tolist()], dtype=np.int64),
        order=np.array([found[x][1] for x in pairs.tolist()], dtype=np.int32),
        inside=np.unique([ord(a) * _POINTS + ord(b) for x in ids for a, b in zip(x, x[1:])]),
        byte_ids=np.array(byte_ids, dtype=np.int64),
        begin=library.bos_id(),
        end=library.eos_id(),
    )


def _look_up(table: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the wanted numbers in a sorted table, and whether they are there."""
    at = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
    return at, table[at] == wanted


def _merge_rounds(symbols: np.ndarray, first: np.ndarray, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of each word until no pair is left.

    first: whether a symbol starts a word. Returns the symbols left and the place
    that each had among the given ones.
    """
    space = model.size + _POINTS

    def order_of(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, found = _look_up(model.pairs, a * space + b)
        return np.where(found, model.order[at], _NO_PAIR), model.merged[at]

    place = np.arange(len(symbols))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    # order and outcome of merging each symbol with the next one of its word
    last = np.r_[first[1:], True]
    order, merged = order_of(symbols, np.r_[symbols[1:], 0])
    order[last] = _NO_PAIR
    while len(symbols):
        starts = np.flatnonzero(first)
        sizes = np.diff(np.r_[starts, len(symbols)])
        best = np.minimum.reduceat(order, starts)
        over = np.repeat(best == _NO_PAIR, sizes)
        if over.any():
            done.append((symbols[over], place[over]))
            symbols, place, first, order, merged = (x[~over] for x in (symbols, place, first, order, merged))
            starts, sizes, best = np.flatnonzero(first), sizes[best != _NO_PAIR], best[best != _NO_PAIR]
            if not len(symbols):
                break
        word = np.repeat(np.arange(len(starts)), sizes)
        # of overlapping pairs, every second one is merged, from the left
        at = np.flatnonzero(order == best[word])
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]

        # The pairs that each merge makes with its neighbours. One that is as good as the pair merged
        # comes before further merges to its right, so these wait for the next round.
        new = merged[at]
        joined = np.diff(at, prepend=-3) == 2
        left = np.where(joined, np.r_[0, new[:-1]], symbols[at - 1])
        with_left, left_merged = order_of(left, new)
        with_left[first[at]] = _NO_PAIR
        after = np.minimum(at + 2, len(symbols) - 1)
        with_right, right_merged = order_of(new, symbols[after])
        with_right[(at + 2 >= len(symbols)) | first[after]] = _NO_PAIR
        early = np.minimum(with_left, with_right) <= best[word[at]]
        if early.any():
            before = np.cumsum(early) - early
            of_word = np.flatnonzero(np.diff(word[at], prepend=-1))
            go = before == np.repeat(before[of_word], np.diff(np.r_[of_word, len(at)]))
            at, new, with_left, left_merged, with_right, right_merged = (
                x[go] for x in (at, new, with_left, left_merged, with_right, right_merged)
            )

        symbols[at], order[at], merged[at] = new, with_right, right_merged
        has_left = ~first[at]
        before_it = at[has_left] - 1
        before_it -= np.isin(before_it, at + 1, assume_unique=True)
        order[before_it], merged[before_it] = with_left[has_left], left_merged[has_left]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, place, first, order, merged = (x[keep] for x in (symbols, place, first, order, merged))
    if not done:
        return symbols, place
    symbols, place = (np.concatenate(x) for x in zip(*done))
    by_place = np.argsort(place, kind="stable")
    return symbols[by_place], place[by_place]


def encode_words(words: pa.Array, model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, one after another, and where each word's ids start (with the end as last).

    words: UTF-8 strings without nulls, cut where a blank follows another character.
    """
    text = b"".join(words.cast(pa.large_binary()).to_pylist()).decode()
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    sizes = np.array(pc.utf8_length(words.cast(pa.large_string())), dtype=np.int64)
    bounds = np.r_[0, np.cumsum(sizes)]
    first = np.zeros(len(points) + 1, dtype=bool)
    first[bounds] = True
    first = first[:-1]
    # no piece holds these two characters side by side, so nothing is merged across them
    first[1:] |= ~_look_up(model.inside, points[:-1] * _POINTS + points[1:])[1]
    at, known = _look_up(model.chars, points)
    left, place = _merge_rounds(np.where(known, model.char_ids[at], model.size + points), first, model)

    # characters beyond the vocabulary become their UTF-8 bytes
    other = np.maximum(left - model.size, 0)
    n_bytes = 1 + (other >= 0x80) + (other >= 0x800) + (other >= 0x10000)
    ids = np.repeat(left, n_bytes)
    spelled = np.flatnonzero(ids >= model.size)
    if len(spelled):
        ends = np.cumsum(n_bytes)
        rest = np.repeat(ends, n_bytes)[spelled] - 1 - spelled
        size = np.repeat(n_bytes, n_bytes)[spelled]
        leads = np.array([0, 0, 0xC0, 0xE0, 0xF0])[size]
        bits = (ids[spelled] - model.size) >> 6 * rest
        byte = np.where(size == 1, bits, np.where(rest == size - 1, leads | bits, 0x80 | bits & 0x3F))
        ids[spelled] = model.byte_ids[byte]
    starts = np.r_[0, np.cumsum(n_bytes)][np.searchsorted(place, bounds)]
    return ids, starts


def gather(flat: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches of a flat array, one after another, and where each begins (with the end as last)."""
    sizes = np.diff(starts)[chosen]
    bounds = np.r_[0, np.cumsum(sizes)]
    return flat[np.arange(bounds[-1]) + np.repeat(starts[chosen] - bounds[:-1], sizes)], bounds


def cut_words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts where ``starts`` is true; returns the words, distinct ones encoded, and the start of each in ``data``."""
    at = np.flatnonzero(starts)
    offsets = pa.py_buffer(np.r_[at, len(data)].astype(np.int32))
    words = pa.Array.from_buffers(pa.binary(), len(at), [None, offsets, pa.py_buffer(data)])
    return words.dictionary_encode(), at


def in_blocks(texts: pa.Array, at_once: int = _AT_ONCE) -> Iterator[list[bytes]]:
    """The texts as UTF-8, null as empty, in blocks of bounded size; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts.cast(pa.binary()):
        held = text.as_py() or b""
        if block and size + len(held) > at_once:
            yield block
            block, size = [], 0
        block.append(held)
        size += len(held)
    if block:
        yield block


def encode_texts(texts: list[bytes], model: PieceModel) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each UTF-8 text with begin and end ids, and where each text's ids start (with the end as last)."""
    blank, mark = b" ", _MARK.encode()
    marked = [blank + x.replace(mark, blank) if x else x for x in texts]
    sizes = np.array([len(x) for x in marked], dtype=np.int64)
    data = np.frombuffer(b"".join(marked), dtype=np.uint8)
    ends = np.cumsum(sizes)
    ids, starts = np.empty(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    chosen = at = np.empty(0, dtype=np.int64)
    if len(data):
        is_blank = data == _BLANK
        first = is_blank & ~np.r_[False, is_blank[:-1]]
        first[(ends - sizes)[sizes > 0]] = True
        words, at = cut_words(data, first)
        ids, starts = encode_words(words.dictionary, model)
        chosen = words.indices.to_numpy()
    flat, bounds = gather(ids, starts, chosen)
    counts = np.diff(bounds[np.r_[0, np.searchsorted(at, ends)]])
    starts = np.r_[0, np.cumsum(counts + 2)]
    whole = np.empty(starts[-1], dtype=np.int64)
    whole[np.arange(len(flat)) + 2 * np.repeat(np.arange(len(counts)), counts) + 1] = flat
    whole[starts[:-1]], whole[starts[1:] - 1] = model.begin, model.end
    return whole, starts


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("each-byte", _each_byte)


def decode_ids(ids: np.ndarray, starts: np.ndarray, model: PieceModel) -> list[str]:
    """The text of each sequence of ids; bytes that form no character become U+FFFD each."""
    pieces = model.surface.take(pa.array(ids))
    _, offsets, data = pieces.buffers()
    at = np.frombuffer(offsets, dtype=np.int32)[starts]
    whole = memoryview(data or b"")
    texts = [bytes(whole[a:b]).decode("utf-8", "each-byte") for a, b in zip(at, at[1:])]
    # the blank that encoding put in front
    return [x[1:] if x.startswith(" ") else x for x in texts]


def _encoded(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in in_blocks(batch.column("text")):
            ids, starts = encode_texts(texts, model)
            yield pa.RecordBatch.from_arrays(
                [*(x.slice(done, len(texts)) for x in batch.columns), pa.ListArray.from_arrays(starts.astype(np.int32), ids.astype(np.int32))],
                [*batch.schema.names, "ids"],
            )
            done += len(texts)


def encode_documents(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with the ids of every whole text, begin and end ids included.

    Adds ids (array<int>); a column of this name in ``docs`` is replaced. A null or empty text
    has the begin and the end id only.
    """
    rows = docs.drop("ids").withColumn("text", F.col("text").cast("string"))
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema)
    return rows.mapInArrow(partial(_encoded, model=model), f"{kinds}, ids array<int>")


def _digests(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for texts in in_blocks(batch.column("text")):
            ids, starts = encode_texts(texts, model)
            as_bytes = memoryview(ids.astype("<u4").tobytes())
            of_ids = [hashlib.sha256(as_bytes[4 * a : 4 * b]).hexdigest() for a, b in zip(starts, starts[1:])]
            of_text = [hashlib.sha256(x.encode()).hexdigest() for x in decode_ids(ids, starts, model)]
            columns = [batch.column("doc_id").slice(done, len(texts)), pa.array(np.diff(starts)), pa.array(of_ids), pa.array(of_text)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
            done += len(texts)


def encoding_digests(docs: DataFrame, model: PieceModel) -> DataFrame:
    """What encoding gives for every text, small enough to compare two runs or two libraries.

    Returns a row per row of ``docs``: doc_id, n_tokens, ids_sha256 (of the ids as
    little-endian 32-bit integers) and decoded_sha256 (of the text that the ids decode to). A null
    text counts as empty; repeated rows have equal results. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(partial(_digests, model=model), found)
