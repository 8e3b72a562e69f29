"""Encoding, alignment and phrases against plain versions of the same work."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.llm.alignment import align, link_counts, load_bytes
from tillroll.llm.collocations import collocations, frequent_starts
from tillroll.llm.pieces import decode_ids, encode_documents, encode_texts, encoding_digests, load_pieces

#: Made up to hold white space of all kinds, characters beyond the vocabulary, and names of special tokens.
ODD = [
    "", None, " ", "  ", "   a", "a  b ", "\ta\n", "x▁y", "①ﬁ é é", "a\x00b", "﻿hi", "<s>hi</s><0x41>", "<|endoftext|> a",
    "日本🎉", " " * 50, "a" * 1000, "=-" * 100, "don't  's \n\n x", " \n  word", "\n\n\n  x", "a\x1c b .\x1c", "a  b　 c", "“a ”b",
]
PARTS = [" ", " ", "a", "b", "e", "t", "h", "=", "-", "\n", "é", "日", "🎉", "1", "▁", "A", "th", "  ", "'s", " ", " ", "\r", "\t", ".", "“"]


def made_up(n: int, longest: int, parts=PARTS) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choices(parts, k=draw.randint(0, longest))) for _ in range(n)]


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.mark.parametrize(
    "texts",
    [[x or "" for x in ODD], made_up(3000, 40), made_up(300, 400, "aabtheins"), made_up(300, 300, " .=*-"), []],
    ids=["odd", "mixed", "long words", "runs of marks", "none"],
)
def test_encoding_equals_the_library(texts, pieces, library):
    ids, starts = encode_texts([x.encode() for x in texts], pieces)
    expected = library.encode(texts, add_bos=True, add_eos=True)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected
    assert decode_ids(ids, starts, pieces) == [library.decode(x) for x in expected]


def test_bytes_that_form_no_character_are_marked(pieces, library):
    ids = [library.piece_to_id(x) for x in ("▁a", "<0xE2>", "<0x82>", "b", "<0xF0>", "<0xC3>", "<0xA9>")]
    assert decode_ids(np.array(ids), np.array([0, len(ids)]), pieces) == [library.decode(ids)]


def test_encoded_documents_keep_their_columns(spark, pieces, library):
    rows = [(k, x, "old") for k, x in enumerate(ODD + ODD)]
    found = encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), pieces).collect()
    assert {x["doc_id"]: x["ids"] for x in found} == {k: library.encode(x or "", add_bos=True, add_eos=True) for k, x, _ in rows}


def test_digests(spark, pieces, library):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for row in encoding_digests(docs, pieces).collect():
        ids = library.encode(ODD[row["doc_id"]] or "", add_bos=True, add_eos=True)
        as_bytes, text = np.array(ids, dtype="<u4").tobytes(), library.decode(ids).encode()
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(as_bytes).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text).hexdigest()


def test_lockstep_ends_groups_where_both_sides_end():
    a_cut, b_cut = align(np.array([2, 5, 6, 3, 4]), np.array([0, 3, 3, 5]), np.array([1, 5, 6, 4]), np.array([0, 3, 3, 4]))
    assert a_cut.tolist() == [False, True, True, False, True]
    assert b_cut.tolist() == [False, True, True, True]


def byte_values() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(others)}


def plain_groups(text, library, tokenizer, value):
    """Groups of a text's tokens, found by comparing all ends; None without tokens."""
    if not text:
        return None
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = library.encode(text)
    a_bytes = [bytes(value[c] for c in tokenizer.id_to_token(x)) for x in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if library.is_byte(x) else p.replace("▁", " ").encode() for x in b for p in [library.id_to_piece(x)]]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return None
    a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]), np.cumsum([len(x) for x in b_bytes])
    cuts = np.intersect1d(a_ends, b_ends)
    a_of, b_of = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
    return [([x for x, g in zip(a, a_of) if g == k], [x for x, g in zip(b, b_of) if g == k]) for k in range(len(cuts))]


@pytest.mark.parametrize("texts", [ODD + ["a b", "a b"], made_up(400, 40), []], ids=["odd", "mixed", "none"])
def test_links_equal_a_plain_count(texts, spark, pieces, library):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    value = byte_values()
    groups = [plain_groups(x, library, tokenizer, value) for x in texts]
    links = [Counter((a, b) for of_a, of_b in g or [] for a in of_a for b in of_b) for g in groups]
    n_docs = Counter(pair for x in links for pair in x)
    most = {}
    for (a, _), n in n_docs.items():
        most[a] = max(n, most.get(a, 0))
    expected = {}
    for k, (found, linked) in enumerate(zip(groups, links)):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found or [])
        expected[k] = (
            sum(len(a) for a, _ in found or []), sum(len(b) for _, b in found or []), len(found or []), linked.total(),
            sum(n for pair, n in linked.items() if n_docs[pair] == most[pair[0]]), sum(n * n_docs[pair] for pair, n in linked.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else "",
        )
    docs = spark.createDataFrame([(k, x) for k, x in enumerate(texts)], "doc_id long, text string")
    rows = link_counts(docs, load_bytes(), pieces).collect()
    assert {x[0]: tuple(x[1:]) for x in rows} == expected


def test_rare_pairs_are_counted_like_common_ones(spark, pieces):
    docs = spark.createDataFrame(list(enumerate(made_up(300, 40))), "doc_id long, text string")
    at_once = sorted(link_counts(docs, load_bytes(), pieces).collect())
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    try:
        assert sorted(link_counts(docs, load_bytes(), pieces).collect()) == at_once
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def plain_collocations(rows, least, most):
    """Collocations by counting every phrase of every text in dictionaries."""
    counts, total = {}, Counter()
    for text, lang in rows:
        held = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            held.update(tuple(words[k : k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    found = []
    for lang, held in counts.items():
        held = {x: n for x, n in held.items() if n >= least}
        inner = {
            x[k : k + n] for x, a in held.items() for n in range(2, len(x)) for k in range(len(x) - n + 1)
            if 100 * a >= 80 * held[x[k : k + n]]
        }
        scored = []
        for x in held.keys() - inner:
            cuts = [(2_000_000 * held[x] // (held[x[:k]] + held[x[k:]]), k, held[x[:k]], held[x[k:]]) for k in range(1, len(x))]
            if cuts:
                score, _, left, right = min(cuts)
                scored.append((-score, -held[x], " ".join(x).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("most", [2000, 5])
def test_collocations_equal_a_plain_count(most, spark):
    draw = random.Random(3)
    words = ["A", "b", "c", "dé", "the", "of", ",", ".", "x!", "·y", "z\t", "\n", ""]
    rows = [(" ".join(draw.choices(words, k=draw.randint(0, 60))), draw.choice(["en", "fr", None])) for _ in range(400)]
    rows += [(None, "en"), ("", "de"), (" . ", "xx")]
    found = collocations(spark.createDataFrame(rows, "text string, lang string"), most=most).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 30, most)


def test_collocations_of_an_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_quicksort_adds_up_repeated_suffixes():
    words = np.array([[1, 2, 3], [1, 2, -1], [1, 5, 3], [4, 2, 3]])
    found = frequent_starts(words, np.array([3, 2, 1, 4]), least=4)
    assert {(*words[row][:n].tolist(), count) for row, n, count in found} == {(1, 6), (1, 2, 5), (4, 4), (4, 2, 4), (4, 2, 3, 4)}
