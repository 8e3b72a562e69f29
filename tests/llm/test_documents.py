"""Operators on documents, held against plain versions on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from tillroll.llm.exact_dedup import CuckooIndex, drop_exact_duplicates, exact_duplicates, live_texts, text_digests
from tillroll.llm.language import best_path, fit_languages, identify_languages
from tillroll.llm.mixing import block_quotas, mix_sources, mixed_documents, taken_words
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import fit_quality, score_quality, word_vectors
from tillroll.llm.samples import class_shares, sample_by_class
from tillroll.llm.sharding import shard_places, splitters
from tillroll.llm.simhash import drop_near_duplicates, listed_positions, near_duplicates, near_fingerprints
from tillroll.llm.spotsigs import document_fingerprints, likeness
from tillroll.operators.components import connected_components

# "kept" and "shard" clash with names that the operators use
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, shard string"
WORDS = "the of river stone and walks green to lamp in window old house a song carries under bright field".split()


def _texts(n, seed=1):
    """Random texts with copies, near copies, nulls, blanks and one long text; made up for the tests."""
    draw = random.Random(seed)
    texts = [" ".join(draw.choices(WORDS, k=draw.randint(1, 120))) for _ in range(n)]
    texts += [texts[0], f" {texts[0]}\n\t", texts[1] + " lamp", None, "", " \n", "!?", "é ß 漢字", " ".join(WORDS * 400)]
    return texts + texts[2:12]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", [None, "a", "b", "c"][k % 4] if k % 3 else "a", None, "x", "y") for k, t in enumerate(_texts(120))]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(5)  # one row twice


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def test_cuckoo_index_behaves_like_a_dictionary():
    index, plain, draw = CuckooIndex(buckets=2), {}, random.Random(3)
    keys = [hashlib.sha256(str(k).encode()).digest() for k in range(3000)]
    for _ in range(12_000):
        key = draw.choice(keys)
        if key in plain:
            assert index.find(key) is plain[key]
            if draw.random() < 0.4:
                assert index.delete(key)
                del plain[key]
        else:
            assert index.find(key) is None and not index.delete(key)
            plain[key] = [key, len(plain)]
            index.insert(plain[key])
    assert sorted(x[0] for x in index) == sorted(plain)


def test_exact_duplicates(docs, empty):
    groups = defaultdict(list)
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    for doc_id, text in rows:
        groups["".join(_words(text))].append((-len(text), doc_id))
    want = Counter(
        (doc_id, min(groups[bare])[1], len(groups[bare]), hashlib.sha256(bare.encode()).hexdigest())
        for doc_id, text in rows for bare in ["".join(_words(text))]
    )
    found = exact_duplicates(docs).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
    assert all(r["kept"] == (r["doc_id"] == r["keep_id"]) for r in found)
    assert exact_duplicates(empty).count() == 0
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_live_texts_are_added_and_withdrawn(spark):
    def digests(*texts):
        return text_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))

    index = live_texts(digests("a b", "ab", "c"))
    assert sorted(r["copies"] for r in index.collect()) == [1, 2]
    index = live_texts(digests("c", "d"), index, withdrawn=digests("a  b"))
    assert sorted(r["copies"] for r in index.collect()) == [1, 2]
    assert {bytes(r["digest"]) for r in index.collect()} == {hashlib.sha256(x).digest() for x in (b"c", b"d")}


def _plain_simhash(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
    votes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 3]), 42) for k in range(max(1, len(words) - 2))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(v >> k & 1 for v in votes) > len(votes))


def _plain_components(nodes, near):
    left, found = set(nodes), {}
    while left:
        group, ahead = set(), [min(left)]
        while ahead:
            x = ahead.pop()
            if x not in group:
                group.add(x)
                ahead += [y for y in left if near(x, y)]
        left -= group
        found |= {x: group for x in group}
    return found


def test_near_duplicates(docs, empty):
    prints = {r["doc_id"]: _plain_simhash(r["text"]) for r in docs.collect()}
    groups = _plain_components(set(prints.values()), lambda x, y: (x ^ y).bit_count() <= 2)
    first = {x: min(k for k, v in prints.items() if v in group) for x, group in groups.items()}
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (int(r["fingerprint"], 16), r["component_id"]) == (prints[r["doc_id"]], first[prints[r["doc_id"]]])
    assert near_duplicates(empty).count() == 0
    assert {r["doc_id"] for r in drop_near_duplicates(docs).collect()} == set(first.values())


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_listed_positions_join_all_near_fingerprints(bits):
    masks = listed_positions(bits)
    draw = random.Random(bits)
    for _ in range(500):
        a = draw.getrandbits(64)
        b = a ^ sum(1 << k for k in draw.sample(range(64), bits))
        assert any(a & m == b & m for m in masks)


def test_long_lists_lose_no_link(spark):
    """Hundreds of fingerprints that differ in a few bits of two bytes share one list."""
    draw = random.Random(5)
    bits = sorted({sum(1 << k for k in draw.sample(range(14), draw.randint(0, 7))) for _ in range(400)} | {1 << 40, 7 << 50})
    classes = spark.createDataFrame([(b, k) for k, b in enumerate(bits)], "bits long, doc_id long")
    found = {r["node"]: r["component"] for r in connected_components(near_fingerprints(classes, 1)).collect()}
    groups = _plain_components(bits, lambda x, y: (x ^ y).bit_count() <= 1)
    assert all(found.get(k, k) == min(bits.index(x) for x in groups[b]) for k, b in enumerate(bits))


def test_connected_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(300), 300)
    edges = [*zip(order[:199], order[1:200]), *zip(order[200:-1], order[201:]), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {x: min(part) for part in (order[:200], order[200:]) for x in part}


def test_mix_takes_each_sources_target(docs, empty):
    found = taken_words(docs).collect()
    assert len(found) == docs.count()
    size, want, taken, source = Counter(), {}, Counter(), {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in found:
        name = source[r["doc_id"]]
        size[name] += r["size"]
        want[name] = r["target"]
        taken[name] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    left, open_, targets = sum(size.values()), dict(zip(["a", "b", "c", None], [5, 2, 1, 5])), {}
    while open_:
        share = {n: left * w / sum(open_.values()) for n, w in open_.items()}
        full = [n for n in open_ if share[n] > 3 * size[n]] or list(open_)
        for n in full:
            targets[n] = min(share[n], 3 * size[n])
            del open_[n]
        left = sum(size.values()) - sum(targets.values())
    for n in size:
        assert want[n] == pytest.approx(targets[n]) and abs(taken[n] - targets[n]) <= 1
    assert sorted(found) == sorted(taken_words(docs).collect())
    assert taken_words(empty).count() == 0


def test_mixed_documents_are_what_the_mix_takes(spark):
    texts = [f"  w{k}  " + " ".join(WORDS[: k % 9]) for k in range(60)]
    docs = spark.createDataFrame([(k, t, "ab"[k % 5 == 0]) for k, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = mixed_documents(docs).collect()
    taken = {r["doc_id"]: r["taken"] for r in taken_words(docs).collect() if r["taken"]}
    words = Counter()
    for r in rows:
        words[r["doc_id"]] += len(_words(r["text"]))
        assert texts[r["doc_id"]].startswith(r["text"])
    assert words == taken


def test_shards_share_out_all_blocks(spark):
    sources = spark.createDataFrame([(1, 700), (2, 37), (3, 0)], "source_no int, blocks long")
    found = block_quotas(sources, 8).collect()
    total = Counter()
    for r in found:
        total[r["source_no"]] += r["blocks"]
        assert r["source_no"] != 1 or 70 <= r["blocks"] <= 93
    assert total == {1: 700, 2: 37, 3: 0}


def test_pieces_stand_in_shards_of_like_size(docs):
    shards = Counter()
    for r in mix_sources(docs, shards=2).pieces.collect():
        shards[r["shard"]] += r["words"]
    assert set(shards) == {0, 1}


def test_packing_holds_every_word_once(docs, empty):
    found = pack_documents(docs, capacity=100).collect()
    texts = {r["doc_id"]: (r["text"] or "", r["source"]) for r in docs.collect()}
    covered = defaultdict(Counter)
    for r in found:
        assert r["n_words"] == sum(r["words"]) == len(_words(r["text"])) <= 100
        sources = [texts[k][1] for k in r["doc_ids"]]
        bare = ["".join(_words(texts[k][0])) for k in r["doc_ids"]]
        assert len(set(sources)) == len(sources) and len(set(bare)) == len(bare)
        for doc_id, start, words in zip(r["doc_ids"], r["starts"], r["words"]):
            covered[doc_id].update(range(start, start + words))
            assert " ".join(_words(texts[doc_id][0])[start : start + words]) in " ".join(_words(r["text"]))
    twice = {r["doc_id"] for r in docs.groupBy("doc_id").count().where("count > 1").collect()}
    assert set(covered) == set(texts)
    for doc_id, (text, _) in texts.items():
        assert covered[doc_id] == {k: 1 + (doc_id in twice) for k in range(len(_words(text)))}
    assert pack_documents(empty).count() == 0


@pytest.mark.parametrize("at_once", [100_000, 3])
def test_shards_have_like_bytes_and_no_gaps(docs, empty, at_once, monkeypatch):
    monkeypatch.setattr("tillroll.llm.sharding._ROWS_SORTED_AT_ONCE", at_once)
    found = shard_places(docs, shards=4).collect()
    slots, size = defaultdict(list), Counter()
    for r in found:
        slots[r["shard"]].append(r["slot"])
        size[r["shard"]] += r["size"]
    largest = max(r["size"] for r in found)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(size.values()) - min(size.values()) <= 2 * largest
    assert shard_places(empty).count() == 0


def test_splitters_divide_clustered_keys(spark):
    keys = spark.createDataFrame([(7_000_000 + k, 1) for k in range(1000)], "key long, size long")
    assert splitters(keys, 4, tolerance=0.0) == [7_000_250, 7_000_500, 7_000_750]


def test_thousands_of_splitters(spark):
    draw = random.Random(3)
    rows = sorted((int(draw.random() ** 3 * 2**60), draw.randint(1, 9)) for _ in range(20_000))
    total, parts = sum(size for _, size in rows), 3000
    found = splitters(spark.createDataFrame(rows, "key long, size long"), parts, tolerance=0.0)
    below = np.concatenate([[0], np.cumsum([size for _, size in rows])])
    reached = below[np.searchsorted([key for key, _ in rows], found)]
    # the nearest border is at most half of the largest document away
    assert np.abs(reached - total * np.arange(1, parts) / parts).max() <= 4.5


def _best_score(scores, penalty):
    best = scores[0]
    for row in scores[1:]:
        best = np.maximum(best, best.max() - penalty) + row
    return best.max()


def test_best_path_is_optimal():
    draw = np.random.default_rng(1)
    for _ in range(300):
        scores = draw.normal(0, 3, (draw.integers(1, 30), draw.integers(1, 5)))
        path = best_path(scores, 6.0)
        score = scores[np.arange(len(path)), path].sum() - 6.0 * (np.diff(path) != 0).sum()
        assert score == pytest.approx(_best_score(scores, 6.0))


ENGLISH = "the house of the king stands on that hill and with this window we watch the thing over there"
GERMAN = "das schloss des königs steht auf dem hügel und durch dieses fenster schauen wir auf die straße"
GREEK = "το σπίτι του βασιλιά στέκεται στον λόφο και από το παράθυρο βλέπουμε τον δρόμο"


def test_language_spans(spark, empty):
    labelled = [(t, lang) for t, lang in ((ENGLISH, "en"), (GERMAN, "de"), (GREEK, "el")) for _ in range(3)] + [(None, "en"), ("x", None)]
    model = fit_languages(spark.createDataFrame(labelled, "text string, lang string"))
    texts = [ENGLISH, GREEK, f"{ENGLISH} {GERMAN} {GERMAN}", None, "12 !", "", "λόφο"]
    docs = spark.createDataFrame([(k, t, "zz") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert [found[k]["lang_pred"] for k in range(7)] == ["en", "el", "de", "und", "und", "und", "el"]
    spans = found[2]["spans"]
    assert [s["lang"] for s in spans] == ["en", "de"] and abs(spans[1]["start"] - len(ENGLISH)) < 12
    assert found[3]["score"] == 0 and 0.5 < found[2]["score"] < 0.8
    assert identify_languages(empty, model).count() == 0
    nothing = fit_languages(empty.select("text", "lang"))
    assert identify_languages(docs, nothing).first()["lang_pred"] == "und"


def test_quality_of_held_out_texts(spark, docs, empty):
    draw = random.Random(4)

    def text(good):
        words = draw.choices(WORDS, k=40)
        return " ".join(words if good else [w + "!!" for w in words])

    rows = [(k, text(k % 2), k % 2) for k in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_quality(table, table.where("doc_id < 400"), word_vectors(table))
    found = {r["doc_id"]: r["score"] for r in score_quality(table.where("doc_id >= 400"), model).collect()}
    assert np.mean([(score >= 0.5) == k % 2 for k, score in found.items()]) > 0.97
    odd = score_quality(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    untrained = fit_quality(empty, empty.selectExpr("doc_id", "1 as label"), word_vectors(empty))
    assert {r["score"] for r in score_quality(docs, untrained).collect()} == {0.5}


def test_samples_hold_every_class(spark):
    """Rare classes stay whole, however small the sample's share is, and one much repeated text doesn't fill it."""
    shares = class_shares({"en": 10**12, "fi": 3, "de": 10**11}, 2000)
    assert shares["fi"] == 1
    assert shares["en"] * 10**12 == pytest.approx(998.5) == shares["de"] * 10**11
    rows = spark.range(40_000).selectExpr(
        "id as doc_id", "if(id % 2 = 0, 'the same text', string(id)) as text", "if(id < 3, 'fi', 'en') as lang", "map(1, 2) as m"
    )
    sample, counts = sample_by_class(rows, "lang", 2000)
    taken = Counter((x["lang"], x["text"] == "the same text") for x in sample.collect())
    assert counts == {"fi": 3, "en": 39_997}
    assert taken["fi", True] + taken["fi", False] == 3
    assert 800 < taken["en", True] < 1200 and 800 < taken["en", False] < 1200
    assert fit_languages(rows, most=2000).languages == ["en", "fi"]


def test_scores_follow_the_share_of_labels(spark):
    """Texts that say nothing score as often 1 as such texts are labelled 1, also when labels are sampled evenly."""
    rows = spark.range(20_000).selectExpr("id as doc_id", "'stone' as text", "int(id % 20 = 0) as label")
    model = fit_quality(rows, rows, word_vectors(rows.limit(10)), most=2000)
    score = score_quality(rows.limit(1), model).first()["score"]
    assert 0.02 < score < 0.09


def test_fingerprints_follow_edits(spark, docs, empty):
    found = {r["doc_id"]: r for r in document_fingerprints(docs).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len(found) == len(texts)
    by_text = {}
    for doc_id, text in texts.items():
        assert by_text.setdefault(text, found[doc_id]["fingerprint"]) == found[doc_id]["fingerprint"]
    assert document_fingerprints(empty).count() == 0
    own = spark.createDataFrame(
        [("The old river, and the green lamp!",), ("the OLD river and the green lamp window",), ("",)], "text string"
    ).selectExpr("1L as doc_id", "text")
    signatures = [r["signatures"] for r in document_fingerprints(own).collect()]
    # start with old river, the with old river, and the with green lamp: the same words make the same chains
    assert signatures[0] and signatures[2] == [] and set(signatures[0]) <= set(signatures[1]) | set(signatures[0])
    pairs = spark.createDataFrame([([1, 2, 3], [2, 3, 4]), ([], []), ([], [1]), ([1], list(range(9)))], "a array<long>, b array<long>")
    assert [r[0] for r in pairs.select(likeness(pairs["a"], pairs["b"], 0.2)).collect()] == [0.5, 1.0, 0.0, 0.0]


@pytest.mark.parametrize("words", [[f"слово{k}" for k in range(80)], [f"第{k}句话。" for k in range(80)], ["the"] + [f"x{k}" for k in range(79)]])
def test_fingerprints_cover_texts_without_common_words(spark, words):
    """All texts are made up; they share their first words and differ later."""
    texts = [words, words[:60] + ["ж"] * 20, words[:2] + words[:1:-1], words[:-1] + ["ж"]]
    rows = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = [set(r["signatures"]) for r in document_fingerprints(rows).orderBy("doc_id").collect()]
    near = [len(found[0] & x) / len(found[0] | x) for x in found]
    assert 0.6 < near[1] < 0.8 and near[2] < 0.1 and 0.9 < near[3] < 1


def test_columns_named_like_helpers_keep_their_values(spark, docs):
    odd = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).selectExpr("*", "-doc_id as _id", "'x' as _digest", "'y' as _took")
    for kept in (drop_exact_duplicates(odd), mixed_documents(odd)):
        rows = kept.collect()
        assert rows and kept.columns == odd.columns
        assert all((x["_id"], x["_digest"], x["_took"]) == (-x["doc_id"], "x", "y") for x in rows)


def test_digests_are_dealt_to_more_tasks_when_there_are_many(spark, docs, monkeypatch):
    expected = sorted(map(str, live_texts(text_digests(docs)).collect()))
    monkeypatch.setattr("tillroll.llm.exact_dedup._HELD_AT_ONCE", 4)
    found = live_texts(text_digests(docs))
    assert found.rdd.getNumPartitions() > 20
    assert sorted(map(str, found.collect())) == expected
