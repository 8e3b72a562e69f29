"""Similar fingerprints against a comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import pytest

from tillroll.llm.spotsigs import document_fingerprints, fingerprint_classes, similar_classes

PRINT = "doc_id long, signatures array<long>"


def _pairs(sets, least):
    """{(a, b): likeness} of all different sets, each known by its smallest id."""
    classes = {}
    for doc_id in sorted(sets):
        classes.setdefault(frozenset(sets[doc_id]), doc_id)
    found = {}
    for (a, i), (b, j) in itertools.combinations(classes.items(), 2):
        if a and b and len(a & b) >= least * len(a | b) - 1e-12:
            found[min(i, j), max(i, j)] = len(a & b) / len(a | b)
    return found


@pytest.mark.parametrize(("seed", "least"), [(1, 0.8), (2, 0.5), (3, 0.3), (4, 1.0)])
def test_similar_classes(spark, seed, least):
    draw = random.Random(seed)
    sets = {0: [], 1: [], 2: [5], 3: [5], 4: [5, 6]}
    for doc_id in range(5, 200):
        if doc_id % 3:  # an edited copy of an earlier set
            kept = {x for x in sets[draw.randrange(doc_id)] if draw.random() < 0.93}
            sets[doc_id] = sorted(kept | {draw.randrange(10_000) for _ in range(draw.randrange(3))})
        else:  # small numbers are common
            sets[doc_id] = sorted({int(3000 * draw.random() ** 4) for _ in range(draw.choice([2, 8, 40]))})
    rows = spark.createDataFrame([*sets.items(), (None, [5, 7])], PRINT)
    found = similar_classes(fingerprint_classes(rows), least).collect()
    expected = _pairs(sets, least)
    assert len(found) == len(expected) and (expected or least == 1)
    assert {(r["class_a"], r["class_b"]): pytest.approx(r["likeness"]) for r in found} == expected


def test_similar_texts(spark):
    # made-up texts: a copy, an edited copy and an unrelated one
    words = [f"word{k}" if k % 4 else "the" for k in range(200)]
    texts = {1: " ".join(words), 2: " ".join(words), 3: " ".join(words[:195] + ["another", "end"]), 4: "nothing of the kind", 5: None, 6: ""}
    prints = document_fingerprints(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = similar_classes(fingerprint_classes(prints)).collect()
    assert [(r["class_a"], r["class_b"]) for r in found] == [(1, 3)]


def test_no_documents(spark):
    assert similar_classes(fingerprint_classes(spark.createDataFrame([], PRINT))).count() == 0
