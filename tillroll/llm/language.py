"""Language identification that follows a text from one language to the next.

A word scores in each language by its letter triples. The script that it is
written in rules out languages that are never written so. The Viterbi
algorithm then finds the best sequence of languages, where every switch costs
as much as a few clear words gain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.characters import SCRIPTS, code_points, letters, lower_case, scripts
from tillroll.llm.samples import sample_by_class

_BITS = 16
_TRIPLES = 1 << _BITS
_CELLS = _TRIPLES + len(SCRIPTS) + 1
_NOT_WRITTEN_SO = 50.0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """scores: log-probability of each letter triple in each language. written: which scripts a language uses."""

    languages: list[str]
    scores: np.ndarray
    written: np.ndarray


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of a text: places, hashed triples with their neighbours, scripts; and where each word starts among them."""
    points = lower_case()[code_points(text)]
    is_letter = letters()[points]
    place = np.flatnonzero(is_letter)
    held = np.zeros(len(points) + 2, dtype=np.uint32)
    held[1:-1] = np.where(is_letter, points, 0)
    triple = held[place] * np.uint32(0x9E3779B1) ^ held[place + 1] * np.uint32(0x85EBCA77) ^ held[place + 2] * np.uint32(0xC2B2AE3D)
    triple = (triple * np.uint32(0x27D4EB2F)) >> np.uint32(32 - _BITS)
    first = np.flatnonzero(np.diff(place, prepend=-2) > 1)
    return place, triple, scripts()[points[place]], first


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            _, triple, script, _ = _words(text)
            total = found.setdefault(lang, np.zeros(_CELLS, dtype=np.int64))
            np.add.at(total, triple, 1)
            np.add.at(total, _TRIPLES + script.astype(np.int64), 1)
    for lang, total in found.items():
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(cells)), pa.array(cells), pa.array(total[cells])], ["lang", "cell", "n"])


def fit_languages(labelled: DataFrame, most: int = 20_000) -> LanguageModel:
    """Learn from (text, lang); rows with a null in either are left out.

    Of more than ``most`` rows about that many are used, as many of each language as there are to have. The
    model has 65,536 numbers for each language, whatever the corpus's size.
    """
    rows, _ = sample_by_class(labelled.where("text is not null and lang is not null"), "lang", most)
    counted = rows.select("text", "lang").mapInArrow(_counts, "lang string, cell long, n long")
    table = counted.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(table["lang"]))
    total = np.zeros((_CELLS, len(languages)))
    total[table["cell"].to_numpy(dtype=np.int64), np.searchsorted(languages, table["lang"])] = table["n"]
    triples = total[:_TRIPLES] + 0.5
    written = total[_TRIPLES:] / np.maximum(total[_TRIPLES:].sum(axis=0), 1) > 0.001
    written[~written.any(axis=1)] = True  # nothing is known of this script
    return LanguageModel(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), written)


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word that makes the scores' sum, less ``penalty`` for each switch, largest.

    scores: words x languages, both at least one. Ties go to the earlier language.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, best : best + 1]]), axis=0)
    if (gain - np.minimum.accumulate(gain)).max() <= penalty / 2:
        return np.full(len(scores), best)  # no stretch of words can pay for the switches around it
    total, came = [0.0] * scores.shape[1], []
    for word in scores.tolist():
        top = max(total)
        source = total.index(top)
        came.append([k if x >= top - penalty else source for k, x in enumerate(total)])
        total = [max(x, top - penalty) + s for x, s in zip(total, word)]
    path = [total.index(max(total))]
    for step in reversed(came):
        path.append(step[path[-1]])
    return np.array(path[-2::-1])


def identify(text: str | None, model: LanguageModel, penalty: float) -> tuple[str, float, list[dict]]:
    """The language with most letters, its share of them, and the spans (lang, start, end) in code points."""
    place, triple, script, first = _words(text or "")
    if not len(place) or not model.languages:
        return UNKNOWN, 0.0, []
    scores = np.add.reduceat(model.scores[triple], first, axis=0, dtype=np.float64)
    scores -= _NOT_WRITTEN_SO * ~model.written[script[first]]
    path = best_path(scores, penalty)
    size = np.diff(np.r_[first, len(place)])
    share = np.bincount(path, weights=size, minlength=len(model.languages)) / len(place)
    starts = np.flatnonzero(np.diff(path, prepend=-1))
    ends = np.r_[first[starts[1:]], len(place)] - 1
    spans = [
        {"lang": model.languages[path[a]], "start": int(place[first[a]]), "end": int(place[b]) + 1}
        for a, b in zip(starts, ends)
    ]
    return model.languages[share.argmax()], float(share.max()), spans


def _identified(batches: Iterator[pa.RecordBatch], model: LanguageModel, penalty: float) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = [identify(x, model, penalty) for x in batch.column("text").to_pylist()]
        lang, score, parts = zip(*found) if found else ((), (), ())
        added = [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(parts, spans)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "lang_pred", "score", "spans"])


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 30.0) -> DataFrame:
    """``docs`` with the language of every text, from the text alone.

    Adds lang_pred (a learned language, or ``und`` if the text is null or has no
    letter), score (the share of letters in that language, 0 for ``und``) and spans, the
    stretches of text in one language with their start and end in code points. Columns of these
    names in ``docs`` are replaced. ``penalty`` is the log-probability that a switch costs.
    """
    rows = docs.drop("lang_pred", "score", "spans")
    kinds = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema)
    found = "lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>"
    return rows.mapInArrow(partial(_identified, model=model, penalty=penalty), f"{kinds}, {found}")
