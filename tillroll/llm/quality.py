"""Quality scores from a small neural network over averaged word vectors.

Each token has a fixed sparse random vector. Random indexing gives a token the
sum of its neighbours' random vectors, so tokens used alike get like vectors. A text is the
mean of its tokens' vectors, and a network with one hidden layer turns that
into a probability, calibrated by a temperature on rows it wasn't trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.samples import sample_by_class

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_TOKENS = 1 << 14
_AGAIN = 0  # stands for a token that repeats the one before it
_WIDTH = 64
_PARTS = 16
_AT_ONCE = 1 << 16


@dataclass
class QualityModel:
    vectors: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of pooled vectors."""
        return 1 / (1 + np.exp(-np.clip(self._logit(pooled) / self.temperature, -40, 40)))

    def _logit(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias) @ self.out + self.out_bias


def token_ids(text: str) -> np.ndarray:
    """Hashed words and runs of marks in lower case; a token said again at once gets one id of its own."""
    ids = np.array([crc32(x.encode("utf-8", "replace")) for x in _TOKEN.findall(text.lower())], dtype=np.int64) % (_TOKENS - 1) + 1
    ids[1:][ids[1:] == ids[:-1]] = _AGAIN
    return ids


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two entries of each token's random vector."""
    draw = np.random.default_rng(42)
    return draw.integers(0, _WIDTH, (_TOKENS, 2)), draw.choice([-1.0, 1.0], (_TOKENS, 2))


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of neighbours' random vectors over this task's texts, in parts of equal size."""
    place, sign = _random_vectors()
    total = np.zeros((_TOKENS, _WIDTH), dtype=np.float32)
    for batch in batches:
        for text in batch.column("text").to_pylist():
            ids = token_ids(text or "")
            for apart in (1, 2):
                a, b = ids[:-apart], ids[apart:]
                for k in (0, 1):
                    np.add.at(total, (a, place[b, k]), sign[b, k])
                    np.add.at(total, (b, place[a, k]), sign[a, k])
    parts = [x.tobytes() for x in np.split(total, _PARTS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS)), pa.array(parts, pa.binary())], ["part", "total"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of this task."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, total in zip(batch.column("part").to_pylist(), batch.column("total")):
            values = np.frombuffer(total.as_py(), dtype=np.float32)
            sums[part] = sums[part] + values if part in sums else values
    yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "total"])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector of length 1 for each token number, from its neighbours in all texts.

    Every task sends sums of one fixed size. They are added up in two steps, so neither a
    single task nor the driver gets more of them as the corpus grows.
    """
    kinds = "part long, total binary"
    sums = docs.select(F.col("text").cast("string")).mapInArrow(_contexts, kinds)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = sums.repartition(tasks).mapInArrow(_added, kinds).repartition(_PARTS, "part").mapInArrow(_added, kinds)
    vectors = np.zeros((_PARTS, _TOKENS * _WIDTH // _PARTS), dtype=np.float32)
    for part, total in sums.collect():
        vectors[part] = np.frombuffer(total, dtype=np.float32)
    vectors = vectors.reshape(_TOKENS, _WIDTH)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean vector of a text's tokens; zero if it has none."""
    ids = token_ids(text or "")
    total = sum((vectors[ids[k : k + _AT_ONCE]].sum(axis=0) for k in range(0, len(ids), _AT_ONCE)), np.zeros(vectors.shape[1]))
    return total / max(1, len(ids))


def _pooled(batches: Iterator[pa.RecordBatch], vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [pool(x, vectors).tolist() for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "pooled"])


def _train(x: np.ndarray, y: np.ndarray, vectors: np.ndarray, hidden: int = 32, rounds: int = 60) -> QualityModel:
    """Fit the network with Adam on nine tenths of the rows and its temperature on the rest."""
    draw = np.random.default_rng(42)
    order = draw.permutation(len(y))
    kept, rest = order[len(y) // 10 :], order[: len(y) // 10]
    params = [draw.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], hidden)), np.zeros(hidden), draw.normal(0, 0.1, hidden), np.zeros(1)]
    moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in params], 0
    for _ in range(rounds):
        for rows in np.array_split(draw.permutation(kept), max(1, len(kept) // 256)):
            inner = np.tanh(x[rows] @ params[0] + params[1])
            wrong = (1 / (1 + np.exp(-np.clip(inner @ params[2] + params[3], -40, 40))) - y[rows]) / max(1, len(rows))
            back = np.outer(wrong, params[2]) * (1 - inner**2)
            slopes = [x[rows].T @ back + 1e-5 * params[0], back.sum(axis=0), inner.T @ wrong, np.array([wrong.sum()])]
            step += 1
            for k, (slope, (mean, square)) in enumerate(zip(slopes, moments)):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                params[k] -= 0.005 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(vectors, params[0], params[1], params[2], float(params[3][0]), 1.0)
    if len(rest):
        logit = model._logit(x[rest])
        loss = lambda t: np.logaddexp(0, np.where(y[rest] > 0, -logit, logit) / t).mean()
        model.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, most: int = 20_000) -> QualityModel:
    """Learn from (doc_id, text) and (doc_id, label), label 0 or 1; rows without a label are left out.

    vectors: from :func:`word_vectors`. Of more than ``most`` rows about that many are used, as many of each
    label as there are to have, and the scores are put right for it. Without rows every score is 0.5.
    """
    known = labels.where("label is not null").select("doc_id", F.col("label").cast("double").alias("label"))
    chosen, counts = sample_by_class(known, "label", most)
    # at most ``most`` ids and labels, so texts stay where they are
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
    table = rows.mapInArrow(partial(_pooled, vectors=vectors), "label double, pooled array<double>").toArrow()
    x = np.array(table.column("pooled").to_pylist(), dtype=np.float64).reshape(-1, _WIDTH)
    y = table.column("label").to_numpy()
    # standardised for training; the scaling then becomes part of the first layer
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (0.0, np.ones(_WIDTH))
    if not len(x):
        return QualityModel(vectors, np.zeros((_WIDTH, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0)
    model = _train((x - mean) / spread, y, vectors)
    model.hidden = model.hidden / spread[:, None]
    model.hidden_bias = model.hidden_bias - mean @ model.hidden
    taken = {label: float((y == label).sum()) for label in counts}
    if len(counts) == 2 and all(taken.values()):
        odds = counts[1.0] / counts[0.0] * taken[0.0] / taken[1.0]
        model.out_bias += model.temperature * np.log(odds)
    return model


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pooled = np.array([pool(x, model.vectors) for x in batch.column("text").to_pylist()]).reshape(-1, _WIDTH)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(pooled), pa.float64())], ["doc_id", "score"])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for every row: the probability that its whole text has label 1.

    Null, blank and empty texts all get the score of a text without tokens. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(partial(_scores, model=model), "doc_id long, score double")
