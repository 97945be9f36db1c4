"""Text quality by a factorisation machine over hashed words and structure statistics.

The score of a feature vector x is w0 + w.x plus all pairwise interactions <v_i, v_j> x_i x_j.  With
low-rank factors these need no loop over pairs: half the sum over factors of (sum v x)^2 - sum (v x)^2.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BUCKETS = 1 << 14
FACTORS = 8
STEPS = 60
# Labelled documents that the model is fitted on; the driver holds their features only.
TRAINING_ROWS = 2000
REMEMBERED = 500_000

_SYMBOLS = re.compile(r"[#*$%&|<>]+")
_CAPITALS = re.compile(r"[A-ZÀ-ÖØ-Þ]+")
STATISTICS = 8


def statistics(text: str, words: list[str], distinct: int) -> list[float]:
    """Structure of a text, each value between 0 and about 1."""
    n, lines = max(1, len(words)), text.split("\n")
    size = max(1, len(text))
    return [
        1.0,
        min(1.0, sum(map(len, _SYMBOLS.findall(text))) / n),
        min(1.0, 4 * sum(map(len, _CAPITALS.findall(text))) / size),
        1 - distinct / n if n > 30 else 0.0,
        min(1.0, size / n / 20),
        1 - len(set(lines)) / len(lines),
        min(1.0, (text.count("!") + text.count("?")) / n),
        min(1.0, math.log1p(n) / 12),
    ]


class Features:
    """Sparse feature vectors: (indices, values) of a text, null counting as empty."""

    def __init__(self) -> None:
        self._buckets: dict[str, int] = {}

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        text = text or ""
        words = text.split()
        distinct, known = set(words), self._buckets
        if len(known) > REMEMBERED:
            known.clear()
        for w in distinct:
            if w not in known:
                known[w] = STATISTICS + zlib.crc32(w.encode()) % WORD_BUCKETS
        hashed = np.unique(np.fromiter(map(known.__getitem__, distinct), np.int32, len(distinct)))
        values = np.full(len(hashed), 1 / math.sqrt(max(1, len(hashed))))
        return (np.concatenate([np.arange(STATISTICS, dtype=np.int32), hashed]),
                np.concatenate([statistics(text, words, len(distinct)), values]))


class Machine:
    """A factorisation machine for a probability."""

    def __init__(self, seed: int = 7):
        size = STATISTICS + WORD_BUCKETS
        self.weights = np.zeros(size)
        self.factors = np.random.RandomState(seed).normal(0, 0.05, (size, FACTORS))

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        vx = self.factors[index] * value[:, None]
        z = self.weights[index] @ value + 0.5 * float((vx.sum(axis=0) ** 2 - (vx**2).sum(axis=0)).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = STEPS,
            rate: float = 0.05, decay: float = 1e-4) -> Machine:
        """Minimises the logistic loss over all rows by Adam."""
        starts = np.cumsum([0, *[len(i) for i, _ in rows]])[:-1]
        index, x = np.concatenate([i for i, _ in rows]), np.concatenate([v for _, v in rows])
        row = np.repeat(np.arange(len(rows)), [len(i) for i, _ in rows])
        size = len(self.weights)
        moments = [np.zeros((size, FACTORS + 1)) for _ in range(2)]
        for step in range(1, steps + 1):
            vx = self.factors[index] * x[:, None]
            sums = np.add.reduceat(vx, starts)
            z = np.add.reduceat(self.weights[index] * x, starts) + 0.5 * (
                sums**2 - np.add.reduceat(vx**2, starts)).sum(axis=1)
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(rows)
            slope = (error[row] * x)[:, None] * np.concatenate([np.ones((len(x), 1)), sums[row] - vx], axis=1)
            gradient = np.stack([np.bincount(index, slope[:, k], size) for k in range(FACTORS + 1)], axis=1)
            gradient += decay * np.concatenate([self.weights[:, None], self.factors], axis=1)
            moments[0] = 0.9 * moments[0] + 0.1 * gradient
            moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
            move = rate * moments[0] / (1 - 0.9**step) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
            self.weights -= move[:, 0]
            self.factors -= move[:, 1:]
        return self


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                label: str = "quality", rows: int = TRAINING_ROWS) -> Machine:
    """Fits a machine on at most ``rows`` labelled documents, chosen by the hash of their key.

    Null labels and texts without a label are left out.  Without any label every score is 0.5."""
    chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    # At most ``rows`` keys and labels: 16 bytes each.
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")

    def extract(batches):
        features = Features()
        for batch in batches:
            found = [features(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in found], pa.list_(pa.int32())), pa.array([v for _, v in found], pa.list_(pa.float64())),
                batch.column(1)], ["i", "v", "label"])

    table = texts.select("text", "label").mapInArrow(extract, "i array<int>, v array<double>, label double").toArrow()
    machine = Machine()
    if table.num_rows:
        pairs = [(np.array(i, dtype=np.int32), np.array(v)) for i, v in zip(table["i"].to_pylist(), table["v"].to_pylist())]
        machine.fit(pairs, np.array(table["label"].to_pylist()))
    return machine


def score_quality(docs: DataFrame, machine: Machine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, score): the probability of good quality of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((machine.weights, machine.factors))

    def run(batches):
        fitted, features = Machine(), Features()
        fitted.weights, fitted.factors = shared.value
        for batch in batches:
            scores = [fitted.score(*features(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, score double").withColumnRenamed("key", key)
