"""Quality classifier: a factorisation machine over words, structure and size of a text.

Features of a text: its hashed words (weighted by the square root of their
count, scaled to length one), statistics of its structure, and its size as
metadata. The machine adds to a linear model an interaction of every pair of
features through vectors of `RANK` numbers. By the identity

    sum over pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2

a text is scored in time linear in its features.

The model is fitted on at most `MAX_TRAINING_ROWS` labelled texts and applied
to every text. Null and empty texts have the structure features alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.text import fold, label_share, labelled_sample, read_documents, read_labels, slices, text_bytes, word_hashes

MAX_TRAINING_ROWS = 6000
HASH_BITS = 16
RANK = 8
THRESHOLD = 0.7
_SYMBOLS = (b"#*$%&|<>", b"!", b".,;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
STATISTICS = len(_SYMBOLS) + 6


def _features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words with their weights, and the statistics."""
    words = text.lower().split()
    size, count = len(text), len(words)
    slots, times = np.unique((word_hashes(words) >> np.uint64(64 - HASH_BITS)).astype(np.int64), return_counts=True)
    weights = np.sqrt(times)
    lines = text.split(b"\n")
    shares = [1 - len(text.translate(None, s)) / size if size else 0.0 for s in _SYMBOLS]
    statistics = [
        *(10 * min(s, 0.3) for s in shares), len(slots) / max(1, count), len(set(lines)) / len(lines),
        (size - count) / max(1, count) / 10, np.log1p(count) / 10, np.log1p(size) / 10, 1.0 * (count < 10),
    ]
    return slots, (weights / max(1.0, np.sqrt((weights**2).sum()))).astype(np.float32), np.array(statistics, np.float32)


class FactorisationMachine:
    """Binary classifier with pairwise interactions of low rank, fitted by Adagrad."""

    def __init__(self, features: int, rank: int = RANK, seed: int = 0):
        self.bias = np.zeros(1, np.float32)
        self.linear = np.zeros(features, np.float32)
        self.vectors = np.random.default_rng(seed).normal(0, 0.05, (features, rank)).astype(np.float32)

    def _parts(self, slots: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        own = self.vectors[slots] * values[:, None]
        total = own.sum(axis=0)
        return float(self.bias[0] + self.linear[slots] @ values + (total @ total - (own * own).sum()) / 2), own, total

    def probability(self, slots: np.ndarray, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self._parts(slots, values)[0], -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6, rate: float = 0.1, decay: float = 1e-5) -> None:
        order = np.random.default_rng(1)
        sums = [np.full_like(p, 1e-3) for p in (self.bias, self.linear, self.vectors)]
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                slots, values = rows[i]
                score, own, total = self._parts(slots, values)
                error = np.float32(1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[i])
                steps = (
                    (self.bias, sums[0], slice(None), error),
                    (self.linear, sums[1], slots, error * values + decay * self.linear[slots]),
                    (self.vectors, sums[2], slots, error * (values[:, None] * total - own * values[:, None]) + decay * self.vectors[slots]),
                )
                for weights, seen, at, gradient in steps:
                    seen[at] += gradient * gradient
                    weights[at] -= rate * gradient / np.sqrt(seen[at])


def _row(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    slots, weights, statistics = _features(text)
    return np.concatenate([slots, (1 << HASH_BITS) + np.arange(STATISTICS)]), np.concatenate([weights, statistics])


def fit_quality_model(docs: DataFrame, labels: DataFrame, training: Column, max_rows: int = MAX_TRAINING_ROWS) -> FactorisationMachine:
    """Fit on labelled documents that meet `training`, a condition on `doc_id`. Without labels all texts score 0.5.

    The sample can have another share of good texts than all labelled documents;
    the bias is corrected for it, so a score means the same for any number of them.
    """
    texts, marks = labelled_sample(docs, labels, "quality", training, max_rows)
    model = FactorisationMachine((1 << HASH_BITS) + STATISTICS)
    if len(texts):
        model.fit([_row(t.encode()) for t in texts], marks)
        if 0 < (drawn := float(marks.mean())) < 1:
            share = label_share(labels, "quality", training)
            model.bias += np.float32(np.log(share / (1 - share)) - np.log(drawn / (1 - drawn)))
    else:
        model.vectors[:] = 0
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """`doc_id, score` for every document: the probability of good quality."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [shared.value.probability(*_row(t)) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good_documents(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least `threshold`, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array([shared.value.probability(*_row(t)) >= threshold for t in text_bytes(batch)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    docs, held_out = read_documents(spark, base_dir), fold("doc_id", 4) == 2
    model = fit_quality_model(docs, read_labels(spark, base_dir), ~held_out)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
