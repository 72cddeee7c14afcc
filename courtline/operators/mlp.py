"""A one-hidden-layer regressor trained by a fixed number of Spark tasks.

Model: Linear(d, hidden) -> ReLU -> Linear(hidden, 1), mean squared error,
Adam (Kingma and Ba, 2015). Rows are dealt once, in a seeded order, to the
workers and to the turns of an epoch, and kept on the executors' disks in blocks
of `BLOCK` rows. In each turn every worker takes its rows of that turn, each block
in a new order; then weights and Adam moments are averaged (local SGD, Stich,
2019), which is at the end of the epoch and at most `EXCHANGES` times within it.
The number of workers is a parameter; it does not follow the number of files, nor
that of the rows, except that a small table has fewer, so that each takes
`LEAST_STEPS` an epoch. Workers hold a few blocks at a time, and only parameter
vectors travel between them and the driver.

A turn is a Spark job of one task per worker, so no worker waits inside a task
for the others. When an executor is lost, Spark deals its rows again and repeats
its tasks from the weights before the turn.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Task code of this module travels by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BETA1, BETA2, EPS = 0.9, 0.999, 1e-8
WORKERS = 4
SYNC_EVERY = 1000
EXCHANGES = 4
LEAST_STEPS = 30
BLOCK = 1 << 16


@dataclass
class MLPState:
    """Flat parameters [W1 (d*h), b1 (h), W2 (h), b2 (1)] with Adam moments and step count."""

    d: int
    h: int
    w: np.ndarray
    m: np.ndarray = field(default=None)
    v: np.ndarray = field(default=None)
    step: int = 0

    def __post_init__(self):
        if self.m is None:
            self.m = np.zeros_like(self.w)
        if self.v is None:
            self.v = np.zeros_like(self.w)

    @classmethod
    def init(cls, d: int, h: int, seed: int) -> MLPState:
        """Uniform(-1/sqrt(fan_in), 1/sqrt(fan_in)) for weights and biases of both layers."""
        rng = np.random.default_rng(seed)
        a1, a2 = 1.0 / np.sqrt(d), 1.0 / np.sqrt(h)
        w = np.concatenate([rng.uniform(-a1, a1, d * h), rng.uniform(-a1, a1, h),
                            rng.uniform(-a2, a2, h), rng.uniform(-a2, a2, 1)])
        return cls(d, h, w)

    def unpack(self, w: np.ndarray | None = None):
        w = self.w if w is None else w
        d, h = self.d, self.h
        w1 = w[: d * h].reshape(d, h)
        b1 = w[d * h: d * h + h]
        w2 = w[d * h + h: d * h + 2 * h]
        b2 = w[d * h + 2 * h]
        return w1, b1, w2, b2


def predict(state: MLPState, x: np.ndarray) -> np.ndarray:
    w1, b1, w2, b2 = state.unpack()
    return np.maximum(x @ w1 + b1, 0.0) @ w2 + b2


def _grad(state: MLPState, w: np.ndarray, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    w1, b1, w2, b2 = state.unpack(w)
    a = x @ w1
    a += b1
    active = (a > 0).astype(w.dtype)
    a *= active
    err = a @ w2
    err += b2 - y
    g_out = err * (2.0 / len(y))
    g = np.empty_like(w)
    g_w1, g_b1, g_w2, _ = state.unpack(g)
    np.dot(g_out, a, out=g_w2)
    g[-1] = g_out.sum()
    np.dot((x * g_out[:, None]).T, active, out=g_w1)
    g_w1 *= w2
    np.dot(g_out, active, out=g_b1)
    g_b1 *= w2
    return float(err @ err) / len(y), g


def adam_step(state: MLPState, x: np.ndarray, y: np.ndarray, lr: float) -> float:
    """Update the state in place by one mini-batch; returns its loss before the update."""
    loss, g = _grad(state, state.w, x, y)
    state.step += 1
    state.m *= BETA1
    state.m += (1 - BETA1) * g
    state.v *= BETA2
    g *= g
    g *= 1 - BETA2
    state.v += g
    scale = np.sqrt(state.v, out=g)
    scale *= 1 / math.sqrt(1 - BETA2 ** state.step)
    scale += EPS
    np.divide(state.m, scale, out=scale)
    scale *= lr / (1 - BETA1 ** state.step)
    state.w -= scale
    return loss


def _blocks(batches: Iterable[pa.RecordBatch], d: int) -> Iterator[pa.RecordBatch]:
    """The rows as float blocks of `BLOCK` rows each, the target after the features."""
    held, count = [], 0
    for batch in batches:
        rows = np.empty((len(batch), d + 1), np.float32)
        rows[:, :d] = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), d)
        rows[:, d] = batch.column("target").to_numpy(zero_copy_only=False)
        held.append(rows)
        count += len(rows)
        if count >= BLOCK:
            rows = np.concatenate(held)
            whole = count - count % BLOCK
            for start in range(0, whole, BLOCK):
                yield pa.RecordBatch.from_pydict({"block": [rows[start: start + BLOCK].tobytes()]})
            held, count = [rows[whole:]], count - whole
    if count:
        yield pa.RecordBatch.from_pydict({"block": [np.concatenate(held).tobytes()]})


def mini_batches(batches: Iterable[pa.RecordBatch], d: int, size: int,
                 rng: np.random.Generator | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(features, target) arrays of `size` rows each, across blocks; the last one may be shorter. `rng` reorders the rows of a block."""
    rest = np.empty((0, d + 1), np.float32)
    for batch in batches:
        for block in batch.column("block"):
            rows = np.frombuffer(block.as_buffer(), np.float32).reshape(-1, d + 1)
            rows = np.concatenate([rest, rows if rng is None else rows[rng.permutation(len(rows))]])
            x, y = np.ascontiguousarray(rows[:, :d]), rows[:, d].copy()
            whole = len(rows) - len(rows) % size
            for start in range(0, whole, size):
                yield x[start: start + size], y[start: start + size]
            rest = rows[whole:]
    if len(rest):
        yield rest[:, :d], rest[:, d]


def single(state: MLPState) -> MLPState:
    """A copy in single precision, in which workers compute."""
    return MLPState(state.d, state.h, *(a.astype(np.float32) for a in (state.w, state.m, state.v)), state.step)


def pack(state: MLPState, steps: int) -> np.ndarray:
    return np.concatenate([[steps, state.step], state.w, state.m, state.v])


def average(state: MLPState, packed: list[np.ndarray]) -> MLPState:
    """The mean of packed states, weighted by their steps since the last one; `state` itself if none took any."""
    everyone = np.stack(packed)
    weights = everyone[:, 0]
    if not weights.any():
        return state
    w, m, v = np.split(np.average(everyone[:, 2:], axis=0, weights=weights), 3)
    return MLPState(state.d, state.h, w, m, v, int(everyone[:, 1].max()))


def _dealt(table: DataFrame, d: int, seed: int, parts: int) -> RDD[bytes]:
    """The rows in `parts` partitions of blocks, in a seeded order that does not depend on the files."""
    rows = table.select(F.col("features").cast("array<float>").alias("features"), F.col("target").cast("float").alias("target"), "key",
                        F.xxhash64("key", F.lit(seed), F.lit(0)).alias("_order"))
    return rows.repartition(parts, "key").sortWithinPartitions("_order", "key").select("features", "target") \
        .mapInArrow(lambda batches: _blocks(batches, d), "block binary").rdd.map(lambda row: bytes(row.block))


def _turn(blocks: RDD[bytes], parts: range, state: MLPState, lr: float, batch: int, seed: int, epoch: int) -> list[tuple[float, int, np.ndarray]]:
    """For each of `parts`: the sum of its losses, its mini-batches and the packed state after them."""
    def run(part: int, held: Iterator[bytes]) -> Iterator[tuple[float, int, np.ndarray]]:
        rng = np.random.default_rng([seed, epoch, part]) if epoch else None
        own, loss, steps = single(state), 0.0, 0
        for x, y in mini_batches((pa.RecordBatch.from_pydict({"block": [b]}) for b in held), state.d, batch, rng):
            loss += adam_step(own, x, y, lr)
            steps += 1
        yield loss, steps, pack(own, steps)

    return blocks.context.runJob(blocks.mapPartitionsWithIndex(run), list, list(parts))


def schedule(n: int, workers: int, batch: int, sync_every: int) -> tuple[int, int, int]:
    """Workers for `n` rows, mini-batches between two exchanges, and exchanges within an epoch (`EXCHANGES` at most)."""
    workers = max(1, min(workers, n // (batch * LEAST_STEPS)))
    sync_every = max(sync_every, -(-n // (workers * batch * (EXCHANGES + 1))))
    return workers, sync_every, min(EXCHANGES, n // (workers * batch * sync_every)) if workers > 1 else 0


def train(spark: SparkSession, table_path: str, d: int, hidden: int = 64, epochs: int = 10, batch: int = 64,
          lr: float = 1e-3, seed: int = 42, workers: int = WORKERS,
          sync_every: int = SYNC_EVERY) -> tuple[MLPState, list[float]]:
    """Train on a persisted table with columns features array<double>, target double, key bigint.

    Workers average every `sync_every` mini-batches, or less often where that
    would be more than `EXCHANGES` times an epoch. Returns the model and the
    per-epoch loss (mean of all mini-batch losses of the epoch). A table without
    rows leaves the first weights and no losses.
    """
    return train_rows(spark.read.parquet(table_path), d, hidden, epochs, batch, lr, seed, workers, sync_every)


def train_rows(table: DataFrame, d: int, hidden: int = 64, epochs: int = 10, batch: int = 64, lr: float = 1e-3, seed: int = 42,
               workers: int = WORKERS, sync_every: int = SYNC_EVERY) -> tuple[MLPState, list[float]]:
    """`train` on the rows of a DataFrame, which is read twice: to count the rows and to deal them."""
    state, losses, n = MLPState.init(d, hidden, seed), [], table.count()
    if not n:
        return state, losses
    workers, _, exchanges = schedule(n, workers, batch, sync_every)
    blocks = _dealt(table, d, seed, workers * (exchanges + 1)).persist(StorageLevel.DISK_ONLY)
    try:
        for epoch in range(epochs):
            done = []
            for turn in range(exchanges + 1):
                results = _turn(blocks, range(turn * workers, (turn + 1) * workers), state, lr, batch, seed, epoch)
                state = average(state, [packed for _, _, packed in results])
                done += results
            losses.append(sum(loss for loss, _, _ in done) / sum(steps for _, steps, _ in done))
    finally:
        blocks.unpersist()
    return state, losses


def predict_column(state: MLPState):
    """A vectorized UDF scoring an array<double> features column with the given model."""
    @F.pandas_udf(T.DoubleType())
    def score(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype="float64")
        x = np.stack(features.to_numpy()).astype(np.float64)
        return pd.Series(predict(state, x))

    return score


def state_to_rows(state: MLPState) -> list[tuple[str, int, float]]:
    """Parameters as (kind, idx, value) rows for saving; kind 'shape' carries d and hidden."""
    rows = [("shape", 0, float(state.d)), ("shape", 1, float(state.h)), ("step", 0, float(state.step))]
    for kind, arr in (("w", state.w), ("m", state.m), ("v", state.v)):
        rows.extend((kind, i, float(x)) for i, x in enumerate(arr))
    return rows


def state_from_rows(rows) -> MLPState:
    got: dict[str, dict[int, float]] = {}
    for kind, idx, value in rows:
        got.setdefault(kind, {})[idx] = value
    d, h = int(got["shape"][0]), int(got["shape"][1])
    vec = {k: np.array([got[k][i] for i in range(len(got[k]))]) for k in ("w", "m", "v")}
    return MLPState(d, h, vec["w"], vec["m"], vec["v"], int(got["step"][0]))
