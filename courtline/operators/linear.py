"""Linear and logistic regression from sums over all rows.

Each task reduces its rows to one small matrix of sums, and Spark adds these
up. Only the sums reach the driver, so their size depends on the number of
features and never on that of the rows. The table must have been written, as
logistic regression reads it in every step.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Task code of this module travels by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class LinearModel:
    """Weights for standardized features; a missing feature counts as its mean."""

    features: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self) -> Column:
        """The linear score as a column expression."""
        total = F.lit(float(self.intercept))
        for name, mean, scale, weight in zip(self.features, self.mean, self.scale, self.weights):
            total = total + F.coalesce((F.col(name) - float(mean)) / float(scale), F.lit(0.0)) * float(weight)
        return total

    def parameters(self) -> list[tuple[str, float, float, float]]:
        """Rows of (feature, mean, scale, weight) for saving; the intercept has an empty name."""
        return [("", 0.0, 1.0, float(self.intercept)), *zip(self.features, self.mean.tolist(), self.scale.tolist(), self.weights.tolist())]

    @classmethod
    def from_parameters(cls, rows: list[tuple[str, float, float, float]]) -> LinearModel:
        named = [r for r in rows if r[0]]
        names, mean, scale, weights = zip(*named) if named else ((), (), (), ())
        return cls(list(names), np.array(mean), np.array(scale), np.array(weights), next(r[3] for r in rows if not r[0]))


def _sums(table: DataFrame, columns: list[str], kernel: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of what `kernel` makes of them: `size` numbers from an array of rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size)
        for batch in batches:
            total += kernel(batch.to_numpy(np.float64))
        yield pd.DataFrame({"at": np.arange(size), "value": total})

    parts = table.select(*[F.col(c).cast("double") for c in columns]).mapInPandas(run, "at int, value double")
    out = np.zeros(size)
    for row in parts.groupBy("at").agg(F.sum("value").alias("value")).collect():
        out[row["at"]] = row["value"]
    return out


def _scaler(table: DataFrame, features: list[str]) -> tuple[np.ndarray, np.ndarray]:
    row = table.agg(*[a for i, c in enumerate(features) for a in (F.avg(c).alias(f"m{i}"), F.stddev_pop(c).alias(f"s{i}"))]).first()
    pick = lambda kind, default: np.array([row[f"{kind}{i}"] or default for i in range(len(features))], float)
    return pick("m", 0.0), pick("s", 1.0)


def _standard(rows: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Standardized features, missing ones 0, with a last column of ones."""
    return np.column_stack([np.nan_to_num((rows - mean) / scale), np.ones(len(rows))])


def fit_ridge(table: DataFrame, features: list[str], target: str, penalty: float = 1.0) -> LinearModel:
    """Least squares with `penalty` times the squared weights of the standardized features, from one pass over the products of all columns."""
    (mean, scale), d = _scaler(table, features), len(features) + 1

    def products(rows: np.ndarray) -> np.ndarray:
        x = np.column_stack([_standard(rows[:, :-1], mean, scale), rows[:, -1]])
        return (x.T @ x).ravel()

    both = _sums(table.where(F.col(target).isNotNull()), [*features, target], products, (d + 1) ** 2).reshape(d + 1, d + 1)
    matrix = both[:d, :d] + np.diag([penalty] * (d - 1) + [1e-9])
    *weights, intercept = np.linalg.solve(matrix, both[:d, d])
    return LinearModel(features, mean, scale, np.array(weights), intercept)


def fit_logistic(table: DataFrame, features: list[str], target: str, penalty: float = 1.0, max_steps: int = 30) -> LinearModel:
    """Logistic regression of a 0/1 target by Newton steps, with `penalty` times half the squared weights."""
    (mean, scale), d = _scaler(table, features), len(features) + 1
    ridge, weights = np.array([penalty] * (d - 1) + [1e-6]), np.zeros(d)
    for _ in range(max_steps):
        def slopes(rows: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            x = _standard(rows[:, :-1], mean, scale)
            p = 0.5 * np.tanh(0.5 * (x @ weights)) + 0.5
            return np.concatenate([x.T @ (p - rows[:, -1]), ((x * (p * (1 - p))[:, None]).T @ x).ravel()])

        sums = _sums(table, [*features, target], slopes, d + d * d)
        step = np.linalg.solve(sums[d:].reshape(d, d) + np.diag(ridge), sums[:d] + ridge * weights)
        weights = weights - step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-300))
        if np.abs(step).max() < 1e-8:
            break
    return LinearModel(features, mean, scale, weights[:-1], weights[-1])
