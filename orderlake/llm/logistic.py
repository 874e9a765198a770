"""A small logistic regression for bounded training samples, and the split that keeps a test set apart."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels no model may see."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sample_labels(labels: DataFrame, label_col: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """At most ``rows`` labelled ids (doc_id, label) outside the held-out third, the same ones each time."""
    known = labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    return (
        known.groupBy("doc_id").agg(F.max(F.col(label_col).cast("double")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


class Logistic:
    """Ridge-penalised logistic regression on standardised features; targets may be probabilities."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 30):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        z = self._prepared(x)
        penalty = np.full(z.shape[1], ridge)
        penalty[-1] = 1e-3
        self.weights = np.zeros(z.shape[1])
        for _ in range(rounds):
            p = sigmoid(z @ self.weights)
            hessian = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(penalty)
            step = np.linalg.solve(hessian, z.T @ (y - p) - penalty * self.weights)
            self.weights += step * min(1.0, 4.0 / (np.abs(step).max() + 1e-12))

    def _prepared(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((x - self.mean) / self.scale, -30, 30), np.ones(len(x))])

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self._prepared(x) @ self.weights)
