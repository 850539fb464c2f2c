"""Labelled rows for fitting, kept apart from held-out ones, and a small logistic model."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The row's fold, from the CRC-32 of its id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(
    documents: DataFrame, labels: DataFrame, target: str, train: Column, limit: int, total_chars: int
) -> list[tuple[str, int]]:
    """Whole texts with their 0/1 label, at most ``limit`` of them, the same ones in every run.

    ``train`` selects the label rows that may be learned from.  Texts of any
    length are learned from; only if the chosen ones have more than
    ``total_chars`` together, the longest of them are left out.
    """
    chosen = (
        labels.filter(train & F.col(target).isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(target).cast("int").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(limit)
    )
    # The chosen ids number `limit` at most.
    texts = documents.select("doc_id", "text").filter(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
    sizes = sorted(r[0] for r in texts.select(F.length("text")).collect())
    # Equal sizes stay or go together: the last running total of a size counts.
    totals = dict(zip(sizes, accumulate(sizes)))
    longest = max((size for size, total in totals.items() if total <= total_chars), default=-1)
    rows = texts.filter(F.length("text") <= longest).select("doc_id", "text", "_label").collect()
    # Copies of a text would pass for independent evidence.
    return list(dict.fromkeys((r.text, r._label) for r in sorted(rows, key=lambda r: (r.doc_id, r.text, r._label))))


class Logistic:
    """Logistic regression with a small ridge penalty; without both labels it returns their share."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> None:
        y = np.asarray(labels, dtype=float)
        x = np.asarray(features, dtype=float)
        x = x[:, None] if x.ndim == 1 else x
        self.centre, self.scale = np.zeros(x.shape[1]), np.ones(x.shape[1])
        self.weights = np.zeros(x.shape[1] + 1)
        if not 0 < y.sum() < len(y):
            self.weights[0] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
            return
        self.centre, spread = x.mean(axis=0), x.std(axis=0)
        self.scale = np.where(spread > 0, spread, 1.0)
        z = np.column_stack([np.ones(len(y)), (x - self.centre) / self.scale])
        penalty = ridge * len(y) * np.diag([0.0] + [1.0] * x.shape[1]) / 100
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ self.weights)
            self.weights += np.clip(step, -3, 3)
            if np.abs(step).max() < 1e-6:
                break

    def score(self, features: np.ndarray) -> np.ndarray:
        x = (np.asarray(features, dtype=float).reshape(-1, len(self.centre)) - self.centre) / self.scale
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))
