"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is there and holds finite numbers only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix(column) -> np.ndarray:
    """An Arrow list column as rows of doubles; shorter vectors are filled up with zeros."""
    if hasattr(column, "combine_chunks"):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(column), int(sizes.max(initial=0))))
    within = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows[np.repeat(np.arange(len(column)), sizes), within] = flat
    return rows


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return np.pad(a, ((0, 0), (0, width - a.shape[1]))), np.pad(b, ((0, 0), (0, width - b.shape[1])))


def sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """At most ``limit`` rows, the same ones in every run."""
    return df.orderBy(F.xxhash64(key), key).limit(limit)
