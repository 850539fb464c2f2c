"""Clusters of vectors around centroids, in whole numbers, with few distances computed.

Every vector keeps a lower bound on its distance to all centroids but its own.
While it is nearer to its own centroid than that bound, no other needs a look.
When centroids move, bounds must give way, but not by the full way that the
fastest centroid went: all vectors of a cluster lie in a sphere, and seen from
a moving centroid the sphere covers a known angle, so only the part of the move
that points towards the sphere counts.  Vectors that the bound cannot decide are
compared with all centroids exactly.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.llm.paths import stored
from seqframe.llm.vectors import usable
from seqframe.session import ensure_context_checkpoint
from seqframe.sources.tables import read_table

#: A move is judged in so many steps, each by the angle at its start.
STEPS = 8
#: Lineage is cut after so many rounds; until then a lost partition is computed again from the last cut.
ROUNDS_PER_CHECKPOINT = 10
STATE = "vec_id bigint, vector array<bigint>, cluster int, distance bigint, bound double, members bigint"


def largest_component(width: int) -> int:
    """The largest absolute value for which a squared distance of this width fits in 64 bits."""
    return math.isqrt((2**63 - 1) // (4 * max(1, width)))


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number vectors."""
    largest = max(np.abs(rows).max(initial=0), np.abs(centroids).max(initial=0))
    if 4 * int(largest) ** 2 * rows.shape[1] < 2**53:  # doubles hold every sum exactly
        a, b = rows.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    return np.stack([((rows - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def loosening(old: np.ndarray, new: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """By how much, at most, the centroids' moves bring any other centroid nearer to a vector of each cluster.

    ``radii`` are those of the clusters' spheres around the old centroids.  A
    value may be negative: all other centroids then move away.
    """
    old, new = old.astype(np.float64), new.astype(np.float64)
    moves = new - old
    lengths = np.sqrt((moves**2).sum(axis=1))
    nearer = np.zeros((len(old), len(old)))  # by cluster and moving centroid
    for step in range(STEPS):
        at = old + moves * (step / STEPS)
        towards = old[:, None, :] - at[None, :, :]
        gaps = np.sqrt((towards**2).sum(axis=2))
        scale = np.maximum(gaps * lengths, 1e-300)
        angle = np.arccos(np.clip((towards * moves).sum(axis=2) / scale, -1, 1))
        half = np.arcsin(np.clip(radii[:, None] / np.maximum(gaps, 1e-9), 0, 1))
        # From inside a sphere, every direction leads towards one of its vectors.
        share = np.where(gaps > radii[:, None], np.cos(np.maximum(angle - half, 0)), 1.0)
        nearer += share * lengths / STEPS
    np.fill_diagonal(nearer, -np.inf)
    worst = nearer.max(axis=1, initial=-np.inf)
    return np.where(np.isfinite(worst), worst + 1e-9 * (1 + np.abs(worst)), 0.0)


def assign(rows: np.ndarray, centroids: np.ndarray, clusters=None, bounds=None, loosened=None):
    """Nearest centroid of each row, its squared distance, the new bound, and how many rows met all centroids.

    Ties go to the smaller number.  Without ``clusters`` every row meets all centroids.
    """
    if clusters is None:
        clusters, bounds = np.zeros(len(rows), dtype=np.int64), np.full(len(rows), -1.0)
        distances = np.zeros(len(rows), dtype=np.int64)
    else:
        clusters, bounds = clusters.astype(np.int64), bounds - loosened[clusters]
        distances = ((rows - centroids[clusters]) ** 2).sum(axis=1)
        # No other centroid is nearer than the gap between it and the own one allows.
        gaps = np.sqrt(squared_distances(centroids, centroids).astype(np.float64))
        np.fill_diagonal(gaps, np.inf)
        bounds = np.maximum(bounds, gaps.min(axis=1)[clusters] * (1 - 1e-9) - np.sqrt(distances.astype(np.float64)))
    unsure = np.flatnonzero(np.sqrt(distances.astype(np.float64)) >= bounds * (1 - 1e-9) - 1e-6)
    if len(unsure):
        found = squared_distances(rows[unsure], centroids)
        best = found.argmin(axis=1)
        at = np.arange(len(unsure))
        clusters[unsure], distances[unsure] = best, found[at, best]
        if len(centroids) > 1:
            found[at, best] = np.iinfo(np.int64).max
            bounds[unsure] = np.sqrt(found.min(axis=1).astype(np.float64))
        else:
            bounds[unsure] = np.inf
    return clusters, distances, bounds, len(unsure)


def _round(state: DataFrame, centroids: np.ndarray, loosened: np.ndarray | None) -> DataFrame:
    """Assign all vectors once more.

    Each task adds one row for each of its clusters: the sum of the members,
    the largest distance and the number of members.
    """

    def run(batches):
        k, width = centroids.shape
        sums, members, largest = np.zeros((k, width), dtype=np.int64), np.zeros(k, dtype=np.int64), np.zeros(k, dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            rows = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            known = (None, None) if loosened is None else (batch["cluster"].to_numpy(), batch["bound"].to_numpy())
            clusters, distances, bounds, _ = assign(rows, centroids, *known, loosened)
            order = np.argsort(clusters, kind="stable")
            there, first = np.unique(clusters[order], return_index=True)
            sums[there] += np.add.reduceat(rows[order], first, axis=0)
            members += np.bincount(clusters, minlength=k)
            np.maximum.at(largest, clusters, distances)
            yield pa.RecordBatch.from_arrays([
                batch["vec_id"], batch["vector"], pa.array(clusters, pa.int32()), pa.array(distances), pa.array(bounds),
                pa.nulls(len(rows), pa.int64()),
            ], names=names)
        there = np.flatnonzero(members)
        listed = pa.ListArray.from_arrays(pa.array(np.arange(len(there) + 1, dtype=np.int32) * width), pa.array(sums[there].ravel()))
        yield pa.RecordBatch.from_arrays([
            pa.nulls(len(there), pa.int64()), listed, pa.array(there, pa.int32()), pa.array(largest[there]),
            pa.nulls(len(there), pa.float64()), pa.array(members[there]),
        ], names=names)

    names = ["vec_id", "vector", "cluster", "distance", "bound", "members"]
    return state.filter("members IS NULL").mapInArrow(run, STATE)


def cluster_vectors(vectors: DataFrame, first: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for every row of ``vectors``, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector``, whole numbers of one width and
    no larger than :func:`largest_component`.  Centroids start as the rows of
    ``first``.  In each round all vectors go to the nearest centroid (squared
    Euclidean distance, ties to the smaller number), then every centroid that
    has vectors becomes the floor of their mean.  At last vectors are assigned
    once more.  Repeated rows count as often as they occur; so do rows without
    an id.  An empty table or no centroid gives no rows.
    """
    ensure_context_checkpoint(vectors.sparkSession)
    centroids, loosened, old = first.astype(np.int64), None, []
    state = vectors.select(
        "vec_id", "vector", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"), F.lit(0.0).alias("bound"),
        F.lit(None).cast("bigint").alias("members"),
    )
    if not len(centroids):
        return state.limit(0).select("vec_id", "cluster", "distance"), centroids
    for done in range(rounds):
        state = _round(state, centroids, loosened)
        state = state.checkpoint() if done % ROUNDS_PER_CHECKPOINT == ROUNDS_PER_CHECKPOINT - 1 else state.persist()
        # One row for each cluster and component, whatever the number of vectors.
        parts = state.filter("members IS NOT NULL").select("cluster", "distance", "members", F.posexplode("vector"))
        sums = parts.groupBy("cluster", "pos").agg(F.sum("col").alias("sum"), F.sum("members").alias("members"), F.max("distance").alias("far"))
        moved, radii = centroids.copy(), np.zeros(len(centroids))
        for r in sums.collect():
            moved[r.cluster, r.pos] = r.sum // r.members
            radii[r.cluster] = math.sqrt(r.far) * (1 + 1e-9)
        loosened, centroids = loosening(centroids, moved, radii), moved
        for earlier in old:
            earlier.unpersist()
        old = [state]
    last = _round(state, centroids, loosened).filter("members IS NULL").select("vec_id", "cluster", "distance")
    result = stored(last, "clusters")
    for earlier in old:
        earlier.unpersist()
    return result, centroids


def cluster_embeddings(
    spark: SparkSession, folder: str, k: int = 40, rounds: int = 5, width: int = 64, steps: int = 256, seed: int = 2
) -> DataFrame:
    """Clusters of all embeddings of ``width`` components, taken in steps of 1/256, with their inertia.

    The first centroids are the vectors of smallest ``sha256(seed:vec_id)``.
    """
    table = read_table(spark, folder, "embeddings").filter(usable(F.col("embedding")) & (F.size("embedding") == width))
    most = float(largest_component(width))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * steps, F.lit(most)), F.lit(-most))).cast("bigint")
    vectors = table.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform("embedding", whole).alias("vector"))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.filter("vec_id IS NOT NULL").orderBy(key, "vec_id", "vector").limit(k).collect()
    found, centroids = cluster_vectors(vectors, np.array([r.vector for r in chosen], dtype=np.int64).reshape(-1, width), rounds)
    spread = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    of_cluster = spark.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), digest(c)) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    # k rows.
    return found.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
