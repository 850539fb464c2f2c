"""Clusters around centroids against a plain version that compares everything."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import Row

from seqframe.llm import centroid_clusters as cc


def plain(rows: np.ndarray, centroids: np.ndarray, rounds: int):
    """The same clusters with all distances computed in every round, in Python integers."""
    rows, centroids = rows.astype(object), centroids.astype(object).copy()
    nearest = lambda: [min((int(((r - c) ** 2).sum()), i) for i, c in enumerate(centroids)) for r in rows]
    for _ in range(rounds):
        own = [i for _, i in nearest()]
        for c in set(own):
            members = rows[[i for i, o in enumerate(own) if o == c]]
            centroids[c] = [s // len(members) for s in members.sum(axis=0)]
    return nearest(), centroids


def points(seed: int, n: int, width: int, scale: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 4, (6, width))
    rows = np.floor(scale * (centres[rng.integers(0, 6, n)] + rng.normal(0, 1, (n, width)))).astype(np.int64)
    rows[n // 2 : n // 2 + n // 3] = rows[0]  # a third are copies of one
    return rows


@pytest.mark.parametrize("scale", [3, 1000, 2**22])
def test_clusters_equal_the_plain_version(spark, scale):
    rows = points(1, 400, 5, scale)
    table = spark.createDataFrame([Row(vec_id=i, vector=r.tolist()) for i, r in enumerate(rows)], "vec_id long, vector array<long>").repartition(5)
    first = np.concatenate([rows[:7], rows[:1]])  # two equal centroids: the second stays empty
    found, centroids = cc.cluster_vectors(table, first, 4)
    expected, last = plain(rows, first, 4)
    assert centroids.tolist() == last.tolist()
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == dict(enumerate(expected))


def test_bounds_spare_most_comparisons_and_hold():
    rows, k = points(3, 3000, 16, 100), 6
    centroids = rows[np.random.default_rng(0).integers(0, len(rows), k)]
    clusters, distances, bounds, scanned = cc.assign(rows, centroids)
    assert scanned == len(rows)
    total = drift = 0
    for _ in range(8):
        radii = np.array([math.sqrt(distances[clusters == c].max(initial=0)) for c in range(k)])
        moved = np.array([rows[clusters == c].sum(axis=0) // max(1, (clusters == c).sum()) if (clusters == c).any() else centroids[c] for c in range(k)])
        loosened = cc.loosening(centroids, moved, radii)
        full = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        assert (loosened <= full.max() * (1 + 1e-6) + 1e-6).all()
        drift += (loosened < 0.99 * full.max()).sum()
        centroids = moved
        clusters, distances, bounds, scanned = cc.assign(rows, centroids, clusters, bounds, loosened)
        total += scanned
        exact = cc.squared_distances(rows, centroids)
        assert (clusters == exact.argmin(axis=1)).all() and (distances == exact.min(axis=1)).all()
        exact[np.arange(len(rows)), clusters] = np.iinfo(np.int64).max
        assert (bounds <= np.sqrt(exact.min(axis=1)) * (1 + 1e-9) + 1e-6).all()
    assert total < 8 * len(rows) / 2 and drift > 0


def test_embeddings_table(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [Row(vec_id=i, embedding=rng.normal(0, 1, 4).round(3).tolist(), cluster="clashing name") for i in range(60)]
    # Made-up damage: missing, empty, short, and not finite.
    bad = [None, [], [0.1] * 3, [0.1, None, 0.2, 0.3], [float("nan")] * 4, [float("inf")] * 4]
    rows += [Row(vec_id=100 + i, embedding=v, cluster="") for i, v in enumerate(bad)] + [Row(vec_id=200, embedding=[1e30, 0.0, 0.0, 0.0], cluster="")]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = {r.vec_id: r for r in cc.cluster_embeddings(spark, str(tmp_path), k=5, rounds=3, width=4).collect()}
    assert sorted(found) == [*range(60), 200]
    most = cc.largest_component(4)
    whole = {r.vec_id: np.array([max(-most, min(most, math.floor(256 * float(np.float32(x))))) for x in r.embedding]) for r in rows if r.vec_id in found}
    ids = sorted(whole)
    first = sorted(ids, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:5]
    expected, last = plain(np.array([whole[i] for i in ids]), np.array([whole[i] for i in first]), 3)
    inertia = [sum(d for d, c in expected if c == k) for k in range(5)]
    for i, (distance, cluster) in zip(ids, expected):
        r = found[i]
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia) == (cluster, distance, inertia[cluster], sum(inertia))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, last[cluster])).encode()).hexdigest()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert cc.cluster_vectors(empty, np.zeros((0, 3)), 2)[0].count() == 0
    assert cc.cluster_vectors(empty, np.zeros((2, 3)), 2)[0].count() == 0
