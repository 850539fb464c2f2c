"""Vector search and near-duplicate vectors against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from seqframe.llm import near_vectors, vector_search

ODD = [None, [], [0.0] * 16, [math.nan] * 16, [1.0, None] * 8, [math.inf] + [1.0] * 15]


def made_up(seed: int, n: int) -> list[tuple[int, list[float] | None]]:
    """Unrelated vectors, equal ones and clouds of close ones."""
    rng = np.random.default_rng(seed)
    rows = list(rng.standard_normal((n, 16)))
    for size, noise in ((2, 0.02), (5, 0.1), (40, 0.12), (90, 0.02), (30, 0.0)):
        centre = rng.standard_normal(16)
        rows += [centre + noise * rng.standard_normal(16) for _ in range(size)]
    rng.shuffle(rows)
    return [(i, [float(np.float32(x)) for x in r]) for i, r in enumerate(rows)] + [(10_000 + i, v) for i, v in enumerate(ODD)]


@pytest.mark.parametrize("k", [1, 10])
def test_top_k(spark, k):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-9, 9, 12).tolist()) for i in range(1500)] + [(1500, None), (None, [1] * 12), (1501, [2**40] * 12), (1502, [1])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in vector_search.top_k(df.filter("vec_id % 50 = 0"), df.union(df.limit(3)), k).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    vectors = {i: v + [0] * (12 - len(v)) for i, v in rows if v is not None and i is not None}
    for q in range(0, 1500, 50):
        found = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:k]
        assert [got[q][n + 1] for n in range(k)] == [(i, -s) for s, i in found]


def test_search_table(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = {r.vec_id: np.floor(np.array(r.embedding, dtype=np.float64) * 1024).astype(int) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.search_embeddings(spark, folder).collect()}
    queries = [q for q in rows if q % 100 == 0]
    assert len(got) == 10 * len(queries)
    for q in queries:
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:10]
        assert [got[q, n + 1] for n in range(10)] == [(i, -s) for s, i in best]


def test_few_candidates(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in vector_search.top_k(df.filter("vec_id = 0"), df).collect()] == [(0, 1, 1, 2)]
    assert vector_search.top_k(df.limit(0), df.limit(0)).count() == 0


def test_near_duplicates(spark):
    rows = made_up(1, 400)
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, id string")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_duplicates(df).collect()}
    good = [(i, np.array(v)) for i, v in rows if i < 10_000]
    unit = np.array([v / np.linalg.norm(v) for _, v in good])
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    root = np.arange(len(good))
    for _ in range(len(good)):
        new = np.array([min(root[i], root[linked[i]].min(initial=root[i])) for i in range(len(good))])
        if (new == root).all():
            break
        root = new
    assert got == {i: (int(linked[i].sum()), int(root[i]), bool(root[i] == i)) for i, _ in good} | {i: (0, i, True) for i, _ in rows if i >= 10_000}
    assert near_vectors.near_duplicates(df.limit(0)).count() == 0


def test_isolated_pairs_among_many(spark):
    """Made up: 1500 pairs barely above the threshold, far from everything else."""
    rng = np.random.default_rng(5)
    first, other = rng.standard_normal((2, 1500, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    rows = np.concatenate([first, rng.standard_normal((27_000, 32)), 0.952 * first + math.sqrt(1 - 0.952**2) * other])
    ids = rng.permutation(len(rows))
    vectors = pa.FixedSizeListArray.from_arrays(pa.array(rows.astype(np.float32).ravel()), 32).cast(pa.list_(pa.float32()))
    df = spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(df).filter("n_links > 0").collect()}
    assert got == {int(i): (1, int(min(pair))) for pair in zip(ids[:1500], ids[-1500:]) for i in pair}


def test_groups_joined_by_their_edges(spark):
    """Made up: two crowds of close vectors that only a few links between them join."""
    rng = np.random.default_rng(6)
    turn = math.acos(0.9465)
    rows = np.zeros((400, 16))
    rows[:200, 0], rows[200:, 0], rows[200:, 1] = 1, math.cos(turn), math.sin(turn)
    rows += 0.004 * rng.standard_normal(rows.shape)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    rows = [(i, [float(np.float32(x)) for x in r]) for i, r in enumerate(unit)]
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v in rows])
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert got == {i: (int(n), 0) for i, n in enumerate(links)}
