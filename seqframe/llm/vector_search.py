"""Exact top-k search by inner product, block by block.

Vectors are cut into blocks of neighbouring ids.  A block knows the largest and
smallest value of each component, and their sum, weighted by a query, bounds
every score in the block.  A query takes the blocks in the order of their
bounds, scores whole blocks, and stops where the bound falls below its k-th
best score so far.  Scores of a small fixed sample give each query a first
lower limit, so most tasks can skip blocks from the start.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.llm.vectors import matrix, same_width, sample, usable
from seqframe.sources.tables import read_table

BLOCK = 64
#: Vectors and queries that meet in one task.
SHARD = 512
QUERIES = 4096
FIRST_SAMPLE = 512


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: in doubles while they hold every sum, else in integers."""
    queries, vectors = same_width(queries, vectors)
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    exact = queries.astype(object) @ np.vectorize(int, otypes=[object])(vectors).T if vectors.size else np.zeros((len(queries), len(vectors)))
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_in_shard(queries, query_ids, limits, vectors, ids, k: int):
    """The ``k`` best vectors of a shard for each query, leaving out blocks that cannot hold one."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    queries, vectors = same_width(queries, vectors)
    cuts = np.arange(0, len(ids), BLOCK)
    highest, lowest = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    # A hair above the exact sum, so that rounding never hides a block.
    bounds = np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T
    bounds += 1e-9 * np.abs(bounds) + 0.5
    turn = np.argsort(-bounds, axis=1, kind="stable")
    kept_scores = np.full((len(queries), k), np.iinfo(np.int64).min)
    kept_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    filled = np.zeros(len(queries), dtype=np.int64)
    kth = limits.astype(np.float64)
    for step in range(len(cuts)):
        block = turn[:, step]
        active = bounds[np.arange(len(queries)), block] >= kth
        if not active.any():
            break
        for b in np.unique(block[active]).tolist():
            who = np.flatnonzero(active & (block == b))
            part = slice(cuts[b], min(cuts[b] + BLOCK, len(ids)))
            new = scores(queries[who], vectors[part])
            allowed = ids[part][None, :] != query_ids[who][:, None]
            new = np.where(allowed, new, np.iinfo(np.int64).min)
            new_ids = np.where(allowed, ids[part][None, :], np.iinfo(np.int64).max)
            all_scores = np.concatenate([kept_scores[who], new], axis=1)
            all_ids = np.concatenate([kept_ids[who], new_ids], axis=1)
            best = np.lexsort((all_ids, -all_scores, np.where(all_ids == np.iinfo(np.int64).max, 1, 0)), axis=1)[:, :k]
            kept_scores[who] = np.take_along_axis(all_scores, best, axis=1)
            kept_ids[who] = np.take_along_axis(all_ids, best, axis=1)
            filled[who] = np.minimum(k, filled[who] + allowed.sum(axis=1))
            full = who[filled[who] == k]
            kth[full] = np.maximum(kth[full], kept_scores[full, k - 1])
    return kept_scores, kept_ids, filled


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates of highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.
    Ties go to the smaller id.  A query never finds a candidate of its own id.
    Null ids or vectors take no part.  A repeated query row counts once, a
    repeated candidate row too.  Without queries or candidates nothing is found.
    """
    queries = queries.dropna(subset=["vec_id", "vector"]).dropDuplicates(["vec_id", "vector"])
    candidates = candidates.dropna(subset=["vec_id", "vector"]).dropDuplicates(["vec_id", "vector"])
    first = sample(candidates, "vec_id", FIRST_SAMPLE).toArrow()
    first_ids, first_vectors = first["vec_id"].to_numpy(), matrix(first["vector"])

    def limits(batches):
        """A score that at least k other candidates reach."""
        for batch in batches:
            ids, found = batch["vec_id"].to_numpy(), scores(matrix(batch["vector"]), first_vectors).astype(np.float64)
            found[ids[:, None] == first_ids[None, :]] = -np.inf
            low = np.full(len(ids), -np.inf) if found.shape[1] < k else np.sort(found, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], names=["vec_id", "vector", "low"])

    n_queries, n_candidates = queries.agg(F.count("*")).scalar(), candidates.agg(F.count("*")).scalar()
    shards = F.greatest(F.ceil(n_candidates / SHARD), F.lit(1))
    groups = F.greatest(F.ceil(n_queries / QUERIES), F.lit(1))
    # Runs of BLOCK neighbouring ids stay together; the runs are dealt to the shards in turn.
    spread = lambda df, n: F.pmod(F.floor(F.col("vec_id") / BLOCK), n).cast("int")
    asked = (
        queries.select("vec_id", "vector").mapInArrow(limits, "vec_id bigint, vector array<bigint>, low double")
        .withColumn("group", F.pmod(F.xxhash64("vec_id"), groups).cast("int"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), (shards - 1).cast("int"))))
    )
    offered = candidates.select("vec_id", "vector").withColumn("shard", spread(candidates, shards)).withColumn(
        "group", F.explode(F.sequence(F.lit(0), (groups - 1).cast("int")))
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = left["vec_id"].to_numpy()
        empty = not len(ids) or not len(right)
        if empty:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        found, who, filled = best_in_shard(matrix(left["vector"]), ids, left["low"].to_numpy(), matrix(right["vector"]), right["vec_id"].to_numpy(), k)
        there = np.arange(k)[None, :] < filled[:, None]
        return pa.table({"query_id": np.repeat(ids, k)[there.ravel()], "vec_id": who[there], "score": found[there]})

    best = asked.groupBy("group", "shard").cogroup(offered.groupBy("group", "shard")).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product of components in steps of 1/1024."""
    table = read_table(spark, folder, "embeddings").filter(usable(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("bigint"))
    vectors = table.select("vec_id", whole.alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)
