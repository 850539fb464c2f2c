"""Near-duplicate vectors by descent in a neighbour graph.

Random hyperplanes cut space into sides, and all vectors on one side are
compared.  This is repeated with new planes so often that a pair at the
threshold has a chance below MISSED of never meeting, however the vectors lie.
Then vectors that share a neighbour are compared, and each keeps the nearest it
has met, round after round, until a round connects nothing new.  At last all
members of a connected group are compared piece by piece, so every link counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqframe.llm.groups import Forest, in_pairs_of_pieces
from seqframe.llm.paths import stored
from seqframe.llm.vectors import matrix, usable
from seqframe.operators.graph import connected_components
from seqframe.sources.tables import read_table

LIST = 12
#: Chance that a pair at the threshold is on different sides in all tables.
MISSED = 1e-6
#: Vectors of a side that are compared at once; to deal a vector out costs about as much as to compare it with half as many.
SIDE_PIECE = 512
PIECE = 32
#: Neighbours this much below the threshold still lead to others.
SLACK = 0.1
LINKS = "a bigint, b bigint, cosine double"


def _unit(column) -> np.ndarray:
    rows = matrix(column)
    rows = rows / np.maximum(np.abs(rows).max(axis=1, keepdims=True, initial=0), 1e-300)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def planes_and_tables(n: int, threshold: float) -> tuple[int, int]:
    """How many planes a table has and how many tables there are, for the least work on ``n`` vectors.

    Few vectors need no planes: all are on one side and meet in one table.
    """
    together = 1 - math.acos(min(1.0, max(-1.0, threshold - 1e-6))) / math.pi
    choices = [(0, 1)]
    for bits in range(1, 41):
        if (chance := together**bits) > 1e-9:
            choices.append((bits, math.ceil(math.log(MISSED) / math.log1p(-chance))))
    return min(choices, key=lambda c: c[1] * (n / 2 ** c[0] + SIDE_PIECE / 2))


def _classes(linked: np.ndarray) -> np.ndarray:
    """The first item that each item is connected to, itself included."""
    root, met = np.arange(len(linked)), linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(met, root, len(root)).min(axis=1, initial=len(root))
        new = new[new]
        if (new == root).all():
            return root
        root = new


def comparison(threshold: float):
    """A function that compares all vectors of a group.

    It gives the LIST nearest neighbours of each, with their cosine, and what
    links connect, without one.  So no link is lost when a list is full.
    """

    def compare(table: pa.Table) -> pa.Table:
        rows, ids = _unit(table["vector"]), table["id"].to_numpy()
        cosine = rows @ rows.T
        np.fill_diagonal(cosine, -2)
        near = cosine >= threshold - SLACK
        busy = np.flatnonzero(near.any(axis=1))
        ids, cosine, near = ids[busy], cosine[np.ix_(busy, busy)], near[np.ix_(busy, busy)]
        root = _classes(cosine >= threshold - 1e-6)
        for i in np.flatnonzero(near.sum(axis=1) > LIST):
            near[i, np.argpartition(-cosine[i], LIST)[LIST:]] = False
        a, b = np.nonzero(np.triu(near | near.T))
        led = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({
            "a": np.concatenate([ids[a], ids[led]]), "b": np.concatenate([ids[b], ids[root[led]]]),
            "cosine": pa.array(np.concatenate([cosine[a, b], np.zeros(len(led))]), mask=np.arange(len(a) + len(led)) >= len(a)),
        })

    return compare


def first_neighbours(vectors: DataFrame, bits: int, tables: int, threshold: float) -> DataFrame:
    """Compare all vectors on the same side of ``bits`` random planes, in each of ``tables`` sets of planes."""

    def sides(batches):
        for batch in batches:
            rows = _unit(batch["vector"])
            found = np.empty((len(rows), tables), dtype=np.int64)
            for t in range(tables):
                planes = np.random.default_rng([0, t]).standard_normal((rows.shape[1], bits))
                found[:, t] = (rows @ planes > 0) @ (1 << np.arange(bits, dtype=np.int64)) * tables + t
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * tables), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], listed], names=["id", "vector", "sides"])

    placed = stored(vectors.mapInArrow(sides, "id bigint, vector array<float>, sides array<bigint>"), "sides")
    members = placed.select("id", "vector", F.explode("sides").alias("side"))
    pieces = in_pairs_of_pieces(members, "side", "id", SIDE_PIECE).repartition("side", "low", "high")
    return pieces.groupBy("side", "low", "high").applyInArrow(comparison(threshold), LINKS)


def nearest(pairs: DataFrame) -> DataFrame:
    """The LIST nearest neighbours of every vector: ``a, b, cosine``."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return both.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= LIST).drop("_n")


def neighbours_of_neighbours(graph: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Compare all vectors that have a neighbour in common."""
    listed = graph.select("a", F.col("b").alias("id")).join(vectors, "id")
    return listed.groupBy("a").applyInArrow(comparison(threshold), LINKS)


def near_duplicates(df: DataFrame, threshold: float = 0.95, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``df``.

    Vectors link if their cosine, in double precision, is ``threshold`` or
    more.  ``component_id`` is the smallest id reachable by links, and
    ``kept`` marks its own row.  Vectors that are null, empty, zero or hold
    null or non-finite components link with nothing, nor do rows without an
    id.  Equal vectors are compared once and counted as often as they occur.
    """
    real = df.select(F.col(vec_id).alias("id"), F.col(vector).alias("vector")).filter(
        F.col("id").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    )
    rows = stored(real.dropDuplicates(["id"]), "vectors")
    groups = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    vectors = stored(groups.select("id", "copies", "vector"), "distinct-vectors")
    plain = vectors.select("id", "vector")
    found = first_neighbours(plain, *planes_and_tables(vectors.count(), threshold), threshold).checkpoint()
    pairs, links = nearest(found.filter("cosine IS NOT NULL")).checkpoint(), found.filter("cosine IS NULL")
    while True:
        connected = connected_components(links, "a", "b").select("node", F.col("component").alias("group")).checkpoint()
        found = neighbours_of_neighbours(pairs, plain, threshold).checkpoint()
        ends = [connected.select(F.col("node").alias(c), F.col("group").alias(f"_{c}")) for c in "ab"]
        new = found.filter("cosine IS NULL").join(ends[0], "a", "left").join(ends[1], "b", "left").filter(
            F.coalesce("_a", "a") != F.coalesce("_b", "b")
        ).select("a", "b", "cosine").checkpoint()
        if new.isEmpty():
            break
        links = links.unionByName(new)
        pairs = nearest(found.filter("cosine IS NOT NULL").unionByName(pairs)).checkpoint()

    def compare(table: pa.Table) -> pa.Table:
        rows, ids = matrix(table["vector"]), table["id"].to_numpy()
        piece, copies = table["piece"].to_numpy(), table["copies"].to_numpy()
        lengths = np.linalg.norm(rows, axis=1)
        linked = (rows @ rows.T) / np.outer(lengths, lengths) >= threshold
        np.fill_diagonal(linked, False)
        if len(np.unique(piece)) > 1:
            linked &= piece[:, None] != piece[None, :]
        forest = Forest(len(ids))
        for a, b in zip(*np.nonzero(np.triu(linked))):
            forest.join(a, b)
        return pa.table({"id": ids, "links": linked @ copies, "root": ids[forest.root]})

    members = vectors.join(connected.withColumnRenamed("node", "id"), "id")
    compared = in_pairs_of_pieces(members, "group", "id", PIECE).groupBy("group", "low", "high").applyInArrow(
        compare, "id bigint, links bigint, root bigint"
    ).checkpoint()
    classes = connected_components(compared, "id", "root").withColumnRenamed("node", "id")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    by_vector = vectors.join(links, "id", "left").join(classes, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    known = rows.join(by_vector, "vector").select(F.col("id").alias("_known"), "n_links", "component_id")
    own = F.col(vec_id)
    return df.select(vec_id).join(known, own == F.col("_known"), "left").select(
        vec_id, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", own).alias("component_id"),
        F.coalesce(F.col("component_id") == own, F.lit(True)).alias("kept"),
    )


def deduplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
