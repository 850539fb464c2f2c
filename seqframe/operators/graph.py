"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.session import ensure_context_checkpoint


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    Alternates two steps until nothing changes: each node points its larger
    neighbours to its smallest one, then its smaller ones.  The number of
    rounds grows with the logarithm of the longest path.  The edges of a node
    meet in one partition, row by row; adaptive execution splits a large one.
    Nodes may be of any ordered type.
    """
    ensure_context_checkpoint(edges.sparkSession)
    ends = (F.col(a), F.col(b))
    links = (
        edges.filter(ends[0] != ends[1])
        .select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("_min"))
        larger = both.join(smallest, "high").filter(F.col("low") > F.col("high")).select(
            F.col("low").alias("high"), F.least("_min", "high").alias("low")
        ).distinct()
        smallest = larger.groupBy("high").agg(F.min("low").alias("_min"))
        links = (
            larger.join(smallest, "high")
            .select(F.explode(F.array(F.struct("high", F.col("_min").alias("low")), F.struct(F.col("low").alias("high"), F.col("_min").alias("low")))).alias("e"))
            .select("e.high", "e.low")
            .filter(F.col("high") != F.col("low"))
            .distinct()
            .checkpoint()
        )
        # Sums of hashes stand for the whole edge set when comparing two rounds.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
