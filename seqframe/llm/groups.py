"""Comparing all members of a group, however large, in pieces of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_pairs_of_pieces(members: DataFrame, group: str, member: str, size: int, settled: str | None = None) -> DataFrame:
    """Deal each group's members into pieces of about ``size`` and repeat them for every pair of pieces.

    Adds ``low``, ``high`` (the pair's pieces) and ``piece``.  Rows of one
    (group, low, high) fit in one task, and any two members of a group meet in
    at least one of them.  A group of one piece is not repeated.

    ``settled`` names a boolean column: members that have it need not meet each
    other, only the rest.  A group of settled members alone gives no rows, so
    the rows grow with the group's size times the number of the others.
    """
    done = F.col(settled) if settled else F.lit(False)
    pieces = members.groupBy(group).agg(
        F.ceil(F.count_if(~done) / size).cast("int").alias("_open"), F.ceil(F.count_if(done) / size).cast("int").alias("_done")
    )
    deal = lambda n: F.pmod(F.xxhash64(member, F.lit(7)), n).cast("int")
    every = F.col("_open") + F.col("_done")
    return (
        members.join(pieces.filter("_open > 0"), group)
        .withColumn("piece", F.when(done, F.col("_open") + deal(F.col("_done"))).otherwise(deal(F.col("_open"))))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.when(done, F.col("_open")).otherwise(every) - 1)))
        .withColumns({"low": F.least("piece", "_other"), "high": F.greatest("piece", "_other")})
        .drop("_other", "_open", "_done")
    )


class Forest:
    """Which of a few items are connected so far; items of one class are from the start."""

    def __init__(self, n: int, classes: np.ndarray | None = None) -> None:
        self.root = np.arange(n) if classes is None else np.unique(classes, return_inverse=True)[1]

    def join(self, a: int, b: int) -> bool:
        """Connect two items; False if they were connected before."""
        x, y = self.root[a], self.root[b]
        if x == y:
            return False
        self.root[self.root == max(x, y)] = min(x, y)
        return True
