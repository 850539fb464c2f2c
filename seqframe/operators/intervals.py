"""Genomic interval operators: overlap join and interval union.

The overlap join turns "same contig and the ranges share a base" into an
equi-join on ``(contig, bin)``: each interval is exploded to the
fixed-width bins it touches, and a match is kept only in the bin holding
``greatest(left.start, right.start)``, so every overlapping pair appears
exactly once without a ``distinct``.  The annotation side is broadcast only
when its measured size is under a limit; otherwise both sides shuffle
on ``(contig, bin)`` and adaptive execution splits hot bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BIN = 16_384
# Annotation tables below this many bytes are broadcast to the scan side.
BROADCAST_BYTES = 256 << 20


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast hint for a reference-sized table, after measuring the bytes of its rows.

    Beyond the limit the table is returned unchanged and the join shuffles.
    """
    # Text lengths cover the values, and eight bytes a column what a row holds besides.
    size = F.octet_length(F.to_json(F.struct("*"))) + 8 * len(df.columns)
    if (df.agg(F.sum(size)).first()[0] or 0) <= limit:
        return F.broadcast(df)
    return df


def with_bins(df: DataFrame, start: str, end: str, bin_size: int, name: str = "_bin") -> DataFrame:
    """One row per interval and bin it touches."""
    return df.withColumn(
        name,
        F.explode(
            F.sequence(
                F.floor(F.col(start) / bin_size).cast("bigint"),
                F.floor(F.col(end) / bin_size).cast("bigint"),
            )
        ),
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_contig: str = "contig",
    left_start: str = "start",
    left_end: str = "end",
    right_contig: str = "r_contig",
    right_start: str = "r_start",
    right_end: str = "r_end",
    how: str = "inner",
    bin_size: int = DEFAULT_BIN,
    broadcast_right: bool | None = None,
    left_key: list[str] | None = None,
) -> DataFrame:
    """Pairs of left and right intervals on one contig sharing at least one base.

    Column names of the two sides must be disjoint.  ``how`` is ``inner``,
    ``left`` (left rows without a match keep null right columns, once),
    ``left_semi`` or ``left_anti``; the last three need ``left_key``, columns
    that identify a left row.  ``broadcast_right=None`` broadcasts the right
    side after checking its size.
    """
    lb = with_bins(left, left_start, left_end, bin_size, "_lbin")
    rb = with_bins(right, right_start, right_end, bin_size, "_rbin")
    if broadcast_right is None:
        rb = broadcast_if_small(rb)
    elif broadcast_right:
        rb = F.broadcast(rb)
    cond = (
        (F.col(left_contig) == F.col(right_contig))
        & (F.col("_lbin") == F.col("_rbin"))
        & (F.col(left_start) <= F.col(right_end))
        & (F.col(right_start) <= F.col(left_end))
        & (
            F.floor(F.greatest(F.col(left_start), F.col(right_start)) / bin_size).cast("bigint")
            == F.col("_lbin")
        )
    )
    if how == "inner":
        return lb.join(rb, cond, "inner").drop("_lbin", "_rbin")
    if left_key is None:
        raise ValueError(f"{how} overlap join needs left_key, the columns that identify a left row")
    hits = lb.join(rb, cond, "inner").drop("_lbin", "_rbin")
    if how in ("left_semi", "left_anti"):
        return left.join(hits.select(*left_key).distinct(), list(left_key), how)
    if how == "left":
        misses = left.join(hits.select(*left_key).distinct(), list(left_key), "left_anti")
        return hits.unionByName(misses, allowMissingColumns=True)
    raise ValueError(f"unsupported join type {how!r}")


def merge_intervals(df: DataFrame, by: list[str], start: str = "start", end: str = "end") -> DataFrame:
    """Union of intervals sharing at least one base, per group ``by``.

    Touching intervals (end + 1 = next start) stay separate.  Returns
    ``by``, ``start``, ``end`` and ``members`` (input rows per island).
    """
    order = Window.partitionBy(*by).orderBy(F.col(start), F.col(end))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    islands = (
        df.select(*by, start, end)
        .withColumn("_reach", F.max(end).over(before))
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col(start) > F.col("_reach")), 1).otherwise(0))
        .withColumn("_island", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return islands.groupBy(*by, "_island").agg(
        F.min(start).alias(start), F.max(end).alias(end), F.count("*").alias("members")
    ).drop("_island")
