"""Repeatable read subsets by hash order, without ranking a whole group in one task.

The subset of a group is the ``n`` distinct read names with the smallest
MD5 (ties by name).  Ranking a group with a window would put the group in
one task, and one sample lane can hold billions of reads.  Instead the
names are counted per group and 16-bit hash bucket (a histogram of at
most 65,536 rows per group), a running sum over the buckets finds the
bucket where the group crosses ``n``, every name in earlier buckets is
kept, and only the names of that one boundary bucket are ranked exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX_DIGITS = 4


def smallest_hash_names(names: DataFrame, group: list[str], n: int) -> DataFrame:
    """``group + [read_name]`` of the ``n`` names with the smallest MD5 per group."""
    hashed = names.select(*group, "read_name").distinct().withColumn("_h", F.md5("read_name")).withColumn(
        "_b", F.substring("_h", 1, BUCKET_HEX_DIGITS)
    )
    hist = hashed.groupBy(*group, "_b").agg(F.count("*").alias("_n"))
    running = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_n").over(running)).withColumn("_before", F.col("_cum") - F.col("_n"))
    whole = hist.filter(F.col("_cum") <= n).select(*group, "_b")
    boundary = hist.filter((F.col("_before") < n) & (F.col("_cum") > n)).select(*group, "_b", "_before")
    kept_whole = hashed.join(whole, [*group, "_b"], "left_semi").select(*group, "read_name")
    in_boundary = hashed.join(boundary, [*group, "_b"])
    order = Window.partitionBy(*group, "_b").orderBy("_h", "read_name")
    kept_boundary = (
        in_boundary.withColumn("_r", F.row_number().over(order))
        .filter(F.col("_r") <= F.lit(n) - F.col("_before"))
        .select(*group, "read_name")
    )
    return kept_whole.unionByName(kept_boundary)


def subsample_names(reads: DataFrame, group: list[str], n: int) -> DataFrame:
    """Rows of ``reads`` whose read name is in its group's hash-ordered subset."""
    kept = smallest_hash_names(reads, group, n)
    return reads.join(kept, [*group, "read_name"], "left_semi")
