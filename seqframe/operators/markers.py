"""Genes whose expression sets one tumour class apart from all others.

Ranks are taken once per gene over all classified samples and serve every
class.  Equal values are counted before they are ranked, and the samples in
which a gene is silent, mostly the largest group, enter by their number alone.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from seqframe.functions import paths

TPM_DECIMALS = 6


@F.pandas_udf(DoubleType())
def _two_sided_tail(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value lies at least as far from 0 as ``z``."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")


def gene_tpm(gene_results: DataFrame) -> DataFrame:
    """``sample_id, gene_id, tpm`` summed over a sample's rows; copies of a row count once."""
    return (
        gene_results.dropDuplicates(["file_path", "gene_id"])
        .select(paths.sample_from_gene_results(F.col("file_path")).alias("sample_id"), "gene_id", "tpm")
        .groupBy("sample_id", "gene_id")
        .agg(F.round(F.sum("tpm"), TPM_DECIMALS).alias("tpm"))
    )


def marker_genes(tpm: DataFrame, calls: DataFrame) -> DataFrame:
    """Per class and gene: samples inside and outside, log2 change, AUC, Mann-Whitney p and adjusted q.

    ``tpm`` holds ``sample_id, gene_id, tpm``; a sample without a row for a
    gene counts as 0.  ``calls`` holds one ``main_class`` per sample; samples
    without one are left out.  All four measures are null when no sample lies
    outside the class.
    """
    classed = calls.filter(F.col("main_class").isNotNull()).select("sample_id", "main_class")
    sizes = classed.groupBy("main_class").agg(F.count("*").alias("inside"))
    listed = sizes.agg(F.collect_list(F.struct("main_class", "inside"))).scalar()
    everyone = sizes.agg(F.sum("inside")).scalar()

    levels = (
        tpm.filter(F.col("tpm") > 0).join(classed, "sample_id").groupBy("gene_id", "tpm", "main_class").agg(F.count("*").alias("n"))
    )
    up_to = Window.partitionBy("gene_id").orderBy("tpm")  # equal values share one frame
    ranked = levels.withColumn("_upto", F.sum("n").over(up_to)).withColumn(
        "_tied", F.sum("n").over(Window.partitionBy("gene_id", "tpm"))
    )
    expressed = ranked.groupBy("gene_id", "main_class").agg(
        F.sum("n").alias("on"),
        F.sum(F.col("n") * (F.col("_upto") - (F.col("_tied") - 1) / 2)).alias("ranks"),
        F.sum(F.col("n") * (F.pow("_tied", F.lit(2)) - 1)).alias("ties"),
        F.sum(F.col("n") * F.log2(F.col("tpm") + 1)).alias("logs"),
    )
    grid = tpm.select("gene_id").distinct().select("gene_id", F.inline(listed))
    cells = grid.join(expressed, ["gene_id", "main_class"], "left").fillna(0, ["on", "ranks", "ties", "logs"])

    gene = Window.partitionBy("gene_id")
    inside, outside, total = F.col("inside"), F.col("outside"), F.col("inside") + F.col("outside")
    silent = total - F.sum("on").over(gene)  # samples that share the lowest rank
    cells = cells.withColumn("outside", everyone - inside).withColumn("_silent", silent).withColumn(
        "_ties", F.sum("ties").over(gene) + F.pow("_silent", F.lit(3)) - F.col("_silent")
    ).withColumn("_logs", F.sum("logs").over(gene))
    ranks = F.col("ranks") + F.col("on") * F.col("_silent") + (inside - F.col("on")) * (F.col("_silent") + 1) / 2
    wins = ranks - inside * (inside + 1) / 2
    variance = inside * outside / 12 * (total + 1 - F.col("_ties") / (total * (total - 1)))
    all_equal = F.col("_ties") == F.pow(total, F.lit(3)) - total
    scored = cells.select(
        "main_class", "gene_id", "inside", "outside",
        F.when(outside > 0, F.col("logs") / inside - (F.col("_logs") - F.col("logs")) / F.nullif("outside", F.lit(0))).alias("log2_change"),
        F.when(outside > 0, wins / F.nullif(inside * outside, F.lit(0))).alias("auc"),
        F.when(outside > 0, F.when(all_equal, F.lit(0.0)).otherwise((wins - inside * outside / 2) / F.sqrt(variance))).alias("_z"),
    ).withColumn("p_value", _two_sided_tail("_z")).drop("_z")
    return adjusted(scored, "main_class")


def adjusted(tests: DataFrame, family: str) -> DataFrame:
    """``q_value``: ``p_value`` adjusted by Benjamini-Hochberg over the rows of one ``family``."""
    rows = Window.partitionBy(family)
    step = tests.withColumn("_rank", F.count("p_value").over(rows.orderBy(F.col("p_value").asc_nulls_last())))
    step = step.withColumn("_step", F.col("p_value") * F.count("p_value").over(rows) / F.nullif("_rank", F.lit(0)))
    lowest = F.min("_step").over(rows.orderBy(F.col("p_value").desc_nulls_last()))
    return step.withColumn("q_value", F.when(F.col("p_value").isNotNull(), lowest)).drop("_rank", "_step")
