"""How alike the expression profiles of samples are.

Every pair of samples is reported, so the result grows with the square of the
cohort.  The work is kept to matrix products: samples are dealt into blocks,
each pair of blocks meets in one task, and a task holds no more than the
profiles of two blocks, however large the cohort is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Mean number of samples in a block; a profile of 60,000 genes takes half a megabyte.
BLOCK_SAMPLES = 64

_PAIRS = "sample_a string, sample_b string, shared_genes bigint, either_genes bigint, correlation double"


def expression_profiles(fpkm: DataFrame) -> DataFrame:
    """``sample_id, profile``: each sample's log2(fpkm + 1), genes in the order of their ids; null counts as 0.

    ``fpkm`` holds every gene once for every sample.
    """
    value = F.log2(F.coalesce("fpkm", F.lit(0.0)) + 1)
    ordered = F.array_sort(F.collect_list(F.struct("gene_id", value.alias("v"))))
    return fpkm.groupBy("sample_id").agg(F.transform(ordered, lambda g: g.v).alias("profile"))


def sample_similarity(fpkm: DataFrame, block_samples: int = BLOCK_SAMPLES) -> DataFrame:
    """Each pair of samples once: shared and either expressed genes and Pearson's correlation of log2(fpkm + 1).

    The correlation is null when one of the samples has the same expression in
    all genes.
    """
    samples = fpkm.select("sample_id").distinct()
    blocks = samples.agg(F.ceil(F.count("*") / block_samples).cast("int")).scalar()
    dealt = expression_profiles(fpkm).withColumn("block", F.pmod(F.xxhash64("sample_id"), blocks).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "sample_id", "profile", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    pairs = met.groupBy("low", "high").applyInPandas(_compare_blocks, _PAIRS)
    return pairs.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))


def _compare_blocks(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    low, high = key
    first, second = rows[rows["block"] == low], rows[rows["block"] == high]
    if first.empty or second.empty:
        return pd.DataFrame({"sample_a": [], "sample_b": [], "shared_genes": [], "either_genes": [], "correlation": []})
    names_a, unit_a, on_a = _unit_profiles(first)
    names_b, unit_b, on_b = _unit_profiles(second)
    # Within one block each pair would come twice, and each sample with itself.
    i, j = np.nonzero(names_a[:, None] < names_b[None, :]) if low == high else np.indices((len(names_a), len(names_b))).reshape(2, -1)
    shared = (on_a @ on_b.T)[i, j]
    a, b = names_a[i], names_b[j]
    swap = a > b
    return pd.DataFrame({
        "sample_a": np.where(swap, b, a),
        "sample_b": np.where(swap, a, b),
        "shared_genes": shared.astype("int64"),
        "either_genes": (on_a.sum(axis=1)[i] + on_b.sum(axis=1)[j] - shared).astype("int64"),
        "correlation": np.clip((unit_a @ unit_b.T)[i, j], -1.0, 1.0),
    })


def _unit_profiles(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names, centred profiles of length 1 (NaN where all genes are equal), and which genes are expressed."""
    values = np.stack(rows["profile"].to_numpy())
    centred = values - values.mean(axis=1, keepdims=True)
    length = np.sqrt((centred ** 2).sum(axis=1, keepdims=True))
    length[values.max(axis=1) == values.min(axis=1)] = np.nan
    return rows["sample_id"].to_numpy(dtype=object), centred / length, (values > 0).astype("float64")
