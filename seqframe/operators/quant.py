"""Transcript abundance: equivalence classes, effective lengths and EM.

Expectation-maximisation couples only transcripts that share a class, so
each sample's transcripts split into connected components that can be
solved independently.  Components are found with Spark joins until no label
changes, lineage cut by ``checkpoint()`` between passes; each (sample, component) is then solved
in vectorised ``applyInPandas`` calls, a batch of components at a time,
over their pre-aggregated classes (class counts, never reads).  A component
too large for one task is solved by Spark itself, round by round, with its
classes and members spread over all tasks.  The sample-level totals that EM needs at the
start (the equal initial share) and at the end (TPM and FPKM scaling) are
plain aggregates joined back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions import paths, sam
from seqframe.operators.common import cohort_grid
from seqframe.operators.graph import connected_components
from seqframe.sources.alignments import distinct_records

DEFAULT_ROUNDS = 200
# Components of a sample are solved in this many vectorised batches: EM is
# separable, so independent components solved side by side in one array
# give the same result as solving them one at a time.
SOLVE_BATCHES = 16
# A component with more class members than this in one sample is solved over many tasks.
LARGE_COMPONENT = 5_000_000
# Rounds planned together before their result is written and the lineage cut.
ROUNDS_PER_CHECKPOINT = 5


def equivalence_classes(matches: DataFrame) -> DataFrame:
    """Per sample: fragments by their sorted set of compatible targets."""
    classes = matches.groupBy("sample_id", "read_name").agg(F.array_sort(F.collect_set("target_id")).alias("targets"))
    return classes.groupBy("sample_id", "targets").agg(F.count("*").alias("fragments"))


def fragment_lengths(records: DataFrame) -> DataFrame:
    """Fragment length histogram per sample from properly paired first mates."""
    recs = distinct_records(
        records.filter(
            sam.primary_mapped(F.col("flag")) & sam.has(F.col("flag"), sam.FIRST) & sam.has(F.col("flag"), sam.PROPER)
            & (F.col("tlen") != 0)
        )
    )
    return recs.groupBy(
        paths.sample_from_bam(F.col("file_path")).alias("sample_id"), F.abs("tlen").alias("frag_len")
    ).agg(F.count("*").alias("n"))


def effective_lengths(hist: DataFrame, lengths: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per sample and transcript: L minus the mean length of fragments fitting in L, plus one (at least 1).

    ``pairs`` (``sample_id, target_id``) tells which ones are wanted.  Without
    it, every sample of ``hist`` meets every transcript, so the result grows
    with the product of both.

    An as-of lookup: fragment lengths and transcript lengths of a sample
    are ordered together and each transcript takes the running count and
    sum of the lengths at most its own.
    """
    cum = Window.partitionBy("sample_id").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    frags = hist.select(
        "sample_id", F.col("frag_len").alias("key"), F.lit(0).alias("kind"),
        F.col("n").alias("_n"), (F.col("n") * F.col("frag_len")).alias("_s"),
        F.lit(None).cast("string").alias("target_id"),
    )
    known = lengths.select(F.col("transcript_id").alias("target_id"), "length")
    wanted = cohort_grid(hist, known) if pairs is None else pairs.join(known, "target_id")
    tx = wanted.select(
        "sample_id", F.col("length").alias("key"), F.lit(1).alias("kind"),
        F.lit(0).cast("bigint").alias("_n"), F.lit(0).cast("bigint").alias("_s"), "target_id",
    )
    both = frags.unionByName(tx).withColumn("_cn", F.sum("_n").over(cum)).withColumn("_cs", F.sum("_s").over(cum))
    out = both.filter(F.col("kind") == 1).select(
        "sample_id", "target_id", F.col("key").cast("bigint").alias("length"),
        F.when(F.col("_cn") > 0, F.col("_cs") / F.col("_cn")).alias("mean_fit"),
    )
    eff = F.when(F.col("mean_fit").isNull(), F.col("length").cast("double")).otherwise(
        F.greatest(F.lit(1.0), F.col("length") - F.col("mean_fit") + 1)
    )
    return out.withColumn("effective_length", eff)


def class_members(classes: DataFrame) -> DataFrame:
    """Each target in a sample's classes once: ``sample_id, target_id``."""
    return classes.select("sample_id", F.explode("targets").alias("target_id")).distinct()


def components(classes: DataFrame) -> DataFrame:
    """Connected component of each target over all samples' classes: ``target_id, component``.

    Components of the union of every sample's class graph still decouple
    each sample's EM exactly (a component may hold several of a sample's
    independent sub-problems), and the union is smaller than the per-sample
    graphs by about the number of samples.
    """
    members = classes.select(F.array_min("targets").alias("first"), F.explode("targets").alias("target_id")).distinct()
    linked = connected_components(members, "first", "target_id").withColumnRenamed("node", "target_id")
    return members.select("target_id").distinct().join(linked, "target_id", "left").select(
        "target_id", F.coalesce("component", "target_id").alias("component")
    )


def _em_schema() -> str:
    return "sample_id string, target_id string, expected_count double"


def _solve(rounds: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        # One row per (class, member): class key, class count, member, its efflen and start value.
        targets, t_idx = np.unique(pdf["target_id"].to_numpy(), return_inverse=True)
        eff = np.zeros(len(targets))
        eff[t_idx] = pdf["effective_length"].to_numpy(dtype=float)
        a = np.zeros(len(targets))
        a[t_idx] = pdf["start"].to_numpy(dtype=float)
        classes, c_idx = np.unique(pdf["class_id"].to_numpy(), return_inverse=True)
        n = np.zeros(len(classes))
        n[c_idx] = pdf["fragments"].to_numpy(dtype=float)
        for _ in range(rounds):
            w = a / eff
            denom = np.bincount(c_idx, weights=w[t_idx], minlength=len(classes))
            share = np.where(denom[c_idx] > 0, n[c_idx] * w[t_idx] / np.where(denom[c_idx] > 0, denom[c_idx], 1.0), 0.0)
            a = np.bincount(t_idx, weights=share, minlength=len(targets))
        return pd.DataFrame({"sample_id": pdf["sample_id"].iloc[0], "target_id": targets, "expected_count": a})

    return solve


def _solve_spread(rows: DataFrame, rounds: int) -> DataFrame:
    """The same rounds as :func:`_solve`, each as one sum per class and one per target."""
    target = ["sample_id", "target_id"]
    members = rows.select(*target, "class_id", "fragments", "effective_length").checkpoint()
    counts = rows.groupBy(*target).agg(F.first("start").alias("expected_count"))
    weight = F.col("expected_count") / F.col("effective_length")
    for n in range(1, rounds + 1):
        weighted = members.join(counts, target).withColumn("_w", weight)
        of_class = F.sum("_w").over(Window.partitionBy("sample_id", "class_id"))
        share = F.when(of_class > 0, F.col("fragments") * F.col("_w") / of_class).otherwise(0.0)
        counts = weighted.withColumn("_share", share).groupBy(*target).agg(F.sum("_share").alias("expected_count"))
        if n % ROUNDS_PER_CHECKPOINT == 0:
            counts = counts.checkpoint()
    return counts


def _large_components(classes: DataFrame, comp: DataFrame, limit: int) -> DataFrame | None:
    """``sample_id, component`` of components with more than ``limit`` class members, or None without any."""
    members = classes.groupBy("sample_id").agg(F.sum(F.size("targets")).alias("_n"))
    if members.filter(F.col("_n") > limit).isEmpty():
        return None
    # All targets of a class lie in one component, so its first one tells which.
    sizes = classes.select("sample_id", F.col("targets")[0].alias("target_id"), F.size("targets").alias("_n")).join(comp, "target_id")
    return sizes.groupBy("sample_id", "component").agg(F.sum("_n").alias("_n")).filter(F.col("_n") > limit).drop("_n")


def estimate_abundance(
    classes: DataFrame, efflen: DataFrame, lengths: DataFrame, rounds: int = DEFAULT_ROUNDS, large: int = LARGE_COMPONENT
) -> DataFrame:
    """EM expected counts, TPM and FPKM per sample and transcript in the sample's classes.

    ``efflen`` holds effective lengths per sample and transcript; a missing
    one falls back to the transcript length from ``lengths``.  Components with
    more than ``large`` class members in a sample are solved over many tasks.
    The component passes and the solve all read ``classes``, so it should be
    a stored table.
    """
    comp = components(classes)
    members = classes.select(
        "sample_id", F.xxhash64("targets").alias("class_id"), "fragments", F.explode("targets").alias("target_id")
    )
    per_sample = members.select("sample_id", "target_id").distinct().groupBy("sample_id").agg(F.count("*").alias("_t"))
    totals = classes.groupBy("sample_id").agg(F.sum("fragments").alias("_total"))
    eff = members.select("sample_id", "target_id").distinct().join(
        efflen.select("sample_id", "target_id", "effective_length"), ["sample_id", "target_id"], "left"
    ).join(lengths.select(F.col("transcript_id").alias("target_id"), F.col("length").alias("_len")), "target_id", "left").select(
        "sample_id", "target_id", F.coalesce("effective_length", F.col("_len").cast("double"), F.lit(1.0)).alias("effective_length")
    )
    rows = (
        members.join(comp, "target_id")
        .join(eff, ["sample_id", "target_id"])
        .join(per_sample.join(totals, "sample_id"), "sample_id")
        .select(
            "sample_id", "component", "class_id", "fragments", "target_id", "effective_length",
            (F.col("_total") / F.col("_t")).alias("start"),
        )
    )
    spread = _large_components(classes, comp, large)
    small = rows if spread is None else rows.join(spread, ["sample_id", "component"], "left_anti")
    batched = small.withColumn("_batch", F.pmod(F.xxhash64("component"), F.lit(SOLVE_BATCHES)))
    solved = batched.groupBy("sample_id", "_batch").applyInPandas(_solve(rounds), _em_schema())
    if spread is not None:
        solved = solved.unionByName(_solve_spread(rows.join(spread, ["sample_id", "component"], "left_semi"), rounds))
    out = solved.join(eff, ["sample_id", "target_id"])
    w = Window.partitionBy("sample_id")
    weight = F.col("expected_count") / F.col("effective_length")
    return out.select(
        "sample_id", "target_id", "expected_count", "effective_length",
        (1e6 * weight / F.sum(weight).over(w)).alias("tpm"),
        (1e9 * weight / F.sum("expected_count").over(w)).alias("fpkm"),
    )


def gene_abundance(transcripts: DataFrame, tx2gene: DataFrame, lengths: DataFrame) -> DataFrame:
    """Per sample and gene: summed counts, TPM and FPKM; TPM-weighted lengths; ``gene_id_name`` label."""
    joined = transcripts.join(tx2gene, "target_id").join(
        lengths.select(F.col("transcript_id").alias("target_id"), "length"), "target_id", "left"
    )
    label = F.when(F.col("gene_name").isNull(), F.col("gene_id")).otherwise(F.concat_ws("_", "gene_id", "gene_name"))
    g = joined.groupBy("sample_id", label.alias("gene_label")).agg(
        F.sum("expected_count").alias("expected_count"),
        F.sum("tpm").alias("tpm"),
        F.sum("fpkm").alias("fpkm"),
        F.sum(F.col("tpm") * F.col("length")).alias("_wl"),
        F.sum(F.col("tpm") * F.col("effective_length")).alias("_we"),
    )
    return g.select(
        "sample_id", "gene_label", "expected_count", "tpm", "fpkm",
        F.when(F.col("tpm") > 0, F.col("_wl") / F.col("tpm")).alias("length"),
        F.when(F.col("tpm") > 0, F.col("_we") / F.col("tpm")).alias("effective_length"),
    )
