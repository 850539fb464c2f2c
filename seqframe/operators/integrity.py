"""RNA integrity from the evenness of read cover along transcripts.

Degraded RNA loses cover towards one end of a transcript.  The entropy of the
depth over a transcript's bases turns that into one number, which needs only
two sums over runs of equal depth and never a row per base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.functions import paths, sam
from seqframe.operators.intervals import overlap_join
from seqframe.sources.alignments import distinct_records

MIN_READS = 10


def transcript_reads(records: DataFrame, models: DataFrame) -> DataFrame:
    """Primary mapped records that share a base with an exon: ``sample_id, transcript_id, reads``.

    A record meets a transcript once, by their whole spans; their blocks and
    exons are compared within that row, so no pair needs de-duplication.
    """
    kept = distinct_records(
        records.filter(sam.primary_mapped(F.col("flag"))), ("file_path", "qname", "flag", "rname", "pos", "cigar")
    )
    spans = kept.select(
        paths.sample_from_bam(F.col("file_path")).alias("sample_id"), F.col("rname").alias("contig"),
        sam.aligned_blocks(F.col("pos"), F.col("cigar")).alias("blocks"),
    ).filter(F.size("blocks") > 0).select(
        "*", F.array_min(F.transform("blocks", lambda b: b.start)).alias("start"),
        F.array_max(F.transform("blocks", lambda b: b.end)).alias("end"),
    )
    genes = models.filter(F.size("exons") > 0).select(
        "transcript_id", "exons", F.col("contig").alias("r_contig"),
        F.array_min(F.transform("exons", lambda e: e.start)).alias("r_start"),
        F.array_max(F.transform("exons", lambda e: e.end)).alias("r_end"),
    )
    touching = F.exists("blocks", lambda b: F.exists("exons", lambda e: (b.start <= e.end) & (b.end >= e.start)))
    return overlap_join(spans, genes).filter(touching).groupBy("sample_id", "transcript_id").agg(F.count("*").alias("reads"))


def transcript_integrity(runs: DataFrame, models: DataFrame) -> DataFrame:
    """``sample_id, transcript_id, integrity``: 100 for even cover, 100 / length for all depth on one base."""
    exons = models.select("transcript_id", "length", F.col("contig").alias("r_contig"), F.explode("exons").alias("_e")).select(
        "transcript_id", "length", "r_contig", F.col("_e.start").alias("r_start"), F.col("_e.end").alias("r_end")
    )
    bases = F.least("end", "r_end") - F.greatest("start", "r_start") + 1
    sums = overlap_join(runs, exons).groupBy("sample_id", "transcript_id", "length").agg(
        F.sum(bases * F.col("depth")).alias("_depth"),
        F.sum(bases * F.col("depth") * F.ln("depth")).alias("_log"),
    )
    entropy = F.ln("_depth") - F.col("_log") / F.col("_depth")
    return sums.select("sample_id", "transcript_id", (100 * F.exp(entropy) / F.col("length")).alias("integrity"))


def rna_integrity(reads: DataFrame, integrity: DataFrame, samples: DataFrame, sheet_rows: DataFrame,
                  min_reads: int = MIN_READS) -> DataFrame:
    """Per sample: mean and median integrity of transcripts with enough reads, beside the RIN of the sample's first sheet row."""
    used = integrity.join(reads.filter(F.col("reads") >= min_reads), ["sample_id", "transcript_id"])
    levels = used.groupBy("sample_id").agg(
        F.count("*").alias("transcripts"), F.avg("integrity").alias("mean_integrity"), F.median("integrity").alias("median_integrity")
    )
    rin = sheet_rows.filter(F.col("sample_id").isNotNull()).groupBy("sample_id").agg(
        F.min_by("rin", F.struct("sheet_path", "line_no")).alias("rin")
    )
    return samples.select("sample_id").join(levels, "sample_id", "left").join(rin, "sample_id", "left").select(
        "sample_id", F.coalesce("transcripts", F.lit(0)).cast("bigint").alias("transcripts"),
        "mean_integrity", "median_integrity", "rin",
    )
