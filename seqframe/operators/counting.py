"""Gene counting: fragment-to-gene assignment, count tables and FPKM.

Assignment follows exon-level, gene-keyed counting: a record votes once
for every gene with an exon sharing a base with its aligned blocks (and an
allowed strand); a fragment (one qname in one file, both mates) is
Assigned when one gene has the most votes, Ambiguity on a tie, NoFeatures
with no vote, and MultiMapping when any of its records has NH above 1.

Shape of the plan: records are filtered and de-duplicated in one shuffle,
blocks are exploded row-locally, the exon table is broadcast behind a size
check into the ``(contig, bin)`` overlap join, and votes aggregate per
fragment with map-side partial aggregation.  No group ever holds the reads
of one gene.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions.common import at

from seqframe.functions import paths, sam
from seqframe.operators.common import cohort_grid
from seqframe.operators.intervals import merge_intervals, overlap_join
from seqframe.sources.alignments import distinct_records

STATUSES = ("Assigned", "Ambiguity", "MultiMapping", "NoFeatures")
#: Share of a library's records on one strand from which it counts as stranded.
STRANDED_SHARE = 0.9

_COUNT_COLUMNS = ("file_path", "qname", "flag", "rname", "pos", "cigar", "tags")


def counted_records(records: DataFrame) -> DataFrame:
    """Records the counting stage uses: no 0x4 or 0x100 bit, repeated rows once."""
    kept = records.filter(sam.lacks(F.col("flag"), sam.UNMAPPED | sam.SECONDARY))
    return distinct_records(kept, _COUNT_COLUMNS).withColumn(
        "sample_id", paths.sample_from_bam(F.col("file_path"))
    )


def strand_allowed(flag, gene_strand, mode: int | Column):
    """Whether a record may vote for a gene under strand mode 0, 1 or 2, given as a number or a column."""
    if isinstance(mode, Column):
        return (
            F.when(mode == 1, strand_allowed(flag, gene_strand, 1))
            .when(mode == 2, strand_allowed(flag, gene_strand, 2))
            .otherwise(True)
        )
    if mode == 0:
        return F.lit(True)
    read_minus = sam.has(flag, sam.REVERSE)
    gene_minus = gene_strand == "-"
    same = read_minus == gene_minus
    second = sam.has(flag, sam.SECOND)
    forward_ok = same != second
    if mode == 1:
        return forward_ok
    if mode == 2:
        return ~forward_ok
    raise ValueError(f"strand mode must be 0, 1 or 2, not {mode}")


def record_gene_votes(records: DataFrame, exons: DataFrame, strand_mode: int | DataFrame = 0) -> DataFrame:
    """Distinct (record, gene) votes: the record's blocks touch the gene's exons.

    ``strand_mode`` is one mode for all, or a table of ``sample_id, mode``.
    """
    rec = records.select(
        "sample_id", "file_path", "qname", "flag",
        F.xxhash64("qname", "flag", "rname", "pos", "cigar", "tags").alias("record_key"),
        F.col("rname").alias("contig"),
        F.explode(sam.aligned_blocks(F.col("pos"), F.col("cigar"))).alias("_b"),
    ).select("sample_id", "file_path", "qname", "flag", "record_key", "contig",
             F.col("_b.start").alias("start"), F.col("_b.end").alias("end"))
    ex = exons.select(
        F.col("contig").alias("r_contig"), F.col("start").alias("r_start"),
        F.col("end").alias("r_end"), F.col("strand").alias("r_strand"), F.col("gene_id").alias("r_gene"),
    )
    hits = overlap_join(rec, ex)
    if isinstance(strand_mode, DataFrame):
        hits = hits.join(strand_mode.select("sample_id", "mode"), "sample_id")
        strand_mode = F.col("mode")
    hits = hits.filter(strand_allowed(F.col("flag"), F.col("r_strand"), strand_mode))
    return hits.select(
        "sample_id", "file_path", "qname", "record_key", F.col("r_gene").alias("gene_id")
    ).distinct()


def assign_reads(records: DataFrame, exons: DataFrame, strand_mode: int | DataFrame = 0) -> DataFrame:
    """One row per sample and fragment: status, assigned gene and top vote count."""
    kept = counted_records(records)
    fragments = kept.groupBy("sample_id", "file_path", "qname").agg(
        F.max(F.coalesce(sam.int_tag(F.col("tags"), "NH"), F.lit(1)) > 1).alias("multi")
    )
    votes = (
        record_gene_votes(kept, exons, strand_mode)
        .groupBy("sample_id", "file_path", "qname", "gene_id")
        .agg(F.count("*").alias("votes"))
        .groupBy("sample_id", "file_path", "qname")
        .agg(
            F.max("votes").alias("top"),
            F.collect_list(F.struct("votes", "gene_id")).alias("_all"),
        )
        .select(
            "sample_id", "file_path", "qname", "top",
            F.size(F.filter("_all", lambda v: v.votes == F.col("top"))).alias("n_top"),
            at(F.filter("_all", lambda v: v.votes == F.col("top")), 1).gene_id.alias("top_gene"),
        )
    )
    joined = fragments.join(votes, ["sample_id", "file_path", "qname"], "left")
    status = (
        F.when(F.col("multi"), "MultiMapping")
        .when(F.col("top").isNull(), "NoFeatures")
        .when(F.col("n_top") == 1, "Assigned")
        .otherwise("Ambiguity")
    )
    return joined.select(
        "sample_id",
        "qname",
        status.alias("status"),
        F.when(~F.col("multi") & (F.col("n_top") == 1), F.col("top_gene")).alias("gene_id"),
        F.when(F.col("multi"), F.lit(None).cast("int"))
        .otherwise(F.coalesce(F.col("top"), F.lit(0)).cast("int"))
        .alias("votes"),
    )


def gene_lengths(exons: DataFrame) -> DataFrame:
    """Per gene: width of the union of its exons, exon rows and merged intervals."""
    merged = merge_intervals(exons, ["gene_id", "contig"])
    return merged.groupBy("gene_id").agg(
        F.min("contig").alias("contig"),
        F.sum(F.col("end") - F.col("start") + 1).cast("bigint").alias("length"),
        F.sum("members").cast("bigint").alias("exons"),
        F.count("*").cast("bigint").alias("merged"),
    )


def gene_table(exons: DataFrame) -> DataFrame:
    """Per gene: name, type and exon-union length."""
    names = exons.groupBy("gene_id").agg(
        F.min("gene_name").alias("gene_name"), F.min("gene_type").alias("gene_type")
    )
    return names.join(gene_lengths(exons).select("gene_id", "length"), "gene_id")


def sample_ids(records: DataFrame) -> DataFrame:
    """Distinct samples with alignment records."""
    return records.select(paths.sample_from_bam(F.col("file_path")).alias("sample_id")).distinct()


def count_genes(assignments: DataFrame, genes: DataFrame, samples: DataFrame) -> DataFrame:
    """Assigned fragments per sample and gene, zeros included."""
    counts = (
        assignments.filter(F.col("status") == "Assigned")
        .groupBy("sample_id", "gene_id")
        .agg(F.count("*").alias("count"))
    )
    grid = cohort_grid(samples, genes.select("gene_id", "gene_name", "gene_type", "length"))
    return grid.join(counts, ["sample_id", "gene_id"], "left").select(
        "sample_id", "gene_id", "gene_name", "gene_type",
        F.col("length").cast("bigint").alias("length"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def assignment_summary(assignments: DataFrame, samples: DataFrame) -> DataFrame:
    """Fragments per sample and status, zeros included, with the share of the sample."""
    spark = assignments.sparkSession
    statuses = spark.createDataFrame([(s,) for s in STATUSES], "status string")
    counted = assignments.groupBy("sample_id", "status").agg(F.count("*").alias("fragments"))
    grid = cohort_grid(samples, statuses)
    out = grid.join(counted, ["sample_id", "status"], "left").withColumn(
        "fragments", F.coalesce(F.col("fragments"), F.lit(0)).cast("bigint")
    )
    total = F.sum("fragments").over(Window.partitionBy("sample_id"))
    return out.select(
        "sample_id", "status", "fragments",
        F.when(total > 0, 100.0 * F.col("fragments") / total).alias("pct"),
    )


def fpkm(counts: DataFrame) -> DataFrame:
    """``1e9 * count / sample_total / length``; null when the total or length is 0."""
    totals = counts.groupBy("sample_id").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "sample_id").select(
        "sample_id", "gene_id", "count", "length",
        F.when(
            (F.col("_total") > 0) & (F.col("length") > 0),
            F.lit(1e9) * F.col("count") / F.col("_total") / F.col("length"),
        ).alias("fpkm"),
    )


def gene_type_breakdown(counts: DataFrame) -> DataFrame:
    """Per sample and gene type: annotated and detected genes, fragments and their share of the sample."""
    types = counts.groupBy("sample_id", "gene_type").agg(
        F.count("*").alias("genes"),
        F.count_if(F.col("count") > 0).alias("detected"),
        F.sum("count").alias("fragments"),
    )
    total = F.sum("fragments").over(Window.partitionBy("sample_id"))
    return types.withColumn("pct", F.when(total > 0, 100.0 * F.col("fragments") / total))


def declared_mode(strandness: Column) -> Column:
    """Counting mode of a sheet's strandness: 1 for ``forward``, 2 for ``reverse``, else 0."""
    return F.when(strandness == "forward", 1).when(strandness == "reverse", 2).otherwise(0)


def strandness_audit(strands: DataFrame, modes: DataFrame, summary: DataFrame) -> DataFrame:
    """Each sample's declared counting mode against the mode that its alignments show.

    ``strands`` counts records on the forward (``correct``) and reverse
    (``incorrect``) strand, ``modes`` holds the declared strandness and its
    mode, ``summary`` the assignment summary counted with that mode.
    """
    forward, reverse = F.col("correct"), F.col("incorrect")
    both = forward + reverse
    observed = F.when(both > 0, F.when(forward / both >= STRANDED_SHARE, 1).when(reverse / both >= STRANDED_SHARE, 2).otherwise(0))
    assigned = summary.filter(F.col("status") == "Assigned").select("sample_id", F.col("pct").alias("assigned_pct"))
    rows = modes.join(strands, "sample_id").join(assigned, "sample_id", "left").withColumn("observed_mode", observed)
    return rows.select(
        "sample_id", "declared", "mode", forward.alias("forward_reads"), reverse.alias("reverse_reads"), "observed_mode",
        (F.col("mode") == F.col("observed_mode")).alias("agrees"), "assigned_pct",
    )
