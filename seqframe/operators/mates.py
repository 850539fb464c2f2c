"""Mate pairing and the inner distance between mates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.functions import paths, sam
from seqframe.operators.common import cohort_grid
from seqframe.operators.intervals import overlap_join
from seqframe.sources.alignments import distinct_records

INNER_DISTANCE_MIN = -250
INNER_DISTANCE_MAX = 250
INNER_DISTANCE_STEP = 5


def pair_mates(records: DataFrame) -> DataFrame:
    """One row per (file, qname, HI): both mates' first record, orphans kept.

    Uses paired (0x1), mapped records; each mate's record is the one with
    the smallest (rname, pos).
    """
    recs = distinct_records(
        records.filter(sam.has(F.col("flag"), sam.PAIRED) & sam.lacks(F.col("flag"), sam.UNMAPPED)),
        ("file_path", "qname", "flag", "rname", "pos", "cigar", "tags"),
    ).select(
        "file_path", "qname", "flag",
        F.coalesce(sam.int_tag(F.col("tags"), "HI"), F.lit(1)).alias("hi"),
        F.struct("rname", "pos", "cigar", sam.has(F.col("flag"), sam.REVERSE).alias("reverse")).alias("rec"),
    )
    grouped = recs.groupBy("file_path", "qname", "hi").agg(
        F.min(F.when(sam.has(F.col("flag"), sam.FIRST), F.col("rec"))).alias("m1"),
        F.min(F.when(sam.has(F.col("flag"), sam.SECOND), F.col("rec"))).alias("m2"),
    )
    return grouped.select(
        "file_path", "qname", F.col("hi").cast("int").alias("hi"),
        F.col("m1.rname").alias("rname_1"), F.col("m1.pos").alias("pos_1"),
        F.col("m1.cigar").alias("cigar_1"), F.col("m1.reverse").alias("reverse_1"),
        F.col("m2.rname").alias("rname_2"), F.col("m2.pos").alias("pos_2"),
        F.col("m2.cigar").alias("cigar_2"), F.col("m2.reverse").alias("reverse_2"),
        (F.col("m1").isNull() | F.col("m2").isNull()).alias("orphan"),
    )


def inner_distances(mates: DataFrame, exons: DataFrame) -> DataFrame:
    """Per complete HI-1 fragment on one contig: sample and inner distance.

    Genomic distance is the right mate's first covered base minus the left
    mate's last covered base minus one.  When both mates' blocks lie wholly
    in the exons of one transcript (the smallest name when several), a
    non-negative distance counts only that transcript's exon bases between
    them.
    """
    frags = mates.filter(
        (F.col("hi") == 1) & ~F.col("orphan") & (F.col("rname_1") == F.col("rname_2"))
    ).select(
        "file_path", "qname", F.col("rname_1").alias("contig"),
        F.struct(F.col("pos_1").alias("pos"), F.col("cigar_1").alias("cigar"), F.lit(1).alias("m")).alias("a"),
        F.struct(F.col("pos_2").alias("pos"), F.col("cigar_2").alias("cigar"), F.lit(2).alias("m")).alias("b"),
    )
    frags = frags.select(
        "file_path", "qname", "contig",
        F.least("a", "b").alias("left"),
        F.greatest("a", "b").alias("right"),
    ).select(
        "file_path", "qname", "contig",
        (F.col("left.pos") + sam.reference_length(F.col("left.cigar")) - 1).alias("left_last"),
        F.col("right.pos").alias("right_first"),
        F.concat(
            sam.aligned_blocks(F.col("left.pos"), F.col("left.cigar")),
            sam.aligned_blocks(F.col("right.pos"), F.col("right.cigar")),
        ).alias("blocks"),
    ).withColumn("genomic", F.col("right_first") - F.col("left_last") - 1)
    blocks = frags.select(
        "file_path", "qname", "contig", F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("bi", "b")
    ).select("file_path", "qname", "contig", "n_blocks", "bi", F.col("b.start").alias("start"), F.col("b.end").alias("end"))
    ex = exons.select(
        F.col("transcript_id").alias("r_tx"), F.col("contig").alias("r_contig"),
        F.col("start").alias("r_start"), F.col("end").alias("r_end"),
    )
    inside = overlap_join(blocks, ex).filter((F.col("start") >= F.col("r_start")) & (F.col("end") <= F.col("r_end")))
    whole = (
        inside.select("file_path", "qname", "n_blocks", "bi", "r_tx").distinct()
        .groupBy("file_path", "qname", "r_tx", "n_blocks").agg(F.count("*").alias("_in"))
        .filter(F.col("_in") == F.col("n_blocks"))
        .groupBy("file_path", "qname").agg(F.min("r_tx").alias("transcript_id"))
    )
    spliced = (
        frags.join(whole, ["file_path", "qname"])
        .filter(F.col("genomic") >= 0)
        .join(exons.select("transcript_id", F.col("start").alias("e_start"), F.col("end").alias("e_end")), "transcript_id")
        .groupBy("file_path", "qname")
        .agg(
            F.sum(
                F.greatest(
                    F.lit(0),
                    F.least(F.col("e_end"), F.col("right_first") - 1) - F.greatest(F.col("e_start"), F.col("left_last") + 1) + 1,
                )
            ).alias("_exonic")
        )
    )
    out = frags.join(spliced, ["file_path", "qname"], "left")
    return out.select(
        paths.sample_from_bam(F.col("file_path")).alias("sample_id"),
        "file_path", "qname",
        F.coalesce(F.col("_exonic"), F.col("genomic")).alias("distance"),
    )


def inner_distance_histogram(distances: DataFrame, samples: DataFrame) -> DataFrame:
    """Fragments per sample and 5-wide bin from -250 to 245, zeros included."""
    step = INNER_DISTANCE_STEP
    binned = (
        distances.filter((F.col("distance") >= INNER_DISTANCE_MIN) & (F.col("distance") < INNER_DISTANCE_MAX))
        .groupBy("sample_id", (F.floor(F.col("distance") / step) * step).cast("int").alias("bin_start"))
        .agg(F.count("*").alias("fragments"))
    )
    spark = distances.sparkSession
    bins = spark.range(INNER_DISTANCE_MIN, INNER_DISTANCE_MAX, step).select(F.col("id").cast("int").alias("bin_start"))
    grid = cohort_grid(samples, bins)
    return grid.join(binned, ["sample_id", "bin_start"], "left").select(
        "sample_id", "bin_start", F.coalesce("fragments", F.lit(0)).cast("bigint").alias("fragments")
    )
