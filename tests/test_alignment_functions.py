"""CIGAR walks, flag filters, tags and interval joins on small hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seqframe.functions import sam
from seqframe.operators.intervals import merge_intervals, overlap_join
from seqframe.sources import alignments


def test_aligned_blocks_example(spark):
    df = spark.createDataFrame([(100, "5S20M100N10M2D15M")], "pos long, cigar string")
    out = df.select(sam.aligned_blocks(F.col("pos"), F.col("cigar")).alias("b")).first().b
    assert [(b.start, b.end) for b in out] == [(100, 119), (220, 229), (232, 246)]


def test_insertions_do_not_split_blocks_and_clips_do_not_cover(spark):
    df = spark.createDataFrame([(10, "3H2S5M2I5M4S"), (1, "*")], "pos long, cigar string")
    rows = df.select(sam.aligned_blocks(F.col("pos"), F.col("cigar")).alias("b")).collect()
    assert [(b.start, b.end) for b in rows[0].b] == [(10, 19)]
    assert rows[1].b == []


def test_introns_reference_length_and_unclipped_ends(spark):
    df = spark.createDataFrame([(100, "5S20M100N10M2D15M")], "pos long, cigar string")
    row = df.select(
        sam.introns(F.col("pos"), F.col("cigar")).alias("gaps"),
        sam.reference_length(F.col("cigar")).alias("ref"),
        sam.unclipped_five_prime(F.col("pos"), F.col("cigar"), F.lit(False)).alias("fwd"),
        sam.unclipped_five_prime(F.col("pos"), F.col("cigar"), F.lit(True)).alias("rev"),
    ).first()
    assert [(g.start, g.end) for g in row.gaps] == [(120, 219)]
    assert row.ref == 147
    assert row.fwd == 95
    assert row.rev == 246


def test_filter_primary_mapped_keeps_duplicates_and_supplementary(spark):
    flags = [0, 4, 16, 256, 1024, 2048]
    df = spark.createDataFrame([(f,) for f in flags], "flag int")
    kept = sorted(r.flag for r in alignments.filter_primary_mapped(df).collect())
    assert kept == [0, 16, 1024, 2048]


def test_int_tags(spark):
    df = spark.createDataFrame([("NH:i:3\tHI:i:2\tAS:i:-5\tnM:i:0",), ("uT:A:1",)], "tags string")
    rows = df.select(sam.int_tag(F.col("tags"), "NH").alias("nh"), sam.int_tag(F.col("tags"), "AS").alias("a"),
                     sam.int_tag(F.col("tags"), "nM").alias("nm")).collect()
    assert (rows[0].nh, rows[0].a, rows[0].nm) == (3, -5, 0)
    assert (rows[1].nh, rows[1].a, rows[1].nm) == (None, None, None)


def _brute_overlaps(left, right):
    return sorted(
        (i, j) for i, (lc, ls, le) in enumerate(left) for j, (rc, rs, re_) in enumerate(right)
        if lc == rc and ls <= re_ and rs <= le
    )


def test_overlap_join_matches_brute_force_for_any_bin_width(spark):
    rng = random.Random(7)
    left = [(rng.choice("ab"), s, s + rng.randint(0, 60)) for s in (rng.randint(1, 400) for _ in range(60))]
    right = [(rng.choice("ab"), s, s + rng.randint(0, 120)) for s in (rng.randint(1, 400) for _ in range(40))]
    ldf = spark.createDataFrame([(i, *r) for i, r in enumerate(left)], "i int, contig string, start long, end long")
    rdf = spark.createDataFrame([(j, *r) for j, r in enumerate(right)], "j int, r_contig string, r_start long, r_end long")
    expected = _brute_overlaps(left, right)
    for width in (3, 17, 100, 1000):
        got = sorted((r.i, r.j) for r in overlap_join(ldf, rdf, bin_size=width).collect())
        assert got == expected, width
    anti = {r.i for r in overlap_join(ldf, rdf, how="left_anti", left_key=["i"], bin_size=17).collect()}
    assert anti == set(range(len(left))) - {i for i, _ in expected}


def test_merge_intervals_union_width(spark):
    df = spark.createDataFrame([("g", 1, 100), ("g", 51, 150), ("g", 301, 400), ("g", 401, 410)],
                               "gene_id string, start long, end long")
    out = sorted((r.start, r.end, r.members) for r in merge_intervals(df, ["gene_id"]).collect())
    # Touching intervals (400 and 401) stay separate.
    assert out == [(1, 150, 2), (301, 400, 1), (401, 410, 1)]
