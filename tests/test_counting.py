"""Read assignment, gene lengths and FPKM on hand-worked cases."""

from __future__ import annotations

import pytest

from seqframe.operators import counting

BAM = "/x/S1_Aligned.sortedByCoord.out.bam"
RAW = ("file_path string, qname string, flag int, rname string, pos long, mapq int, cigar string, "
       "rnext string, pnext long, tlen long, seq string, qual string, tags string")


def _rec(qname, flag, pos, cigar, nh=1):
    return (BAM, qname, flag, "c1", pos, 255, cigar, "*", 0, 0, "A", "F", f"NH:i:{nh}\tHI:i:1")


@pytest.fixture()
def exons(spark):
    rows = [("c1", 100, 200, "+", "A", "a", "t", "tA"), ("c1", 180, 300, "-", "B", "b", "t", "tB")]
    return spark.createDataFrame(
        rows, "contig string, start long, end long, strand string, gene_id string, gene_name string, "
              "gene_type string, transcript_id string")


def test_unstranded_assignment_example(spark, exons):
    recs = spark.createDataFrame(
        [
            _rec("r1", 0, 90, "11M"),    # 90-100: gene A only
            _rec("r2", 0, 170, "21M"),   # 170-190: A and B tie
            _rec("r3", 0, 301, "50M"),   # 301-350: no gene
            _rec("p1", 67, 110, "41M"),  # pair: 110-150 (A) and 170-190 (A, B)
            _rec("p1", 131, 170, "21M"),
            _rec("m1", 0, 120, "20M", nh=2),
            _rec("r1", 0, 90, "11M"),    # the same record written twice
        ],
        RAW,
    )
    out = {r.qname: (r.status, r.gene_id, r.votes) for r in counting.assign_reads(recs, exons, 0).collect()}
    assert out["r1"] == ("Assigned", "A", 1)
    assert out["r2"] == ("Ambiguity", None, 1)
    assert out["r3"] == ("NoFeatures", None, 0)
    assert out["p1"] == ("Assigned", "A", 2)
    assert out["m1"] == ("MultiMapping", None, None)


def test_strand_modes(spark, exons):
    recs = spark.createDataFrame([_rec("f", 0, 90, "11M"), _rec("r", 16, 90, "11M")], RAW)
    fwd = {r.qname: r.status for r in counting.assign_reads(recs, exons, 1).collect()}
    rev = {r.qname: r.status for r in counting.assign_reads(recs, exons, 2).collect()}
    assert fwd == {"f": "Assigned", "r": "NoFeatures"}
    assert rev == {"f": "NoFeatures", "r": "Assigned"}


def test_statuses_add_up_and_zero_counts(spark, exons):
    recs = spark.createDataFrame([_rec("r1", 0, 90, "11M"), _rec("r3", 0, 301, "50M")], RAW)
    assigned = counting.assign_reads(recs, exons, 0)
    summary = counting.assignment_summary(assigned, counting.sample_ids(recs)).collect()
    assert {r.status: r.fragments for r in summary} == {"Assigned": 1, "Ambiguity": 0, "MultiMapping": 0, "NoFeatures": 1}
    counts = counting.count_genes(assigned, counting.gene_table(exons), counting.sample_ids(recs)).collect()
    assert {r.gene_id: r["count"] for r in counts} == {"A": 1, "B": 0}


def test_gene_length_example(spark):
    exons = spark.createDataFrame(
        [("c1", 1, 100, "G"), ("c1", 51, 150, "G"), ("c1", 301, 400, "G")],
        "contig string, start long, end long, gene_id string",
    )
    row = counting.gene_lengths(exons).first()
    assert (row.length, row.exons, row.merged) == (250, 3, 2)


def test_fpkm_example_and_zero_total(spark):
    counts = spark.createDataFrame(
        [("s", "a", 10, 1000), ("s", "b", 30, 2000), ("s", "c", 60, 500), ("z", "a", 0, 1000)],
        "sample_id string, gene_id string, count long, length long",
    )
    out = {(r.sample_id, r.gene_id): r.fpkm for r in counting.fpkm(counts).collect()}
    assert out[("s", "a")] == pytest.approx(100_000)
    assert out[("s", "b")] == pytest.approx(150_000)
    assert out[("s", "c")] == pytest.approx(1_200_000)
    assert out[("z", "a")] is None
