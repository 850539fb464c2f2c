"""Duplicates, coverage, read QC, subsampling and EM against brute-force versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seqframe.operators import coverage, quant, read_qc, sampling

BAM = "/x/S1_Aligned.sortedByCoord.out.bam"
RAW = ("file_path string, qname string, flag int, rname string, pos long, mapq int, cigar string, "
       "rnext string, pnext long, tlen long, seq string, qual string, tags string")


def test_coverage_runs_match_per_base_depth(spark):
    rng = random.Random(3)
    blocks = [("s", "c", s, s + rng.randint(0, 30)) for s in (rng.randint(1, 200) for _ in range(80))]
    df = spark.createDataFrame(blocks, "sample_id string, contig string, start long, end long")
    depth = np.zeros(300, dtype=int)
    for _, _, s, e in blocks:
        depth[s:e + 1] += 1
    for width in (7, 64, 16384):
        runs = coverage.coverage_runs(df, bin_size=width).collect()
        got = np.zeros(300, dtype=int)
        for r in runs:
            assert r.depth > 0
            got[r.start:r.end + 1] = r.depth
        assert (got == depth).all(), width
        ordered = sorted((r.start, r.end, r.depth) for r in runs)
        for (s1, e1, d1), (s2, e2, d2) in zip(ordered, ordered[1:]):
            assert not (e1 + 1 == s2 and d1 == d2), "runs must be maximal"


def _reads(spark, quals):
    rows = [("/f/S_S1_L001_R1_001.fastq.gz", i, f"@I:1:F:1:{1101 + i % 2}:1:1 1:N:0:A", "ACGTN"[: len(q)], q)
            for i, q in enumerate(quals)]
    return spark.createDataFrame(rows, "file_path string, record_no long, name_line string, seq string, qual string")


def test_quality_percentiles_nearest_rank(spark):
    rng = random.Random(5)
    quals = ["".join(chr(33 + rng.randint(2, 40)) for _ in range(5)) for _ in range(57)]
    out = {r.cycle: r for r in read_qc.quality_by_cycle(_reads(spark, quals)).collect()}
    for cycle in range(1, 6):
        q = sorted(ord(s[cycle - 1]) - 33 for s in quals)
        n = len(q)
        for p in (10, 25, 50, 75, 90):
            expected = next(v for i, v in enumerate(q) if (i + 1) * 100 >= p * n)
            assert out[cycle][f"p{p}"] == expected
        assert out[cycle].mean == pytest.approx(sum(q) / n)
    approx = {r.cycle: r for r in read_qc.quality_quantiles_approx(_reads(spark, quals)).collect()}
    assert approx[1].bases == 57


def test_gc_histogram_half_up_and_mean_quality(spark):
    rows = [("/f/a", 1, "@x 1:N:0:A", "GCAT", "IIII"), ("/f/a", 2, "@x 1:Y:0:A", "GCA", "#II"), ("/f/a", 3, "@x", "NNN", "")]
    df = spark.createDataFrame(rows, "file_path string, record_no long, name_line string, seq string, qual string")
    gc = {r.gc: r.reads for r in read_qc.gc_histogram(df).collect()}
    assert gc == {50: 1, 67: 1}
    mq = {r.mean_quality: r.reads for r in read_qc.mean_quality_histogram(df).collect()}
    assert mq == {40: 1, 27: 1}
    stats = read_qc.read_stats(df).first()
    assert (stats.reads, stats.filtered, stats.n_bases, stats.min_len, stats.max_len) == (3, 1, 3, 3, 4)


def test_subsample_matches_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKET_HEX_DIGITS", 1)
    names = [f"read{i}" for i in range(200)]
    rows = [("g1" if i % 3 else "g2", f"f{i % 2}", i, n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "grp string, file_path string, record_no long, read_name string")
    got = {(r.grp, r.read_name) for r in sampling.smallest_hash_names(df, ["grp"], 37).collect()}
    expected = set()
    for g in ("g1", "g2"):
        members = sorted({n for gg, _, _, n in rows if gg == g}, key=lambda n: (hashlib.md5(n.encode()).hexdigest(), n))
        expected |= {(g, n) for n in members[:37]}
    assert got == expected


def test_em_rounds_and_laws(spark):
    classes = spark.createDataFrame(
        [("s", ["t1"], 30), ("s", ["t2"], 10), ("s", ["t1", "t2"], 60), ("s", ["t3"], 5)],
        "sample_id string, targets array<string>, fragments long",
    )
    eff = spark.createDataFrame([("s", t, 100.0) for t in ("t1", "t2", "t3")], "sample_id string, target_id string, effective_length double")
    lengths = spark.createDataFrame([(t, 100) for t in ("t1", "t2", "t3")], "transcript_id string, length long")
    two = classes.filter(~F.array_contains("targets", "t3"))
    for rounds, t1 in ((1, 60.0), (2, 66.0), (3, 69.6)):
        out = {r.target_id: r for r in quant.estimate_abundance(two, eff, lengths, rounds).collect()}
        assert out["t1"].expected_count == pytest.approx(t1)
    out = quant.estimate_abundance(classes, eff, lengths, 200).collect()
    assert sum(r.expected_count for r in out) == pytest.approx(105)
    assert sum(r.tpm for r in out) == pytest.approx(1e6)
    assert {r.target_id: round(r.expected_count, 3) for r in out}["t3"] == 5.0


def test_effective_lengths_asof(spark):
    hist = spark.createDataFrame([("s", 100, 2), ("s", 300, 1)], "sample_id string, frag_len long, n long")
    lengths = spark.createDataFrame([("a", 50), ("b", 200), ("c", 1000)], "transcript_id string, length long")
    out = {r.target_id: (r.mean_fit, r.effective_length) for r in quant.effective_lengths(hist, lengths).collect()}
    assert out["a"] == (None, 50.0)
    assert out["b"] == (100.0, 101.0)
    assert out["c"] == pytest.approx((500 / 3, 1000 - 500 / 3 + 1))


def test_effective_lengths_of_wanted_pairs_alone(spark):
    """As in the full table of samples and transcripts, but no row for a pair without reads."""
    hist = spark.createDataFrame([("s", 100, 2), ("s", 300, 1), ("r", 40, 1)], "sample_id string, frag_len long, n long")
    lengths = spark.createDataFrame([("a", 50), ("b", 200), ("c", 1000)], "transcript_id string, length long")
    classes = spark.createDataFrame([("s", ["a", "c"], 3), ("s", ["c"], 1), ("r", ["b"], 2), ("q", ["b"], 1)], "sample_id string, targets array<string>, fragments long")
    found = {tuple(r) for r in quant.effective_lengths(hist, lengths, quant.class_members(classes)).collect()}
    full = {tuple(r) for r in quant.effective_lengths(hist, lengths).collect()}
    # Sample q has no fragment lengths, so its transcript counts with its whole length.
    assert found == {r for r in full if r[:2] in {("s", "a"), ("s", "c"), ("r", "b")}} | {("q", "b", 200, None, 200.0)}
