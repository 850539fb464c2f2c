"""K-mer index, read matching, screening, adapters and sketches against plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest

from seqframe.operators import kmers, read_qc
from seqframe.sources import annotation

K = 31
COMP = str.maketrans("ACGTN", "TGCAN")


def rc(s: str) -> str:
    return s.translate(COMP)[::-1]


def canon(w: str) -> tuple[str, bool]:
    r = rc(w)
    return (r, True) if r < w else (w, False)


@pytest.fixture(scope="module")
def world():
    # A made-up genome, screening genome and transcript models for the test.
    rng = random.Random(11)
    host = "".join(rng.choice("ACGT") for _ in range(3000))
    host = host[:1200] + "N" * 40 + host[1240:]
    phage = "".join(rng.choice("ACGT") for _ in range(800))
    chunk = 700
    chunks = [("host", "c1", off + 1, host[off:off + chunk]) for off in range(0, len(host), chunk)]
    chunks += [("phage_screen", "p1", off + 1, phage[off:off + chunk]) for off in range(0, len(phage), chunk)]
    chunks.append(chunks[0])  # a repeated row
    models = [  # refFlat: 0-based starts, comma-terminated lists
        ("G1", "T1", "c1", "+", 99, 900, 99, 99, 2, "99,499,", "300,900,"),
        ("G2", "T2", "c1", "-", 1499, 2600, 1499, 1499, 2, "1499,2199,", "1800,2600,"),
        ("G3", "T3", "c1", "+", 1000, 1300, 1000, 1000, 1, "1000,", "1300,"),
    ]

    def tx_seq(m):
        starts = [int(x) for x in m[9].rstrip(",").split(",")]
        ends = [int(x) for x in m[10].rstrip(",").split(",")]
        s = "".join(host[a:b] for a, b in zip(starts, ends))
        return rc(s) if m[3] == "-" else s

    seqs = {m[1]: tx_seq(m) for m in models}
    reads = []
    for i in range(40):
        t = rng.choice(["T1", "T2"])
        s = seqs[t]
        o = rng.randint(0, len(s) - 60)
        r1 = s[o:o + 60]
        if i % 3 == 0:
            r1 = rc(r1)
        name = f"I:1:F:1:1101:{i}:{i}"
        reads.append((f"/f/S{i % 2}_S{1 + i % 2}_L001_R1_001.fastq.gz", i, f"@{name} 1:N:0:A", r1, "I" * 60))
    reads.append(("/f/S0_S1_L001_R1_001.fastq.gz", 99, "@I:1:F:1:1101:99:99 1:N:0:A", phage[100:160], "I" * 60))
    reads.append(("/f/S0_S1_L001_R1_001.fastq.gz", 98, "@I:1:F:1:1101:98:98 1:N:0:A", "ACGT" * 15, "I" * 60))
    return host, phage, chunks, models, seqs, reads


def _frames(spark, world):
    _, _, chunks, models, _, reads = world
    ch = spark.createDataFrame(chunks, "genome string, contig string, chunk_offset long, seq string")
    rf = spark.createDataFrame(models, "gene_name string, name string, chrom string, strand string, tx_start long, "
                                       "tx_end long, cds_start long, cds_end long, exon_count int, exon_starts string, exon_ends string")
    rd = spark.createDataFrame(reads, "file_path string, record_no long, name_line string, seq string, qual string")
    return ch, annotation.transcripts(rf), rd


def test_kmer_index_matches_python(spark, world):
    ch, models, _ = _frames(spark, world)
    seqs = world[4]
    got = sorted(tuple(r) for r in kmers.kmer_index(models, ch).collect())
    expected = []
    for t, s in seqs.items():
        for i in range(len(s) - K + 1):
            w = s[i:i + K]
            if "N" in w:
                continue
            c, rev = canon(w)
            expected.append((c, t, i + 1, rev))
    assert got == sorted(expected)
    distinct = sorted(tuple(r) for r in kmers.target_kmers(models, ch).collect())
    assert distinct == sorted({(k, t) for k, t, _, _ in expected})


def test_read_matching_matches_python(spark, world):
    from seqframe.sources import reads as R

    ch, models, rd = _frames(spark, world)
    seqs = world[4]
    index = {}
    for t, s in seqs.items():
        for i in range(len(s) - K + 1):
            w = s[i:i + K]
            if "N" not in w:
                index.setdefault(canon(w)[0], set()).add(t)
    expected = set()
    for fp, _, name_line, seq, _ in world[5]:
        frag = {canon(seq[i:i + K])[0] for i in range(len(seq) - K + 1) if "N" not in seq[i:i + K]}
        scores = {}
        for km in frag:
            for t in index.get(km, ()):
                scores[t] = scores.get(t, 0) + 1
        if scores:
            top = max(scores.values())
            best = [t for t, v in scores.items() if v == top]
            sample = fp.rsplit("/", 1)[1].split("_S")[0]
            for t in best:
                expected.add((sample, name_line[1:].split(" ")[0], t, top, len(best)))
    got = {tuple(r) for r in kmers.match_reads(R.sample_reads(rd), kmers.target_kmers(models, ch)).collect()}
    assert got == expected


def test_contamination_screen_matches_python(spark, world):
    from pyspark.sql import functions as F

    from seqframe.functions import paths

    host, phage, _, _, _, reads = world
    ch, _, rd = _frames(spark, world)
    genomes = {"host": {"c1": host}, "phage_screen": {"p1": phage}}

    def hits(probe, genome):
        n = 0
        for contig in genomes[genome].values():
            for i in range(len(contig) - K + 1):
                w = contig[i:i + K]
                if w == probe or w == rc(probe):
                    n += 1
        return n

    fastq = rd.withColumn("read_name", paths.read_name(F.col("name_line")))
    got = {(r.file_path, r.genome): r for r in kmers.contamination_screen(fastq, ch, n=15).collect()}
    by_file = {}
    for fp, _, name_line, seq, _ in reads:
        by_file.setdefault(fp, []).append((name_line[1:].split(" ")[0], seq))
    for fp, rows in by_file.items():
        subset = sorted(rows, key=lambda x: (hashlib.md5(x[0].encode()).hexdigest(), x[0]))[:15]
        total = len(subset)
        per = [{g: hits(seq[:K], g) if "N" not in seq[:K] else 0 for g in genomes} for _, seq in subset]
        for g in genomes:
            row = got[(fp, g)]
            one_one = sum(1 for p in per if p[g] == 1 and sum(v > 0 for v in p.values()) == 1)
            no_hit = sum(1 for p in per if p[g] == 0)
            none = sum(1 for p in per if not any(p.values()))
            assert row.reads == total
            assert row.one_one == pytest.approx(100 * one_one / total)
            assert row.no_hit == pytest.approx(100 * no_hit / total)
            assert row.hit_none == pytest.approx(100 * none / total)


def test_adapter_content_matches_python(spark):
    # Made-up reads and adapters for the test.
    adapters = ["AGATCGGAAGAG", "CTGTCTCTTATA"]
    rows = [
        ("/f/a", 1, "@x", "ttagatcggaagagcc", "I" * 16),
        ("/f/a", 2, "@x", "CTGTCTCTTATACACA", "I" * 16),
        ("/f/a", 3, "@x", "ACGTACGT", "I" * 8),
        ("/f/a", 3, "@x", "ACGTACGT", "I" * 8),
    ]
    df = spark.createDataFrame(rows, "file_path string, record_no long, name_line string, seq string, qual string")
    listed = spark.createDataFrame([(a,) for a in adapters], "adapter string")
    got = {r.cycle: r.adapter_pct for r in read_qc.adapter_content(df.dropDuplicates(["file_path", "record_no"]), listed).collect()}
    starts = []
    for _, _, _, seq, _ in rows[:3]:
        found = [seq.upper().find(a) + 1 for a in adapters if a in seq.upper()]
        starts.append(min(found) if found else None)
    for cycle in range(1, 17):
        expected = 100 * sum(1 for s in starts if s is not None and s <= cycle) / 3
        assert got[cycle] == pytest.approx(expected)


def test_approximate_counts_close_to_exact(spark):
    rng = random.Random(2)
    seqs = ["".join(rng.choice("ACGT") for _ in range(50)) for _ in range(3000)]
    rows = [("/f/a", i, "@x", rng.choice(seqs), "".join(chr(33 + rng.randint(2, 40)) for _ in range(50))) for i in range(8000)]
    df = spark.createDataFrame(rows, "file_path string, record_no long, name_line string, seq string, qual string")
    exact = len({r[3][:50] for r in rows})
    approx = read_qc.distinct_sequences_approx(df).first()
    assert approx.reads == 8000
    assert abs(approx.distinct_approx - exact) <= 0.02 * exact
    q = {r.cycle: r for r in read_qc.quality_quantiles_approx(df).collect()}
    e = {r.cycle: r for r in read_qc.quality_by_cycle(df).collect()}
    for cycle in (1, 25, 50):
        values = sorted(ord(r[4][cycle - 1]) - 33 for r in rows)

        def rank(v):
            return sum(1 for x in values if x <= v)

        for p, col in ((0.5, "p50"), (0.9, "p90")):
            assert abs(rank(q[cycle][col]) - rank(e[cycle][col])) <= 0.01 * len(values) + values.count(q[cycle][col])


def _windows(seq):
    return [(i, seq[i:i + K]) for i in range(len(seq) - K + 1) if "N" not in seq[i:i + K]]


def _plain_matches(world):
    """Sample, targets and sequence of each matched fragment, compared one by one."""
    held = {t: {canon(w)[0] for _, w in _windows(s)} for t, s in world[4].items()}
    found = []
    for path, _, _, seq, _ in world[5]:
        own = {canon(w)[0] for _, w in _windows(seq)}
        scores = {t: len(own & k) for t, k in held.items()}
        top = max(scores.values())
        if top:
            found.append((path.rsplit("/", 1)[1].split("_S")[0], sorted(t for t, n in scores.items() if n == top), seq))
    return found


def test_results_built_on_matches(spark, world):
    """Classes, library type and start profile, each worked out fragment by fragment."""
    from collections import Counter

    from seqframe.operators import quant
    from seqframe.sources import reads as R

    ch, models, rd = _frames(spark, world)
    reads = R.sample_reads(rd).checkpoint()
    matches = kmers.match_reads(reads, kmers.target_kmers(models, ch)).checkpoint()
    index = kmers.kmer_index(models, ch).checkpoint()
    plain = _plain_matches(world)

    classes = Counter((sample, tuple(targets)) for sample, targets, _ in plain)
    assert {(r.sample_id, tuple(r.targets)): r.fragments for r in quant.equivalence_classes(matches).collect()} == classes

    votes, starts = Counter(), Counter()
    for sample, targets, seq in plain:
        if len(targets) > 1:
            continue
        target = world[4][targets[0]]
        hits = [(o, w, p, t) for o, w in _windows(seq) for p, t in _windows(target) if canon(w)[0] == canon(t)[0]]
        sense = sum(w == t for _, w, _, t in hits)
        votes[sample, "sense" if 2 * sense > len(hits) else "antisense"] += 2 * sense != len(hits)
        start = min(max(min(p + 1 - o for o, _, p, _ in hits), 1), len(target))
        starts[sample, 20 * (start - 1) // len(target) + 1] += 1
    for r in kmers.library_type(reads, matches, index).collect():
        a, b = votes[r.sample_id, "sense"], votes[r.sample_id, "antisense"]
        kind = "stranded_forward" if a >= 0.9 * (a + b) else "stranded_reverse" if b >= 0.9 * (a + b) else "unstranded"
        assert (r.sense, r.antisense, r.library_type) == (a, b, kind)
    profile = kmers.read_start_profile(reads, matches, index, models).collect()
    assert len(profile) == 20 * len({r.sample_id for r in profile})
    for r in profile:
        used = sum(n for (s, _), n in starts.items() if s == r.sample_id)
        assert (r.reads, r.share) == (starts[r.sample_id, r.bin], pytest.approx(starts[r.sample_id, r.bin] / used))


def test_gene_abundance_by_hand(spark):
    from seqframe.operators import quant

    transcripts = spark.createDataFrame(
        [("s", "t1", 10.0, 100.0, 3.0, 6.0), ("s", "t2", 5.0, 300.0, 1.0, 2.0), ("s", "t3", 0.0, 50.0, 0.0, 0.0), ("s", "lost", 9.0, 9.0, 9.0, 9.0)],
        "sample_id string, target_id string, expected_count double, effective_length double, tpm double, fpkm double",
    )
    genes = spark.createDataFrame([("t1", "G", "N"), ("t2", "G", "N"), ("t3", "H", None)], "target_id string, gene_id string, gene_name string")
    lengths = spark.createDataFrame([("t1", 200), ("t2", 400), ("t3", 90)], "transcript_id string, length long")
    found = {r.gene_label: tuple(r)[2:] for r in quant.gene_abundance(transcripts, genes, lengths).collect()}
    assert found == {"G_N": (15.0, 4.0, 8.0, 250.0, 150.0), "H": (0.0, 0.0, 0.0, None, None)}


def test_inner_distances_by_hand(spark):
    """Mates 100 bases apart: on the genome, and inside a transcript whose intron takes 60 of them; and mates that overlap."""
    from seqframe.operators import mates

    rows = [("f", "genome", 1000, "10M", 1110, "10M"), ("f", "spliced", 2000, "10M", 2110, "10M"), ("f", "overlap", 3000, "10M", 3005, "10M")]
    table = spark.createDataFrame(
        [(f, q, 1, False, "c", a, x, "c", b, y) for f, q, a, x, b, y in rows],
        "file_path string, qname string, hi int, orphan boolean, rname_1 string, pos_1 long, cigar_1 string, rname_2 string, pos_2 long, cigar_2 string",
    )
    exons = spark.createDataFrame([("t", "c", 1990, 2029), ("t", "c", 2090, 2200)], "transcript_id string, contig string, start long, end long")
    found = mates.inner_distances(table, exons).collect()
    assert sorted(r[-1] for r in found) == [-5, 40, 100]


def _shuffle_keys(df):
    """Column names of each shuffle by key in the plan."""
    import contextlib
    import io
    import re

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain()
    return [re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text.getvalue())]


def test_transcripts_are_spliced_in_one_shuffle(spark, world):
    """Bases are shuffled by transcript, not by exon first."""
    from seqframe.sources import genome

    ch, models, _ = _frames(spark, world)
    keys = _shuffle_keys(genome.transcript_sequences(models, ch))
    assert ["transcript_id"] in keys
    assert not [k for k in keys if {"start", "end"} <= set(k)]


def test_matches_are_shuffled_once_by_fragment(spark):
    """The targets found for a fragment travel together and are not shuffled again to choose the best."""
    reads = spark.createDataFrame([("s", "r", 1, "ACGTTGCA" * 8)], "sample_id string, read_name string, mate int, seq string")
    targets = spark.createDataFrame([("ACGTTGCA" * 3 + "ACGTTGC", "t")], "kmer string, target_id string")
    # One shuffle brings the mates together, the other the hits of the fragment.
    keys = [k for k in _shuffle_keys(kmers.match_reads(reads, targets)) if "read_name" in k]
    assert keys == [["sample_id", "read_name"]] * 2
