"""Marker genes, sample similarity, RNA integrity and project sheets against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seqframe.functions import paths, sam
from seqframe.operators import coverage, integrity, markers, project_sheets, similarity
from seqframe.plans import alignment_qc
from seqframe.sources import annotation, sheets
from seqframe.sources.tables import read_table


def _plain_markers(tpm, classes):
    """Every pair of samples compared, ties counted value by value."""
    genes = sorted({g for _, g in tpm})
    out = {}
    for cls in set(classes.values()):
        ins = [s for s in classes if classes[s] == cls]
        outs = [s for s in classes if classes[s] != cls]
        tests = []
        for g in genes:
            x, y = [tpm.get((s, g), 0.0) for s in ins], [tpm.get((s, g), 0.0) for s in outs]
            if not y:
                out[cls, g] = (len(x), 0, None, None, None, None)
                continue
            change = sum(math.log2(v + 1) for v in x) / len(x) - sum(math.log2(v + 1) for v in y) / len(y)
            u = sum((a > b) + (a == b) / 2 for a in x for b in y)
            n, both = len(x) + len(y), x + y
            ties = sum(both.count(v) ** 3 - both.count(v) for v in set(both))
            var = len(x) * len(y) / 12 * (n + 1 - ties / (n * (n - 1)))
            p = 1.0 if len(set(both)) == 1 else math.erfc(abs(u - len(x) * len(y) / 2) / math.sqrt(2 * var))
            tests.append((p, g))
            out[cls, g] = (len(x), len(y), change, u / (len(x) * len(y)), p)
        for p, g in tests:
            steps = [q * len(tests) / sum(r <= q for r, _ in tests) for q, _ in tests if q >= p]
            out[cls, g] += (min(steps),)
    return out


@pytest.mark.parametrize("labels", [["Uro", "GU", "Mes"], ["Uro", "GU"], ["Uro"]])
def test_marker_genes_equal_pairwise_comparison(spark, labels):
    rng = random.Random(len(labels))
    classes = {f"s{i}": labels[i % len(labels)] for i in range(11)}
    tpm = {(s, f"g{g}"): float(rng.choice([0, 1, 1, 2, 5])) for s in classes for g in range(12) if rng.random() < 0.7}
    tpm |= {(s, "even"): 3.0 for s in classes} | {("unclassed", "alone"): 9.0, ("unclassed", "g1"): 7.0}
    rows = spark.createDataFrame([(*k, v) for k, v in tpm.items()], "sample_id string, gene_id string, tpm double")
    calls = spark.createDataFrame([*classes.items(), ("unclassed", None)], "sample_id string, main_class string")
    got = {(r.main_class, r.gene_id): tuple(r)[2:] for r in markers.marker_genes(rows, calls).collect()}
    expected = _plain_markers(tpm, classes)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-9), key
    if len(labels) == 2:
        assert all(got["Uro", g][3] + got["GU", g][3] == pytest.approx(1) for _, g in got)


def test_gene_tpm_sums_files_and_skips_copies(spark):
    rows = [("/a/S1.genes.results", "g", 1.5), ("/a/S1.genes.results", "g", 1.5), ("/b/S1.genes.results", "g", 2.0)]
    df = spark.createDataFrame(rows, "file_path string, gene_id string, tpm double")
    assert [tuple(r) for r in markers.gene_tpm(df).collect()] == [("S1", "g", 3.5)]


def test_similarity_is_the_same_for_any_block_size(spark):
    rng = random.Random(5)
    values = {f"s{i:02}": [rng.choice([0.0, 0.0, 1.0, 4.0, 9.5]) for _ in range(30)] for i in range(13)}
    values["twin"] = values["s03"]
    values["silent"] = [None] * 30
    rows = [(s, f"g{g}", v) for s, vs in values.items() for g, v in enumerate(vs)]
    fpkm = spark.createDataFrame(rows, "sample_id string, gene_id string, fpkm double")
    results = [
        {(r.sample_a, r.sample_b): tuple(r)[2:] for r in similarity.sample_similarity(fpkm, size).collect()} for size in (3, 64)
    ]
    assert len(results[0]) == 15 * 14 // 2 and results[0].keys() == results[1].keys()
    for pair, value in results[0].items():
        assert value == pytest.approx(results[1][pair])
        a, b = ([v or 0.0 for v in values[s]] for s in pair)
        assert pair[0] < pair[1]
        assert value[:2] == (sum(x > 0 < y for x, y in zip(a, b)), sum(x > 0 or y > 0 for x, y in zip(a, b)))
        assert (value[2] is None) == ("silent" in pair)
    assert results[0]["s03", "twin"][2] == pytest.approx(1)


def test_similarity_of_no_samples_is_empty(spark):
    empty = spark.createDataFrame([], "sample_id string, gene_id string, fpkm double")
    assert similarity.sample_similarity(empty).collect() == []


def test_even_cover_is_whole_and_one_base_is_not(spark):
    models = spark.createDataFrame(
        [("t", "c", 40, [(1, 20), (101, 120)])],
        "transcript_id string, contig string, length bigint, exons array<struct<start:bigint,end:bigint>>",
    )
    runs = spark.createDataFrame(
        [("even", "c", 1, 20, 3), ("even", "c", 101, 120, 3), ("point", "c", 7, 7, 50), ("point", "c", 30, 40, 9)],
        "sample_id string, contig string, start bigint, end bigint, depth int",
    )
    got = {r.sample_id: r.integrity for r in integrity.transcript_integrity(runs, models).collect()}
    assert got == pytest.approx({"even": 100.0, "point": 2.5})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_integrity_equals_depth_base_by_base(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    records = read_table(spark, root, "alignment_records")
    models = annotation.transcripts(read_table(spark, root, "refflat_models")).collect()
    depth = defaultdict(lambda: defaultdict(int))
    for r in coverage.coverage_runs(coverage.primary_blocks(records)).collect():
        for p in range(r.start, r.end + 1):
            depth[r.sample_id, r.contig][p] = r.depth
    reads = defaultdict(list)
    kept = records.dropDuplicates().filter(sam.primary_mapped(F.col("flag"))).select(
        paths.sample_from_bam(F.col("file_path")).alias("s"), "rname", sam.aligned_blocks(F.col("pos"), F.col("cigar")).alias("b")
    )
    for r in kept.collect():
        reads[r.s, r.rname].append([(b.start, b.end) for b in r.b])
    expected = {}
    for sample in {s for s, _ in reads}:
        values = []
        for m in models:
            touching = sum(any(s <= e.end and t >= e.start for s, t in blocks for e in m.exons) for blocks in reads.get((sample, m.contig), []))
            if touching >= 10:
                cover = [depth[sample, m.contig].get(p, 0) for e in m.exons for p in range(e.start, e.end + 1)]
                total = sum(cover)
                values.append(100 * math.exp(-sum(d / total * math.log(d / total) for d in cover if d)) / len(cover))
        expected[sample] = (len(values), sum(values) / len(values) if values else None)
    got = {r.sample_id: (r.transcripts, r.mean_integrity) for r in alignment_qc.rna_integrity_job(spark, root).collect()}
    assert {s: v for s, v in got.items() if v[0]}.keys() == {s for s, v in expected.items() if v[0]}
    for sample, value in expected.items():
        assert got[sample] == pytest.approx(value)


def _pooled(spark):
    # A made-up pooled sheet: two projects, a repeated line, a quoted description and no project on one line.
    text = '''[Header]
ProjectId,pool_1
PairedEnd,true
[Reads]
51
[Data]
Sample_ID,Sample_Name,Sample_Project,Description,bam
a,first,P1,"x, ""y""",old.bam
b,second,P2,,
a,first,P1,"x, ""y""",old.bam
c,third,,,
,,P1,nobody,'''.split("\n")
    return spark.createDataFrame([("/runs/s.csv", i, line) for i, line in enumerate(text, 1)], "sheet_path string, line_no bigint, line string")


def test_project_sheets_read_back_as_their_own_samples(spark):
    lines = _pooled(spark)
    samples = project_sheets.project_samples(lines)
    assert {(r.project_id, r.sample_id, r.number) for r in samples.collect()} == {("P1", "a", 1), ("P2", "b", 2), ("pool_1", "c", 3)}
    written = {r.project_id: r.text for r in project_sheets.project_sheets(lines, samples).collect()}
    assert written["P1"].split("\n") == [
        "[Header]", "ProjectID,P1", "PairedEnd,true", "[Reads]", "51", "[Data]",
        "Sample_ID,Sample_Name,Sample_Project,Description,bam,fastq_1,fastq_2",
        'a,a,P1,"x, ""y""",a_Aligned.sortedByCoord.out.bam,a_S1_L001_R1_001.fastq.gz,a_S1_L001_R2_001.fastq.gz',
    ]
    back = spark.createDataFrame(
        [(project, i, line) for project, text in written.items() for i, line in enumerate(text.split("\n"), 1)],
        "sheet_path string, line_no bigint, line string",
    )
    read = {(r.project_id, r.sample_id, r.sample_name, r.fastq_1, r.bam) for r in sheets.intake(back).collect()}
    assert read == {(r.project_id, r.sample_id, r.sample_id, r.fastq_1, r.bam) for r in samples.collect()}
