"""Written outputs of the jobs, read back and compared with their sources."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from seqframe.plans import alignment_qc
from seqframe.sources.tables import read_table


def test_sorted_alignments_answer_region_reads(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/sorted"
    ordered = alignment_qc.sort_alignments(spark, root, out)
    raw = read_table(spark, root, "alignment_records")
    assert ordered.count() == raw.count()
    stored = spark.read.parquet(out)
    assert stored.count() == raw.count()
    assert stored.filter((F.col("flag").bitwiseAND(0x400)) != 0).count() > 0
    sample = stored.select("sample_id").first().sample_id
    bam = f"{sample}_Aligned.sortedByCoord.out.bam"
    region = stored.filter((F.col("sample_id") == sample) & (F.col("rname") == "chr1") & F.col("pos").between(1000, 50000))
    expected = raw.filter(F.col("file_path").endswith("/" + bam) & (F.col("rname") == "chr1") & F.col("pos").between(1000, 50000))
    cols = ["file_path", "qname", "rname", "pos", "cigar", "tags"]
    assert sorted(region.select(*cols).collect()) == sorted(expected.select(*cols).collect())
    first = ordered.select("sample_id", "rname", "pos").take(5)
    assert first == sorted(first, key=lambda r: (r.sample_id, r.rname == "*", r.rname, r.pos))


def test_marked_records_keep_every_row(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    metrics = alignment_qc.duplicate_marking_job(spark, root, f"{scratch}/dups")
    marked = spark.read.parquet(f"{scratch}/dups/records")
    raw = read_table(spark, root, "alignment_records")
    assert marked.count() == raw.count()
    calls = alignment_qc.mark_duplicates(spark, root).filter("is_duplicate")
    flagged = marked.filter((F.col("flag").bitwiseAND(0x400)) != 0).select("file_path", "qname").distinct()
    assert flagged.count() == calls.select("file_path", "qname").distinct().count()
    assert spark.read.parquet(f"{scratch}/dups/metrics").count() == metrics.count()


def test_count_matrix_export_layout(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    counts = alignment_qc.count_matrix_export(spark, root, output=f"{scratch}/matrix")
    files = [f for f in glob.glob(f"{scratch}/matrix/*/part-*") if os.path.getsize(f) > 0]
    assert files
    total_genes = 0
    for f in files:
        with open(f) as fh:
            lines = fh.read().splitlines()
        assert lines[0].startswith("# ")
        header = lines[1].split("\t")
        assert header[:8] == ["Geneid", "Chr", "Start", "End", "Strand", "Length", "gene_name", "gene_type"]
        assert all(h.endswith("_Aligned.sortedByCoord.out.bam") for h in header[8:])
        total_genes += len(lines) - 2
    per_project = counts.select("project_id", "gene_id").distinct().count()
    assert total_genes == per_project


def test_large_matrix_is_written_in_parts(spark, scratch):
    from seqframe.operators import matrices

    cells = [(f"g{g:03d}", f"s{s}", g * s) for g in range(200) for s in range(3) if g % 7 or s]
    table = spark.createDataFrame(cells, "gene_id string, sample_id string, n int")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        matrices.write_matrix(table, "n", f"{scratch}/wide", comment="made up")
    finally:
        spark.conf.set(setting, before)
    parts = sorted(glob.glob(f"{scratch}/wide/group=all/part-*"))
    assert len(parts) > 1
    lines = "".join(open(p).read() for p in parts).splitlines()
    assert lines[:2] == ["# made up", "gene_id\ts0\ts1\ts2"]
    assert lines[2:] == [f"g{g:03d}\t{0 if g % 7 else ''}\t{g}\t{2 * g}" for g in range(200)]
