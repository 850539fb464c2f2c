"""Alignment quality-control queries over a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.operators import alignment_qc, coverage, counting, duplicates, integrity, mates
from seqframe.operators.matrices import write_count_matrix
from seqframe.sources import annotation, sheets
from seqframe.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alignment_records")


def _models(spark: SparkSession, root: str) -> DataFrame:
    return annotation.transcripts(read_table(spark, root, "refflat_models"))


def _features(spark: SparkSession, root: str) -> DataFrame:
    return annotation.parse_gtf(read_table(spark, root, "gtf_records"))


def _samples(records: DataFrame) -> DataFrame:
    return counting.sample_ids(records)


def alignment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-sample mapping summary against the FASTQ read totals."""
    return alignment_qc.alignment_summary(_records(spark, root), read_table(spark, root, "fastq_records"))


def pair_mates(spark: SparkSession, root: str) -> DataFrame:
    """Both mates of every aligned fragment, orphans kept."""
    return mates.pair_mates(_records(spark, root))


def mark_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate call of every primary mapped record."""
    return duplicates.mark_duplicates(_records(spark, root))


def duplication_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-file duplication metrics and estimated library size."""
    records = _records(spark, root)
    return duplicates.duplication_metrics(records, duplicates.fragment_calls(records))


def duplicate_marking_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Mark duplicates in every alignment file; returns per-file metrics.

    With ``output``, writes every record (nothing removed, 0x400 set on
    duplicates) partitioned by sample, and the metrics, below it.
    """
    records = _records(spark, root)
    calls = duplicates.fragment_calls(records)
    metrics = duplicates.duplication_metrics(records, calls)
    if output:
        out = output.rstrip("/")
        marked = duplicates.marked_records(records, duplicates.mark_duplicates(records))
        marked.withColumn("sample_id", paths.sample_from_bam(F.col("file_path"))).write.mode("overwrite").partitionBy(
            "sample_id"
        ).parquet(f"{out}/records")
        metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return metrics


def sort_alignments(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every record with its sample, in coordinate order (unmapped last).

    With ``output``, writes the duplicate-marked records (0x400 set, nothing
    removed) partitioned by sample, range-ordered within each sample so
    Parquet row-group statistics prune region reads; sorting runs after
    marking so the stored order is final.
    """
    raw = _records(spark, root)
    records = raw.withColumn("sample_id", paths.sample_from_bam(F.col("file_path")))
    order = [F.col("sample_id"), (F.col("rname") == "*").alias("_unmapped"), F.col("rname"), F.col("pos"),
             F.col("qname"), F.col("flag")]
    cols = ["sample_id", "file_path", "qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen",
            "seq", "qual", "tags"]
    ordered = records.orderBy(*order).select(*cols)
    if output:
        marked = duplicates.marked_records(raw, duplicates.mark_duplicates(raw)).withColumn(
            "sample_id", paths.sample_from_bam(F.col("file_path"))
        )
        (
            marked.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .select(*cols)
            .write.mode("overwrite")
            .partitionBy("sample_id")
            .parquet(output)
        )
    return ordered


def read_origin(spark: SparkSession, root: str) -> DataFrame:
    """Exonic, intronic and intergenic primary records per sample; features without a gene id count too."""
    feats = _features(spark, root)
    return alignment_qc.read_origin(
        _records(spark, root), feats.filter(F.col("feature") == "exon"), feats.filter(F.col("feature") == "gene")
    )


def strand_specificity(spark: SparkSession, root: str, strand_mode: int = 2) -> DataFrame:
    """Records on the expected and wrong strand per sample."""
    return alignment_qc.strand_specificity(_records(spark, root), annotation.genes(_features(spark, root)), strand_mode)


def base_region_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Aligned bases by annotation region per sample."""
    return alignment_qc.base_regions(_records(spark, root), _models(spark, root))


def coverage_runs(spark: SparkSession, root: str) -> DataFrame:
    """Maximal constant-depth runs per sample and contig."""
    return coverage.coverage_runs(coverage.primary_blocks(_records(spark, root)))


def coverage_bias(spark: SparkSession, root: str) -> DataFrame:
    """Median coverage variation and end bias over the best-covered transcripts."""
    records = _records(spark, root)
    runs = coverage.coverage_runs(coverage.primary_blocks(records))
    return coverage.coverage_bias(runs, _models(spark, root), _samples(records))


def rna_integrity_job(spark: SparkSession, root: str, min_reads: int = integrity.MIN_READS, output: str | None = None) -> DataFrame:
    """Evenness of read cover along transcripts per sample, beside the RIN of its sample sheet.

    With ``output``, also writes the integrity of every transcript below it.
    """
    records, models = _records(spark, root), _models(spark, root)
    per_transcript = integrity.transcript_integrity(coverage.coverage_runs(coverage.primary_blocks(records)), models)
    reads = integrity.transcript_reads(records, models)
    if output:
        per_transcript.join(reads, ["sample_id", "transcript_id"]).write.mode("overwrite").parquet(output)
    return integrity.rna_integrity(
        reads, per_transcript, _samples(records), sheets.intake(read_table(spark, root, "sheet_lines")), min_reads
    )


def gene_body_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Depth at 100 points along transcripts, summed, per sample."""
    records = _records(spark, root)
    runs = coverage.coverage_runs(coverage.primary_blocks(records))
    return coverage.gene_body_coverage(runs, _models(spark, root), _samples(records))


def inner_distance_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of mate inner distances per sample."""
    records = _records(spark, root)
    exons = annotation.transcript_exons(_models(spark, root))
    return mates.inner_distance_histogram(mates.inner_distances(mates.pair_mates(records), exons), _samples(records))


def splice_junctions(spark: SparkSession, root: str) -> DataFrame:
    """Junction support, annotation and motif per sample."""
    return alignment_qc.splice_junctions(
        _records(spark, root), annotation.transcript_introns(_models(spark, root)), read_table(spark, root, "genome_chunks")
    )


def junction_saturation(spark: SparkSession, root: str) -> DataFrame:
    """Junctions found in growing subsets of each sample's reads."""
    return alignment_qc.junction_saturation(_records(spark, root), annotation.transcript_introns(_models(spark, root)))


def control_sample_trend(spark: SparkSession, root: str, control: str = alignment_qc.DEFAULT_CONTROL) -> DataFrame:
    """Mapping levels of the control library per flow cell."""
    return alignment_qc.control_trend(_records(spark, root), control)


def rna_metrics_job(spark: SparkSession, root: str, strand_mode: int = 2, output: str | None = None) -> DataFrame:
    """Per-sample RNA metrics: region breakdown, strand specificity and coverage bias in one row."""
    records = _records(spark, root)
    models = _models(spark, root)
    regions = alignment_qc.base_regions(records, models)
    strand = alignment_qc.strand_specificity(records, annotation.genes(_features(spark, root)), strand_mode)
    bias = coverage.coverage_bias(coverage.coverage_runs(coverage.primary_blocks(records)), models, _samples(records))
    out = regions.join(strand, "sample_id", "full").join(bias, "sample_id", "left")
    if output:
        out.write.mode("overwrite").parquet(output)
    return out


def gene_body_and_insert_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Gene-body profile and inner-distance histogram per sample, as one long table.

    ``metric`` is ``gene_body`` (``x`` the point 1-100, ``value`` the depth)
    or ``inner_distance`` (``x`` the bin start, ``value`` the fragments).
    """
    records = _records(spark, root)
    models = _models(spark, root)
    samples = _samples(records)
    runs = coverage.coverage_runs(coverage.primary_blocks(records))
    body = coverage.gene_body_coverage(runs, models, samples).select(
        "sample_id", F.lit("gene_body").alias("metric"), F.col("percentile").alias("x"), F.col("coverage").alias("value")
    )
    dist = mates.inner_distance_histogram(
        mates.inner_distances(mates.pair_mates(records), annotation.transcript_exons(models)), samples
    ).select("sample_id", F.lit("inner_distance").alias("metric"), F.col("bin_start").alias("x"), F.col("fragments").alias("value"))
    out = body.unionByName(dist)
    if output:
        out.write.mode("overwrite").partitionBy("metric").parquet(output)
    return out


def count_matrix_export(spark: SparkSession, root: str, strand_mode: int = 0, output: str | None = None) -> DataFrame:
    """Gene counts per project (the BAM's project folder), long form; a TSV matrix per project with ``output``."""
    records = _records(spark, root)
    feats = _features(spark, root)
    exons = annotation.exons(feats)
    assigned = counting.assign_reads(records, exons, strand_mode)
    counts = counting.count_genes(assigned, counting.gene_table(exons), counting.sample_ids(records))
    projects = records.select(
        paths.sample_from_bam(F.col("file_path")).alias("sample_id"),
        F.substring_index(F.substring_index(F.col("file_path"), "/", -3), "/", 1).alias("project_id"),
    ).distinct()
    out = counts.join(projects, "sample_id")
    if output:
        spans = exons.groupBy("gene_id").agg(
            F.min("contig").alias("contig"), F.min("start").alias("start"), F.max("end").alias("end"),
            F.min("strand").alias("strand"),
        )
        write_count_matrix(out, spans, output, by="project_id")
    return out.select("project_id", "sample_id", "gene_id", "gene_name", "gene_type", "length", "count")


# Reference SQL (DuckDB, raw tables as views) for the plainly stated queries.
CONTROL_SAMPLE_TREND_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM alignment_records
           WHERE regexp_extract(file_path, '[^/]*$') = 'REFCTRL_01_Aligned.sortedByCoord.out.bam'),
t AS (SELECT split_part(qname, ':', 3) AS flowcell, flag,
             TRY_CAST(regexp_extract(tags, '(^|\t)NH:i:(-?\d+)', 2) AS INTEGER) AS nh,
             TRY_CAST(regexp_extract(tags, '(^|\t)nM:i:(-?\d+)', 2) AS INTEGER) AS nm FROM r)
SELECT flowcell, count(*) AS records, count(*) FILTER (WHERE flag & 256 = 0) AS "primary",
  100.0 * count(*) FILTER (WHERE flag & 260 = 0) / nullif(count(*) FILTER (WHERE flag & 256 = 0), 0) AS mapped_pct,
  100.0 * count(*) FILTER (WHERE flag & 260 = 0 AND nh > 1) / nullif(count(*) FILTER (WHERE flag & 260 = 0), 0) AS multi_pct,
  avg(nm) FILTER (WHERE flag & 260 = 0 AND nh = 1) AS mean_nm
FROM t GROUP BY 1
"""

PAIR_MATES_SQL = r"""
WITH r AS (SELECT DISTINCT file_path, qname, flag, rname, pos, cigar, tags FROM alignment_records
           WHERE flag & 1 = 1 AND flag & 4 = 0),
t AS (SELECT *, coalesce(TRY_CAST(regexp_extract(tags, '(^|\t)HI:i:(-?\d+)', 2) AS INTEGER), 1) AS hi FROM r),
g AS (SELECT file_path, qname, hi,
             min({'rname': rname, 'pos': pos, 'cigar': cigar, 'rev': flag & 16 <> 0}) FILTER (WHERE flag & 64 <> 0) AS m1,
             min({'rname': rname, 'pos': pos, 'cigar': cigar, 'rev': flag & 16 <> 0}) FILTER (WHERE flag & 128 <> 0) AS m2
      FROM t GROUP BY 1, 2, 3)
SELECT file_path, qname, hi, m1.rname AS rname_1, m1.pos AS pos_1, m1.cigar AS cigar_1, m1.rev AS reverse_1,
       m2.rname AS rname_2, m2.pos AS pos_2, m2.cigar AS cigar_2, m2.rev AS reverse_2,
       m1 IS NULL OR m2 IS NULL AS orphan
FROM g
"""

_BAM_SAMPLE = r"regexp_extract(file_path, '([^/]*)_Aligned\.sortedByCoord\.out\.bam$', 1)"

ALIGNMENT_SUMMARY_SQL = r"""
WITH r AS (SELECT DISTINCT file_path, qname, flag, rname, pos, cigar, tags FROM alignment_records WHERE flag & 260 = 0),
rec AS (SELECT """ + _BAM_SAMPLE + r""" AS sample_id, qname,
          coalesce(TRY_CAST(regexp_extract(tags, '(^|\t)NH:i:(-?\d+)', 2) AS INTEGER), 1) AS nh,
          TRY_CAST(regexp_extract(tags, '(^|\t)nM:i:(-?\d+)', 2) AS INTEGER) AS nm,
          list_sum(list_transform(regexp_extract_all(cigar, '(\d+)[M=X]', 1), lambda x: CAST(x AS BIGINT))) AS bases,
          len(regexp_extract_all(cigar, '\d+N')) AS n_splices FROM r),
q AS (SELECT sample_id, qname, max(nh) AS nh FROM rec GROUP BY 1, 2),
s AS (SELECT sample_id, count(*) FILTER (WHERE nh = 1) AS unique_reads, count(*) FILTER (WHERE nh > 1) AS multi_reads
      FROM q GROUP BY 1),
u AS (SELECT sample_id, sum(nm) AS nm, sum(bases) AS bases, sum(n_splices) AS splices FROM rec
      WHERE (sample_id, qname) IN (SELECT (sample_id, qname) FROM q WHERE nh = 1) GROUP BY 1),
fp AS (SELECT regexp_extract(file_path, '([^/]+)_S\d+_L\d+_R0*1_001\.fastq\.gz$', 1) AS sample_id,
              regexp_extract(name_line, '^@?([^ ]*)', 1) AS name FROM fastq_records),
names AS (SELECT * FROM fp UNION SELECT """ + _BAM_SAMPLE + r""", qname FROM alignment_records),
i AS (SELECT sample_id, count(*) AS input_reads FROM names GROUP BY 1),
files AS (SELECT DISTINCT """ + _BAM_SAMPLE + r""" AS sample_id FROM alignment_records)
SELECT files.sample_id, i.input_reads, coalesce(s.unique_reads, 0) AS unique_reads, coalesce(s.multi_reads, 0) AS multi_reads,
       100.0 * coalesce(s.unique_reads, 0) / nullif(i.input_reads, 0) AS unique_pct,
       100.0 * coalesce(s.multi_reads, 0) / nullif(i.input_reads, 0) AS multi_pct,
       CASE WHEN u.bases > 0 THEN 100.0 * u.nm / u.bases END AS mismatch_pct,
       CAST(coalesce(u.splices, 0) AS BIGINT) AS splices
FROM files LEFT JOIN s USING (sample_id) LEFT JOIN u USING (sample_id) LEFT JOIN i USING (sample_id)
"""

# Aligned blocks of distinct primary mapped records, the plain way.
_PRIMARY_BLOCKS = r"""
WITH r AS (SELECT DISTINCT file_path, qname, flag, rname, pos, cigar, tags FROM alignment_records WHERE flag & 260 = 0),
k AS (SELECT *, row_number() OVER () AS rec FROM r),
ops AS (SELECT rec, file_path, flag, rname, pos,
               unnest(regexp_extract_all(cigar, '(\d+[MIDNSHP=X])')) AS tok,
               generate_subscripts(regexp_extract_all(cigar, '(\d+[MIDNSHP=X])'), 1) AS i FROM k),
o AS (SELECT *, CAST(left(tok, length(tok) - 1) AS BIGINT) AS n, right(tok, 1) AS op FROM ops),
c AS (SELECT *, coalesce(sum(CASE WHEN op IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END)
               OVER (PARTITION BY rec ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM o),
b AS (SELECT rec, file_path, flag, rname, pos + before AS s, pos + before + n - 1 AS e FROM c WHERE op IN ('M', '=', 'X')),
gtf AS (SELECT seqname, feature, start, "end", strand, regexp_extract(attribute, 'gene_id "([^"]*)"', 1) AS gene_id
        FROM gtf_records),
samples AS (SELECT DISTINCT """ + _BAM_SAMPLE + r""" AS sample_id FROM alignment_records)"""

READ_ORIGIN_SQL = _PRIMARY_BLOCKS + r""",
ex AS (SELECT DISTINCT b.rec FROM b JOIN gtf ON gtf.feature = 'exon' AND gtf.seqname = b.rname
       AND b.s <= gtf."end" AND gtf.start <= b.e),
it AS (SELECT DISTINCT b.rec FROM b JOIN gtf ON gtf.feature = 'gene' AND gtf.seqname = b.rname
       AND b.s >= gtf.start AND b.e <= gtf."end"),
cls AS (SELECT """ + _BAM_SAMPLE + r""" AS sample_id,
               CASE WHEN ex.rec IS NOT NULL THEN 'exonic' WHEN it.rec IS NOT NULL THEN 'intronic' ELSE 'intergenic' END AS origin
        FROM k LEFT JOIN ex USING (rec) LEFT JOIN it USING (rec)),
n AS (SELECT sample_id, origin, count(*) AS records FROM cls GROUP BY 1, 2),
g AS (SELECT * FROM samples CROSS JOIN (VALUES ('exonic'), ('intronic'), ('intergenic')) t(origin))
SELECT g.sample_id, g.origin, coalesce(n.records, 0) AS records FROM g LEFT JOIN n USING (sample_id, origin)
"""

STRAND_SPECIFICITY_SQL = _PRIMARY_BLOCKS + r""",
hit AS (SELECT DISTINCT b.rec, b.file_path, b.flag, gtf.gene_id, gtf.strand FROM b JOIN gtf ON gtf.feature = 'gene'
        AND gtf.gene_id <> '' AND gtf.seqname = b.rname AND b.s <= gtf."end" AND gtf.start <= b.e),
one AS (SELECT rec, file_path, flag, min(strand) AS strand FROM hit GROUP BY 1, 2, 3 HAVING count(*) = 1),
v AS (SELECT """ + _BAM_SAMPLE + r""" AS sample_id,
             NOT ((((flag & 16) <> 0) = (strand = '-')) <> ((flag & 128) <> 0)) AS correct FROM one),
n AS (SELECT sample_id, count(*) FILTER (WHERE correct) AS correct, count(*) FILTER (WHERE NOT correct) AS incorrect
      FROM v GROUP BY 1)
SELECT s.sample_id, coalesce(n.correct, 0) AS correct, coalesce(n.incorrect, 0) AS incorrect,
       100.0 * coalesce(n.correct, 0) / nullif(coalesce(n.correct, 0) + coalesce(n.incorrect, 0), 0) AS pct_correct
FROM samples s LEFT JOIN n USING (sample_id)
"""

COVERAGE_RUNS_SQL = _PRIMARY_BLOCKS + r""",
p AS (SELECT """ + _BAM_SAMPLE + r""" AS sample_id, rname AS contig, unnest(generate_series(CAST(s AS BIGINT), CAST(e AS BIGINT))) AS p FROM b),
d AS (SELECT sample_id, contig, p, count(*) AS depth FROM p GROUP BY 1, 2, 3),
g AS (SELECT *, p - row_number() OVER (PARTITION BY sample_id, contig, depth ORDER BY p) AS grp FROM d)
SELECT sample_id, contig, min(p) AS start, max(p) AS "end", CAST(depth AS INTEGER) AS depth
FROM g GROUP BY sample_id, contig, depth, grp
"""

_JUNCTIONS = r"""
WITH r AS (SELECT DISTINCT file_path, qname, flag, rname, pos, cigar, tags FROM alignment_records WHERE flag & 4 = 0),
k AS (SELECT *, row_number() OVER () AS rec,
             coalesce(TRY_CAST(regexp_extract(tags, '(^|\t)NH:i:(-?\d+)', 2) AS INTEGER), 1) AS nh FROM r),
ops AS (SELECT rec, file_path, qname, rname, pos, nh,
               unnest(regexp_extract_all(cigar, '(\d+[MIDNSHP=X])')) AS tok,
               generate_subscripts(regexp_extract_all(cigar, '(\d+[MIDNSHP=X])'), 1) AS i FROM k),
o AS (SELECT *, CAST(left(tok, length(tok) - 1) AS BIGINT) AS n, right(tok, 1) AS op FROM ops),
c AS (SELECT *, coalesce(sum(CASE WHEN op IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END)
               OVER (PARTITION BY rec ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM o),
j AS (SELECT """ + _BAM_SAMPLE + r""" AS sample_id, qname, rname AS contig, pos + before AS start, pos + before + n - 1 AS "end", nh
      FROM c WHERE op = 'N'),
jn AS (SELECT sample_id, contig, start, "end", count(*) FILTER (WHERE nh = 1) AS unique_reads,
              count(*) FILTER (WHERE nh > 1) AS multi_reads FROM j GROUP BY 1, 2, 3, 4),
m AS (SELECT DISTINCT ON (name) name, chrom, string_split(regexp_replace(exon_starts, ',$', ''), ',') AS s,
             string_split(regexp_replace(exon_ends, ',$', ''), ',') AS e FROM refflat_models),
ex AS (SELECT name, chrom, CAST(unnest(s) AS BIGINT) + 1 AS xs, CAST(unnest(e) AS BIGINT) AS xe FROM m WHERE len(s) = len(e)),
ord AS (SELECT *, lead(xs) OVER (PARTITION BY name ORDER BY xs, xe) AS next_start FROM ex),
intr AS (SELECT DISTINCT chrom AS contig, xe + 1 AS start, next_start - 1 AS "end" FROM ord
         WHERE next_start IS NOT NULL AND xe + 1 <= next_start - 1)"""

SPLICE_JUNCTIONS_SQL = _JUNCTIONS + r""",
ch AS (SELECT DISTINCT contig, chunk_offset, upper(seq) AS seq FROM genome_chunks WHERE genome = 'host'),
base AS (SELECT s.contig, s.start, s."end", s.k, substring(ch.seq, CAST(s.p - ch.chunk_offset + 1 AS INTEGER), 1) AS b
         FROM (SELECT DISTINCT contig, start, "end", unnest([1, 2, 3, 4]) AS k,
                      unnest([start, start + 1, "end" - 1, "end"]) AS p FROM jn) s
         JOIN ch ON ch.contig = s.contig AND s.p >= ch.chunk_offset AND s.p < ch.chunk_offset + length(ch.seq)),
mot AS (SELECT contig, start, "end", CASE WHEN count(*) = 4 THEN
          string_agg(b, '' ORDER BY k)[1:2] || '/' || string_agg(b, '' ORDER BY k)[3:4] END AS motif
        FROM base GROUP BY 1, 2, 3)
SELECT jn.sample_id, jn.contig, jn.start, jn."end", jn.unique_reads, jn.multi_reads,
       CASE WHEN EXISTS (SELECT 1 FROM intr WHERE intr.contig = jn.contig AND intr.start = jn.start AND intr."end" = jn."end") THEN 'known'
            WHEN EXISTS (SELECT 1 FROM intr WHERE intr.contig = jn.contig AND (intr.start = jn.start OR intr."end" = jn."end")) THEN 'partial'
            ELSE 'novel' END AS annotation,
       mot.motif,
       coalesce(mot.motif IN ('GT/AG', 'CT/AC', 'GC/AG', 'CT/GC', 'AT/AC', 'GT/AT'), false) AS canonical
FROM jn LEFT JOIN mot USING (contig, start, "end")
"""

_REFFLAT_EXONS = r"""m AS (SELECT DISTINCT ON (name) *, string_split(regexp_replace(exon_starts, ',$', ''), ',') AS xs_list,
             string_split(regexp_replace(exon_ends, ',$', ''), ',') AS xe_list FROM refflat_models),
x AS (SELECT name, chrom, strand, tx_start, tx_end, cds_start, cds_end, CAST(unnest(xs_list) AS BIGINT) + 1 AS xs,
             CAST(unnest(xe_list) AS BIGINT) AS xe FROM m WHERE len(xs_list) = len(xe_list))"""

GENE_BODY_COVERAGE_SQL = _PRIMARY_BLOCKS + ",\n" + _REFFLAT_EXONS + r""",
depth AS (SELECT """ + _BAM_SAMPLE + r""" AS sample_id, rname AS contig, p, count(*) AS d FROM
          (SELECT file_path, rname, unnest(generate_series(CAST(s AS BIGINT), CAST(e AS BIGINT))) AS p FROM b) GROUP BY 1, 2, 3),
bases AS (SELECT name, chrom, strand, unnest(generate_series(xs, xe)) AS g FROM x),
idx AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY g) - 1 AS asc_i, count(*) OVER (PARTITION BY name) AS l FROM bases),
pts AS (SELECT name, chrom, strand, l, unnest(range(1, 101)) AS percentile FROM (SELECT DISTINCT name, chrom, strand, l FROM idx) WHERE l >= 100),
pi AS (SELECT *, CAST(floor((percentile - 1) * (l - 1) / 99) AS BIGINT) AS i FROM pts),
pg AS (SELECT pi.percentile, idx.chrom, idx.g FROM pi JOIN idx ON idx.name = pi.name
       AND idx.asc_i = CASE WHEN pi.strand = '-' THEN pi.l - 1 - pi.i ELSE pi.i END),
cov AS (SELECT depth.sample_id, pg.percentile, sum(depth.d) AS coverage FROM pg JOIN depth ON depth.contig = pg.chrom AND depth.p = pg.g
        GROUP BY 1, 2),
grid AS (SELECT * FROM samples CROSS JOIN (SELECT unnest(range(1, 101)) AS percentile)),
z AS (SELECT grid.sample_id, CAST(grid.percentile AS INTEGER) AS percentile, CAST(coalesce(cov.coverage, 0) AS BIGINT) AS coverage
      FROM grid LEFT JOIN cov USING (sample_id, percentile))
SELECT sample_id, percentile, coverage,
       CASE WHEN max(coverage) OVER (PARTITION BY sample_id) > 0 THEN coverage / max(coverage) OVER (PARTITION BY sample_id) END AS norm
FROM z
"""

BASE_REGION_BREAKDOWN_SQL = _PRIMARY_BLOCKS + ",\n" + _REFFLAT_EXONS + r""",
al AS (SELECT row_number() OVER () AS base_id, * FROM
       (SELECT """ + _BAM_SAMPLE + r""" AS sample_id, rname AS contig,
               unnest(generate_series(CAST(s AS BIGINT), CAST(e AS BIGINT))) AS p FROM b)),
iv AS (SELECT chrom, greatest(xs, cds_start + 1) AS s, least(xe, cds_end) AS e, 0 AS label FROM x WHERE cds_start <> cds_end
       UNION ALL SELECT chrom, xs, xe, 1 FROM x
       UNION ALL SELECT DISTINCT chrom, tx_start + 1, tx_end, 2 FROM x),
lab AS (SELECT al.base_id, min(iv.label) AS label FROM al JOIN iv ON iv.chrom = al.contig AND al.p BETWEEN iv.s AND iv.e
        WHERE iv.s <= iv.e GROUP BY 1),
per AS (SELECT al.sample_id, count(*) AS aligned, count(*) FILTER (WHERE lab.label = 0) AS coding,
               count(*) FILTER (WHERE lab.label = 1) AS utr, count(*) FILTER (WHERE lab.label = 2) AS intronic
        FROM al LEFT JOIN lab USING (base_id) GROUP BY 1)
SELECT sample_id, aligned, coding, utr, intronic, aligned - coding - utr - intronic AS intergenic,
       CASE WHEN aligned > 0 THEN 100.0 * (coding + utr) / aligned END AS pct_mrna
FROM per
"""

# Duplicate marking the plain way: per-record ends from the CIGAR, best
# fragment per key, and the optical check by comparing group members pairwise.
MARK_DUPLICATES_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM alignment_records WHERE flag & 2308 = 0),
k AS (SELECT *, row_number() OVER () AS rec, regexp_extract_all(cigar, '(\d+[MIDNSHP=X])') AS toks FROM r),
o AS (SELECT rec, unnest(toks) AS tok, generate_subscripts(toks, 1) AS i, len(toks) AS nt FROM k),
p AS (SELECT rec, i, nt, CAST(left(tok, length(tok) - 1) AS BIGINT) AS n, right(tok, 1) AS op FROM o),
lens AS (SELECT rec,
           sum(CASE WHEN op IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END) AS ref_len,
           coalesce(max(n) FILTER (WHERE i = 1 AND op IN ('S', 'H')), 0)
             + coalesce(max(n) FILTER (WHERE i = 2 AND op IN ('S', 'H')) * max(CASE WHEN i = 1 AND op = 'H' THEN 1 ELSE 0 END), 0) AS lead,
           coalesce(max(n) FILTER (WHERE i = nt AND op IN ('S', 'H')), 0)
             + coalesce(max(n) FILTER (WHERE i = nt - 1 AND op IN ('S', 'H')) * max(CASE WHEN i = nt AND op = 'H' THEN 1 ELSE 0 END), 0) AS trail
         FROM p GROUP BY 1),
e AS (SELECT k.file_path, k.qname, k.flag,
             {'contig': k.rname,
              'pos': CASE WHEN k.flag & 16 <> 0 THEN k.pos + lens.ref_len - 1 + lens.trail ELSE k.pos - lens.lead END,
              'reverse': k.flag & 16 <> 0} AS ends,
             list_sum(list_transform(string_split(k.qual, ''), lambda c: CASE WHEN ascii(c) - 33 >= 15 THEN ascii(c) - 33 ELSE 0 END)) AS score,
             k.flag & 1 <> 0 AND k.flag & 8 = 0 AS mate_mapped
      FROM k JOIN lens USING (rec)),
f AS (SELECT file_path, qname, list_sort(list(ends)) AS all_ends, sum(score) AS score, bool_or(mate_mapped) AS mm
      FROM e GROUP BY 1, 2),
fr AS (SELECT file_path, qname, score,
              CASE WHEN len(all_ends) = 2 AND mm THEN 'pair' ELSE 'single' END AS kind,
              CASE WHEN len(all_ends) = 2 AND mm THEN all_ends ELSE all_ends[1:1] END AS key,
              string_split(qname, ':') AS parts FROM f),
frx AS (SELECT *, TRY_CAST(parts[-3] AS INTEGER) AS tile, TRY_CAST(parts[-2] AS INTEGER) AS x,
               TRY_CAST(parts[-1] AS INTEGER) AS y FROM fr),
best AS (SELECT file_path, kind, key, arg_min(qname, [-score, 0]) AS best_q, min(-score) AS s FROM frx GROUP BY 1, 2, 3),
best2 AS (SELECT b.file_path, b.kind, b.key, min(f.qname) AS best_q FROM best b JOIN frx f
          ON f.file_path = b.file_path AND f.kind = b.kind AND f.key = b.key AND -f.score = b.s GROUP BY 1, 2, 3),
pair_ends AS (SELECT DISTINCT file_path, unnest(key) AS end1 FROM frx WHERE kind = 'pair'),
calls AS (SELECT f.*, f.qname <> b.best_q
                  OR (f.kind = 'single' AND EXISTS (SELECT 1 FROM pair_ends pe WHERE pe.file_path = f.file_path AND pe.end1 = f.key[1]))
                  AS is_duplicate
          FROM frx f JOIN best2 b ON f.file_path = b.file_path AND f.kind = b.kind AND f.key = b.key),
opt AS (SELECT DISTINCT c.file_path, c.qname FROM calls c JOIN frx m
        ON m.file_path = c.file_path AND m.kind = c.kind AND m.key = c.key AND m.qname <> c.qname
        AND m.tile = c.tile AND abs(m.x - c.x) <= 100 AND abs(m.y - c.y) <= 100
        WHERE c.is_duplicate)
SELECT e.file_path, e.qname, e.flag, calls.is_duplicate,
       CASE WHEN calls.is_duplicate AND opt.qname IS NOT NULL THEN 'SQ' WHEN calls.is_duplicate THEN 'LB' END AS dup_type
FROM (SELECT DISTINCT file_path, qname, flag FROM e) e
JOIN calls USING (file_path, qname)
LEFT JOIN opt USING (file_path, qname)
"""

DUPLICATION_METRICS_SQL = MARK_DUPLICATES_SQL.split("\nSELECT e.file_path")[0].replace("WITH r AS", "WITH RECURSIVE r AS", 1) + r""",
opt_calls AS (SELECT calls.*, opt.qname IS NOT NULL AS optical FROM calls LEFT JOIN opt USING (file_path, qname)),
m AS (SELECT file_path,
             count(*) FILTER (WHERE kind = 'single') AS unpaired, count(*) FILTER (WHERE kind = 'pair') AS pairs,
             count(*) FILTER (WHERE kind = 'single' AND is_duplicate) AS unpaired_dups,
             count(*) FILTER (WHERE kind = 'pair' AND is_duplicate) AS pair_dups,
             count(*) FILTER (WHERE kind = 'pair' AND is_duplicate AND optical) AS optical_pair_dups
      FROM opt_calls GROUP BY 1),
nc AS (SELECT file_path, CAST(pairs - optical_pair_dups AS DOUBLE) AS n, CAST(pairs - pair_dups AS DOUBLE) AS c FROM m
       WHERE pair_dups > 0),
up(file_path, n, c, hi, k) AS (
    SELECT file_path, n, c, CAST(100.0 AS DOUBLE), 0 FROM nc WHERE c > 0 AND c < n
    UNION ALL
    SELECT file_path, n, c, CASE WHEN 1.0 / hi - 1.0 + exp(-n / (hi * c)) > 0 THEN hi * 10 ELSE hi END, k + 1 FROM up WHERE k < 30),
bis(file_path, n, c, lo, hi, k) AS (
    SELECT file_path, n, c, CAST(1.0 AS DOUBLE), hi, 0 FROM up WHERE k = 30
    UNION ALL
    SELECT file_path, n, c,
           CASE WHEN 1.0 / ((lo + hi) / 2) - 1.0 + exp(-n / (((lo + hi) / 2) * c)) > 0 THEN (lo + hi) / 2 ELSE lo END,
           CASE WHEN 1.0 / ((lo + hi) / 2) - 1.0 + exp(-n / (((lo + hi) / 2) * c)) > 0 THEN hi ELSE (lo + hi) / 2 END,
           k + 1 FROM bis WHERE k < 60)
SELECT m.file_path, m.unpaired, m.pairs, m.unpaired_dups, m.pair_dups, m.optical_pair_dups,
       CASE WHEN m.unpaired + 2 * m.pairs > 0 THEN (m.unpaired_dups + 2.0 * m.pair_dups) / (m.unpaired + 2 * m.pairs) END AS pct_duplication,
       bis.c * (bis.lo + bis.hi) / 2 AS library_size
FROM m LEFT JOIN (SELECT * FROM bis WHERE k = 60) bis USING (file_path)
"""

JUNCTION_SATURATION_SQL = _JUNCTIONS + r""",
v AS (SELECT DISTINCT """ + _BAM_SAMPLE + r""" AS sample_id, qname, CAST('0x' || substring(md5(qname), 1, 8) AS BIGINT) AS value FROM r),
g AS (SELECT DISTINCT """ + _BAM_SAMPLE + r""" AS sample_id, pct FROM alignment_records, generate_series(5, 100, 5) t(pct)),
jv AS (SELECT j.sample_id, j.contig, j.start, j."end", min(v.value) AS value, bool_or(intr.contig IS NOT NULL) AS known
       FROM j JOIN v USING (sample_id, qname) LEFT JOIN intr ON intr.contig = j.contig AND intr.start = j.start AND intr."end" = j."end"
       GROUP BY 1, 2, 3, 4)
SELECT sample_id, CAST(pct AS INTEGER) AS pct,
       (SELECT count(*) FROM v WHERE v.sample_id = g.sample_id AND v.value * 100 < 4294967296 * pct) AS reads,
       (SELECT count(*) FROM jv WHERE jv.sample_id = g.sample_id AND jv.value * 100 < 4294967296 * pct AND known) AS known,
       (SELECT count(*) FROM jv WHERE jv.sample_id = g.sample_id AND jv.value * 100 < 4294967296 * pct AND NOT known) AS novel
FROM g
"""
