"""Cohort-level QC tables and the streaming jobs, over a delivery folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.operators import aligner_qc, alignment_qc, counting, duplicates, read_qc
from seqframe.sources import annotation, sheets
from seqframe.sources import reads as R
from seqframe.sources.tables import read_table
from seqframe.streaming import classification, ledger, read_stats

COHORT_COLUMNS = (
    "reads", "gc_pct", "unique_pct", "multi_pct", "mismatch_pct", "pct_duplication", "assigned_pct", "pct_mrna",
    "qc_passed",
)


def _r1_reads(spark: SparkSession, root: str) -> DataFrame:
    reads = R.with_file_parts(R.distinct_reads(read_table(spark, root, "fastq_records")))
    return reads.filter(F.col("sample_id").isNotNull() & (F.col("number") != 0))


def stack(*stages: DataFrame) -> DataFrame:
    """Stack per-stage results by column name, missing columns as null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stages)


def cohort_qc_job(spark: SparkSession, root: str, strand_mode: int = 0, output: str | None = None) -> DataFrame:
    """One row per sample with the headline metric of every QC stage."""
    fastq = _r1_reads(spark, root)
    r1 = fastq.filter(F.col("mate") == 1)
    reads = r1.groupBy("sample_id").agg(F.count_distinct("record_no").alias("reads"))
    gc = read_qc.read_stats(r1.withColumn("file_path", F.col("sample_id"))).select(
        F.col("file_path").alias("sample_id"), "gc_pct"
    )
    logs = aligner_qc.qc_verdicts(read_table(spark, root, "log_lines")).select(
        "sample_id", "unique_pct", "multi_pct", "mismatch_pct", F.col("passed").alias("qc_passed")
    )
    records = read_table(spark, root, "alignment_records")
    dup = duplicates.duplication_metrics(records, duplicates.fragment_calls(records)).select(
        paths.sample_from_bam(F.col("file_path")).alias("sample_id"), "pct_duplication"
    )
    exons = annotation.exons(annotation.parse_gtf(read_table(spark, root, "gtf_records")))
    summary = counting.assignment_summary(counting.assign_reads(records, exons, strand_mode), counting.sample_ids(records))
    assigned = summary.filter(F.col("status") == "Assigned").select("sample_id", F.col("pct").alias("assigned_pct"))
    models = annotation.transcripts(read_table(spark, root, "refflat_models"))
    mrna = alignment_qc.base_regions(records, models).select("sample_id", "pct_mrna")
    stacked = stack(
        fastq.select("sample_id").distinct(), reads, gc, logs, dup, assigned, mrna,
        counting.sample_ids(records),
    ).filter(F.col("sample_id").isNotNull())
    out = stacked.groupBy("sample_id").agg(*[F.max(c).alias(c) for c in COHORT_COLUMNS])
    out = out.select("sample_id", F.col("reads").cast("bigint").alias("reads"), *COHORT_COLUMNS[1:])
    if output:
        out.write.mode("overwrite").parquet(output)
    return out


def project_qc_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Input and uniquely mapped reads per project member, with project and grand totals."""
    members = (
        sheets.intake(read_table(spark, root, "sheet_lines"))
        .filter(F.col("sample_id").isNotNull())
        .select("project_id", "sample_id")
        .distinct()
    )
    r1 = _r1_reads(spark, root).filter(F.col("mate") == 1)
    reads = r1.groupBy("sample_id").agg(F.count_distinct("record_no").alias("reads"))
    logs = aligner_qc.qc_verdicts(read_table(spark, root, "log_lines"))
    unique = logs.groupBy("sample_id").agg(F.max("unique_reads").alias("unique_reads"))
    rows = members.join(reads, "sample_id", "left").join(unique, "sample_id", "left").select(
        "project_id", "sample_id",
        F.coalesce("reads", F.lit(0)).alias("reads"),
        F.coalesce("unique_reads", F.lit(0)).alias("unique_reads"),
    )
    return rows.rollup("project_id", "sample_id").agg(
        F.count("*").alias("samples"),
        F.sum("reads").cast("bigint").alias("reads"),
        F.sum("unique_reads").cast("bigint").alias("unique_reads"),
    )


def delivery_ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ledger of delivered paths kept by a stream over the listing."""
    return ledger.delivery_ledger_stream(spark, root)


def streaming_read_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-file read statistics kept by a stream over the FASTQ records."""
    return read_stats.streaming_read_stats(spark, root)


def new_sample_classification_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consensus calls kept by a stream over the gene abundance files."""
    return classification.new_sample_classification_stream(spark, root)


def _project_qc_rollup_sql() -> str:
    from seqframe.plans.reports import ALIGNER_LOG_QC_SQL
    from seqframe.plans.sheets import SHEET_INTAKE_SQL

    return "WITH it AS (" + SHEET_INTAKE_SQL + "), logs AS (" + ALIGNER_LOG_QC_SQL + r"""),
members AS (SELECT DISTINCT project_id, sample_id FROM it WHERE sample_id IS NOT NULL),
fq AS (SELECT regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$', 1) AS sample_id,
              regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$', 4) AS mate,
              regexp_extract(regexp_extract(file_path, '[^/]*$'), '^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$', 2) AS number,
              record_no FROM fastq_records),
reads AS (SELECT sample_id, count(DISTINCT record_no) AS reads FROM fq
          WHERE sample_id <> '' AND mate = '1' AND CAST(number AS INTEGER) <> 0 GROUP BY 1),
uniq AS (SELECT sample_id, max(unique_reads) AS unique_reads FROM logs GROUP BY 1),
rows AS (SELECT m.project_id, m.sample_id, coalesce(r.reads, 0) AS reads, coalesce(u.unique_reads, 0) AS unique_reads
         FROM members m LEFT JOIN reads r USING (sample_id) LEFT JOIN uniq u USING (sample_id))
SELECT project_id, sample_id, count(*) AS samples, CAST(sum(reads) AS BIGINT) AS reads,
       CAST(sum(unique_reads) AS BIGINT) AS unique_reads
FROM rows GROUP BY ROLLUP (project_id, sample_id)
"""


# Reference SQL (DuckDB, raw tables as views) for the project roll-up.
PROJECT_QC_ROLLUP_SQL = _project_qc_rollup_sql()


def _cohort_qc_sql() -> str:
    from seqframe.plans.alignment_qc import BASE_REGION_BREAKDOWN_SQL, DUPLICATION_METRICS_SQL
    from seqframe.plans.counting import ASSIGNMENT_SUMMARY_SQL
    from seqframe.plans.reports import ALIGNER_LOG_QC_SQL

    name = r"'^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$'"
    return (
        "WITH logs AS (" + ALIGNER_LOG_QC_SQL + "), dup AS (" + DUPLICATION_METRICS_SQL + "), asg AS ("
        + ASSIGNMENT_SUMMARY_SQL + "), reg AS (" + BASE_REGION_BREAKDOWN_SQL + r"""),
fq AS (SELECT DISTINCT ON (file_path, record_no) *,
              regexp_extract(regexp_extract(file_path, '[^/]*$'), """ + name + r""", 1) AS sample_id,
              regexp_extract(regexp_extract(file_path, '[^/]*$'), """ + name + r""", 2) AS number,
              regexp_extract(regexp_extract(file_path, '[^/]*$'), """ + name + r""", 4) AS mate FROM fastq_records),
f AS (SELECT * FROM fq WHERE sample_id <> '' AND CAST(number AS INTEGER) <> 0),
r1 AS (SELECT sample_id, count(DISTINCT record_no) AS reads,
              100.0 * sum(length(seq) - length(regexp_replace(upper(seq), '[GC]', '', 'g')))
                / nullif(sum(length(seq) - length(regexp_replace(upper(seq), '[ACGT]', '', 'g'))), 0) AS gc_pct
       FROM f WHERE mate = '1' GROUP BY 1),
samples AS (SELECT sample_id FROM f UNION SELECT sample_id FROM logs
            UNION SELECT regexp_extract(file_path, '([^/]*)_Aligned\.sortedByCoord\.out\.bam$', 1) FROM alignment_records),
lg AS (SELECT sample_id, max(unique_pct) AS unique_pct, max(multi_pct) AS multi_pct, max(mismatch_pct) AS mismatch_pct,
              bool_or(passed) AS qc_passed FROM logs GROUP BY 1),
dp AS (SELECT regexp_extract(file_path, '([^/]*)_Aligned\.sortedByCoord\.out\.bam$', 1) AS sample_id,
              max(pct_duplication) AS pct_duplication FROM dup GROUP BY 1),
ap AS (SELECT sample_id, max(pct) AS assigned_pct FROM asg WHERE status = 'Assigned' GROUP BY 1),
mr AS (SELECT sample_id, max(pct_mrna) AS pct_mrna FROM reg GROUP BY 1)
SELECT s.sample_id, r1.reads, r1.gc_pct, lg.unique_pct, lg.multi_pct, lg.mismatch_pct, dp.pct_duplication,
       ap.assigned_pct, mr.pct_mrna, lg.qc_passed
FROM samples s LEFT JOIN r1 USING (sample_id) LEFT JOIN lg USING (sample_id) LEFT JOIN dp USING (sample_id)
LEFT JOIN ap USING (sample_id) LEFT JOIN mr USING (sample_id)
WHERE s.sample_id IS NOT NULL
"""
    )


# Reference SQL (DuckDB, raw tables as views) for the cohort QC table.
COHORT_QC_SQL = _cohort_qc_sql()
