"""Read quality-control queries over a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.functions.common import at
from seqframe.operators import read_qc
from seqframe.sources import reads as R
from seqframe.sources import sheets
from seqframe.sources.tables import read_table


def _reads(spark: SparkSession, root: str) -> DataFrame:
    return R.distinct_reads(read_table(spark, root, "fastq_records"))


def settings_lines(sheet_lines: DataFrame) -> DataFrame:
    """``[Settings]`` key/value lines of every sheet."""
    lines = sheets.parsed_lines(sheet_lines)
    return lines.filter((F.col("section") == "Settings") & F.col("opens").isNull()).select(
        "sheet_path", F.trim(at("fields", 1)).alias("key"), at("fields", 2).alias("value")
    )


def _adapters(spark: SparkSession, root: str) -> DataFrame:
    return read_qc.adapter_keys(settings_lines(read_table(spark, root, "sheet_lines")))


def read_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-file read statistics."""
    return read_qc.read_stats(_reads(spark, root))


def quality_by_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Per-file, per-cycle quality mean and percentiles."""
    return read_qc.quality_by_cycle(_reads(spark, root))


def quality_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-cycle quality median and 90th percentile."""
    return read_qc.quality_quantiles_approx(_reads(spark, root))


def mean_quality_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Reads per whole-number mean quality."""
    return read_qc.mean_quality_histogram(_reads(spark, root))


def tile_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per-tile quality deviation by cycle."""
    return read_qc.tile_quality(_reads(spark, root))


def base_composition(spark: SparkSession, root: str) -> DataFrame:
    """Per-cycle base shares."""
    return read_qc.base_composition(_reads(spark, root))


def gc_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Reads per whole-percent GC."""
    return read_qc.gc_histogram(_reads(spark, root))


def sequence_duplication_levels(spark: SparkSession, root: str) -> DataFrame:
    """Copy-number levels of 50-base read keys."""
    return read_qc.sequence_duplication_levels(_reads(spark, root))


def distinct_sequences_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct 50-base prefixes per file."""
    return read_qc.distinct_sequences_approx(_reads(spark, root))


def overrepresented_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences above 0.1% of a file's reads."""
    return read_qc.overrepresented_sequences(_reads(spark, root))


def adapter_content(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative adapter share per file and cycle."""
    return read_qc.adapter_content(_reads(spark, root), _adapters(spark, root))


def fastq_module_status(spark: SparkSession, root: str) -> DataFrame:
    """Pass, warn or fail per file and read-QC module."""
    return read_qc.module_status(_reads(spark, root), _adapters(spark, root))


def fastq_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample FASTQ file with its name parts and record counts."""
    return read_qc.fastq_inventory(read_table(spark, root, "fastq_records"))


def read_qc_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """All read-QC modules over all FASTQ files; returns the module verdicts.

    The distinct reads are computed once and checkpointed to the
    session's shared checkpoint folder, so the modules (and any task
    retried after an executor loss) read them instead of re-running the
    de-duplicating shuffle.  With ``output``, every module's table is
    written below it.
    """
    from seqframe.session import ensure_context_checkpoint

    ensure_context_checkpoint(spark)
    reads = _reads(spark, root).checkpoint()
    adapters = _adapters(spark, root)
    status = read_qc.module_status(reads, adapters)
    if output:
        out = output.rstrip("/")
        tables = {
            "read_stats": read_qc.read_stats(reads),
            "quality_by_cycle": read_qc.quality_by_cycle(reads),
            "mean_quality_histogram": read_qc.mean_quality_histogram(reads),
            "tile_quality": read_qc.tile_quality(reads),
            "base_composition": read_qc.base_composition(reads),
            "gc_histogram": read_qc.gc_histogram(reads),
            "sequence_duplication_levels": read_qc.sequence_duplication_levels(reads),
            "overrepresented_sequences": read_qc.overrepresented_sequences(reads),
            "adapter_content": read_qc.adapter_content(reads, adapters),
            "module_status": status,
        }
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{out}/{name}")
    return status


def read_subsample(spark: SparkSession, root: str, n: int = 500_000) -> DataFrame:
    """A repeatable subset of at most ``n`` read names per sample and lane, mates together."""
    from seqframe.operators.sampling import subsample_names

    reads = R.with_file_parts(R.distinct_reads(read_table(spark, root, "fastq_records")))
    reads = reads.filter(F.col("sample_id").isNotNull()).withColumn("read_name", paths.read_name(F.col("name_line")))
    return subsample_names(reads, ["sample_id", "number", "lane"], n).select("file_path", "record_no", "read_name")


# Reference SQL (DuckDB, raw tables as views) stating what the plain read-QC
# queries return; the test suite compares the Spark results with them.
_DISTINCT_READS = "WITH r AS (SELECT DISTINCT ON (file_path, record_no) * FROM fastq_records)"

READ_STATS_SQL = _DISTINCT_READS + r"""
SELECT file_path, count(*) AS reads, sum(length(seq)) AS bases,
  100.0 * sum(length(seq) - length(regexp_replace(upper(seq), '[GC]', '', 'g')))
    / nullif(sum(length(seq) - length(regexp_replace(upper(seq), '[ACGT]', '', 'g'))), 0) AS gc_pct,
  min(length(seq)) AS min_len, max(length(seq)) AS max_len,
  count(*) FILTER (WHERE split_part(split_part(name_line, ' ', 2), ':', 2) = 'Y') AS filtered,
  sum(length(seq) - length(replace(upper(seq), 'N', ''))) AS n_bases
FROM r GROUP BY file_path
"""

GC_HISTOGRAM_SQL = _DISTINCT_READS + r""",
c AS (SELECT file_path,
             length(seq) - length(regexp_replace(upper(seq), '[GC]', '', 'g')) AS n_gc,
             length(seq) - length(regexp_replace(upper(seq), '[ACGT]', '', 'g')) AS n_acgt FROM r)
SELECT file_path, CAST(floor((200 * n_gc + n_acgt) / (2.0 * n_acgt)) AS INTEGER) AS gc, count(*) AS reads
FROM c WHERE n_acgt > 0 GROUP BY 1, 2
"""

MEAN_QUALITY_HISTOGRAM_SQL = _DISTINCT_READS + r"""
SELECT file_path,
       CAST(floor((list_sum(list_transform(string_split(qual, ''), lambda x: ascii(x))) - 33 * length(qual)) / length(qual)) AS INTEGER) AS mean_quality,
       count(*) AS reads
FROM r WHERE length(qual) > 0 GROUP BY 1, 2
"""

QUALITY_BY_CYCLE_SQL = _DISTINCT_READS + r""",
c AS (SELECT file_path, qual, unnest(range(1, length(qual) + 1)) AS cycle FROM r),
q AS (SELECT file_path, cycle, ascii(substring(qual, cycle, 1)) - 33 AS q FROM c),
h AS (SELECT file_path, cycle, q, count(*) AS n FROM q GROUP BY 1, 2, 3),
w AS (SELECT *, sum(n) OVER (PARTITION BY file_path, cycle ORDER BY q) AS cum,
             sum(n) OVER (PARTITION BY file_path, cycle) AS total FROM h)
SELECT file_path, cycle, sum(n) AS bases, sum(q * n) / sum(n) AS mean,
  min(q) FILTER (WHERE cum * 100 >= total * 10) AS p10, min(q) FILTER (WHERE cum * 100 >= total * 25) AS p25,
  min(q) FILTER (WHERE cum * 100 >= total * 50) AS p50, min(q) FILTER (WHERE cum * 100 >= total * 75) AS p75,
  min(q) FILTER (WHERE cum * 100 >= total * 90) AS p90
FROM w GROUP BY 1, 2
"""

FASTQ_FILE_INVENTORY_SQL = r"""
WITH f AS (SELECT *, regexp_extract(file_path, '[^/]*$') AS base FROM fastq_records),
p AS (SELECT *, regexp_extract(base, '^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$', 1) AS sample_id,
             TRY_CAST(regexp_extract(base, '^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$', 2) AS INTEGER) AS number,
             TRY_CAST(regexp_extract(base, '^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$', 3) AS INTEGER) AS lane,
             TRY_CAST(regexp_extract(base, '^(.+)_S(\d+)_L(\d+)_R(\d+)_001\.fastq\.gz$', 4) AS INTEGER) AS mate FROM f)
SELECT file_path, sample_id, number, lane, mate, count(*) AS records, count(DISTINCT record_no) AS distinct_records,
       sum(length(seq)) AS bases
FROM p WHERE sample_id <> '' AND number <> 0 GROUP BY 1, 2, 3, 4, 5
"""

OVERREPRESENTED_SEQUENCES_SQL = _DISTINCT_READS + r""",
s AS (SELECT file_path, seq AS sequence, count(*) AS reads FROM r GROUP BY 1, 2),
t AS (SELECT file_path, count(*) AS total FROM r GROUP BY 1)
SELECT file_path, sequence, reads, 100.0 * reads / total AS pct,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY reads DESC, sequence) AS INTEGER) AS rank
FROM s JOIN t USING (file_path) WHERE 100.0 * reads / total > 0.1
"""

SEQUENCE_DUPLICATION_LEVELS_SQL = _DISTINCT_READS + r""",
k AS (SELECT file_path, substring(seq, 1, 50) AS key, count(*) AS copies FROM r GROUP BY 1, 2),
l AS (SELECT file_path, copies, CASE WHEN copies >= 10000 THEN 10000 WHEN copies >= 5000 THEN 5000
        WHEN copies >= 1000 THEN 1000 WHEN copies >= 500 THEN 500 WHEN copies >= 100 THEN 100
        WHEN copies >= 50 THEN 50 WHEN copies >= 10 THEN 10 ELSE copies END AS level FROM k),
g AS (SELECT file_path, CAST(level AS INTEGER) AS level, count(*) AS sequences, sum(copies) AS reads FROM l GROUP BY 1, 2)
SELECT *, 100.0 * sum(sequences) OVER (PARTITION BY file_path) / sum(reads) OVER (PARTITION BY file_path) AS remaining_pct FROM g
"""

BASE_COMPOSITION_SQL = _DISTINCT_READS + r""",
c AS (SELECT file_path, seq, unnest(range(1, length(seq) + 1)) AS cycle FROM r),
b AS (SELECT file_path, cycle, upper(substring(seq, cycle, 1)) AS base FROM c)
SELECT file_path, CAST(cycle AS INTEGER) AS cycle,
       100.0 * count(*) FILTER (WHERE base = 'A') / count(*) AS a_pct, 100.0 * count(*) FILTER (WHERE base = 'C') / count(*) AS c_pct,
       100.0 * count(*) FILTER (WHERE base = 'G') / count(*) AS g_pct, 100.0 * count(*) FILTER (WHERE base = 'T') / count(*) AS t_pct,
       100.0 * count(*) FILTER (WHERE base = 'N') / count(*) AS n_pct
FROM b GROUP BY 1, 2
"""

TILE_QUALITY_SQL = _DISTINCT_READS + r""",
t AS (SELECT *, TRY_CAST(split_part(split_part(name_line, ' ', 1), ':', 5) AS INTEGER) AS tile FROM r),
c AS (SELECT file_path, tile, qual, unnest(range(1, length(qual) + 1)) AS cycle FROM t WHERE tile IS NOT NULL),
q AS (SELECT file_path, tile, cycle, ascii(substring(qual, cycle, 1)) - 33 AS q FROM c),
per AS (SELECT file_path, tile, cycle, sum(q) AS s, count(*) AS n FROM q GROUP BY 1, 2, 3)
SELECT file_path, tile, CAST(cycle AS INTEGER) AS cycle, s / n AS tile_mean,
       s / n - sum(s) OVER (PARTITION BY file_path, cycle) / sum(n) OVER (PARTITION BY file_path, cycle) AS deviation
FROM per
"""
