"""Sample-sheet intake, validation and input bookkeeping over a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqframe.operators import project_sheets, sheet_history, validation
from seqframe.sources import sheets
from seqframe.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sheet_lines")


def sheet_intake(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One row per ``[Data]`` sample line with its run settings.

    With ``output``, also writes the ``runs``, ``samples`` and
    ``violations`` tables below it.
    """
    lines = _lines(spark, root)
    intake = sheets.intake(lines).select(*sheets.INTAKE_COLUMNS)
    if output:
        out = output.rstrip("/")
        sheets.runs(lines).write.mode("overwrite").parquet(f"{out}/runs")
        intake.write.mode("overwrite").parquet(f"{out}/samples")
        run_v = validation.validate_runs(lines).selectExpr("sheet_path", "cast(null as bigint) as line_no",
                                                           "cast(null as string) as sample_id", "rule", "value")
        sample_v = validation.validate_samples(lines).selectExpr("sheet_path", "line_no", "sample_id", "rule",
                                                                 "cast(null as string) as value")
        run_v.unionByName(sample_v).write.mode("overwrite").parquet(f"{out}/violations")
    return intake


def run_settings(spark: SparkSession, root: str) -> DataFrame:
    """One row per sample sheet with settings, sections and read lengths."""
    return sheets.runs(_lines(spark, root))


def validate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Header-setting violations of every sheet."""
    return validation.validate_runs(_lines(spark, root))


def validate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sample-row violations of every sheet."""
    return validation.validate_samples(_lines(spark, root))


def reference_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Genome build and annotation of every sample row."""
    return validation.reference_resolution(sheets.intake(_lines(spark, root)))


def missing_inputs_check(spark: SparkSession, root: str) -> DataFrame:
    """Expected input files that were never delivered."""
    return validation.missing_inputs(sheets.intake(_lines(spark, root)), read_table(spark, root, "file_listing"))


def pending_samples(spark: SparkSession, root: str) -> DataFrame:
    """Sheet samples without alignment results."""
    return validation.pending_samples(
        sheets.intake(_lines(spark, root)), read_table(spark, root, "alignment_records").select("file_path")
    )


def sample_sheet_history(spark: SparkSession, root: str) -> DataFrame:
    """Settings and samples changed between consecutive archived sheets of each project."""
    return sheet_history.sheet_history(read_table(spark, root, "sheet_archive"))


def project_sheets_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Samples of each project on each pooled sheet, numbered, with the names of their files.

    With ``output``, also writes one sample sheet per sheet and project below it.
    """
    lines = _lines(spark, root)
    samples = project_sheets.project_samples(lines)
    if output:
        project_sheets.project_sheets(lines, samples).write.mode("overwrite").partitionBy("sheet_path", "project_id").text(output)
    return samples


# Reference SQL (DuckDB, raw tables as views) for sheet intake: CSV fields by
# regex with double-quote quoting, sections by the last opening line.
SHEET_INTAKE_SQL = r"""
WITH l AS (SELECT DISTINCT ON (sheet_path, line_no) sheet_path, line_no, line FROM sheet_lines),
f AS (SELECT sheet_path, line_no,
             list_transform(regexp_extract_all(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''),
                                               '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
                            lambda t: CASE WHEN length(t) >= 2 AND t[1] = '"' AND t[length(t)] = '"'
                                           THEN replace(t[2:length(t) - 1], '""', '"') ELSE t END) AS fields
      FROM l),
o AS (SELECT *, CASE WHEN trim(coalesce(fields[1], '')) IN ('[Header]', '[Reads]', '[Settings]', '[Data]')
                     THEN trim(fields[1])[2:-2] END AS opens,
             len(list_filter(fields, lambda x: trim(x) <> '')) = 0 AS blank FROM f),
s AS (SELECT *, last_value(opens IGNORE NULLS) OVER (PARTITION BY sheet_path ORDER BY line_no
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section FROM o),
hk AS (SELECT sheet_path, line_no,
              CASE trim(fields[1]) WHEN 'ProjectId' THEN 'ProjectID' WHEN 'Pipeline' THEN 'PipelineName'
                                   WHEN 'Paired' THEN 'PairedEnd' ELSE trim(fields[1]) END AS key,
              coalesce(fields[2], '') AS value
       FROM s WHERE section = 'Header' AND opens IS NULL AND NOT blank),
h AS (SELECT sheet_path, key, arg_max(value, line_no) AS value FROM hk WHERE key <> '' GROUP BY 1, 2),
run AS (SELECT sheet_path,
               nullif(max(value) FILTER (WHERE key = 'ProjectID'), '') AS project_id,
               nullif(max(value) FILTER (WHERE key = 'PipelineProfile'), '') AS profile,
               replace(max(value) FILTER (WHERE key = 'Species'), 'norwegicus', 'norvegicus') AS species,
               CASE max(value) FILTER (WHERE key = 'PairedEnd') WHEN 'true' THEN true WHEN 'false' THEN false END AS paired,
               max(value) FILTER (WHERE key = 'Strandness') AS run_strand
        FROM (SELECT DISTINCT sheet_path FROM l) x LEFT JOIN h USING (sheet_path) GROUP BY 1),
d AS (SELECT * FROM s WHERE section = 'Data' AND opens IS NULL AND NOT blank),
hd AS (SELECT sheet_path, arg_min(fields, line_no) AS header, min(line_no) AS hline FROM d GROUP BY 1),
rows AS (SELECT d.sheet_path, d.line_no, d.fields, list_transform(hd.header, lambda x: trim(x)) AS header
         FROM d JOIN hd ON d.sheet_path = hd.sheet_path AND d.line_no > hd.hline),
v AS (SELECT sheet_path, line_no,
             nullif(fields[list_position(header, 'Sample_ID')], '') AS raw_id,
             nullif(fields[list_position(header, 'Sample_Name')], '') AS sample_name,
             nullif(fields[list_position(header, 'Sample_Project')], '') AS sample_project,
             nullif(fields[list_position(header, 'Sample_Strandness')], '') AS sample_strand,
             nullif(fields[list_position(header, 'Sample_RIN')], '') AS rin,
             nullif(fields[list_position(header, 'Sample_DV200')], '') AS dv200,
             nullif(fields[list_position(header, 'Sample_Concentration')], '') AS conc,
             nullif(fields[list_position(header, 'fastq_1')], '') AS fastq_1,
             nullif(fields[list_position(header, 'fastq_2')], '') AS fastq_2,
             nullif(fields[list_position(header, 'bam')], '') AS bam
      FROM rows)
SELECT v.sheet_path, v.line_no, nullif(trim(raw_id), '') AS sample_id, sample_name, sample_project,
       run.project_id, run.profile, run.species, run.paired,
       CASE WHEN sample_strand IN ('forward', 'reverse', 'none') THEN sample_strand ELSE run.run_strand END AS strandness,
       CASE WHEN regexp_matches(rin, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(rin) AS DOUBLE) END AS rin,
       CASE WHEN regexp_matches(dv200, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(dv200) AS DOUBLE) END AS dv200,
       CASE WHEN regexp_matches(conc, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$') THEN CAST(trim(conc) AS DOUBLE) END AS concentration,
       fastq_1, fastq_2, bam
FROM v JOIN run USING (sheet_path)
"""

_INTAKE = SHEET_INTAKE_SQL.split("\nSELECT v.sheet_path")[0] + ",\nit AS (SELECT v.sheet_path" + SHEET_INTAKE_SQL.split("\nSELECT v.sheet_path")[1] + ")"

REFERENCE_RESOLUTION_SQL = _INTAKE + r""",
b AS (SELECT *, trim(species) AS sp, CASE trim(species) WHEN 'Homo sapiens' THEN 'hg38' WHEN 'Mus musculus' THEN 'mm10'
                    WHEN 'Rattus norvegicus' THEN 'Rnor_6.0' END AS build FROM it)
SELECT sheet_path, line_no, sample_id, sp AS species, build,
       CASE build WHEN 'hg38' THEN 'gencode_v33' WHEN 'mm10' THEN 'gencode_vM25' WHEN 'Rnor_6.0' THEN 'ensembl_104' END AS annotation,
       build IS NOT NULL AS known, coalesce(trim(profile) = 'uroscan' AND build = 'hg38', false) AS classifier_ready
FROM b
"""

PENDING_SAMPLES_SQL = _INTAKE + r""",
done AS (SELECT DISTINCT regexp_extract(file_path, '([^/]*)_Aligned\.sortedByCoord\.out\.bam$', 1) AS sample_id
         FROM alignment_records)
SELECT DISTINCT project_id, sample_id FROM it
WHERE sample_id IS NOT NULL AND sample_id NOT IN (SELECT sample_id FROM done WHERE sample_id <> '')
"""

MISSING_INPUTS_SQL = _INTAKE + r""",
ex AS (SELECT sheet_path, line_no, sample_id, 'fastq_1' AS kind, fastq_1 AS expected_name FROM it
       UNION ALL SELECT sheet_path, line_no, sample_id, 'fastq_2', fastq_2 FROM it WHERE coalesce(paired, false)
       UNION ALL SELECT sheet_path, line_no, sample_id, 'bam', bam FROM it),
got AS (SELECT DISTINCT regexp_extract(path, '[^/]*$') AS name FROM file_listing)
SELECT sheet_path, line_no, sample_id, kind, expected_name FROM ex
WHERE expected_name IS NULL OR expected_name NOT IN (SELECT name FROM got)
"""

VALIDATE_SAMPLES_SQL = _INTAKE + r""",
x AS (SELECT v.*, run.project_id AS header_project, run.run_strand, nullif(trim(raw_id), '') AS sid
      FROM v JOIN run USING (sheet_path)),
c AS (SELECT *, CASE WHEN sid IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY sheet_path, sid) END AS copies FROM x)
SELECT sheet_path, line_no, sid AS sample_id, 'id_chars' AS rule FROM c
 WHERE raw_id IS NOT NULL AND regexp_matches(raw_id, '[^A-Za-z0-9_-]')
UNION ALL SELECT sheet_path, line_no, sid, 'name_differs' FROM c WHERE coalesce(sample_name, '') <> coalesce(sid, '')
UNION ALL SELECT sheet_path, line_no, sid, 'project_differs' FROM c WHERE coalesce(sample_project, '') <> coalesce(header_project, '')
UNION ALL SELECT sheet_path, line_no, sid, 'id_repeated' FROM c WHERE copies > 1
UNION ALL SELECT sheet_path, line_no, sid, 'strand_conflict' FROM c
 WHERE sample_strand IN ('forward', 'reverse') AND sample_strand IS DISTINCT FROM run_strand
"""

VALIDATE_RUNS_SQL = SHEET_INTAKE_SQL.split("\nd AS (")[0].rstrip().rstrip(",") + r""",
sec AS (SELECT sheet_path, list(opens ORDER BY line_no) FILTER (WHERE opens IS NOT NULL) AS sections FROM s GROUP BY 1),
st AS (SELECT x.sheet_path, coalesce(sec.sections, []) AS sections,
              max(h.value) FILTER (WHERE h.key = 'ProjectID') AS pid,
              max(h.value) FILTER (WHERE h.key = 'PipelineName') AS name,
              max(h.value) FILTER (WHERE h.key = 'PipelineVersion') AS version,
              max(h.value) FILTER (WHERE h.key = 'PipelineProfile') AS profile,
              max(h.value) FILTER (WHERE h.key = 'Species') AS species,
              max(h.value) FILTER (WHERE h.key = 'PairedEnd') AS paired,
              max(h.value) FILTER (WHERE h.key = 'SharedFlowCell') AS shared,
              max(h.value) FILTER (WHERE h.key = 'Strandness') AS strand
       FROM (SELECT DISTINCT sheet_path FROM l) x LEFT JOIN h USING (sheet_path) LEFT JOIN sec USING (sheet_path)
       GROUP BY x.sheet_path, sec.sections)
SELECT sheet_path, 'missing_header' AS rule, CAST(NULL AS VARCHAR) AS value FROM st WHERE NOT list_contains(sections, 'Header')
UNION ALL SELECT sheet_path, 'missing_data', NULL FROM st WHERE NOT list_contains(sections, 'Data')
UNION ALL SELECT sheet_path, 'project_missing', pid FROM st WHERE pid IS NULL OR pid = ''
UNION ALL SELECT sheet_path, 'project_space', pid FROM st WHERE contains(pid, ' ')
UNION ALL SELECT sheet_path, 'project_dot', pid FROM st WHERE contains(pid, '.')
UNION ALL SELECT sheet_path, 'name_missing', name FROM st WHERE name IS NULL OR name = ''
UNION ALL SELECT sheet_path, 'version_missing', version FROM st WHERE version IS NULL OR version = ''
UNION ALL SELECT sheet_path, 'profile_invalid', profile FROM st
  WHERE NOT coalesce(profile IN ('rnaseq_mrna', 'rnaseq_total', 'uroscan'), false)
UNION ALL SELECT sheet_path, 'species_invalid', species FROM st
  WHERE NOT coalesce(species IN ('Homo sapiens', 'Mus musculus', 'Rattus norvegicus', 'Rattus norwegicus'), false)
UNION ALL SELECT sheet_path, 'paired_invalid', paired FROM st WHERE NOT coalesce(paired IN ('true', 'false'), false)
UNION ALL SELECT sheet_path, 'shared_flowcell_invalid', shared FROM st WHERE NOT coalesce(shared IN ('true', 'false'), false)
UNION ALL SELECT sheet_path, 'strand_invalid', strand FROM st WHERE NOT coalesce(strand IN ('forward', 'reverse', 'none'), false)
"""

RUN_SETTINGS_SQL = SHEET_INTAKE_SQL.split("\nrun AS (")[0].rstrip().rstrip(",") + r""",
sheets AS (SELECT DISTINCT sheet_path FROM l),
sec AS (SELECT sheet_path, list(opens ORDER BY first_line) AS sections FROM
        (SELECT sheet_path, opens, min(line_no) AS first_line FROM s WHERE opens IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
rl AS (SELECT sheet_path, list(n ORDER BY line_no) AS read_lengths FROM
       (SELECT sheet_path, line_no, TRY_CAST(trim(fields[1]) AS INTEGER) AS n FROM s
        WHERE section = 'Reads' AND opens IS NULL AND NOT blank) WHERE n IS NOT NULL GROUP BY 1),
mp AS (SELECT sheet_path, map(list(key ORDER BY key), list(value ORDER BY key)) AS settings FROM h GROUP BY 1),
kv AS (SELECT sheets.sheet_path,
              max(h.value) FILTER (WHERE h.key = 'ProjectID') AS project_id,
              max(h.value) FILTER (WHERE h.key = 'PipelineName') AS pipeline_name,
              max(h.value) FILTER (WHERE h.key = 'PipelineVersion') AS pipeline_version,
              max(h.value) FILTER (WHERE h.key = 'PipelineProfile') AS profile,
              max(h.value) FILTER (WHERE h.key = 'RunFolder') AS run_folder,
              replace(max(h.value) FILTER (WHERE h.key = 'Species'), 'norwegicus', 'norvegicus') AS species,
              CASE max(h.value) FILTER (WHERE h.key = 'PairedEnd') WHEN 'true' THEN true WHEN 'false' THEN false END AS paired,
              CASE max(h.value) FILTER (WHERE h.key = 'SharedFlowCell') WHEN 'true' THEN true WHEN 'false' THEN false END
                AS shared_flowcell,
              max(h.value) FILTER (WHERE h.key = 'Strandness') AS strandness
       FROM sheets LEFT JOIN h USING (sheet_path) GROUP BY 1)
SELECT kv.*, coalesce(sec.sections, []) AS sections, coalesce(mp.settings, MAP {}) AS settings,
       coalesce(rl.read_lengths, CAST([] AS INTEGER[])) AS read_lengths
FROM kv LEFT JOIN sec USING (sheet_path) LEFT JOIN mp USING (sheet_path) LEFT JOIN rl USING (sheet_path)
"""

PROJECT_SHEETS_SQL = _INTAKE + r""",
n AS (SELECT sheet_path, sample_id, CAST(row_number() OVER (PARTITION BY sheet_path ORDER BY min(line_no)) AS INTEGER) AS number
      FROM it WHERE sample_id IS NOT NULL GROUP BY 1, 2),
p AS (SELECT DISTINCT sheet_path, coalesce(nullif(trim(sample_project), ''), project_id) AS project_id, sample_id, paired
      FROM it WHERE sample_id IS NOT NULL)
SELECT sheet_path, project_id, sample_id, number, sample_id || '_S' || number || '_L001_R1_001.fastq.gz' AS fastq_1,
       CASE WHEN paired THEN sample_id || '_S' || number || '_L001_R2_001.fastq.gz' END AS fastq_2,
       sample_id || '_Aligned.sortedByCoord.out.bam' AS bam
FROM p JOIN n USING (sheet_path, sample_id)
"""
