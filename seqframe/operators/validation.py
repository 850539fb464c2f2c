"""Checks of sample sheets against the run conventions, and input bookkeeping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.sources import sheets

PROFILES = ("rnaseq_mrna", "rnaseq_total", "uroscan")
SPECIES = ("Homo sapiens", "Mus musculus", "Rattus norvegicus", "Rattus norwegicus")
STRANDS = ("forward", "reverse", "none")

# Genome build and annotation set of each supported species.
BUILDS = {"Homo sapiens": "hg38", "Mus musculus": "mm10", "Rattus norvegicus": "Rnor_6.0"}
ANNOTATIONS = {"hg38": "gencode_v33", "mm10": "gencode_vM25", "Rnor_6.0": "ensembl_104"}
CLASSIFIER_PROFILE = "uroscan"
CLASSIFIER_BUILD = "hg38"


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), key)


def validate_runs(sheet_lines: DataFrame) -> DataFrame:
    """Every header-setting violation of every sheet: ``sheet_path, rule, value``."""
    run = sheets.runs(sheet_lines)
    s = F.col("settings")

    def get(key: str) -> Column:
        return F.try_element_at(s, F.lit(key))

    def empty(c: Column) -> Column:
        return c.isNull() | (c == "")

    pid = get("ProjectID")
    checks = [
        ("missing_header", ~F.array_contains("sections", "Header"), F.lit(None).cast("string")),
        ("missing_data", ~F.array_contains("sections", "Data"), F.lit(None).cast("string")),
        ("project_missing", empty(pid), pid),
        ("project_space", pid.contains(" "), pid),
        ("project_dot", pid.contains("."), pid),
        ("name_missing", empty(get("PipelineName")), get("PipelineName")),
        ("version_missing", empty(get("PipelineVersion")), get("PipelineVersion")),
        ("profile_invalid", ~F.coalesce(get("PipelineProfile").isin(*PROFILES), F.lit(False)), get("PipelineProfile")),
        ("species_invalid", ~F.coalesce(get("Species").isin(*SPECIES), F.lit(False)), get("Species")),
        ("paired_invalid", ~F.coalesce(get("PairedEnd").isin("true", "false"), F.lit(False)), get("PairedEnd")),
        (
            "shared_flowcell_invalid",
            ~F.coalesce(get("SharedFlowCell").isin("true", "false"), F.lit(False)),
            get("SharedFlowCell"),
        ),
        ("strand_invalid", ~F.coalesce(get("Strandness").isin(*STRANDS), F.lit(False)), get("Strandness")),
    ]
    found = F.filter(
        F.array(*[F.struct(F.lit(rule).alias("rule"), F.coalesce(cond, F.lit(False)).alias("hit"), value.alias("value"))
                  for rule, cond, value in checks]),
        lambda c: c.hit,
    )
    return run.select("sheet_path", F.explode(found).alias("_v")).select(
        "sheet_path", F.col("_v.rule").alias("rule"), F.col("_v.value").alias("value")
    )


def validate_samples(sheet_lines: DataFrame) -> DataFrame:
    """Sample-row violations: ``sheet_path, line_no, sample_id, rule``."""
    rows = sheets.intake(sheet_lines)
    per_sheet = Window.partitionBy("sheet_path", "sample_id")
    rows = rows.withColumn(
        "_copies", F.when(F.col("sample_id").isNotNull(), F.count("*").over(per_sheet)).otherwise(0)
    )
    raw_id = F.col("raw_sample_id")
    strand = F.col("raw_sample_strandness")
    checks = [
        ("id_chars", raw_id.isNotNull() & raw_id.rlike(r"[^A-Za-z0-9_-]")),
        ("name_differs", ~F.coalesce(F.col("sample_name"), F.lit("")).eqNullSafe(F.coalesce(F.col("sample_id"), F.lit("")))),
        ("project_differs", ~F.coalesce(F.col("sample_project"), F.lit("")).eqNullSafe(F.coalesce(F.col("project_id"), F.lit("")))),
        ("id_repeated", F.col("_copies") > 1),
        (
            "strand_conflict",
            strand.isin("forward", "reverse") & ~strand.eqNullSafe(F.col("raw_run_strandness")),
        ),
    ]
    found = F.filter(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(c, F.lit(False)).alias("hit")) for r, c in checks]),
        lambda c: c.hit,
    )
    return rows.select("sheet_path", "line_no", "sample_id", F.explode(found).alias("_v")).select(
        "sheet_path", "line_no", "sample_id", F.col("_v.rule").alias("rule")
    )


def reference_resolution(intake: DataFrame) -> DataFrame:
    """Genome build and annotation set of each sample row; unknown species flagged."""
    species = F.trim(F.col("species"))
    build = _lookup(BUILDS, species)
    return intake.select(
        "sheet_path", "line_no", "sample_id",
        species.alias("species"),
        build.alias("build"),
        _lookup(ANNOTATIONS, build).alias("annotation"),
        build.isNotNull().alias("known"),
        F.coalesce((F.trim(F.col("profile")) == CLASSIFIER_PROFILE) & (build == CLASSIFIER_BUILD), F.lit(False)).alias(
            "classifier_ready"
        ),
    )


def missing_inputs(intake: DataFrame, listing: DataFrame) -> DataFrame:
    """Expected FASTQ and BAM files of each sheet row that were never delivered.

    ``fastq_2`` is expected only for paired runs.  An empty name is itself
    missing, with ``expected_name`` null.
    """
    expected = intake.select(
        "sheet_path", "line_no", "sample_id",
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit("fastq_1").alias("kind"), F.col("fastq_1").alias("expected_name"), F.lit(True).alias("want")),
                    F.struct(F.lit("fastq_2").alias("kind"), F.col("fastq_2").alias("expected_name"),
                             F.coalesce(F.col("paired"), F.lit(False)).alias("want")),
                    F.struct(F.lit("bam").alias("kind"), F.col("bam").alias("expected_name"), F.lit(True).alias("want")),
                ),
                lambda e: e.want,
            )
        ).alias("_e"),
    ).select("sheet_path", "line_no", "sample_id", F.col("_e.kind").alias("kind"), F.col("_e.expected_name").alias("expected_name"))
    delivered = listing.select(paths.base_name(F.col("path")).alias("expected_name")).distinct()
    return expected.join(delivered, "expected_name", "left_anti").select(
        "sheet_path", "line_no", "sample_id", "kind", "expected_name"
    )


def pending_samples(intake: DataFrame, alignment_files: DataFrame) -> DataFrame:
    """Sheet samples with no alignment file yet: ``project_id, sample_id``."""
    members = intake.filter(F.col("sample_id").isNotNull()).select("project_id", "sample_id").distinct()
    done = alignment_files.select(paths.sample_from_bam(F.col("file_path")).alias("sample_id")).filter(
        F.col("sample_id").isNotNull()
    ).distinct()
    return members.join(done, "sample_id", "left_anti").select("project_id", "sample_id")
