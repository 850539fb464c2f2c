"""Sample-sheet parsing and validation, aligner logs and archived reports."""

from __future__ import annotations

from datetime import datetime

import pytest

from seqframe.operators import validation
from seqframe.sources import listing, sheets

PAD = "," * 5

# A made-up sample sheet for the test: key aliases, a quoted value holding a
# comma, a project id with a space, the norwegicus spelling, no [Reads]
# section, a repeated sample row, an id with a trailing space and a dot.
SHEET = [
    "[Header]" + PAD,
    "ProjectId,2030 7" + PAD,
    'Assay,"Kit A, v2"' + PAD,
    "Pipeline,rnaseq" + PAD,
    "PipelineVersion,2.1" + PAD,
    "PipelineProfile,rnaseq" + PAD,
    "Species,Rattus norwegicus" + PAD,
    "Paired,true" + PAD,
    "Strandness,unstranded" + PAD,
    "SharedFlowCell,false" + PAD,
    PAD,
    "[Settings]" + PAD,
    "Adapter,acgtacgtacgtacgt" + PAD,
    "[Data]" + PAD,
    "Sample_ID,Sample_Name,Sample_Project,Sample_RIN,Sample_DV200,Sample_Concentration,Sample_Strandness,fastq_1,fastq_2,bam",
    "S1 ,S1,2030 7,7.5,NA,,forward,S1_S1_L001_R1_001.fastq.gz,S1_S1_L001_R2_001.fastq.gz,S1_Aligned.sortedByCoord.out.bam",
    "S.2,s.2,other,x,60,12.5,,,S2_S2_L001_R2_001.fastq.gz,S2_Aligned.sortedByCoord.out.bam",
    "S1 ,S1,2030 7,7.5,NA,,forward,S1_S1_L001_R1_001.fastq.gz,S1_S1_L001_R2_001.fastq.gz,S1_Aligned.sortedByCoord.out.bam",
    PAD,
]


@pytest.fixture()
def lines(spark):
    rows = [("/sheets/a.csv", i + 1, line) for i, line in enumerate(SHEET)]
    return spark.createDataFrame(rows, "sheet_path string, line_no long, line string")


def test_run_settings_with_aliases_and_quotes(lines):
    run = sheets.runs(lines).first()
    assert run.project_id == "2030 7"
    assert run.pipeline_name == "rnaseq"
    assert run.settings["Assay"] == "Kit A, v2"
    assert run.species == "Rattus norvegicus"
    assert run.paired is True and run.shared_flowcell is False
    assert run.sections == ["Header", "Settings", "Data"]
    assert run.read_lengths == []


def test_intake_rows(lines):
    rows = {r.line_no: r for r in sheets.intake(lines).collect()}
    assert sorted(rows) == [16, 17, 18]
    first = rows[16]
    assert (first.sample_id, first.rin, first.dv200, first.concentration) == ("S1", 7.5, None, None)
    assert first.strandness == "forward"
    second = rows[17]
    assert (second.sample_id, second.rin, second.dv200, second.strandness, second.fastq_1) == ("S.2", None, 60.0, "unstranded", None)


def test_validate_runs(lines):
    found = {(r.rule, r.value) for r in validation.validate_runs(lines).collect()}
    assert found == {
        ("project_space", "2030 7"),
        ("profile_invalid", "rnaseq"),
        ("strand_invalid", "unstranded"),
    }


def test_validate_runs_missing_sections(spark):
    rows = [("/sheets/b.csv", 1, "[Data]"), ("/sheets/b.csv", 2, "Sample_ID")]
    found = {r.rule for r in validation.validate_runs(spark.createDataFrame(rows, "sheet_path string, line_no long, line string")).collect()}
    assert {"missing_header", "project_missing", "name_missing", "version_missing", "profile_invalid",
            "species_invalid", "paired_invalid", "shared_flowcell_invalid", "strand_invalid"} == found


def test_validate_samples(lines):
    found = {(r.line_no, r.rule) for r in validation.validate_samples(lines).collect()}
    assert found == {
        (16, "id_chars"), (18, "id_chars"),
        (16, "id_repeated"), (18, "id_repeated"),
        (16, "strand_conflict"), (18, "strand_conflict"),
        (17, "id_chars"), (17, "name_differs"), (17, "project_differs"),
    }


def test_missing_inputs_and_reference(spark, lines):
    listed = spark.createDataFrame(
        [("/d/S1_S1_L001_R1_001.fastq.gz",), ("/d/S1_Aligned.sortedByCoord.out.bam",)], "path string"
    )
    intake = sheets.intake(lines)
    missing = {(r.line_no, r.kind, r.expected_name) for r in validation.missing_inputs(intake, listed).collect()}
    assert (16, "fastq_2", "S1_S1_L001_R2_001.fastq.gz") in missing
    assert (17, "fastq_1", None) in missing
    assert (17, "bam", "S2_Aligned.sortedByCoord.out.bam") in missing
    ref = {r.line_no: (r.build, r.annotation, r.known, r.classifier_ready) for r in validation.reference_resolution(intake).collect()}
    assert ref[16] == ("Rnor_6.0", "ensembl_104", True, False)


# A made-up aligner log for the test.
LOG = [
    "                          Uniquely mapped reads number |\t20000000",
    "                               Uniquely mapped reads % |\t80.00%",
    "                    % of reads mapped to multiple loci |\t10.09%",
    "                             Mismatch rate per base, % |\t3.00%",
    "                   Number of splices: Annotated (sjdb) |\t123",
    "                      Number of splices: Non-canonical |\t",
]


def test_report_fields_last_label_wins(spark):
    # A made-up archived report for the test.
    html = (
        "<table><tr><td>Subtyp</td>\n  <td><b>Urotel-lik</b></td></tr>"
        "<tr>\n<td> RIN </td><td>0</td></tr><tr><td>RIN</td><td>7.1</td></tr>"
        "<tr><td>Notering</td><td></td></tr></table>"
    ).encode()
    t = datetime(2030, 1, 1)
    rows = [("/r/S9_report.html", t, len(html), bytearray(html)), ("/r/S9_report.html", datetime(2029, 1, 1), 1, bytearray(b"x"))]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    out = {r.label: r.value for r in listing.report_fields(df).collect()}
    assert out == {"Subtyp": "Urotel-lik", "RIN": "7.1", "Notering": ""}


def test_checksums_latest_version_without_manifests(spark):
    import hashlib

    rows = [
        ("/p/fastq/a.fastq.gz", datetime(2030, 1, 2), 3, bytearray(b"new")),
        ("/p/fastq/a.fastq.gz", datetime(2030, 1, 1), 3, bytearray(b"old")),
        ("/p/fastq/a.fastq.gz", datetime(2030, 1, 1), 3, bytearray(b"old")),
        ("/p/fastq/a.md5", datetime(2030, 1, 3), 3, bytearray(b"abc")),
    ]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")
    out = listing.checksums(df).collect()
    assert [(r.folder, r.path, r.md5) for r in out] == [("fastq", "/p/fastq/a.fastq.gz", hashlib.md5(b"new").hexdigest())]
