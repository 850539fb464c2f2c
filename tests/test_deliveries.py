"""Raw files, archived sheets and lane reads, against plain Python."""

from __future__ import annotations

import csv
import gzip
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seqframe.operators import reports
from seqframe.plans import intake, sheets as sheet_plans
from seqframe.sources import annotation, raw_files
from seqframe.sources.tables import read_table

# Made-up file contents for the test; some records are damaged on purpose.
FILES = {
    "/r/a.fastq.gz": b"@r1 x\nACG\n+\nIII\n@r2\nAC\n+\nI\n@r3\n\n+\n\n@r4\nA\n",
    "/r/b.fa": b">t1 g\r\nACGT\r\nAC\r\n>t2\r\n",
    "/r/c.sam": b"@HD\tVN:1\nq1\t0\tc\t10\t9\t2S3M5N4M\t*\t0\t0\tACGTACGTA\t*\tNH:i:1\tnM:i:0\nq2\t4\t*\t0\t0\t*\t*\t0\t0\tAC\tII\nq3\t0\tc\n",
    "/r/d.gtf": b'#x\nc\ts\texon\t5\t9\t.\t+\t.\tgene_id "g"; transcript_id "t1";\nc\ts\tgene\t5\t9\t.\t+\t.\tgene_id "g";\n',
    "/r/e.refflat": b"G\tt1\tc\t+\t4\t20\t20\t20\t2\t4,15,\t9,20,\n",
    "/r/e.bed": b"track name=x\nc\t4\t20\tt1\t0\t+\t20\t20\t0\t2\t5,5,\t0,11,\n\nc\t4\t20\n",
    "/r/notes.txt": b"no records here\n",
}


@pytest.fixture()
def files(spark):
    rows = [(p, bytearray(gzip.compress(c) if p.endswith(".gz") else c)) for p, c in FILES.items()]
    rows += [("/r/cut.fastq.gz", bytearray(gzip.compress(b"@r\nA\n+\nI\n" * 500)[:-9])), ("/r/empty.sam", bytearray())]
    return spark.createDataFrame(rows, "path string, content binary")


def test_sound_records_of_every_format(files):
    parsed = raw_files.records(files)
    got = {(r.path[3:], r.record_no): tuple(r)[3:] for r in raw_files.summary(parsed).collect()}
    assert got == {
        ("a.fastq.gz", 1): ("r1", None, None, None, 3),
        ("a.fastq.gz", 3): ("r3", None, None, None, 0),
        ("b.fa", 1): ("t1", None, None, None, 6),
        ("b.fa", 2): ("t2", None, None, None, 0),
        ("c.sam", 1): ("q1", "c", 10, 21, 9),
        ("c.sam", 2): ("q2", None, None, None, 2),
        ("d.gtf", 1): ("t1", "c", 5, 9, None),
        ("d.gtf", 2): (None, "c", 5, 9, None),
        ("e.refflat", 1): ("t1", "c", 5, 20, None),
        ("e.bed", 1): ("t1", "c", 5, 20, None),
    }
    refused = {(r.path[3:], r.record_no) for r in raw_files.quarantined(parsed).collect()}
    assert refused == {("a.fastq.gz", 2), ("a.fastq.gz", 4), ("c.sam", 3), ("e.bed", 2), ("cut.fastq.gz", None)}


def test_typed_tables_of_raw_files(files):
    parsed = raw_files.records(files)
    models = annotation.transcripts(raw_files.transcript_models(parsed).withColumn("name", F.col("path"))).collect()
    assert [[tuple(e) for e in m.exons] for m in models] == [[(5, 9), (16, 20)]] * 2
    assert [r.tags for r in raw_files.alignments(parsed).orderBy("record_no").collect()] == ["NH:i:1\tnM:i:0", ""]
    assert [r.seq for r in raw_files.sequences(parsed).orderBy("record_no").collect()] == ["ACGTAC", ""]


def _sheets(spark, root):
    """Settings and data rows of every archived sheet, read with Python's csv module."""
    found = defaultdict(lambda: ({}, []))
    section, header = {}, {}
    for r in read_table(spark, root, "sheet_archive").distinct().orderBy("sheet_path", "line_no").collect():
        fields = [f.strip() for f in next(csv.reader([r.line]), [])]
        path = r.sheet_path
        if not any(fields):
            continue
        if fields[0] in ("[Header]", "[Reads]", "[Settings]", "[Data]"):
            section[path] = fields[0]
        elif section.get(path) == "[Header]" and fields[0]:
            key = {"ProjectId": "ProjectID", "Pipeline": "PipelineName", "Paired": "PairedEnd"}.get(fields[0], fields[0])
            found[path][0][key] = fields[1] if len(fields) > 1 else ""
        elif section.get(path) == "[Data]":
            if path in header:
                row = {}
                for name, value in zip(header[path], fields):
                    row.setdefault(name, value)
                found[path][1].append(row)
            else:
                header[path] = fields
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sheet_history(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    projects = defaultdict(list)
    for path, (settings, rows) in sorted(_sheets(spark, root).items()):
        samples = defaultdict(lambda: defaultdict(set))
        for row in rows:
            if row.get("Sample_ID"):
                for name, value in row.items():
                    samples[row["Sample_ID"]][name] |= {value} - {""}
        if settings.get("ProjectID"):
            joined = {s: {c: "|".join(sorted(v)) or None for c, v in cols.items() if c} for s, cols in samples.items()}
            projects[settings["ProjectID"]].append((path, {k: v for k, v in settings.items() if v}, joined))
    expected = set()

    def change(old, new):
        return "added" if old is None else "removed" if new is None else "edited"

    for project, versions in projects.items():
        for (before, old_set, old), (path, new_set, new) in zip(versions, versions[1:]):
            for key in old_set.keys() | new_set.keys():
                a, b = old_set.get(key), new_set.get(key)
                if a != b:
                    expected.add((project, before, path, "setting", key, None, change(a, b), a, b))
            for sample in old.keys() | new.keys():
                a, b = old.get(sample), new.get(sample)
                if a is None or b is None:
                    expected.add((project, before, path, "sample", sample, None, change(a, b), None, None))
                    continue
                for column in a.keys() | b.keys():
                    if a.get(column) != b.get(column):
                        expected.add((project, before, path, "sample", sample, column, "edited", a.get(column), b.get(column)))
    got = [tuple(r) for r in sheet_plans.sample_sheet_history(spark, root).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lane_balance(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    reads, weights, lanes = defaultdict(int), defaultdict(float), defaultdict(set)
    for r in read_table(spark, root, "lane_reads").dropDuplicates(["file_path", "record_no"]).collect():
        name = r.file_path.split("/")[-1].removesuffix("_001.fastq.gz")
        sample, number, lane, mate = name.rsplit("_", 3)
        cell = r.name_line.split(":")[2]
        lanes[cell].add(int(lane[1:]))
        if mate == "R1" and int(number[1:]):
            reads[cell, int(lane[1:]), sample] += 1
    for settings, rows in _sheets(spark, root).values():
        cell = settings.get("RunFolder", "").split("_")[-1]
        for row in rows:
            if cell and row.get("Sample_ID"):
                try:
                    weight = float(row.get("Pool_Share", ""))
                except ValueError:
                    weight = 1.0
                for lane in [int(row["Lane"])] if row.get("Lane") else lanes[cell]:
                    key = (cell, lane, row["Sample_ID"])
                    weights[key] = max(weights[key], weight if weight > 0 else 1.0)
    got = {(r.flowcell, r.lane, r.sample_id): r for r in intake.fastq_lane_balance(spark, root).collect()}
    assert got.keys() == reads.keys() | weights.keys() and got
    for key, r in got.items():
        total = [sum(v for k, v in side.items() if k[:2] == key[:2]) for side in (reads, weights)]
        assert r.reads == reads.get(key, 0)
        assert r.read_pct == (pytest.approx(100 * r.reads / total[0]) if total[0] else None)
        assert r.planned_pct == (pytest.approx(100 * weights.get(key, 0) / total[1]) if total[1] else None)


def test_report_sentences(spark):
    scores = [(0.5238, "0.52"), (0.104, "0.1"), (0.0476, "0.048"), (1.0, "1"), (0.501, "0.5"), (0.0, "0"), (0.996, "1"), (3e-8, "0.00000003")]
    df = spark.createDataFrame([*scores, (None, None)], "score double, text string")
    assert all(r.got == r.text for r in df.select("text", reports.two_digits(F.col("score")).alias("got")).collect())
    samples = spark.createDataFrame([("a",), ("b",)], "sample_id string")
    calls = spark.createDataFrame([("a", "Urothelial-like", "UroB")], "sample_id string, main_subtype string, subtype string")
    grades = spark.createDataFrame([("a", 0.501, "grad 3"), ("b", None, None)], "sample_id string, score double, grade string")
    a, b = reports.conclusions(samples, calls, grades).orderBy("sample_id").collect()
    assert a.subtype_text.endswith("subtypskategorin: Urothelial-like") and (a.subgroup_text, a.grade_text) == ("UroB", "Grad 3")
    assert a.score_text == "Expressionsprofilen tyder på att tumören är av grad 3 (värde: 0.5)."
    assert (b.subgroup_text, b.grade_text, b.score_text) == ("-", "Ej tillgänglig", None)
