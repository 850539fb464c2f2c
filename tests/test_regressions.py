"""Hand-made rows for cases that real deliveries bring only now and then."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from seqframe.operators import coverage, intervals, quant, read_qc
from seqframe.sources import annotation, listing, sheets


def test_long_chain_of_classes_is_one_component(spark):
    rows = [("s", [f"t{i:03}", f"t{i + 1:03}"], 10) for i in range(150)] + [("s", ["alone"], 10)]
    classes = spark.createDataFrame(rows, "sample_id string, targets array<string>, fragments long")
    found = {r.target_id: r.component for r in quant.components(classes).collect()}
    assert found == {f"t{i:03}": "t000" for i in range(151)} | {"alone": "alone"}
    lengths = spark.createDataFrame([(t, 100) for t in found], "transcript_id string, length long")
    efflen = lengths.selectExpr("'s' AS sample_id", "transcript_id AS target_id", "100D AS effective_length")
    total = quant.estimate_abundance(classes, efflen, lengths).agg(F.sum("expected_count")).first()[0]
    assert abs(total - 1510) < 1e-6


def test_sheet_row_with_an_empty_first_field(spark):
    lines = [",S1,X,Y,,", 'a,"b,c",d', "", ",,,", "a", '"q""r",,z']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = [r.f for r in df.select("i", sheets.csv_fields(F.col("line")).alias("f")).orderBy("i").collect()]
    assert got == [["", "S1", "X", "Y"], ["a", "b,c", "d"], [""], [""], ["a"], ['q"r', "", "z"]]


def test_empty_read_has_no_cycle(spark):
    reads = spark.createDataFrame([("f", "", ""), ("f", "AC", "II")], "file_path string, seq string, qual string")
    for flags in ({"with_base": True}, {"with_base": True, "with_quality": False}, {}):
        assert sorted(r.cycle for r in read_qc._cycles(reads, **flags).collect()) == [1, 2]


def test_report_fields_come_from_rows_of_two_cells(spark):
    html = "<tr><td>Head</td></tr><tr><td>L</td><td> <b>v</b> </td></tr><tr><td>a</td><td>b</td><td>c</td></tr>"
    suffix = listing.paths.REPORT_SUFFIX
    df = spark.createDataFrame([(f"/x/s1{suffix}", html)], "path string, t string").select(
        "path", F.current_timestamp().alias("modification_time"), F.lit(1).cast("long").alias("length"), F.encode("t", "UTF-8").alias("content")
    )
    assert [(r.label, r.value) for r in listing.report_fields(df).collect()] == [("L", "v")]


ALIGNED = "file_path string, qname string, flag int, rname string, pos long, mapq int, cigar string, rnext string, pnext long, tlen int, seq string, qual string, tags string"


def test_header_key_without_a_value_is_missing(spark):
    # A made-up sheet for the test.
    text = ["[Header]", "ProjectID,P1", "Species,,", "[Data]", "Lane,Sample_ID", ",S1"]
    lines = spark.createDataFrame([("/s.csv", i, t) for i, t in enumerate(text)], "sheet_path string, line_no long, line string")
    row = sheets.intake(lines).first()
    assert (row.sample_id, row.project_id, row.species, row.strandness) == ("S1", "P1", None, None)


def test_coverage_bias_has_a_row_for_every_sample(spark):
    models = spark.createDataFrame(
        [("t", "1", "-", [(101, 400), (1001, 1300)], 600)],
        "transcript_id string, contig string, strand string, exons array<struct<start:long,end:long>>, length long",
    )
    # Depth 4 over the upper exon, which comes first on the reverse strand, and 2 over the lower one.
    runs = spark.createDataFrame([("a", "1", 1001, 1300, 4), ("a", "1", 101, 400, 2)], "sample_id string, contig string, start long, end long, depth long")
    samples = spark.createDataFrame([("a",), ("b",)], "sample_id string")
    got = {r[0]: r[1:] for r in coverage.coverage_bias(runs, models, samples).collect()}
    assert got["b"] == (0, None, None, None, None)
    assert got["a"][0] == 1
    assert all(abs(x - y) < 1e-9 for x, y in zip(got["a"][1:], (1 / 3, 4 / 3, 2 / 3, 2.0)))


def test_annotation_row_by_hand(spark):
    text = 'gene_id "XG1.12"; transcript_id "XT1.2"; gene_name "A-B"; gene_type "rna"; exon_number 3; tag "basic"; tag "other";'
    rows = [("c", "x", "exon", 5, 9, ".", "-", ".", text), ("c", "x", "gene", 5, 9, ".", "+", ".", 'gene_id "PLAIN";')]
    gtf = spark.createDataFrame(rows, "seqname string, source string, feature string, start long, end long, score string, strand string, frame string, attribute string")
    exon, gene = annotation.parse_gtf(gtf).orderBy("feature").collect()
    assert tuple(exon) == ("c", "exon", 5, 9, "-", "XG1.12", "XG1", 12, "XT1.2", "A-B", "rna", 3, ["basic", "other"])
    assert tuple(gene) == ("c", "gene", 5, 9, "+", "PLAIN", "PLAIN", None, None, None, None, None, [])


def test_large_components_are_solved_alike(spark):
    rng = random.Random(3)
    sets = {(s, tuple(sorted(rng.sample(range(6 * g, 6 * g + 6), rng.randrange(1, 5))))) for s in "ab" for g in range(4) for _ in range(3 + 5 * g)}
    rows = [(s, [f"t{t:02}" for t in targets], rng.randrange(1, 90)) for s, targets in sorted(sets)]
    classes = spark.createDataFrame(rows, "sample_id string, targets array<string>, fragments long")
    lengths = spark.createDataFrame([(f"t{t:02}", 200 + 37 * t) for t in range(24)], "transcript_id string, length long")
    efflen = lengths.selectExpr("explode(array('a', 'b')) AS sample_id", "transcript_id AS target_id", "length - 99.5D AS effective_length")

    def counts(large):
        found = quant.estimate_abundance(classes, efflen, lengths, rounds=7, large=large).collect()
        return {(r.sample_id, r.target_id): r.expected_count for r in found}

    one_task, spread = counts(10**6), counts(20)
    assert one_task.keys() == spread.keys()
    assert all(abs(one_task[k] - spread[k]) < 1e-9 * max(1, one_task[k]) for k in one_task)
    sizes = quant._large_components(classes, quant.components(classes), 20).count()
    assert 0 < sizes < 8


def test_broadcast_is_judged_by_bytes(spark):
    wide = spark.range(10).withColumn("name", F.repeat(F.lit("x"), 1000))
    hinted = lambda df: "hint" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(intervals.broadcast_if_small(wide, limit=20_000))
    assert not hinted(intervals.broadcast_if_small(wide, limit=5_000))
    assert hinted(intervals.broadcast_if_small(wide.limit(0), limit=0))
