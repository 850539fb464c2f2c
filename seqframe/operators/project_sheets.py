"""One sample sheet per project from a sheet whose samples were pooled.

Samples of several projects share a flow cell and its sheet, and each project
is analysed alone.  Its sheet keeps the run's settings, names the project and
lists its samples with the files that demultiplexing and alignment will give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.functions.common import at
from seqframe.sources import sheets

FILE_COLUMNS = ("fastq_1", "fastq_2", "bam")


def csv_line(fields: Column) -> Column:
    """Fields as one CSV line; those with a comma or quote are quoted."""
    quoted = F.transform(
        fields,
        lambda f: F.when(f.rlike('[",]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(f),
    )
    return F.array_join(quoted, ",")


def _project_lines(sheet_lines: DataFrame) -> DataFrame:
    """``[Data]`` lines that name a sample, with the project each belongs to."""
    own = F.nullif(F.trim("sample_project"), F.lit(""))
    return sheets.intake(sheet_lines).filter(F.col("sample_id").isNotNull()).select(
        "sheet_path", "line_no", "sample_id", "paired", F.coalesce(own, "project_id").alias("project_id")
    )


def project_samples(sheet_lines: DataFrame) -> DataFrame:
    """Per sheet, project and sample: its number on the sheet and the names of its files.

    Samples are numbered by their first line over the whole sheet, as
    demultiplexing does, so a sample has the same number in every project.
    """
    lines = _project_lines(sheet_lines)
    first = lines.groupBy("sheet_path", "sample_id").agg(F.min("line_no").alias("_first"))
    numbers = first.select(
        "sheet_path", "sample_id", F.row_number().over(Window.partitionBy("sheet_path").orderBy("_first")).alias("number")
    )
    listed = lines.groupBy("sheet_path", "project_id", "sample_id").agg(F.first("paired").alias("paired"))

    def fastq(mate: int) -> Column:
        return F.concat("sample_id", F.lit("_S"), F.col("number").cast("string"), F.lit(f"_L001_R{mate}_001.fastq.gz"))

    return listed.join(numbers, ["sheet_path", "sample_id"]).select(
        "sheet_path", "project_id", "sample_id", "number", fastq(1).alias("fastq_1"),
        F.when(F.col("paired"), fastq(2)).alias("fastq_2"), F.concat("sample_id", F.lit(paths.BAM_SUFFIX)).alias("bam"),
    )


def project_sheets(sheet_lines: DataFrame, samples: DataFrame) -> DataFrame:
    """The text of each project's sheet: ``sheet_path, project_id, text``.

    Settings are those of the pooled sheet but for the project; equal
    ``[Data]`` lines are written once, and Sample_Name becomes the sample id.
    """
    key = ["sheet_path", "project_id"]
    projects = samples.select(*key).distinct()
    lines = sheets.parsed_lines(sheet_lines)
    header_key = (F.col("section") == "Header") & (sheets.normalise_key(at("fields", 1)) == "ProjectID")
    kept = lines.filter(~F.coalesce(F.col("section") == "Data", F.lit(False)) & ~F.coalesce(header_key, F.lit(False)))
    # The project's own line and the section's opening line come first; sheets without a header get one.
    settings = kept.filter(~F.coalesce(F.col("opens") == "Header", F.lit(False))).select(
        "sheet_path", F.lit(1).alias("part"), "line_no", csv_line(F.col("fields")).alias("line")
    ).join(projects, "sheet_path")
    top = projects.select(
        *key, F.lit(0).alias("part"), F.lit(0).cast("bigint").alias("line_no"),
        F.concat(F.lit("[Header]\n"), csv_line(F.array(F.lit("ProjectID"), F.coalesce("project_id", F.lit(""))))).alias("line"),
    )

    added = F.array(*[F.lit(c) for c in ("Sample_Name", *FILE_COLUMNS)])
    rows = sheets.data_rows(sheet_lines).withColumn("names", F.concat("header", F.array_except(added, "header")))
    rows = rows.join(_project_lines(sheet_lines).drop("paired"), ["sheet_path", "line_no"])
    placed = rows.alias("r").join(
        samples.alias("s"),
        (F.col("r.sheet_path") == F.col("s.sheet_path")) & F.col("r.project_id").eqNullSafe(F.col("s.project_id"))
        & (F.col("r.sample_id") == F.col("s.sample_id")),
    ).select("r.*", *[F.col(f"s.{c}") for c in FILE_COLUMNS])
    values = F.transform(
        "names",
        lambda name, i: F.coalesce(
            F.when(name == "Sample_Name", F.col("sample_id"))
            .when(name == "fastq_1", F.col("fastq_1")).when(name == "fastq_2", F.col("fastq_2")).when(name == "bam", F.col("bam"))
            .otherwise(at("fields", i + 1)),
            F.lit(""),
        ),
    )
    body = placed.select(*key, csv_line(values).alias("line"), "line_no").groupBy(*key, "line").agg(F.min("line_no").alias("line_no"))
    columns = placed.groupBy(*key).agg(F.concat(F.lit("[Data]\n"), csv_line(F.first("names"))).alias("line"))
    parts = ["sheet_path", "project_id", "part", "line_no", "line"]
    everything = (
        top.select(*parts)
        .unionByName(settings.select(*parts))
        .unionByName(columns.select(*key, F.lit(2).alias("part"), F.lit(0).cast("bigint").alias("line_no"), "line"))
        .unionByName(body.select(*key, F.lit(3).alias("part"), "line_no", "line"))
    )
    ordered = F.array_sort(F.collect_list(F.struct("part", "line_no", "line")))
    return everything.groupBy(*key).agg(F.array_join(F.transform(ordered, lambda x: x.line), "\n").alias("text"))
