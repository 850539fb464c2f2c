"""Sample sheets: sections, header settings and ``[Data]`` rows.

A sheet arrives as one row per text line.  Fields are CSV with
double-quote quoting.  Everything is parsed with column expressions and
one window per sheet (a sheet is a few hundred lines), so a cohort of
thousands of sheets parses in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions.common import at

SECTIONS = ("Header", "Reads", "Settings", "Data")

# Header keys written in more than one way, and the name each one counts as.
KEY_ALIASES = {"ProjectId": "ProjectID", "Pipeline": "PipelineName", "Paired": "PairedEnd"}

# One CSV field: a double-quoted value ("" escapes a quote) or bare text.
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'
_NUMBER = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def csv_fields(line: Column) -> Column:
    """CSV fields of a line, quotes removed; trailing empty fields dropped."""
    text = F.regexp_replace(F.regexp_replace(line, r"\r$", ""), r",+$", "")
    text = F.concat(F.lit(","), text)  # every field, an empty first one too, then follows a comma
    raw = F.regexp_extract_all(text, F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda t: F.when(
            t.startswith('"') & t.endswith('"') & (F.length(t) >= 2),
            F.replace(t.substr(F.lit(2), F.length(t) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(t),
    )


def normalise_key(key: Column) -> Column:
    key = F.trim(key)
    out = key
    for alias, name in KEY_ALIASES.items():
        out = F.when(key == alias, F.lit(name)).otherwise(out)
    return out


def to_number(text: Column) -> Column:
    """A plain decimal number, else null (``NA``, empty and other text)."""
    return F.when(text.rlike(_NUMBER), F.trim(text).cast("double"))


def to_bool(text: Column) -> Column:
    """True or false from exactly ``true`` or ``false``, else null."""
    return F.when(text == "true", True).when(text == "false", False)


def norvegicus(species: Column) -> Column:
    """Species with the ``norwegicus`` spelling read as ``norvegicus``."""
    return F.regexp_replace(species, "norwegicus", "norvegicus")


def parsed_lines(sheet_lines: DataFrame) -> DataFrame:
    """Lines with fields and their section; section-opening lines flagged.

    Repeated copies of a line (same sheet and line number) count once.
    """
    lines = sheet_lines.dropDuplicates(["sheet_path", "line_no"]).select(
        "sheet_path", "line_no", csv_fields(F.col("line")).alias("fields")
    )
    first = F.trim(F.coalesce(at("fields", 1), F.lit("")))
    opener = F.when(first.isin(*[f"[{s}]" for s in SECTIONS]), F.regexp_extract(first, r"^\[(.*)\]$", 1))
    lines = lines.withColumn("opens", opener)
    w = Window.partitionBy("sheet_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return lines.withColumn("section", F.last("opens", ignorenulls=True).over(w)).withColumn(
        "blank", F.size(F.filter("fields", lambda f: F.trim(f) != "")) == 0
    )


def header_settings(lines: DataFrame) -> DataFrame:
    """``(sheet_path, key, value)`` of the ``[Header]`` section; a later line wins."""
    rows = lines.filter((F.col("section") == "Header") & F.col("opens").isNull() & ~F.col("blank")).select(
        "sheet_path", "line_no",
        normalise_key(at("fields", 1)).alias("key"),
        F.coalesce(at("fields", 2), F.lit("")).alias("value"),
    ).filter(F.col("key") != "")
    return rows.groupBy("sheet_path", "key").agg(F.max_by("value", "line_no").alias("value"))


def runs(sheet_lines: DataFrame) -> DataFrame:
    """One row per sheet with its settings map, sections present and read lengths."""
    lines = parsed_lines(sheet_lines)
    sheets = lines.select("sheet_path").distinct()
    settings = header_settings(lines).groupBy("sheet_path").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value")))).alias("settings")
    )
    sections = lines.filter(F.col("opens").isNotNull()).groupBy("sheet_path").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("line_no"), F.col("opens")))),
            lambda s: s.opens,
        ).alias("_opened")
    ).select("sheet_path", F.array_distinct("_opened").alias("sections"))
    reads = (
        lines.filter((F.col("section") == "Reads") & F.col("opens").isNull() & ~F.col("blank"))
        .select("sheet_path", "line_no", F.trim(at("fields", 1)).try_cast("int").alias("n"))
        .filter(F.col("n").isNotNull())
        .groupBy("sheet_path")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "n"))), lambda r: r.n).alias("read_lengths"))
    )
    out = sheets.join(settings, "sheet_path", "left").join(sections, "sheet_path", "left").join(reads, "sheet_path", "left")
    s = F.coalesce(F.col("settings"), F.create_map().cast("map<string,string>"))

    def setting(key: str) -> Column:
        return F.try_element_at(s, F.lit(key))

    return out.select(
        "sheet_path",
        setting("ProjectID").alias("project_id"),
        setting("PipelineName").alias("pipeline_name"),
        setting("PipelineVersion").alias("pipeline_version"),
        setting("PipelineProfile").alias("profile"),
        setting("RunFolder").alias("run_folder"),
        norvegicus(setting("Species")).alias("species"),
        to_bool(setting("PairedEnd")).alias("paired"),
        to_bool(setting("SharedFlowCell")).alias("shared_flowcell"),
        setting("Strandness").alias("strandness"),
        F.coalesce("sections", F.array().cast("array<string>")).alias("sections"),
        s.alias("settings"),
        F.coalesce("read_lengths", F.array().cast("array<int>")).alias("read_lengths"),
    )


def data_rows(sheet_lines: DataFrame) -> DataFrame:
    """``[Data]`` rows with the column header of their sheet.

    The first non-blank line after ``[Data]`` is the header; every later
    non-blank line is a row (repeated lines included).  Returns
    ``sheet_path, line_no, header, fields``.
    """
    lines = parsed_lines(sheet_lines).filter(
        (F.col("section") == "Data") & F.col("opens").isNull() & ~F.col("blank")
    )
    headers = lines.groupBy("sheet_path").agg(F.min_by("fields", "line_no").alias("header"), F.min("line_no").alias("_h"))
    return lines.join(headers, "sheet_path").filter(F.col("line_no") > F.col("_h")).select(
        "sheet_path", "line_no", F.transform("header", lambda h: F.trim(h)).alias("header"), "fields"
    )


def data_field(name: str) -> Column:
    """Value of the named column in a ``[Data]`` row; null when absent or empty."""
    value = at(
        F.filter(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("f")), lambda z: z.h == name), 1
    ).f
    return F.when(value != "", value)


def intake(sheet_lines: DataFrame) -> DataFrame:
    """One row per ``[Data]`` sample line with its run settings.

    ``sample_id`` is the trimmed ``Sample_ID``; numbers that do not parse
    are null; the sample's strandness overrides the header's when it is
    ``forward``, ``reverse`` or ``none``; ``norwegicus`` reads as
    ``norvegicus``.  Also returns the raw id, name and strandness columns
    used by validation (prefixed ``raw_``).
    """
    run = runs(sheet_lines)
    rows = data_rows(sheet_lines).join(
        run.select(
            "sheet_path", "paired", F.col("strandness").alias("run_strand"),
            *[F.nullif(c, F.lit("")).alias(c) for c in ("project_id", "profile", "species")],
        ),
        "sheet_path",
        "left",
    )
    sample_strand = data_field("Sample_Strandness")
    raw_id = at(
        F.filter(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("f")), lambda z: z.h == "Sample_ID"), 1
    ).f
    return rows.select(
        "sheet_path",
        "line_no",
        F.when(F.trim(raw_id) != "", F.trim(raw_id)).alias("sample_id"),
        data_field("Sample_Name").alias("sample_name"),
        data_field("Sample_Project").alias("sample_project"),
        "project_id",
        "profile",
        "species",
        "paired",
        F.when(sample_strand.isin("forward", "reverse", "none"), sample_strand)
        .otherwise(F.nullif("run_strand", F.lit(""))).alias("strandness"),
        to_number(data_field("Sample_RIN")).alias("rin"),
        to_number(data_field("Sample_DV200")).alias("dv200"),
        to_number(data_field("Sample_Concentration")).alias("concentration"),
        data_field("fastq_1").alias("fastq_1"),
        data_field("fastq_2").alias("fastq_2"),
        data_field("bam").alias("bam"),
        data_field("arrival_date").alias("raw_arrival_date"),
        raw_id.alias("raw_sample_id"),
        sample_strand.alias("raw_sample_strandness"),
        F.col("run_strand").alias("raw_run_strandness"),
    )


INTAKE_COLUMNS = (
    "sheet_path", "line_no", "sample_id", "sample_name", "sample_project", "project_id", "profile",
    "species", "paired", "strandness", "rin", "dv200", "concentration", "fastq_1", "fastq_2", "bam",
)
