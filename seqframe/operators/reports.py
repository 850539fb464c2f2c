"""Per-sample subtype report rows and their tab-separated export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.operators.classify import CLASS_LABELS, GRADE_HIGH, GRADE_LOW, GRADE_THRESHOLD, NOT_ASSESSABLE

RIN_MIN = 6.0
DV200_MIN = 50.0
MISSING = "-"
UROTHELIAL = CLASS_LABELS["Uro"]

# Sentences of the printed report.
SUBTYPE_SENTENCE = "Expressionsprofilen tyder på att tumören är av subtypskategorin: "
SCORE_HIGH = "Expressionsprofilen tyder på att tumören är av grad 3"
SCORE_LOW = "Expressionsprofilen tyder på att tumören EJ är av grad 3"

REPORT_COLUMNS = (
    "sample_id", "rin", "dv200", "concentration", "arrival_date", "rna_ok", "main_subtype", "subgroup",
    "grade", "unique_reads_m", "unique_pct", "multi_pct", "mismatch_pct", "annotated_splices",
    "noncanonical_splices", "qc_passed",
)


def first_sheet_rows(intake: DataFrame) -> DataFrame:
    """Each sample's first sheet row by sheet path then line number."""
    w = Window.partitionBy("sample_id").orderBy("sheet_path", "line_no")
    return (
        intake.filter(F.col("sample_id").isNotNull())
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == 1)
        .drop("_n")
    )


def sample_report(samples: DataFrame, intake: DataFrame, verdicts: DataFrame, calls: DataFrame) -> DataFrame:
    """One report row per sample: sheet values, RNA quality, consensus calls and aligner QC."""
    sheet = first_sheet_rows(intake).select(
        "sample_id", "rin", "dv200", "concentration",
        F.try_to_timestamp(F.col("raw_arrival_date"), F.lit("yyyy-MM-dd")).cast("date").alias("arrival_date"),
    )
    qc = verdicts.select(
        paths.base_name(F.col("file_path")).alias("_log"),
        "file_path", "unique_reads", "unique_pct", "multi_pct", "mismatch_pct",
        "annotated_splices", "noncanonical_splices", "passed",
    )
    # Several folders may hold a log of the same name: take the first path.
    qc = (
        qc.withColumn("_n", F.row_number().over(Window.partitionBy("_log").orderBy("file_path")))
        .filter(F.col("_n") == 1)
        .drop("_n", "file_path")
    )
    base = samples.select("sample_id").distinct().withColumn("_log", F.concat("sample_id", F.lit(paths.LOG_SUFFIX)))
    out = base.join(sheet, "sample_id", "left").join(qc, "_log", "left").join(calls, "sample_id", "left")
    rna_ok = F.when(F.col("rin").isNull() | F.col("dv200").isNull(), F.lit(None).cast("boolean")).otherwise(
        (F.col("rin") > RIN_MIN) & (F.col("dv200") > DV200_MIN)
    )
    subgroup = F.when(F.col("main_subtype") == UROTHELIAL, F.col("subtype")).otherwise(F.lit(MISSING))
    return out.select(
        "sample_id", "rin", "dv200", "concentration", "arrival_date",
        rna_ok.alias("rna_ok"),
        "main_subtype",
        subgroup.alias("subgroup"),
        "grade",
        (F.col("unique_reads") / 1e6).alias("unique_reads_m"),
        "unique_pct", "multi_pct", "mismatch_pct", "annotated_splices", "noncanonical_splices",
        F.col("passed").alias("qc_passed"),
    )


def two_digits(value: Column) -> Column:
    """A number rounded to two significant digits, as plain text without trailing zeros."""
    rounded = F.format_string("%.1e", value).cast("decimal(38,18)")
    return F.when(value.isNotNull(), F.regexp_replace(F.format_number(rounded, 18), r"\.?0+$", ""))


def conclusions(samples: DataFrame, calls: DataFrame, grades: DataFrame) -> DataFrame:
    """The sentences that a sample's subtype report prints about subtype, subgroup and grade."""
    out = samples.join(calls.select("sample_id", "main_subtype", "subtype"), "sample_id", "left").join(
        grades.select("sample_id", "grade", F.nanvl("score", F.lit(None).cast("double")).alias("score")), "sample_id", "left"
    )
    verdict = F.when(F.col("score") > GRADE_THRESHOLD, SCORE_HIGH).otherwise(SCORE_LOW)
    return out.select(
        "sample_id",
        F.concat(F.lit(SUBTYPE_SENTENCE), F.coalesce("main_subtype", F.lit(NOT_ASSESSABLE))).alias("subtype_text"),
        F.when(F.col("subtype").contains("Uro"), F.col("subtype")).otherwise(MISSING).alias("subgroup_text"),
        F.when(F.col("grade") == GRADE_HIGH, "Grad 3").when(F.col("grade") == GRADE_LOW, "Ej Grad 3")
        .otherwise("Ej tillgänglig").alias("grade_text"),
        F.concat(verdict, F.lit(" (värde: "), two_digits(F.col("score")), F.lit(").")).alias("score_text"),
    )


def export_tsv(df: DataFrame, path: str) -> None:
    """Write a table as tab-separated text with a header, ``-`` for missing values."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in df.columns]
    df.select(*cols).write.mode("overwrite").option("sep", "\t").option("header", True).csv(path)
