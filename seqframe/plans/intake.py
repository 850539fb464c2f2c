"""Intake of raw files and of lane reads over a delivery folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqframe.operators import lane_balance
from seqframe.sources import annotation, raw_files
from seqframe.sources.tables import read_table


def raw_file_intake_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One row per sound record of every raw text file.

    With ``output``, writes the reads, alignments, features, transcripts and
    sequences as typed tables below it, and unsound records and unreadable
    files to ``quarantine``.
    """
    files = read_table(spark, root, "raw_files")
    if output:
        tables = {
            "reads": raw_files.reads(raw_files.records(files, "fastq")),
            "alignments": raw_files.alignments(raw_files.records(files, "sam")),
            "features": annotation.parse_gtf(raw_files.features(raw_files.records(files, "gtf"))),
            "transcripts": raw_files.transcript_models(raw_files.records(files, "refflat", "bed")),
            "sequences": raw_files.sequences(raw_files.records(files, "fa")),
            "quarantine": raw_files.quarantined(raw_files.records(files)),
        }
        for name, table in tables.items():
            table.write.mode("overwrite").parquet(f"{output.rstrip('/')}/{name}")
    return raw_files.summary(raw_files.records(files))


def raw_file_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Sound and unsound records of every raw file, and why each record was refused.

    With ``output``, writes the refused records there with their text.
    """
    files = read_table(spark, root, "raw_files")
    if output:
        raw_files.quarantined(raw_files.records(files)).write.mode("overwrite").parquet(output)
    return raw_files.refusals(files)


def lane_failure_watch(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    """Tiles whose cluster density or phasing departs from the median of their lane."""
    return lane_balance.departing_tiles(read_table(spark, root, "tile_metrics"), limit)


def fastq_lane_balance(spark: SparkSession, root: str) -> DataFrame:
    """Each sample's share of a lane's reads against its planned share."""
    return lane_balance.lane_balance(
        read_table(spark, root, "lane_reads"), read_table(spark, root, "sheet_archive"), read_table(spark, root, "tile_metrics")
    )
