"""FASTQ records: de-duplication and header fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.functions.common import at


def distinct_reads(fastq: DataFrame) -> DataFrame:
    """One row per (file_path, record_no); rows sharing both are copies.

    The shuffle is keyed by record, so no file or sample concentrates in
    one task however large it is.
    """
    return fastq.dropDuplicates(["file_path", "record_no"])


def header_fields(name_line: Column) -> Column:
    """``:`` fields of a FASTQ header before the first space (leading ``@`` kept)."""
    return F.split(F.substring_index(name_line, " ", 1), ":")


def tile(name_line: Column) -> Column:
    """Flow-cell tile: the fifth header field, as an integer; null when absent."""
    return at(header_fields(name_line), 5).try_cast("int")


def filter_flag(name_line: Column) -> Column:
    """The filter field (second ``:`` field after the space), ``Y`` when filtered."""
    comment = F.when(F.instr(name_line, " ") > 0, F.substring_index(name_line, " ", -1))
    return at(F.split(comment, ":"), 2)


def with_file_parts(reads: DataFrame) -> DataFrame:
    """Add sample, number, lane and mate parsed from the FASTQ file name."""
    return reads.withColumn("_parts", paths.fastq_parts(F.col("file_path"))).select(
        "*",
        F.col("_parts.sample_id").alias("sample_id"),
        F.col("_parts.number").alias("number"),
        F.col("_parts.lane").alias("lane"),
        F.col("_parts.mate").alias("mate"),
    ).drop("_parts")


def sample_reads(fastq: DataFrame) -> DataFrame:
    """Distinct reads of sample files (undetermined, number 0, and unmatched names left out)."""
    reads = with_file_parts(distinct_reads(fastq))
    return reads.filter(F.col("sample_id").isNotNull() & (F.col("number") != 0)).withColumn(
        "read_name", paths.read_name(F.col("name_line"))
    )
