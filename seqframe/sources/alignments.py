"""Alignment records: de-duplication, typing and filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.functions.common import at, try_cast

from seqframe.functions import paths, sam

RAW_COLUMNS = (
    "file_path", "qname", "flag", "rname", "pos", "mapq", "cigar",
    "rnext", "pnext", "tlen", "seq", "qual", "tags",
)


def distinct_records(records: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Drop rows written twice, keeping only ``keep`` columns.

    Two rows are the same record when every raw column agrees.  Sequence
    and quality strings are most of a record's bytes, so when they are not
    kept they take part in the comparison as one 64-bit hash and the
    de-duplicating shuffle moves a narrow row.
    """
    if keep is None:
        return records.dropDuplicates()
    heavy = [c for c in ("seq", "qual") if c not in keep]
    cols = [F.col(c) for c in keep]
    compared = list(keep)
    other = [c for c in RAW_COLUMNS if c not in keep and c not in heavy]
    cols += [F.col(c) for c in other]
    compared += other
    if heavy:
        cols.append(F.xxhash64(*[F.col(c) for c in heavy]).alias("_payload"))
        compared.append("_payload")
    return records.select(*cols).dropDuplicates(compared).select(*keep)


def with_sample(records: DataFrame) -> DataFrame:
    """Add ``sample_id`` from the BAM file name."""
    return records.withColumn("sample_id", paths.sample_from_bam(F.col("file_path")))


def filter_primary_mapped(records: DataFrame) -> DataFrame:
    """Mapped primary records only: no 0x4, no 0x100.

    Duplicate-marked and supplementary records stay and repeated rows stay
    repeated; every column is kept.  The predicate is a plain column
    filter, so it runs inside the scan's code-generated stage.
    """
    return records.filter(sam.primary_mapped(F.col("flag")))


def flowcell_position(qname) -> tuple:
    """Tile, x and y: the last three ``:`` fields of a read name, as integers."""
    parts = F.split(qname, ":")
    n = F.size(parts)

    def field(back: int):
        return F.when(n >= back, try_cast(at(parts, -back), "int"))

    return field(3), field(2), field(1)


def ingest(records: DataFrame) -> DataFrame:
    """Typed alignment table: sample, flag bits, tags and flow-cell position.

    One row per distinct input row.  ``rname`` and ``cigar`` are null for
    ``*`` and ``pos`` for 0.  Boolean flag columns are kept alongside the
    integer flag so Parquet statistics can skip row groups on them.
    """
    flag = F.col("flag")
    tile, x, y = flowcell_position(F.col("qname"))
    return distinct_records(records).select(
        paths.sample_from_bam(F.col("file_path")).alias("sample_id"),
        "qname",
        "flag",
        sam.has(flag, sam.PAIRED).alias("paired"),
        sam.has(flag, sam.PROPER).alias("proper"),
        sam.has(flag, sam.UNMAPPED).alias("unmapped"),
        sam.has(flag, sam.REVERSE).alias("reverse"),
        sam.has(flag, sam.SECONDARY).alias("secondary"),
        sam.has(flag, sam.DUPLICATE).alias("duplicate"),
        sam.has(flag, sam.SUPPLEMENTARY).alias("supplementary"),
        sam.mate_number(flag).alias("mate"),
        F.when(F.col("rname") != "*", F.col("rname")).alias("rname"),
        F.when(F.col("pos") != 0, F.col("pos")).alias("pos"),
        "mapq",
        F.when(F.col("cigar") != "*", F.col("cigar")).alias("cigar"),
        sam.int_tag(F.col("tags"), "NH").alias("nh"),
        sam.int_tag(F.col("tags"), "HI").alias("hi"),
        sam.int_tag(F.col("tags"), "nM").alias("nm"),
        sam.int_tag(F.col("tags"), "AS").alias("as_score"),
        tile.alias("tile"),
        x.alias("x"),
        y.alias("y"),
        "seq",
        "qual",
    )


def write_by_sample(typed: DataFrame, path: str) -> None:
    """Write the typed table partitioned by sample, coordinate-clustered; a large sample spreads over several files."""
    order = ("sample_id", "rname", "pos", "qname", "flag")
    (
        typed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy("sample_id")
        .parquet(path)
    )


def blocks(records: DataFrame) -> DataFrame:
    """One row per record and aligned block (``block_no`` from 1, 1-based closed)."""
    mapped = records.filter(sam.lacks(F.col("flag"), sam.UNMAPPED) & (F.col("cigar") != "*"))
    return mapped.select(
        "*",
        F.posexplode(sam.aligned_blocks(F.col("pos"), F.col("cigar"))).alias("_i", "_b"),
    ).select(
        *[c for c in mapped.columns],
        (F.col("_i") + 1).cast("int").alias("block_no"),
        F.col("_b.start").alias("start"),
        F.col("_b.end").alias("end"),
    )
