"""Gene-by-sample matrix exports.

Results stay long (one row per sample and gene) everywhere in the
library; wide matrices exist only at export.  A large matrix is written by
several tasks, each with a stretch of its rows; its part files, joined in the
order of their names, are the matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.functions import paths


def write_matrix(
    df: DataFrame,
    value: str,
    path: str,
    *,
    by: tuple[str, ...] = (),
    key: tuple[str, ...] = ("gene_id",),
    column: str = "sample_id",
    sep: str = "\t",
    comment: str | None = None,
) -> None:
    """Write one delimited gene-by-sample matrix per ``by`` group below ``path``.

    Columns are ``key`` then the group's samples in sorted order; rows are
    sorted by ``key``.  Each group's lines are assembled by Spark and
    written as text in ``path/group=<by>=<value>/``; the first part file starts
    with the header.
    """
    group = F.concat_ws("/", *[F.concat(F.lit(f"{b}="), F.regexp_replace(F.col(b).cast("string"), "/", "_")) for b in by]) if by else F.lit("all")
    cells = df.select(group.alias("_group"), *key, column, F.col(value).cast("string").alias("_v"))
    columns = cells.groupBy("_group").agg(F.array_sort(F.collect_set(column)).alias("_cols"))
    rows = cells.groupBy("_group", *key).agg(F.map_from_entries(F.collect_list(F.struct(column, "_v"))).alias("_m"))
    body = rows.join(columns, "_group").select(
        "_group",
        F.lit(1).alias("_kind"),
        F.concat_ws("\u0001", *[F.col(k).cast("string") for k in key]).alias("_sort"),
        F.concat_ws(
            sep,
            *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key],
            F.array_join(F.transform("_cols", lambda c: F.coalesce(F.try_element_at(F.col("_m"), c), F.lit(""))), sep, ""),
        ).alias("line"),
    )
    header = columns.select(
        "_group", F.lit(0).alias("_kind"), F.lit("").alias("_sort"),
        F.concat_ws(sep, *[F.lit(k) for k in key], F.array_join("_cols", sep)).alias("line"),
    )
    lines = header.unionByName(body)
    if comment is not None:
        lines = lines.unionByName(
            columns.select("_group", F.lit(-1).alias("_kind"), F.lit("").alias("_sort"), F.lit("# " + comment).alias("line"))
        )
    (
        lines
        .repartitionByRange("_group", "_kind", "_sort")
        .sortWithinPartitions("_group", "_kind", "_sort")
        .select(F.col("_group").alias("group"), "line")
        .write.mode("overwrite")
        .partitionBy("group")
        .text(path)
    )


def write_count_matrix(counts: DataFrame, genes: DataFrame, path: str, *, by: str = "project_id") -> None:
    """Gene counts as one tab-separated matrix per project, counting-tool layout.

    A comment line, then ``Geneid, Chr, Start, End, Strand, Length,
    gene_name, gene_type`` and one column per BAM file name.
    """
    annotated = counts.join(genes, "gene_id").select(
        by,
        F.col("gene_id").alias("Geneid"),
        F.col("contig").alias("Chr"),
        F.col("start").cast("string").alias("Start"),
        F.col("end").cast("string").alias("End"),
        F.col("strand").alias("Strand"),
        F.col("length").cast("string").alias("Length"),
        "gene_name",
        "gene_type",
        F.concat("sample_id", F.lit(paths.BAM_SUFFIX)).alias("bam"),
        "count",
    )
    key = ("Geneid", "Chr", "Start", "End", "Strand", "Length", "gene_name", "gene_type")
    write_matrix(
        annotated, "count", path, by=(by,), key=key, column="bam", sep="\t",
        comment="gene counts per sample: exon features, gene_id meta-features",
    )
