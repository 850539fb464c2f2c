"""The delivery listing: latest file versions, checksums, archived reports and matrices.

File contents arrive as a binary column.  Hashes are taken before any
shuffle so only 32-character digests move between tasks; a file's text is
split into lines within the task that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.functions.common import at
from seqframe.sources import file_ranges

MANIFEST_SUFFIX = ".md5"
COUNT_MATRIX_SUFFIX = ".featureCounts.txt"


def latest_versions(listing: DataFrame, *columns: Column | str) -> DataFrame:
    """One row per path: the row with the latest modification_time.

    ``columns`` are evaluated on every row before the shuffle (hash or
    decode the content there), and the latest row's values are kept.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    rows = listing.select("path", "modification_time", F.struct(*cols).alias("_v"))
    latest = rows.groupBy("path").agg(
        F.max("modification_time").alias("modification_time"),
        F.max_by("_v", "modification_time").alias("_v"),
    )
    return latest.select("path", "modification_time", "_v.*")


def checksums(listing: DataFrame) -> DataFrame:
    """MD5 manifest rows of every delivered file in its latest version, manifests excluded."""
    files = listing.filter(~F.col("path").endswith(MANIFEST_SUFFIX))
    latest = latest_versions(files, F.col("length").alias("size"), F.md5("content").alias("md5"))
    return latest.select(
        paths.parent_name(F.col("path")).alias("folder"),
        "path",
        F.col("size").cast("bigint").alias("size"),
        "md5",
        "modification_time",
    )


def stored_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`checksums`, for the files below a folder, whatever their size.  Each file is read by one task."""
    files = file_ranges.listed_files(spark, folder).filter(~F.col("path").endswith(MANIFEST_SUFFIX))
    names = [{"path": r.path} for r in files.select("path").orderBy(F.desc("length")).collect()]
    digests = file_ranges.over_ranges(spark, file_ranges.md5_range, names, "path string, md5 string")
    return files.join(digests, "path").select(
        paths.parent_name(F.col("path")).alias("folder"), "path", F.col("length").alias("size"), "md5", "modification_time"
    )


def project_folder(path: Column) -> Column:
    """The project folder of a delivered file: its path without the last two components."""
    return F.regexp_extract(path, r"^(.*)/[^/]+/[^/]+$", 1)


def write_manifests(manifest: DataFrame, output: str) -> None:
    """Write one ``md5  path`` manifest per project folder below ``output``."""
    project = paths.base_name(project_folder(F.col("path")))
    (
        manifest.select(project.alias("project"), F.concat_ws("  ", "md5", "path").alias("line"))
        .repartition("project")
        .sortWithinPartitions("line")
        .write.mode("overwrite")
        .partitionBy("project")
        .text(output)
    )


def text_lines(files: DataFrame, text: str = "text") -> DataFrame:
    """One row per line of each file's text: ``path, line_idx (from 0), line``."""
    return files.select(
        "*", F.posexplode(F.split(F.regexp_replace(F.col(text), r"\r\n", "\n"), "\n")).alias("line_idx", "line")
    ).drop(text)


def count_matrices(listing: DataFrame) -> DataFrame:
    """Cells of archived gene-by-sample count matrices, latest version of each path.

    Comment lines (``#``) are skipped and the next line is the header.
    Annotation columns are found by name; every column after
    ``gene_type`` is a sample, named by its header's base name without the
    BAM suffix and without a trailing ``_``.  Returns ``matrix_path,
    sample_id, gene_id, gene_name, length, count``.
    """
    files = latest_versions(
        listing.filter(F.col("path").endswith(COUNT_MATRIX_SUFFIX)), F.decode("content", "UTF-8").alias("text")
    ).withColumnRenamed("path", "matrix_path")
    lines = text_lines(files).filter(~F.col("line").startswith("#") & (F.trim("line") != ""))
    lines = lines.withColumn("fields", F.split("line", "\t"))
    header = lines.groupBy("matrix_path").agg(
        F.min_by("fields", "line_idx").alias("header"), F.min("line_idx").alias("_h")
    )
    body = lines.join(header, "matrix_path").filter(F.col("line_idx") > F.col("_h"))

    def index_of(name: str) -> Column:
        return F.array_position(F.transform("header", lambda h: F.trim(h)), name).cast("int")

    body = body.select(
        "matrix_path", "header", "fields",
        index_of("Geneid").alias("_gid"),
        index_of("Length").alias("_len"),
        index_of("gene_name").alias("_name"),
        index_of("gene_type").alias("_type"),
    ).filter(F.col("_gid") > 0)
    cells = body.select(
        "matrix_path",
        at(F.col("fields"), F.col("_gid")).alias("gene_id"),
        F.when(F.col("_name") > 0, at(F.col("fields"), F.col("_name"))).alias("gene_name"),
        F.when(F.col("_len") > 0, at(F.col("fields"), F.col("_len")).try_cast("bigint")).alias("length"),
        F.posexplode(
            F.slice(F.arrays_zip(F.col("header").alias("h"), F.col("fields").alias("v")), F.col("_type") + 1, 1_000_000_000)
        ).alias("_i", "_c"),
    )
    sample = paths.base_name(F.trim(F.col("_c.h")))
    sample = F.when(sample.endswith(paths.BAM_SUFFIX), sample.substr(F.lit(1), F.length(sample) - len(paths.BAM_SUFFIX))).otherwise(sample)
    sample = F.regexp_replace(sample, "_$", "")
    return cells.select(
        "matrix_path",
        sample.alias("sample_id"),
        "gene_id",
        "gene_name",
        "length",
        F.trim(F.col("_c.v")).try_cast("bigint").alias("count"),
    )


def report_fields(listing: DataFrame) -> DataFrame:
    """Labelled fields of archived HTML reports: ``path, sample_id, label, value``.

    A field is a ``<tr>`` holding two ``<td>`` cells; tags are removed and
    outer white space trimmed.  When a label repeats, the last occurrence
    wins.
    """
    cell = r"<td[^>]*>((?:(?!</?t[dr]\b).)*+)</td>"  # never runs over a cell's or a row's end
    pattern = rf"(?is)<tr[^>]*>\s*{cell}\s*{cell}\s*</tr>"
    files = latest_versions(
        listing.filter(F.col("path").endswith(paths.REPORT_SUFFIX)), F.decode("content", "UTF-8").alias("text")
    )
    labels = F.regexp_extract_all("text", F.lit(pattern), 1)
    values = F.regexp_extract_all("text", F.lit(pattern), 2)

    def clean(c: Column) -> Column:
        return F.trim(F.regexp_replace(F.regexp_replace(c, r"<[^>]*>", ""), r"^\s+|\s+$", ""))

    cells = files.select(
        "path", F.posexplode(F.arrays_zip(labels.alias("l"), values.alias("v"))).alias("pos", "_c")
    ).select("path", "pos", clean(F.col("_c.l")).alias("label"), clean(F.col("_c.v")).alias("value"))
    return cells.groupBy("path", "label").agg(F.max_by("value", "pos").alias("value")).select(
        "path",
        F.when(
            paths.base_name(F.col("path")).endswith(paths.REPORT_SUFFIX),
            paths.strip_suffix(paths.base_name(F.col("path")), paths.REPORT_SUFFIX),
        ).alias("sample_id"),
        "label",
        "value",
    )


def report_table(fields: DataFrame) -> DataFrame:
    """One row per report with one column per label, for export."""
    return fields.groupBy("path", "sample_id").pivot("label").agg(F.first("value"))
