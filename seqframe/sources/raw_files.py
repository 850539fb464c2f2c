"""Raw text files of a delivery, gzipped or plain, as typed tables.

Small files come as ``path, content`` rows, for example from Spark's
``binaryFile`` source (:func:`records`).  Files of any size are read from their
folder in ranges (:func:`stored_records`).  Either way a file is cut into its
records in a streaming pass, and Spark expressions do the rest.  The tables have
the columns that the rest of the library reads, such as those of alignment
records or transcript models.
"""

from __future__ import annotations

import gzip
import io
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions import sam
from seqframe.functions.common import at
from seqframe.sources import file_ranges

FORMATS = ("fastq", "fa", "sam", "gtf", "refflat", "bed")
FASTQ_LINES = 4
#: Lines that hold no record, by how they begin; ``#`` lines never do.
_SKIPPED = {"sam": ("#", "@"), "gtf": ("#",), "refflat": ("#",), "bed": ("#", "track")}
#: Records are handed to Spark in batches of about this many characters.
_BATCH_CHARS = 8_000_000
_COLUMNS = ["path", "format", "record_no", "lines"]
_RECORD_TYPE = "path string, format string, record_no bigint, lines array<string>"


def _content(content: bytes, zipped: bool) -> Iterator[tuple[bool, bytes]]:
    with gzip.open(io.BytesIO(content)) if zipped else io.BytesIO(content) as source:
        while piece := source.read(file_ranges.PIECE_BYTES):
            yield False, piece


def _is_readable(content: bytes, zipped: bool) -> bool:
    """Whether a gzipped file can be unpacked to its end."""
    try:
        for _ in _content(content, zipped) if zipped else ():
            pass
    except file_ranges.UNREADABLE:
        return False
    return True


def starts_record(line: str, number: int, kind: str) -> bool:
    """Whether a record starts at a line, the file's ``number``-th from 0."""
    if kind == "fastq":
        return number % FASTQ_LINES == 0
    return line.startswith(">") if kind == "fa" else bool(line) and not line.startswith(_SKIPPED[kind])


def split_records(lines: Iterator[tuple[bool, str]], kind: str, lines_before: int = 0, records_before: int = 0) -> Iterator[tuple[int, list[str]]]:
    """Number and lines of each record that starts in a range, read to its end even beyond the range.

    Records are numbered from 1.  In FASTA, lines before the first name are
    record 0.  Blank lines at the end of a FASTQ file are none.
    """
    record: list[str] = []
    number = records_before
    for i, (own, line) in enumerate(lines, lines_before):
        if starts_record(line, i, kind):
            if record:
                yield number, record
            if not own:
                return
            number, record = number + 1, [line]
        elif kind not in ("fastq", "fa"):
            continue
        elif record:
            record.append(line)
        elif kind == "fa" and not lines_before and line:
            record = [line]
        elif not own:
            return
    if record and (kind != "fastq" or any(record)):
        yield number, record


def _batches(found: Iterator[tuple[int, list[str]]], path: str, kind: str) -> Iterator[pd.DataFrame]:
    rows, size = [], 0
    for number, record in found:
        rows.append((path, kind, number, record))
        size += sum(map(len, record))
        if size > _BATCH_CHARS:
            yield pd.DataFrame(rows, columns=_COLUMNS)
            rows, size = [], 0
    if rows:
        yield pd.DataFrame(rows, columns=_COLUMNS)


def _read_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, kind, content in zip(batch["path"], batch["format"], batch["content"]):
            zipped = path.endswith(".gz")
            if not _is_readable(content, zipped):
                yield pd.DataFrame([(path, kind, None, None)], columns=_COLUMNS).astype({"record_no": "Int64"})
                continue
            yield from _batches(split_records(file_ranges.lines(_content(content, zipped), True), kind), path, kind)


def count_range(path: str, start: int, stop: int, kind: str) -> Iterator[pa.RecordBatch]:
    """Lines and records that start in a range of a file; null if it cannot be unpacked."""
    n_lines = n_records = 0
    try:
        for own, line in file_ranges.lines(file_ranges.pieces(path, start, stop), start == 0):
            if not own:
                break
            n_lines += 1
            n_records += kind != "fastq" and starts_record(line, 0, kind)
    except file_ranges.UNREADABLE:
        n_lines = None
    yield pa.RecordBatch.from_pylist(
        [{"path": path, "start": start, "n_lines": n_lines, "n_records": n_records}],
        pa.schema([("path", pa.string()), ("start", pa.int64()), ("n_lines", pa.int64()), ("n_records", pa.int64())]),
    )


def read_range(path: str, start: int, stop: int, kind: str, lines_before: int, records_before: int) -> Iterator[pa.RecordBatch]:
    """The records that start in a range of a file; a file that cannot be unpacked has ``lines_before`` -1."""
    schema = pa.schema([("path", pa.string()), ("format", pa.string()), ("record_no", pa.int64()), ("lines", pa.list_(pa.string()))])
    if lines_before < 0:
        yield pa.RecordBatch.from_pylist([{"path": path, "format": kind}], schema)
        return
    found = file_ranges.lines(file_ranges.pieces(path, start, stop), start == 0)
    for batch in _batches(split_records(found, kind, lines_before, records_before), path, kind):
        yield pa.RecordBatch.from_pandas(batch, schema, preserve_index=False)


def stored_records(spark: SparkSession, folder: str, *formats: str, range_bytes: int = file_ranges.RANGE_BYTES) -> DataFrame:
    """Like :func:`records`, for the files below a folder, whatever their size.

    Ranges are read twice: once to count their lines, which tells each range
    where its first record starts and which number it has, and once for the records.
    """
    wanted = formats or FORMATS
    files = file_ranges.listed_files(spark, folder).select("path", "length", _format(F.col("path")).alias("format"))
    ranges = [
        {**part, "kind": f.format}
        for f in sorted(files.filter(F.col("format").isin(*wanted)).collect(), key=lambda f: f.path)
        for part in file_ranges.cut(f.path, f.length, range_bytes)
    ]
    counted = file_ranges.over_ranges(spark, count_range, ranges, "path string, start bigint, n_lines bigint, n_records bigint")
    counts = {(r.path, r.start): r for r in counted.collect()}
    damaged = {path for (path, _), r in counts.items() if r.n_lines is None}
    n_lines, n_records, numbered = defaultdict(int), defaultdict(int), []
    for part in ranges:
        path, found = part["path"], counts[part["path"], part["start"]]
        if path in damaged:
            if part["start"] == 0:
                numbered.append({**part, "lines_before": -1, "records_before": 0})
            continue
        before = -(-n_lines[path] // FASTQ_LINES) if part["kind"] == "fastq" else n_records[path]
        numbered.append({**part, "lines_before": n_lines[path], "records_before": before})
        n_lines[path] += found.n_lines
        n_records[path] += found.n_records
    return _judged(file_ranges.over_ranges(spark, read_range, numbered, _RECORD_TYPE))


def _format(path: Column) -> Column:
    """A file's ending, before an optional ``.gz``."""
    return F.regexp_extract(path, r"\.([^./]+?)(?:\.gz)?$", 1)


def records(files: DataFrame, *formats: str) -> DataFrame:
    """One row per record with its lines and whether it is ``sound``; an unreadable file has one row without number.

    ``formats`` restricts the files that are opened; files of other formats
    than :data:`FORMATS` are never opened.
    """
    chosen = files.select("path", _format(F.col("path")).alias("format"), "content").filter(F.col("format").isin(*(formats or FORMATS)))
    return _judged(chosen.mapInPandas(_read_batches, _RECORD_TYPE))


def refusal(kind: Column) -> Column:
    """Why a record is not sound, null if it is; the first reason that applies."""
    first = at("lines", 1)
    fields = F.size(F.split(first, "\t"))
    wrong_fields = (
        F.when(kind == "sam", fields < 11).when(kind == "gtf", fields != 9).when(kind == "refflat", fields != 11).when(kind == "bed", fields != 12)
    )
    fastq = (
        F.when(F.size("lines") < FASTQ_LINES, "truncated")
        .when(~first.startswith("@"), "name")
        .when(~at("lines", 3).startswith("+"), "separator")
        .when(F.length(at("lines", 2)) != F.length(at("lines", 4)), "length")
    )
    return (
        F.when(F.col("record_no").isNull(), "unreadable")
        .when(kind == "fastq", fastq)
        .when(kind == "fa", F.when(~first.startswith(">"), "name"))
        .when(wrong_fields, "fields")
    )


def _judged(lines: DataFrame) -> DataFrame:
    reason = refusal(F.col("format"))
    return lines.withColumn("reason", reason).withColumn("sound", F.col("reason").isNull())


def _typed(parsed: DataFrame, kind: str, columns: str) -> DataFrame:
    """Tab-separated records of one format, with the named and typed ``columns`` in order of the fields."""
    rows = parsed.filter((F.col("format") == kind) & F.col("sound")).withColumn("_f", F.split(at("lines", 1), "\t"))
    named = [c.split() for c in columns.split(", ")]
    return rows.select("path", "record_no", *[at("_f", i).try_cast(t).alias(n) for i, (n, t) in enumerate(named, 1)], "_f")


def _first_word(line: Column) -> Column:
    return F.regexp_extract(line, r"^[@>]?(\S*)", 1)


def reads(parsed: DataFrame) -> DataFrame:
    """Reads of FASTQ files: ``file_path, record_no, name_line, seq, qual``."""
    return parsed.filter((F.col("format") == "fastq") & F.col("sound")).select(
        F.col("path").alias("file_path"), "record_no",
        at("lines", 1).alias("name_line"), at("lines", 2).alias("seq"), at("lines", 4).alias("qual"),
    )


def sequences(parsed: DataFrame) -> DataFrame:
    """Named sequences of FASTA files: ``path, record_no, name, seq``."""
    return parsed.filter((F.col("format") == "fa") & F.col("sound")).select(
        "path", "record_no", _first_word(at("lines", 1)).alias("name"),
        F.array_join(F.transform(F.slice("lines", 2, F.size("lines")), F.trim), "").alias("seq"),
    )


def alignments(parsed: DataFrame) -> DataFrame:
    """Alignment records of SAM files; optional fields stay together, tab-separated, in ``tags``."""
    columns = ("qname string, flag int, rname string, pos bigint, mapq int, cigar string, rnext string, pnext bigint, "
               "tlen int, seq string, qual string")
    rows = _typed(parsed, "sam", columns).withColumnRenamed("path", "file_path")
    return rows.withColumn("tags", F.array_join(F.slice("_f", 12, F.size("_f")), "\t")).drop("_f")


def features(parsed: DataFrame) -> DataFrame:
    """Annotation rows of GTF files, ready for :func:`seqframe.sources.annotation.parse_gtf`."""
    columns = ("seqname string, source string, feature string, start bigint, end bigint, score string, strand string, "
               "frame string, attribute string")
    return _typed(parsed, "gtf", columns).drop("_f")


def transcript_models(parsed: DataFrame) -> DataFrame:
    """Transcripts of refFlat and BED12 files in one schema, starts counted from 0, coordinates absolute.

    A BED12 row names no gene, so its ``gene_name`` is null.
    """
    refflat = ("gene_name string, name string, chrom string, strand string, tx_start bigint, tx_end bigint, "
               "cds_start bigint, cds_end bigint, exon_count int, exon_starts string, exon_ends string")
    bed = ("chrom string, tx_start bigint, tx_end bigint, name string, score string, strand string, cds_start bigint, "
           "cds_end bigint, colour string, exon_count int, sizes string, offsets string")

    def numbers(column: str) -> Column:
        return F.transform(F.split(F.regexp_replace(column, ",$", ""), ","), lambda n: F.trim(n).try_cast("bigint"))

    models = _typed(parsed, "refflat", refflat).drop("_f")
    blocks = F.arrays_zip(numbers("offsets").alias("o"), numbers("sizes").alias("s"))
    start = F.col("tx_start")
    converted = _typed(parsed, "bed", bed).select(
        "*",
        F.array_join(F.transform(blocks, lambda b: (start + b.o).cast("string")), ",").alias("exon_starts"),
        F.array_join(F.transform(blocks, lambda b: (start + b.o + b.s).cast("string")), ",").alias("exon_ends"),
        F.lit(None).cast("string").alias("gene_name"),
    )
    return models.unionByName(converted.select(*models.columns))


def summary(parsed: DataFrame) -> DataFrame:
    """One row per sound record of any format: name, place on the reference (1-based, closed) and bases."""
    kind, first = F.col("format"), at("lines", 1)
    field = F.split(first, "\t")

    def number(i: int) -> Column:
        return at(field, i).try_cast("bigint")

    mapped = sam.lacks(number(2), sam.UNMAPPED) & (at(field, 3) != "*")
    last_block = at(sam.aligned_blocks(number(4), at(field, 6)), -1)
    name = (
        F.when(kind.isin("fastq", "fa"), _first_word(first))
        .when(kind == "sam", F.regexp_extract(at(field, 1), r"^\S*", 0))
        .when(kind == "gtf", F.nullif(F.regexp_extract(at(field, 9), r'(?:^|;)\s*transcript_id\s+"?([^";]*)"?', 1), F.lit("")))
        .when(kind == "refflat", F.regexp_extract(at(field, 2), r"^\S*", 0))
        .otherwise(F.regexp_extract(at(field, 4), r"^\S*", 0))
    )
    contig = (
        F.when((kind == "sam") & mapped, at(field, 3))
        .when(kind == "refflat", at(field, 3))
        .when(kind.isin("gtf", "bed"), at(field, 1))
    )
    start = (
        F.when((kind == "sam") & mapped, number(4))
        .when(kind == "gtf", number(4))
        .when(kind == "refflat", number(5) + 1)
        .when(kind == "bed", number(2) + 1)
    )
    end = (
        F.when((kind == "sam") & mapped, last_block.end)
        .when(kind == "gtf", number(5))
        .when(kind == "refflat", number(6))
        .when(kind == "bed", number(3))
    )
    seq = at(field, 10)
    below = F.aggregate(
        F.slice("lines", 2, F.greatest(F.size("lines"), F.lit(1))), F.lit(0).cast("bigint"), lambda n, s: n + F.length(F.trim(s))
    )
    bases = (
        F.when(kind == "fastq", F.length(at("lines", 2)))
        .when(kind == "fa", below)
        .when(kind == "sam", F.when(seq == "*", 0).otherwise(F.length(seq)))
    )
    return parsed.filter("sound").select(
        "path", "record_no", "format", name.alias("name"), contig.alias("contig"), start.alias("start"), end.alias("end"),
        bases.cast("bigint").alias("bases"),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Unsound records with their lines and the reason, and unreadable files without record number."""
    return parsed.filter(~F.col("sound")).select("path", "record_no", "format", "reason", "lines")


def refusals(files: DataFrame) -> DataFrame:
    """One row per refused record of every file, with the file's sound and unsound records.

    Columns: ``path, format, sound, unsound, record_no, reason``.  A file
    without refused records has one row without number and reason.  A file
    of unknown format, or one that cannot be unpacked, is refused whole: it has
    one row without number and no counts.
    """
    refused = F.col("reason").isNotNull()
    # Sound records of a file make one row, so only refused ones travel by themselves.
    found = records(files).groupBy("path", F.when(refused, F.col("record_no")).alias("record_no"), "reason").agg(F.count("*").alias("_n"))
    counts = found.groupBy("path").agg(
        F.sum(F.when(~refused, F.col("_n"))).alias("sound"), F.sum(F.when(F.col("record_no").isNotNull(), F.col("_n"))).alias("unsound")
    )
    kind = _format(F.col("path"))
    every = files.select("path", F.when(kind.isin(*FORMATS), kind).alias("format"))
    rows = every.join(counts, "path", "left").join(found.filter(refused).drop("_n"), "path", "left")
    return rows.select(
        "path", "format", F.coalesce("sound", F.lit(0)).alias("sound"), F.coalesce("unsound", F.lit(0)).alias("unsound"), "record_no",
        F.when(F.col("format").isNull(), "format").otherwise(F.col("reason")).alias("reason"),
    )
