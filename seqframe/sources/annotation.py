"""Gene annotation (GTF) and transcript models (refFlat) as typed tables.

All coordinates leave this module 1-based and closed; refFlat starts get
``+1`` here and nowhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqframe.functions.common import at, try_cast

# key "quoted value"  or  key bare-value, separated by ';'
_ATTRIBUTE = r'([^\s;"]+)\s+(?:"([^"]*)"|([^;"]*))'


def attribute_pairs(attribute: Column) -> Column:
    """GTF attribute text as ``array<struct<key, value>>`` in order of appearance."""
    keys = F.regexp_extract_all(attribute, F.lit(_ATTRIBUTE), 1)
    quoted = F.regexp_extract_all(attribute, F.lit(_ATTRIBUTE), 2)
    bare = F.regexp_extract_all(attribute, F.lit(_ATTRIBUTE), 3)
    return F.transform(
        F.arrays_zip(keys.alias("k"), quoted.alias("q"), bare.alias("b")),
        lambda z: F.struct(
            z.k.alias("key"),
            F.when(F.trim(z.b) != "", F.trim(z.b)).otherwise(z.q).alias("value"),
        ),
    )


def first_value(pairs: Column, key: str) -> Column:
    return at(F.filter(pairs, lambda p: p.key == key), 1).value


def parse_gtf(gtf: DataFrame) -> DataFrame:
    """Typed feature intervals with ids, name, type, version, exon number and tags."""
    pairs = attribute_pairs(F.col("attribute"))
    parsed = gtf.select(
        F.col("seqname").alias("contig"),
        "feature",
        F.col("start").cast("bigint").alias("start"),
        F.col("end").cast("bigint").alias("end"),
        "strand",
        pairs.alias("_p"),
    )
    pairs = F.col("_p")
    gene_id = first_value(pairs, "gene_id")
    versioned = gene_id.rlike(r"^.*\.\d+$")
    return parsed.select(
        "contig", "feature", "start", "end", "strand",
        gene_id.alias("gene_id"),
        F.when(versioned, F.regexp_extract(gene_id, r"^(.*)\.\d+$", 1)).otherwise(gene_id).alias("gene_key"),
        F.when(versioned, try_cast(F.regexp_extract(gene_id, r"\.(\d+)$", 1), "int")).alias("gene_version"),
        first_value(pairs, "transcript_id").alias("transcript_id"),
        first_value(pairs, "gene_name").alias("gene_name"),
        first_value(pairs, "gene_type").alias("gene_type"),
        try_cast(first_value(pairs, "exon_number"), "int").alias("exon_number"),
        F.transform(F.filter(pairs, lambda p: p.key == "tag"), lambda p: p.value).alias("tags"),
    )


def exons(features: DataFrame) -> DataFrame:
    """Exon rows with a gene id: contig, start, end, strand, gene and transcript."""
    return features.filter((F.col("feature") == "exon") & F.col("gene_id").isNotNull()).select(
        "contig", "start", "end", "strand", "gene_id", "gene_name", "gene_type", "transcript_id"
    )


def genes(features: DataFrame) -> DataFrame:
    """Gene rows with a gene id: the gene spans."""
    return features.filter((F.col("feature") == "gene") & F.col("gene_id").isNotNull()).select(
        "contig", "start", "end", "strand", "gene_id", "gene_name", "gene_type"
    )


def _coords(text: Column) -> Column:
    """Comma-separated coordinate list, optional trailing comma, as bigints."""
    trimmed = F.regexp_replace(text, r",$", "")
    return F.transform(F.split(trimmed, ","), lambda s: try_cast(F.trim(s), "bigint"))


def transcripts(refflat: DataFrame) -> DataFrame:
    """One row per transcript with its exons as ``array<struct<start,end>>``.

    Rows sharing a transcript name are copies and collapse to one.  A
    transcript whose start and end lists differ in length is dropped.
    Exons are sorted by position; ``coding_start``/``coding_end`` are null
    for non-coding transcripts (``cds_start = cds_end``).
    """
    models = refflat.dropDuplicates(["name"])
    starts = _coords(F.col("exon_starts"))
    ends = _coords(F.col("exon_ends"))
    exon_array = F.array_sort(
        F.transform(
            F.arrays_zip(starts.alias("s"), ends.alias("e")),
            lambda z: F.struct((z.s + 1).alias("start"), z.e.alias("end")),
        )
    )
    coding = F.col("cds_start") != F.col("cds_end")
    return models.filter(F.size(starts) == F.size(ends)).select(
        F.col("name").alias("transcript_id"),
        "gene_name",
        F.col("chrom").alias("contig"),
        "strand",
        (F.col("tx_start") + 1).alias("tx_start"),
        F.col("tx_end").alias("tx_end"),
        F.when(coding, F.col("cds_start") + 1).alias("coding_start"),
        F.when(coding, F.col("cds_end")).alias("coding_end"),
        exon_array.alias("exons"),
    ).withColumn(
        "length",
        F.aggregate("exons", F.lit(0).cast("bigint"), lambda acc, e: acc + e.end - e.start + 1),
    )


def transcript_exons(models: DataFrame) -> DataFrame:
    """One row per transcript exon, ``rank`` counted from 1 at the 5' end."""
    n = F.size("exons")
    return models.select(
        "transcript_id", "gene_name", "contig", "strand", "coding_start", "coding_end",
        F.posexplode("exons").alias("_i", "_e"), n.alias("_n"),
    ).select(
        "transcript_id", "gene_name", "contig", "strand",
        F.when(F.col("strand") == "-", F.col("_n") - F.col("_i")).otherwise(F.col("_i") + 1).cast("int").alias("rank"),
        F.col("_e.start").alias("start"),
        F.col("_e.end").alias("end"),
        "coding_start", "coding_end",
    )


def transcript_introns(models: DataFrame) -> DataFrame:
    """Gaps between consecutive exons of each transcript, 1-based closed."""
    gaps = F.filter(
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.size("exons") - 1, F.lit(1))),
            lambda i: F.struct(
                (at("exons", i).end + 1).alias("start"),
                (at("exons", i + 1).start - 1).alias("end"),
            ),
        ),
        lambda g: g.start.isNotNull() & g.end.isNotNull() & (g.start <= g.end),
    )
    return models.filter(F.size("exons") > 1).select(
        "transcript_id", "contig", "strand", F.explode(gaps).alias("_g")
    ).select("transcript_id", "contig", "strand", F.col("_g.start").alias("start"), F.col("_g.end").alias("end"))
