"""Read depth: constant-depth runs, transcript coverage bias and gene-body profiles.

Depth comes from +1/-1 events of aligned blocks.  Blocks are first clipped
to fixed-width bins and events are summed per position, so a running sum
needs only one bin of one sample at a time (at most bin-width + 1 rows,
however deep the coverage); runs that meet at a bin edge are stitched
afterwards, looking only at the few runs that touch an edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions import paths, sam
from seqframe.operators.common import cohort_grid
from seqframe.operators.intervals import overlap_join
from seqframe.sources.alignments import distinct_records

DEPTH_BIN = 16_384
BIAS_TRANSCRIPTS = 1000
BIAS_MIN_LENGTH = 500
BIAS_END_BASES = 100
BODY_POINTS = 100


def primary_blocks(records: DataFrame) -> DataFrame:
    """Aligned blocks of distinct primary mapped records: ``sample_id, contig, start, end``."""
    recs = distinct_records(
        records.filter(sam.primary_mapped(F.col("flag"))), ("file_path", "qname", "flag", "rname", "pos", "cigar")
    )
    return recs.select(
        paths.sample_from_bam(F.col("file_path")).alias("sample_id"),
        F.col("rname").alias("contig"),
        F.explode(sam.aligned_blocks(F.col("pos"), F.col("cigar"))).alias("_b"),
    ).select("sample_id", "contig", F.col("_b.start").alias("start"), F.col("_b.end").alias("end"))


def coverage_runs(blocks: DataFrame, bin_size: int = DEPTH_BIN) -> DataFrame:
    """Maximal runs of equal non-zero depth: ``sample_id, contig, start, end, depth``."""
    pieces = blocks.select(
        "sample_id", "contig", "start", "end",
        F.explode(F.sequence(F.floor(F.col("start") / bin_size), F.floor(F.col("end") / bin_size))).alias("bin"),
    ).select(
        "sample_id", "contig", "bin",
        F.greatest(F.col("start"), F.col("bin") * bin_size).alias("s"),
        F.least(F.col("end"), F.col("bin") * bin_size + bin_size - 1).alias("e"),
    )
    events = pieces.select(
        "sample_id", "contig", "bin",
        F.explode(F.array(F.struct(F.col("s").alias("p"), F.lit(1).alias("d")),
                          F.struct((F.col("e") + 1).alias("p"), F.lit(-1).alias("d")))).alias("_ev"),
    ).groupBy("sample_id", "contig", "bin", F.col("_ev.p").alias("p")).agg(F.sum("_ev.d").alias("d")).filter(F.col("d") != 0)
    w = Window.partitionBy("sample_id", "contig", "bin").orderBy("p")
    segs = events.select(
        "sample_id", "contig", "bin",
        F.col("p").alias("start"),
        (F.lead("p").over(w) - 1).alias("end"),
        F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("depth"),
    ).filter((F.col("depth") > 0) & F.col("end").isNotNull())
    edge = (F.col("start") == F.col("bin") * bin_size) | (F.col("end") == F.col("bin") * bin_size + bin_size - 1)
    inner = segs.filter(~edge).select("sample_id", "contig", "start", "end", "depth")
    touching = segs.filter(edge)
    ordered = Window.partitionBy("sample_id", "contig").orderBy("start")
    stitched = (
        touching.withColumn(
            "_new",
            F.when(
                (F.lag("end").over(ordered) + 1 == F.col("start")) & (F.lag("depth").over(ordered) == F.col("depth")), 0
            ).otherwise(1),
        )
        .withColumn("_run", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("sample_id", "contig", "_run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.first("depth").alias("depth"))
        .drop("_run")
    )
    return inner.unionByName(stitched).select(
        "sample_id", "contig", "start", "end", F.col("depth").cast("int").alias("depth")
    )


def _spliced_segments(models: DataFrame) -> DataFrame:
    """Exons of each transcript with their offset in the spliced 5'-to-3' sequence."""
    exons = models.select(
        "transcript_id", "contig", "strand", "length",
        F.when(F.col("strand") == "-", F.reverse("exons")).otherwise(F.col("exons")).alias("_ordered"),
    )
    return exons.select(
        "transcript_id", "contig", "strand", "length",
        F.posexplode("_ordered").alias("_i", "e"),
        "_ordered",
    ).select(
        "transcript_id", "contig", "strand", "length",
        F.col("e.start").alias("start"), F.col("e.end").alias("end"),
        F.aggregate(
            F.slice("_ordered", 1, F.col("_i")), F.lit(0).cast("bigint"), lambda acc, x: acc + x.end - x.start + 1
        ).alias("offset"),
    )


def coverage_bias(runs: DataFrame, models: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sample: medians of coverage CV and 5', 3' and 5'/3' bias over the best-covered transcripts.

    A sample that covers none has a row with 0 transcripts and null medians.
    """
    segs = _spliced_segments(models.filter(F.col("length") >= BIAS_MIN_LENGTH))
    n = BIAS_END_BASES
    # Genomic part of each exon lying in the first and last 100 spliced bases.
    def part(lo_spliced, hi_spliced):
        lo = F.greatest(F.col("offset"), lo_spliced)
        hi = F.least(F.col("offset") + F.col("end") - F.col("start"), hi_spliced)
        plus_s = F.col("start") + (lo - F.col("offset"))
        plus_e = F.col("start") + (hi - F.col("offset"))
        minus_s = F.col("end") - (hi - F.col("offset"))
        minus_e = F.col("end") - (lo - F.col("offset"))
        minus = F.col("strand") == "-"
        return F.when(lo <= hi, F.struct(F.when(minus, minus_s).otherwise(plus_s).alias("s"),
                                        F.when(minus, minus_e).otherwise(plus_e).alias("e")))

    regions = segs.select(
        "transcript_id", "contig", "length",
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit("all").alias("region"), F.col("start").alias("s"), F.col("end").alias("e")),
                    F.struct(F.lit("five").alias("region"), part(F.lit(0), F.lit(n - 1)).s.alias("s"), part(F.lit(0), F.lit(n - 1)).e.alias("e")),
                    F.struct(F.lit("three").alias("region"), part(F.col("length") - n, F.col("length") - 1).s.alias("s"),
                             part(F.col("length") - n, F.col("length") - 1).e.alias("e")),
                ),
                lambda r: r.s.isNotNull(),
            )
        ).alias("_r"),
    ).select("transcript_id", "length", F.col("contig").alias("r_contig"), F.col("_r.region").alias("region"),
             F.col("_r.s").alias("r_start"), F.col("_r.e").alias("r_end"))
    hits = overlap_join(runs, regions)
    overlap = F.least("end", "r_end") - F.greatest("start", "r_start") + 1
    sums = hits.groupBy("sample_id", "transcript_id", "length").agg(
        F.sum(F.when(F.col("region") == "all", overlap * F.col("depth"))).alias("_sum"),
        F.sum(F.when(F.col("region") == "all", overlap * F.col("depth") * F.col("depth"))).alias("_sq"),
        F.sum(F.when(F.col("region") == "five", overlap * F.col("depth"))).alias("_five"),
        F.sum(F.when(F.col("region") == "three", overlap * F.col("depth"))).alias("_three"),
    )
    mean = F.col("_sum") / F.col("length")
    per_tx = sums.select(
        "sample_id", "transcript_id",
        mean.alias("mean"),
        (F.sqrt(F.greatest(F.lit(0.0), F.col("_sq") / F.col("length") - mean * mean)) / mean).alias("cv"),
        (F.coalesce("_five", F.lit(0)) / F.least(F.col("length"), F.lit(n)) / mean).alias("five"),
        (F.coalesce("_three", F.lit(0)) / F.least(F.col("length"), F.lit(n)) / mean).alias("three"),
    ).filter(F.col("mean") > 0)
    top = Window.partitionBy("sample_id").orderBy(F.col("mean").desc(), F.col("transcript_id"))
    used = per_tx.withColumn("_r", F.row_number().over(top)).filter(F.col("_r") <= BIAS_TRANSCRIPTS)
    used = used.withColumn("ratio", F.when(F.col("three") != 0, F.col("five") / F.col("three")))
    medians = used.groupBy("sample_id").agg(
        F.count("*").cast("int").alias("transcripts"),
        F.median("cv").alias("median_cv"),
        F.median("five").alias("median_5prime_bias"),
        F.median("three").alias("median_3prime_bias"),
        F.median("ratio").alias("median_5prime_to_3prime"),
    )
    return samples.select("sample_id").join(medians, "sample_id", "left").fillna(0, ["transcripts"])


def gene_body_points(models: DataFrame, points: int = BODY_POINTS) -> DataFrame:
    """Genomic position of each of ``points`` evenly spaced spliced positions, 5' to 3'."""
    used = models.filter(F.col("length") >= points)
    pts = used.select(
        "transcript_id", "contig", "strand", "exons", "length",
        F.explode(F.sequence(F.lit(1), F.lit(points))).alias("percentile"),
    ).withColumn("_i", F.floor((F.col("percentile") - 1) * (F.col("length") - 1) / (points - 1)).cast("bigint"))
    # Index counted from the lowest coordinate.
    asc = F.when(F.col("strand") == "-", F.col("length") - 1 - F.col("_i")).otherwise(F.col("_i"))
    walk = F.aggregate(
        "exons",
        F.struct(asc.alias("left"), F.lit(None).cast("bigint").alias("pos")),
        lambda acc, e: F.when(
            acc.pos.isNull() & (acc.left < e.end - e.start + 1),
            F.struct(acc.left.alias("left"), (e.start + acc.left).alias("pos")),
        ).otherwise(
            F.struct(F.when(acc.pos.isNull(), acc.left - (e.end - e.start + 1)).otherwise(acc.left).alias("left"), acc.pos.alias("pos"))
        ),
    )
    return pts.select("transcript_id", "contig", F.col("percentile").cast("int").alias("percentile"), walk.pos.alias("pos"))


def gene_body_coverage(runs: DataFrame, models: DataFrame, samples: DataFrame) -> DataFrame:
    """Per sample and point 1-100: depth summed over transcripts, and its share of the sample's maximum."""
    pts = gene_body_points(models).select(
        F.col("contig").alias("r_contig"), F.col("pos").alias("r_start"), F.col("pos").alias("r_end"), "percentile"
    )
    hits = overlap_join(runs, pts).groupBy("sample_id", "percentile").agg(F.sum("depth").alias("coverage"))
    spark = runs.sparkSession
    grid = cohort_grid(samples, spark.range(1, BODY_POINTS + 1).select(F.col("id").cast("int").alias("percentile")))
    out = grid.join(hits, ["sample_id", "percentile"], "left").withColumn(
        "coverage", F.coalesce("coverage", F.lit(0)).cast("bigint")
    )
    top = F.max("coverage").over(Window.partitionBy("sample_id"))
    return out.select(
        "sample_id", "percentile", "coverage", F.when(top > 0, F.col("coverage") / top).alias("norm")
    )
