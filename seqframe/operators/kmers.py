"""Canonical k-mers: the transcript index, read matching and contamination screening.

Matching is an equi-join of runs of neighbouring k-mers on their common seed
(``kmer_runs``), which shuffles several k-mers in one short row.  The read side
is reduced to distinct (fragment, k-mer) pairs before the shuffle and the index
to distinct (k-mer, target) pairs, so repeated k-mers within a read or a
transcript cost nothing extra; very common k-mers are handled by adaptive
skew-join splitting rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions.sequence import reverse_complement
from seqframe.operators import kmer_runs
from seqframe.operators.common import cohort_grid
from seqframe.operators.sampling import subsample_names
from seqframe.sources import genome

K = 31
SCREEN_SUBSET = 500_000
STRANDED_SHARE = 0.9
START_BINS = 20


def canonical(window: Column) -> Column:
    """The window or its reverse complement, whichever is smaller as text."""
    rc = reverse_complement(window)
    return F.least(window, rc)


def strand_windows(seq: Column, k: int = K) -> Column:
    """Every full k-base window of a sequence, 5' to 3', with its canonical form.

    ``array<struct<window, kmer, reverse>>``: both strands are cut with one
    linear regex pass each (a zero-width look-ahead captures k bases at every
    position) and paired by position, so no window is reverse-complemented
    on its own.  Windows holding N are kept here and dropped by callers.
    """
    look = F.lit(f"(?=(.{{{k}}}))")
    upper = F.upper(seq)
    fw = F.regexp_extract_all(upper, look, 1)
    rc = F.reverse(F.regexp_extract_all(reverse_complement(upper), look, 1))
    return F.transform(
        F.arrays_zip(fw.alias("f"), rc.alias("r")),
        lambda z: F.struct(
            z.f.alias("window"), F.least(z.f, z.r).alias("kmer"), (z.r < z.f).alias("reverse")
        ),
    )


def windows(df: DataFrame, seq: str, keep: list[str], k: int = K) -> DataFrame:
    """One row per full, N-free k-base window: ``keep``, ``offset`` (0-based), ``window``, ``kmer``, ``reverse``."""
    return df.select(*keep, F.posexplode(strand_windows(F.col(seq), k)).alias("offset", "_w")).select(
        *keep, "offset", "_w.window", "_w.kmer", "_w.reverse"
    ).filter(~F.col("window").contains("N"))


def kmer_index(models: DataFrame, chunks: DataFrame, k: int = K) -> DataFrame:
    """Canonical k-mers of every transcript: ``kmer, target_id, pos (1-based), reverse``."""
    tx = genome.transcript_sequences(models, chunks)
    w = windows(tx.withColumnRenamed("transcript_id", "target_id"), "seq", ["target_id"], k)
    return w.select("kmer", "target_id", (F.col("offset") + 1).cast("int").alias("pos"), "reverse")


def target_kmers(models: DataFrame, chunks: DataFrame, k: int = K) -> DataFrame:
    """Distinct (canonical k-mer, target) pairs, de-duplicated inside each transcript's row."""
    tx = genome.transcript_sequences(models, chunks)
    kms = F.array_distinct(
        F.filter(F.transform(strand_windows(F.col("seq"), k), lambda w: w.kmer), lambda m: ~m.contains("N"))
    )
    return tx.select(F.explode(kms).alias("kmer"), F.col("transcript_id").alias("target_id"))


def read_kmers(reads: DataFrame, k: int = K, keep: tuple[str, ...] = ()) -> DataFrame:
    """Canonical k-mers of each read with their offset and orientation, and the columns to ``keep``."""
    w = windows(reads, "seq", ["sample_id", "read_name", "mate", *keep], k)
    return w.select("sample_id", "read_name", "mate", *keep, "offset", "kmer", "reverse")


def fragment_kmers(reads: DataFrame, k: int = K) -> DataFrame:
    """Distinct canonical k-mers of each fragment; its mates meet in one row first, so no k-mer is shuffled for this."""
    fragments = reads.groupBy("sample_id", "read_name").agg(F.collect_list("seq").alias("_seqs"))
    kms = F.flatten(F.transform("_seqs", lambda s: F.transform(strand_windows(s, k), lambda w: w.kmer)))
    return fragments.select(
        "sample_id", "read_name", F.explode(F.array_distinct(F.filter(kms, lambda m: ~m.contains("N")))).alias("kmer")
    )


def match_reads(reads: DataFrame, targets: DataFrame, k: int = K) -> DataFrame:
    """Per fragment, the targets sharing the most distinct k-mers (score at least 1).

    ``targets`` holds distinct (kmer, target_id) pairs (``target_kmers``).
    """
    fragments = kmer_runs.pack(fragment_kmers(reads, k), ["sample_id", "read_name"])
    held = kmer_runs.pack(targets, ["target_id"]).withColumnRenamed("run", "_held")
    first, last = kmer_runs.shared(F.col("run"), F.col("_held"))
    common = fragments.join(held, "seed").select("sample_id", "read_name", "target_id", (last - first + 1).alias("_n")).filter(F.col("_n") > 0)
    # Hits are shuffled once, by fragment, and name it once for all targets that a task found.
    hits = common.groupBy("sample_id", "read_name").agg(F.collect_list(F.struct("target_id", "_n")).alias("_hits"))
    scores = hits.select("sample_id", "read_name", F.inline("_hits")).groupBy("sample_id", "read_name", "target_id").agg(
        F.sum("_n").cast("int").alias("score")
    )
    w = Window.partitionBy("sample_id", "read_name")
    best = scores.withColumn("_top", F.max("score").over(w)).filter(F.col("score") == F.col("_top"))
    return best.select(
        "sample_id", "read_name", "target_id", "score",
        F.count("*").over(w).cast("int").alias("n_targets"),
    )


def unique_target_reads(reads: DataFrame, matches: DataFrame) -> DataFrame:
    """Mate-1 reads of fragments with exactly one compatible target, with that target."""
    single = matches.filter(F.col("n_targets") == 1).select("sample_id", "read_name", "target_id")
    return reads.filter(F.col("mate") == 1).join(single, ["sample_id", "read_name"])


def target_hits(reads: DataFrame, matches: DataFrame, index: DataFrame, k: int = K) -> DataFrame:
    """K-mers that uniquely matched mate-1 reads share with their target, by pairs of runs.

    ``hits`` counts the pairs of equal k-mers, ``same`` tells whether read and
    target have them on the same strand, and ``start`` is the smallest target
    position that they imply for the first base of the read.
    """
    used = unique_target_reads(reads, matches)
    own = kmer_runs.pack(read_kmers(used, k, ("target_id",)), ["sample_id", "read_name", "target_id"], "offset")
    held = kmer_runs.pack(index, ["target_id"], "pos").select(
        "seed", "target_id", F.col("run").alias("_run"), F.col("place").alias("_place"), F.col("strand").alias("_strand")
    )
    first, last = kmer_runs.shared(F.col("run"), F.col("_run"))
    pairs = own.join(held, ["seed", "target_id"]).withColumns({"_first": first, "_last": last}).filter(F.col("_last") >= F.col("_first"))
    same = F.col("strand") == F.col("_strand")
    # On opposite strands the implied start moves by two bases from one k-mer of the run to the next.
    moved = F.when(same, 0).when(F.col("_strand"), 2 * F.col("_first") - kmer_runs.FLANK).otherwise(kmer_runs.FLANK - 2 * F.col("_last"))
    return pairs.select(
        "sample_id", "read_name", "target_id", (F.col("_last") - F.col("_first") + 1).alias("hits"), same.alias("same"),
        (F.col("_place") - F.col("place") + moved).alias("start"),
    )


def library_type(reads: DataFrame, matches: DataFrame, index: DataFrame, k: int = K) -> DataFrame:
    """Per sample: sense and antisense reads and the inferred library type."""
    votes = target_hits(reads, matches, index, k).groupBy("sample_id", "read_name").agg(
        F.sum(F.when(F.col("same"), F.col("hits")).otherwise(0)).alias("_s"),
        F.sum(F.when(F.col("same"), 0).otherwise(F.col("hits"))).alias("_a"),
    )
    per = votes.groupBy("sample_id").agg(
        F.count_if(F.col("_s") > F.col("_a")).alias("sense"), F.count_if(F.col("_a") > F.col("_s")).alias("antisense")
    )
    samples = reads.select("sample_id").distinct()
    out = samples.join(per, "sample_id", "left").select(
        "sample_id", F.coalesce("sense", F.lit(0)).alias("sense"), F.coalesce("antisense", F.lit(0)).alias("antisense")
    )
    total = F.col("sense") + F.col("antisense")
    kind = (
        F.when(total == 0, F.lit(None).cast("string"))
        .when(F.col("sense") >= STRANDED_SHARE * total, "stranded_forward")
        .when(F.col("antisense") >= STRANDED_SHARE * total, "stranded_reverse")
        .otherwise("unstranded")
    )
    return out.withColumn("library_type", kind)


def read_start_profile(reads: DataFrame, matches: DataFrame, index: DataFrame, lengths: DataFrame, k: int = K) -> DataFrame:
    """Per sample: share of uniquely matched mate-1 reads starting in each of 20 transcript bins."""
    starts = target_hits(reads, matches, index, k).groupBy("sample_id", "read_name", "target_id").agg(
        F.min("start").alias("_start")
    ).join(lengths.select(F.col("transcript_id").alias("target_id"), "length"), "target_id")
    start = F.least(F.greatest(F.col("_start"), F.lit(1)), F.col("length"))
    binned = starts.select(
        "sample_id", (F.floor(START_BINS * (start - 1) / F.col("length")) + 1).cast("int").alias("bin")
    ).groupBy("sample_id", "bin").agg(F.count("*").alias("reads"))
    spark = reads.sparkSession
    grid = cohort_grid(reads.select("sample_id").distinct(), spark.range(1, START_BINS + 1).select(F.col("id").cast("int").alias("bin")))
    out = grid.join(binned, ["sample_id", "bin"], "left").withColumn("reads", F.coalesce("reads", F.lit(0)).cast("bigint"))
    total = F.sum("reads").over(Window.partitionBy("sample_id"))
    return out.select("sample_id", "bin", "reads", F.when(total > 0, F.col("reads") / total).alias("share"))


def genome_kmer_counts(chunks: DataFrame, wanted: DataFrame, k: int = K) -> DataFrame:
    """Occurrences in each genome of each canonical ``kmer`` of ``wanted``: ``genome, kmer, hits``."""
    w = genome.genome_windows(chunks, k).filter(~F.col("window").contains("N"))
    found = w.select("genome", canonical(F.col("window")).alias("kmer")).join(wanted, "kmer", "left_semi")
    return found.groupBy("genome", "kmer").agg(F.count("*").alias("hits"))


def contamination_screen(fastq_reads: DataFrame, chunks: DataFrame, n: int = SCREEN_SUBSET, k: int = K) -> DataFrame:
    """Per file and genome: shares of a hash-ordered read subset by hit pattern across genomes.

    ``fastq_reads`` are distinct FASTQ records with ``read_name``.  A read
    hits a genome when its first ``k`` bases (or their reverse complement)
    occur at some position of the genome.
    """
    subset = subsample_names(fastq_reads, ["file_path"], n)
    subset = subset.dropDuplicates(["file_path", "read_name"])
    probe = F.upper(F.substring("seq", 1, k))
    probes = subset.select(
        "file_path", "read_name",
        F.when((F.length("seq") >= k) & ~probe.contains("N"), canonical(probe)).alias("kmer"),
    )
    sizes = probes.groupBy("file_path").agg(F.count("*").alias("reads"))
    wanted = probes.select("kmer").filter(F.col("kmer").isNotNull()).distinct()
    hits = probes.join(genome_kmer_counts(chunks, wanted, k), "kmer")
    per_read = hits.select("file_path", "read_name", "genome", "hits").withColumn(
        "_genomes", F.count("*").over(Window.partitionBy("file_path", "read_name"))
    )
    per_file = per_read.groupBy("file_path", "genome").agg(
        F.count("*").alias("_hit"),
        F.count_if((F.col("hits") == 1) & (F.col("_genomes") == 1)).alias("_oo"),
        F.count_if((F.col("hits") > 1) & (F.col("_genomes") == 1)).alias("_mo"),
        F.count_if((F.col("hits") == 1) & (F.col("_genomes") > 1)).alias("_om"),
        F.count_if((F.col("hits") > 1) & (F.col("_genomes") > 1)).alias("_mm"),
    )
    any_hit = per_read.select("file_path", "read_name").distinct().groupBy("file_path").agg(F.count("*").alias("_any"))
    genomes = chunks.select("genome").distinct()
    grid = _file_genome_grid(sizes, genomes)
    out = grid.join(per_file, ["file_path", "genome"], "left").join(any_hit, "file_path", "left")

    def pct(c: str) -> Column:
        return 100.0 * F.coalesce(F.col(c), F.lit(0)) / F.col("reads")

    return out.select(
        "file_path", "genome", F.col("reads").cast("bigint").alias("reads"),
        (100.0 * (F.col("reads") - F.coalesce("_hit", F.lit(0))) / F.col("reads")).alias("no_hit"),
        pct("_oo").alias("one_one"), pct("_mo").alias("multi_one"),
        pct("_om").alias("one_multi"), pct("_mm").alias("multi_multi"),
        (100.0 * (F.col("reads") - F.coalesce("_any", F.lit(0))) / F.col("reads")).alias("hit_none"),
    )


def _file_genome_grid(sizes: DataFrame, genomes: DataFrame) -> DataFrame:
    """Every file paired with every screened genome."""
    listed = genomes.agg(F.array_sort(F.collect_set("genome"))).scalar()
    return sizes.select("file_path", "reads", F.explode(listed).alias("genome"))
