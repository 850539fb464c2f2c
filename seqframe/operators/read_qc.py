"""Per-file read quality control over distinct FASTQ records.

Every per-base module explodes a read into its cycles and aggregates
straight away, so the shuffle carries histograms keyed by (file, cycle,
value), never bases: partial aggregation collapses each task's bases
before the exchange.  Percentiles come from those histograms with a
window per (file, cycle) over at most 94 quality values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions.sequence import PHRED_OFFSET, count_chars
from seqframe.sources import reads as R

PERCENTILES = (10, 25, 50, 75, 90)
DUPLICATION_KEY_LENGTH = 50
OVERREPRESENTED_MIN_PCT = 0.1
ADAPTER_KEY_LENGTH = 12

# Copy-number levels: exact 1-9, then the lower bound of each range.
DUPLICATION_LEVELS = (10, 50, 100, 500, 1000, 5000, 10000)


def _cycles(reads: DataFrame, *, with_base: bool = False, with_quality: bool = True) -> DataFrame:
    """One row per read and cycle: ``file_path, cycle`` and ``q`` / ``base``; an empty read has no cycle."""
    reads = reads.filter(F.length("seq" if with_base else "qual") > 0)
    if with_base and with_quality:
        zipped = F.arrays_zip(F.split(F.upper("seq"), "").alias("b"), F.split("qual", "").alias("c"))
        rows = reads.select("file_path", F.posexplode(zipped).alias("_i", "_z"))
        return rows.select(
            "file_path", (F.col("_i") + 1).cast("int").alias("cycle"),
            F.col("_z.b").alias("base"), (F.ascii(F.col("_z.c")) - PHRED_OFFSET).alias("q"),
        )
    if with_base:
        rows = reads.select("file_path", F.posexplode(F.split(F.upper("seq"), "")).alias("_i", "base"))
        return rows.select("file_path", (F.col("_i") + 1).cast("int").alias("cycle"), "base")
    rows = reads.select("file_path", F.posexplode(F.split("qual", "")).alias("_i", "_c"))
    return rows.select(
        "file_path", (F.col("_i") + 1).cast("int").alias("cycle"), (F.ascii("_c") - PHRED_OFFSET).alias("q")
    )


def read_stats(reads: DataFrame) -> DataFrame:
    """Per file: reads, bases, GC share, length range, filtered reads and N calls."""
    seq = F.upper("seq")
    gc = count_chars(seq, "GC")
    acgt = count_chars(seq, "ACGT")
    return reads.groupBy("file_path").agg(
        F.count("*").alias("reads"),
        F.sum(F.length("seq")).cast("bigint").alias("bases"),
        F.sum(gc).alias("_gc"),
        F.sum(acgt).alias("_acgt"),
        F.min(F.length("seq")).cast("int").alias("min_len"),
        F.max(F.length("seq")).cast("int").alias("max_len"),
        F.count_if(R.filter_flag(F.col("name_line")) == "Y").alias("filtered"),
        F.sum(count_chars(seq, "N")).cast("bigint").alias("n_bases"),
    ).select(
        "file_path", "reads", "bases",
        F.when(F.col("_acgt") > 0, 100.0 * F.col("_gc") / F.col("_acgt")).alias("gc_pct"),
        "min_len", "max_len", "filtered", "n_bases",
    )


def quality_histogram(reads: DataFrame) -> DataFrame:
    """Bases per (file, cycle, quality)."""
    return _cycles(reads).groupBy("file_path", "cycle", "q").agg(F.count("*").alias("n"))


def quality_by_cycle(reads: DataFrame) -> DataFrame:
    """Per file and cycle: bases, mean quality and nearest-rank percentiles."""
    hist = quality_histogram(reads)
    w = Window.partitionBy("file_path", "cycle")
    cum = hist.withColumn("_cum", F.sum("n").over(w.orderBy("q").rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("n").over(w)
    )
    aggs = [
        F.sum("n").alias("bases"),
        (F.sum(F.col("q") * F.col("n")) / F.sum("n")).alias("mean"),
    ]
    for p in PERCENTILES:
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col("q"))).cast("int").alias(f"p{p}"))
    return cum.groupBy("file_path", "cycle").agg(*aggs)


def quality_quantiles_approx(reads: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate median and 90th percentile of quality per file and cycle.

    Uses Spark's mergeable quantile sketch; ``rank_error`` is the relative
    rank error (accuracy ``1 / rank_error``).
    """
    accuracy = int(round(1 / rank_error))
    q = _cycles(reads).groupBy("file_path", "cycle").agg(
        F.count("*").alias("bases"),
        F.percentile_approx("q", [0.5, 0.9], accuracy).alias("_p"),
    )
    return q.select("file_path", "cycle", "bases", F.col("_p")[0].cast("int").alias("p50"), F.col("_p")[1].cast("int").alias("p90"))


def mean_quality_histogram(reads: DataFrame) -> DataFrame:
    """Reads per file and whole-number (floored) mean base quality."""
    scores = F.aggregate(F.split("qual", ""), F.lit(0).cast("bigint"), lambda acc, c: acc + F.ascii(c))
    mean = F.floor((scores - PHRED_OFFSET * F.length("qual")) / F.length("qual")).cast("int")
    return (
        reads.filter(F.length("qual") > 0)
        .groupBy("file_path", mean.alias("mean_quality"))
        .agg(F.count("*").alias("reads"))
    )


def tile_quality(reads: DataFrame) -> DataFrame:
    """Per file, tile and cycle: the tile's mean quality and its deviation from the file's."""
    # An empty read has no base, but splitting its quality would give one.
    tiled = reads.withColumn("tile", R.tile(F.col("name_line"))).filter(F.col("tile").isNotNull() & (F.length("qual") > 0))
    rows = tiled.select("file_path", "tile", F.posexplode(F.split("qual", "")).alias("_i", "_c")).select(
        "file_path", "tile", (F.col("_i") + 1).cast("int").alias("cycle"), (F.ascii("_c") - PHRED_OFFSET).alias("q")
    )
    per_tile = rows.groupBy("file_path", "tile", "cycle").agg(F.sum("q").alias("_s"), F.count("*").alias("_n"))
    w = Window.partitionBy("file_path", "cycle")
    file_mean = F.sum("_s").over(w) / F.sum("_n").over(w)
    return per_tile.select(
        "file_path", "tile", "cycle",
        (F.col("_s") / F.col("_n")).alias("tile_mean"),
        (F.col("_s") / F.col("_n") - file_mean).alias("deviation"),
    )


def base_composition(reads: DataFrame) -> DataFrame:
    """Per file and cycle: percentage of A, C, G, T and N calls (any other call only counts in the total)."""
    counts = _cycles(reads, with_base=True, with_quality=False).groupBy("file_path", "cycle").agg(
        F.count("*").alias("_calls"), *[F.count_if(F.col("base") == b).alias(f"_base_{b}") for b in "ACGTN"]
    )
    return counts.select(
        "file_path", "cycle",
        *[(100.0 * F.col(f"_base_{b}") / F.col("_calls")).alias(f"{b.lower()}_pct") for b in "ACGTN"],
    )


def gc_histogram(reads: DataFrame) -> DataFrame:
    """Reads per file and whole-percent GC content (half rounded up)."""
    seq = F.upper("seq")
    gc = count_chars(seq, "GC")
    acgt = count_chars(seq, "ACGT")
    # Integer half-up rounding of 100 * gc / acgt.
    pct = F.floor((200 * gc + acgt) / (2 * acgt)).cast("int")
    return reads.filter(acgt > 0).groupBy("file_path", pct.alias("gc")).agg(F.count("*").alias("reads"))


def duplication_level(copies: Column) -> Column:
    level = copies
    for bound in DUPLICATION_LEVELS:
        level = F.when(copies >= bound, F.lit(bound)).otherwise(level)
    return level.cast("int")


def sequence_duplication_levels(reads: DataFrame) -> DataFrame:
    """Per file and copy-number level: distinct keys and their reads; share left after deduplication."""
    keys = reads.groupBy("file_path", F.substring("seq", 1, DUPLICATION_KEY_LENGTH).alias("key")).agg(
        F.count("*").alias("copies")
    )
    levels = keys.groupBy("file_path", duplication_level(F.col("copies")).alias("level")).agg(
        F.count("*").alias("sequences"), F.sum("copies").alias("reads")
    )
    w = Window.partitionBy("file_path")
    return levels.select(
        "file_path", "level", "sequences", "reads",
        (100.0 * F.sum("sequences").over(w) / F.sum("reads").over(w)).alias("remaining_pct"),
    )


def distinct_sequences_approx(reads: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per file: exact reads and an approximate count of distinct 50-base prefixes."""
    out = reads.groupBy("file_path").agg(
        F.count("*").alias("reads"),
        F.approx_count_distinct(F.substring("seq", 1, DUPLICATION_KEY_LENGTH), relative_error).alias("distinct_approx"),
    )
    return out.select(
        "file_path", "reads", F.col("distinct_approx").cast("bigint").alias("distinct_approx"),
        (100.0 * F.col("distinct_approx") / F.col("reads")).alias("remaining_pct_approx"),
    )


def overrepresented_sequences(reads: DataFrame, min_pct: float = OVERREPRESENTED_MIN_PCT) -> DataFrame:
    """Whole sequences above ``min_pct`` percent of their file's reads, ranked."""
    per_seq = reads.groupBy("file_path", F.col("seq").alias("sequence")).agg(F.count("*").alias("reads"))
    totals = reads.groupBy("file_path").agg(F.count("*").alias("_total"))
    hits = per_seq.join(totals, "file_path").filter(100.0 * F.col("reads") / F.col("_total") > min_pct)
    w = Window.partitionBy("file_path").orderBy(F.col("reads").desc(), F.col("sequence"))
    return hits.select(
        "file_path", "sequence", "reads",
        (100.0 * F.col("reads") / F.col("_total")).alias("pct"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def adapter_keys(run_settings_lines: DataFrame) -> DataFrame:
    """Distinct adapter keys (first 12 bases, upper case) of all sheets' settings."""
    values = run_settings_lines.filter(F.col("key").isin("Adapter", "AdapterRead2") & (F.trim("value") != ""))
    return values.select(F.upper(F.substring(F.trim("value"), 1, ADAPTER_KEY_LENGTH)).alias("adapter")).distinct()


def adapter_content(reads: DataFrame, adapters: DataFrame) -> DataFrame:
    """Per file and cycle: percent of reads in which an ``adapter`` has started by that cycle."""
    listed = adapters.agg(F.collect_set("adapter")).scalar()
    starts = F.filter(F.transform("_adapters", lambda a: F.instr(F.upper("seq"), a)), lambda p: p > 0)
    per_read = reads.select("file_path", "seq", listed.alias("_adapters")).select("file_path", F.array_min(starts).alias("start"), F.length("seq").alias("len"))
    per_file = per_read.groupBy("file_path").agg(F.count("*").alias("_reads"), F.max("len").alias("_max"))
    starts = per_read.filter(F.col("start").isNotNull()).groupBy("file_path", "start").agg(F.count("*").alias("_n"))
    cycles = per_file.select("file_path", "_reads", F.explode(F.sequence(F.lit(1), F.col("_max"))).alias("cycle"))
    joined = cycles.join(starts, (cycles.file_path == starts.file_path) & (cycles.cycle == starts.start), "left").select(
        cycles.file_path, "cycle", "_reads", F.coalesce("_n", F.lit(0)).alias("_n")
    )
    w = Window.partitionBy("file_path").orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "file_path", F.col("cycle").cast("int").alias("cycle"),
        (100.0 * F.sum("_n").over(w) / F.col("_reads")).alias("adapter_pct"),
    )


def fastq_inventory(fastq: DataFrame) -> DataFrame:
    """One row per sample FASTQ file: name parts, records (with and without repeats) and bases."""
    files = R.with_file_parts(fastq).filter(F.col("sample_id").isNotNull() & (F.col("number") != 0))
    return files.groupBy("file_path", "sample_id", "number", "lane", "mate").agg(
        F.count("*").alias("records"),
        F.count_distinct("record_no").alias("distinct_records"),
        F.sum(F.length("seq")).cast("bigint").alias("bases"),
    )


# Module limits (warn, fail) and the direction that is bad.
MODULE_LIMITS = (
    ("per_base_quality", "lowest_median_quality", 25.0, 20.0, "below"),
    ("per_sequence_quality", "modal_mean_quality", 27.0, 20.0, "below"),
    ("per_tile_quality", "largest_tile_deviation", 5.0, 10.0, "above"),
    ("per_base_content", "largest_at_or_gc_gap_pct", 10.0, 20.0, "above"),
    ("per_sequence_gc", "gc_deviation_pct", 15.0, 30.0, "above"),
    ("per_base_n_content", "largest_n_pct", 5.0, 20.0, "above"),
    ("sequence_duplication", "remaining_pct", 70.0, 50.0, "below"),
    ("overrepresented_sequences", "top_sequence_pct", 0.1, 1.0, "above"),
    ("adapter_content", "largest_adapter_pct", 5.0, 10.0, "above"),
)


def _gc_deviation(gc_hist: DataFrame) -> DataFrame:
    """Percent of reads outside a normal curve fitted to the GC histogram (mean and variance)."""
    w = Window.partitionBy("file_path")
    moments = gc_hist.select(
        "file_path", "gc", "reads",
        F.sum("reads").over(w).alias("_n"),
        (F.sum(F.col("gc") * F.col("reads")).over(w) / F.sum("reads").over(w)).alias("_mu"),
    ).withColumn(
        "_var", F.sum(F.col("reads") * (F.col("gc") - F.col("_mu")) ** 2).over(w) / F.col("_n")
    )
    sd = F.greatest(F.sqrt("_var"), F.lit(1.0))
    expected = F.col("_n") * F.exp(-((F.col("gc") - F.col("_mu")) ** 2) / (2 * sd * sd)) / (sd * F.sqrt(F.lit(2 * 3.141592653589793)))
    return moments.groupBy("file_path").agg(
        (100.0 * F.sum(F.abs(F.col("reads") - expected)) / F.first("_n")).alias("value")
    )


def module_status(reads: DataFrame, adapters: DataFrame) -> DataFrame:
    """Pass, warn or fail per file and read-QC module, with the metric that decided it."""
    by_cycle = quality_by_cycle(reads).groupBy("file_path").agg(F.min("p50").cast("double").alias("value"))
    mq = mean_quality_histogram(reads)
    modal = mq.groupBy("file_path").agg(
        F.max_by("mean_quality", F.struct("reads", -F.col("mean_quality"))).cast("double").alias("value")
    )
    tiles = tile_quality(reads).groupBy("file_path").agg(F.max(F.abs("deviation")).alias("value"))
    comp = base_composition(reads).groupBy("file_path").agg(
        F.max(F.greatest(F.abs(F.col("a_pct") - F.col("t_pct")), F.abs(F.col("g_pct") - F.col("c_pct")))).alias("value"),
        F.max("n_pct").alias("_n"),
    )
    gc = _gc_deviation(gc_histogram(reads))
    dup = sequence_duplication_levels(reads).groupBy("file_path").agg(F.first("remaining_pct").alias("value"))
    over = overrepresented_sequences(reads, 0.0).groupBy("file_path").agg(F.max("pct").alias("value"))
    adapt = adapter_content(reads, adapters).groupBy("file_path").agg(F.max("adapter_pct").alias("value"))
    values = {
        "per_base_quality": by_cycle,
        "per_sequence_quality": modal,
        "per_tile_quality": tiles,
        "per_base_content": comp.select("file_path", "value"),
        "per_sequence_gc": gc,
        "per_base_n_content": comp.select("file_path", F.col("_n").alias("value")),
        "sequence_duplication": dup,
        "overrepresented_sequences": over,
        "adapter_content": adapt,
    }
    parts = []
    for module, metric, warn, fail, direction in MODULE_LIMITS:
        v = F.col("value")
        if direction == "below":
            status = F.when(v.isNull(), "pass").when(v < fail, "fail").when(v < warn, "warn").otherwise("pass")
        else:
            status = F.when(v.isNull(), "pass").when(v > fail, "fail").when(v > warn, "warn").otherwise("pass")
        parts.append(
            values[module].select(
                "file_path", F.lit(module).alias("module"), status.alias("status"),
                F.lit(metric).alias("metric"), F.col("value").cast("double").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
