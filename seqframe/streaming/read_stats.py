"""Per-file read statistics kept current while FASTQ records stream in.

Records repeated with the same file and record number are dropped across
batches by streaming de-duplication (its keys live in the state store, so
use the RocksDB state store provider for large deliveries); the running
aggregate is written after every batch in complete mode, as a table of its own,
so a stop in the middle of a write leaves the statistics of the batch before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.functions.sequence import count_chars
from seqframe.sources import reads as R
from seqframe.streaming.common import file_stream, finished_batches, job_location, run_available


def running_stats(records: DataFrame) -> DataFrame:
    """Streaming aggregate behind the read statistics (sums, so batches combine)."""
    seq = F.upper("seq")
    deduped = records.dropDuplicates(["file_path", "record_no"])
    return deduped.groupBy("file_path").agg(
        F.count("*").alias("reads"),
        F.sum(F.length("seq")).cast("bigint").alias("bases"),
        F.sum(count_chars(seq, "GC")).alias("_gc"),
        F.sum(count_chars(seq, "ACGT")).alias("_acgt"),
        F.min(F.length("seq")).cast("int").alias("min_len"),
        F.max(F.length("seq")).cast("int").alias("max_len"),
        F.sum(F.when(R.filter_flag(F.col("name_line")) == "Y", 1).otherwise(0)).cast("bigint").alias("filtered"),
        F.sum(count_chars(seq, "N")).cast("bigint").alias("n_bases"),
    )


def stats_view(agg: DataFrame) -> DataFrame:
    return agg.select(
        "file_path", "reads", "bases",
        F.when(F.col("_acgt") > 0, 100.0 * F.col("_gc") / F.col("_acgt")).alias("gc_pct"),
        "min_len", "max_len", "filtered", "n_bases",
    )


def update_read_stats(spark: SparkSession, source: str, output: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every FASTQ record file available at ``source``; return the current statistics."""
    table = f"{output.rstrip('/')}/stats"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    agg = running_stats(file_stream(spark, source, max_files_per_trigger))
    run_available(
        agg.writeStream.outputMode("complete").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    )
    return stats_view(spark.read.schema(agg.schema).parquet(f"{table}/batch={finished_batches(spark, table)[-1]}"))


def streaming_read_stats(spark: SparkSession, root: str) -> DataFrame:
    """Read statistics per FASTQ file from ``fastq_records`` read as a stream."""
    source = f"{root.rstrip('/')}/fastq_records.parquet"
    loc = job_location(spark, "read_stats", source)
    return update_read_stats(spark, source, f"{loc}/out", f"{loc}/checkpoint")
