"""Delivery ledger kept current from a stream of file-listing rows.

Rows may arrive late, with a modification time older than rows already
seen; none is dropped and the ledger does not depend on arrival order.
Each micro-batch is reduced to per-path partial aggregates and merged with
the ledger of the previous batch, and the merged ledger is written as the
version of that batch id.  A replayed batch recomputes the same version
from the same predecessor, so a restart after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqframe.streaming.common import file_stream, finished_batches, job_location, run_available

LEDGER_COLUMNS = ("path", "first_time", "latest_time", "size", "md5", "versions", "listings")


def batch_partials(rows: DataFrame) -> DataFrame:
    """Per path: earliest and latest time, latest version's size and checksum, times seen, row count."""
    hashed = rows.select(
        "path", "modification_time",
        F.struct(F.col("length").alias("size"), F.md5("content").alias("md5")).alias("_v"),
    )
    return hashed.groupBy("path").agg(
        F.min("modification_time").alias("first_time"),
        F.max("modification_time").alias("latest_time"),
        F.max_by("_v", F.struct("modification_time", "_v")).alias("_latest"),
        F.array_sort(F.collect_set("modification_time")).alias("times"),
        F.count("*").alias("listings"),
    )


def merge(previous: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Combine the ledger state so far with one batch's partial aggregates."""
    if previous is None:
        return partials
    both = previous.unionByName(partials)
    return both.groupBy("path").agg(
        F.min("first_time").alias("first_time"),
        F.max("latest_time").alias("latest_time"),
        F.max_by("_latest", F.struct("latest_time", "_latest")).alias("_latest"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("times")))).alias("times"),
        F.sum("listings").alias("listings"),
    )


def ledger_view(state: DataFrame) -> DataFrame:
    return state.select(
        "path", "first_time", "latest_time",
        F.col("_latest.size").cast("bigint").alias("size"), F.col("_latest.md5").alias("md5"),
        F.size("times").cast("bigint").alias("versions"), F.col("listings").cast("bigint").alias("listings"),
    )


def update_ledger(source: str, output: str, checkpoint: str, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every listing file available at ``source``; return the current ledger."""
    state_dir = f"{output.rstrip('/')}/state"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        earlier = [v for v in finished_batches(spark, state_dir) if v < batch_id]
        previous = spark.read.parquet(f"{state_dir}/batch={earlier[-1]}") if earlier else None
        merged = merge(previous, batch_partials(batch))
        merged.write.mode("overwrite").parquet(f"{state_dir}/batch={batch_id}")

    stream = file_stream(spark, source, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return current_ledger(spark, output)


def current_ledger(spark: SparkSession, output: str) -> DataFrame:
    state_dir = f"{output.rstrip('/')}/state"
    versions = finished_batches(spark, state_dir)
    if not versions:
        schema = "path string, first_time timestamp, latest_time timestamp, size bigint, md5 string, versions bigint, listings bigint"
        return spark.createDataFrame([], schema)
    return ledger_view(spark.read.parquet(f"{state_dir}/batch={versions[-1]}"))


def delivery_ledger_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ledger of every delivered path, from ``file_listing`` read as a stream."""
    source = f"{root.rstrip('/')}/file_listing.parquet"
    loc = job_location(spark, "delivery_ledger", source)
    return update_ledger(source, f"{loc}/out", f"{loc}/checkpoint", spark)
