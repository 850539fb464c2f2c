"""Subtype calls kept current as per-sample gene abundance files arrive.

Each micro-batch adds its rows to a rows table partitioned by sample and batch,
then re-classifies only the samples present in the batch from all of
their rows seen so far, and overwrites those samples' partitions of the
results table.  Samples without new rows are never touched.  Rows that are
copies collapse in classification, so a replayed batch (after a restart)
rewrites the same results.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from seqframe.functions import paths
from seqframe.operators import classify
from seqframe.streaming.common import file_stream, job_location, run_available

CALL_COLUMNS = ("sample_id", "main_subtype", "subtype", "detail_main", "detail_sub", "grade")


def update_calls(spark: SparkSession, source: str, rules: DataFrame, nodes: DataFrame, output: str,
                 checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify every newly arrived sample at ``source``; return the current results table."""
    out = output.rstrip("/")
    rows_table = f"{out}/rows"
    results_table = f"{out}/calls"
    rules = rules.cache()
    nodes = nodes.cache()

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("sample_id", paths.sample_from_gene_results(F.col("file_path"))).filter(
            F.col("sample_id").isNotNull()
        )
        if keyed.isEmpty():
            return
        # A batch that runs again after a failure replaces its own rows.
        (
            keyed.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sample_id", "batch")
            .parquet(rows_table)
        )
        # As a subquery, the list of touched samples skips the other samples' folders.
        touched = keyed.agg(F.collect_set("sample_id")).scalar()
        seen = spark.read.schema(stored_type).parquet(rows_table).filter(F.array_contains(touched, F.col("sample_id")))
        calls = classify.classify(classify.expression_by_symbol(seen.drop("sample_id", "batch")), rules, nodes).select(*CALL_COLUMNS)
        (
            calls.withColumn("_sample", F.col("sample_id"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_sample")
            .parquet(results_table)
        )

    stream = file_stream(spark, source, max_files_per_trigger)
    # Stated, so that sample ids that look like numbers stay text.
    stored_type = StructType([*stream.schema, StructField("sample_id", StringType()), StructField("batch", LongType())])
    run_available(stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    return current_calls(spark, results_table)


def current_calls(spark: SparkSession, results_table: str) -> DataFrame:
    try:
        return spark.read.parquet(results_table).select(*CALL_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        schema = ", ".join(f"{c} string" for c in CALL_COLUMNS)
        return spark.createDataFrame([], schema)


def new_sample_classification_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consensus calls per sample from ``gene_results`` read as a stream."""
    base = root.rstrip("/")
    source = f"{base}/gene_results.parquet"
    loc = job_location(spark, "classification", source)
    rules = spark.read.parquet(f"{base}/pair_rules.parquet")
    nodes = spark.read.parquet(f"{base}/forest_nodes.parquet")
    return update_calls(spark, source, rules, nodes, f"{loc}/out", f"{loc}/checkpoint")
