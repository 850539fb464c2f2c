"""Session settings and shared-storage helpers.

The settings below are the ones the operators are designed around:
adaptive execution (runtime broadcast of small join sides, skew-join
splitting of hot keys, partition coalescing) and ANSI arithmetic.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # No broadcast from plan-time estimates: a scan of a small file can feed an
    # explode that yields millions of rows.  Join sides whose measured shuffle
    # output is below the adaptive threshold are broadcast at run time;
    # larger sides keep the sort-merge join.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names for this session.

    Reads ``spark.checkpoint.dir`` or the SparkContext's checkpoint folder.
    Jobs that cut lineage or keep stream state write below it, so it must
    be storage every executor can reach.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir (or "
        "SparkContext.setCheckpointDir) to a shared location"
    )


def ensure_context_checkpoint(spark: SparkSession) -> None:
    """Make DataFrame.checkpoint() write below the session's checkpoint folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark) + "/rdd")
