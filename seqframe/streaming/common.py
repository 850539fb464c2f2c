"""Shared pieces of the streaming jobs: sources, locations and triggers."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from seqframe.session import checkpoint_dir


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream of newly arriving files.

    A single file is streamed as its folder filtered to that file name, as
    the file source watches folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def finished_batches(spark: SparkSession, state_dir: str) -> list[int]:
    """Numbers of the batches whose table below ``state_dir`` was written to its end, in order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def job_location(spark: SparkSession, job: str, source: str) -> str:
    """A folder for one job over one source, below the session's shared checkpoint folder."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{checkpoint_dir(spark)}/seqframe-streams/{job}/{digest}"


def run_available(query_builder) -> None:
    """Start a stream that processes everything available now, and wait for it."""
    query = query_builder.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
