"""Where tokenizer files and intermediate tables lie."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from seqframe.session import checkpoint_dir


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    The folder must exist on every machine of the cluster.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, and rows
    keep the values they were written with even if a task runs again.
    """
    spark = SparkSession.getActiveSession() or df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
