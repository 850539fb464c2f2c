"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def cohort_grid(samples: DataFrame, values: DataFrame) -> DataFrame:
    """Every sample paired with every row of ``values``, for zero-filled outputs.

    The sample ids enter the plan as a scalar subquery whose array is exploded
    onto each row of ``values``: no join, no extra job while the plan is
    built, and no limit on the number of samples.
    """
    named = samples.filter(F.col("sample_id").isNotNull())
    ids = named.agg(F.array_sort(F.collect_set("sample_id"))).scalar()
    return values.select(F.explode(ids).alias("sample_id"), *values.columns)


def ordered_values(values: tuple[str, ...], name: str, order: str) -> DataFrame:
    """A small table of fixed values with their position, for ordering and grids."""
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(list(zip(values, range(len(values)))), f"{name} string, {order} int")
