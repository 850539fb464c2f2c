"""Load the raw cohort tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of a delivery, one Parquet dataset each.
TABLES = (
    "sheet_lines",
    "fastq_records",
    "alignment_records",
    "gtf_records",
    "refflat_models",
    "genome_chunks",
    "gene_results",
    "log_lines",
    "pair_rules",
    "forest_nodes",
    "file_listing",
    "sheet_archive",
    "lane_reads",
    "tile_metrics",
    "transcript_quants",
    "raw_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of the delivery under ``root``."""
    return spark.read.parquet(table_path(root, name))
