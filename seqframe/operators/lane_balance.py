"""Share of each sample in a lane's reads, against the share planned on the sample sheets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.functions import paths
from seqframe.sources import sheets

UNDETERMINED = 0
_LANE = ["flowcell", "lane"]
_KEY = [*_LANE, "sample_id"]


def flowcell_of_folder(run_folder: Column) -> Column:
    """Flow cell id at the end of a run folder's name."""
    return F.substring_index(F.trim(run_folder), "_", -1)


def _planned(sheet_lines: DataFrame, lanes: DataFrame) -> DataFrame:
    """Weight of each sample in each lane; a row without a lane counts in all ``lanes`` of its flow cell."""
    folders = sheets.runs(sheet_lines).select("sheet_path", flowcell_of_folder(F.col("run_folder")).alias("flowcell"))
    share = sheets.to_number(sheets.data_field("Pool_Share"))
    lane = F.trim(sheets.data_field("Lane"))
    rows = sheets.data_rows(sheet_lines).select(
        "sheet_path",
        F.trim(sheets.data_field("Sample_ID")).alias("sample_id"),
        F.nullif(lane, F.lit("")).alias("_lane"),
        F.when(share > 0, share).otherwise(1.0).alias("weight"),
    ).filter(F.col("sample_id") != "")
    known = lanes.groupBy("flowcell").agg(F.collect_set("lane").alias("_lanes"))
    rows = rows.join(folders, "sheet_path").filter(F.col("flowcell") != "").join(known, "flowcell", "left")
    listed = F.when(F.col("_lane").isNull(), F.col("_lanes")).otherwise(F.array(F.col("_lane").try_cast("int")))
    return (
        rows.select("flowcell", F.explode(listed).alias("lane"), "sample_id", "weight")
        .filter(F.col("lane").isNotNull())
        .groupBy(*_KEY)
        .agg(F.max("weight").alias("weight"))
    )


def lane_balance(reads: DataFrame, sheet_lines: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per flow cell, lane and sample: reads, their share, the planned share and the lane's tile means.

    ``reads`` holds ``file_path, record_no, name_line``.  Only first mates of
    determined samples count, repeated records once.
    """
    parts = paths.fastq_parts(F.col("file_path"))
    named = reads.select(
        F.get(F.split("name_line", ":"), F.lit(2)).alias("flowcell"), parts.alias("_p"), "file_path", "record_no"
    ).filter(F.col("_p.lane").isNotNull())
    sequenced = (
        named.filter((F.col("_p.mate") == 1) & (F.col("_p.number") != UNDETERMINED))
        .groupBy("flowcell", F.col("_p.lane").alias("lane"), F.col("_p.sample_id").alias("sample_id"))
        .agg(F.count_distinct("file_path", "record_no").alias("reads"))
    )
    lanes = named.select("flowcell", F.col("_p.lane").alias("lane")).distinct()
    quality = (
        tiles.dropDuplicates(["run_folder", "lane", "tile"])
        .groupBy(flowcell_of_folder(F.col("run_folder")).alias("flowcell"), F.col("lane").cast("int").alias("lane"))
        .agg(F.avg("cluster_density").alias("density"), F.avg("phasing_pct").alias("phasing_pct"))
    )
    both = sequenced.join(_planned(sheet_lines, lanes), _KEY, "full").fillna({"reads": 0, "weight": 0.0})
    lane = Window.partitionBy(*_LANE)

    def pct(column: str) -> Column:
        total = F.sum(column).over(lane)
        return F.when(total > 0, 100.0 * F.col(column) / total)

    shares = both.select(*_KEY, "reads", pct("reads").alias("read_pct"), pct("weight").alias("planned_pct"))
    return shares.join(quality, _LANE, "left").select(
        *_KEY, "reads", "read_pct", "planned_pct",
        F.when(F.col("planned_pct") > 0, F.col("read_pct") / F.col("planned_pct")).alias("ratio"),
        "density", "phasing_pct",
    )


def departing_tiles(tiles: DataFrame, limit: float = 3.0) -> DataFrame:
    """Tiles whose cluster density or phasing is far from the median of their lane.

    Far means more than ``limit`` times the lane's spread, the median distance
    from the median.  In a lane without spread, every other value is far and
    has no ``deviation``.  Missing values take no part.
    """
    metrics = F.array(
        F.struct(F.lit("density").alias("metric"), F.col("cluster_density").alias("value")),
        F.struct(F.lit("phasing").alias("metric"), F.col("phasing_pct").alias("value")),
    )
    lane = ["run_folder", "lane", "metric"]
    # A flow cell lane has a few hundred tiles, so its exact median is cheap.
    values = tiles.select("run_folder", "lane", "tile", F.inline(metrics)).filter(F.col("value").isNotNull())
    centred = values.join(values.groupBy(*lane).agg(F.median("value").alias("median")), lane)
    distance = F.abs(F.col("value") - F.col("median"))
    judged = centred.join(centred.groupBy(*lane).agg(F.median(distance).alias("spread")), lane).withColumn(
        "deviation", F.when(F.col("spread") > 0, F.round((F.col("value") - F.col("median")) / F.col("spread"), 6))
    )
    far = F.coalesce(F.abs("deviation") > limit, F.col("value") != F.col("median"))
    return judged.filter(far).select(
        "run_folder", F.regexp_extract("run_folder", r"([^_]*)$", 1).alias("flowcell"), "lane", "tile", "metric", "value", "median", "spread", "deviation"
    )
