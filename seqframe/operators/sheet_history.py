"""How a project's sample sheets changed from one run to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqframe.sources import sheets

PROJECT_KEY = "ProjectID"


def _filled(value: Column) -> Column:
    """The trimmed value; null when nothing is left."""
    return F.nullif(F.trim(value), F.lit(""))


def _sample_columns(lines: DataFrame) -> DataFrame:
    """Per sheet and sample, a map from column name to its distinct values, sorted and joined by ``|``."""
    rows = sheets.data_rows(lines).withColumn("item", _filled(sheets.data_field("Sample_ID")))
    cells = rows.filter(F.col("item").isNotNull()).select(
        "sheet_path", "item", "header",
        F.posexplode(F.arrays_zip(F.col("header").alias("field"), F.col("fields").alias("value"))).alias("_i", "_c"),
    )
    # Of columns that share a name the first counts, as in the intake of sheets.
    cells = cells.filter(F.array_position("header", F.col("_c.field")) == F.col("_i") + 1).select(
        "sheet_path", "item", F.col("_c.field").alias("field"), _filled(F.col("_c.value")).alias("value")
    )
    joined = cells.filter(F.col("field") != "").groupBy("sheet_path", "item", "field").agg(
        F.array_join(F.array_sort(F.collect_set("value")), "|").alias("value")
    )
    return joined.groupBy("sheet_path", "item").agg(
        F.map_from_entries(F.collect_list(F.struct("field", F.nullif("value", F.lit("")).alias("value")))).alias("value")
    )


def _compared(items: DataFrame, steps: DataFrame) -> DataFrame:
    """``old`` and ``new`` value of every item that one of two consecutive sheets has."""
    keys = ["project_id", "previous_path", "sheet_path", "item"]
    new = steps.join(items, "sheet_path").select(*keys, F.col("value").alias("new"))
    old = steps.join(items.withColumnRenamed("sheet_path", "previous_path"), "previous_path").select(
        *keys, F.col("value").alias("old")
    )
    return new.join(old, keys, "full")


def sheet_history(sheet_lines: DataFrame) -> DataFrame:
    """Settings and samples added, removed or edited between consecutive sheets of a project.

    Sheets follow each other in the order of their paths.  A sample that only
    one sheet lists gives one row; a sample in both gives one row for each
    column that differs.  Sheets without a project are left out.
    """
    settings = sheets.header_settings(sheets.parsed_lines(sheet_lines)).select(
        "sheet_path", F.col("key").alias("item"), _filled(F.col("value")).alias("value")
    ).filter(F.col("value").isNotNull())
    order = Window.partitionBy("project_id").orderBy("sheet_path")
    steps = (
        settings.filter(F.col("item") == PROJECT_KEY)
        .select("sheet_path", F.col("value").alias("project_id"))
        .withColumn("previous_path", F.lag("sheet_path").over(order))
        .filter(F.col("previous_path").isNotNull())
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("edited")
    none = F.lit(None).cast("string")
    edited_settings = _compared(settings, steps).filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "project_id", "previous_path", "sheet_path", F.lit("setting").alias("kind"), "item", none.alias("field"),
        change.alias("change"), F.col("old").alias("old_value"), F.col("new").alias("new_value"),
    )

    def differing(old: Column, new: Column) -> Column:
        fields = F.transform(
            F.array_union(F.map_keys(old), F.map_keys(new)),
            lambda f: F.struct(f.alias("field"), F.try_element_at(old, f).alias("old"), F.try_element_at(new, f).alias("new")),
        )
        return F.filter(fields, lambda d: ~d.old.eqNullSafe(d.new))

    whole = F.array(F.struct(none.alias("field"), none.alias("old"), none.alias("new")))
    one_sided = F.col("old").isNull() | F.col("new").isNull()
    edited_samples = _compared(_sample_columns(sheet_lines), steps).select(
        "project_id", "previous_path", "sheet_path", F.lit("sample").alias("kind"), "item", change.alias("change"),
        F.explode(F.when(one_sided, whole).otherwise(differing(F.col("old"), F.col("new")))).alias("_d"),
    ).select(
        "project_id", "previous_path", "sheet_path", "kind", "item", F.col("_d.field").alias("field"), "change",
        F.col("_d.old").alias("old_value"), F.col("_d.new").alias("new_value"),
    )
    return edited_settings.unionByName(edited_samples)
