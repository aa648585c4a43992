"""Profiles of raw feeds and of the archives that staging fills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.specs import FeedSpec


def column_profile(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row for each data column of a raw feed: gaps, lengths, distinct and most frequent texts.

    All columns are profiled in one pass: equal texts of a column are counted
    first, which collapses frequent ones before any data moves.  Of equally
    frequent texts the first in code-point order is the top one.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in spec.names])).alias("cell")
    texts = lines.select(cells).groupBy("cell.column_name", "cell.value").agg(F.count("*").alias("n"))
    # Columns of a feed without lines are listed too.
    none = lines.sparkSession.createDataFrame([(c, None, 0) for c in spec.names], "column_name string, value string, n long")
    blank = F.trim("value") == ""
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("less"), "value")))
    profile = texts.union(none).groupBy("column_name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.min(F.char_length("value")).alias("min_length"),
        F.max(F.char_length("value")).alias("max_length"),
        top.alias("top"),
    )
    top_lines = F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_lines")
    return profile.select(F.lit(spec.feed).alias("feed"), *profile.columns[:-1], F.col("top.value").alias("top_value"), top_lines)


def archive_growth(labelled: DataFrame, spec: FeedSpec) -> DataFrame:
    """Archive rows that each delivery cycle added, and those of them from files that came again."""
    archived = F.count(F.when(F.col("disposition").isin("duplicate", "collision"), 1))
    loads = labelled.groupBy("batch_id", "landed_at").agg(archived.alias("archived"))
    again = F.col("landed_at") > F.min("landed_at").over(Window.partitionBy("batch_id"))
    return (
        loads.withColumn("redelivered", F.when(again, F.col("archived")).otherwise(0))
        .groupBy("batch_id")
        .agg(F.sum("archived").alias("archived"), F.sum("redelivered").alias("redelivered"))
        .select(F.lit(spec.feed).alias("feed"), "batch_id", "archived", "redelivered")
    )
