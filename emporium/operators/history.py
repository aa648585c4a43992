"""Version histories built from labelled staging output.

The stage keeps the first version of a key forever and archives later ones;
these operators read the staged and archived lines together to answer "what
is current" and "how did it change".  A key has at most one candidate line per
load (repeats inside a load are labelled ``batch_repeat`` and left out), so
the lines of one key are bounded by the number of loads, not by the data: a
window over one key never holds more than that, however hot the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.specs import FeedSpec

VERSIONED = ("new", "duplicate", "collision")


def versioned_lines(labelled: DataFrame) -> DataFrame:
    """Lines that carry a version of their key: new, duplicate or collision."""
    return labelled.where(F.col("disposition").isin(*VERSIONED))


def latest_versions(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per key with the values of its latest version.

    The latest version is the line with the greatest ``batch_id``; among
    re-deliveries of that batch (same values) the last to arrive.  ``max_by``
    is partially aggregated, so a hot key collapses before the shuffle.
    """
    values = [c for c in spec.names if c not in spec.key]
    latest = lines.groupBy(*spec.key).agg(
        F.max_by(
            F.struct(*[F.col(c) for c in values], F.col("batch_id").alias("version_batch_id")),
            F.struct("batch_id", "landed_at"),
        ).alias("_v")
    )
    return latest.select(*spec.key, *[F.col(f"_v.{c}").alias(c) for c in values], "_v.version_batch_id")


def merge_latest(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Upsert ``incoming`` rows into a current-state table.

    Both sides carry ``version_batch_id``.  New keys are inserted; a key's row
    is replaced when the incoming version is not older.  Expressed as a union
    and one partial aggregate per key, so it is the same job whether one load
    or a thousand are merged.
    """
    tagged = current.withColumn("_side", F.lit(0)).unionByName(incoming.withColumn("_side", F.lit(1)))
    values = [c for c in current.columns if c not in key]
    merged = tagged.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.struct("version_batch_id", "_side")).alias("_v")
    )
    return merged.select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def value_history(lines: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Periods during which a key's values did not change.

    Lines are ordered by ``batch_id`` then ``line_no``; a line whose values
    equal the line before it continues the current period, any other line
    (a return to an earlier value included) starts a new one.
    """
    order = Window.partitionBy(key).orderBy("batch_id", "line_no", "landed_at")
    starts = lines.select(key, *values, "batch_id", "line_no", "landed_at", "row_hash").withColumn(
        "_prev", F.lag("row_hash").over(order)
    ).where(F.col("_prev").isNull() | (F.col("_prev") != F.col("row_hash")))
    periods = Window.partitionBy(key).orderBy("batch_id", "line_no", "landed_at")
    return starts.select(
        key,
        F.row_number().over(periods).cast("int").alias("version"),
        *values,
        F.col("batch_id").alias("from_batch"),
        F.lead("batch_id").over(periods).alias("to_batch"),
    )


def change_audit(labelled: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per key with collision lines: how many and the first and last arrival."""
    key_text = F.array(*[F.col(k).cast("string") for k in spec.key])
    return (
        labelled.where(F.col("disposition") == "collision")
        .groupBy(key_text.alias("key_value"))
        .agg(
            F.count(F.lit(1)).alias("collisions"),
            F.min("landed_at").alias("first_seen"),
            F.max("landed_at").alias("last_seen"),
        )
        .select(F.lit(spec.feed).alias("feed"), "key_value", "collisions", "first_seen", "last_seen")
    )
