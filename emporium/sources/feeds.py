"""Read landed feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.specs import FeedSpec


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """All lines of a landed feed: landing columns plus the raw texts."""
    return spark.read.parquet(feed_path(feed_dir, spec.feed))
