"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """For links ``a, b``: every linked ``node`` with the smallest node it can reach.

    In turns, each node hangs its larger neighbours, then its smaller ones, under
    the smallest of them, until the links are stars.  The number of turns grows
    with the logarithm of the longest path; each is checkpointed.
    """
    links, before = links.where("a <> b").distinct().checkpoint(), None
    while True:
        ways = _both_ways(links)
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = small.union(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        now = tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
        if now == before:
            break
        before = now
    tops = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("top")).union(tops.select(F.col("b").alias("node"), F.col("b").alias("top")))
