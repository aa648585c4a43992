"""Check jobs over the raw feeds and the warehouse built from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from emporium.operators import checks as K
from emporium.plans import warehouse as PW
from emporium.plans.staging import staged
from emporium.sources.feeds import read_feed
from emporium.specs import FEEDS, KEYED_FEEDS, ORDER_ITEMS, ORDERS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_primary_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw feed keys held by several lines or with a null part, with their version counts."""
    return _union([K.primary_key_violations(read_feed(spark, feed_dir, s), s) for s in KEYED_FEEDS])


def sales_dimensions(spark: SparkSession, feed_dir: str) -> dict[str, DataFrame]:
    return {
        "order": PW.dim_order(spark, feed_dir),
        "product": PW.dim_product(spark, feed_dir),
        "user": PW.dim_user(spark, feed_dir),
        "seller": PW.dim_seller(spark, feed_dir),
        "time": PW.dim_time(spark, feed_dir),
    }


def check_foreign_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every sales line and reference whose order, product, user, seller or day is missing."""
    return K.foreign_key_violations(PW.fact_sales(spark, feed_dir), sales_dimensions(spark, feed_dir))


def check_column_limits(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Raw values over their declared width or outside the 32-bit integer range."""
    return _union([K.column_limit_violations(read_feed(spark, feed_dir, s), s) for s in FEEDS.values()])


def date_quality_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per date column of the raw feeds: null, blank, valid, impossible and malformed counts."""
    return _union([K.date_quality(read_feed(spark, feed_dir, FEEDS[f]), f) for f in K.DATE_COLUMNS])


def orphan_items(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Staged items that the sales fact leaves out, with the reason."""
    return K.orphan_items(staged(spark, feed_dir, ORDER_ITEMS), staged(spark, feed_dir, ORDERS))
