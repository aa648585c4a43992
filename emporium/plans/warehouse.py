"""Warehouse tables built straight from the landed feeds.

Each function stages the feeds it needs (the whole feed, every load in
arrival order) and builds one warehouse table from the stage rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import staging as S
from emporium.operators import warehouse as W
from emporium.plans.staging import labelled, staged
from emporium.session import work_folder
from emporium.sources.feeds import read_feed
from emporium.sources.published import PublishedTables
from emporium.specs import (
    FEEDBACK,
    ORDER_ITEMS,
    ORDER_ITEMS_EXACT,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SESSIONS,
    USERS,
)


def stage_rows(spark: SparkSession, feed_dir: str, spec) -> DataFrame:
    """Stage-table rows (new lines with md5_hash and dv_load_timestamp)."""
    return S.staged_rows(labelled(spark, feed_dir, spec), spec)


def dim_user(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.dim_user(staged(spark, feed_dir, USERS))


def dim_seller(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.dim_seller(staged(spark, feed_dir, SELLERS))


def dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.dim_product(staged(spark, feed_dir, PRODUCTS))


def dim_product_corrected(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Product dimension where a blank category also becomes 'N/A'."""
    return W.dim_product(staged(spark, feed_dir, PRODUCTS), corrected=True)


def dim_order(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.dim_order(staged(spark, feed_dir, ORDERS))


def dim_order_corrected(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Order dimension with UserID filled from the staged user name."""
    return W.dim_order(staged(spark, feed_dir, ORDERS), corrected=True)


def dim_time(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.dim_time(staged(spark, feed_dir, ORDERS))


def fact_sales(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.fact_sales(staged(spark, feed_dir, ORDER_ITEMS), staged(spark, feed_dir, ORDERS))


def fact_sales_corrected(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Sales fact with cents kept: items staged with prices as exact decimals."""
    return W.fact_sales(staged(spark, feed_dir, ORDER_ITEMS_EXACT), staged(spark, feed_dir, ORDERS))


def fact_payment(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.fact_payment(staged(spark, feed_dir, PAYMENTS))


def fact_feedback(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.fact_feedback(staged(spark, feed_dir, FEEDBACK))


def dim_sessions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return W.dim_sessions(stage_rows(spark, feed_dir, SESSIONS))


def dim_time_insert_new(spark: SparkSession, feed_dir: str, root: str | None = None, cutoff_batch: int = 40000) -> DataFrame:
    """Insert the days that a stored calendar lacks, and return them.

    A calendar that is not stored yet under ``root`` is first built from the loads
    before ``cutoff_batch``.  Days that are stored already keep their files, and a
    second run inserts nothing.
    """
    tables = PublishedTables(spark, root or work_folder(spark, "calendar"))
    if "Dim_Time" not in tables.latest().folders:
        lines = read_feed(spark, feed_dir, ORDERS).where(F.col("batch_id") < cutoff_batch)
        tables.insert_absent("Dim_Time", W.dim_time(S.classify(lines, ORDERS).where("disposition = 'new'")), ["TimeKey"])
    return tables.insert_absent("Dim_Time", W.dim_time(staged(spark, feed_dir, ORDERS)), ["TimeKey"])
