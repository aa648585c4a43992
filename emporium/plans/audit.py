"""Audit jobs over labelled staging output: summaries, quarantine, digests, histories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import history as H
from emporium.operators import profiles as P
from emporium.operators import staging as S
from emporium.plans.staging import labelled
from emporium.session import work_folder
from emporium.sources.feeds import read_feed
from emporium.sources.published import PublishedTables
from emporium.sources.store import StageStore
from emporium.specs import FEEDS, KEYED_FEEDS, ORDERS, PRODUCTS, SESSIONS, USERS


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def row_fingerprints(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Change-detection digest of every cleaned product line (rejected lines excluded)."""
    cleaned = S.clean_lines(read_feed(spark, feed_dir, PRODUCTS), PRODUCTS)
    return cleaned.where(F.size("failed_columns") == 0).select("batch_id", "line_no", "landed_at", "row_hash")


def session_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The generated identifier of every staged session."""
    return labelled(spark, feed_dir, SESSIONS).where("disposition = 'new'").select(
        "batch_id", "line_no", "landed_at", "event_id"
    )


def change_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Per feed and key: changed versions that arrived after the key was staged."""
    return _union([H.change_audit(labelled(spark, feed_dir, s), s) for s in KEYED_FEEDS])


def latest_version_merge(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Merge the loads that landed since the last run into the current-state table of orders, and return it.

    The table lies under ``root`` in buckets of its key, next to the stage that the
    loads go through.  A merge rewrites the buckets that its orders fall into.
    """
    root = root or work_folder(spark, "current-orders")
    store, tables = StageStore(spark, f"{root}/stage"), PublishedTables(spark, f"{root}/tables")
    store.stage_pending(ORDERS, read_feed(spark, feed_dir, ORDERS))
    merged = tables.latest().runs
    runs = [run for run in store.runs([ORDERS]) if run not in merged]
    incoming = H.latest_versions(H.versioned_lines(store.lines(ORDERS, runs)), ORDERS)
    merge = lambda current, rows: H.merge_latest(current, rows, list(ORDERS.key))
    return tables.merge("Current_Orders", incoming, list(ORDERS.key), merge, runs=frozenset(runs))


def user_address_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Periods of each shopper's unchanged address."""
    lines = H.versioned_lines(labelled(spark, feed_dir, USERS))
    return H.value_history(lines, "user_name", ["customer_zip_code", "customer_city", "customer_state"])


def feed_column_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Gaps, lengths and frequent texts of every raw feed column, to choose cleaning rules by."""
    return _union([P.column_profile(read_feed(spark, feed_dir, s), s) for s in FEEDS.values()])


def archive_growth(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Archive rows that each delivery cycle of each feed added, to watch re-deliveries."""
    return _union([P.archive_growth(labelled(spark, feed_dir, s), s) for s in FEEDS.values()])
