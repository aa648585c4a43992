"""Staging jobs: stage every line of a feed against the loads before it.

Each ``stage_*`` function stages one whole feed (every load it holds, in
arrival order) into a stage store: new lines go to the stage table, duplicates
and collisions to the archive, rejected lines to the quarantine, and each load
gets its summary rows.  It returns one row per feed line with its disposition
and cleaned values.  ``root`` names the folder of a lasting store, where a later
call stages only what arrived since; without it the session has its own store.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import staging as S
from emporium.session import work_folder
from emporium.sources.feeds import feed_path, read_feed
from emporium.sources.store import StageStore
from emporium.specs import (
    FEEDBACK,
    KEYED_FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SESSIONS,
    USERS,
    FeedColumn,
    FeedSpec,
)


# Labelled lines of the feeds already staged in this session, by feed file and its state.
_LABELLED: dict[tuple, DataFrame] = {}


def _file_state(spark: SparkSession, path: str) -> tuple:
    """Names, sizes and modification times of the files under ``path``.

    Only file-system metadata is listed (no data is read); a changed or
    re-written feed gives a different state, so it is labelled afresh.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    state = []
    while files.hasNext():
        f = files.next()
        state.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(state))


def labelled(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """Every line of the feed with its disposition and the quarantine columns.

    Jobs that build several tables from one feed (the order dimension, the
    calendar and the sales fact all start from staged orders) share one
    staging run per session.  Its store lies in the shared checkpoint folder,
    and every later plan reads only the columns and dispositions it needs.
    Two specs of one feed are kept apart.
    """
    path = feed_path(feed_dir, spec.feed)
    key = (spark.sparkContext.applicationId, repr(spec), _file_state(spark, path))
    if key not in _LABELLED:
        _LABELLED[key] = _stage_into(StageStore(spark, work_folder(spark, f"stage-{spec.feed}")), feed_dir, spec)
    return _LABELLED[key]


def _stage_into(store: StageStore, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """Stage what is pending of a feed and return all labelled lines of the store."""
    feed_lines = read_feed(store.spark, feed_dir, spec)
    store.stage_pending(spec, feed_lines)
    lines = store.lines(spec)
    # a feed without any line leaves no files; its labelled lines are the empty table
    return S.classify(feed_lines, spec).select(*S.labelled_columns(spec)) if lines is None else lines


def staged(spark: SparkSession, feed_dir: str, spec: FeedSpec) -> DataFrame:
    """The new lines of the feed: what the stage table holds after all loads."""
    return labelled(spark, feed_dir, spec).where("disposition = 'new'")


def _report(spark: SparkSession, feed_dir: str, spec: FeedSpec, root: str | None) -> DataFrame:
    lines = _stage_into(StageStore(spark, root), feed_dir, spec) if root else labelled(spark, feed_dir, spec)
    return lines.select(*S.output_columns(spec))


def stage_orders(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Orders: over-wide text is cut; key order_id."""
    return _report(spark, feed_dir, ORDERS, root)


def stage_order_items(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Order items: key (order_id, order_item_id); item id, price, shipping cost as integers."""
    return _report(spark, feed_dir, ORDER_ITEMS, root)


def stage_payments(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Payments: key (order_id, payment_sequential); three integers; over-wide text rejects."""
    return _report(spark, feed_dir, PAYMENTS, root)


def stage_products(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Products: seven integer sizes and counts; over-wide text rejects."""
    return _report(spark, feed_dir, PRODUCTS, root)


def stage_users(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Shoppers and addresses, kept exactly as delivered."""
    return _report(spark, feed_dir, USERS, root)


def stage_sellers(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Merchants and addresses, kept exactly as delivered."""
    return _report(spark, feed_dir, SELLERS, root)


def stage_feedback(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Survey answers: the score becomes an integer so CSV and JSON lines compare alike."""
    return _report(spark, feed_dir, FEEDBACK, root)


def stage_sessions(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Web sessions without a key: compared by their raw texts, with a generated id."""
    return _report(spark, feed_dir, SESSIONS, root)


def as_delivered(spec: FeedSpec) -> FeedSpec:
    """The feed staged by whole lines: every value as its text, no key, nothing cut or rejected."""
    texts = tuple(FeedColumn(c.name) for c in spec.columns)
    return replace(spec, stage_table=f"{spec.stage_table}_json", columns=texts, key=(), truncate=False, hash_raw=True)


def stage_json_feeds(spark: SparkSession, feed_dir: str, root: str | None = None, specs: list[FeedSpec] | None = None) -> DataFrame:
    """Stage the JSON deliveries: a line equal to one staged by an earlier load is a duplicate, any other new.

    They have a store of their own, apart from the tables of the other jobs.
    """
    store = StageStore(spark, f"{root or work_folder(spark, 'stage-json')}/json")

    def stage(spec: FeedSpec) -> DataFrame:
        lines = read_feed(spark, feed_dir, spec).where("source = 'json'")
        store.stage_pending(spec, lines)
        staged_lines = store.lines(spec)
        found = S.classify(lines, spec) if staged_lines is None else staged_lines
        return found.select(F.lit(spec.feed).alias("feed"), "batch_id", "line_no", "landed_at", "disposition", "row_hash")

    return reduce(DataFrame.union, [stage(as_delivered(s)) for s in specs or KEYED_FEEDS])
