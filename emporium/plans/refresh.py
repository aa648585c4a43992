"""Table creation and the checked warehouse refreshes, full and incremental.

``create_tables`` makes every declared stage, archive and warehouse table
that is missing, as an empty Parquet table with its schema, and leaves
existing ones alone.  ``warehouse_refresh`` stages every feed, builds the
dimensions and then the facts into new folders, counts key and reference
violations on what was written, and only then publishes all tables at once, so
readers never see tables that failed their checks or tables of two refreshes.
``warehouse_incremental_refresh`` adds what newly landed loads bring.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.operators import checks as K
from emporium.operators import warehouse as W
from emporium.session import work_folder
from emporium.sources.feeds import read_feed
from emporium.sources.published import PublishedTables, Version
from emporium.sources.store import StageStore
from emporium.specs import (
    FEEDBACK,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    SESSIONS,
    USERS,
    FeedSpec,
)
from emporium.plans.loading import in_parallel

# Warehouse tables: name, builder over stage tables, key columns.
WAREHOUSE_TABLES = (
    ("Dim_User", lambda st: W.dim_user(st[USERS.feed]), ["UserID"]),
    ("Dim_Seller", lambda st: W.dim_seller(st[SELLERS.feed]), ["SellerID"]),
    ("Dim_Product", lambda st: W.dim_product(st[PRODUCTS.feed]), ["ProductID"]),
    ("Dim_Order", lambda st: W.dim_order(st[ORDERS.feed]), ["OrderID"]),
    ("Dim_Time", lambda st: W.dim_time(st[ORDERS.feed]), ["TimeKey"]),
    ("Fact_SalesLineItem", lambda st: W.fact_sales(st[ORDER_ITEMS.feed], st[ORDERS.feed]), ["OrderID", "LineItemNumber"]),
    ("Fact_Payment", lambda st: W.fact_payment(st[PAYMENTS.feed]), ["PaymentID"]),
    ("Fact_Feedback", lambda st: W.fact_feedback(st[FEEDBACK.feed]), ["FeedbackID"]),
    ("Dim_online_shoppers_intention", lambda st: W.dim_sessions(st[SESSIONS.feed]), ["event_id"]),
)


def stage_ddl(spec: FeedSpec) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in spec.stage_columns)


def _stage_key(spec: FeedSpec) -> list[str]:
    return [spec.generated_id] if spec.generated_id else list(spec.key)


def declared_tables(spark: SparkSession) -> list[tuple[str, StructType, list[str]]]:
    """Every declared table with its schema and key columns, in declaration order.

    Warehouse schemas come from running the builders over empty stage tables,
    so they cannot drift from what a refresh writes.
    """
    empty = {s.feed: spark.createDataFrame([], stage_ddl(s)) for s in FEEDS.values()}
    tables = []
    for spec in FEEDS.values():
        schema = empty[spec.feed].schema
        tables.append((spec.stage_table, schema, _stage_key(spec)))
        tables.append((spec.archive_table, schema, _stage_key(spec) + ["dv_load_timestamp"]))
    for name, build, key in WAREHOUSE_TABLES:
        tables.append((name, build(empty).schema, key))
    return tables


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def create_tables(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Create the missing declared tables under ``root``; list every table's columns.

    The landed feeds are checked to carry every declared column (only their
    schemas are read).  Existing tables and their rows are never touched, so
    a second run changes nothing and lists the same rows.
    """
    root = (root or work_folder(spark, "tables")).rstrip("/")
    for spec in FEEDS.values():
        missing = set(spec.names) - set(read_feed(spark, feed_dir, spec).columns)
        if missing:
            raise ValueError(f"{spec.feed} lacks declared columns {sorted(missing)}")
    rows = []
    for name, schema, key in declared_tables(spark):
        path = f"{root}/{name}"
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)
        stored = spark.read.parquet(path).schema
        for pos, field in enumerate(stored.fields, start=1):
            rows.append((name, field.name, pos, field.dataType.simpleString(), field.name in key))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, is_key boolean"
    )


class KeyViolation(Exception):
    """Raised when a refreshed table breaks its key or reference checks."""


# Staged items whose order has not landed; kept next to the warehouse tables for the next refresh.
WAITING_ITEMS = "Waiting_Items"
# Loads that landed before this moment make up the first state of the incremental jobs.
FIRST_LOADS_END = datetime(2017, 7, 15, 2)


def warehouse(spark: SparkSession, root: str) -> PublishedTables:
    return PublishedTables(spark, f"{root.rstrip('/')}/warehouse")


def current_warehouse(spark: SparkSession, root: str) -> Version:
    """All warehouse tables as the last finished refresh left them.

    Its ``table(name)`` reads one by name, and ``create_views()`` makes all of them
    readable in SQL.  What is read from it stays the same while later refreshes run.
    """
    return warehouse(spark, root).latest()


def current_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One warehouse table as the last finished refresh left it."""
    return current_warehouse(spark, root).table(name)


def _landed_before(rows: DataFrame, end: datetime | None, column: str = "landed_at") -> DataFrame:
    return rows if end is None else rows.where(F.col(column) < F.lit(end.isoformat()).cast("timestamp_ntz"))


def stage_landed(spark: SparkSession, feed_dir: str, store: StageStore, end: datetime | None = None) -> None:
    """Stage every pending load of every feed, or those that landed before ``end``."""
    stage = lambda spec: store.stage_pending(spec, _landed_before(read_feed(spark, feed_dir, spec), end))
    in_parallel([lambda spec=spec: stage(spec) for spec in FEEDS.values()])


def _stage_tables(store: StageStore, end: datetime | None = None, runs: list[str] | None = None) -> dict[str, DataFrame]:
    """The stage table of every feed; an empty one where nothing is staged."""
    empty = lambda spec: store.spark.createDataFrame([], stage_ddl(spec))
    found = {spec.feed: store.stage(spec, runs) for spec in FEEDS.values()}
    return {f: empty(FEEDS[f]) if t is None else _landed_before(t, end, "dv_load_timestamp") for f, t in found.items()}


def write_tables(tables: PublishedTables, stage: dict[str, DataFrame], only: str = "") -> dict[str, str]:
    """Build the warehouse tables whose names start with ``only``, dimensions first; returns their folders."""
    written: dict[str, str] = {}

    def write(name: str, build) -> None:
        written[name] = tables.write(name, build(stage))

    chosen = [(n, b) for n, b, _ in WAREHOUSE_TABLES if n.startswith(only)]
    # the tables of each group are independent
    in_parallel([(lambda n=n, b=b: write(n, b)) for n, b in chosen if n.startswith("Dim_")])
    in_parallel([(lambda n=n, b=b: write(n, b)) for n, b in chosen if not n.startswith("Dim_")])
    return written


def build_tables(store: StageStore, tables: PublishedTables, names: tuple[str, ...]) -> Version:
    """Build some of the warehouse tables from the stage and publish them, without the checks of a refresh."""
    folders = {name: folder for only in names for name, folder in write_tables(tables, _stage_tables(store), only).items()}
    return tables.publish(tables.latest(), {name: {folder: None} for name, folder in folders.items()})


def warehouse_refresh(
    spark: SparkSession, feed_dir: str, root: str | None = None, report: bool = True, landed_before: datetime | None = None
) -> DataFrame:
    """Stage all feeds, rebuild every warehouse table, check keys, then publish.

    The checks read the written tables (no rebuild).  When a check fails and
    ``report`` is false, the job raises and nothing is published; otherwise the
    tables become the current ones, all at once.  With ``landed_before``, only
    loads that landed before that moment count.  One refresh of a warehouse runs
    at a time.  Returns one row per table: rows, key_violations, fk_violations.
    """
    root = (root or work_folder(spark, "warehouse")).rstrip("/")
    store, tables = StageStore(spark, f"{root}/stage"), warehouse(spark, root)
    stage_landed(spark, feed_dir, store, landed_before)
    runs = frozenset(store.runs(list(FEEDS.values())))
    stage = _stage_tables(store, landed_before)

    folders = write_tables(tables, stage)
    folders[WAITING_ITEMS] = tables.write(WAITING_ITEMS, W.items_without_order(stage[ORDER_ITEMS.feed], stage[ORDERS.feed]))
    written = {name: tables.read(folder) for name, folder in folders.items()}
    fk_count = K.foreign_key_violations(written["Fact_SalesLineItem"], _dimensions(written)).count()

    def check(name: str, key: list[str]) -> tuple:
        table = written[name]
        key_count = K.key_violation_count(table, key).first()["key_violations"]
        return (name, table.count(), key_count, fk_count if name == "Fact_SalesLineItem" else 0)

    rows = in_parallel([(lambda n=n, k=k: check(n, k)) for n, _, k in WAREHOUSE_TABLES])

    if not report and any(kv or fv for _, _, kv, fv in rows):
        raise KeyViolation("the rebuilt tables break their checks; not published")
    before = Version(spark, tables.root, tables.latest().number, {})
    tables.publish(before, {name: {folder: None} for name, folder in folders.items()}, runs)
    return spark.createDataFrame(
        rows, "table_name string, rows bigint, key_violations bigint, fk_violations bigint"
    )


def _dimensions(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    names = {"order": "Dim_Order", "product": "Dim_Product", "user": "Dim_User", "seller": "Dim_Seller", "time": "Dim_Time"}
    return {reference: tables[name] for reference, name in names.items()}


def read_current_warehouse(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Row counts of the current tables after each of three refreshes, the last of which stops midway.

    The first refresh covers the earliest loads, the second all.  The third starts
    over with the earliest loads and stops once it has written the dimensions, so
    that readers go on with the tables of the second.
    """
    root = root or work_folder(spark, "warehouse")
    names = [name for name, _, _ in WAREHOUSE_TABLES]

    def read(refresh: int) -> list[tuple]:
        current = current_warehouse(spark, root)
        return in_parallel([lambda name=name: (refresh, name, current.table(name).count()) for name in names])

    warehouse_refresh(spark, feed_dir, root, landed_before=FIRST_LOADS_END)
    rows = read(1)
    warehouse_refresh(spark, feed_dir, root)
    rows += read(2)
    write_tables(warehouse(spark, root), _stage_tables(StageStore(spark, f"{root}/stage"), FIRST_LOADS_END), "Dim_")
    rows += read(3)
    return spark.createDataFrame(rows, "refresh_no int, table_name string, rows bigint")


def refresh_from_new_loads(spark: SparkSession, feed_dir: str, root: str) -> DataFrame:
    """Stage the loads that landed since the last refresh and add their effect to the stored tables.

    Staged lines never change, so most tables only grow: their new rows go to a
    folder next to the old ones.  Items whose order has not landed wait, and enter
    the sales fact with their order.  Payments are written anew, as their gap-free
    ids shift.  New keys are checked before anything becomes visible.  The current
    version knows the staging runs it holds, so a refresh that stopped midway is
    made up for by the next one, and without new loads nothing changes.  Where a
    run has withdrawn loads, the tables are rebuilt.

    Returns one row per table: rows_before, rows_added (with a key that was not
    there before) and rows_after.
    """
    store, tables = StageStore(spark, f"{root.rstrip('/')}/stage"), warehouse(spark, root)
    stage_landed(spark, feed_dir, store)
    before = tables.latest()
    fresh = {run: withdrawn for run, withdrawn in store.runs(list(FEEDS.values())).items() if run not in before.runs}
    if not before.folders or any(fresh.values()):
        warehouse_refresh(spark, feed_dir, root)
    elif fresh:
        tables.publish(before, _grown_tables(tables, before, store, list(fresh)), frozenset(fresh))
    after = tables.latest()

    def count(name: str, key: list[str]) -> tuple:
        old = before.table(name).count() if before.folders else 0
        new = after.table(name)
        grown = [f for f in after.folders[name] if f not in before.folders.get(name, {})]
        added = 0
        if grown:
            rows = reduce(DataFrame.union, map(tables.read, grown))
            added = (rows.join(before.table(name), key, "left_anti") if before.folders else rows).count()
        return (name, old, added, new.count())

    keys = [(n, ["OrderID", "PaymentSequential"] if n == "Fact_Payment" else k) for n, _, k in WAREHOUSE_TABLES]
    rows = in_parallel([(lambda n=n, k=k: count(n, k)) for n, k in keys])
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def _grown_tables(tables: PublishedTables, before: Version, store: StageStore, fresh: list[str]) -> dict[str, dict[str, None]]:
    """Write what the fresh staging runs add to each table; returns the folders of the tables that change."""
    new, everything = _stage_tables(store, runs=fresh), _stage_tables(store)
    waiting = before.table(WAITING_ITEMS)
    items, orders = new[ORDER_ITEMS.feed], new[ORDERS.feed]

    def added_rows(name: str, build) -> DataFrame:
        if name == "Dim_Time":
            return W.dim_time(orders).join(before.table(name).select("TimeKey"), "TimeKey", "left_anti")
        if name == "Fact_SalesLineItem":
            return W.fact_sales(items, everything[ORDERS.feed]).union(W.fact_sales(waiting, orders))
        return build(new)

    def grow(name: str, build, key: list[str]) -> tuple[str, dict[str, None]]:
        old = before.folders[name]
        if name == "Fact_Payment":
            payments = W.payment_rows(new[PAYMENTS.feed])
            if payments.isEmpty():
                return name, old
            stored = before.table(name).drop("PaymentID")
            return name, {tables.write(name, W.numbered_payments(stored.union(payments))): None}
        folder = tables.write(name, added_rows(name, build))
        added = tables.read(folder)
        if added.isEmpty():
            return name, old
        repeated = K.key_violation_count(added, key).first()["key_violations"]
        if repeated or not added.join(before.table(name), key, "left_semi").isEmpty():
            raise KeyViolation(f"new rows of {name} break its key; nothing is published")
        return name, {**old, folder: None}

    grown = dict(in_parallel([(lambda n=n, b=b, k=k: grow(n, b, k)) for n, b, k in WAREHOUSE_TABLES]))
    still = W.items_without_order(items, everything[ORDERS.feed]).union(W.items_without_order(waiting, orders))
    return {**grown, WAITING_ITEMS: {tables.write(WAITING_ITEMS, still): None}}


def warehouse_incremental_refresh(spark: SparkSession, feed_dir: str, root: str | None = None) -> DataFrame:
    """Build the warehouse from the earliest loads, then bring it up to date with all later ones."""
    root = root or work_folder(spark, "warehouse")
    warehouse_refresh(spark, feed_dir, root, landed_before=FIRST_LOADS_END)
    return refresh_from_new_loads(spark, feed_dir, root)
