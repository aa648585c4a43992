"""Stored tables under change: refreshes, withdrawals, inserts and merges, each against a rebuild."""

import pytest
from pyspark.sql import functions as F

from emporium.operators import history as H
from emporium.operators import warehouse as W
from emporium.plans import audit, refresh, staging, warehouse
from emporium.session import work_folder
from emporium.sources.published import PublishedTables
from emporium.sources.store import StageStore
from emporium.specs import ORDER_ITEMS, ORDERS, SESSIONS
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def small():
    return sf_dir("sf0.001")


def same(a, b):
    b = b.select(a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_new_loads_bring_the_warehouse_to_a_full_rebuild(spark, small):
    root, rebuilt = work_folder(spark, "grown"), work_folder(spark, "rebuilt")
    report = refresh.warehouse_incremental_refresh(spark, small, root).collect()
    refresh.warehouse_refresh(spark, small, rebuilt)
    grown, whole = refresh.current_warehouse(spark, root), refresh.current_warehouse(spark, rebuilt)
    for row in report:
        assert same(grown.table(row.table_name), whole.table(row.table_name)), row.table_name
        assert 0 < row.rows_before < row.rows_after == row.rows_before + row.rows_added
    assert same(grown.table(refresh.WAITING_ITEMS), whole.table(refresh.WAITING_ITEMS))
    # without new loads nothing changes
    again = refresh.refresh_from_new_loads(spark, small, root).collect()
    assert all(r.rows_added == 0 and r.rows_before == r.rows_after for r in again)
    assert refresh.current_warehouse(spark, root).number == grown.number
    # a refresh that stops midway stays invisible
    refresh.write_tables(refresh.warehouse(spark, root), {f: t.limit(1) for f, t in refresh._stage_tables(StageStore(spark, f"{root}/stage")).items()}, "Dim_")
    refresh.current_warehouse(spark, root).create_views()
    assert spark.table("Dim_User").count() == whole.table("Dim_User").count()


@pytest.mark.parametrize("spec", [ORDERS, ORDER_ITEMS, SESSIONS], ids=lambda s: s.feed)
def test_withdrawn_loads_leave_no_trace(spark, small, spec):
    lines = spark.read.parquet(f"{small}/{spec.feed}.parquet")
    first, last = lines.agg(F.percentile("batch_id", F.array(F.lit(0.2), F.lit(0.5)))).first()[0]
    faulty = F.col("batch_id").between(first, last) & (F.year("landed_at") < 2030)
    if spec is SESSIONS:  # every file comes once more
        lines = lines.union(lines.withColumn("landed_at", F.expr("landed_at + interval 20 years")))
    store, clean = StageStore(spark, work_folder(spark, "store")), StageStore(spark, work_folder(spark, "store"))
    store.stage_pending(spec, lines)
    before = store.lines(spec).checkpoint()
    store.withdraw([spec], faulty)
    clean.stage_pending(spec, lines.where(~faulty))
    for _ in range(2):
        assert same(store.lines(spec), clean.lines(spec))
        assert same(store.summary(spec), clean.summary(spec))
        key = ["batch_id", "line_no", "landed_at"]
        moved = before.select(*key, F.col("disposition").alias("old")).join(clean.lines(spec).select(*key, "disposition"), key).where("old <> disposition")
        assert not moved.isEmpty() and same(store.changes(spec).drop("feed").toDF(*key, "old", "disposition"), moved)
        # neither a second withdrawal nor a new run of the staging job changes anything
        store.withdraw([spec], faulty)
        assert store.stage_pending(spec, lines) is None


def test_calendar_takes_absent_days_only(spark, small):
    root = work_folder(spark, "calendar")
    tables = PublishedTables(spark, root)
    inserted = warehouse.dim_time_insert_new(spark, small, root)
    (first, second) = tables.latest().folders["Dim_Time"]
    old = tables.read(first)
    assert inserted.count() > 0 and old.join(inserted, "TimeKey").isEmpty()
    assert same(tables.latest().table("Dim_Time"), W.dim_time(staging.staged(spark, small, ORDERS)))
    assert warehouse.dim_time_insert_new(spark, small, root).isEmpty()
    assert list(tables.latest().folders["Dim_Time"]) == [first, second]


def test_merges_touch_their_buckets_and_keep_newer_values(spark):
    tables = PublishedTables(spark, work_folder(spark, "tables"))
    rows = lambda *r: spark.createDataFrame(list(r), "id string, value string, version_batch_id long")
    merge = lambda incoming: tables.merge("Current", incoming, ["id"], lambda old, new: H.merge_latest(old, new, ["id"]), buckets=8)
    merge(rows(*[(f"k{i}", "first", 5) for i in range(40)]))
    before = tables.latest().folders["Current"]
    merge(rows(("k1", "late copy", 3), ("k2", "newer", 6), ("k3", "again", 5), ("new", "first", 1)))
    after = tables.latest().folders["Current"]
    assert 0 < len(before.keys() & after.keys()) < len(before) and len(set(after.values())) == len(after)
    got = {r.id: r.value for r in tables.latest().table("Current").collect()}
    assert len(got) == 41 and (got["k1"], got["k2"], got["k3"], got["new"], got["k4"]) == ("first", "newer", "again", "first", "first")


def test_current_orders_are_the_latest_versions(spark, small):
    root = work_folder(spark, "orders")
    want = H.latest_versions(H.versioned_lines(staging.labelled(spark, small, ORDERS)), ORDERS)
    assert same(audit.latest_version_merge(spark, small, root), want)
    assert same(audit.latest_version_merge(spark, small, root), want)
    assert PublishedTables(spark, f"{root}/tables").latest().number == 1
