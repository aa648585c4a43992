"""The stage store and the published warehouse, over small lines the tests build."""

from datetime import datetime

from pyspark.sql import functions as F

from emporium.operators import staging as operators
from emporium.plans import staging
from emporium.session import work_folder
from emporium.sources.store import StageStore
from emporium.specs import ORDERS

# Made-up orders: (load, line, order id, user name).
LINES = [
    (1, 1, "a", "u1"),
    (1, 2, "a", "u1"),
    (1, 3, None, "u2"),
    (1, 4, "b", "u2"),
    (2, 1, "a", "u1"),
    (2, 2, "b", "changed"),
    (2, 3, "c", "u3"),
]


def orders(spark, lines):
    rows = [(b, n, datetime(2024, 1, b), o, u) for b, n, o, u in lines]
    given = spark.createDataFrame(rows, "batch_id long, line_no long, landed_at timestamp_ntz, order_id string, user_name string")
    return given.select("*", *[F.lit(None).cast("string").alias(n) for n in ORDERS.names if n not in given.columns])


def labels(df):
    return {(r.batch_id, r.line_no): r.disposition for r in df.collect()}


EXPECTED = {
    (1, 1): "new",
    (1, 2): "batch_repeat",
    (1, 3): "rejected",
    (1, 4): "new",
    (2, 1): "duplicate",
    (2, 2): "collision",
    (2, 3): "new",
}


def test_stage_job_writes_stage_archive_quarantine_and_summary(spark):
    feed_dir, root = work_folder(spark, "feeds"), work_folder(spark, "store")
    orders(spark, LINES).write.parquet(f"{feed_dir}/{ORDERS.feed}.parquet")
    assert labels(staging.stage_orders(spark, feed_dir, root)) == EXPECTED
    assert labels(staging.stage_orders(spark, feed_dir)) == EXPECTED

    store = StageStore(spark, root)
    assert sorted(r.order_id for r in store.stage(ORDERS).collect()) == ["a", "b", "c"]
    assert sorted((r.order_id, r.dv_load_timestamp.day) for r in store.archive(ORDERS).collect()) == [("a", 2), ("b", 2)]
    assert [list(r.failed_columns) for r in store.quarantine(ORDERS).collect()] == [["order_id"]]
    counts = {(r.batch_id, r.disposition): r.lines for r in store.summary(ORDERS).collect()}
    assert counts == {(1, "new"): 2, (1, "batch_repeat"): 1, (1, "rejected"): 1, (2, "duplicate"): 1, (2, "collision"): 1, (2, "new"): 1}

    # a second run finds nothing pending
    assert labels(staging.stage_orders(spark, feed_dir, root)) == EXPECTED
    assert store.committed_runs(ORDERS.feed).count() == 1


def test_empty_feed_stages_to_an_empty_table(spark):
    feed_dir = work_folder(spark, "feeds")
    orders(spark, []).write.parquet(f"{feed_dir}/{ORDERS.feed}.parquet")
    assert staging.stage_orders(spark, feed_dir, work_folder(spark, "store")).count() == 0


def test_rest_of_a_load_that_arrives_later_is_staged(spark):
    store = StageStore(spark, work_folder(spark, "store"))
    store.stage_pending(ORDERS, orders(spark, [x for x in LINES if x[1] <= 2]))
    store.stage_pending(ORDERS, orders(spark, LINES))
    found = labels(store.lines(ORDERS))
    assert found.keys() == EXPECTED.keys()
    assert sorted(r.order_id for r in store.stage(ORDERS).collect()) == ["a", "b", "c"]
    assert store.summary(ORDERS).agg(F.sum("lines")).first()[0] == len(LINES)
    assert store.summary(ORDERS).groupBy("batch_id", "landed_at", "disposition").count().where("count > 1").isEmpty()


def test_new_loads_are_found_without_moving_their_lines(spark, monkeypatch, capsys):
    store, classify, seen = StageStore(spark, work_folder(spark, "store")), operators.classify, []
    monkeypatch.setattr(operators, "classify", lambda lines, *rest: seen.append(lines) or classify(lines, *rest))
    # a run that stopped before its commit leaves files behind
    store.write_run(ORDERS, classify(orders(spark, LINES), ORDERS), "run-stopped", commit=False)
    store.stage_pending(ORDERS, orders(spark, LINES))
    assert labels(store.lines(ORDERS)) == EXPECTED
    seen[0].explain()
    assert "Exchange" not in capsys.readouterr().out
