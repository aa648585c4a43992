"""Erased shoppers leave every stored table and stay out; everything else stays the same."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emporium.operators import warehouse as W
from emporium.plans import erasure, refresh
from emporium.session import work_folder
from emporium.sources.store import StageStore
from emporium.specs import ORDER_ITEMS, ORDERS, USERS

LANDING = "batch_id long, line_no long, landed_at timestamp_ntz, source string"
LONG = "gone" * 8 + " and more"  # over-wide; cut to its width it is a shopper's name


@pytest.fixture(scope="module")
def feeds(spark):
    """A few made-up shoppers: 'gone', '' and an over-wide name are inactive, 'here' came back."""
    folder = work_folder(spark, "feeds")

    def write(spec, *lines):
        rows = [(batch, i, datetime(2018, 1, batch), "csv", *values) for i, (batch, *values) in enumerate(lines, 1)]
        spark.createDataFrame(rows, f"{LANDING}, " + ", ".join(f"{c} string" for c in spec.names)).coalesce(1).write.parquet(f"{folder}/{spec.feed}.parquet")

    user = lambda batch, name, city="x": (batch, name, "1", city, "SP")
    write(USERS, user(1, "gone"), user(1, "gone"), user(2, "gone"), user(2, "here"), user(3, "gone", "moved"), user(3, LONG), user(3, None), user(3, ""), user(3, "never"))
    order = lambda batch, key, name, day, status="sent": (batch, key, name, status, day, "", "", "", "")
    write(
        ORDERS, order(1, "a", "gone", "8/31/2017 23:59"), order(1, "b", "here", "1/1/2017 0:00"), order(1, "c", "here", "9/1/2017 0:00"), order(1, "d", LONG, "1/1/2017 0:00"),
        order(1, "e", "", "1/1/2017 0:00"), order(1, None, "gone", "1/1/2018 0:00"), order(1, None, "gone", "1/1/2018 0:00"), order(2, "a", "gone", "8/31/2017 23:59"),
        order(2, "b", "gone", "1/1/2017 0:00"), order(2, "f", None, "1/1/2017 0:00"), order(2, "g", "never", "junk"), order(2, None, "here", 'a "quoted" day'),
    )
    write(ORDER_ITEMS, *[(1, key, "1", "p", "s", "", "5", "1") for key in "abcdef"])
    return folder


def test_inactive_shoppers_leave_all_tables(spark, feeds):
    root, into, third = (work_folder(spark, "shoppers") for _ in range(3))
    got = {r[0]: tuple(r)[1:] for r in erasure.erase_shoppers(spark, feeds, root, into).collect()}
    assert got == {
        "user_stage": (2, 0, 2), "user_archive": (2, 0, 0), "user_quarantine": (1, 0, 1), "Dim_User": (2, 0, 2),
        "order_stage": (0, 3, 7), "order_archive": (0, 2, 2), "order_quarantine": (0, 1, 2), "Fact_SalesLineItem": (0, 3, 6),
    }
    old, new = StageStore(spark, f"{root}/stage"), StageStore(spark, f"{into}/stage")
    stored = [new.lines(USERS), new.lines(ORDERS), refresh.current_table(spark, into, "Dim_User"), refresh.current_table(spark, into, "Fact_SalesLineItem")]
    assert all("gone" not in str(t.collect()) for t in stored)
    assert not [f for f in Path(into).rglob("*.parquet") if b"gone" in f.read_bytes()]

    # figures that do not show shoppers stay
    assert sorted(new.summary(USERS).collect()) == sorted(old.summary(USERS).collect())
    assert sorted(W.dim_order(new.stage(ORDERS)).collect(), key=str) == sorted(W.dim_order(old.stage(ORDERS)).collect(), key=str)

    # erasing again changes nothing
    again = {r[0]: tuple(r)[1:] for r in erasure.copy_without_inactive(spark, into, third, date(2017, 9, 1)).collect()}
    assert again == {name: (0, 0, left) for name, (_, _, left) in got.items()}


def test_erased_names_stay_out(spark, feeds):
    root, into = work_folder(spark, "shoppers"), work_folder(spark, "erased")
    erasure.erase_shoppers(spark, feeds, root, into)
    store = StageStore(spark, f"{into}/stage")
    users, orders = (spark.read.parquet(f"{feeds}/{s.feed}.parquet") for s in (USERS, ORDERS))
    assert store.stage_pending(USERS, users) is None and store.stage_pending(ORDERS, orders) is None
    store.replay([USERS, ORDERS], lambda spec: users if spec is USERS else orders)
    assert store.changes(ORDERS).isEmpty()

    later = F.expr("landed_at + interval 1 year")
    before = store.lines(ORDERS).count()
    store.stage_pending(USERS, users.withColumn("landed_at", later))
    store.stage_pending(ORDERS, orders.withColumn("landed_at", later))
    assert "gone" not in str(store.lines(USERS).collect() + store.lines(ORDERS).collect())
    assert store.lines(ORDERS).count() == 2 * before
    # an order that comes again without its name is the same order
    again = store.lines(ORDERS).where("year(landed_at) = 2019 and order_id = 'a'").collect()
    assert [r.disposition for r in again] == ["duplicate", "duplicate"]
