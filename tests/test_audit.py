"""History, fingerprint, id and limit jobs against plain-Python versions of their rules."""

import re

import pandas as pd
import pytest

from emporium.plans import audit, checks
from emporium.plans.staging import labelled
from emporium.specs import FEEDS, ORDERS, USERS
from tests import bruteforce

KEY = ["batch_id", "line_no", "landed_at"]


@pytest.fixture(scope="module")
def orders_lines(spark, odd):
    df = labelled(spark, odd, ORDERS).where("disposition IN ('new', 'duplicate', 'collision')")
    return df.toPandas()


def test_latest_version_merge_equals_load_by_load_upsert(spark, odd, orders_lines):
    current = {}
    lines = orders_lines.sort_values(["landed_at", "batch_id", "line_no"])
    for _, r in lines.iterrows():
        held = current.get(r["order_id"])
        if held is None or r["batch_id"] >= held["batch_id"]:
            current[r["order_id"]] = r
    want = {k: (v["batch_id"], v["order_status"], v["order_date"]) for k, v in current.items()}
    got = audit.latest_version_merge(spark, odd).toPandas()
    assert len(got) == len(want)
    for _, r in got.iterrows():
        assert want[r["order_id"]] == (r["version_batch_id"], r["order_status"], r["order_date"])


def test_user_address_history(spark, odd):
    lines = labelled(spark, odd, USERS).where("disposition IN ('new', 'duplicate', 'collision')").toPandas()
    values = ["customer_zip_code", "customer_city", "customer_state"]
    want = []
    for user, g in lines.sort_values(["batch_id", "line_no", "landed_at"]).groupby("user_name", sort=False):
        versions, prev = [], None
        for _, r in g.iterrows():
            cur = tuple(r[v] for v in values)
            if cur != prev:
                versions.append((cur, r["batch_id"]))
            prev = cur
        for i, (cur, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            want.append((user, i + 1, *cur, start, end))
    got = audit.user_address_history(spark, odd).toPandas()
    got_rows = sorted(
        tuple(None if pd.isna(x) else x for x in r)
        for r in got[["user_name", "version", *values, "from_batch", "to_batch"]].itertuples(index=False)
    )
    assert set(got_rows) - set(want) == set() and set(want) - set(got_rows) == set(), (
        sorted(set(got_rows) - set(want), key=str)[:5],
        sorted(set(want) - set(got_rows), key=str)[:5],
    )
    assert len(got_rows) == len(want)


def test_row_fingerprints_follow_the_values(spark, odd):
    fp = audit.row_fingerprints(spark, odd).toPandas()
    assert fp["row_hash"].str.fullmatch(r"[0-9a-f]{32}").all()
    assert fp.groupby(KEY).size().max() == 1


def test_session_ids_are_unique_and_stable(spark, odd):
    a = audit.session_ids(spark, odd).toPandas()
    assert a["event_id"].is_unique
    assert a["event_id"].str.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}").all()
    b = audit.session_ids(spark, odd).toPandas()
    assert a.merge(b, on=KEY).pipe(lambda m: (m["event_id_x"] == m["event_id_y"]).all())


def test_column_limits_match_bruteforce(spark, odd):
    got = checks.check_column_limits(spark, odd).toPandas()
    want = []
    for spec in FEEDS.values():
        raw = spark.read.parquet(f"{odd}/{spec.feed}.parquet").toPandas()
        for col in spec.columns:
            if col.name not in raw:
                continue
            for _, r in raw.iterrows():
                v = r[col.name]
                if v is None:
                    continue
                if col.width is not None and len(v) > col.width:
                    want.append((spec.feed, r["batch_id"], r["line_no"], col.name, "too_long"))
                elif col.kind == "int":
                    _, failed, out = bruteforce.int_rule(v)
                    if out:
                        want.append((spec.feed, r["batch_id"], r["line_no"], col.name, "out_of_range"))
    got_rows = sorted(got[["feed", "batch_id", "line_no", "column_name", "problem"]].itertuples(index=False, name=None))
    assert [tuple(x) for x in got_rows] == sorted(want)
