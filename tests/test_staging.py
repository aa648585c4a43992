import pandas as pd
import pytest

from emporium.operators import staging as S
from emporium.specs import FEEDS
from tests import bruteforce


def _compare(spark, folder, spec):
    raw = spark.read.parquet(f"{folder}/{spec.feed}.parquet")
    got = S.classify(raw, spec).toPandas()
    want = bruteforce.stage(raw.toPandas(), spec)
    keys = ["batch_id", "line_no", "landed_at"]
    assert len(got) == len(want) == raw.count()
    m = got.merge(want, on=keys, suffixes=("", "_want"))
    assert len(m) == len(want)
    bad = m[m["disposition"] != m["disposition_want"]]
    assert bad.empty, bad[keys + ["disposition", "disposition_want"]].head(20).to_string()
    for c in spec.names:
        a, b = m[c], m[c + "_want"]
        same = (a.isna() & b.isna()) | (a.astype(object) == b.astype(object))
        assert same.all(), (c, m.loc[~same, keys + [c, c + "_want"]].head(10).to_string())
    # equal digests exactly when the compared values are equal
    pairs = m.groupby("row_hash")["_values"].nunique()
    assert (pairs == 1).all()
    back = m.groupby(m["_values"].map(repr))["row_hash"].nunique()
    assert (back == 1).all()
    failed = m["failed_columns"].map(list) == m["failed_columns_want"].map(list)
    rej = m["disposition"] == "rejected"
    assert failed[rej].all()
    return got


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_classify_matches_bruteforce(spark, sf001, feed):
    _compare(spark, sf001, FEEDS[feed])


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_classify_odd_rows(spark, odd, feed):
    _compare(spark, odd, FEEDS[feed])


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_keys_with_many_lines_are_labelled_alike(spark, odd, feed, monkeypatch):
    monkeypatch.setattr(S, "HOT_LINES", 2)
    _compare(spark, odd, FEEDS[feed])


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_every_line_moves_once(spark, sf001, feed):
    labelled = S.classify(spark.read.parquet(f"{sf001}/{feed}.parquet"), FEEDS[feed])
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Scan parquet" in plan
