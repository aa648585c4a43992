"""Session segments over made-up sessions whose groups are plain to see."""

import pytest

from emporium.operators import shoppers as M

GROUPS = [(0, 30, 2.0, "FALSE"), (9, 20, 50.0, "TRUE"), (20, 10, None, "TRUE")]  # pages, sessions, seconds, purchase


@pytest.fixture
def sessions(spark):
    rows = [(f"{pages}-{i}", pages + i % 2, seconds, 0.5, revenue) for pages, count, seconds, revenue in GROUPS for i in range(count)]
    table = spark.createDataFrame(rows, "event_id string, Administrative int, ProductRelated_Duration double, ExitRates double, Revenue string")
    return table.selectExpr("*", *[f"cast(null as double) as {c}" for c in M.PROFILED if c not in table.columns])


def test_segments_follow_the_groups(sessions):
    got = M.segment_profiles(sessions, 3).orderBy("segment").collect()
    assert [(r.segment, r.sessions, r.purchase_share) for r in got] == [(1, 30, 0.0), (2, 20, 1.0), (3, 10, 1.0)]
    assert [r.mean_Administrative for r in got] == pytest.approx([0.5, 9.5, 20.5])
    assert [r.mean_ProductRelated_Duration for r in got] == [2.0, 50.0, None] and {r.mean_BounceRates for r in got} == {None}
    assert M.segment_profiles(sessions, 3).orderBy("segment").collect() == got


def test_few_or_equal_sessions(sessions):
    assert M.segment_profiles(sessions.limit(0)).count() == 0
    assert [r.sessions for r in M.segment_profiles(sessions.where("Administrative = 0")).collect()] == [15]
    assert sorted(r.sessions for r in M.segment_profiles(sessions.where("Administrative < 2")).collect()) == [15, 15]
