"""Buying behaviour, feed profiles and archive growth on small tables with known answers."""

from datetime import datetime

import pytest

from emporium.operators import profiles
from emporium.plans import staging
from emporium.specs import SELLERS


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_column_profile(spark):
    lines = spark.createDataFrame([("b", "", None, " "), ("a", "", None, "é"), (None, "x", None, "yy")], ", ".join(f"{c} string" for c in SELLERS.names))
    got = {r.column_name: tuple(r)[2:] for r in profiles.column_profile(lines, SELLERS).collect()}
    assert list(got[c] for c in SELLERS.names) == [(3, 1, 0, 2, 1, 1, "a", 1), (3, 0, 2, 2, 0, 1, "", 2), (3, 3, 0, 0, None, None, None, 0), (3, 0, 1, 3, 1, 2, " ", 1)]
    assert [r.lines for r in profiles.column_profile(lines.limit(0), SELLERS).collect()] == [0] * 4


def test_archive_growth_tells_files_that_came_again(spark):
    at = [datetime(2018, 1, d) for d in (1, 2, 3)]
    lines = [(1, at[0], "new"), (1, at[0], "batch_repeat"), (1, at[2], "duplicate"), (1, at[2], "duplicate"), (2, at[1], "collision"), (3, at[1], "rejected")]
    got = profiles.archive_growth(spark.createDataFrame(lines, "batch_id long, landed_at timestamp_ntz, disposition string"), SELLERS)
    assert rows(got) == [("seller_feed", 1, 2, 2), ("seller_feed", 2, 1, 0), ("seller_feed", 3, 0, 0)]


def test_json_lines_are_compared_whole(spark, tmp_path):
    at = [datetime(2018, 1, d) for d in (1, 2, 3)]
    line = lambda batch, no, when, source, city: (batch, no, when, source, "s1", None, city, "SP")
    lines = [line(1, 1, at[0], "json", "a"), line(1, 2, at[0], "json", "a"), line(2, 1, at[1], "json", ""), line(2, 2, at[1], "csv", "a"), line(3, 1, at[2], "json", "a"), line(3, 2, at[2], "json", None)]
    shape = "batch_id long, line_no long, landed_at timestamp_ntz, source string, " + ", ".join(f"{c} string" for c in SELLERS.names)
    spark.createDataFrame(lines, shape).write.parquet(f"{tmp_path}/seller_feed.parquet")
    for _ in range(2):  # a second run finds nothing new
        got = staging.stage_json_feeds(spark, str(tmp_path), f"{tmp_path}/store", [SELLERS]).collect()
        assert sorted((r.batch_id, r.line_no, r.disposition) for r in got) == [(1, 1, "new"), (1, 2, "new"), (2, 1, "new"), (3, 1, "duplicate"), (3, 2, "new")]
