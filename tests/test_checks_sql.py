"""The primary-key check against its plain SQL, run by DuckDB over the same raw feeds."""

import duckdb

from emporium.operators.checks import PRIMARY_KEY_VIOLATIONS_SQL
from emporium.plans import checks
from emporium.specs import FEEDS


def _norm(rows):
    return sorted((f, tuple("\x00null" if k is None else k for k in key), int(n), int(v)) for f, key, n, v in rows)


def test_primary_key_check_matches_sql(spark, odd):
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM '{odd}/{feed}.parquet'")
    want = con.execute(PRIMARY_KEY_VIOLATIONS_SQL).fetchall()
    got = [(r["feed"], r["key_value"], r["lines"], r["versions"]) for r in checks.check_primary_key(spark, odd).collect()]
    assert _norm(got) == _norm(want)
