"""Integrity and quality checks that return the offending rows.

Parquet tables enforce no constraints, so keys, references, declared limits
and date shapes are checked by queries.  Each check is one scan of its input
plus, at most, one shuffle: groupings use map-side partial aggregation, so a
key or value that holds a large share of the rows collapses before it is
shuffled, and reference checks are anti-joins that adaptive execution may
broadcast (when the dimension turns out small) or split (when a fact key is
hot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import cleaning as C
from emporium.functions import dates
from emporium.operators.lookup import rows_with
from emporium.specs import INT, KEYED_FEEDS, TEXT, FeedSpec

_LINE_ID = ("batch_id", "line_no", "landed_at")


def _raw(lines: DataFrame, name: str) -> Column:
    return F.col(name) if name in lines.columns else F.lit(None).cast("string")


def primary_key_violations(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw keys held by several lines of the whole feed, or with a null part.

    ``versions`` counts the distinct combinations of the data columns among
    the key's lines, null counting as a value (a digest of the raw texts
    stands for the combination).
    """
    digest = C.row_digest([(_raw(lines, c), TEXT) for c in spec.names])
    keyed = lines.select(
        F.array(*[_raw(lines, k) for k in spec.key]).alias("key_value"),
        F.greatest(*[_raw(lines, k).isNull() for k in spec.key], F.lit(False)).alias("_null_part"),
        digest.alias("_digest"),
    )
    grouped = keyed.groupBy("key_value").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("_digest").alias("versions"),
        F.max("_null_part").alias("_null_part"),
    )
    return grouped.where((F.col("lines") > 1) | F.col("_null_part")).select(
        F.lit(spec.feed).alias("feed"), "key_value", "lines", "versions"
    )


# The sales line references checked against the dimensions: reference name,
# fact column, dimension key column.
SALES_REFERENCES = (
    ("order", "OrderID", "OrderID"),
    ("product", "ProductID", "ProductID"),
    ("user", "UserID", "UserID"),
    ("seller", "SellerID", "SellerID"),
    ("time", "TimeKey", "TimeKey"),
)


def foreign_key_violations(fact_sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Sales lines whose non-null reference is absent from its dimension.

    ``dims`` maps each reference name (order, product, user, seller, time) to
    its dimension.  Each dimension is one join that marks the lines it knows;
    small ones are broadcast.  Only missing references become rows.
    """
    marked = fact_sales.select("LineItemNumber", *[F.col(column) for _, column, _ in SALES_REFERENCES])
    missing = []
    for name, column, dim_column in SALES_REFERENCES:
        known = dims[name].select(F.col(dim_column).alias(f"_{name}")).where(F.col(f"_{name}").isNotNull()).distinct()
        marked = marked.join(known, F.col(column) == F.col(f"_{name}"), "left")
        lost = F.col(column).isNotNull() & F.col(f"_{name}").isNull()
        missing.append(F.when(lost, F.struct(F.lit(name).alias("reference"), F.col(column).cast("string").alias("value"))))
    failed = marked.select("OrderID", "LineItemNumber", F.explode(F.array_compact(F.array(*missing))).alias("_r"))
    return failed.select("OrderID", "LineItemNumber", "_r.reference", "_r.value")


def key_violation_count(table: DataFrame, key: list[str]) -> DataFrame:
    """One row: how many rows have a null key part or share their key.

    Equal keys have equal hashes, so only rows whose hash comes again are compared by key.
    """
    null_part = F.greatest(*[F.col(k).isNull() for k in key], F.lit(False))
    rows = table.select(*key, null_part.alias("_null"), F.xxhash64(*key).alias("_hash"))
    whole = rows.where(~F.col("_null"))
    again = whole.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    suspects = rows.where("_null").unionByName(rows_with(whole, again, "_hash"))
    per_key = suspects.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.max("_null").alias("_null"))
    return per_key.agg(
        F.coalesce(F.sum(F.when((F.col("_n") > 1) | F.col("_null"), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("key_violations")
    )


def column_limit_violations(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw values longer than their declared width, or integers outside 32 bits.

    Every column is tested where the line is read; only problems become rows.
    """
    checks = []
    for col in spec.columns:
        raw = _raw(lines, col.name)
        problem = None
        if col.width is not None:
            problem = F.when(C.too_long(raw, col.width), F.lit("too_long"))
        if col.kind == INT:
            out = F.when(C.int_out_of_range(raw), F.lit("out_of_range"))
            problem = out if problem is None else F.coalesce(problem, out)
        if problem is None:
            continue
        found = F.struct(F.lit(col.name).alias("column_name"), problem.alias("problem"), F.length(raw).cast("int").alias("length"))
        checks.append(F.when(problem.isNotNull(), found))
    flagged = lines.select(*_LINE_ID, F.explode(F.array_compact(F.array(*checks))).alias("c"))
    return flagged.select(
        F.lit(spec.feed).alias("feed"),
        *_LINE_ID,
        "c.column_name",
        "c.problem",
        "c.length",
    )


# Date columns of the raw feeds and the shape each one is written in.
DATE_COLUMNS = {
    "order_feed": (
        ("order_date", "us"),
        ("order_approved_date", "us"),
        ("pickup_date", "us"),
        ("delivered_date", "us"),
        ("estimated_time_delivery", "us"),
    ),
    "order_item_feed": (("pickup_limit_date", "iso"),),
    "feedback_feed": (("feedback_form_sent_date", "iso"), ("feedback_answer_date", "iso")),
}


def date_quality(lines: DataFrame, feed: str) -> DataFrame:
    """Per date column and outcome (null, blank, valid, impossible, other), the line count."""
    outcomes = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), dates.date_outcome(_raw(lines, name), shape).alias("outcome"))
            for name, shape in DATE_COLUMNS[feed]
        ]
    )
    per_value = lines.select(F.explode(outcomes).alias("o")).select("o.column_name", "o.outcome")
    return per_value.groupBy("column_name", "outcome").agg(F.count(F.lit(1)).alias("lines")).select(
        F.lit(feed).alias("feed"), "column_name", "outcome", "lines"
    )


def orphan_items(stage_item: DataFrame, stage_order: DataFrame) -> DataFrame:
    """Staged items the sales fact leaves out: no staged order, or a bad order date.

    The stage holds one row per order id, so the left join keeps one row per
    item; items whose order counts are the fact rows and are dropped.
    """
    orders = stage_order.select(
        F.col("order_id").alias("_oid"),
        dates.us_datetime_counts(F.col("order_date")).alias("_counts"),
    )
    joined = stage_item.select("order_id", "order_item_id").join(
        orders, F.col("order_id") == F.col("_oid"), "left"
    )
    return joined.where(~F.coalesce(F.col("_counts"), F.lit(False))).select(
        "order_id",
        "order_item_id",
        F.when(F.col("_oid").isNull(), F.lit("no_order")).otherwise(F.lit("bad_order_date")).alias("reason"),
    )


def _primary_key_sql(spec: FeedSpec) -> str:
    keys = ", ".join(spec.key)
    values = ", ".join(spec.names)
    null_part = " OR ".join(f"{k} IS NULL" for k in spec.key)
    return (
        f"SELECT '{spec.feed}' AS feed, [{keys}] AS key_value, count(*) AS lines, "
        f"count(DISTINCT row({values})) AS versions FROM {spec.feed} "
        f"GROUP BY {keys} HAVING count(*) > 1 OR bool_or({null_part})"
    )


# Plain SQL (DuckDB dialect) of the primary-key check over the raw feed tables,
# one SELECT per keyed feed; the tests compare it with primary_key_violations.
PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_primary_key_sql(s) for s in KEYED_FEEDS)
