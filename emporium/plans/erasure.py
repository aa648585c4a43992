"""Erasing the personal data of shoppers from everything that is stored."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.operators import erasure as E
from emporium.operators import warehouse as W
from emporium.plans import refresh
from emporium.plans.loading import stage_all
from emporium.session import work_folder
from emporium.sources.store import StageStore
from emporium.specs import FEEDS, ORDER_ITEMS, ORDERS, USERS

# Stored lines by the table that shows them; repeats within a load are in none.
LINE_TABLES = {"new": "stage", "duplicate": "archive", "collision": "archive", "rejected": "quarantine"}
PERSONAL_FEEDS = {"user": USERS, "order": ORDERS}
PERSONAL_TABLES = ("Dim_User", "Fact_SalesLineItem")


def copy_without_inactive(spark: SparkSession, root: str, into: str, since: date) -> DataFrame:
    """Copy the stage and the warehouse under ``root`` without shoppers whose latest order is older than ``since``.

    Their rows in user tables go; in order and sales tables only the name does, also
    from the original values in the quarantine, so figures that do not show shoppers
    stay the same.  ``into`` takes the place of ``root`` in later loads and refreshes,
    which keep erased names out.  The names remain in ``root`` until its owner
    deletes it.  A copy that stopped midway is repeated into a new folder.  Shoppers
    without a readable order date stay, and a second erasure finds nobody.

    Returns for every table that shows shoppers: table_name, rows_removed,
    rows_cleared (their name became null) and rows_left.
    """
    old, new = StageStore(spark, f"{root.rstrip('/')}/stage"), StageStore(spark, f"{into.rstrip('/')}/stage")
    orders = old.stage(ORDERS)
    if orders is None:
        raise LookupError(f"no orders are staged under {root}")
    old.copy_without(E.inactive_shoppers(W.dim_order(orders, corrected=True), since), list(FEEDS.values()), new)
    erased = new.erased()
    before = refresh.warehouse(spark, root)
    after = before.copy(refresh.warehouse(spark, into), lambda name, rows: E.warehouse_rows(rows, name, erased))

    line_table = F.create_map(*[F.lit(text) for pair in LINE_TABLES.items() for text in pair])[F.col("disposition")]
    counts = [spark.createDataFrame([(f"{p}_{t}",) for p in PERSONAL_FEEDS for t in ("stage", "archive", "quarantine")] + [(t,) for t in PERSONAL_TABLES], "table_name string")]

    def count(rows: DataFrame | None, table, measure: str) -> None:
        if rows is not None:
            counts.append(rows.groupBy(table.alias("table_name")).agg(F.count("*").alias(measure)))

    for prefix, spec in PERSONAL_FEEDS.items():
        table = F.concat(F.lit(f"{prefix}_"), line_table)
        lines = old.lines(spec)
        count(None if lines is None else E.rows_of(lines, E.line_name(spec), erased), table, "rows_removed" if spec is USERS else "rows_cleared")
        count(new.lines(spec), table, "rows_left")
    for name in PERSONAL_TABLES:
        if name in after.folders:
            theirs = E.rows_of(before.latest().table(name), F.col(E.USER_ID), erased)
            count(theirs, F.lit(name), "rows_removed" if name == "Dim_User" else "rows_cleared")
            count(after.table(name), F.lit(name), "rows_left")
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts).where("table_name is not null")
    return every.groupBy("table_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_removed", "rows_cleared", "rows_left")])


def erase_shoppers(spark: SparkSession, feed_dir: str, root: str | None = None, into: str | None = None, since: date = date(2017, 9, 1)) -> DataFrame:
    """Stage users, orders and items, build the tables that show shoppers, and erase the inactive ones from all of them."""
    root, into = root or work_folder(spark, "shoppers"), into or work_folder(spark, "erased")
    store, tables = StageStore(spark, f"{root}/stage"), refresh.warehouse(spark, root)
    stage_all(spark, feed_dir, store, [USERS, ORDERS, ORDER_ITEMS])
    if not tables.latest().folders:
        refresh.build_tables(store, tables, PERSONAL_TABLES)
    return copy_without_inactive(spark, root, into, since)
