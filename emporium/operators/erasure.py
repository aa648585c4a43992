"""Erasing shoppers from feed lines and warehouse tables.

User lines of an erased shopper go; order and sales rows stay and lose only the
name.  Erased shoppers are known by a digest of their name, so that lines which
are delivered again can be told without keeping any name.  Sets of digests grow
with the shoppers, so all joins with them are left to the planner.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import cleaning as C
from emporium.specs import USERS, FeedSpec

NAME, USER_ID, DIGEST = "user_name", "UserID", "shopper_digest"
_ERASED = "_erased"


def shopper_digest(name: Column) -> Column:
    """Tells shoppers apart by their name as the stage keeps it, cut to its width."""
    return F.sha2(C.cut(name, USERS.column(NAME).width), 256)


def inactive_shoppers(dim_order: DataFrame, since: date) -> DataFrame:
    """Digests of the shoppers of an order dimension whose latest order is older than ``since``."""
    latest = dim_order.where(F.col(USER_ID).isNotNull()).groupBy(USER_ID).agg(F.max("OrderDate").alias("latest"))
    return latest.where(F.col("latest") < F.lit(since)).select(shopper_digest(F.col(USER_ID)).alias(DIGEST))


def rows_of(rows: DataFrame, name: Column, erased: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of erased shoppers, or with ``left_anti`` all others; ``erased`` holds each digest once."""
    return rows.withColumn(DIGEST, shopper_digest(name)).join(erased, DIGEST, how).drop(DIGEST)


def _cleared(rows: DataFrame, name: str, erased: DataFrame, values: dict[str, Column]) -> DataFrame:
    """All rows, with other ``values`` in those of erased shoppers."""
    marked = rows.withColumn(DIGEST, shopper_digest(F.col(name))).join(erased.withColumn(_ERASED, F.lit(True)), DIGEST, "left")
    changed = {c: F.when(F.col(_ERASED), value).otherwise(F.col(c)) for c, value in values.items()}
    return marked.withColumns(changed).select(*rows.columns)


def delivered_lines(lines: DataFrame, spec: FeedSpec, erased: DataFrame) -> DataFrame:
    """Feed lines as delivered, without what is erased."""
    if NAME not in lines.columns:
        return lines
    if spec.key == (NAME,):
        return rows_of(lines, F.col(NAME), erased, "left_anti")
    return _cleared(lines, NAME, erased, {NAME: F.lit(None)})


def _originals(spec: FeedSpec) -> Column:
    return F.from_json("raw", ", ".join(f"`{c}` string" for c in spec.names))


def line_name(spec: FeedSpec) -> Column:
    """The shopper a staged line names; where an over-wide name failed, it stands among the original values."""
    return F.coalesce(F.col(NAME), _originals(spec)[NAME])


def staged_lines(lines: DataFrame, spec: FeedSpec, erased: DataFrame) -> DataFrame:
    """Staged lines of any disposition, without what is erased.

    A cleared line gets the digest and the original values that it would have had
    if it had come without the name, so that the same line without it is a duplicate.
    """
    if NAME not in spec.names:
        return lines
    if spec.key == (NAME,):
        return rows_of(lines, line_name(spec), erased, "left_anti")
    values = [(F.lit(None).cast("string") if c.name == NAME else F.col(c.name), c.kind) for c in spec.columns]
    kept = F.struct(*[(F.lit(None).cast("string") if c == NAME else _originals(spec)[c]).alias(c) for c in spec.names])
    raw = F.when(F.col("raw").isNotNull(), F.to_json(kept, {"ignoreNullFields": "false"}))
    return _cleared(lines, NAME, erased, {NAME: F.lit(None), "row_hash": C.row_digest(values), "raw": raw})


def warehouse_rows(rows: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """A warehouse table without what is erased: shoppers' own rows go, elsewhere their id becomes null."""
    if USER_ID not in rows.columns:
        return rows
    if table == "Dim_User":
        return rows_of(rows, F.col(USER_ID), erased, "left_anti")
    return _cleared(rows, USER_ID, erased, {USER_ID: F.lit(None)})
