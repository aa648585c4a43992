"""Columns over arrays of text spans, which finders return as structs of kind, start and end.

Positions count code points; the end is exclusive.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"
FOUND = f"struct<base: {SPANS}, spans: {SPANS}>"

_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def arrow_spans(rows: list[list[tuple[str, int, int]]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in rows], _SPANS)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of all spans in their order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
