"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of text that a Python task holds as Python objects at a time.
SLICE_ROWS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def free_name(rows: DataFrame, name: str) -> str:
    """A column name that the table does not have yet."""
    taken = {c.lower() for c in rows.columns}
    while name in taken:
        name += "_"
    return name


def held_out(key: Column) -> Column:
    """True for the fifth of the rows that no model learns from, by a stable hash of the key."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that long texts are decoded a few at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a public vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
