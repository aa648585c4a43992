"""Token ids in Parquet files that can be read in part.

One row holds one document: its ids as a list column next to a few numbers.  Ids
repeat a lot and are stored by a dictionary; the numbers rise slowly and are
stored as differences.  Row groups are small enough for one task each, and every
page has its bounds in the file's page index, so a reader of a few documents
fetches their pages only, and a reader of lengths never touches the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.texts import read_table, slices, tokenizer_file
from emporium.llm.tokens import ByteEncoder
from emporium.session import work_folder

END = 0  # the id behind each document
STORED = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
# How the files are laid out; sizes in bytes, before compression.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_tokens(docs: DataFrame, vocabulary: bytes, folder: str) -> None:
    """Tokenize the ``text`` of every row and write the ids to ``folder``, in ascending ``doc_id`` order.

    A null text counts as empty and has its end id alone.  Rows without a
    ``doc_id`` come first; rows that share one are all kept, in the order of a
    hash of their texts.  An empty table gives files without rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = ByteEncoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            if batch.num_rows:
                lists = [np.append(encoder(text or ""), np.uint32(END)) for text in batch.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, lists)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists).view(np.int32)))
                columns = [batch.column(0), pa.array(np.full(len(lists), shard), pa.int32()), pa.array(start + ends[:-1]), pa.array(np.diff(ends)), ids]
                start += int(ends[-1])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encode, STORED).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    Filters on ``doc_id`` and unused columns are left to the scan, which skips
    row groups and pages by them.
    """
    stored = spark.read.schema(STORED).parquet(folder)
    shards = stored.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))  # one row for each file
    before = F.sum("tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    return stored.join(F.broadcast(starts), "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """The stored documents with the CRC-32 of their ids, as little-endian 32-bit integers, in place of the ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            values, ends = lists.values.to_numpy().astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of all documents, read the files back and check every row's ids."""
    files = work_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), files)
    return with_checksums(read_tokens(spark, files))
