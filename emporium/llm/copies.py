"""Exact copies, found with an extendible-hash index on shared files.

Texts are equal when nothing but white space tells them apart.  A directory of
hash prefixes leads every text to its bucket: where a bucket would hold too many
entries, the directory doubles and the bucket splits by the next bit of the hash.
Within a bucket, texts with one hash form a chain, and their bytes decide which
of them are copies.  A bucket has one owner task, which writes its range of keys
to shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import read_table
from emporium.session import work_folder

BUCKET_ENTRIES = 4096
# The directory is sent to every task: at most 2^18 slots, a few MB. Buckets hold more entries beyond that.
DEEPEST = 18
# A rank of texts: more code points first, then the smaller id.
_RANK = "cast(char_length(text) as decimal(10,0)) * 18446744073709551616BD + (9223372036854775807BD - cast(doc_id as decimal(20,0)))"
_RANKED_ID = "cast(9223372036854775807BD - rank % 18446744073709551616BD as bigint)"


def normalized(text: Column) -> Column:
    """The text without spaces, tabs, line and page breaks; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\v\f\r", "")


def hashed(text: Column) -> Column:
    """The key of a text; different texts may share one."""
    return F.xxhash64(text)


def build_directory(keys: DataFrame, entries: int, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The directory for ``entries`` rows of different ``key`` hashes, and its depth in bits.

    Returns a row for each of the 2^depth ``slot``s with the ``bucket`` that it
    leads to.  Several slots share a bucket that need not split as far.
    """
    depth = min(DEEPEST, max(0, (entries // bucket_entries).bit_length()) + 3)
    bucket_entries = max(bucket_entries, entries >> (DEEPEST - 3))
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - depth).alias("slot")).count()
    levels = (
        slots.select(F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("bits"), "slot", "count")
        .groupBy("bits", F.expr(f"shiftright(slot, {depth} - bits)").alias("prefix"))
        .agg((F.sum("count") > bucket_entries).alias("overfull"))
    )
    above = levels.where("overfull").select((F.col("bits") + 1).alias("bits"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    buckets = levels.join(above, ["bits", "prefix"], "left_semi").union(levels.where("bits = 0")).where(f"not overfull or bits = {depth}")
    # A bucket is named by its first slot.
    first = F.expr(f"shiftleft(prefix, {depth} - bits)")
    last = F.expr(f"shiftleft(prefix + 1, {depth} - bits) - 1")
    return buckets.select(F.explode(F.sequence(first, last)).alias("slot"), first.alias("bucket")), depth


def routed(docs: DataFrame, directory: DataFrame, depth: int) -> DataFrame:
    """Every row with its normalized text ``same``, its ``key`` and the ``bucket`` that the directory leads to."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = rows.withColumn("same", normalized(F.col("text"))).withColumn("key", hashed(F.col("same")))
    return keyed.withColumn("slot", F.shiftrightunsigned("key", 64 - depth)).join(F.broadcast(directory), "slot").drop("slot")


def build_index(docs: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame, int]:
    """Write the index of all texts below ``folder``; returns it with its directory and that one's depth.

    An entry has the ``bucket``, the ``key``, the ``text_sha256`` of the
    normalized text, the ``keep_id`` of the row to keep (longest original text,
    then smallest id) and the ``group_size``.  Copies collapse before any text
    moves, so a text that a third of all rows hold weighs no more than others.
    """
    spark = docs.sparkSession
    docs.select(hashed(normalized(F.col("text").cast("string"))).alias("key")).distinct().write.parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    directory, depth = build_directory(keys, keys.count(), bucket_entries)
    directory.write.parquet(f"{folder}/directory")
    directory = spark.read.parquet(f"{folder}/directory")
    chains = routed(docs, directory, depth).groupBy("bucket", "key", "same").agg(F.expr(f"max({_RANK})").alias("rank"), F.count("*").alias("group_size"))
    entries = chains.select("bucket", "key", F.sha2("same", 256).alias("text_sha256"), F.expr(_RANKED_ID).alias("keep_id"), "group_size")
    entries.repartition("bucket").sortWithinPartitions("bucket", "key").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index"), directory, depth


def find_copies(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Every row's ``doc_id`` with its group of equal texts and whether it stays.

    Null and empty texts are one group.  A row without an id stays only if none
    of its group has one; rows that repeat an id and a text share its fate.
    """
    index, directory, depth = build_index(docs, folder or work_folder(docs.sparkSession, "copies"))
    rows = routed(docs, directory, depth).select("doc_id", "bucket", "key", F.sha2("same", 256).alias("text_sha256"))
    return rows.join(index, ["bucket", "key", "text_sha256"]).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts among all documents."""
    return find_copies(read_table(spark, folder, "documents"))
