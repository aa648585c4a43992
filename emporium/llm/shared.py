"""Near-duplicate documents by a size-aware heavy-light join of their word n-grams.

Two sets are linked when their Jaccard similarity reaches a bound, so they must
share a number of elements that follows from their sizes.  Small sets list all
their subsets of that number of elements: two sets with a subset in common are
linked, whatever else they hold.  Large sets would have too many subsets.  They
scan inverted lists instead, of their rarest elements only, since linked sets
must meet there.  The boundary between small and large is where listing subsets
starts to cost more than scanning.

No group is turned into all its pairs.  Sets that share a subset are linked to
the smallest of them.  In an inverted list every set first meets its most
promising partner; then only pairs that are not yet connected are looked at, and
of these only those that a count of their elements by hash does not rule out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.components import components
from emporium.llm.texts import read_table, slices
from emporium.session import work_folder

WORDS, PERCENT = 4, 85
# Elements are counted in this many cells, which bounds what tasks are told about frequencies.
CELLS, PART_CELLS = 1 << 22, 1 << 16
# Sizes at which listing subsets is considered at all, and the most members that meet in one task's group.
LARGEST_LIGHT, LIST_BLOCK = 20, 1024
COUNTERS = 256
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def ngram_set(text: str, words: int = WORDS) -> np.ndarray:
    """The sorted distinct n-grams of words as 64-bit hashes.

    Words are split at ASCII white space and A-Z are lower-cased.  A text with
    fewer words is one n-gram, and one without words has none.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = min(words, len(parts))
    out = np.full(len(parts) - n + 1, n, np.uint64)
    for i in range(n):
        out = (out ^ (out >> np.uint64(31))) * _MIX[0] + hashes[i : i + len(out)]
    return np.unique((out ^ (out >> np.uint64(29))) * _MIX[1])


def shared_least(a: int, b: int, percent: int = PERCENT) -> int:
    """How many elements sets of these sizes must share to be linked."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(size: int, percent: int = PERCENT) -> range:
    """The numbers of elements that a set may have to share with sets it can link to."""
    return range(-(-percent * size // 100), size + 1)


def subset_keys(tokens: list[int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """All subsets of the sizes that matter, as (size, hash)."""
    return [(k, xxhash.xxh3_64_intdigest(np.array(part, np.int64).tobytes(), k) - (1 << 63)) for k in subset_sizes(len(tokens), percent) for part in combinations(tokens, k)]


def describe_sets(docs: DataFrame, folder: str, words: int = WORDS) -> tuple[DataFrame, Broadcast]:
    """Write every document's set size and hash, and count all elements in cells.

    Returns the sets (``doc_id, text_key, size, set``) and, for tasks, how frequent the
    elements of each cell are on a logarithmic scale.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, names = np.zeros(CELLS, np.uint32), ["doc_id", "text_key", "size", "set", "part", "counts"]
        for batch in slices(batches):
            sets = [ngram_set(t or "", words) for t in batch.column(1).to_pylist()]
            every = np.concatenate(sets) if sets else np.empty(0, np.uint64)
            np.add.at(cells, every % np.uint64(CELLS), np.uint32(1))
            none = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([len(s) for s in sets], pa.int32()), pa.array([set_name(s) for s in sets], pa.int64()), none.cast(pa.int32()), none.cast(pa.binary())], names)
        for part in range(CELLS // PART_CELLS):
            some = cells[part * PART_CELLS : (part + 1) * PART_CELLS]
            if some.any():
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([None], pa.int64()), pa.array([None], pa.int32()), pa.array([None], pa.int64()), pa.array([part], pa.int32()), pa.array([zlib.compress(some.tobytes(), 1)])], names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in slices(batches, 16):
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(float)
        for part, counts in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "counts": [(4 * np.log2(1 + counts)).astype(np.uint8).tobytes()]})

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), text_key(F.col("text"))).mapInArrow(run, "doc_id long, text_key long, size int, set long, part int, counts binary").write.parquet(f"{folder}/sets")
    rows = spark.read.parquet(f"{folder}/sets")
    common = np.zeros(CELLS, np.uint8)
    for row in rows.where("part is not null").select("part", "counts").repartition("part").mapInArrow(add_up, "part int, counts binary").toLocalIterator():
        common[row.part * PART_CELLS : (row.part + 1) * PART_CELLS] = np.frombuffer(row.counts, np.uint8)
    return rows.where("part is null").select("doc_id", "text_key", "size", "set"), spark.sparkContext.broadcast(common)


def text_key(text: Column) -> Column:
    """Tells apart the texts of rows that share an id."""
    return F.xxhash64(text.cast("string"))


def set_name(tokens: np.ndarray) -> int:
    """A 64-bit name that equal sets share."""
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - (1 << 63)


def list_elements(docs: DataFrame, common: Broadcast, folder: str, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Write, for each different set, its rarest elements, its element counts by hash, and small sets whole.

    Sets that can only be linked to equal ones are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = common.value, set()
        for batch in slices(batches):
            rows = []
            for text in batch.column(0).to_pylist():
                tokens = ngram_set(text or "", words)
                n, name = len(tokens), set_name(tokens)
                if n == 0 or 100 * n < percent * (n + 1) or name in seen:
                    continue
                seen.add(name)
                order = np.lexsort((tokens, frequent[tokens % np.uint64(CELLS)]))
                rarest = tokens[order[: n - subset_sizes(n, percent)[0] + 1]].view(np.int64)
                counts = np.bincount((tokens >> np.uint64(40)) % np.uint64(COUNTERS), minlength=COUNTERS)
                few = tokens.view(np.int64) if n <= LARGEST_LIGHT else None
                rows.append({"set": name, "size": n, "rarest": rarest, "counts": np.minimum(counts, 255).astype(np.uint8).tobytes(), "few": few})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("set", pa.int64()), ("size", pa.int32()), ("rarest", pa.list_(pa.int64())), ("counts", pa.binary()), ("few", pa.list_(pa.int64()))]))

    docs.select(F.col("text").cast("string")).mapInArrow(run, "set long, size int, rarest array<long>, counts binary, few array<long>").dropDuplicates(["set"]).write.parquet(f"{folder}/elements")
    return docs.sparkSession.read.parquet(f"{folder}/elements")


def choose_boundary(costs: dict[int, tuple[int, int]], percent: int = PERCENT) -> int:
    """The size up to which listing subsets is cheapest in all.

    ``costs`` has, for each size, the number of sets and of partners that their
    inverted lists hold.
    """
    best, boundary, total = 0, 0, 0
    for size in range(1, LARGEST_LIGHT + 1):
        sets, scanned = costs.get(size, (0, 0))
        total += sets * sum(math.comb(size, k) for k in subset_sizes(size, percent)) - scanned
        if total <= best:
            best, boundary = total, size
    return boundary


def light_links(elements: DataFrame, boundary: int, percent: int = PERCENT) -> DataFrame:
    """Links among sets up to the boundary: each subset's holders to the smallest of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for name, size, few in zip(*(batch.column(i).to_pylist() for i in range(3))):
                keys = subset_keys(few, percent)
                yield pa.RecordBatch.from_pydict({"k": pa.array([k for k, _ in keys], pa.int32()), "subset": pa.array([h for _, h in keys], pa.int64()), "size": pa.array([size] * len(keys), pa.int32()), "set": pa.array([name] * len(keys), pa.int64())})

    small = elements.where(F.col("size") <= boundary).select("set", "size", F.array_sort("few").alias("few")).mapInArrow(run, "k int, subset long, size int, set long")
    least = small.groupBy("k", "subset").agg(F.min(F.struct("size", "set")).alias("least"))
    need = F.ceil(percent * (F.col("size") + F.col("least.size")) / (100 + percent))
    return small.join(least, ["k", "subset"]).where((F.col("set") != F.col("least.set")) & (F.col("k") >= need)).select(F.col("set").alias("a"), F.col("least.set").alias("b"))


def groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Groups of neighbouring rows that agree in the first ``keys`` columns."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch]).combine_chunks()
        columns = [table.column(i).to_numpy() for i in range(keys)]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in columns])) + 1
        start = 0
        for end in changes.tolist():
            if end - start > 1:
                yield table.slice(start, end - start)
            start = end
        rest = table.slice(start)
    if rest is not None and rest.num_rows > 1:
        yield rest


def candidates(lists: DataFrame, boundary: int, best_only: bool, percent: int = PERCENT) -> DataFrame:
    """Pairs of sets that meet in an inverted list, belong to different tops, and may be linked.

    With ``best_only`` each set brings at most its most promising partner from
    a list.  Pairs of two small sets are left to their subsets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches, 3):
            low, high = group.column(1)[0].as_py(), group.column(2)[0].as_py()
            name, size, top, block = (group.column(c).to_numpy() for c in ("set", "size", "top", "block"))
            counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint8).reshape(-1, COUNTERS)
            full = counts.max(axis=1) == 255
            left, right = [], []
            most_spare, partner = np.full(len(name), -1), np.zeros(len(name), np.int64)
            for i in range(len(name)):
                if low != high and block[i] != low:
                    continue
                other = np.flatnonzero((block == high) & (top != top[i]) & (np.maximum(size, size[i]) > boundary) & (100 * np.minimum(size, size[i]) >= percent * np.maximum(size, size[i])))
                if low == high and not best_only:
                    other = other[other > i]
                if len(other):
                    most = np.minimum(counts[other], counts[i]).sum(axis=1, dtype=np.int64)
                    most[full[other] | full[i]] = 1 << 40
                    spare = most * (100 + percent) - percent * (size[other].astype(np.int64) + size[i])
                    other, spare = other[spare >= 0], spare[spare >= 0]
                    if best_only and low != high:  # sets of the upper block have a best partner too
                        better = spare > most_spare[other]
                        most_spare[other[better]], partner[other[better]] = spare[better], name[i]
                    if best_only and len(other):
                        other = other[[np.argmax(spare)]]
                    left.append(np.full(len(other), name[i]))
                    right.append(name[other])
            if left:
                left.append(partner[most_spare >= 0])
                right.append(name[most_spare >= 0])
                a, b = np.concatenate(left), np.concatenate(right)
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    columns = lists.select("element", "low", "high", "set", "size", "top", "block", "counts")
    return columns.repartition("element", "low", "high").sortWithinPartitions("element", "low", "high").mapInArrow(run, "a long, b long").distinct()


def packed(tokens: np.ndarray) -> bytes:
    """The upper five bytes of each element: enough to tell those of two sets apart."""
    return tokens.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def marked(sets: DataFrame) -> Broadcast:
    """A table of fixed size that is true in the cell of every given ``set``, and in few others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, bool)
        for batch in batches:
            cells[batch.column(0).to_numpy() % CELLS] = True
        yield pa.RecordBatch.from_pydict({"cells": [zlib.compress(np.packbits(cells).tobytes(), 1)]})

    cells = np.zeros(CELLS // 8, np.uint8)
    for row in sets.select("set").mapInArrow(run, "cells binary").toLocalIterator():
        cells |= np.frombuffer(zlib.decompress(row.cells), np.uint8)
    return sets.sparkSession.sparkContext.broadcast(np.unpackbits(cells).astype(bool))


def whole_sets(docs: DataFrame, wanted: Broadcast, words: int) -> DataFrame:
    """All elements of the sets that are marked as wanted, and of a few more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            rows = []
            for text in batch.column(0).to_pylist():
                tokens = ngram_set(text or "", words)
                name = set_name(tokens)
                if wanted.value[name % CELLS] and name not in seen:
                    seen.add(name)
                    rows.append({"set": name, "tokens": packed(tokens)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("set", pa.int64()), ("tokens", pa.binary())]))

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "set long, tokens binary")


def confirmed(pairs: DataFrame, tokens: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs whose sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            x, y = unpacked(a.as_py()), unpacked(b.as_py())
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    first = tokens.select(F.col("set").alias("a"), F.col("tokens").alias("x"))
    second = tokens.select(F.col("set").alias("b"), F.col("tokens").alias("y"))
    return pairs.join(first, "a").join(second, "b").where(similar("x", "y")).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, folder: str | None = None) -> DataFrame:
    """Every row's ``doc_id`` with the size of its set and the smallest id its links reach.

    Null and empty texts are linked with nothing, not even each other.  Equal
    sets are linked.  Null ids take part but name no component unless alone.
    ``kept`` is true for one text of each component, that of the smallest id;
    where rows share an id, ``text_key`` tells which of them is meant.
    """
    spark, folder = docs.sparkSession, folder or work_folder(docs.sparkSession, "near-duplicates")
    sets, common = describe_sets(docs, folder, words)
    elements = list_elements(docs, common, folder, words, percent)

    entries = elements.select("set", "size", F.explode("rarest").alias("element"))
    # Copies meet in many lists; of the lists with the same members one is enough.
    lists = entries.groupBy("element").agg(F.count("*").alias("members"), F.bit_xor("set").alias("x"), F.bit_xor(F.xxhash64("set")).alias("y")).where("members > 1")
    lists = lists.groupBy("members", "x", "y").agg(F.min("element").alias("element"))
    entries.join(lists.select("element", "members"), "element").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    by_size = entries.where(F.col("size") <= LARGEST_LIGHT).groupBy("size").agg(F.countDistinct("set").alias("sets"), F.sum("members").alias("scanned"))
    boundary = choose_boundary({r.size: (r.sets, r.scanned) for r in by_size.collect()}, percent)
    links = light_links(elements, boundary, percent)

    large = entries.where(100 * F.col("size") >= percent * (boundary + 1))
    blocks = F.ceil(F.col("members") / LIST_BLOCK).cast("int")
    dealt = large.withColumn("block", F.pmod(F.xxhash64("set"), blocks).cast("int")).withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
    counts = elements.select("set", "counts").join(large.select("set"), "set", "left_semi")

    candidates(dealt.withColumn("top", F.col("set")).join(counts, "set"), boundary, True, percent).write.parquet(f"{folder}/first-pairs")
    first = spark.read.parquet(f"{folder}/first-pairs")
    # Every set that may be linked to any other brought a partner, so these are all that need comparing.
    met = first.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    whole_sets(docs, marked(met), words).join(met, "set", "left_semi").dropDuplicates(["set"]).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")

    links.union(confirmed(first, tokens, percent)).write.parquet(f"{folder}/first-links")
    links = spark.read.parquet(f"{folder}/first-links")
    tops = components(links).select(F.col("node").alias("set"), "top")
    placed = dealt.join(counts, "set").join(tops, "set", "left").withColumn("top", F.coalesce("top", "set"))
    second = confirmed(candidates(placed, boundary, False, percent), tokens, percent)
    tops = components(links.union(second)).select(F.col("node").alias("set"), "top").checkpoint()

    named = sets.where("size > 0").join(tops, "set", "left").select("doc_id", "text_key", "size", F.coalesce("top", "set").alias("top"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    least = named.groupBy("top").agg(F.min("doc_id").alias("component_id"), F.min(place).alias("first"))
    linked = named.join(least, "top").select("doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id", "text_key", (place == F.col("first")).alias("kept"))
    return linked.union(sets.where("size = 0").select("doc_id", F.lit(0).cast("long"), "doc_id", "text_key", F.lit(True)))


def link_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
