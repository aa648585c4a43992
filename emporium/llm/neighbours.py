"""Nearest neighbours by inner product with randomly rotated one-bit codes.

A vector is turned by a random rotation and keeps one sign bit for each
dimension, its length, and how well its signs fit its direction.  From these an
inner product is estimated with a bound on its error.  Only vectors whose upper
bound reaches the best lower bounds are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.texts import read_table
from emporium.session import checkpoint_root

NEAREST = 20
# Width of the error bounds in standard deviations of the estimate.
CONFIDENCE = 2.5
# Components of the vectors and of the queries that meet in one task at a time.
BLOCK_VECTORS, BLOCK_QUERIES = 1 << 21, 1 << 19
# Queries whose estimates are worked out together.
TOGETHER = 16


def rotation(dimension: int, seed: int = 7) -> np.ndarray:
    turned, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimension, dimension)))
    return (turned * np.sign(np.diag(r))).astype(np.float32)


def matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def encode_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """The index: every usable row of ``vec_id`` and ``embedding`` with its code.

    Rows without an id take no part, nor do vectors that are null, zero, of
    another dimension, or hold null or non-finite components.  Of several
    vectors with one id the smallest counts.  Components keep their precision,
    those that are no floating-point numbers become doubles.
    """
    given = vectors.schema["embedding"].dataType.simpleString()
    kind = given if given == "array<float>" else "array<double>"
    usable = (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("vector"))
        .where(f"vec_id is not null and size(vector) = {dimension}")
        .where("forall(vector, x -> x is not null and not isnan(x) and abs(x) < float('infinity')) and exists(vector, x -> x <> 0)")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimension)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(1), dimension).astype(float)
                largest = np.abs(x).max(axis=1)
                length = largest * np.linalg.norm(x / largest[:, None], axis=1)
                turned = (x / length[:, None]) @ turn
                fit = np.abs(turned).sum(axis=1) / math.sqrt(dimension)
                codes = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
                columns = [batch.column(0), batch.column(1), pa.array(codes, pa.binary()), pa.array(length), pa.array(fit, pa.float32())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", "code", "length", "fit"])

    return usable.mapInArrow(encode, f"vec_id long, vector {kind}, code binary, length double, fit float")


def search_block(index: pa.Table, queries: pa.Table, dimension: int, nearest: int, confidence: float) -> pa.Table:
    """The ``nearest`` of an index block for each query, with exact inner products.

    Estimates are of queries of length one and vectors of at most that length,
    which leaves their order as it is.
    """
    ids, query_ids = index["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    vectors = matrix(index["vector"].combine_chunks(), dimension)
    wanted = matrix(queries["vector"].combine_chunks(), dimension).astype(float)
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(ids) and len(query_ids):
        codes = np.frombuffer(b"".join(index["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        length, fit = index["length"].to_numpy(), np.clip(index["fit"].to_numpy().astype(float), 1e-6, 1)
        length = length / length.max()
        signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
        signs *= (length / fit / math.sqrt(dimension)).astype(np.float32)[:, None]
        # The last term covers the rounding of the estimates.
        error = (confidence * length * np.sqrt(1 - fit**2) / fit / math.sqrt(max(1, dimension - 1)) + 1e-5).astype(np.float32)
        unit = wanted / np.abs(wanted).max(axis=1, keepdims=True)
        turned = (unit / np.linalg.norm(unit, axis=1, keepdims=True) @ rotation(dimension)).astype(np.float32)
        order = np.argsort(ids)
        own = order[np.minimum(np.searchsorted(ids, query_ids, sorter=order), len(ids) - 1)]
        for start in range(0, len(query_ids), TOGETHER):
            for i, guess in enumerate(turned[start : start + TOGETHER] @ signs.T, start):
                low, itself = guess - error, ids[own[i]] == query_ids[i]
                if itself:
                    low[own[i]] = -np.inf
                least = np.partition(low, len(low) - nearest)[len(low) - nearest] if len(low) > nearest else -np.inf
                near = np.flatnonzero(guess + error >= least)
                if itself:
                    near = near[near != own[i]]
                score = vectors[near].astype(float) @ wanted[i]
                best = np.lexsort((ids[near], -score))[:nearest]
                out.append((np.full(len(best), query_ids[i]), ids[near][best], score[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.array([], t) for t in ("i8", "i8", "f8")]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def search(index: DataFrame, queries: DataFrame, dimension: int, nearest: int = NEAREST, confidence: float = CONFIDENCE) -> DataFrame:
    """The ``nearest`` vectors of every query, which are rows of an index too.

    Both sides are dealt into blocks of bounded size, and each pair of blocks is
    one task's group.  A query does not find its own id; ties go to smaller ids.
    """
    parts, blocks = (-(-max(1, df.count() * dimension) // size) for df, size in ((index, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = index.withColumn("part", deal(parts)).withColumn("block", every(blocks))
    right = queries.select("vec_id", "vector").withColumn("block", deal(blocks)).withColumn("part", every(parts))

    def meet(index: pa.Table, queries: pa.Table) -> pa.Table:
        return search_block(index, queries, dimension, nearest, confidence)

    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def usual_dimension(vectors: DataFrame) -> int:
    """The most frequent number of components; 1 for an empty table."""
    row = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return max(1, row.n) if row else 1


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, searched among all."""
    checkpoint_root(spark)
    vectors = read_table(spark, folder, "embeddings")
    dimension = usual_dimension(vectors)
    index = encode_vectors(vectors, dimension).checkpoint()
    return search(index, index.where("vec_id % 20 = 0"), dimension)
