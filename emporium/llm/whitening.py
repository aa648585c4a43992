"""Whitening of embeddings: uncorrelated components of variance one.

The covariance comes from integer sums over all vectors, so it does not depend on
how they are spread over tasks.  Its eigenvectors are found in single precision
and then corrected in extended precision by a few matrix products (the iteration
of Ogita and Aishima).  Where eigenvalues lie too close together for that, their
eigenvectors are first turned by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
LIMIT = 2.0**50  # fixed-point entries beyond this are cut to it
WHITENED = "vec_id long, deviation long, whitened array<double>"


def fixed_point(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """Every usable row of ``vec_id`` and ``embedding``, its entries c as integers floor(scale * c) + offset.

    Vectors that are null, empty, or hold null or non-finite entries are left out,
    and so are those of another length than most.  Repeated rows all count.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where("size(vector) > 0 and forall(vector, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
    usual = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    entry = lambda c: F.floor(F.greatest(F.least(c * scale, F.lit(LIMIT)), F.lit(-LIMIT))) + offset
    return usable.where(F.size("vector") == (usual.n if usual else 0)).select("vec_id", F.transform("vector", entry).alias("vector"))


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors; each task sends one row for each entry of the result."""
    name = "long" if kind is np.int64 else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(b.column(0))) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().astype(kind))], ["cell", "value"])

    cells = rows.select("vector").mapInArrow(run, f"cell long, value {name}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy(kind)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(x: np.ndarray) -> np.ndarray:
    return x.T @ x


def corrected_eigenvectors(matrix: np.ndarray, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix, right to double precision."""
    size = max(float(np.abs(matrix).max()), np.finfo(float).tiny)
    a = matrix.astype(np.longdouble) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(turns):
        excess = np.eye(len(a)) - x.T @ x
        turned = x.T @ a @ x
        turned = (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(excess))
        order = np.argsort(-values, kind="stable")
        if (order != np.arange(len(a))).any():
            x = x[:, order]
            continue
        doubt = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + np.linalg.norm(excess.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > doubt
        step = np.where(apart, (turned + values[None, :] * excess) / np.where(apart, gaps, 1), excess / 2)
        x = x + x @ step
        if np.abs(step).max() < 1e-17:
            break
        for close in np.split(np.arange(len(a)), np.flatnonzero(np.diag(apart, 1)) + 1):
            if len(close) > 1:  # told apart by what they differ in from their mean
                part = x[:, close]
                small = part.T @ (a @ part) - values[close].mean() * (part.T @ part)
                scale = max(float(np.abs(small).max()), np.finfo(float).tiny)
                x[:, close] = part @ np.linalg.eigh((small / scale).astype(float))[1][:, ::-1]
    x = x / np.sqrt((x * x).sum(axis=0))
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    return (values * size).astype(float), x.astype(float)


@dataclass
class Whitening:
    """What whitens a vector: its centre in two parts, and the scaled components."""

    rows: int
    near: np.ndarray  # the mean, rounded to integers
    rest: np.ndarray  # sums of what the mean is above it
    components: np.ndarray
    explained: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.near) - self.rest / self.rows) @ self.components


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of fixed-point vectors, fitted to all of them; None for an empty table.

    Components without variance are left out, so there may be fewer than asked for.
    """
    totals = _summed(vectors, lambda x: np.append(x.sum(axis=0), len(x)), np.int64)
    if not len(totals):
        return None
    rows, sums = int(totals[-1]), totals[:-1]
    near = (2 * sums + rows) // (2 * rows)
    rest = sums - near * rows
    products = _summed(vectors, lambda x: _products((x - near).astype(float)), float).reshape(len(near), -1)
    shift = (rest / rows).astype(np.longdouble)
    covariance = products.astype(np.longdouble) / rows - np.outer(shift, shift)
    values, found = corrected_eigenvectors(covariance)
    used = np.flatnonzero(values > max(values[0], 0) * len(values) * np.finfo(float).eps)[:components]
    total = float(np.trace(covariance)) or 1.0
    return Whitening(rows, near, rest, found[:, used] / np.sqrt(values[used]), values[used] / total)


def deviations(x: np.ndarray, whitening: Whitening) -> pa.Array:
    """Squared distance of each vector from the mean, times the squared number of rows; null beyond 64 bits."""
    apart = (x - whitening.near) * whitening.rows - whitening.rest
    exact, about = (apart * apart).sum(axis=1), np.square(apart.astype(float)).sum(axis=1)
    return pa.array(exact, pa.int64(), mask=about >= 2.0**63)


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each fixed-point vector and component, numbered from 1 by falling variance.

    ``whitened`` is the centred vector's part along the component, with variance one
    over all rows; ``explained`` the component's share of the variance; ``deviation``
    the vector's squared distance from the mean times the squared number of rows ``n``;
    ``identity_error`` how far the covariance of the whitened rows, measured over all
    of them, is from the identity at most.  An empty table gives no rows.
    """
    fitted = fit(vectors, components)
    count = len(fitted.explained) if fitted else 0
    error = 0.0
    if count:
        measured = _summed(vectors, lambda x: _products(fitted(x)), float).reshape(count, count) / fitted.rows
        error = float(np.abs(measured - np.eye(count)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and count:
                x = _matrix(batch.column(1))
                flat = pa.array(fitted(x).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, count), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column(0), deviations(x, fitted), lists], ["vec_id", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(s)) for s in fitted.explained]) if count else F.array(F.lit(0.0))
    rows = vectors.select("vec_id", "vector").mapInArrow(run, WHITENED).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.rows if fitted else 0).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
