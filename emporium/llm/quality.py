"""Text quality by kernel ridge regression on document statistics.

Random Fourier features stand in for a Gaussian kernel, so the fit needs only
sums over the labelled rows: each partition adds up its share of the normal
equations.  The sums are kept by fold, which gives scores that no row had a part
in; isotonic regression on these turns scores into probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import held_out, read_table
from emporium.session import checkpoint_root

# Labelled rows that are learned from; a sample by a hash of the id if there are more.
FIT_ROWS = 200_000
FEATURES, BANDWIDTH, RIDGE, FOLDS = 256, 4.0, 1e-3, 5
GOOD = 0.3

SIGNS = re.compile(r"""[^\w\s.,;:'"()-]""")
STATISTICS = (
    "length", "word_length", "distinct_words", "repeated_words", "capitals", "digits", "signs", "sign_runs", "stops", "commas", "breaks", "repeated_lines", "lone_signs",
)


def statistics(text: str) -> list[float]:
    """What the classifier sees of a text; an empty text has statistics too.

    Shares enter as square roots, which spreads small ones.
    """
    words, lines = text.split(), text.split("\n")
    chars, count = max(1, len(text)), max(1, len(words))
    ascii_counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    signs = SIGNS.findall(text)
    shares = [
        len(set(words)) / count,
        sum(a == b for a, b in zip(words, words[1:])) / count,
        sum(w.isupper() for w in words) / count,
        ascii_counts[48:58].sum() / chars,
        len(signs) / count,
        sum(text.count(2 * s) for s in set(signs)) / count,
        text.count(".") / count,
        text.count(",") / count,
        text.count("\n") / count,
        1 - len(set(lines)) / len(lines),
        sum(text.count(f" {s} ") for s in set(signs)) / count,
    ]
    return [float(np.log1p(len(text))), float(np.log1p(chars / count)), *np.sqrt(shares).tolist()]


def text_statistics(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def measure(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            yield pa.array([statistics(t.as_py() or "") for t in part], pa.list_(pa.float64()))

    return measure(text)


@dataclass
class Model:
    """Everything needed to score statistics; its size does not depend on the data."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray  # a row for each fold that was left out, then one for all rows
    scores: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of standardized statistics, and a constant."""
        draw = np.random.default_rng(11)
        turn = draw.normal(size=(stats.shape[1], FEATURES)) / BANDWIDTH
        shift = draw.uniform(0, 2 * np.pi, FEATURES)
        x = np.clip((stats - self.center) / self.spread, -5, 5)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(x @ turn + shift), np.ones((len(x), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(stats) @ self.weights[-1], self.scores, self.chances), 0, 1)


def as_matrix(stats: pa.Array) -> np.ndarray:
    return stats.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))


def fit(rows: DataFrame) -> Model:
    """Learn from ``doc_id``, ``stats`` and a ``label`` of 0 or 1; null labels teach nothing.

    Without labelled rows every text scores one half.
    """
    rows = rows.where("label is not null")
    share = max(1, rows.count() // FIT_ROWS)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    rows = rows.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(share)) == 0).select(fold.alias("fold"), F.col("label").cast("double"), "stats")
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint().coalesce(8)  # all tasks look for the labelled rows; few go through those found
    columns = [F.col("stats")[i] for i in range(len(STATISTICS))]
    moments = np.array(rows.select(*(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first(), float).reshape(2, -1)
    empty = np.isnan(moments).any()
    model = Model(np.nan_to_num(moments[0]), np.maximum(np.nan_to_num(moments[1]), 1e-3), np.zeros((FOLDS + 1, FEATURES + 1)), np.zeros(1), np.full(1, 0.5))
    if empty:
        return model

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y, folds = model.features(as_matrix(batch.column(2))), batch.column(1).to_numpy(), batch.column(0).to_numpy()
            for k in range(FOLDS):
                mine = x[folds == k]
                sums[k] += mine.T @ np.column_stack([mine, y[folds == k]])
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    sums = sum(np.frombuffer(r.sums).reshape(FOLDS, FEATURES + 1, FEATURES + 2) for r in rows.mapInArrow(add_up, "sums binary").toLocalIterator())
    for k in range(FOLDS + 1):
        total = sums.sum(axis=0) - (sums[k] if k < FOLDS else 0)
        penalty = RIDGE * max(1.0, total[-1, FEATURES]) * np.eye(FEATURES + 1)
        penalty[-1, -1] = 1e-9
        model.weights[k] = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = (model.features(as_matrix(batch.column(2))) * model.weights[batch.column(0).to_numpy()]).sum(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(score), batch.column(1)], ["score", "label"])

    curve = IsotonicRegression(featuresCol="score", labelCol="label").fit(rows.mapInArrow(unseen, "score double, label double"))
    model.scores, model.chances = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score_stats(stats: Column, model: Model) -> Column:
    @F.arrow_udf("double")
    def score(part: pa.Array) -> pa.Array:
        return pa.array(model.score(as_matrix(part)))

    return score(stats)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learned from labels that are not held out."""
    checkpoint_root(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", text_statistics(F.col("text")).alias("stats")).checkpoint()
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    scored = docs.withColumn("score", score_stats(F.col("stats"), fit(docs.join(labels, "doc_id"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
