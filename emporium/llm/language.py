"""Language identification by rank-order n-gram profiles.

Every learned language has a profile: its most frequent letter n-grams in
order of frequency.  A text gets the same kind of ranking, and the language
whose profile it is least "out of place" against wins: each n-gram of the text
adds the difference between its two ranks, or the profile's length when the
profile lacks it.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.llm.texts import held_out, read_table, slices

PROFILE_SIZE = 300
UNKNOWN = "und"

_letters: np.ndarray | None = None


def _letter_table() -> np.ndarray:
    """For every code point, itself if it is a letter, else 0."""
    global _letters
    if _letters is None:
        table = np.zeros(0x110000, np.int64)
        for c in range(0x110000):
            if unicodedata.category(chr(c))[0] == "L":
                table[c] = c
        _letters = table
    return _letters


def ngrams(text: str) -> np.ndarray:
    """All letter n-grams of one to three characters as integers, 21 bits a character.

    Case is folded, and every run of other characters counts as one word
    boundary, which takes part in longer n-grams.  Empty without letters.
    """
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letter_table()[codes]
    codes = codes[np.r_[True, (codes[1:] != 0) | (codes[:-1] != 0)]]
    two = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes != 0], two, two[:-1] << 21 | codes[2:]]) if codes.any() else codes[:0]


def ranked(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by their code."""
    values, counts = np.unique(grams, return_counts=True)
    if len(values) > 4 * size:  # all that can be among the first, ties included
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.lexsort((values, -counts))[:size]]


def distance(ranking: np.ndarray, known: np.ndarray, places: np.ndarray, size: int = PROFILE_SIZE) -> float:
    """Mean out-of-place distance over ``size``; ``known`` is a sorted profile, ``places`` its ranks."""
    at = np.minimum(np.searchsorted(known, ranking), len(known) - 1)
    apart = np.where(known[at] == ranking, np.abs(places[at] - np.arange(len(ranking))), size)
    return float(np.minimum(apart, size).mean()) / size


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Profiles of every value of ``lang`` from the whole ``text`` of all given rows.

    Rows with a null text or language teach nothing.  What reaches the driver
    is ``size`` integers for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_lang.setdefault(lang, []).append(ngrams(text))
            for lang, grams in by_lang.items():
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)], ["lang", "gram", "n"])

    rows = docs.select("lang", "text").where("lang is not null and text is not null")
    counted = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def identify(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Column:
    """A struct of ``lang``, ``score`` (1 means ranked exactly as the profile) and ``letters`` for a text column.

    A null text or one without letters is ``und`` with score 0, as is every
    text when no language was learned.  Ties go to the first language by name.
    ``letters`` tells whether the text has any, whatever its language is called.
    Each text is looked at once, even where rows are also filtered by what was found.
    """

    @F.arrow_udf("struct<lang: string, score: double, letters: boolean>")
    def guess(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = []
        for lang, grams in sorted(profiles.items()):
            order = np.argsort(grams)
            known.append((lang, np.array(grams)[order], order))
        for part in parts:
            langs, scores, letters = [], [], []
            for text in part:
                grams = ngrams(text.as_py() or "")
                letters.append(len(grams) > 0)
                if len(grams) and known:
                    ranking = ranked(grams, size)
                    far, lang = min((distance(ranking, sorted_grams, places, size), lang) for lang, sorted_grams, places in known)
                    langs.append(lang)
                    scores.append(1 - far)
                else:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(letters, pa.bool_())], ["lang", "score", "letters"])

    # Spark would move a filter below the column and call a deterministic function again for it
    return guess.asNondeterministic()(text)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", identify(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
