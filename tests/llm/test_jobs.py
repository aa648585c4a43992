"""Operators on small tables with odd rows: nulls, empty texts, copies, clashing columns."""

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import archives, copies, neighbours, packing, personal, shared
from emporium.llm.texts import tokenizer_file

PROSE = "the quick brown fox jumps over the lazy dog while seven other foxes watch from the hill and say nothing at all about it"
ROWS = [
    (1, PROSE, "en", "a", 9), (2, PROSE + "  ", "en", "a", 9), (3, PROSE + " today", None, "a", 9), (4, None, "en", None, None), (5, "", "en", "a", 0),
    (6, "?! 123", None, "a", 6), (7, "password = hunter2hunter2 was used here", "en", "a", 1), (8, "short text", "en", "a", 1), (8, "short text", "en", "a", 1),
]  # invented documents; the password is made up


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars int").withColumn("found", F.lit(1)).withColumn("size", F.lit("x"))


def test_copies(docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in copies.find_copies(docs).collect()}
    assert got == {1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (4, 2, True), 5: (4, 2, False), 6: (6, 1, True), 7: (7, 1, True), 8: (8, 2, True)}
    assert copies.find_copies(docs.limit(0)).count() == 0


def test_texts_with_one_key_are_told_apart(spark, docs, monkeypatch):
    want = sorted(map(tuple, copies.find_copies(docs).collect()))
    monkeypatch.setattr(copies, "hashed", lambda text: F.shiftleft(F.crc32(text) % 2, 62))  # nearly every text collides
    assert sorted(map(tuple, copies.find_copies(docs).collect())) == want


def test_directory_splits_full_buckets(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"))
    directory, depth = copies.build_directory(keys, 4000, 100)
    rows = directory.collect()
    assert sorted(r.slot for r in rows) == list(range(2**depth)) and len({r.bucket for r in rows}) >= 40


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shared.near_duplicates(docs).collect()}
    assert got == {1: (21, 1), 2: (21, 1), 3: (22, 1), 4: (0, 4), 5: (0, 5), 6: (1, 6), 7: (3, 7), 8: (1, 8)}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shared, "LIST_BLOCK", 2)  # lists are cut into many blocks
    draw, texts = random.Random(5), []
    for group in range(80):  # chains in which only neighbours are similar
        words = [f"{group}w{i}" for i in range(56)]
        texts += [" ".join(words[at : at + 50]) for at in (0, 3, 6)]
    for _ in range(8):
        base = draw.choices("abcdefghij", k=draw.randint(8, 90))
        for _ in range(draw.randint(3, 9)):
            texts.append(" ".join(base[: draw.randint(len(base) - 3, len(base))]))
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} for w in map(str.split, texts)]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    least = list(range(len(sets)))
    for _ in range(9):  # more than the longest chain
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = shared.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(least))


def test_sets_of_the_upper_block_bring_their_partner_too(spark):
    counts = lambda *cells: bytearray(int(i in cells) for i in range(shared.COUNTERS))
    rows = [(7, 0, 1, 1, 100, 1, 0, counts(*range(100))), (7, 0, 1, 2, 100, 2, 1, counts(*range(6, 106))), (7, 0, 1, 3, 100, 3, 1, counts(*range(-3, 97)))]
    lists = spark.createDataFrame(rows, "element long, low int, high int, set long, size int, top long, block int, counts binary")
    assert sorted(tuple(r) for r in shared.candidates(lists, 0, True).collect()) == [(1, 2), (1, 3)]


def test_nearest_vectors_equal_brute_force(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [1.0, None]), (7, [-1.0, 3.0])]
    index = neighbours.encode_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2)
    got = neighbours.search(index, index.where("vec_id = 0"), 2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(1, 2.0), (2, 2.0), (7, -1.0)]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_nearest_of_many_vectors(spark, kind, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 24 * 1000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 24 * 70)
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(4000, 24)) * draw.lognormal(size=(4000, 1))
    vectors[2000:2100] = vectors[0]  # copies of a query
    vectors = vectors.astype(np.float32 if kind == "float" else float).astype(float)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(4000), "embedding": vectors.tolist()}), f"vec_id long, embedding array<{kind}>")
    index = neighbours.encode_vectors(table, 24)
    found = neighbours.search(index, index.where("vec_id % 20 = 0"), 24).toPandas().sort_values(["query_id", "rank"])
    right = 0
    for query, rows in found.groupby("query_id"):
        score = vectors @ vectors[query]
        assert len(rows) == 20 and np.allclose(rows.score, score[rows.vec_id], rtol=1e-12)
        score[query] = -np.inf
        right += len({*rows.vec_id} & {*np.lexsort((np.arange(4000), -score))[:20]})
    assert found.query_id.nunique() == 200 and right >= 0.97 * 4000
    assert neighbours.search(index.limit(0), index.limit(0), 24).count() == 0


def test_pages_survive_an_archive(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "é"), (2, None, "é"), (3, "v", None), (4, "w\n", "")], "page_id long, url string, html string")
    records = {r.record_id: r for r in archives.read_packages(archives.archive_pages(pages, str(tmp_path))).collect()}
    assert {k[9:]: (r.record_type, r.payload and bytes(r.payload), r.refers_to) for k, r in records.items()} == {
        "1": ("response", "é".encode(), None), "2": ("revisit", None, "urn:page:1"), "3": ("response", b"", None), "4": ("revisit", None, "urn:page:3"),
    }


def test_packing_keeps_every_token(docs):
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json")).collect()
    assert {r.doc_id for r in pieces} == set(range(1, 9)) and all(len(r.ids) == 4 * r.length for r in pieces)


def test_every_pipeline_stage_takes_effect(spark, docs):
    got = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, got, "")
        assert got.columns == docs.columns
        got = got.checkpoint()
    kept = {r.doc_id: r.text for r in got.collect()}
    assert sorted(kept) == [2, 7, 8] and kept[2] == PROSE + "  "
    assert kept[7] == "[SECRET] was used here"


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_stay_when_their_language_has_no_name(spark, lang):
    rows = [(1, PROSE, lang), (2, "?! 123", lang), (3, None, lang), (4, "", lang)]  # invented documents
    got = corpus_pipeline.in_a_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert [r.doc_id for r in got.collect()] == [1]


def test_missing_languages_are_filled(spark):
    english, german = "the cat sat on the mat and the dog ate the food", "der hund und die katze sind in dem haus und schlafen"
    rows = [(1, english, "en"), (2, german, "de"), (3, english + " then", None), (4, german + " noch", None), (5, "12", None)]  # invented documents
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.lang for r in corpus_pipeline.in_a_language(spark, docs, "").collect()} == {1: "en", 2: "de", 3: "en", 4: "de"}


def test_languages_are_identified_once_for_each_text(spark, docs, capsys):
    corpus_pipeline.in_a_language(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_stages_take_columns_with_names_of_their_own(spark, docs):
    got = docs.selectExpr("*", *[f"1 as {c}" for c in ("kept_id", "kept_text", "dropped_id", "dropped_text", "key", "same", "bucket", "times", "letters", "score")])
    columns = got.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, got, "").checkpoint()
        assert got.columns == columns
    assert sorted(r.doc_id for r in got.collect()) == [2, 7, 8]


def test_addresses_are_found_in_documents_without_other_personal_data(spark):
    texts = ["write to john (at) example.com.", "lunch (at) noon"] + [f"mail user{i}@example.org" for i in range(20)]  # made-up addresses
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", personal.find_personal(F.col("text"), personal.learn_field(docs))["spans"].alias("spans"))
    assert [[tuple(s) for s in r.spans] for r in found.where("doc_id < 2").orderBy("doc_id").collect()] == [[("email", 9, 30)], []]


def test_repeated_phone_numbers_are_found_with_learned_weights(spark):
    short = "(499) 555-6503"  # made-up numbers
    texts = [f"order 7654321: {short}, +1 {short}" + f", {short}" * 4 + ", order 7654321"] + [f"call +1 (499) 555-{i}, {short}, mail a{i}@example.org" for i in range(1000, 1040)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.where("doc_id = 0").select(personal.find_personal(F.col("text"), personal.learn_field(docs))["spans"]).first()[0]
    assert [(s.kind, texts[0][s.start : s.end]) for s in found] == [("phone", short), ("phone", "+1 " + short)] + [("phone", short)] * 4


def test_rows_that_share_an_id_are_told_apart(spark):
    other = "one text of its own that nobody else in this table has written"
    rows = [(1, PROSE), (2, PROSE + " today"), (2, other), (2, other), (3, PROSE + " now"), (3, PROSE + " then"), (None, PROSE + " so"), (4, None), (4, None)]  # invented documents
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    once = corpus_pipeline.without_copies(spark, docs, "").checkpoint()
    assert sorted(map(str, once.collect())) == sorted({str(r) for r in docs.collect()})
    left = corpus_pipeline.without_near_copies(spark, once, "").collect()
    assert sorted(map(tuple, left)) == [(1, PROSE), (2, other), (4, None)]
