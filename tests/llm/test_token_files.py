"""Token files: an exact round trip, and what their layout lets a reader skip."""

import glob
import zlib

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from emporium.llm import packing, token_files
from emporium.llm.texts import tokenizer_file
from emporium.llm.tokens import ByteEncoder
from emporium.session import work_folder

VOCABULARY = "byte_bpe_50k.json"


def plain(text):
    return Tokenizer.from_buffer(tokenizer_file(VOCABULARY)).encode(text or "", add_special_tokens=False).ids


def test_texts_with_long_white_space_are_encoded():
    encoder = ByteEncoder(tokenizer_file(VOCABULARY))
    for text in ("a" + " " * 2_000_000 + "b", "<|endoftext|> ç\x00\U0001f600\n \n"):
        assert encoder(text).tolist() == plain(text)


def test_round_trip(spark):
    texts = {3: "one two", 1: None, 7: "", 5: "ünï " * 3000, None: "no id", 9: "x" + " " * 1_200_000}
    rows = [*texts.items(), (3, "one more"), (3, "one two")]  # an id that comes three times
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as shard", "2 as ids")
    folder = work_folder(spark, "tokens")
    token_files.write_tokens(docs, tokenizer_file(VOCABULARY), folder)
    stored = sorted(token_files.read_tokens(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in stored] == [None, 1, 3, 3, 3, 5, 7, 9]
    assert [r.start for r in stored] == np.cumsum([0, *(r.n_tokens for r in stored)])[:-1].tolist()
    assert sorted(r.ids for r in stored) == sorted([*plain(text), 0] for _, text in rows)
    sums = {r.start: r.ids_crc32 for r in token_files.with_checksums(token_files.read_tokens(spark, folder)).collect()}
    assert sums == {r.start: zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in stored}

    file = next(m for m in (pq.ParquetFile(f).metadata for f in glob.glob(f"{folder}/*.parquet")) if m.num_rows)
    columns = {c.path_in_schema: c for c in map(file.row_group(0).column, range(file.num_columns))}
    assert "RLE_DICTIONARY" in columns["ids.list.element"].encodings and columns["doc_id"].encodings == ("DELTA_BINARY_PACKED",)
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())


def test_empty_table(spark):
    folder = work_folder(spark, "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(VOCABULARY), folder)
    assert token_files.with_checksums(token_files.read_tokens(spark, folder)).count() == 0


def test_packing_takes_long_white_space(spark):
    text = "a" + " " * 1_500_000 + "b"
    pieces = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), tokenizer_file(VOCABULARY)).orderBy("start").collect()
    assert b"".join(r.ids for r in pieces) == np.array([*plain(text), 0], "<u4").tobytes()
