"""Cost-balanced packing of tokenized documents into training sequences.

A document costs its sequence a linear share (the layers that see each token
once) and a quadratic one (attention within the document).  Documents go in
descending order to the sequence that costs least so far among those with room,
so sequences end up nearly full and take about equally long to train on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import read_table, slices, tokenizer_file
from emporium.llm.tokens import ByteEncoder

SEQUENCE_TOKENS = 1024
SEPARATOR = 0
# How many document rests are packed together; bounds the memory of a task.
GROUP_DOCUMENTS = 4096
PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cost(tokens: np.ndarray | int, capacity: int = SEQUENCE_TOKENS) -> np.ndarray | float:
    """Training cost of one document part: linear plus quadratic, equal at a full sequence."""
    return tokens + np.square(tokens, dtype=float) / capacity


def assign(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pack parts of at most ``capacity`` tokens into as few sequences as can hold them.

    Returns (part, start in part, length, sequence, offset).  A part that fits
    nowhere whole is cut over the sequences with the most room, so that less
    than one sequence of padding is left in all.
    """
    count = -(-sum(lengths) // capacity)
    room, spent, placed = np.full(count, capacity), np.zeros(count), []
    for part in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, rest = 0, lengths[part]
        while rest:
            fits = np.flatnonzero(room >= rest)
            at = int(fits[np.argmin(spent[fits])]) if len(fits) else int(np.argmax(room))
            length = min(rest, int(room[at]))
            placed.append((part, start, length, at, capacity - int(room[at])))
            room[at] -= length
            spent[at] += cost(length, capacity)
            start, rest = start + length, rest - length
    return placed


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = SEQUENCE_TOKENS, group: int = GROUP_DOCUMENTS) -> DataFrame:
    """Tokenize the ``text`` of every row and pack it, each row ending with a separator.

    Returns one row for each piece; ``ids`` holds its tokens as little-endian
    unsigned 32-bit integers.  Whole sequences are cut from long documents and
    the rests are packed ``group`` at a time where they were read, without a
    shuffle.  A null text counts as empty: its separator alone is packed.
    Repeated rows are packed each for itself, and an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(shared.value)
        sequence = TaskContext.get().partitionId() << 33
        rests: list[tuple[int, int, np.ndarray, int]] = []

        def out(pieces: list[tuple]) -> pa.RecordBatch:
            doc, start, ids, total, seq, offset = zip(*pieces)
            columns = [doc, start, [len(x) for x in ids], [x.tobytes() for x in ids], total, seq, offset]
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        def packed() -> tuple[list[tuple], int]:
            placed = assign([len(r[2]) for r in rests], capacity)
            pieces = []
            for part, start, length, at, offset in placed:
                doc, before, ids, total = rests[part]
                pieces.append((doc, before + start, ids[start : start + length], total, sequence + at, offset))
            return pieces, 1 + max(p[3] for p in placed)

        for batch in slices(batches):
            pieces = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encoder(text or ""), SEPARATOR).astype("<u4")
                whole = len(ids) - len(ids) % capacity
                for start in range(0, whole, capacity):
                    pieces.append((doc, start, ids[start : start + capacity], len(ids), sequence, 0))
                    sequence += 1
                if whole < len(ids):
                    rests.append((doc, whole, ids[whole:].copy(), len(ids)))
            if pieces:
                yield out(pieces)
            if len(rests) >= group:
                pieces, used = packed()
                yield out(pieces)
                sequence, rests = sequence + used, []
        if rests:
            yield out(packed()[0])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECE)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents; every piece with a checksum of its tokens."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
