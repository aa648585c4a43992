"""SentencePiece encoding of merge-type (BPE) models by a table of prefixes.

Merging pairs by score gives every prefix of a text one last token.  The table
stores it: of the tokens that an automaton finds ending at a position, it is
the one that can stand behind the last token of the prefix before it, and a
pair can stand together if merging its joined text gives back just that pair.
The ids are then read backwards from the end of the text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.texts import read_table, tokenizer_file

SPACE = "▁"
# Words, and pairs of tokens, that a task remembers; words not met again while as many others came are forgotten.
REMEMBERED = 250_000


class PrefixTable:
    """Encoder for one merge-type model with byte fallback and no text normalization."""

    def __init__(self, model: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=model)
        usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in usual}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        self.text = {}
        for piece, i in self.ids.items():
            if self.merged(piece) == [piece]:  # else merging never makes it
                self.automaton.add_word(piece, (i, len(piece)))
                self.text[i] = piece
        self.automaton.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.words: dict[str, tuple[int, ...]] = {}
        self.earlier: dict[str, tuple[int, ...]] = {}

    def merged(self, text: str) -> list[str]:
        """The parts left when the best-scored neighbours are merged again and again, first ones first."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(parts) and (score := self.scores.get(both := parts[left] + parts[right])) is not None:
                heapq.heappush(heap, (-score, left, right, both))

        for i in range(len(parts) - 1):
            offer(i, i + 1)
        while heap:
            _, left, right, both = heapq.heappop(heap)
            if parts[left] is None or parts[right] is None or after[left] != right or len(parts[left]) + len(parts[right]) != len(both):
                continue
            parts[left], parts[right] = both, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [p for p in parts if p is not None]

    def together(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is merged."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        a, b = self.text[left], self.text[right]
        stay = self.pairs[left << 32 | right] = self.merged(a + b) == [a, b]
        return stay

    def by_merging(self, word: str) -> list[int]:
        """Ids by plain merging; characters without a token become bytes."""
        out: list[int] = []
        for part in self.merged(word):
            i = self.ids.get(part)
            out.extend([i] if i is not None else [self.bytes[b] for b in part.encode()])
        return out

    def encode_word(self, word: str) -> list[int]:
        """Ids of a text in which no token can reach over the edges."""
        if word.startswith(SPACE * 2):  # tokens of several spaces tie in score, so a prefix has no unique last token
            return self.by_merging(word)
        size, pair_known, together = len(word), self.pairs.get, self.together
        last, begin = [-1] * size, [0] * size
        for end, (token, length) in self.automaton.iter(word):
            if last[end] < 0:
                start = end - length
                if start >= 0:
                    left = last[start]
                    if left < 0:
                        continue
                    stay = pair_known(left << 32 | token)
                    if not (together(left, token) if stay is None else stay):
                        continue
                last[end], begin[end] = token, start
        if -1 in last:  # a character without a token of its own
            return self.by_merging(word)
        ids, end = [], size - 1
        while end >= 0:
            ids.append(last[end])
            end = begin[end]
        ids.reverse()
        return ids

    def known(self, word: str) -> tuple[int, ...]:
        """The ids of a word, remembered if it came up lately."""
        ids = self.earlier.get(word)
        if ids is None:
            ids = tuple(self.encode_word(word))
        if len(word) < 64:
            if len(self.words) >= REMEMBERED:
                self.earlier, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        # No token holds a space behind another character, so words are encoded each for itself.
        words = (SPACE + text.replace(" ", SPACE)).split(SPACE) if text else []
        spaces = 0
        for word in words[1:]:
            spaces += 1
            if word:
                word = SPACE * spaces + word
                ids += self.words.get(word) or self.known(word)
                spaces = 0
        if spaces:
            ids += self.by_merging(SPACE * spaces)
        return ids


def encode_and_decode(text: Column, model: bytes) -> Column:
    """A struct of ``ids`` (decimals joined by commas), their number ``n`` and the ``decoded`` text.

    A null text counts as empty and has no ids.
    """

    @F.arrow_udf("struct<ids: string, n: long, decoded: string>")
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = PrefixTable(model)
        decimal = [str(i) for i in range(table.model.get_piece_size())]
        for part in parts:
            ids, counts, decoded = [], [], []
            for text in part:
                found = table.encode(text.as_py() or "")
                ids.append(",".join([decimal[i] for i in found]))
                counts.append(len(found))
                decoded.append(table.model.decode(found) if found else "")
            yield pa.StructArray.from_arrays([pa.array(ids, pa.string()), pa.array(counts, pa.int64()), pa.array(decoded, pa.string())], ["ids", "n", "decoded"])

    return run(text)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again, with digests of both."""
    docs = read_table(spark, folder, "documents")
    done = docs.select("doc_id", encode_and_decode(F.col("text"), tokenizer_file("piece_bpe_32k.model")).alias("done"))
    return done.select("doc_id", F.col("done.n").alias("n_tokens"), F.sha2("done.ids", 256).alias("ids_sha256"), F.sha2("done.decoded", 256).alias("decoded_sha256"))
