"""Secrets in texts: fixed patterns, and values that stand where a credential would and are hard to guess.

How hard a value is to guess is the cheapest way to put it together: a
minimum-cost segmentation into dictionary words, dates, repeated blocks,
keyboard walks and characters tried one by one.  Costs are decimal logarithms
of the number of guesses.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import spans as S
from emporium.llm.texts import read_table, tokenizer_file
from emporium.llm.tokens import byte_bpe

Span = tuple[str, int, int]

KINDS = ("assign", "access", "hex", "credential")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# A credential's name, which may end a longer one (DB_PASSWORD), a word or sign that gives its value, and the value.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|authorization|(?:api|access|private|secret)[ _-]?key)["']?[\x20\t]*"""
    r"""(?:is|was|=>|->|:=|[:=])[\x20\t]*(?:bearer\x20|basic\x20)?["'`]?([^\s"'`<>]{8,})""",
    re.IGNORECASE | re.ASCII,
)
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12]\d|3[01])|(?:0?[1-9]|[12]\d|3[01])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d")
# Rows of a keyboard, unshifted.
KEYS = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")

# A value that takes this many guesses (as a power of ten) is taken for a real credential.
HARD_TO_GUESS = 10.0
DATE_COST = math.log10(365 * 120)
LONGEST_WORD, LONGEST_BLOCK, SHORTEST_WALK = 16, 8, 4


def neighbours() -> set[str]:
    """Pairs of keys side by side in a row or on touching places of the next row."""
    out = set()
    for r, row in enumerate(KEYS):
        for c, key in enumerate(row):
            near = list(row[c + 1 : c + 2])
            if r + 1 < len(KEYS):
                near += KEYS[r + 1][max(0, c - (1 if r else 2)) : c + (1 if r else 0)]
            out.update(a + b for n in near for a, b in ((key, n), (n, key)))
    return out


def word_ranks(ranks: bytes) -> dict[str, int]:
    """Words by how common they are, from a public vocabulary that lists frequent ones first."""
    vocabulary = byte_bpe(ranks)
    words: dict[str, int] = {}
    for i in range(vocabulary.n_vocab - 1):
        word = vocabulary.decode_single_token_bytes(i).decode("utf-8", "ignore").strip().lower()
        if 3 <= len(word) <= LONGEST_WORD and word.isalpha():
            words.setdefault(word, len(words) + 1)
    return words


class GuessCost:
    """Cheapest segmentation of a value; its time grows in proportion to the value's length."""

    def __init__(self, words: dict[str, int]):
        self.words = {w: math.log10(r + 1) for w, r in words.items()}
        self.near = neighbours()

    @staticmethod
    def of_character(c: str) -> float:
        return 1.0 if c.isdigit() else math.log10(26) if c.islower() else math.log10(52) if c.isalpha() else math.log10(95)

    def __call__(self, value: str) -> tuple[float, list[tuple[str, int, int]]]:
        """The cost, and the segments as (kind, start, end)."""
        size, lower = len(value), value.lower()
        if len(lower) != size:  # a few capitals have longer small forms
            lower = value
        best, came = [0.0] + [math.inf] * size, [("guess", 0)] * (size + 1)

        def reach(start: int, end: int, more: float, kind: str) -> None:
            if best[start] + more < best[end]:
                best[end], came[end] = best[start] + more, (kind, start)

        same = [0] * (LONGEST_BLOCK + 1)  # for each block length, how far the value before here equals itself one block earlier
        walk = 0
        dates: dict[int, list[int]] = {}
        for m in DATE.finditer(value):
            dates.setdefault(m.end(), []).append(m.start())
        for end in range(1, size + 1):
            reach(end - 1, end, self.of_character(value[end - 1]), "guess")
            for start in range(max(0, end - LONGEST_WORD), end - 2):
                if (rank := self.words.get(lower[start:end])) is not None:
                    reach(start, end, rank + (0 if value[start:end] == lower[start:end] else math.log10(2)), "word")
            for start in dates.get(end, ()):
                reach(start, end, DATE_COST, "date")
            for block in range(1, LONGEST_BLOCK + 1):
                same[block] = same[block] + 1 if end > block and value[end - 1] == value[end - 1 - block] else 0
                if same[block] >= block and same[block] % block == 0:  # the block before `first` came again up to here
                    first = end - same[block]
                    reach(first, end, math.log10(1 + same[block] // block), "repeat")
            walk = walk + 1 if end > 1 and lower[end - 2 : end] in self.near else 0
            if walk + 1 >= SHORTEST_WALK:
                reach(end - 1 - walk, end, math.log10(47) + math.log10(4) * math.log2(1 + walk), "walk")
        segments, end = [], size
        while end:
            kind, start = came[end]
            if kind == "guess" and segments and segments[-1][0] == "guess" and segments[-1][1] == end:
                segments[-1] = ("guess", start, segments[-1][2])
            else:
                segments.append((kind, start, end))
            end = start
        return best[size], segments[::-1]


def base_secrets(text: str) -> list[Span]:
    """Fixed patterns, each kind for itself; matches that are too short are dropped, not retried."""
    out = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        out += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        out += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def credentials(text: str, base: list[Span], cost: GuessCost, hard: float = HARD_TO_GUESS) -> list[Span]:
    """Values in a credential's place that no base span covers whole and that are hard to guess."""
    out = []
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        end = start + len(m[1].rstrip(".,;:!?)]}"))
        if any(s <= start and end <= e for _, s, e in base) or end - start < 8:
            continue
        if cost(text[start:end])[0] >= hard:
            out.append(("credential", start, end))
    return out


def find_secrets(text: Column, words: dict[str, int], hard: float = HARD_TO_GUESS) -> Column:
    """A struct of ``base`` spans (fixed patterns) and all ``spans``, by start, then kind.

    A null or empty text has none.
    """

    @F.arrow_udf(S.FOUND)
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cost = GuessCost(words)
        for part in parts:
            base, every = [], []
            for value in part:
                text = value.as_py() or ""
                found = base_secrets(text)
                more = credentials(text, found, cost, hard)
                base.append(found)
                every.append(sorted(found + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else found)
            yield pa.StructArray.from_arrays([S.arrow_spans(base), S.arrow_spans(every)], ["base", "spans"])

    return run(text)


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans count as one."""
    start = F.array(F.struct(F.lit("").alias("out"), F.lit(0).alias("at")))[0]

    def step(done: Column, s: Column) -> Column:
        kept = F.when(s["start"] >= done["at"], F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))).otherwise(done["out"])
        return F.struct(kept.alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, lambda d: F.concat(d["out"], F.substring(text, d["at"] + 1, F.length(text))))).otherwise(text)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document with counts and a digest of the fixed patterns."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", find_secrets(F.col("text"), word_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))).alias("found"))
    base = F.col("found.base")
    counts = [S.count_of(base, kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(S.joined(base), 256).alias("base_sha256"), S.joined(F.col("found.spans")).alias("spans"))
