"""Personal data in texts: fixed patterns made consistent by a skip-chain conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers.  The same
number or address often comes again in a form that a pattern misses, such as a
phone number without its country code.  All mentions of a document form a
random field: neighbours are linked, and so are distant mentions that are equal
or similar.  Loopy message passing then carries labels along these links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import spans as S
from emporium.llm.texts import read_table, slices

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NUMBER = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])*")
AT = re.compile(r"@|\x20?[\[(]at[\])]\x20?")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*")

# Documents that the field's weights are learned from; all of them if there are fewer.
SAMPLE_DOCUMENTS = 20_000
SHORTEST_NUMBER = 7
ROUNDS, DAMPING = 12, 0.3
# What is believed before any count, since the patterns never show what is no personal data: for each shape, one
# mention without a label and a small part of one with each; addresses with a domain are e-mail; and of so many
# linked mentions, all but one agree.
UNSEEN, SEEN_ADDRESSES, LINKED = 0.05, 20, 1000


def emails(text: str) -> list[Span]:
    out, last, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            out.append(("email", start, last))
        at = text.find("@", last)
    return out


def addresses(text: str) -> list[tuple[int, int]]:
    """What may be an e-mail address, also with its sign written out as in ``john (at) example.com``."""
    out, last = [], 0
    if "@" in text or "at)" in text or "at]" in text:
        for sign in AT.finditer(text):
            start = sign.start()
            while start > last and text[start - 1] in LOCAL:
                start -= 1
            if start < sign.start() and (host := HOST.match(text, sign.end())):
                last = host.end()
                out.append((start, last))
    return out


def ips(text: str) -> list[Span]:
    """Fours of numbers joined by dots; a longer row of numbers is cut into fours from its left."""
    out = []
    for m in DOTTED.finditer(text):
        parts, start = m[0].split("."), m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                out.append(("ip", start, end))
            start = end + 1
    return out


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_personal(text: str) -> list[Span]:
    """Leftmost matches of each kind; those that fail its check are dropped, not retried."""
    out = emails(text) + ips(text)
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d):
            out.append(("card", *m.span()))
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


class Mentions:
    """The variables of one document's field: base spans, and what else may be personal data."""

    def __init__(self, text: str, base: list[Span]):
        taken = sorted((s, e) for _, s, e in base)
        found = [(s, e, LABELS.index(kind)) for kind, s, e in base]
        numbers = [m.span() for m in NUMBER.finditer(text) if m.end() - m.start() >= SHORTEST_NUMBER and len(digits_of(m[0])) >= SHORTEST_NUMBER]
        for others in (numbers, addresses(text)):
            i = 0
            for start, end in others:
                while i < len(taken) and taken[i][1] <= start:
                    i += 1
                if i == len(taken) or taken[i][0] >= end:
                    found.append((start, end, 0))
        found.sort()
        self.spans = [(s, e) for s, e, _ in found]
        self.labels = np.array([label for *_, label in found], int)
        self.words = [text[s:e] for s, e in self.spans]

    def features(self) -> list[str]:
        """One shape for each mention: whether an address names a domain, or a number's signs and how many digits it has."""
        return [("@" if "." in AT.split(w)[-1] else "@host") if "@" in w or "at" in w else f"{w[0] if w[0] in '+(' else ''}{'.' if '.' in w else ''}{min(20, len(digits_of(w)))}" for w in self.words]

    def possible(self) -> np.ndarray:
        """Which labels each mention can have at all."""
        out = np.zeros((len(self.words), len(LABELS)), bool)
        out[:, 0] = True
        for row, w in zip(out, self.words):
            digits = digits_of(w)
            if "@" in w or "at" in w:
                row[LABELS.index("email")] = True
            else:
                row[LABELS.index("phone")] = len(digits) <= 15
                row[LABELS.index("card")] = 16 <= len(digits) <= 19 and luhn(digits)
        return out

    def keys(self) -> list[tuple[str, ...]]:
        """Forms under which equal and similar mentions meet: all digits, the last seven, or the address in small letters."""
        out = []
        for w in self.words:
            small = re.sub(r"\x20?[\[(]at[\])]\x20?", "@", w.lower())
            digits = digits_of(w)
            out.append((small,) if "@" in small else (digits, digits[-SHORTEST_NUMBER:]))
        return out

    def links(self) -> list[tuple[int, int]]:
        """Skip links: every mention to the first one that shares a form, a base span if there is any.

        So each repeat is judged by itself, however many there are.
        """
        keys, first = self.keys(), {}
        for i in np.argsort(self.labels == 0, kind="stable").tolist():
            for form in keys[i]:
                first.setdefault(form, i)
        return sorted({(min(i, first[f]), max(i, first[f])) for i, forms in enumerate(keys) for f in forms if first[f] != i})


def learn_field(docs: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> dict[str, list[float]]:
    """Log weights of the field, from counts over a sample of about ``rows`` documents.

    For each shape, how often each label goes with it; for neighbours
    (``chain``) and linked mentions (``skip``), how often labels agree.  The
    base patterns label the sample.  What they miss may be personal data or
    not, so it counts neither way.
    """
    share = max(1, docs.count() // rows)
    sample = docs.where(F.crc32(F.col("doc_id").cast("string")) % share == 0).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: Counter[tuple[str, int]] = Counter()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                if text:
                    m = Mentions(text, base_personal(text))
                    n.update((f, label) for f, label in zip(m.features(), m.labels.tolist()) if label)
                    n.update(("chain", int(a == b)) for a, b in zip(m.labels, m.labels[1:]) if a and b)
                    n.update(("skip", int(m.labels[a] == m.labels[b])) for a, b in m.links() if m.labels[a] and m.labels[b])
        yield pa.RecordBatch.from_pylist([{"feature": f, "label": i, "n": c} for (f, i), c in n.items()], pa.schema([("feature", pa.string()), ("label", pa.int32()), ("n", pa.int64())]))

    kinds = len(KINDS)
    counts: dict[str, np.ndarray] = {"chain": np.array([kinds - 1.0, 1.0]), "skip": np.array([1.0, LINKED - 1.0]), "@": np.eye(len(LABELS))[LABELS.index("email")] * SEEN_ADDRESSES}
    for row in sample.mapInArrow(count, "feature string, label int, n long").groupBy("feature", "label").agg(F.sum("n").alias("n")).collect():
        counts.setdefault(row.feature, np.zeros(len(LABELS)))[row.label] += row.n
    chain, skip = counts.pop("chain"), counts.pop("skip")
    field = {f: np.log(c + np.array([1.0] + [UNSEEN] * kinds)) for f, c in counts.items()}
    # Neighbours lean towards what is more common than by chance, at most by half of it, and never decide alone.
    field["chain"] = np.log(0.5 + 0.5 * chain / chain.sum() * [kinds / (kinds - 1), kinds])
    field["skip"] = np.log(skip / skip.sum())
    return {f: w.tolist() for f, w in field.items()}


def infer(mentions: Mentions, field: dict[str, list[float]]) -> np.ndarray:
    """Labels by loopy message passing; mentions with a base span keep its label."""
    n, k = len(mentions.spans), len(LABELS)
    rare = [0.0] + [np.log(UNSEEN)] * (k - 1)
    score = np.array([field.get(f, rare) for f in mentions.features()])
    score[~mentions.possible()] = -50.0
    known = mentions.labels > 0
    score[known] = -50.0
    score[known, mentions.labels[known]] = 0.0
    skip = mentions.links()
    edges = np.array([*((i, i + 1) for i in range(n - 1)), *skip], int).reshape(-1, 2)
    bond = np.zeros((len(edges), k, k))
    for rows, name in ((slice(0, n - 1), "chain"), (slice(n - 1, None), "skip")):
        differ, agree = field[name]
        bond[rows] = differ
        bond[rows, range(k), range(k)] = agree
    bond[: n - 1, 0] = bond[: n - 1, :, 0] = 0.0  # what stands beside other text tells nothing
    source, target = np.r_[edges[:, 0], edges[:, 1]], np.r_[edges[:, 1], edges[:, 0]]
    bond, back = np.concatenate([bond, bond]), np.r_[len(edges) : 2 * len(edges), 0 : len(edges)]
    sent = np.zeros((len(source), k))
    belief = score.copy()
    for _ in range(ROUNDS):
        new = np.max((belief[source] - sent[back])[:, :, None] + bond, axis=1)
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - sent).max(initial=0)
        sent = DAMPING * sent + (1 - DAMPING) * new
        belief = score.copy()
        np.add.at(belief, target, sent)
        if change < 1e-3:
            break
    return np.where(known, mentions.labels, belief.argmax(axis=1))


def by_kind(span: Span) -> tuple[int, int]:
    return KINDS.index(span[0]), span[1]


def find_personal(text: Column, field: dict[str, list[float]]) -> Column:
    """A struct of ``base`` spans (fixed patterns) and all ``spans``, by kind, then start.

    A null or empty text has none.
    """

    @F.arrow_udf(S.FOUND)
    def run(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            base, every = [], []
            for value in part:
                text = value.as_py() or ""
                found = sorted(base_personal(text), key=by_kind)
                more = []
                if len((mentions := Mentions(text, found)).spans) > len(found):
                    labels = infer(mentions, field)
                    more = [(LABELS[k], *s) for s, k, before in zip(mentions.spans, labels, mentions.labels) if k and not before]
                base.append(found)
                every.append(sorted(found + more, key=by_kind) if more else found)
            yield pa.StructArray.from_arrays([S.arrow_spans(base), S.arrow_spans(every)], ["base", "spans"])

    return run(text)


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document with counts and a digest of the fixed patterns."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", find_personal(F.col("text"), learn_field(docs)).alias("found"))
    base = F.col("found.base")
    counts = [S.count_of(base, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(S.joined(base), 256).alias("base_sha256"), S.joined(F.col("found.spans")).alias("spans"))
