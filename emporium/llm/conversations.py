"""Repair of conversations by their cheapest edits, with an audit of every edit.

A sound conversation has an optional system turn, then user and assistant in
turn, and ends with the assistant.  Each turn can be kept, given another role or
deleted, and empty turns can be inserted.  All ways to edit a conversation form a
lattice; two searches, one from each end, find its cheapest paths.  Of equally
cheap ones, the audit that comes first in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import checkpoint_root

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
ROLES = {"u": "user", "a": "assistant"}
# The roles that may follow the last one, by their initials; "" is the start.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
LEGAL_PAIRS = ("su", "ua", "au")
WHITE_SPACE = " \t\n\v\f\r"

# A turn's letter: its role's initial, n for a role without one, o for any other.  A truncated
# turn has a capital letter, and one that has to go is a dash.
GONE, NAMELESS, OTHER = "-", "n", "o"

Node = tuple[int, str]  # turns used up, initial of the last role


def leaving(turns: str, at: int, last: str) -> Iterator[tuple[str, int, Node]]:
    """The edits possible at a node: initial, cost and the node reached."""
    reply = FOLLOWS[last][-1]
    yield INSERT, INSERT_COST, (at, reply)
    if at < len(turns):
        turn, role = turns[at], turns[at].lower()
        yield DELETE, DELETE_COST, (at + 1, last)
        if turn != GONE:
            extra = TRUNCATED_COST if turn != role else 0
            yield REROLE, REROLE_COST + extra, (at + 1, reply)
            if role == NAMELESS or role in FOLLOWS[last]:
                yield KEEP, extra, (at + 1, last if role == NAMELESS else role)


def entering(turns: str, at: int, last: str) -> Iterator[tuple[str, int, Node]]:
    """The edits that lead to a node: initial, cost and the node left."""
    for before in (at, at - 1):
        for role in FOLLOWS if before >= 0 else ():
            for edit, cost, node in leaving(turns, before, role):
                if node == (at, last):
                    yield edit, cost, (before, role)


class Search:
    """Dijkstra's algorithm from one end of the lattice, a node at a time."""

    def __init__(self, starts: list[Node], edges) -> None:
        self.edges, self.heap, self.settled = edges, [(0, node) for node in starts], {}
        heapq.heapify(self.heap)

    def least(self) -> float:
        while self.heap and self.heap[0][1] in self.settled:
            heapq.heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self, other: dict[Node, int]) -> float:
        """Settle the next node; the cost of the best path through it that meets the ``other`` search."""
        cost, node = heapq.heappop(self.heap)
        self.settled[node], best = cost, cost + other.get(node, float("inf"))
        for _, step, reached in self.edges(*node):
            best = min(best, cost + step + other.get(reached, float("inf")))
            if reached not in self.settled:
                heapq.heappush(self.heap, (cost + step, reached))
        return best


@lru_cache(100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits of a conversation, given as one letter for each turn."""
    forward = Search([(0, "")], lambda at, last: leaving(turns, at, last))
    reverse = Search([(len(turns), last) for last in ENDS], lambda at, last: entering(turns, at, last))
    best = float("inf")
    side, other = forward, reverse
    # Goes on while another path could be as cheap, so that every cheapest path has a crossing.
    while forward.least() + reverse.least() <= best or reverse.least() == 0:
        if side.least() < float("inf"):
            best = min(best, side.settle(other.settled))
        side, other = other, side

    ahead, behind = forward.settled, reverse.settled
    crosses = lambda node, cost, reached: node in ahead and reached in behind and ahead[node] + cost + behind[reached] == best
    # Nodes of the forward side from which a cheapest path goes on to a crossing.
    alive = {node for node in ahead if any(crosses(node, cost, reached) for _, cost, reached in leaving(turns, *node))}
    waiting = list(alive)
    while waiting:
        node = waiting.pop()
        for _, cost, before in entering(turns, *node):
            if before not in alive and ahead.get(before, best + 1) + cost == ahead[node]:
                alive.add(before)
                waiting.append(before)

    # All cheapest paths are followed together, by the least edit that any of them has next.
    audit, nodes = [], {(0, "")}
    while not any(node[0] == len(turns) and node[1] in ENDS for node in nodes):
        steps: dict[str, set[Node]] = {}
        for node in nodes:
            for edit, cost, reached in leaving(turns, *node):
                onward = reached in alive and node in ahead and ahead[node] + cost == ahead[reached]
                if onward or crosses(node, cost, reached) or (node in behind and behind.get(reached, best + 1) + cost == behind[node]):
                    steps.setdefault(edit, set()).add(reached)
        audit.append(min(steps))
        nodes = steps[audit[-1]]
    return int(best), "".join(audit)


ORDER = ("conv_id", "turn", "role", "text")
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _turns(conversations: DataFrame) -> DataFrame:
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *texts)


def examine(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cost and audit of its cheapest edits.

    Turns count in the order of ``turn``, nulls first, then of role and text.  The
    first fault of a turn counts: ``blank`` (nothing but white space), ``duplicate``
    (role and text seen earlier) or ``truncated`` (no sentence end).  ``gaps`` counts
    missing turn numbers and ``illegal`` the neighbours whose roles may not follow
    one another.  Null roles and texts count as empty.  Texts stay in Spark: a task
    sees a hash and a letter for each turn.
    """
    bare = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    letters = [F.substring("role", 1, 1).alias("initial"), F.substring(bare, -1, 1).alias("last"), F.sha2(F.concat_ws("\n", F.char_length("role"), "role", "text"), 256).alias("same")]
    ordered = _turns(conversations).repartition("conv_id").sortWithinPartitions(*ORDER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        open_id, started = None, False
        numbers, seen, turns, counts, before = [], set(), [], {}, None

        def close() -> None:
            gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
            cost, audit = cheapest_edits("".join(turns))
            done.append((open_id, gaps, *(counts[k] for k in ("blank", "duplicate", "truncated", "illegal")), cost, audit))

        for batch in batches:
            for conv, turn, initial, last, same in zip(*(c.to_pylist() for c in batch.columns)):
                if not started or conv != open_id:
                    if started:
                        close()
                    open_id, started = conv, True
                    numbers, seen, turns, before = [], set(), [], None
                    counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                if turn is not None:  # least, greatest and number of different ones
                    numbers = [numbers[0], turn, numbers[2] + (turn != numbers[1])] if numbers else [turn, turn, 1]
                fault = "blank" if not last else "duplicate" if same in seen else "truncated" if last not in ".!?" else None
                if fault:
                    counts[fault] += 1
                if before is not None and before + initial not in LEGAL_PAIRS:
                    counts["illegal"] += 1
                letter = NAMELESS if not initial else initial if initial in "sua" else OTHER
                turns.append(GONE if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
                seen.add(same)
                before = initial
            if done:
                yield _batch(done, REPORT)
                done.clear()
        if started:
            close()
            yield _batch(done, REPORT)

    return ordered.select("conv_id", "turn", *letters).mapInArrow(run, REPORT)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(zip(*rows), kinds)], list(names))


REPAIRED = "conv_id long, place long, edit string, role string, text string"


def repair(conversations: DataFrame, report: DataFrame) -> DataFrame:
    """The turns left after the edits that ``report`` audits, in order and numbered from 0 by ``place``.

    The turns of a conversation follow one another in one partition.  They pass
    through it one by one, so that a long conversation needs no more memory than
    its audit.
    """
    audits = report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(0).alias("kind"))
    both = audits.union(_turns(conversations).withColumn("kind", F.lit(1)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER[1:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last, conv, out = "", 0, 0, "", None, []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal place, last
            out.append((conv, place, edit, role, text))
            place, last = place + 1, role[:1] or last

        def insert() -> None:
            nonlocal at
            while audit[at : at + 1] == INSERT:
                add(INSERT, ROLES[FOLLOWS[last][-1]], "")
                at += 1

        for batch in batches:
            for conv, _, role, text, kind in zip(*(c.to_pylist() for c in batch.columns)):
                if kind == 0:
                    audit, at, place, last = text, 0, 0, ""
                else:
                    edit, at = audit[at], at + 1
                    if edit == KEEP:
                        add(edit, role, text)
                    elif edit == REROLE:
                        add(edit, ROLES[FOLLOWS[last][-1]], text)
                insert()
            if out:
                yield _batch(out, REPAIRED)
                out.clear()

    return ordered.mapInArrow(run, REPAIRED)


def repaired_digests(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """The report of each of the ``conv_ids``, with a SHA-256 of its repaired turns.

    The digest covers ``role:text`` of each turn, joined by line breaks.  A
    conversation without turns has zeros, an empty audit and the digest of nothing.
    """
    checkpoint_root(conversations.sparkSession)
    report = examine(conversations).checkpoint()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, running, done = None, None, []
        for batch in batches:
            for now, place, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if running:
                        done.append((conv, running.hexdigest()))
                    conv, running = now, hashlib.sha256()
                running.update(("\n" * (place > 0) + f"{role}:{text}").encode())
            if done:
                yield _batch(done, "conv_id long, sha string")
                done.clear()
        if running:
            yield _batch([(conv, running.hexdigest())], "conv_id long, sha string")

    digests = repair(conversations, report).mapInArrow(digest, "conv_id long, sha string")
    ids = conv_ids.select(F.col("conv_id").cast("long").alias("id")).distinct()
    same = lambda other: ids["id"].eqNullSafe(other["conv_id"])
    counted = [F.coalesce(report[c], F.lit(0)).alias(c) for c in report.columns[1:-1]]
    texts = [F.coalesce(report["audit"], F.lit("")).alias("audit"), F.coalesce(digests["sha"], F.sha2(F.lit(""), 256)).alias("repaired_sha256")]
    return ids.join(report, same(report), "left").join(digests, same(digests), "left").select(F.col("id").alias("conv_id"), *counted, *texts)
