"""Repair of conversations against a search of all their edits."""

import hashlib
import random
from functools import lru_cache

from emporium.llm import conversations as C


def every_edit(turns, inserts=6):
    """Cost and audit of the cheapest edits, tried one by one."""

    @lru_cache(None)
    def rest(at, last, left):
        found = [(0, "")] if at == len(turns) and last in C.ENDS else []
        for edit, cost, node in C.leaving(turns, at, last):
            if edit != C.INSERT or left:
                more = rest(*node, left - (edit == C.INSERT))
                found += [(cost + more[0], edit + more[1])] if more else []
        return min(found, default=None)

    return rest(0, "", inserts)


def test_cheapest_edits_equal_a_full_search():
    draw = random.Random(3)
    for _ in range(2500):
        turns = "".join(draw.choices("suaonSUAON-", k=draw.randint(0, 12)))
        assert C.cheapest_edits(turns) == every_edit(turns), turns


def test_edits_of_known_conversations():
    assert C.cheapest_edits("suaua") == (0, "KKKKK")
    assert C.cheapest_edits("uu") == (1, "KR")
    assert C.cheapest_edits("su-") == (4, "RRD")
    assert C.cheapest_edits("uaU") == (2, "KKD")


# Made-up turns: conversation, turn, role, text.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Bye."), (1, 6, "user", "Bye!"),
    (2, 0, "user", None), (2, None, None, "What?"), (2, 1, "", "\t"),
    (3, 0, "user", "One."), (3, 1, "assistant", "Two"),
    (None, 0, "user", "Lost."), (None, 1, "assistant", "Found."),
]


def test_reports_and_digests(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as place", "'x' as audit")
    ids = turns.select("conv_id").union(spark.createDataFrame([(9,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in C.repaired_digests(turns, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (2, 0, 1, 0, 2, 3, "KKKDKR", sha("system:Be brief.", "user:Hello?", "assistant:Hello.", "user:Bye.", "assistant:Bye!")),
        2: (0, 2, 0, 0, 2, 4, "KDD", sha(":What?")),
        3: (0, 0, 0, 1, 0, 4, "DD", sha()),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Lost.", "assistant:Found.")),
        9: (0, 0, 0, 0, 0, 0, "", sha()),
    }
    assert C.repaired_digests(turns.limit(0), ids.limit(0)).count() == 0


def test_inserted_turns_are_empty(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(2, 5)]  # made-up turns
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    report = table.sparkSession.createDataFrame([(1, "IKKK")], "conv_id long, audit string")
    assert [(r.place, r.edit, r.role, r.text) for r in C.repair(table, report).collect()] == [(0, "I", "user", ""), (1, "K", "assistant", "2."), (2, "K", "user", "3."), (3, "K", "assistant", "4.")]


def test_a_long_conversation_is_repaired(spark):
    rows = spark.range(6000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('turn ', id, '.') as text")
    (got,) = C.repaired_digests(rows, rows).collect()
    assert (got.cost, got.audit) == (0, "K" * 6000)
