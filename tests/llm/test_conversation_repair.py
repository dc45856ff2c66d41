"""Conversation repair against trying every sequence of edits.

All turns are made up for the tests.
"""

import hashlib
import random
from functools import lru_cache

from ledgerscope.llm.conversation_repair import cheapest_edits, repair_conversations, summarize_repairs

SCHEMA = "conv_id long, turn long, role string, text string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def best_of_all(turns):
    """The least cost and then the first letters of all edits that repair ``turns``."""
    @lru_cache(None)
    def best(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserted < 3:
            found += [(5 + cost, "I" + rest) for role in FOLLOWS[last] if role != "s"
                      for cost, rest in [best(i, role, inserted + 1)]]
        if i < len(turns):
            role, fault = turns[i]
            cost, rest = best(i + 1, last, 0)
            found.append((2 + cost, "D" + rest))
            for new in FOLLOWS[last] if fault not in ("blank", "duplicate") else "":
                cost, rest = best(i + 1, new, 0)
                cost += 5 * (fault == "truncated")
                if new == role:
                    found.append((cost, "K" + rest))
                elif new != "s":
                    found.append((1 + cost, "R" + rest))
        return min(found, default=(1000, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(4_000):
        turns = []
        for _ in range(rng.randrange(7)):
            kind = (rng.choice("suuaax"), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
            turns += [kind] * rng.choice([1, 1, 2, 5])
        assert cheapest_edits(turns) == best_of_all(tuple(turns))[1]


def test_long_runs():
    assert cheapest_edits([("u", None)] * 100_001) == "D" + "KR" * 50_000
    assert cheapest_edits([("a", "blank")] * 100_000) == "D" * 100_000


def test_repaired_turns_and_their_summary(spark):
    turns = [(1, 0, "system", "Rules."), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi."), (1, 4, "assistant", "Hi."),
             (1, 5, "user", " \n"), (2, 3, "user", "Why?"), (3, 2, None, None), (None, 0, "user", "x."), (None, None, "user", "And y.")]
    edits = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    rows = [tuple(r) for r in edits.collect()]
    assert [r for r in rows if r[0] == 1] == [
        (1, 0, "system", "Rules.", None, "K", "system"), (1, 1, "user", "Hello?", None, "K", "user"),
        (1, 4, "assistant", "Hi.", None, "K", "assistant"), (1, 4, "assistant", "Hi.", "duplicate", "D", None),
        (1, 5, "user", " \n", "blank", "D", None)]
    assert [r[1:] for r in rows if r[0] is None] == [(None, "user", "And y.", None, "K", "user"), (0, "user", "x.", None, "R", "assistant")]
    lines = "system:Rules.\nuser:Hello?\nassistant:Hi."
    summary = {r[0]: tuple(r)[1:] for r in summarize_repairs(edits).collect()}
    assert summary[1] == (2, 1, 1, 0, 1, 4, "KKKDD", hashlib.sha256(lines.encode()).hexdigest())
    assert summary[2][5:7] == (2, "D") and summary[3][:7] == (0, 1, 0, 0, 0, 2, "D")


def test_odd_tables(spark):
    text = "word " * 60_000 + "."
    turns = spark.createDataFrame([(1, i, "user", text, "x") for i in range(3)] + [(1, 9, "assistant", "Yes.", "x")],
                                  SCHEMA + ", edit string")
    assert [(r.edit, r.fault) for r in repair_conversations(turns).collect()] == [
        ("K", None), ("D", "duplicate"), ("D", "duplicate"), ("K", None)]
    assert summarize_repairs(repair_conversations(turns.limit(0))).count() == 0
