"""Conversation repair against an enumeration of all edits. All turns here are made up."""

import random

import pytest

from adfunnel.llm import conversations
from adfunnel.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, owner string"


def enumerated(turns):
    """Cheapest edits of ``turns`` by trying all of them."""
    best = None

    def search(at, initials, cost, letters, added):
        nonlocal best
        if best and cost > best[0]:
            return
        rest = initials.removeprefix("s")
        if rest != ("ua" * len(initials))[:len(rest)]:
            return
        if at == len(turns) and len(rest) % 2 == 0 and (rest or not initials):
            best = min(best or (cost, letters), (cost, letters))
        if added < 3:
            for role in "ua":
                search(at, initials + role, cost + 3, letters + "I", added + 1)
        if at < len(turns):
            role, fault = turns[at]
            search(at + 1, initials, cost + 4, letters + "D", 0)
            if fault not in ("blank", "duplicate"):
                paid = cost + 3 * (fault == "truncated")
                if role:
                    search(at + 1, initials + role, paid, letters + "K", 0)
                for other in "ua":
                    search(at + 1, initials + other, paid + 3, letters + "R", 0)

    search(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("block", [1, 2, 128])
def test_cheapest_edits_equal_enumeration(monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(300):
        turns = [(rng.choice(["s", "u", "u", "a", "a", "t", "", " "]),
                  rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 5))]
        assert cheapest_edits(turns) == enumerated(turns), turns


def test_a_conversation_with_every_fault(spark):
    rows = [(1, 2, "assistant", "Yes. ", "x", "y"), (1, 0, "system", "Be brief.", "x", "y"), (1, 1, "user", "Is it?", "x", "y"),
            (1, 5, "user", "And th", "x", "y"), (1, 5, "user", "And th", "x", "y"), (1, 6, "user", " \n", "x", "y"),
            (2, None, None, None, None, None), (None, 3, "assistant", "Hello.", None, None)]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 1, 1, 1, 2)
    assert (one.cost, one.audit) == (12, "KKKDDD")
    assert [tuple(x) for x in one.repaired] == [("system", "Be brief."), ("user", "Is it?"), ("assistant", "Yes. ")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].repaired) == (0, 1, "D", [])
    assert (got[None].cost, got[None].audit) == (3, "IK")
    assert [tuple(x) for x in got[None].repaired] == [("user", ""), ("assistant", "Hello.")]


def test_long_conversation_and_empty_table(spark):
    rows = spark.range(20_000).selectExpr(
        "7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    found = repair_conversations(rows).collect()
    assert [(r.cost, r.audit == "K" * 20_000, len(r.repaired)) for r in found] == [(0, True, 20_000)]
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
