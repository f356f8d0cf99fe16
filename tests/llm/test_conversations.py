"""Conversation repair against a search of all edits.  All turns here are made up for the test."""

import hashlib
import random
import re

import pytest

from tidemark.llm import conversation_repair
from tidemark.llm.conversation_repair import Turn, audit, conversation_audits, repair, repaired_turns


def cheapest(turns):
    """Least cost, edits and remaining turns of any edits that leave a sound conversation."""
    best = (2 * len(turns), "D" * len(turns), [])

    def search(i, edits, cost, out, inserts):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)):
            best = min(best, (cost, edits, out), key=lambda b: b[:2])
        if inserts < 2:
            for role in ("user", "assistant"):
                search(i, edits + "I", cost + 5, [*out, (role, "")], inserts + 1)
        if i < len(turns):
            search(i + 1, edits + "D", cost + 2, out, 0)
            if turns[i].fault() not in ("blank", "duplicate"):
                cost += 5 if turns[i].fault() else 0
                if turns[i].role:
                    search(i + 1, edits + "K", cost, [*out, (turns[i].role, turns[i].text)], 0)
                for role in ("user", "assistant"):
                    search(i + 1, edits + "R", cost + 1, [*out, (role, turns[i].text)], 0)

    search(0, "", 0, [], 0)
    return best


@pytest.mark.parametrize("pending", [4096, 1, 3])
def test_repair_equals_full_search(monkeypatch, pending):
    monkeypatch.setattr(conversation_repair, "PENDING", pending)
    rng = random.Random(pending)
    for _ in range(300):
        turns, said = [], set()
        for i in range(rng.randrange(7)):
            turn = rng.choice(["user", "user", "assistant", "assistant", "system", " ", ""]), rng.choice(["a.", "b!", "c?\n", "d", "e .", " ", "", "f.", "g.", "h"])
            turns.append(Turn(i, *turn, turn in said))
            said.add(turn)
        cost, edits, left = cheapest(turns)
        found = audit(repair(turns))
        assert found[5:7] == (cost, edits), turns
        assert found[7] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in left).encode()).hexdigest()


def test_equal_digests_are_verified(monkeypatch):
    """With a digest that is the same for all edits, the result stays right."""
    turns = [Turn(i, "user", f"{i}.", False) for i in range(9)]
    expected = audit(repair(turns))
    monkeypatch.setattr(conversation_repair, "MODULUS", 1)
    assert audit(repair(turns)) == expected


ROWS = [
    (1, 0, "user", "How far is it?", 0),
    (1, 1, "assistant", "Two miles.", 0),
    (2, 0, "user", "Hello.", 0),
    (2, 3, "user", "Are you there?", 0),
    (2, 4, "assistant", "Yes, I", 0),
    (2, None, "system", "Be brief.", 0),
    (3, 5, None, None, 0),
    (3, 5, None, None, 0),
    (None, None, "user", "Lost.", 0),
]


def test_conversations_with_nulls_and_repeats(spark):
    rows = spark.createDataFrame(ROWS, "conv_id bigint, turn bigint, role string, text string, seen int")
    found = {r.conv_id: tuple(r)[1:8] for r in conversation_audits(rows).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (2, 0, 0, 1, 1, 3, "KKRD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    left = sorted((r.position, r.role, r.text) for r in repaired_turns(rows).where("conv_id = 2 and role is not null").collect())
    assert left == [(1, "system", "Be brief."), (2, "user", "Hello."), (3, "assistant", "Are you there?")]
    assert conversation_audits(rows.limit(0)).collect() == []
