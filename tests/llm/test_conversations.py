"""Conversation repair against a plain search over all repairs. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from tessera.llm.conversations import cheapest_edits, conversation_reports, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, copy string"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def cheapest_by_trying(turns) -> tuple[int, str]:
    """Repairs in the order of cost and initials, until the roles are those of a sound conversation."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(waiting)
        if at == len(turns) and SOUND.match(roles):
            return cost, audit
        if len(roles) < 8:
            for new in "ua":
                heapq.heappush(waiting, (cost + 5, audit + "I", at, roles + new))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, roles))
            if fault in (0, 3):
                stays = 5 if fault else 0
                heapq.heappush(waiting, (cost + stays, audit + "K", at + 1, roles + role))
                for new in "ua":
                    heapq.heappush(waiting, (cost + stays + 1, audit + "R", at + 1, roles + new))


def test_edits_are_the_cheapest_and_the_first_of_those():
    rng = random.Random(3)
    for _ in range(400):
        turns = tuple((rng.choice("suuaax"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 4)))
        assert cheapest_edits(turns) == cheapest_by_trying(turns), turns


def test_a_long_conversation_is_as_cheap_as_its_parts():
    assert cheapest_edits((("s", 0),) + (("u", 0), ("a", 0), ("a", 2)) * 5000) == (10_000, "K" + "KKD" * 5000)


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So. \n"),
        (2, 5, "user", "One."), (2, 2, "user", "Two"), (2, 3, "assistant", " \t"), (2, None, "user", "One."),
        (3, 0, None, None), (3, None, None, None),
        (4, 0, "assistant", "Hi!"), (4, 1, "assistant", "Hi!"),
        (5, 0, "user", "long " * 200_000 + "end."), (5, 1, "user", "漢字 é."),
        (None, 1, "user", "a?"),
    ]
    turns = spark.createDataFrame([r + ("x", "y") for r in rows], SCHEMA)
    return {r["conv_id"]: r for r in conversation_reports(repair_conversations(turns)).collect()}


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("conv_id,summary,audit,lines", [
    (1, (0, 0, 0, 0, 0, 0), "KKK", ["system:Be kind.", "user:Why?", "assistant:So. \n"]),
    # In order: One. (no number), Two (cut short), a blank turn, and One. again.
    (2, (1, 1, 1, 1, 1, 8), "DDDD", []),
    (3, (0, 2, 0, 0, 1, 4), "DD", []),
    (4, (0, 0, 1, 0, 1, 4), "DD", []),
    (5, (0, 0, 0, 0, 1, 1), "KR", ["user:" + "long " * 200_000 + "end.", "assistant:漢字 é."]),
    (None, (0, 0, 0, 0, 0, 2), "D", []),
])
def test_reports(reports, conv_id, summary, audit, lines):
    row = tuple(reports[conv_id])
    assert row == (conv_id, *summary, audit, digest(*lines))


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "A."), (1, 2, "user", "B."), (1, 3, "assistant", "C.")],
                                  "conv_id bigint, turn bigint, role string, text string")
    rows = repair_conversations(turns).orderBy("position").select("edit", "turn", "role", "text").collect()
    assert [tuple(r) for r in rows] == [("D", 0, "user", "A."), ("K", 2, "user", "B."), ("K", 3, "assistant", "C.")]
    assert repair_conversations(turns.limit(0)).count() == 0
