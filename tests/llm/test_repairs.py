"""Conversation repair against an exhaustive search.  All turns here are made up."""

import hashlib
import heapq
import random
import re

import pytest

from gridlens.llm.conversation_repair import repair_conversations, repair_summary
from gridlens.llm.turn_edits import ASSISTANT, START, SYSTEM, TRUNCATED, UNUSABLE, USER, turn_edits

INITIALS = {START: "x", SYSTEM: "s", USER: "u", ASSISTANT: "a"}


def cheapest(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the best edits, by trying all of them in order of cost and letters."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, letters, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        steps = [(3, "I", i, role) for role in "ua"]
        if i < len(turns):
            steps.append((4, "D", i + 1, ""))
            if not turns[i] & UNUSABLE:
                extra = 3 if turns[i] & TRUNCATED else 0
                steps.append((extra, "K", i + 1, INITIALS[turns[i] & 3]))
                steps += [(3 + extra, "R", i + 1, role) for role in "ua"]
        for more, letter, to, role in steps:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + more, letters + letter, to, roles + role))


def cost_of(turns: bytes, edits) -> int:
    price = {"D": 4, "I": 3, "K": 0, "R": 3}
    return sum(price[letter] + (3 if letter in "KR" and turns[i] & TRUNCATED else 0) for i, letter, _ in edits)


def test_edits_equal_an_exhaustive_search():
    pick = random.Random(1)
    for _ in range(3000):
        turns = bytes(pick.randrange(4) + pick.choice((0, 0, 0, TRUNCATED, UNUSABLE)) for _ in range(pick.randrange(12)))
        edits = list(turn_edits(turns))
        assert (cost_of(turns, edits), "".join(e[1] for e in edits)) == cheapest(turns)
        assert [e[0] for e in edits if e[1] != "I"] == list(range(len(turns)))


def test_long_conversations():
    turns = bytes([USER, ASSISTANT] * 50_000)
    assert "".join(e[1] for e in turn_edits(turns)) == "K" * 100_000
    assert "".join(e[1] for e in turn_edits(turns[1:])) == "I" + "K" * 99_999


def conversations(spark, rows):
    return spark.createDataFrame([(*r, "other") for r in rows],
                                 "conv_id long, turn long, role string, text string, edit string")


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_summary_of_hand_worked_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two"),
        (3, None, None, None), (3, 5, "user", " \x0b\t"),
        (4, 7, "user", "Who's there?"), (4, 9, "user", "It's me."),
        (None, 1, "user", "A."), (None, 2, "assistant", "B."),
    ]
    got = {r.conv_id: tuple(r)[1:] for r in repair_summary(repair_conversations(conversations(spark, rows))).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.", "user:Hi?", "assistant:Hello.")),
        2: (2, 0, 1, 1, 1, 7, "KDK", digest("user:One.", "assistant:Two")),
        3: (0, 2, 0, 0, 1, 8, "DD", digest("")),
        4: (1, 0, 0, 0, 1, 3, "KR", digest("user:Who's there?", "assistant:It's me.")),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:A.", "assistant:B.")),
    }


def test_repaired_turns_can_be_read_in_order(spark):
    rows = [(1, 0, "assistant", "Yes."), (1, 1, "user", "Why?"), (1, 2, "tool", "So."), (1, 3, "user", "Ok.")]
    edits = repair_conversations(conversations(spark, rows)).orderBy("position", "step").collect()
    kept = [(r.role, r.text) for r in edits if r.edit != "D"]
    assert [role for role, _ in kept] == ["user", "assistant"] * (len(kept) // 2)
    assert {r.old_role for r in edits if r.edit != "I"} == {"assistant", "user", "tool"}


def test_no_conversations(spark):
    assert repair_summary(repair_conversations(conversations(spark, []))).count() == 0


@pytest.mark.parametrize("copies", [1500])
def test_one_turn_repeated_many_times(spark, copies):
    rows = [(1, 0, "user", "Same.")] * copies + [(1, 1, "assistant", "Fine.")]
    row = repair_summary(repair_conversations(conversations(spark, rows).repartition(6))).first()
    assert (row.duplicate, row.cost, row.audit) == (copies - 1, 4 * (copies - 1), "K" + "D" * (copies - 1) + "K")
