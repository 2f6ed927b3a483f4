"""The cheapest edits that give a conversation proper turns.

Proper turns are an optional system turn and then pairs of a user and an assistant turn, or
nothing at all.  Edits, by their letter: D deletes a turn, I inserts an empty one, K keeps a
turn, and R keeps its text under the role that is due.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf, isqrt

#: What lies behind: nothing yet, a system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of the role that is due; only the start also takes a system turn.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3

#: A turn is one small number: its role's state (START for other roles), plus one of these.
TRUNCATED, UNUSABLE = 4, 8


def _kept(state: int, turn: int) -> int | None:
    """The state after keeping ``turn`` under its own role, if that role may come now."""
    role = turn & 3
    return role if role and (role == DUE[state] or (role == SYSTEM and state == START)) else None


def _before(after: list[float], turn: int) -> list[float]:
    """The least cost from each state on, given those after ``turn``."""
    costs = [DELETE + cost for cost in after]
    if not turn & UNUSABLE:
        extra = CUT_OFF if turn & TRUNCATED else 0
        for state in range(4):
            kept = _kept(state, turn)
            costs[state] = min(costs[state], extra + REROLE + after[DUE[state]],
                               inf if kept is None else extra + after[kept])
    return _with_inserts(costs)


def _with_inserts(costs: list[float]) -> list[float]:
    user = min(costs[USER], INSERT + costs[ASSISTANT])
    assistant = min(costs[ASSISTANT], INSERT + costs[USER])
    return [min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant]


def turn_edits(turns: bytes) -> Iterator[tuple[int, str, str | None]]:
    """The cheapest edits of ``turns``; of equally cheap lists, the first in ASCII order.

    Yields the turn's position from 0, the letter and, for I and R, the new role.  Inserts
    come before the turn whose position they carry, or after the last one.

    The costs from each turn to the end must be known before the first edit is chosen.  They
    are kept for every r-th turn only, where r is the square root of the number of turns.
    Walking forward, the costs in between are worked out again, one stretch at a time.
    """
    n = len(turns)
    stretch = isqrt(n) or 1
    costs = _with_inserts([0, inf, inf, 0])
    marks = [costs]
    for i in range(n - 1, -1, -1):
        costs = _before(costs, turns[i])
        if i % stretch == 0:
            marks.append(costs)
    state = START
    for first in range(0, n, stretch):
        marks.pop()
        known = [marks[-1]]
        for i in range(min(first + stretch, n) - 1, first - 1, -1):
            known.append(_before(known[-1], turns[i]))
        for i in range(first, min(first + stretch, n)):
            here, after = known.pop(), known[-1]
            while True:
                rest, due, kept = here[state], DUE[state], _kept(state, turns[i])
                extra = CUT_OFF if turns[i] & TRUNCATED else 0
                if DELETE + after[state] == rest:
                    yield i, "D", None
                elif INSERT + here[due] == rest:
                    yield i, "I", ROLES[due]
                    state = due
                    continue
                elif kept is not None and extra + after[kept] == rest:
                    yield i, "K", None
                    state = kept
                else:
                    yield i, "R", ROLES[due]
                    state = due
                break
    while state not in (START, ASSISTANT):
        state = DUE[state]
        yield n, "I", ROLES[state]
