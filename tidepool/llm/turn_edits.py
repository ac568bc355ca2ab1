"""The cheapest edits that turn a sequence of chat turns into a well-formed one.

Well-formed means: nothing, or an optional system turn followed by pairs of a user and an
assistant turn.  So much is told about a turn by one character, its *kind*:

=====  ==========================  =======================
kind   first letter of its role    fault
=====  ==========================  =======================
0-3    s, u, a, any other          none
4-7    the same                    must go (blank, repeated)
8-b    the same                    cut short
=====  ==========================  =======================

The edits of a turn are Keep (free), Rerole to user or assistant (1) and Delete (2); Insert
(5) puts an empty turn before it.  A turn that is cut short costs 5 more unless deleted.

``costs`` of a place in the sequence are what the rest of it costs, for each of the four
states in which the turns before may have left it.  They are told from the least of them on,
as only differences decide.
"""

from __future__ import annotations

from functools import cache

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after adding the next role that fits, which is user or assistant.
NEXT = (USER, USER, ASSISTANT, USER)
DELETE, INSERT, REROLE, CUT_SHORT = 2, 5, 1, 5
#: Costs at the end, where a system or user turn still needs what follows it.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]


def _choices(kind: str, after: Costs, state: int) -> dict[str, tuple[int, int]]:
    """For each edit of the turn: what it and all that follows cost, and the state after it."""
    fault, role = divmod(int(kind, 16), 4)
    out = {"D": (DELETE + after[state], state)}
    if fault != 1:
        extra = CUT_SHORT if fault else 0
        to = NEXT[state]
        out["R"] = (REROLE + extra + after[to], to)
        if role == 0 and state == START:
            out["K"] = (extra + after[SYSTEM], SYSTEM)
        elif role == (1 if to == USER else 2):
            out["K"] = (extra + after[to], to)
    return out


@cache
def _before(kind: str, after: Costs) -> Costs:
    costs = [min(c for c, _ in _choices(kind, after, s).values()) for s in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[NEXT[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


@cache
def step_back(kind: str, after: Costs) -> Costs:
    """Costs before a turn from those after it, told from the least on."""
    costs = _before(kind, after)
    return tuple(c - min(costs) for c in costs)


def walk_back(kinds: str, after: Costs, known: tuple[Costs, Costs] | None = None) -> Costs:
    """Costs before all of ``kinds``.

    ``known`` are costs after and before them from an earlier walk.  As soon as both walks
    agree but for a constant, they agree to the end, and the rest need not be walked again.
    """
    other = known[0] if known else None
    for kind in reversed(kinds):
        if after == other:
            return known[1]
        after = step_back(kind, after)
        if known:
            other = step_back(kind, other)
    return after


@cache
def _edits(kind: str, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits before and of a turn, least in ASCII, and the state after them."""
    edits = ""
    while True:
        left = _before(kind, after)
        options = _choices(kind, after, state) | {"I": (INSERT + left[NEXT[state]], NEXT[state])}
        letter = min(e for e, (cost, _) in options.items() if cost == left[state])
        edits, state = edits + letter, options[letter][1]
        if letter != "I":
            return edits, state


def trace(kinds: str, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits of all of ``kinds``, least in ASCII, and the state after them.

    ``last`` tells that the sequence ends here, where missing turns are inserted.
    """
    costs = [after]
    for kind in reversed(kinds):
        costs.append(step_back(kind, costs[-1]))
    edits = []
    for i, kind in enumerate(kinds):
        found, state = _edits(kind, costs[-2 - i], state)
        edits.append(found)
    if last:
        edits.append("I" * (END[state] // INSERT))
    return "".join(edits), state


def cost_of(kinds: str, edits: str) -> int:
    """What the edits cost."""
    turns = (CUT_SHORT if kind >= "8" and edit != "D" else 0 for kind, edit in zip(kinds, edits.replace("I", "")))
    return (edits.count("D") * DELETE + edits.count("R") * REROLE + edits.count("I") * INSERT + sum(turns))
