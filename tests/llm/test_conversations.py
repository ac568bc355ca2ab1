"""Repaired conversations against trying all edits.  All turns are made up for the test."""

import hashlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tidepool.llm.conversations import Repair
from tidepool.llm.turn_edits import END, step_back, walk_back

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits, repaired turns) of (role, text, fault) by trying everything."""

    @cache
    def rest(i, last, inserted):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        grow = lambda more, cost, edit, turn: (more[0] + cost, edit + more[1], turn + more[2])
        if i < len(turns):
            role, text, fault = turns[i]
            options.append(grow(rest(i + 1, last, 0), 2, "D", ()))
            if fault not in ("blank", "duplicate"):
                for edit, new in (("K", role), ("R", "user"), ("R", "assistant")):
                    if new and new[0] in FOLLOWS[last]:
                        cost = (edit == "R") + 5 * (fault == "truncated")
                        options.append(grow(rest(i + 1, new[0], 0), cost, edit, ((new, text),)))
        if inserted < 3:
            options += [grow(rest(i, new[0], inserted + 1), 5, "I", ((new, ""),))
                        for new in ("user", "assistant") if new[0] in FOLLOWS[last]]
        return min(options, default=(10**9, "", ()))

    return rest(0, "", 0)


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    numbers = [t for t, _, _ in turns if t is not None]
    seen, faults = set(), []
    for _, role, text in turns:
        role, text = role or "", text or ""
        shown = text.strip(" \t\n\v\f\r")
        faults.append((role, text, "blank" if not shown else "duplicate" if (role, text) in seen
                       else "truncated" if shown[-1] not in ".!?" else None))
        seen.add((role, text))
    n = Counter(f for _, _, f in faults)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(faults, faults[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    cost, edits, repaired = cheapest(tuple(faults))
    return (gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, edits), repaired


def made_up(conversations, longest, seed):
    rng = np.random.default_rng(seed)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "cut sho", "", None, " \n", "Why? ", "More."]
    rows = []
    for conv in range(conversations):
        for turn in range(int(rng.integers(1, longest))):
            role = roles[turn % 2] if rng.random() < 0.6 else roles[rng.integers(5)]
            text = f"{turn} says so." if rng.random() < 0.6 else texts[rng.integers(8)]
            for _ in range(1 + (rng.random() < 0.1)):
                rows.append((conv, None if rng.random() < 0.05 else turn + int(rng.random() < 0.1), role, text))
    return rows


@pytest.mark.parametrize("piece_bits", [1, 3, 16])
def test_repair_equals_trying_all_edits(spark, piece_bits):
    rows = made_up(60, 30, piece_bits)
    df = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, n int")
    repair = Repair(df.repartition(4), piece_bits)
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r.conv_id: tuple(r[n] for n in names) for r in repair.report().collect()} == {c: w for c, (w, _) in want.items()}
    turns = {c: [] for c in want}
    for r in sorted(repair.turns().collect()):
        turns[r.conv_id].append((r.role, r.text))
    assert turns == {c: [(role, text) for role, text in repaired] for c, (_, repaired) in want.items()}
    hashes = {c: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in t).encode()).hexdigest() for c, t in turns.items() if t}
    assert {r.conv_id: r.repaired_sha256 for r in repair.fingerprints().collect()} == hashes


def test_pieces_that_must_all_go_pass_costs_on(spark):
    # one system turn, then only blank ones: no piece of them makes costs agree by itself
    rows = [(1, i, "user", " ") for i in range(40)] + [(1, 40, "user", "Hi."), (1, 41, "assistant", "Hello.")]
    repair = Repair(spark.createDataFrame([(1, -1, "system", "Be kind."), *rows], "conv_id long, turn long, role string, text string"), 2)
    row = repair.report().first()
    assert (row.cost, row.audit) == (80, "K" + "D" * 40 + "KK")


def test_empty_table(spark):
    repair = Repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.report().count() == repair.turns().count() == repair.fingerprints().count() == 0


def test_second_walk_may_stop_early():
    rng = np.random.default_rng(1)
    for _ in range(200):
        kinds = "".join(rng.choice(list("0123456789ab"), 30))
        guess = (0, 0, 0, 0)
        assert walk_back(kinds, END, (guess, walk_back(kinds, guess))) == walk_back(kinds, END)
    assert min(step_back("1", END)) == 0
