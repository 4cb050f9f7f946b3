"""Conversation repair against a search over all edits, on chat turns made up for these tests."""

import hashlib
import random

from lendwise.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, audit string, slice int"
BLANKS = " \t\n\v\f\r"


def best_edits(turns):
    """Every state after every turn with its cheapest edits, the first in the alphabet on ties."""
    kept = {"": "su", "s": "u", "u": "a", "a": "u"}
    added = {"": "u", "s": "u", "u": "a", "a": "u"}
    ways = {"": (0, "", ())}

    def insert(ways):
        for _ in range(3):
            for state, (cost, edits, out) in list(ways.items()):
                new = added[state]
                way = (cost + 2, edits + "I", (*out, ({"u": "user", "a": "assistant"}[new], "")))
                ways[new] = min(ways.get(new, way), way)
        return ways

    for role, text, fault in turns:
        after = {}
        for state, (cost, edits, out) in insert(dict(ways)).items():
            options = [(state, (cost + 3, edits + "D", out))]
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role[:1] and role[:1] in kept[state]:
                    options.append((role[:1], (cost + more, edits + "K", (*out, (role, text)))))
                new = added[state]
                options.append((new, (cost + 2 + more, edits + "R", (*out, ({"u": "user", "a": "assistant"}[new], text)))))
            for to, way in options:
                after[to] = min(after.get(to, way), way)
        ways = after
    return min(way for state, way in insert(ways).items() if state in ("", "a"))


def replay(rows):
    """The report of one conversation's (turn, role, text) rows."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        shown = text.rstrip(BLANKS)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    faults = [sum(f == kind for *_, f in turns) for kind in ("blank", "duplicate", "truncated")]
    initials = [role[:1] for role, *_ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, edits, out = best_edits(turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    return (gaps, *faults, illegal, cost, edits, digest)


def conversations():
    rng = random.Random(3)
    text = lambda: rng.choice(["Yes.", "No", "", " \n", "Why?", "Well", f"Word {rng.random()}.", f"Word {rng.random()}.", "É!\n"])
    role = lambda i: rng.choice(["system", "tool", "", None]) if rng.random() < 0.1 else ("user", "assistant")[(i + (rng.random() < 0.1)) % 2]
    made = {c: [(rng.choice([i, i, i, i + 1, None]), role(i), text()) for i in range(rng.randrange(1, 12))] for c in range(150)}
    made[None] = [(0, "system", "Hi."), (1, "user", None), (1, "user", "Hi.")]
    made[1000] = [(i, role(i), text()) for i in range(400)]  # longer than a slice
    made[1001] = [(5, "user", "Same.")] * 90
    made[1002] = [(i, ("user", "assistant")[i % 2], "Long. " * 5000) for i in range(6)]
    return made


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    made = conversations()
    rows = [(c, *turn, "x", 1) for c, turns in made.items() for turn in turns]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*made, 5000]], "conv_id long")
    got = {r[0]: tuple(r[1:]) for r in repair_report(turns, ids).collect()}
    want = {c: replay(turns) for c, turns in made.items()} | {5000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    assert got == want


def test_no_turns_give_no_repairs(spark):
    repairs = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repairs.figures.count() == 0
    assert repairs.turns.count() == 0
