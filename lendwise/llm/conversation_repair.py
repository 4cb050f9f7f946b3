"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by user and assistant turns in
turn. Blank and repeated turns have to go; a turn that breaks off may stay at a price. The cheapest
edits are found by iterative deepening: depth-first search tries the edits of each turn in
alphabetical order under a cost bound that rises by one, and remembers the situations that failed.
The first path that ends soundly is the cheapest, and of equally cheap ones the first in the alphabet.

Conversations are searched in slices of a few dozen turns, for every role that may come before and
after a slice, and the best slices are then joined. So a conversation of any length spreads over many
tasks, and the work grows with its length, not with a power of it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.stored import NO_ID, row_id, store

#: A slice ends after so many turns or characters.
SLICE_TURNS = 32
SLICE_CHARS = 20_000

#: Cost of each edit; a turn that breaks off costs ``BROKEN`` more unless it is deleted.
DELETE, INSERT, KEEP, REROLE, BROKEN = 3, 2, 0, 2, 1

#: What came last: nothing, the system turn, a user turn or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn put in at a state.
_NEXT = (USER, USER, ASSISTANT, USER)
#: The state after a turn kept as it is, by state and initial of its role.
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Turns still to put in when a conversation ends at a state.
_ENDING = ("", "II", "I", "")
_LEGAL = {"su", "ua", "au"}

_BLANKS = "\x20\x09\x0a\x0b\x0c\x0d"

_TURN = "struct<turn: long, role: string, text: string>"
_PATH = "struct<enter: int, leave: int, cost: long, edits: string>"


@lru_cache(maxsize=100_000)
def cheapest_edits(roles: str, faults: str, enter: int, leave: int) -> tuple[int, str] | None:
    """Cost and initials of the cheapest edits that lead from one state to another over some turns.

    ``roles`` has the initial of each turn's role; ``faults`` has b, d or t for a blank, duplicate or
    truncated turn and a dot for others. Turns are put in before the turn they precede, never after
    the last one. None if no edits lead there.
    """
    n = len(roles)
    must_go = [f in "bd" for f in faults]
    if leave == START and enter != START or leave == SYSTEM and enter in (USER, ASSISTANT):
        return None
    if leave == SYSTEM and enter == START and not any(r == "s" and not gone for r, gone in zip(roles, must_go)):
        return None
    # Costs that no path avoids after each turn. Before a user turn, all but one system turn must go.
    rest = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        rest[i] = rest[i + 1] + (DELETE if must_go[i] or leave in (START, SYSTEM) else BROKEN * (faults[i] == "t"))

    def least(i: int, state: int) -> int:
        return rest[i] - (DELETE if leave == SYSTEM and state == START and i < n else 0)

    failed: dict[tuple[int, int], int] = {}

    def search(i: int, state: int, left: int) -> str | None:
        if i == n:
            return "" if state == leave else None
        if least(i, state) > left or failed.get((i, state), -1) >= left:
            return None
        price = BROKEN * (faults[i] == "t")
        steps = [("D", DELETE, i + 1, state), ("I", INSERT, i, _NEXT[state])]
        if not must_go[i]:
            if (state, roles[i]) in _KEPT:
                steps.append(("K", KEEP + price, i + 1, _KEPT[state, roles[i]]))
            steps.append(("R", REROLE + price, i + 1, _NEXT[state]))
        for edit, cost, at, then in steps:
            if cost <= left:
                found = search(at, then, left - cost)
                if found is not None:
                    return edit + found
        failed[i, state] = left
        return None

    bound = max(0, least(0, enter))
    while (found := search(0, enter, bound)) is None:
        bound += 1
    return bound, found


def _fault(text: str) -> str:
    seen = text.rstrip(_BLANKS)
    if not seen:
        return "b"
    return "." if seen[-1] in ".!?" else "t"


def _cut_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather ordered turns into slices of one conversation each."""
    part, serial, key, turns, digests, chars, done = 0, 0, None, [], [], 0, []
    schema = pa.schema([
        ("conv", pa.int64()), ("slice", pa.int64()), ("roles", pa.string()), ("faults", pa.string()), ("digests", pa.list_(pa.int64())),
        ("turns", pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))),
    ])

    def close() -> None:
        nonlocal serial, turns, digests, chars
        if turns:
            roles = "".join(t["role"][:1] or " " for t in turns)
            faults = "".join(_fault(t["text"]) for t in turns)
            done.append({"conv": key, "slice": (part << 33) + serial, "roles": roles, "faults": faults, "digests": digests, "turns": turns})
            serial, turns, digests, chars = serial + 1, [], [], 0

    for batch in batches:
        for row in batch.to_pylist():
            if row["conv"] != key or len(turns) >= SLICE_TURNS or chars >= SLICE_CHARS:
                close()
            key, part = row["conv"], row["part"]
            turns.append({"turn": row["turn"], "role": row["role"], "text": row["text"]})
            digests.append(row["digest"])
            chars += len(row["text"])
        yield pa.RecordBatch.from_pylist(done, schema=schema)
        done = []
    close()
    yield pa.RecordBatch.from_pylist(done, schema=schema)


def _find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each slice for every state before and after it."""
    path = pa.struct([("enter", pa.int32()), ("leave", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    for batch in batches:
        all_faults, all_paths = [], []
        for roles, faults, repeated in zip(*(batch[c].to_pylist() for c in ("roles", "faults", "repeated"))):
            again = set(repeated or ())
            faults = "".join("d" if i in again and f != "b" else f for i, f in enumerate(faults))
            paths = []
            for enter in range(4):
                for leave in range(4):
                    if found := cheapest_edits(roles, faults, enter, leave):
                        paths.append({"enter": enter, "leave": leave, "cost": found[0], "edits": found[1]})
            all_faults.append(faults)
            all_paths.append(paths)
        columns = [batch["conv"], batch["slice"], batch["roles"], pa.array(all_faults, pa.string()), batch["numbers"], pa.array(all_paths, pa.list_(path))]
        yield pa.RecordBatch.from_arrays(columns, names=["conv", "slice", "roles", "faults", "numbers", "paths"])


def _join_slices(slices: list[dict]) -> Iterator[dict]:
    """Choose among the paths of one conversation's slices; the last one carries the conversation's figures."""
    # For each state the cheapest way there: cost, rank of its edits in the alphabet, and the steps taken.
    ways = {START: (0, 0, None)}
    for one in slices:
        found = {}
        for p in one["paths"]:
            if p["enter"] in ways:
                cost, rank, steps = ways[p["enter"]]
                way = (cost + p["cost"], rank, p["edits"], (steps, p["enter"], p["edits"]))
                found[p["leave"]] = min(found.get(p["leave"], way), way, key=lambda w: w[:3])
        ranks = sorted((way[1:3], state) for state, way in found.items())
        ways = {state: (found[state][0], rank, found[state][3]) for rank, (_, state) in enumerate(ranks)}
    state = min(ways, key=lambda s: (ways[s][0] + INSERT * len(_ENDING[s]), ways[s][1]))
    cost, _, steps = ways[state]
    chosen = []
    while steps:
        steps, enter, edits = steps
        chosen.append((enter, edits))
    chosen.reverse()
    chosen[-1] = (chosen[-1][0], chosen[-1][1] + _ENDING[state])

    roles = "".join(one["roles"] for one in slices)
    faults = "".join(one["faults"] for one in slices)
    low = high = before = None
    distinct = 0
    for one in slices:
        for number in one["numbers"]:
            if number is not None and number != before:
                low, high, before, distinct = number if low is None else low, number, number, distinct + 1
    figures = {
        "gaps": high - low + 1 - distinct if distinct else 0,
        "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
        "illegal": sum(roles[i : i + 2] not in _LEGAL for i in range(len(roles) - 1)),
        "cost": cost + INSERT * len(_ENDING[state]), "audit": "".join(edits for _, edits in chosen),
    }
    for one, (enter, edits) in zip(slices, chosen):
        yield {"conv": one["conv"], "slice": one["slice"], "enter": enter, "edits": edits, "figures": None}
    yield {"conv": slices[-1]["conv"], "slice": None, "enter": None, "edits": None, "figures": figures}


_FIGURES = "struct<gaps: long, blank: long, duplicate: long, truncated: long, illegal: long, cost: long, audit: string>"


def _choose_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = [(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    schema = pa.schema([("conv", pa.int64()), ("slice", pa.int64()), ("enter", pa.int32()), ("edits", pa.string()), ("figures", pa.struct([*counts, ("audit", pa.string())]))])
    done = []
    for _, slices in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv"]):
        done += _join_slices(list(slices))
        if len(done) > 10_000:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done = []
    yield pa.RecordBatch.from_pylist(done, schema=schema)


def repaired_turns(turns: list[tuple[str, str]], enter: int, edits: str) -> list[tuple[str, str]]:
    """The (role, text) turns left when ``edits`` are applied, given the state before the first one."""
    state, at, out = enter, 0, []
    for edit in edits:
        role, text = turns[at] if edit != "I" else ("", "")
        at += edit != "I"
        if edit == "D":
            continue
        if edit == "K":
            state = _KEPT[state, role[:1]]
        else:
            state = _NEXT[state]
            role = "user" if state == USER else "assistant"
        out.append((role, text))
    return out


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        repaired = []
        for turns, enter, edits in zip(*(batch[c].to_pylist() for c in ("turns", "enter", "edits"))):
            kept = repaired_turns([(t["role"], t["text"]) for t in turns], enter, edits)
            repaired.append([{"role": role, "text": text} for role, text in kept])
        yield pa.RecordBatch.from_arrays([batch["conv"], batch["slice"], pa.array(repaired, kind)], names=["conv", "slice", "turns"])


@dataclass
class Repairs:
    """``figures``: a row per conversation with its faults, the cost and the edits; ``turns``: the repaired
    turns, as arrays of (role, text) per slice, where slices follow each other by number."""

    figures: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repairs:
    """Find the faults of each conversation and repair its structure.

    ``turns`` has conv_id, turn, role and text; others are ignored. Turns follow each other by number,
    null first, then by role and text. A missing role or text counts as one blank; turns without a
    conv_id form one conversation. Each turn has at most one fault: blank, duplicate (the same role and
    text came earlier) or truncated (the last visible character is none of ``.!?``). ``gaps`` counts the
    missing turn numbers and ``illegal`` the neighbours whose roles may not follow each other. ``audit``
    has D, I, K or R for each turn deleted, put in, kept or given another role. No turns give no rows.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select(row_id("conv_id").alias("conv"), F.col("turn").cast("long").alias("turn"), *filled)
    rows = rows.withColumn("digest", F.xxhash64("role", "text"))
    ordered = rows.repartitionByRange("conv", F.col("turn").asc_nulls_first(), "role", "digest")
    ordered = ordered.sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text").withColumn("part", F.spark_partition_id().cast("long"))
    slices = ordered.mapInArrow(
        _cut_slices, f"conv long, slice long, roles string, faults string, digests array<long>, turns array<{_TURN}>"
    )
    slices = store(slices, "turns")

    said = slices.select("conv", "slice", F.posexplode("digests").alias("i", "digest"))
    said = said.select("conv", "digest", F.struct("slice", "i").alias("place"))
    firsts = said.groupBy("conv", "digest").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = said.join(firsts, ["conv", "digest"]).where("place > first")
    repeated = repeated.groupBy("place.slice").agg(F.collect_set("place.i").alias("repeated"))

    judged = slices.select("conv", "slice", "roles", "faults", F.col("turns.turn").alias("numbers")).join(repeated, "slice", "left")
    paths = judged.mapInArrow(
        _find_paths, f"conv long, slice long, roles string, faults string, numbers array<long>, paths array<{_PATH}>"
    )
    paths = paths.repartition("conv").sortWithinPartitions("conv", "slice")
    chosen = store(paths.mapInArrow(_choose_paths, f"conv long, slice long, enter int, edits string, figures {_FIGURES}"), "edits")

    conv_id = F.when(F.col("conv") != NO_ID, F.col("conv")).alias("conv_id")
    edits = chosen.where("figures is null").select("slice", "enter", "edits")
    edited = slices.select("conv", "slice", "turns").join(edits, "slice").mapInArrow(
        _apply_edits, "conv long, slice long, turns array<struct<role: string, text: string>>"
    )
    return Repairs(chosen.where("figures is not null").select(conv_id, "figures.*"), edited.select(conv_id, "slice", "turns"))


def _digest_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation in ordered slices, which are read one after the other."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turns"))))
    ids, digests = [], []
    for conv, slices in groupby(rows, key=lambda row: row[0]):
        digest, between = hashlib.sha256(), b""
        for _, turns in slices:
            for turn in turns:
                digest.update(between + f"{turn['role']}:{turn['text']}".encode())
                between = b"\n"
        ids.append(conv)
        digests.append(digest.hexdigest())
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns (``role:text``, a line each) per conversation.

    ``ids`` lists the conv_id values to report; one without turns has zeros, no edits and the digest of
    an empty text.
    """
    repairs = repair_conversations(turns)
    ordered = repairs.turns.repartition("conv_id").sortWithinPartitions("conv_id", "slice")
    digests = ordered.mapInArrow(_digest_turns, "conv_id long, repaired_sha256 string")
    wanted = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().alias("w")
    found = repairs.figures.withColumnRenamed("conv_id", "id").join(digests.withColumnRenamed("conv_id", "other"), F.col("id").eqNullSafe(F.col("other")))
    joined = wanted.join(found, F.col("w.conv_id").eqNullSafe(F.col("id")), "left")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = hashlib.sha256().hexdigest()
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"))
