"""Fingerprints under which texts at a small edit distance agree in most places.

Every text is read by the same random walk: at each step the walk notes the character it stands on
and then moves on or stays, as a random bit drawn for that step and character says. After an edit
two walks fall back into step within a few characters, so edit distance becomes Hamming distance
between the notes. A fingerprint keeps the notes of a fixed sample of steps, equally many from each
doubling of the text's length, so short and very long texts both fill it well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.stored import broadcast_if_small, components, row_id, store

#: Notes kept from steps 0-63, then from 64-127, 128-255 and so on.
NOTES = 64
_SEED = 20
_TURNS = 4096
_END = 255
_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+", dtype=np.uint8)


def _random_moves() -> np.ndarray:
    moves = np.random.default_rng(_SEED).integers(0, 2, size=(_TURNS, 256), dtype=np.int64)
    moves[:, _END] = 0  # a walk that reached the end stays there
    return moves


_MOVES = _random_moves()


def _sampled_steps(longest: int) -> np.ndarray:
    """Steps noted in walks of up to ``longest`` steps."""
    random = np.random.default_rng(_SEED + 1)
    steps, first = [np.arange(NOTES)], NOTES
    while first < longest:
        steps.append(first + np.sort(random.choice(first, NOTES, replace=False)))
        first *= 2
    return np.concatenate(steps)


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; all walks take each step together."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    points = np.frombuffer("\0".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = (points * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(_END)
    codes = codes.astype(np.uint8)
    ends = starts + lengths
    codes[ends] = _END
    steps = _sampled_steps(int(lengths.max(initial=0)) * 4 + NOTES)
    notes = np.full((len(steps), len(texts)), _END, dtype=np.uint8)
    active, at, row, step = np.arange(len(texts)), starts.copy(), 0, 0
    while len(active):
        for _ in range(256):
            here = codes.take(at)
            if row < len(steps) and step == steps[row]:
                notes[row, active] = here
                row += 1
            at += _MOVES[step % _TURNS].take(here)
            step += 1
        going = at < ends[active]
        if not going.all():
            active, at = active[going], at[going]
    filled = (notes != _END).sum(axis=0)
    letters = np.where(notes == _END, ord("-"), _ALPHABET[notes % len(_ALPHABET)]).astype(np.uint8).T
    return [line[:n].tobytes().decode() for line, n in zip(np.ascontiguousarray(letters), filled)]


def likeness(a: str, b: str) -> float:
    """Estimated share of walk steps on which two fingerprints agree, from 0 to 1.

    Each note counts for the steps it was sampled from; steps only one of the walks made disagree.
    """
    longer = max(len(a), len(b))
    if not longer:
        return 1.0
    x, y = (np.frombuffer(s.ljust(longer, "-").encode(), dtype=np.uint8) for s in (a, b))
    group = np.arange(longer) // NOTES
    weight = np.where(group == 0, 1.0, 2.0 ** (group - 1))
    return float(weight[x == y].sum() / weight.sum())


def _with_next(size: int):
    """Task code: fingerprints of each document and of its edited text; rows come sorted by id."""

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        texts = [text for _, text, _ in rows]
        edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for _, text, after in rows]
        prints = fingerprints(texts + edited + [rows[-1][2]])
        own, changed, following = prints[: len(rows)], prints[len(rows) : -1], prints[1 : len(rows)] + prints[-1:]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([doc for doc, _, _ in rows], pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                pa.array(edited, pa.string()), pa.array(own, pa.string()), pa.array(changed, pa.string()),
                pa.array(map(likeness, own, changed), pa.float64()), pa.array(map(likeness, own, following), pa.float64()),
            ],
            names=["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, done, chars = None, [], 0
        for batch in batches:
            for doc, text, part, own in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part", "own"))):
                if waiting and waiting[2] == part:
                    done.append((waiting[0], waiting[1], text))
                    chars += len(waiting[1])
                    if chars > size:
                        yield batch_of(done)
                        done, chars = [], 0
                elif done:
                    yield batch_of(done)
                    done, chars = [], 0
                waiting = (doc, text, part) if own else None
        if done:
            yield batch_of(done)

    return rows


def edited_fingerprints(docs: DataFrame, part_chars: int = 6_000_000) -> DataFrame:
    """Fingerprint each text, and the same text with its second half overwritten by the next one.

    ``docs`` has doc_id and text; others are ignored. Documents follow each other by doc_id, null
    last, and the first follows the last; rows that share an id are ordered by text. The last
    floor(n / 2) of a text's n characters give way to the first as many of the next text, or to all
    of it. Returns doc_id, n_chars, edited_text, fingerprint, edited_fingerprint, and the likeness of
    the document's fingerprint to that of its edited text (near_edited) and of the next document
    (near_next). A null text is empty; empty texts have an empty fingerprint.

    The corpus is cut into id ranges of about ``part_chars`` characters. Each range also gets the
    first document of the range after it, so every text meets its successor in one shuffle. Only the
    range bounds pass through the driver.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("id"), text.alias("text"))
    sized = store(rows.select("id", F.col("id").cast("double").alias("at"), F.length("text").alias("n")), "sizes")
    parts = max(1, -(-(sized.agg(F.sum("n")).first()[0] or 0) // part_chars))
    bounds = sized.approxQuantile("at", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    ranges = Bucketizer(splits=[-math.inf, *sorted({*bounds, 0.0}), math.inf], inputCol="at", outputCol="part")
    firsts = ranges.transform(sized).groupBy("part").agg(F.min("id").alias("id")).orderBy("part").collect()
    before = [(first.id, firsts[i - 1].part) for i, first in enumerate(firsts)]
    guests = spark.createDataFrame(before, "id long, part double").withColumn("own", F.lit(False))
    placed = ranges.transform(rows.withColumn("at", F.col("id").cast("double"))).drop("at")
    own = F.struct("part", F.lit(True).alias("own"))
    also = F.struct(F.col("guest.part").alias("part"), F.col("guest.own").alias("own"))
    guests = guests.select("id", F.struct("part", "own").alias("guest"))
    copied = placed.join(broadcast_if_small(guests), "id", "left").withColumn("to", F.explode(F.array_compact(F.array(own, F.when(F.col("guest").isNotNull(), also)))))
    dealt = copied.select("doc_id", "id", "text", "to.part", "to.own").repartition("part")
    ordered = dealt.sortWithinPartitions("part", F.desc("own"), "id", "text").select("doc_id", "text", "part", "own")
    return ordered.mapInArrow(
        _with_next(part_chars),
        "doc_id long, n_chars long, edited_text string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )


def _likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")


def similar_fingerprints(prints: DataFrame, least: float = 0.8, bands: int = 24, width: int = 6) -> DataFrame:
    """Group texts of small edit distance: (doc_id, group_id) for each row in a group.

    ``prints`` has doc_id and fingerprint. Each band takes ``width`` sampled notes from the last two
    full stretches of a fingerprint. Texts that agree on a band are compared with its first text,
    and stay linked if their likeness is at least ``least``. Banding finds most such pairs, not all.
    """
    random = np.random.default_rng(_SEED + 2)
    rows = prints.where("doc_id is not null and fingerprint <> ''").select("doc_id", "fingerprint").distinct()
    last = F.greatest(F.floor(F.length("fingerprint") / NOTES) - 1, F.lit(0))
    keyed = rows.withColumn("stretch", F.explode(F.array_distinct(F.array(last, F.greatest(last - 1, F.lit(0))))))
    notes = F.substring(F.col("fingerprint"), F.col("stretch").cast("int") * NOTES + 1, F.lit(NOTES))
    picks = [F.concat(F.lit(f"{i}:"), *[F.substring("notes", int(p) + 1, 1) for p in random.choice(NOTES, width, replace=False)]) for i in range(bands)]
    keyed = keyed.withColumn("notes", notes).select("doc_id", "stretch", F.explode(F.array(*picks)).alias("band"))
    firsts = keyed.groupBy("stretch", "band").agg(F.min("doc_id").alias("first"))
    pairs = keyed.join(firsts, ["stretch", "band"]).where("first <> doc_id").select("first", "doc_id").distinct()
    left = rows.select(F.col("doc_id").alias("first"), F.col("fingerprint").alias("other"))
    near = pairs.join(rows, "doc_id").join(left, "first").where(F.pandas_udf(_likeness, "double")("fingerprint", "other") >= least)
    return components(near.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))).select(
        F.col("node").alias("doc_id"), F.col("component").alias("group_id")
    )
