"""Hard negatives against plain scoring of all pairs, on vectors made up for these tests."""

import math
import random

import numpy as np
import pytest

from lendwise.llm.hard_negatives import mine_hard_negatives, packed_scores

SCHEMA = "vec_id long, embedding array<double>, label int, rank string, positive_id int"


@pytest.mark.parametrize("size", [1, 300, 10**6, 10**8])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size)
    for rows, others, width in ((3, 17, 64), (1, 1, 1), (4, 5, 0), (2, 0, 3)):
        a, c = rng.integers(-size, size + 1, (rows, width)), rng.integers(-size, size + 1, (others, width))
        assert (packed_scores(a, c) == a @ c.T).all()


def vectors():
    rng = random.Random(4)
    vector = lambda: [rng.gauss(0, 0.2) for _ in range(12)]
    rows = [(i * rng.choice([1, 20]), vector(), rng.randrange(3)) for i in range(700)]
    rows = list({r[0]: r for r in rows}.values())
    same = vector()
    rows += [(20_000 + i, same, i % 4) for i in range(120)]  # many ties
    rows += [(30_000, same[:5], 1), (30_020, [], 1), (-40, vector(), 2)]
    missing = [(40_000, None, 1), (40_020, vector(), None), (None, vector(), 1)]
    broken = [(40_040, [math.nan] * 12, 1), (40_060, [math.inf, *same[1:]], 1), (40_080, [None, *same[1:]], 1)]
    return rows, [*missing, *broken]


def replay(rows, count=5):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = []
    for anchor in (i for i in whole if i % 20 == 0):
        label, v = whole[anchor]
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items())
        for positive, p, _ in [s for s in scores if s[2] == label and s[1] != anchor][:count]:
            fitting = [s for s in scores if s[2] != label and -80 * positive <= -100 * s[0] <= -100 * positive]
            out += [(anchor, p, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fitting[:count], 1)]
    return out


def test_negatives_equal_all_pairs(spark):
    rows, unfit = vectors()
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, *unfit, *rows[:50]]], SCHEMA).repartition(6)
    got = [tuple(r) for r in mine_hard_negatives(table, every=20).collect()]
    want = replay(rows)
    assert len(want) > 300
    assert sorted(got) == sorted(want)


def test_no_vectors_or_no_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1, "x", 1)], SCHEMA)).count() == 0
