"""Licence scans against plain matching and nested minimum and maximum, on texts made up for these tests."""

import itertools
import random
import re

import pytest

from lendwise.llm.license_scans import EXCEPTION, FAMILIES, FREEDOM, NOTICES, evaluate, freedom, scan_licenses
from lendwise.llm.queries import license_labels

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expression(rng, depth):
    """A random expression and its freedom, built up together."""
    if depth == 0 or rng.random() < 0.3:
        name = rng.choice(["mit", "gpl-2.0", "mpl-2.0", "cc-by-nc-4.0", "made-up-1"])
        if rng.random() < 0.2:
            return f"{name} with classpath-exception-2.0", min(1.0, freedom(name) + EXCEPTION)
        return name, freedom(name)
    (a, x), (b, y) = expression(rng, depth - 1), expression(rng, depth - 1)
    operator, pick = rng.choice([("and", min), ("or", max)])
    return f"({a}) {operator} ({b})", pick(x, y)


def test_expressions_equal_nested_choices():
    rng = random.Random(1)
    for text, score in (expression(rng, 4) for _ in range(300)):
        assert evaluate(text)[1] == pytest.approx(score), text


@pytest.mark.parametrize("text, score", [
    ("mit or gpl-2.0 and cc-by-nc-4.0", 1.0),  # and binds closer than or
    ("gpl-2.0 and mit or gpl-2.0", FREEDOM["gpl"]),
    ("gpl-2.0 with classpath-exception-2.0 and mit", FREEDOM["gpl"] + EXCEPTION),
])
def test_precedence(text, score):
    assert evaluate(text)[1] == pytest.approx(score)


@pytest.mark.parametrize("text", ["", "mit or", "and mit", "(mit", "mit)", "mit gpl-2.0", "()", "mit (or) gpl"])
def test_malformed_expressions(text):
    assert evaluate(text) is None


def texts():
    rng = random.Random(2)
    bits = ["MIT", "License", "license", "apache", "General", "Public", "É", "\x85", "version", "2", "3", "-", "'", "mit license", "İ", "\n", "2.0"]
    made = [rng.choice([" ", ".", "\x7f"]).join(rng.choice(bits) for _ in range(rng.randrange(1, 60))) for _ in range(200)]
    return [*made, None, "", " \n", "MIT license mit LICENSE", "mit license " * 30_000, made[0], "x" * 100_000]


def test_places_equal_plain_matching(spark, tmp_path):
    rows = list(enumerate(texts())) + [(None, "MIT License"), (7, "GPL")]
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in rows], "doc_id long, text string, labels string, score double")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for doc, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        places = {label: [] for label in FAMILIES.values()}
        named = set()
        for phrase, label in (FAMILIES | NOTICES).items():
            phrase = phrase.split()
            at = [i for i in range(len(words)) if words[i] == phrase[0] and words[i : i + len(phrase)] == phrase]
            named |= {label} if at else set()
            if label in places:
                places[label] = at
        base = list(itertools.chain(*places.values()))
        want.append((doc, len(words), len(base), min(base, default=None), max(base, default=None),
                     ",".join(sorted(k for k, v in places.items() if v)), ",".join(sorted(named)), min([1.0, *map(freedom, named)])))
    got = [tuple(r) for r in license_labels(spark, str(tmp_path)).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(got, key=order) == sorted(want, key=order)


def test_tagged_expressions_are_evaluated(spark):
    lines = [
        "/* SPDX-License-Identifier: (MIT OR GPL-2.0) AND MPL-2.0 */ int x;",
        "# spdx-license-identifier: GPL-2.0 WITH Classpath-exception-2.0\nnext line",
        "SPDX-License-Identifier: MIT OR",
        "SPDX-License-Identifier:",
        "no tag",
    ]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, round(r.score, 6)) for r in scan_licenses(docs).collect()}
    assert got == {
        0: (["gpl-2.0", "mit", "mpl-2.0"], 0.7), 1: (["gpl-2.0"], 0.7), 2: (["mit"], 1.0), 3: ([], 1.0), 4: ([], 1.0),
    }
    assert scan_licenses(docs.where("false")).count() == 0
