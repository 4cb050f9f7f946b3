"""Find licence notices and identifier tags in texts and tell how freely each text may be used.

Two automata (Aho-Corasick) run over each text: one finds notice phrases among its words, the other
finds tags such as ``SPDX-License-Identifier:``. The expression behind a tag joins identifiers with
and, or, with and brackets; it is turned into postfix order (shunting-yard) and evaluated on the way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases that name a licence family, and the label of each.
FAMILIES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further phrases, with the identifier of the licence that each one names.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "cc0 1 0": "cc0-1.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "affero general public license version 3": "agpl-3.0",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "all rights reserved": "all-rights-reserved",
}

#: Tags that an expression follows on the same line.
TAGS = ("spdx-license-identifier:", "license-expression:")

#: How freely a text under a licence may be used, by the longest beginning of its identifier.
FREEDOM = {
    "": 0.5,  # identifiers not listed here
    "0bsd": 1.0, "apache": 1.0, "bsd": 1.0, "cc-by": 1.0, "cc0": 1.0, "isc": 1.0, "mit": 1.0, "unlicense": 1.0, "zlib": 1.0,
    "epl": 0.7, "lgpl": 0.7, "mpl": 0.7,
    "cc-by-sa": 0.4, "gpl": 0.4, "agpl": 0.3,
    "cc-by-nc": 0.1, "cc-by-nd": 0.1, "all-rights-reserved": 0.0, "proprietary": 0.0,
}
#: What an exception (``gpl-2.0 with classpath-exception-2.0``) adds.
EXCEPTION = 0.3

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+-]*")
#: Separates the expression from what follows it, such as the end of a comment.
_END = re.compile(r"[^a-z0-9.+\-() \t]")

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)


def freedom(identifier: str) -> float:
    """How freely texts under one licence may be used, from 0 to 1."""
    return FREEDOM[max((start for start in FREEDOM if identifier.startswith(start)), key=len)]


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Identifiers and freedom of a lower-case licence expression; None if it is malformed.

    ``with`` binds closest, then ``and``, then ``or``. Under ``or`` the user picks the freer side,
    under ``and`` the stricter one holds.
    """
    output: list[float] = []
    waiting: list[str] = []
    named: list[str] = []
    operand_next = True

    def apply() -> None:
        operator, right, left = waiting.pop(), output.pop(), output.pop()
        output.append({"or": max, "and": min, "with": lambda a, b: min(1.0, a + EXCEPTION)}[operator](left, right))

    for token in _TOKEN.findall(expression):
        if token == "(" and operand_next:
            waiting.append(token)
        elif token == ")" and not operand_next:
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                return None
            waiting.pop()
        elif token in _PRECEDENCE and not operand_next:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                apply()
            waiting.append(token)
            operand_next = True
        elif token not in _PRECEDENCE and token not in "()" and operand_next:
            exception = bool(waiting) and waiting[-1] == "with"
            output.append(0.0 if exception else freedom(token))
            named += [] if exception else [token]
            operand_next = False
        else:
            return None
    while waiting and waiting[-1] != "(":
        if operand_next:
            return None
        apply()
    return None if waiting or operand_next else (named, output[0])


def _automaton(phrases: Mapping[str, object]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, value in phrases.items():
        found.add_word(phrase, (phrase, value))
    found.make_automaton()
    return found


def _expressions(text: str, tags: ahocorasick.Automaton) -> Iterator[tuple[list[str], float]]:
    """Identifiers and freedom of each tagged expression; a malformed one counts as all of its words joined by and."""
    for end, _ in tags.iter(text):
        stop = _END.search(text, end + 1)
        expression = text[end + 1 : stop.start() if stop else len(text)]
        names = [t for t in _TOKEN.findall(expression) if t not in _PRECEDENCE and t not in "()"]
        if names:
            yield evaluate(expression) or (names, min(map(freedom, names)))


def _scan(notices: dict[str, str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, tags = _automaton({f" {p} ": label for p, label in notices.items()}), _automaton(dict.fromkeys(TAGS))
        place = pa.struct([("word", pa.int64()), ("label", pa.string())])
        for batch in batches:
            counts, places, labels, scores = [], [], [], []
            for text in batch["text"].to_pylist():
                data = (text or "").encode()
                words = data.translate(_SPACED).split()
                # One character per byte, so that the automata see equal places in text and bytes.
                spaced = f" {b' '.join(words).decode('latin-1')} "
                found, free, at, word = [], [1.0], 0, 0
                hits = sorted((end - len(phrase) + 1, label) for end, (phrase, label) in phrases.iter(spaced))
                for start, label in hits:
                    word += spaced.count(" ", at, start)
                    at = start
                    found.append({"word": word, "label": label})
                    free.append(freedom(label))
                named = {p["label"] for p in found}
                for names, score in _expressions(data.translate(_LOWER).decode("latin-1"), tags):
                    named.update(names)
                    free.append(score)
                counts.append(len(words))
                places.append(found)
                labels.append(sorted(named))
                scores.append(min(free))
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)), pa.array(labels, pa.list_(pa.string())), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "notices", "labels", "score"])

    return rows


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None) -> DataFrame:
    """Licences named in each text: (doc_id, n_words, notices, labels, score), one row per row of ``docs``.

    ``docs`` has doc_id and text; others are ignored, and a null text is empty. Words are runs of ASCII
    letters and digits and of other scripts' characters, A-Z being a-z. ``notices`` lists each place of a
    phrase as (word, label) in order, words counted from 0; phrases may overlap. ``labels`` also has the
    identifiers of tagged expressions. ``score`` is the freedom of the strictest notice or expression,
    as ``FREEDOM`` states it, and 1 if there is none.
    """
    # The phrases of a caller come beside the library's own; the same phrase takes the caller's label.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(
        _scan(FAMILIES | NOTICES | dict(notices or {})),
        "doc_id long, n_words long, notices array<struct<word: long, label: string>>, labels array<string>, score double",
    )
