"""Remove word passages that already occurred earlier in the corpus.

Each word position starts a suffix. Two suffixes that share their first ``size`` words meet in a
node of the corpus's suffix tree at that depth, and such nodes are the repeated passages. The
tree is never built whole: suffixes are dealt out by a short word sequence they contain, so every
part is a small subtree, and a part only compares suffixes down to the depth that counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.stored import identified, store
from lendwise.llm.words import word_blocks

_SUFFIXES = "part long, doc_id long, start long, n long, run array<long>"
_RUNS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n", pa.int64())])


def _starts(*changes: np.ndarray) -> np.ndarray:
    """Where runs begin, given arrays that are constant within a run."""
    new = np.ones(len(changes[0]), dtype=bool)
    new[1:] = False
    for x in changes:
        new[1:] |= x[1:] != x[:-1]
    return np.flatnonzero(new)


def _is_repeat(hashes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which suffixes equal one at an earlier place; the arrays are in order of place."""
    order = np.argsort(hashes, kind="stable")
    at = _starts(hashes[order])
    first = np.empty(len(order), dtype=np.int64)
    first[order] = np.repeat(order[at], np.diff(np.append(at, len(order))))
    return (doc != doc[first]) | (start != start[first])


def _consecutive(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes of one document: where they begin and their lengths."""
    if not len(doc):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    at = _starts(doc, start - np.arange(len(start)))
    return at, np.diff(np.append(at, len(doc)))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _suffix_rows(size: int, prefix: int):
    """Task code: the suffixes of each document, neighbours of one part in one row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch["id"]))
            ids = batch["id"].to_numpy()
            for block in word_blocks(batch["text"]):
                hashes, whole = block.windows(size)
                if not whole.any():
                    continue
                counts = np.diff(block.bounds)
                doc = np.repeat(ids[block.first : block.first + len(block)], counts)[: len(hashes)][whole]
                start = (np.arange(len(block.hashes)) - np.repeat(block.bounds[:-1], counts))[: len(hashes)][whole]
                part = _lowest(block.windows(prefix)[0], size - prefix + 1)[whole]
                hashes = hashes[whole]
                again = _is_repeat(hashes, doc, start)
                at, n = _consecutive(doc[again], start[again])
                yield _suffix_batch(part[again][at], doc[again][at], start[again][at], n, np.zeros(len(at), int), hashes[:0])
                new = ~again
                part, doc, start, hashes = part[new], doc[new], start[new], hashes[new]
                at = _starts(part, doc, start - np.arange(len(start)))
                runs = np.diff(np.append(at, len(part)))
                yield _suffix_batch(part[at], doc[at], start[at], np.zeros(len(at), int), runs, hashes)

    return rows


def _suffix_batch(part, doc, start, n, runs, hashes) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum(runs)]).astype(np.int32)
    run = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes.view(np.int64)))
    columns = [pa.array(part.view(np.int64)), pa.array(doc), pa.array(start), pa.array(n), run]
    return pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "start", "n", "run"])


def _repeats_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: repeated suffixes of each part; rows come sorted by part, document and start.

    Between batches only the distinct suffixes of the current part are kept.
    """
    empty = np.empty(0, dtype=np.int64)
    last, seen = None, (empty, empty, empty)
    for batch in batches:
        if not len(batch):
            continue
        part, doc, start, n = (batch[x].to_numpy() for x in ("part", "doc_id", "start", "n"))
        known = n > 0
        if known.any():
            yield pa.RecordBatch.from_arrays([pa.array(x[known]) for x in (doc, start, n)], schema=_RUNS)
        if part[0] != last:
            seen = (empty, empty, empty)
        same = part[1:] == part[:-1]
        shared = np.zeros(len(part), dtype=bool)
        shared[1:] |= same
        shared[:-1] |= same
        shared |= (part == part[-1]) | (part == last)
        shared &= ~known
        last = part[-1]
        runs = batch["run"].filter(pa.array(shared))
        lengths = runs.value_lengths().to_numpy(zero_copy_only=False)
        hashes = np.concatenate([seen[0], runs.flatten().to_numpy()])
        docs = np.concatenate([seen[1], np.repeat(doc[shared], lengths)])
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        starts = np.concatenate([seen[2], np.repeat(start[shared], lengths) + within])
        if not len(hashes):
            continue
        again = _is_repeat(hashes, docs, starts)
        at, n = _consecutive(docs[again], starts[again])
        yield pa.RecordBatch.from_arrays([pa.array(docs[again][at]), pa.array(starts[again][at]), pa.array(n)], schema=_RUNS)
        current = np.concatenate([np.full(len(seen[0]), part[0] == last), np.repeat(part[shared] == last, lengths)]) & ~again
        seen = (hashes[current], docs[current], starts[current])


def repeated_runs(rows: DataFrame, size: int = 20, prefix: int = 5) -> DataFrame:
    """Suffixes of ``rows`` (id, text) that begin with ``size`` words found earlier: (doc_id, start, n) per run of ``n``.

    Earlier means a smaller ``id`` or, within one document, a smaller start. Texts that are null or shorter than ``size`` words have no such suffix.

    Repeats within a block of documents are settled before the shuffle, so a passage that a third
    of the corpus shares sends one row per block.
    """
    suffixes = rows.select("id", "text").mapInArrow(_suffix_rows(size, prefix), _SUFFIXES)
    dealt = suffixes.repartition("part").sortWithinPartitions("part", "doc_id", "start")
    return dealt.mapInArrow(_repeats_of_parts, "doc_id long, start long, n long")


def _keep_words(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, starts, lengths in zip(batch["text"], batch["starts"], batch["lengths"]):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if starts.is_valid and len(starts):
                    keep = np.zeros(len(words) + 1, dtype=np.int64)
                    begin = starts.values.to_numpy()
                    np.add.at(keep, begin, 1)
                    np.add.at(keep, begin + lengths.values.to_numpy() + size - 1, -1)
                    words = [w for w, covered in zip(words, np.cumsum(keep)) if not covered]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return rows


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """Drop every word that lies in a passage of ``size`` words seen earlier in the corpus.

    Returns (doc_id, n_words, n_removed, kept_text) for each row of ``docs`` (doc_id, text; other
    columns are ignored). Kept words are joined by one blank. Repeats are judged on the texts as
    given, so removing one passage never uncovers or hides another. An empty or null text gives
    0, 0 and an empty text. Documents come in order of ``doc_id``, null last; of different texts under
    one ``doc_id`` each is a document of its own, in a fixed order. Rows equal in both are one
    document, so neither loses what it has in common with the other.
    """
    rows = identified(docs)
    found = store(repeated_runs(rows, size), "repeats")
    runs = found.groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("lengths")
    )
    joined = rows.join(runs, "id", "left").select("doc_id", "text", "starts", "lengths")
    return joined.mapInArrow(_keep_words(size), "doc_id long, n_words long, n_removed long, kept_text string")
