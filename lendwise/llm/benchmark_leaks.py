"""Find passages of benchmark items in documents, exact or slightly changed.

A window as long as the item is laid at every place of a document. Running counts of the document's
word shingles that the item has tell which windows share enough of them to be similar. Those are
compared exactly by weighted shingles, each counting as often as it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.words import window_hashes, word_blocks

_FOUND = "doc_id long, item_id long, start long, n_words long, similarity double"


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    x, y = Counter(a.tolist()), Counter(b.tolist())
    return (x & y).total() / max(1, (x | y).total())


class ItemIndex:
    """Benchmark items by their shingles."""

    def __init__(self, items: list[tuple[int, str]], size: int) -> None:
        self.size = size
        self.ids, self.lengths, self.shingles = [], [], []
        texts = pa.array([text for _, text in items], pa.string())
        for block in word_blocks(texts, lower=True, letters_only=True):
            for i in range(len(block)):
                words = block.hashes[block.bounds[i] : block.bounds[i + 1]]
                if len(words) >= size:
                    self.ids.append(items[block.first + i][0])
                    self.lengths.append(len(words))
                    self.shingles.append(window_hashes(words, size))
        self.holders: dict[int, list[int]] = {}
        for i, shingles in enumerate(self.shingles):
            for h in np.unique(shingles).tolist():
                self.holders.setdefault(h, []).append(i)
        self.known = np.array(sorted(self.holders), dtype=np.uint64)

    def leaks(self, shingles: np.ndarray, hits: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """Best window for each item found in one document: item to (similarity, start)."""
        places: dict[int, list[int]] = {}
        for at in hits.tolist():
            for i in self.holders[int(shingles[at])]:
                places.setdefault(i, []).append(at)
        best: dict[int, tuple[float, int]] = {}
        for i, own in places.items():
            item = self.shingles[i]
            width = min(len(item), len(shingles))
            # Shared shingles s of w and m make s / (w + m - s) of the union.
            needed = least * (width + len(item)) / (1 + least) - 1e-6
            if len(own) < needed:
                continue
            shared = np.zeros(len(shingles) + 1, dtype=np.int64)
            shared[np.array(own) + 1] = 1
            shared = np.cumsum(shared)
            for start in np.flatnonzero(shared[width:] - shared[:-width] >= needed).tolist():
                similarity = _similarity(shingles[start : start + width], item)
                if similarity >= least and similarity > best.get(i, (0.0, 0))[0]:
                    best[i] = (similarity, start)
        return best


def _search(items: list[tuple[int, str]], size: int, least: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, size)
        for batch in batches:
            found = []
            ids = batch["doc_id"].to_pylist()
            for block in word_blocks(batch["text"], lower=True, letters_only=True) if len(index.known) else ():
                shingles, whole = block.windows(size)
                at = np.minimum(np.searchsorted(index.known, shingles), len(index.known) - 1)
                hits = np.flatnonzero((index.known[at] == shingles) & whole)
                docs = np.searchsorted(block.bounds, hits, side="right") - 1
                for doc in np.unique(docs):
                    begin, end = block.bounds[doc], block.bounds[doc + 1]
                    own = index.leaks(shingles[begin : end - size + 1], hits[docs == doc] - begin, least)
                    found += [(ids[block.first + doc], index.ids[i], int(s), index.lengths[i], v) for i, (v, s) in own.items()]
            columns = list(zip(*found)) or [()] * 5
            types = [pa.int64()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "item_id", "start", "n_words", "similarity"])

    return rows


def find_leaks(docs: DataFrame, items: DataFrame, size: int = 5, least: float = 0.8, at_once: int = 2000) -> DataFrame:
    """Benchmark items found in documents: one row per document and item.

    ``docs`` has doc_id and text, ``items`` item_id and text; others are ignored. Returns doc_id,
    item_id, the start and length in words of the most similar window, and its similarity: the
    shared share of ``size``-word shingles, at least ``least``. Case and ASCII punctuation do not
    count. Null texts and items of fewer than ``size`` words are never found.

    Items are searched ``at_once`` at a time, each time over all documents, so a task never holds
    more of them, whatever the size of the benchmark.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = items.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    found, part = None, []

    def searched(part: list) -> DataFrame:
        return rows.mapInArrow(_search(part, size, least), _FOUND)

    for item in wanted.distinct().toLocalIterator():
        part.append((item.item_id, item.text))
        if len(part) == at_once:
            found = searched(part) if found is None else found.unionByName(searched(part))
            part = []
    if part or found is None:
        found = searched(part) if found is None else found.unionByName(searched(part))
    return found
