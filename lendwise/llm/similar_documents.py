"""Group documents whose word shingles overlap: an exact set-similarity join.

Equal shingle sets are grouped by digest first. For the rest, the range of shingle hashes is cut
into segments, more of them than two similar sets can differ in, so similar sets agree on whole
segments. The number of segments depends on the size band of the smaller set. Each document then
keeps only the rarest segments it needs for that guarantee. Documents that share a kept segment
form families, and within a family every pair is compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.stored import components, identified, store
from lendwise.llm.words import WordBlock, mix, window_hashes, word_blocks

_SIGNATURES = "signature long, id long, band int, spare int"
#: Shingles of one side of a comparison that a task holds at once.
BLOCK_SHINGLES = 1_000_000
#: Documents of one side of a comparison; a task holds a few matrices of twice as many rows and columns.
BLOCK_DOCUMENTS = 2000
_WHOLE = np.uint64(0xA0761D6478BD642F)


def shingle_set(block: WordBlock, i: int, size: int, hashes: np.ndarray) -> np.ndarray:
    """Sorted distinct shingles of text ``i``; a text with fewer words is one shingle."""
    begin, end = block.bounds[i], block.bounds[i + 1]
    n = end - begin
    if n >= size:
        return np.unique(hashes[begin : end - size + 1])
    return window_hashes(block.hashes[begin:end], n) ^ _WHOLE if n else block.hashes[:0]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text in turn, A-Z read as a-z."""
    for block in word_blocks(texts, lower=True):
        hashes = window_hashes(block.hashes, size)
        for i in range(len(block)):
            yield shingle_set(block, i, size, hashes)


class Segments:
    """How sets are cut into segments, for sets that share ``percent`` of their union."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.edges = [1]

    def band(self, n: int) -> int:
        """Number of the size band of ``n``; a band's largest size is at most 1 / similarity its smallest."""
        while self.edges[-1] <= n:
            self.edges.append(max(self.edges[-1] + 1, self.edges[-1] * 100 // self.percent))
        return int(np.searchsorted(self.edges, n, side="right")) - 1

    def of(self, shingles: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """(signatures, band, spare): a document may leave out its ``spare`` most frequent ones.

        A set also belongs to lower bands that hold smaller sets it may resemble.
        """
        n = len(shingles)
        if not n:
            return
        own = self.band(n)
        lowest = self.band(-(-n * self.percent // 100))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
        sparse = False
        for band in range(lowest, own + 1):
            differ = (self.edges[band + 1] - 1) * (100 - self.percent) // self.percent
            if not differ:  # only equal sets are similar
                continue
            salt = np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
            if differ == 1:  # the whole set, and the set without each one of its shingles
                yield mix(np.append(sums[-1] - mix(shingles), sums[-1]) ^ salt), band, 0
                continue
            # Some segments are empty and match every set, so there are more than ``differ`` + 1.
            count = differ + 4 + (differ + 1) // 8
            cuts = np.searchsorted(shingles, np.arange(count, dtype=np.uint64) * np.uint64((1 << 64) // count))
            cuts = np.append(cuts, n)
            full = np.flatnonzero(np.diff(cuts))
            values = sums[cuts[full + 1]] - sums[cuts[full]]
            yield mix(values ^ (salt + full.astype(np.uint64))), band, max(0, len(full) - differ - 1)
            sparse |= len(full) <= differ
        if sparse:  # two such sets may agree on empty segments only: compare single shingles
            yield shingles, -1, n - n * (100 - self.percent) // 100 - 1


def _digest(shingles: np.ndarray) -> bytes | None:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None


def _describe(size: int):
    """Task code: set size and digest of each text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _digest(s)) for s in shingle_sets(batch["text"], size)]
            counts, digests = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary())],
                names=["doc_id", "id", "n_shingles", "digest"],
            )

    return rows


def _sign(size: int, percent: int):
    """Task code: signatures of each text; of equal sets in a batch only the first is signed."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = Segments(percent)
        for batch in batches:
            batch = batch.take(pa.compute.sort_indices(batch["id"]))
            seen, parts, size_now = set(), [], 0
            for doc, shingles in zip(batch["id"].to_pylist(), shingle_sets(batch["text"], size)):
                digest = _digest(shingles)
                if digest is None or digest in seen:
                    continue
                seen.add(digest)
                for values, band, spare in segments.of(shingles):
                    parts.append((values, doc, band, spare))
                    size_now += len(values)
                if size_now > 500_000:
                    yield _signature_batch(parts)
                    parts, size_now = [], 0
            if parts:
                yield _signature_batch(parts)

    return rows


def _signature_batch(parts: list) -> pa.RecordBatch:
    values, docs, bands, spares = zip(*parts)
    counts = [len(v) for v in values]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate(values).view(np.int64)),
            pa.array(np.repeat(np.array(docs, dtype=np.int64), counts)),
            pa.array(np.repeat(np.array(bands, dtype=np.int32), counts)),
            pa.array(np.repeat(np.array(spares, dtype=np.int32), counts)),
        ],
        names=["signature", "id", "band", "spare"],
    )


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes, added up over slices of the shared shingles."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((n, width), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    return common.astype(np.int32)  # exact: counts stay far below 2**24


def _links(size: int, percent: int):
    """Task code: of the documents of one family, edges that join each linked group."""

    def rows(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = list(shingle_sets(table["text"].combine_chunks(), size))
        counts = np.array([len(s) for s in sets])
        common = common_counts(sets)
        linked = 100 * common >= percent * (counts[:, None] + counts[None, :] - common)
        linked[counts == 0] = False
        a, b = [], []
        left = np.ones(len(ids), dtype=bool)
        for root in np.argsort(ids, kind="stable"):
            if not left[root]:
                continue
            left[root] = False
            frontier = np.array([root])
            while len(frontier):
                frontier = np.flatnonzero(linked[frontier].any(axis=0) & left)
                left[frontier] = False
                a += [ids[root]] * len(frontier)
                b += ids[frontier].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return rows


def dealt_blocks(placed: DataFrame) -> DataFrame:
    """Cut families into blocks that fit a task: (id, family, i, j), where all of one (family, i, j) meet.

    ``placed`` has id, family and the number ``n`` of shingles. Every two documents of a family meet.
    """
    needed = F.greatest(F.sum("n") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)
    blocks = placed.groupBy("family").agg(F.ceil(needed).cast("int").alias("blocks"))
    placed = placed.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.select("id", "family", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return placed.select("id", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar shingle sets.

    Returns (doc_id, n_shingles, component_id) per row of ``docs`` (doc_id, text; other columns are
    ignored). Words are lower-cased in A-Z; a shingle is ``size`` words, or the whole text if it
    has fewer. Two documents link when they share at least ``percent`` of the union of their
    shingles. ``component_id`` is the smallest id reachable over links. An empty or null text
    links with nothing. Different texts that share a ``doc_id``, or have none, are told apart; the
    ``component_id`` is null where no document of the group has an id.
    """
    rows = identified(docs)
    described = store(rows.mapInArrow(_describe(size), "doc_id long, id long, n_shingles long, digest binary"), "shingles")
    filled = described.where("digest is not null")
    classes = filled.groupBy("digest").agg(F.min("id").alias("first"))
    members = store(described.join(classes, "digest", "left").select("doc_id", "id", "n_shingles", F.coalesce("first", "id").alias("first")), "classes")
    copies = members.where("first <> id").select("id").distinct()

    signed = rows.select("id", "text").mapInArrow(_sign(size, percent), _SIGNATURES)
    uses = signed.withColumn("uses", F.count("*").over(Window.partitionBy("signature"))).where("uses > 1")
    rarest = Window.partitionBy("id", "band").orderBy(F.desc("uses"), "signature")
    kept = (
        store(uses, "signatures").join(copies, "id", "left_anti")
        .withColumn("place", F.row_number().over(rarest)).where("place > spare")
        .select("signature", "id").distinct()
    )
    kept = store(kept, "kept")
    firsts = kept.groupBy("signature").agg(F.min("id").alias("a"))
    families = components(kept.join(firsts, "signature").select("a", F.col("id").alias("b")))

    sizes = members.where("first = id").groupBy("id").agg(F.sum("n_shingles").alias("n"))
    placed = families.select(F.col("node").alias("id"), F.col("component").alias("family")).join(sizes, "id")
    placed = dealt_blocks(placed)
    texts = rows.select("id", "text").join(placed, "id")
    links = texts.groupBy("family", "i", "j").applyInArrow(_links(size, percent), "a long, b long")
    linked = components(links)

    labels = linked.select(F.col("node").alias("first"), F.col("component"))
    joined = members.join(labels, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("id"))
    names = members.groupBy("id").agg(F.min("doc_id").alias("component_id"))
    return joined.join(names, "id").select("doc_id", "n_shingles", "component_id")
