"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Components are made integers, so scores are exact. To score many candidates at once, the components
of several candidates are raised above zero and packed into separate fields of one wide number
(Kronecker substitution). One multiplication per anchor component then serves all of them, and the
fields of the sum are their scores. While a packed number stays within the 53 bits in which doubles
are exact, the products are one matrix product; wider numbers use Python's unbounded integers.

Anchors and candidates are dealt into blocks, and every pair of blocks is one group of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.stored import store

#: Most rows of a block of anchors and of a block of candidates.
ANCHOR_BLOCK = 4_000
CANDIDATE_BLOCK = 8_000
#: Anchors whose scores are held at once.
_STRIP = 500
#: Doubles hold integers of so many bits exactly.
_EXACT_BITS = 53


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer components as rows of a matrix; short vectors are filled up with zeros."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, several candidates per multiplication."""
    count, width = candidates.shape
    if not count or not width or not len(anchors):
        return np.zeros((len(anchors), count), dtype=np.int64)
    low_a, low_c = int(anchors.min()), int(candidates.min())
    top = (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c) * width
    bits = max(top.bit_length(), 1)
    exact = bits <= _EXACT_BITS
    fields = max(1, _EXACT_BITS // bits) if exact else 8
    number = np.float64 if exact else object
    raised = np.zeros((-(-count // fields) * fields, width), dtype=np.int64 if exact else object)
    raised[:count] = candidates.astype(raised.dtype) - low_c
    packed = sum(raised[i::fields] * (1 << bits * i) for i in range(fields)).astype(number)
    sums = (anchors.astype(raised.dtype) - low_a).astype(number) @ packed.T
    sums = sums.astype(np.int64) if exact else sums
    scores = np.empty((len(anchors), len(raised)), dtype=raised.dtype)
    for i in range(fields):
        scores[:, i::fields] = sums >> bits * i & (1 << bits) - 1
    # Take back what raising both sides above zero has added.
    scores = scores[:, :count] + low_a * candidates.sum(axis=1, dtype=raised.dtype)
    scores += (low_c * (anchors.sum(axis=1, dtype=raised.dtype) - low_a * width))[:, None]
    return scores.astype(np.int64)


def _sides(anchors: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sizes = [int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (anchors, candidates)]
    return _matrix(anchors["vector"], max(sizes)), _matrix(candidates["vector"], max(sizes))


def _best_positives(count: int):
    """Task code: the best ``count`` candidates of each anchor's own label in one pair of blocks."""

    def rows(key, anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        a, c = _sides(anchors, candidates)
        anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        found = []
        for label in np.unique(anchor_labels):
            own, same = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            for strip in np.split(own, range(_STRIP, len(own), _STRIP)):
                scores = packed_scores(a[strip], c[same])
                for anchor, line in zip(anchor_ids[strip], scores):
                    # One more, as the anchor may be among them; a stable order keeps smaller ids first.
                    if len(line) > count + 1:
                        least = np.partition(line, -count - 1)[-count - 1]
                        at = np.flatnonzero(line >= least)
                    else:
                        at = np.arange(len(line))
                    at = at[np.argsort(-line[at], kind="stable")]
                    at = at[ids[same[at]] != anchor][:count]
                    found.append((np.full(len(at), anchor), ids[same[at]], line[at]))
        columns = [np.concatenate(x) if found else np.empty(0, dtype=np.int64) for x in (zip(*found) if found else [[]] * 3)]
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=["anchor_id", "positive_id", "positive_score"])

    return rows


def _best_negatives(count: int, percent: int):
    """Task code: per anchor and positive, the best ``count`` fitting candidates in one pair of blocks."""

    def rows(key, anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("vec_id")
        a, c = _sides(anchors, candidates)
        anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positives"].to_pylist()
        ids, labels = candidates["vec_id"].to_numpy(), candidates["label"].to_numpy()
        found = []
        for first in range(0, len(a), _STRIP):
            scores = packed_scores(a[first : first + _STRIP], c)
            for i, line in enumerate(scores, first):
                tops = [p["positive_score"] for p in positives[i]]
                at = np.flatnonzero((line <= max(tops)) & (line >= -(-percent * min(tops) // 100)) & (labels != anchor_labels[i]))
                at = at[np.argsort(-line[at], kind="stable")]
                falling = -line[at]
                for positive in positives[i]:
                    score = positive["positive_score"]
                    begin = np.searchsorted(falling, -score)
                    best = at[begin : begin + count]
                    best = best[100 * line[best] >= percent * score]
                    found.append((np.full(len(best), anchor_ids[i]), np.full(len(best), positive["positive_id"]), np.full(len(best), score), ids[best], line[best]))
        columns = [np.concatenate(x) if found else np.empty(0, dtype=np.int64) for x in (zip(*found) if found else [[]] * 5)]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([pa.array(x, pa.int64()) for x in columns], names=names)

    return rows


def _paired(anchors: DataFrame, candidates: DataFrame, anchor_blocks: int, candidate_blocks: int):
    """Each pair of an anchor block and a candidate block as one group."""
    all_blocks = lambda n: F.explode(F.sequence(*[F.lit(k).cast("long") for k in (0, n - 1)]))
    left = anchors.withColumn("i", F.pmod(F.xxhash64("vec_id"), F.lit(anchor_blocks))).withColumn("j", all_blocks(candidate_blocks))
    candidates = candidates.select(*[F.col(c).alias(c) for c in candidates.columns])  # told apart from the anchors
    right = candidates.withColumn("j", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(candidate_blocks))).withColumn("i", all_blocks(anchor_blocks))
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j"))


def _first(rows: DataFrame, keys: list[str], score: str, other: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, count: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the ``count`` hardest negatives.

    ``vectors`` has vec_id, label and embedding; others are ignored. Rows with a missing id, label,
    vector or component take no part, nor do those with infinite or undefined components. Each component
    x becomes floor(scale * x), and scores are inner products, a shorter vector being filled up with
    zeros; they must fit 64 bits. Rows of one id are one row, that with the smallest label and vector.

    Anchors are the rows whose id is divisible by ``every``; their positives are the ``count`` other rows of
    the same label with the highest scores. Negatives are rows of another label whose score lies between
    ``percent`` per cent of the positive's and the whole of it. Of equal scores the smaller id comes first.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where("vec_id is not null and label is not null").where(F.col("embedding").isNotNull() & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    rows = store(rows, "vectors")

    anchors = rows.where(F.pmod("vec_id", F.lit(every)) == 0)
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = rows.count()
    candidate_blocks = max(1, -(-size // CANDIDATE_BLOCK), min(parts, size // 500))
    anchor_blocks = max(1, -(-anchors.count() // ANCHOR_BLOCK))

    near = _paired(anchors, rows, anchor_blocks, candidate_blocks).applyInArrow(
        _best_positives(count), "anchor_id long, positive_id long, positive_score long"
    )
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", count)
    positives = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    positives = store(positives, "positives")

    served = anchors.join(positives.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    hard = _paired(served, rows, anchor_blocks, candidate_blocks).applyInArrow(
        _best_negatives(count, percent), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    ranked = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", count)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
