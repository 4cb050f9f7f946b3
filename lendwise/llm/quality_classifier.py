"""Judge text quality by how well good and bad example texts help to compress it.

Two zstandard dictionaries are filled from good and from bad labelled texts. A text is compressed in
pieces with each of them, so both keep their influence to the end of a long text. Two figures go into
a logistic calibration: the difference of the compressed sizes over their sum, and the compressed
share of the text, which tells repetition apart.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.stored import store

_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and calibration; small enough to travel with every task."""

    bad: bytes
    good: bytes
    piece: int
    centre: tuple[float, ...]
    spread: tuple[float, ...]
    weights: tuple[float, ...]

    def score(self, figures: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of the two figures."""
        scaled = (figures - np.array(self.centre)) / np.array(self.spread)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + scaled @ np.array(self.weights[1:]), -30, 30)))


@lru_cache(maxsize=4)
def _compressor(examples: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(examples, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)


def compression_figures(text: str | None, bad: bytes, good: bytes, piece: int) -> tuple[float, float]:
    """Normalised size difference (higher: closer to the good texts) and compressed share of the text."""
    data = (text or "").encode()
    if not data:
        return 0.0, 1.0
    pieces = [data[i : i + piece] for i in range(0, len(data), piece)]
    with_bad, with_good = (sum(len(_compressor(d).compress(p)) for p in pieces) for d in (bad, good))
    return (with_bad - with_good) / (with_bad + with_good), with_good / len(data)


def _dictionary(texts: list[str], size: int) -> bytes:
    """One excerpt of each text, taken at a place that the text itself decides."""
    each = max(256, size // max(1, len(texts)))
    excerpts = []
    for text in texts:
        data = text.encode()
        begin = zlib.crc32(data) % max(1, len(data) - each + 1)
        excerpts.append(data[begin : begin + each])
    return b"\n".join(excerpts)[:size] or b"\n" * 8


def _calibrate(figures: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression by Newton steps, with a slight pull towards zero."""
    centre, spread = figures.mean(axis=0), figures.std(axis=0) + 1e-9
    inputs = np.column_stack([np.ones(len(figures)), (figures - centre) / spread])
    weights = np.zeros(inputs.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = (inputs * (p * (1 - p) + 1e-6)[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(slope, inputs.T @ (labels - p) - 0.1 * weights)
    return centre, spread, weights


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> DataFrame:
    """Texts to learn from: (text, quality) of the documents of up to ``rows`` labels.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality; others are ignored, and so are labels
    without an id or other than 0 and 1. Labels are drawn by a hash of doc_id, so both keep their
    share. The few drawn are sent to every task; the texts of the corpus are not shuffled.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    return store(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "quality"), "labelled")


def fit_quality(
    labelled: DataFrame, dictionary_rows: int = 400, calibration_rows: int = 1500, dictionary_bytes: int = 131072, piece: int = 1024,
) -> QualityModel:
    """Learn from ``labelled`` (text, quality 0 or 1; other columns are ignored).

    Only a bounded sample is used, drawn by a hash of the text: per label up to ``dictionary_rows``
    texts for the dictionaries and up to ``calibration_rows`` others for the calibration, which are
    measured on the executors. Rows without a text or label are left out. If a label has no rows,
    every text gets a score close to the share of good labels.
    """
    rows = labelled.where("text is not null and text <> '' and quality in (0, 1)").select("text", F.col("quality").cast("int").alias("quality"))
    rows = rows.withColumn("draw", F.xxhash64("text")).withColumn("for_dictionary", F.pmod("draw", F.lit(2)) == 0)

    def sample(quality: int, for_dictionary: bool, n: int) -> DataFrame:
        chosen = rows.where((F.col("quality") == quality) & (F.col("for_dictionary") == for_dictionary))
        return chosen.orderBy("draw", "text").limit(n)

    bad, good = (_dictionary([r.text for r in sample(q, True, dictionary_rows).toLocalIterator()], dictionary_bytes) for q in (0, 1))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            figures = pd.DataFrame([compression_figures(t, bad, good, piece) for t in batch["text"]], columns=["a", "b"])
            yield figures.assign(quality=batch["quality"].to_numpy())

    # Both labels weigh as in the data: the sample's shares are put right by their true counts.
    measured = [sample(q, False, calibration_rows).repartition(8).mapInPandas(measure, "a double, b double, quality int") for q in (0, 1)]
    found = measured[0].unionByName(measured[1]).toPandas().sort_values(["a", "b", "quality"])
    if found["quality"].nunique() < 2:
        p = float(np.clip(found["quality"].mean() if len(found) else 0.5, 0.01, 0.99))
        return QualityModel(bad, good, piece, (0.0, 0.0), (1.0, 1.0), (float(np.log(p / (1 - p))), 0.0, 0.0))
    centre, spread, weights = _calibrate(found[["a", "b"]].to_numpy(), found["quality"].to_numpy())
    counts = {r.quality: r["count"] for r in rows.groupBy("quality").count().collect()}
    drawn = found["quality"].value_counts()
    weights[0] += np.log(counts[1] / counts[0]) - np.log(drawn[1] / drawn[0])
    return QualityModel(bad, good, piece, *(tuple(map(float, x)) for x in (centre, spread, weights)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; others are ignored): (doc_id, score).

    ``score`` is the probability of label 1. Null and empty texts are scored too, alike.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            figures = np.array([compression_figures(t, model.bad, model.good, model.piece) for t in batch["text"]]).reshape(-1, 2)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(figures)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(score, "doc_id long, score double")
